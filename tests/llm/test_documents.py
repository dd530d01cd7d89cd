"""Operators on documents, against brute force and odd rows. All texts are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from parcelgrid.llm import jaccard_join, language_id, licenses, mixing, packing, quality_rules, token_files, tokens
from parcelgrid.llm.tokens import encoder
from parcelgrid.session import shared_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `_key` string"


def rows(*texts, langs=(None,), sources=("a",)):
    return [(i, t, langs[i % len(langs)], sources[i % len(sources)], len(t or ""), "x") for i, t in enumerate(texts)]


def some_words(seed, n, words="alpha beta gamma delta river stone cloud seven green light under paper".split()):
    draw = random.Random(seed)
    return [draw.choice(words) + str(draw.randrange(40)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = some_words(1, 120)
    near = [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in (3, 60, 118)]
    return rows(" ".join(base), *near, " ".join(base), " ".join(some_words(2, 90)), None, "", "  ", "one two", "one two", "Hello.\n\nWorld  again")


def test_links_equal_brute_force(spark, docs):
    found = {r.doc_id: r for r in jaccard_join.similar_documents(spark.createDataFrame(docs, SCHEMA)).collect()}
    sets = {}
    for i, text, *_ in docs:
        words = re.findall(r"\w+", (text or "").lower())
        sets[i] = {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    for a, own in sets.items():
        links = [b for b, other in sets.items() if a != b and own and other and len(own & other) >= 0.8 * len(own | other)]
        assert found[a].n_links == len(links)
        assert found[a].class_id == min([a, *links])
        assert found[a].kept == (not links or a < min(links))


def test_one_row_of_repeated_documents_stays(spark, docs):
    twice = [*docs, docs[0], docs[5], (5, "another text under the same number", None, None, None, None)]
    kept = jaccard_join.without_near_copies(spark.createDataFrame(twice, SCHEMA)).collect()
    assert sorted(r.doc_id for r in kept) == [0, 5, 5, 6, 7, 8, 9, 11]
    assert jaccard_join.without_near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_paths_are_split_and_compared_whole(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BUCKET", 8)
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)
    base = some_words(3, 150)
    texts = [" ".join([*base[:k], f"new{k}", *base[k + 1:]]) for k in range(40)]
    found = jaccard_join.similar_documents(spark.createDataFrame(rows(*texts), SCHEMA)).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 39)}


def test_permutation_and_targets(spark):
    from pyspark.sql import functions as F
    for n in (1, 2, 7, 300):
        found = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(5)).alias("p")).collect()
        assert sorted(r.p for r in found) == list(range(n))
    sizes = spark.createDataFrame([("b", 100), ("a", 10), (None, 1000)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 1.5, 2.0).collect()}
    assert found == pytest.approx({"a": 20, "b": 200, None: 1445})  # a and b stop at twice their size


def test_mix_meets_targets_and_texts(spark):
    texts = [" ".join(some_words(k, 20 + 13 * k % 400)) for k in range(300)]
    frame = spark.createDataFrame(rows(*texts, None, "", sources=("a", "b", "c", None)), SCHEMA)
    found = mixing.mix_sources(frame).collect()
    assert len(found) == 302 and all(r.taken <= 2 * r.size for r in found)
    by_source = {}
    for r in found:
        by_source.setdefault(r.source_size, [r.target, 0])[1] += r.taken
    assert all(abs(taken - target) <= 2 * mixing.BLOCK_WORDS for target, taken in by_source.values())
    mixed = mixing.mixed_documents(frame)
    assert mixed.columns == frame.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in found)


def test_shards_draw_their_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 1000)
    blocks = mixing.BLOCK_WORDS
    sources = spark.createDataFrame([(0, 8000 * blocks, 8000.0 * blocks), (1, 2000 * blocks, 4000.0 * blocks)], "number int, source_size long, target double")
    counts = {(r.shard, r.number): r["count"] for r in mixing.mix_slots(sources, 1).groupBy("shard", "number").count().collect()}
    first = [counts[shard, 0] for shard in range(12)]
    assert all(counts[shard, 0] + counts[shard, 1] == 1000 for shard in range(12)) and sum(first) == 8000
    # Two thirds of a shard come from the first source, give or take some 15 slots (standard deviation), not the same each time.
    assert all(abs(n - 8000 / 12) < 75 for n in first) and len(set(first)) > 3


def test_mixed_documents_name_their_shard(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 8)
    frame = spark.createDataFrame(rows(*[" ".join(some_words(k, 300)) for k in range(60)], None, sources=("a", "b")), SCHEMA)
    shards = {r.doc_id: r.shards for r in mixing.mix_sources(frame).collect()}
    mixed = mixing.mixed_documents(frame, shard="shard")
    assert mixed.columns == [*frame.columns, "shard"]
    found = mixed.select("doc_id", "shard").collect()
    assert all(r.shard in shards[r.doc_id] for r in found) and len({r.shard for r in found}) > 5 and shards[60] is None


def test_nested_columns_with_odd_names_pass_through(spark):
    from pyspark.sql import functions as F
    frame = (spark.createDataFrame(rows("one two three four five six seven eight nine ten eleven", "and a text of other words"), SCHEMA)
             .withColumn("more", F.struct(F.lit(1).alias("a-b"), F.lit("x").alias("c d"))))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic boolean")
    for kept in (language_id.with_known_language(frame, language_id.learn_languages(frame)), quality_rules.good_documents(frame, labels),
                 jaccard_join.without_near_copies(frame.union(frame))):
        assert kept.columns == frame.columns and {tuple(r.more) for r in kept.collect()} == {(1, "x")}


def test_one_word_tells_licences_apart():
    def labels(text):
        return licenses.scan_text(text)[5].split(",")

    assert "cc-by-nd" in labels(b"Licensed under CC BY-ND 4.0") and "cc-by-nc" not in labels(b"Licensed under CC BY-ND 4.0")
    assert "cc-by-sa" in labels(b"Licenced under CC BY-SA") and labels(b"licensed under the wit license") == [""]
    many = licenses.scan_text(b"a cc by " * 40_000)
    assert many[:4] == (120_000, 40_000, 1, 119_998)


def test_license_phrases_and_notices():
    text = b"CC-BY. All rights\n reserved; Al1 rights reserved! Releasd under the MIT licence"
    n_words, n_base, first, last, base, labels, score, notices = licenses.scan_text(text)
    assert (n_words, n_base, first, last, base, labels, score) == (13, 2, 0, 2, "cc-by,reserved", "cc-by,mit,reserved", 1.0)
    assert {(n["label"], n["first_word"]) for n in notices} >= {("mit", 8), ("reserved", 2), ("reserved", 5)}
    assert licenses.scan_text(None)[:7] == (0, 0, None, None, "", "", 0.0)
    assert licenses.scan_text("accent by générale".encode())[1] == 0


def test_languages_of_held_out_texts(spark):
    english, german = "the house and the river with that stone".split(), "der hund und die katze nicht schön auf".split()
    texts = [" ".join(some_words(k, 40, english if k % 2 else german)) for k in range(40)]
    frame = spark.createDataFrame(rows(*texts, None, "12 !", langs=("de", "en")), SCHEMA)
    model = language_id.learn_languages(frame.where("doc_id < 20"))
    found = {r.doc_id: r for r in language_id.identify_languages(frame, model).collect()}
    assert [found[i].lang_pred for i in range(20, 40)] == ["de", "en"] * 10
    assert found[40].lang_pred == found[41].lang_pred == "und" and found[40].score == 0
    assert set(model.mixture(" ".join([texts[1]] * 9 + [texts[2]] * 9))) == {"en", "de"}
    assert language_id.with_known_language(frame, model).count() == 40


def test_wrong_and_missing_languages_are_replaced(spark):
    english, german = "the house and the river with that stone".split(), "der hund und die katze nicht schön auf".split()
    texts = [" ".join(some_words(k, 40, english if k % 2 else german)) for k in range(40)]
    frame = spark.createDataFrame(rows(*texts, langs=("de", "en")), SCHEMA)
    odd = spark.createDataFrame(rows(texts[1], texts[2], texts[3], "12 !", None, langs=("de", "en", None)), SCHEMA)
    kept = language_id.with_known_language(odd, language_id.learn_languages(frame))
    assert kept.columns == odd.columns
    assert {r.doc_id: r.lang for r in kept.collect()} == {0: "en", 1: "de", 2: "en"}


def test_text_statistics_and_rules(spark):
    assert quality_rules.text_statistics("a b c d e f a b c d e\n x é#\n x é#".encode())[:5] == (15, 17, 2, 1, 10)
    assert set(quality_rules.text_statistics(None)) == {0}
    good = [" ".join(some_words(k, 60)) for k in range(60)]
    bad = [" ".join(f"{w}###" for w in some_words(k, 60)) for k in range(60)]
    frame = spark.createDataFrame(rows(*good, *bad, None), SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(None, 1), (1, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.judge_documents(frame, labels).where("kept").collect()}
    assert kept == set(range(60)) == {r.doc_id for r in quality_rules.good_documents(frame, labels).collect()}


ODD = ["", " ", "a  b", "  x", "x  ", "a\n b", "a \nb c", "it's  I'll", "<|endoftext|> a", "a\x1c b", "don't 'several", "x́y é", "a\n\n\nb", "  x", "x²3, y."]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_equals_tokenizer(name):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(file)
    ids, counts = encoder(file).encode(pa.array(ODD), 2)
    assert [list(x) for x in np.split(ids, np.cumsum(counts)[:-1])] == [plain.encode(t, add_special_tokens=False).ids + [2] for t in ODD]


SCRAPS = ["İ", "TARİHİ", ".", "(", " ", " ", "  ", "\n", "\t", "\xa0", "'s", "'", "é", "e\u0301", "\u0301", "ß", "Ab", "12", "<|endoftext|>", "<|end", "日本",
          "\u1112", "\u1161", "\x1f", "\x85", "😀", "’", "Σ", "-", "_", "\r\n", "\u212a"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_scraps_in_any_order_get_the_tokenizer_s_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 200_000)
    file, draw = os.path.join(os.environ["TOKENIZER_DIR"], name), random.Random(3)
    plain, words = Tokenizer.from_file(file), tokens.WordEncoder(file)
    for _ in range(10):
        texts = ["".join(draw.choice(SCRAPS) for _ in range(draw.randrange(14))) for _ in range(1000)]
        ids, counts = words.encode(pa.array(texts), 2)
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [plain.encode(t, add_special_tokens=False).ids + [2] for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_of_known_parts_are_not_learned_again(name):
    parts = [a + b for a in "bcdfgh" for b in "aeiou"]
    words = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    words.encode(pa.array([" ".join(f"{a}.{b}" for a in parts for b in parts)]), 2)
    assert 0 < words.held < 4 * len(parts) * tokens.EACH


def test_cuts_cost_least():
    draw = random.Random(4)
    places = np.cumsum([draw.randint(1, 7) for _ in range(12)])
    costs = np.array([draw.choice([0, 1, 5]) for _ in places])

    def total(cuts):
        starts = [0, *cuts[:-1]]
        return sum(16 - (b - a) + costs[list(places).index(b)] for a, b in zip(starts, cuts)) if all(b - a <= 16 for a, b in zip(starts, cuts)) else 10**9
    every = ([int(p) for k, p in enumerate(places[:-1]) if mask >> k & 1] + [int(places[-1])] for mask in range(1 << 11))
    assert total([int(c) for c in packing.choose_cuts(places, costs, 16)]) == min(map(total, every))


def test_packed_and_stored_ids_come_back(spark, docs):
    texts = [*docs, (50, " ".join(some_words(9, 9000)), None, None, None, None), (None, "no number", None, None, None, None)]
    frame = spark.createDataFrame(texts, SCHEMA)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    true = {i: np.array([*Tokenizer.from_file(file).encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for i, t, *_ in texts}
    pieces = sorted(packing.pack_documents(frame, file).collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.start))
    joined = {}
    for r in pieces:
        assert r.length * 4 == len(r.ids) and r.offset + r.length <= packing.LENGTH
        joined[r.doc_id] = joined.get(r.doc_id, b"") + r.ids
    assert joined == true
    folder = shared_work_dir(spark, "test-tokens")
    found = token_files.read_token_files(token_files.write_token_files(frame, file, folder), folder).orderBy("start").collect()
    assert {r.doc_id: bytes(r.ids) for r in found} == true
    assert [r.doc_id for r in found] == [None, *sorted(i for i in true if i is not None)]
    assert [r.start for r in found] == list(np.cumsum([0, *[r.n_tokens for r in found]])[:-1])
    assert zlib.crc32(found[0].ids) == zlib.crc32(true[None])


def test_only_the_end_of_a_task_is_cut_up(spark):
    frame = spark.createDataFrame(rows(*(" ".join(some_words(k, 300 + 7 * k)) for k in range(60))), SCHEMA).coalesce(1)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        found = packing.pack_documents(frame, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    sizes, joined = {}, {}
    for r in found:
        assert r.offset == sizes.get(r.sequence_id, 0) and r.start == joined.get(r.doc_id, 0)
        sizes[r.sequence_id] = r.offset + r.length
        joined[r.doc_id] = r.start + r.length
    assert joined == {r.doc_id: r.doc_tokens for r in found} and len(joined) == 60
    short = [k for k, size in enumerate(sizes.values()) if size < packing.LENGTH - packing.STRIDE - packing.INSIDE_CUT]
    assert len(sizes) > 10 and short == list(range(len(sizes) - len(short), len(sizes)))
    assert len({sizes[k] for k in list(sizes)[short[0]:]}) == len(short)
