"""Phrases whose words stand together far more often than by chance, from sorted streams of counts.

Tasks count windows of words, one per word of the text. Sorted over range partitions, the windows give the counts of all phrases in
one pass, since windows that begin with a phrase stand together, however common it is and however many partitions they fill. Phrases
that are frequent enough are then kept in two orders: by their first words on, and by their last words back. In the first, a phrase
follows its beginnings and precedes its extensions to the right; in the second, it follows its endings and precedes its
extensions to the left. One pass over each stream finds them, and a merge join brings both together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from parcelgrid.llm.storage import stored
from parcelgrid.llm.tokens import text_runs

#: Words of the longest phrase.
LONGEST = 5
#: Windows of a range partition, and phrases of one.
WINDOWS, PHRASES = 2_000_000, 500_000
#: Stands between the words of a phrase while it is counted. Its language comes first, like a word.
GAP = "\n"

# Letters A to Z become small, so they are free to stand for the control characters 0 to 8; GAP then sorts below all that words hold.
_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[65:91] += 32
_LETTER[:9] += 65
_WORD, _BLANK, _BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = _BLANK
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK


def find_phrases(docs: DataFrame, least: int = 100, top: int = 2000, absorbed: int = 100) -> DataFrame:
    """The ``top`` phrases of two to five words of each language of ``docs`` (text, lang) by how much they exceed chance.

    Texts are lower-cased (A to Z) and split at ``. , ; : ! ?`` and line breaks; words stand between spaces and tabs. A phrase counts if it
    occurs at least ``least`` times and no longer phrase that holds it has ``absorbed`` percent of its occurrences. Cut in two after
    some word, it scores floor(1000 * a * n / (l * r)): its own count a, all words n, and the counts l and r of both parts. Its lowest-scoring
    cut decides, the first of equal ones.

    One row per phrase: lang, rank (from 1; equal scores by a, then by phrase), phrase, a, l, r, n and score. A null lang is ``und``,
    a null text is empty. Repeated rows count as often as they come. An empty table gives no row. Other columns are ignored.
    """
    counts = count_phrases(docs, least)
    totals = counts.where(~F.contains("key", F.lit(GAP))).select(F.url_decode("key").alias("lang"), F.col("count").alias("n"))
    phrases = counts.where(F.contains("key", F.lit(GAP))).select(F.substring_index("key", GAP, 1).alias("lang"), _after_first("key").alias("key"), "count")
    by_start = _neighbours(phrases)
    by_end = _neighbours(phrases.withColumn("key", _backwards("key"))).withColumn("key", _backwards("key"))
    both = (by_start.select("lang", "key", F.col("count").alias("a"), F.col("parts").alias("heads"), F.col("longer").alias("right"))
            .join(by_end.select("lang", "key", F.col("parts").alias("tails"), F.col("longer").alias("left")).hint("merge"), ["lang", "key"])
            .withColumn("lang", F.url_decode("lang"))
            .where((F.size("heads") > 0) & (100 * F.greatest("left", "right") < absorbed * F.col("a"))))
    cuts = """array_min(transform(sequence(1, size(heads)), k -> struct(
        (1000 * cast(a as decimal(18)) * cast(n as decimal(16))) div (cast(heads[k - 1] as decimal(19)) * cast(tails[size(tails) - k] as decimal(19))) as score,
        k, heads[k - 1] as l, tails[size(tails) - k] as r)))"""
    scored = both.join(totals, "lang").withColumn("cut", F.expr(cuts)).select(
        "lang", _plain("key").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)))
    ranked = some.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """Phrases of up to five words that occur ``least`` times: key (the URL-encoded language and the words, with ``GAP`` between them) and count.

    A language alone has the number of all its words.
    """
    texts = docs.select(F.url_encode(F.coalesce(F.col("lang").cast("string"), F.lit("und"))).alias("lang"), "text")
    parts = max(8, round(texts.agg(F.sum(F.length("text"))).first()[0] or 0) // 6 // WINDOWS)
    windows = texts.mapInArrow(_windows, "key string, count long")
    found = windows.repartitionByRange(parts, "key").sortWithinPartitions("key").mapInArrow(_prefixes(least), "key string, count long")
    whole = found.groupBy("key").agg(F.sum("count").alias("count"))
    return stored(whole.where((F.col("count") >= least) | ~F.contains("key", F.lit(GAP))), "phrases")


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with up to four after it in its piece of text, equal ones of a run of texts counted together."""
    for batch in batches:
        done = 0
        for texts in text_runs(batch.column("text")):
            langs = batch.column("lang").slice(done, len(texts)).dictionary_encode()
            done += len(texts)
            ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset: texts.offset + len(texts) + 1]
            letters = _LETTER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]: ends[-1]]]
            words, left, sizes = _words(letters, ends - ends[0])
            if len(words):
                yield _counted(words, left, np.repeat(langs.indices.to_numpy(), sizes), langs.dictionary)


def _words(letters: np.ndarray, ends: np.ndarray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """All words, how many are left in its piece of text from each on, and the number of words of each text."""
    kind = _KIND[letters]
    inside = np.zeros(len(letters) + 1, bool)
    inside[1:] = kind == _WORD
    starts = inside[1:] & ~inside[:-1]
    first = ends[:-1][ends[:-1] < ends[-1]]
    starts[first] = inside[1:][first]  # no word goes on in the next text
    starts = np.flatnonzero(starts)
    lengths = np.add.reduceat(inside[1:], starts, dtype=np.int32) if len(starts) else np.zeros(0, np.int32)
    held = np.append(np.int32(0), np.cumsum(lengths, dtype=np.int32))
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(held), pa.py_buffer(letters[inside[1:]])])
    texts = np.searchsorted(starts, ends)
    new = np.zeros(len(starts) + 1, bool)
    new[np.searchsorted(starts, np.flatnonzero(kind == _BREAK))] = True
    new[texts] = new[0] = new[-1] = True
    pieces = np.flatnonzero(new)
    return words, np.repeat(pieces[1:], np.diff(pieces)) - np.arange(len(starts)), np.diff(texts)


def _counted(words: pa.StringArray, left: np.ndarray, of_lang: np.ndarray, langs: pa.Array) -> pa.RecordBatch:
    own = words.dictionary_encode()
    order = pc.array_sort_indices(own.dictionary)
    codes = np.empty(len(order), np.int64)
    codes[order.to_numpy()] = np.arange(1, len(order) + 1)
    codes = np.append(codes[own.indices.to_numpy()], np.zeros(LONGEST, np.int64))
    window = [of_lang, *(np.where(left > k, codes[k: k + len(words)], 0) for k in range(LONGEST))]
    # Brings equal windows together, nearly in order. Others between them would cost a row, not a count.
    mixed = window[3] * 0x1E3779B97F4A7C15 + window[4] * 0x42B2AE3D27D4EB4F + window[5] * 0x165667B19E3779F9 & (1 << 63) - 1
    place = (of_lang * (len(order) + 1) + window[1]) * (len(order) + 1) + window[2]
    spare = 63 - int(place.max()).bit_length()
    ranked = np.argsort((place << spare) + (mixed >> 63 - spare))
    window = [w[ranked] for w in window]
    new = np.ones(len(words), bool)
    new[1:] = np.logical_or.reduce([w[1:] != w[:-1] for w in window])
    starts = np.flatnonzero(new)
    vocabulary = pa.concat_arrays([pa.nulls(1, pa.string()), own.dictionary.take(order)])
    key = pc.binary_join_element_wise(langs.take(pa.array(window[0][starts])), *[vocabulary.take(pa.array(w[starts])) for w in window[1:]], GAP, null_handling="skip")
    return pa.RecordBatch.from_arrays([key, pa.array(np.diff(np.append(starts, len(words))))], names=["key", "count"])


def _prefixes(least: int) -> Callable:
    """Counts of all beginnings of sorted windows. What a batch may share with its neighbours is handed on whatever its count."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = pc.split_pattern(batch.column("key"), GAP)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            words = np.zeros((LONGEST + 1, len(batch)), np.int32)
            words.T[np.arange(LONGEST + 1) < sizes[:, None]] = lists.flatten().dictionary_encode().indices.to_numpy() + 1
            counts, keys, totals = batch.column("count").to_numpy(), [], []
            new = np.arange(len(batch)) == 0
            for depth, column in enumerate(words, 1):
                new[1:] |= column[1:] != column[:-1]
                starts = np.flatnonzero(new)
                total = np.add.reduceat(counts, starts)
                kept = (total >= least) | (depth == 1)
                kept[[0, -1]] = True
                kept &= sizes[starts] >= depth
                keys.append(pc.binary_join(pc.list_slice(lists.take(pa.array(starts[kept])), 0, depth), GAP))
                totals.append(total[kept])
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(keys), pa.array(np.concatenate(totals))], names=["key", "count"])
    return count


def _after_first(key: str) -> Column:
    return F.substring(key, F.instr(key, GAP) + 1, F.length(key))


def _plain(key: str) -> Column:
    """The phrase as it stands in lower-cased texts, with spaces between its words."""
    control = F.translate(key, GAP + "BCDEFGHI", " " + "".join(map(chr, range(1, 9))))
    return F.replace(control, F.lit("A"), F.lit("\0"))  # translate() would delete it


def _backwards(key: str) -> Column:
    return F.array_join(F.reverse(F.split(key, GAP)), GAP)


def _neighbours(phrases: DataFrame) -> DataFrame:
    """``phrases`` (lang, key, count) with parts (the counts of their beginnings, shortest first) and longer (the largest count of one that goes on, or 0).

    All beginnings of a phrase must be there too. Phrases lie in range partitions in the order of their keys. A partition gets copies of
    the beginnings of its first phrase that lie in earlier ones.
    """
    parts = max(1, round(phrases.count() / PHRASES))
    placed = stored(phrases.repartitionByRange(parts, "lang", "key").withColumn("part", F.spark_partition_id()), "ordered")
    first = placed.groupBy("part").agg(F.min(F.struct("lang", "key")).alias("at"))
    beginnings = F.transform(F.sequence(F.lit(1), F.lit(LONGEST - 1)), lambda k: F.call_function("substring_index", F.col("at.key"), F.lit(GAP), k))
    beginnings = first.select("part", "at.lang", F.explode(F.array_distinct(F.filter(beginnings, lambda b: b != F.col("at.key")))).alias("key"))
    scanned = (placed.unionByName(beginnings.join(phrases, ["lang", "key"]))
               .groupBy("part").applyInArrow(_scan, "lang string, key string, count long, parts array<long>, longer long"))
    return scanned.groupBy("lang", "key").agg(F.max("count").alias("count"), F.max("parts").alias("parts"), F.max("longer").alias("longer"))


def _scan(table: pa.Table) -> pa.Table:
    table = table.sort_by([("lang", "ascending"), ("key", "ascending")])
    counts = table.column("count").to_numpy()
    sizes = pc.count_substring(table.column("key"), GAP).to_numpy() + 1
    places = np.arange(len(table))
    latest = np.stack([np.maximum.accumulate(np.where(sizes == k, places, -1)) for k in range(1, LONGEST + 1)], axis=1)
    longer = np.zeros(len(table), np.int64)
    extended = sizes > 1
    np.maximum.at(longer, latest[places[extended], sizes[extended] - 2], counts[extended])
    ends = np.append(0, np.cumsum(sizes - 1)).astype(np.int32)
    parts = counts[latest[np.arange(LONGEST) < sizes[:, None] - 1]]
    return pa.table({"lang": table.column("lang"), "key": table.column("key"), "count": counts,
                     "parts": pa.ListArray.from_arrays(pa.array(ends), pa.array(parts)), "longer": longer})
