"""Phrases against counts of every phrase by hand. The texts are made up of few words, so that they repeat."""

import random
import re
from collections import Counter

from parcelgrid.llm import phrases

DOCS = "doc_id long, text string, lang string, phrase int, count int"


def by_hand(rows, least, top):
    counts, out = {}, []
    for _, text, lang, *_ in rows:
        own = counts.setdefault(lang or "und", Counter())
        small = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", small):
            words = tuple(w for w in re.split("[ \t]+", piece) if w)
            own.update(words[i: i + k] for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    for lang, own in counts.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        held = Counter()
        for p, c in own.items():
            for i in range(len(p)):
                for k in range(i + 1, len(p) + 1):
                    if k - i < len(p):
                        held[p[i:k]] = max(held[p[i:k]], c)
        scored = []
        for p, a in own.items():
            if len(p) > 1 and a >= least and held[p] < a:
                score, k = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_phrases_equal_counts_by_hand(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PHRASES", 40)
    draw = random.Random(8)
    words = ["the", "The", "of", "a", "a\x01", "\x00", "é", "ß", "日本", "b-c", "x", "it's", "\x1f"]
    rows = []
    for i in range(600):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\r\n"]) for _ in range(draw.randrange(30)))
        rows.append((i, text + " new york city hall" * (i % 5 == 0), draw.choice(["en", "en", "fr", None]), 1, 2))
    rows += [(700, None, "en", 1, 2), (701, "", None, 1, 2), (702, " .", "de", 1, 2), (703, "of the " * 2000, "en", 1, 2), *rows[:50]]
    frame = spark.createDataFrame(rows, DOCS).repartition(5)
    for least, top in ((10, 2000), (3, 25)):
        assert sorted(tuple(r) for r in phrases.find_phrases(frame, least, top).collect()) == by_hand(rows, least, top)


def test_empty_tables(spark):
    assert phrases.find_phrases(spark.createDataFrame([], DOCS)).count() == 0
    assert phrases.find_phrases(spark.createDataFrame([(1, None, None, 1, 1)], DOCS)).count() == 0
