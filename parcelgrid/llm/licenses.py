"""Licence notices in texts: exact phrases, and short notices with spelling errors.

A notice that may differ in k characters is cut into k + 1 seeds, of which one must occur unchanged (pigeonhole).
One pass of a keyword automaton finds all seeds; around each find, the ``regex`` library matches the whole notice
with at most k errors and reports where it stands.

Texts are compared as words: runs of digits, ASCII letters in lower case and characters beyond ASCII.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Phrases that count wherever their words stand one after the other.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Short notices that are also found with errors, by the label they give.
NOTICES = {
    "agpl": ["gnu affero general public license"],
    "apache": ["licensed under the apache license"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted"],
    "cc-by": ["creative commons attribution license", "licensed under cc by"],
    "artistic": ["licensed under the artistic license"],
    "boost": ["distributed under the boost software license"],
    "cc-by-nd": ["licensed under cc by nd", "creative commons attribution noderivatives"],
    "cc-by-nc-nd": ["licensed under cc by nc nd", "creative commons attribution noncommercial noderivatives"],
    "cc-by-nc-sa": ["licensed under cc by nc sa", "creative commons attribution noncommercial sharealike"],
    "cddl": ["common development and distribution license"],
    "epl": ["made available under the terms of the eclipse public license"],
    "gfdl": ["gnu free documentation license"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose"],
    "odbl": ["open database license"],
    "ofl": ["sil open font license"],
    "cc-by-nc": ["licensed under cc by nc", "creative commons attribution noncommercial"],
    "cc-by-sa": ["licensed under cc by sa", "creative commons attribution sharealike"],
    "gpl": ["licensed under the gnu general public license"],
    "lgpl": ["gnu lesser general public license"],
    "mit": ["released under the mit license", "licensed under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy"],
    "mpl": ["subject to the terms of the mozilla public license"],
    "public-domain": ["released into the public domain", "dedicated to the public domain"],
    "reserved": ["all rights reserved"],
}

#: Characters of a notice for each error that it may hold.
CHARACTERS_PER_ERROR = 12
#: Short words that tell licences apart: one error turns one into another, so they must stand as they are.
EXACT_WORDS = {"by", "cc", "gnu", "mit", "nc", "nd", "sa", "sil"}

_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
           "notices array<struct<label: string, first_word: int, n_words: int, likeness: double>>")


@cache
def _seeds() -> ahocorasick.Automaton:
    """Seeds of all notices; each leads to (label, pattern, characters before the seed, length, errors, words without error)."""
    found: dict[str, list] = {}
    for label, notices in NOTICES.items():
        for notice in notices:
            errors = len(notice) // CHARACTERS_PER_ERROR
            pattern = regex.compile(rf"(?b)\b(?:{notice}){{e<={errors}}}\b")
            cuts = [len(notice) * k // (errors + 1) for k in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                found.setdefault(notice[a:b], []).append((label, pattern, a, len(notice), errors, EXACT_WORDS & set(notice.split())))
    automaton = ahocorasick.Automaton()
    for seed, uses in found.items():
        automaton.add_word(seed, (len(seed), uses))
    automaton.make_automaton()
    return automaton


def _notices(words: str, starts: Callable[[], list[int]]) -> list[dict]:
    """Notices in a text of words with a space before and after each; ``starts`` gives the place of the space before each word."""
    spans: dict[tuple, float] = {}
    sure = {}
    for end, (length, uses) in _seeds().iter(words):
        for label, pattern, before, size, errors, exact in uses:
            start = end + 1 - length - before
            if start < sure.get(pattern, 0):
                continue  # inside a place already found
            match = pattern.search(words, max(0, start - errors - 1), start + size + errors + 1)
            if match and exact <= set(match.group().split()):
                sure[pattern] = match.end()
                at = bisect_right(starts(), match.start()) - 1
                span = (label, at, len(match.group().split()))
                spans[span] = max(1 - sum(match.fuzzy_counts) / size, spans.get(span, 0.0))
    return [{"label": a, "first_word": b, "n_words": c, "likeness": e} for (a, b, c), e in sorted(spans.items())]


def scan_text(text: bytes | None) -> tuple:
    """The result columns for one text in UTF-8."""
    own = (text or b"").translate(_WORDS).split()
    words = f" {b' '.join(own).decode('latin-1')} "
    # Only texts with a find need them; counting words anew for each find would take quadratic time.
    starts = cache(lambda: list(accumulate((len(w) + 1 for w in own), initial=0)))
    places, base = [], set()
    for phrase, label in PHRASES.items():
        at = words.find(f" {phrase} ")
        while at >= 0:
            places.append(bisect_left(starts(), at))
            base.add(label)
            at = words.find(f" {phrase} ", at + 1)
    notices = _notices(words, starts)
    return (len(own), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | {n["label"] for n in notices})),
            1.0 if base else max((n["likeness"] for n in notices), default=0.0), notices)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every text of ``docs`` (doc_id, text; other columns are ignored).

    One row per row: doc_id, n_words, n_base (places of exact phrases), first_word and last_word (the first and last of
    those places, counted in words from 0; null without one), base_labels, labels (also those of notices found
    with errors; both sorted, comma-joined, empty if none), score (1 for an exact phrase, else the share of
    characters without errors in the nearest notice, 0 without one) and notices (each notice found: label, first word,
    number of words, likeness). Null texts count as empty.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan_text(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            columns = list(zip(*rows, strict=True)) or [()] * len(_TYPES)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True))],
                                             names=["doc_id", *_NAMES])
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_SCHEMA}")


_NAMES = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"]
_TYPES = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.struct(
    {"label": pa.string(), "first_word": pa.int32(), "n_words": pa.int32(), "likeness": pa.float64()}))]
