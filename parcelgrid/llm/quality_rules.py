"""Quality rules: text statistics, and a decision list learned from labelled documents.

Sequential covering: grow a conjunction of thresholds that singles out low-quality documents on two thirds of the
labelled rows, prune it on the rest, keep it if it is precise there, take away the documents that it covers, and start again. The
rules are short, can be read, and run as one ordered Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, functions as F

from parcelgrid.llm.shingles import windows
from parcelgrid.llm.storage import fields_of, numbered, renamed

#: Words of the windows whose repetition counts.
WINDOW = 5
#: Fewest words of a document.
LEAST_WORDS = 10
#: Largest share of words in repeated windows.
MOST_REPEATED = 0.2
#: Labelled rows that rules are learned from at most; more add no precision to thresholds.
SAMPLE_ROWS = 50_000

_SPACES = [9, 10, 11, 12, 13, 32]
_SYMBOLS = [ord(c) for c in "#*$%&|<>"]
_CONTINUED = np.arange(128, 192)

#: What rules may test, as expressions over the statistics.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "stops_per_word": "n_stops / greatest(n_words, 1)",
}
_STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits",
               "n_exclamations", "n_stops"]


def text_statistics(text: bytes | None) -> tuple[int, ...]:
    """The statistics of one text in UTF-8, in the order of ``_STATISTICS``. A null text has only zeros."""
    text = text or b""
    words = text.split()  # for bytes, white space is ASCII white space
    lines = [line for line in text.split(b"\n") if line.strip()]
    of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    hashed = windows(hash_array(np.array(words, dtype=object)), WINDOW) if len(words) > WINDOW else np.empty(0, np.uint64)
    _, place, times = np.unique(hashed, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words), bool)
    for at in range(WINDOW):
        repeated[at: at + len(place)] |= times[place] > 1
    return (len(words), len(text) - int(of[_CONTINUED].sum() + of[_SPACES].sum()), int(of[_SYMBOLS].sum()),
            len(lines) - len(set(lines)), int(repeated.sum()), len(lines), int(of[65:91].sum()), int(of[48:58].sum()),
            int(of[33]), int(of[46]))


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, text) -> doc_id and the statistics of the whole text."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_statistics(t) for t in batch.column("text").cast(pa.binary()).to_pylist()], np.int64)
            columns = rows.reshape(-1, len(_STATISTICS)).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names=["doc_id", *_STATISTICS])
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{s} long" for s in _STATISTICS)
    return docs.select("doc_id", "text").mapInArrow(measure, schema)


@dataclass(frozen=True)
class Rule:
    """All conditions (feature, sign, threshold) must hold for the rule to reject a document."""

    conditions: tuple[tuple[str, str, float], ...]

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        found = np.ones(len(rows), bool)
        for feature, sign, threshold in self.conditions:
            found &= (rows[feature] >= threshold) if sign == ">=" else (rows[feature] <= threshold)
        return found

    def expression(self) -> Column:
        found = F.lit(True)
        for feature, sign, threshold in self.conditions:
            value = F.expr(FEATURES[feature])
            found &= value >= threshold if sign == ">=" else value <= threshold
        return found

    def __str__(self) -> str:
        return " and ".join(f"{a} {b} {c:.4g}" for a, b, c in self.conditions)


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, precision: float = 0.95, most: int = 12) -> list[Rule]:
    """A decision list that rejects the rows marked ``bad``; what no rule covers is kept."""
    prune = np.arange(len(rows)) % 3 == 2
    left, rules = np.ones(len(rows), bool), []
    while len(rules) < most and (left & bad & ~prune).sum() >= 5:
        rule = _grown(rows[left & ~prune], bad[left & ~prune])
        rule = max((Rule(rule.conditions[:k]) for k in range(len(rule.conditions), 0, -1)),
                   key=lambda r: _worth(r.covers(rows[left & prune]), bad[left & prune]), default=None)
        if rule is None:
            break
        covered = rule.covers(rows) & left
        if (covered & bad).sum() < max(5, precision * covered.sum()) or (
                (covered & prune).any() and (covered & prune & bad).sum() < precision * (covered & prune).sum()):
            break
        rules.append(rule)
        left &= ~covered
    return rules


def _worth(covered: np.ndarray, bad: np.ndarray) -> float:
    hits, misses = (covered & bad).sum(), (covered & ~bad).sum()
    return (hits - misses) / max(1, hits + misses)


def _grown(rows: pd.DataFrame, bad: np.ndarray) -> Rule:
    """Add the condition with the largest information gain until no good document is covered."""
    conditions: tuple = ()
    while len(conditions) < 4 and bad.any() and not bad.all():
        best, before = (0.0, None), np.log2(bad.mean())
        for feature in FEATURES:
            values = rows[feature].to_numpy()
            order = np.argsort(values, kind="stable")
            ordered, hits = values[order], np.cumsum(bad[order])
            cut = np.flatnonzero(ordered[1:] > ordered[:-1])  # between different values only
            for sign, p, n in (("<=", hits[cut], cut + 1), (">=", hits[-1] - hits[cut], len(values) - cut - 1)):
                gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / n) - before), 0)
                if len(gain) and gain.max() > best[0] + 1e-9:
                    at = cut[gain.argmax()]
                    best = gain.max(), (feature, sign, float((ordered[at] + ordered[at + 1]) / 2))
        if best[1] is None:
            break
        conditions += (best[1],)
        covered = Rule(conditions[-1:]).covers(rows)
        rows, bad = rows[covered], bad[covered]
    return Rule(conditions)


def rules_from_labels(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn from the documents with a label (doc_id, quality: 0 is low), about ``sample_rows`` of them at most.

    Documents that the fixed limits reject teach nothing. Null labels and labels without a document are ignored.
    """
    labelled = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, sample_rows / max(1, labelled.count()))
    labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # The sample is bounded, so its ids go to the texts and no text is shuffled.
    statistics = with_statistics(docs.join(F.broadcast(labelled.select("doc_id")), "doc_id", "left_semi"))
    sample = (statistics.where(~fails_limits()).join(labelled, "doc_id")
              .select("doc_id", (F.col("quality") == 0).alias("bad"), *[F.expr(e).cast("double").alias(n) for n, e in FEATURES.items()])
              .toPandas().sort_values(["doc_id", *FEATURES]))
    return learn_rules(sample, sample["bad"].to_numpy(bool))


def fails_limits() -> Column:
    """Too few words, or too many in repeated windows."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 100 * MOST_REPEATED * F.col("n_words"))


def verdict(rules: list[Rule]) -> Column:
    """The decision list: the number of the first rule that rejects the document (from 1), else null."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(rule.expression(), number).otherwise(found)
    return found


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict for every row of ``docs`` (doc_id, text; other columns are ignored).

    Adds base_failed (outside the fixed limits), rule (the learned rule that rejects the document, null without one) and kept. Null and
    empty texts have no words, so they fail. Without usable labels, only the fixed limits decide.
    """
    statistics = with_statistics(docs)
    rules = rules_from_labels(docs, labels)
    judged = statistics.withColumn("base_failed", fails_limits()).withColumn("rule", verdict(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    rules = rules_from_labels(docs, labels)
    own, (text,) = numbered(docs, "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_statistics(t) for t in batch.column(text).cast(pa.binary()).to_pylist()], np.int64)
            columns = rows.reshape(-1, len(_STATISTICS)).T
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)], names=[*batch.schema.names, *_STATISTICS])

    measured = own.mapInArrow(measure, fields_of(own, ", ".join(f"{s} long" for s in _STATISTICS)))
    return renamed(measured.where(~fails_limits() & verdict(rules).isNull()), docs)
