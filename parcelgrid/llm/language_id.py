"""Languages of documents as mixtures, learned from labelled texts.

Each language is a distribution over hashed runs of three bytes, counted over all labelled texts. A document is taken as
a mixture of languages: expectation-maximisation finds the proportions that explain its runs best. Languages
join the mixture one by one, as long as the likelihood gains more than a penalty that grows with the text's length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from parcelgrid.llm.shingles import text_slices
from parcelgrid.llm.storage import fields_of

#: Bins that runs of three bytes are hashed to.
BINS = 1 << 15
#: Prior count of every bin.
SMOOTHING = 0.5
#: Turns of expectation-maximisation.
TURNS = 12
#: Weight of the penalty for each further language, in units of the Bayesian information criterion.
PENALTY = 4.0

_LETTER = regex.compile(r"\p{L}")
_BYTES = np.array([c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)], np.uint8)


def grams(text: str) -> np.ndarray:
    """Bins of all runs of three bytes in a text: letters in lower case, everything else in ASCII one space."""
    own = _BYTES[np.frombuffer(f" {text.lower()} ".encode(errors="replace"), np.uint8)]
    own = own[np.append(True, (own[1:] != 32) | (own[:-1] != 32))].astype(np.uint32)
    codes = own[:-2] << np.uint32(16) | own[1:-1] << np.uint32(8) | own[2:]
    return codes * np.uint32(0x9E3779B1) >> np.uint32(32 - 15)


@dataclass(frozen=True)
class LanguageModel:
    """Languages and their probabilities for each bin (one row per language)."""

    languages: list[str]
    chances: np.ndarray

    def mixture(self, text: str | None) -> dict[str, float]:
        """Proportions of the languages of a text, largest first; empty without letters or languages."""
        if not text or not self.languages or not _LETTER.search(text):
            return {}
        counts = np.bincount(grams(text), minlength=BINS)
        bins = np.flatnonzero(counts)
        counts, chances = counts[bins].astype(float), self.chances[:, bins]
        independent = counts.sum() / 3  # each byte is part of three runs
        penalty = PENALTY * 0.5 * np.log(max(independent, 2.0))
        alone = np.log(chances) @ counts / 3
        chosen = [int(alone.argmax())]
        shares, best = np.ones(1), alone.max()
        likely = np.argsort(-_proportions(chances, counts), kind="stable")
        for other in (int(k) for k in likely if k != chosen[0]):
            tried = _proportions(chances[[*chosen, other]], counts)
            value = np.log(tried @ chances[[*chosen, other]]) @ counts / 3
            if value - penalty <= best:
                break
            chosen, shares, best = [*chosen, other], tried, value - penalty
        order = np.argsort(-shares, kind="stable")
        return {self.languages[chosen[k]]: float(shares[k]) for k in order}


def _proportions(chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
    shares = np.full(len(chances), 1 / len(chances))
    weights = counts / counts.sum()
    for _ in range(TURNS):
        shares = shares * (chances @ (weights / (shares @ chances)))
    return shares


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from (text, lang): all rows whose text and lang are not null.

    The driver gets one count per language and bin, whatever the number of texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
                totals[lang] = totals.get(lang, 0) + np.bincount(grams(text), minlength=BINS)
        for lang, total in totals.items():
            bins = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(bins)), pa.array(bins), pa.array(total[bins])], names=["lang", "bin", "n"])

    rows = (labelled.where("text is not null and lang is not null").select("text", "lang")
            .mapInArrow(count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), BINS), SMOOTHING)
    np.add.at(counts, (np.searchsorted(languages, rows["lang"]).astype(int), rows["bin"].to_numpy(int)), rows["n"].to_numpy(float))
    return LanguageModel(languages, counts / counts.sum(axis=1, keepdims=True))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` to ``docs`` (needs doc_id and text; returns doc_id and these).

    ``languages`` holds the proportions of the mixture, ``lang_pred`` its largest language and ``score`` that one's
    proportion. A text that is null or has no letter gets ``und``, 0 and no languages.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, languages map<string,double>"
    return docs.select("doc_id", "text").mapInArrow(_identify(docs.sparkSession.sparkContext.broadcast(model)), schema)


def _identify(model) -> Callable:
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.mixture(t) for run in text_slices(batch.column("text").to_pylist()) for t in run]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([next(iter(m), "und") for m in found], pa.string()),
                 pa.array([next(iter(m.values()), 0.0) for m in found], pa.float64()),
                 pa.array([list(m.items()) for m in found], pa.map_(pa.string(), pa.float64()))],
                names=["doc_id", "lang_pred", "score", "languages"])
    return identify


def with_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the main language of each text's mixture in ``lang``, whatever stood there before.

    Texts that have no letter are in no language and are dropped. All columns are kept. A model without languages leaves ``lang`` null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            langs = [next(iter(shared.value.mixture(text)), None) for text in texts]
            at = batch.schema.get_field_index("lang")
            yield batch.set_column(at, batch.schema.field(at), pa.array(langs, batch.schema.field(at).type)).filter(
                pa.array([bool(_LETTER.search(t or "")) for t in texts], pa.bool_()))
    return docs.mapInArrow(keep, fields_of(docs))
