"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Scores are inner products of whole numbers and must be exact, while matrix products are fastest in single precision. So
vectors are multiplied modulo several small primes, where every product and sum stays below 2**24 and single precision is exact,
and the Chinese remainder theorem gives the signed score back. Anchors are read from a table in the shared folder, some at a time,
by tasks that each hold one block of all rows; only the best few of a block leave its task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, Window, functions as F

from parcelgrid.llm.storage import file_system
from parcelgrid.llm.vector_dedup import all_finite, padded_rows
from parcelgrid.session import shared_work_dir

#: Dimensions that are summed before the next reduction: residues are at most 255 from zero, and 256 * 255**2 < 2**24.
TOGETHER = 256
#: The largest primes below 512. All eight tell scores of 64 bits apart.
PRIMES = (509, 503, 499, 491, 487, 479, 467, 463)
#: Numbers in a block of rows, and scores that are worked on at a time.
BLOCK, SCORES = 1 << 22, 1 << 22
#: Anchors that are read at a time.
ANCHORS = 512

_NONE = np.iinfo(np.int64).min


def primes_for(bound: int) -> tuple[int, ...]:
    """The fewest of ``PRIMES`` that tell all scores from ``-bound`` to ``bound`` apart."""
    for k in range(1, len(PRIMES) + 1):
        if prod(PRIMES[:k]) > 2 * bound:
            return PRIMES[:k]
    raise ValueError("the vectors hold numbers so large that their scores may not fit into 64 bits")


def residues(matrix: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """A matrix of whole numbers modulo each prime, as the remainders nearest to zero."""
    return [_centred(np.remainder(matrix, p), p).astype(np.float32) for p in primes]


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    return values - prime * (values > prime // 2)


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Inner products of all rows of two matrices that are given by their residues."""
    digits: list[np.ndarray] = []
    total, weight = np.zeros((len(left[0]), len(right[0])), np.int64), 1
    for a, b, p in zip(left, right, primes, strict=True):
        rest = np.zeros(total.shape, np.int32)
        for at in range(0, a.shape[1], TOGETHER):
            rest += np.remainder(a[:, at: at + TOGETHER] @ b[:, at: at + TOGETHER].T, np.float32(p)).astype(np.int32)
        # Mixed radix: take off the digits found so far, and divide by their primes.
        for digit, q in zip(digits, primes, strict=False):
            rest = (rest - digit) % p * pow(q, -1, p)
        digits.append(_centred(rest % p, p))
        total += digits[-1] * np.int64(weight)
        weight *= p
    return total


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest scores of each row; of equal scores, those in the first columns. ``_NONE`` never counts."""
    floor = np.partition(scores, -k, axis=1)[:, -k, None] if scores.shape[1] > k else _NONE
    row, column = np.nonzero((scores >= floor) & (scores > _NONE))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], column[rank < k]


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor of ``vectors`` (vec_id, embedding, label) and each of its positives, the best rows of another label.

    A component x counts as floor(scale * x), in double precision; a score is the inner product with the anchor. An anchor's positives are the
    ``positives`` highest-scoring other rows of its label. A negative's score lies between ``low`` and ``high`` percent of the
    positive's. Higher scores come first, then smaller ids.

    One row per triple: anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Rows with a null vec_id,
    label or vector, or with a null or non-finite component, take no part. A shorter vector counts as filled up with zeros. Of rows with
    the same vec_id, only the one with the smallest label and vector counts. An anchor without positives or negatives, and an empty table, give
    no row. Other columns are ignored. Scores that may pass 64 bits raise an error.
    """
    usable = vectors.where(all_finite("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    rows, size, most = usable.agg(F.count("vec_id"), F.max(F.size("embedding")), F.max(F.array_max(F.transform("embedding", F.abs)))).first()
    size = size or 0
    bound = size * (int(scale * float(most or 0)) + 1) ** 2 if (most or 0) < 2.0 ** 40 else 1 << 80
    primes = primes_for(max(1, bound))
    parts = max(1, -(-rows * size // BLOCK))
    row = F.struct("label", "embedding", is_anchor.alias("is_anchor"))
    usable = (usable.repartition(parts, "vec_id").groupBy("vec_id").agg(F.min(row).alias("row")).select("vec_id", "row.*"))

    anchors = usable.where("is_anchor").select("vec_id", "label", "embedding")
    scan = _Scan(size, scale, primes)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = usable.mapInArrow(scan.over(_kept(anchors, "anchors"), _positives(positives)), f"anchor_id {kind}, positive_id {kind}, positive_score long")
    chosen = _first(found, ["anchor_id"], "positive_score", "positive_id", positives)
    chosen = chosen.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("chosen"))
    chosen = anchors.join(chosen, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "label", "embedding", F.col("chosen.positive_id").alias("positive_id"), F.col("chosen.positive_score").alias("positive_score"))
    found = usable.mapInArrow(scan.over(_kept(chosen, "positives"), _negatives(negatives, low, high)),
                              f"anchor_id {kind}, positive_id {kind}, positive_score long, negative_id {kind}, negative_score long")
    return _first(found, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _kept(anchors: DataFrame, purpose: str) -> str:
    """The folder of a table that tasks read directly."""
    folder = shared_work_dir(anchors.sparkSession, purpose)
    anchors.write.parquet(folder)
    return folder


def _first(found: DataFrame, group: list[str], score: str, row_id: str, k: int) -> DataFrame:
    """The best ``k`` rows of each group over all blocks, numbered by ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), row_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


class _Scan:
    """Scores a table of anchors against all rows, one block of rows and some anchors at a time."""

    def __init__(self, size: int, scale: int, primes: tuple[int, ...]):
        self.size, self.scale, self.primes = size, scale, primes

    def _residues(self, vectors: pa.Array) -> list[np.ndarray]:
        return residues(np.floor(self.scale * padded_rows(vectors, self.size)), self.primes)

    def over(self, folder: str, choose: Callable) -> Callable:
        """``choose`` gets some anchors, their scores and whether a row has their label, and gives columns and the places of the rows chosen."""
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _blocks(batches, max(1, BLOCK // max(1, self.size))):
                block = block.sort_by("vec_id").combine_chunks()
                ids, own = block.column("vec_id").combine_chunks(), self._residues(block.column("embedding").combine_chunks())
                labels = block.column("label").to_numpy()
                store, path = file_system(folder)
                for some in ds.dataset(path, filesystem=store, format="parquet").to_batches(batch_size=ANCHORS):
                    step = max(1, SCORES // len(block))
                    for at in range(0, len(some), step):
                        anchors = some.slice(at, step)
                        scores = exact_scores(self._residues(anchors.column("embedding")), own, self.primes)
                        same = anchors.column("label").to_numpy()[:, None] == labels
                        itself = anchors.column("vec_id").to_numpy()[:, None] == ids.to_numpy()
                        columns, chosen, value = choose(anchors, np.where(itself, _NONE, scores), same)
                        if len(chosen):
                            out = [*columns, ids.take(pa.array(chosen)), pa.array(value)]
                            yield pa.RecordBatch.from_arrays(out, names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
                                                             if len(out) > 3 else ["anchor_id", "positive_id", "positive_score"])
        return scan


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def _positives(k: int) -> Callable:
    def choose(anchors: pa.RecordBatch, scores: np.ndarray, same: np.ndarray) -> tuple:
        row, column = _best(np.where(same, scores, _NONE), k)
        return [anchors.column("vec_id").take(pa.array(row))], column, scores[row, column]
    return choose


def _negatives(k: int, low: int, high: int) -> Callable:
    def share(score: np.ndarray, percent: int) -> np.ndarray:
        """floor(score * percent / 100), without passing 64 bits."""
        return score // 100 * percent + score % 100 * percent // 100

    def choose(anchors: pa.RecordBatch, scores: np.ndarray, same: np.ndarray) -> tuple:
        lists = anchors.column("positive_id")
        counts = lists.value_lengths().to_numpy(zero_copy_only=False)
        starts, ids, values = np.cumsum(counts) - counts, lists.flatten(), anchors.column("positive_score").flatten().to_numpy()
        scores = np.where(same, _NONE, scores)
        rows, places, columns = [], [], []
        for nth in range(counts.max(initial=0)):
            own = np.flatnonzero(counts > nth)
            place = starts[own] + nth
            least, most = -share(-values[place], low), share(values[place], high)
            some = scores[own]
            row, column = _best(np.where((some >= least[:, None]) & (some <= most[:, None]), some, _NONE), k)
            rows.append(own[row])
            places.append(place[row])
            columns.append(column)
        row, place, column = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (rows, places, columns))
        return [anchors.column("vec_id").take(pa.array(row)), ids.take(pa.array(place)), pa.array(values[place])], column, scores[row, column]
    return choose
