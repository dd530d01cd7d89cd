"""Documents whose sets of word shingles overlap: a chosen-path Jaccard similarity join.

1. Documents with equal shingle sets form one class; only classes go on.
2. A class is embedded as ``COORDINATES`` min-hash tokens. Each run starts from one path that all
   sets share and splits it on sampled tokens: sets follow a token together when they share it. Paths
   still holding more than ``BUCKET`` sets are split again, up to ``DEPTH`` times; smaller ones are
   compared by brute force on a short fingerprint. The number of runs follows from the target recall.
   What is still large after the last split is compared in blocks, whole.
3. Candidate links only group classes. Within each group all pairs are then compared exactly on the
   full shingle sets, block against block, so link counts are exact and no pair of a large group
   of near copies is ever written out.

A pair at the threshold itself is found with at least the target recall, closer pairs more surely.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from parcelgrid.llm.components import connected_components
from parcelgrid.llm.shingles import mixed, shingle_sets
from parcelgrid.llm.storage import fields_of, numbered, renamed, stored

#: Min-hash tokens of a set.
COORDINATES = 64
#: Sets of a path that are compared by brute force in one go.
BUCKET = 512
#: Splits before a large path is compared in blocks.
DEPTH = 3
#: Standard deviations by which an estimated similarity may fall short of the threshold.
SLACK = 3.0
#: Classes of a block in the exact comparison.
BLOCK = 128

_FACTORS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_SKETCH = "key long, n_shingles long, tokens binary"


def runs_for(recall: float) -> int:
    """Runs after which a pair at the threshold shares a path of full depth with this probability."""
    survives = 1.0
    for _ in range(DEPTH):
        survives = 1 - math.exp(-survives)
    return math.ceil(math.log(1 - recall) / math.log(1 - survives))


def similar_documents(docs: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.99) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its group of near copies and its number of links.

    Returns doc_id, class_id (smallest doc_id of all documents reachable by links, itself included), n_links
    (other documents with a Jaccard similarity of at least ``threshold``, equal texts included),
    text_key (equal for equal shingle sets) and kept (true for the document that stands for its group).
    Documents without words (null or empty texts too) link with nothing, are kept, and have a null
    text_key. Repeated doc_ids count as documents of their own; a null doc_id sorts last. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    sketched = stored(docs.select("doc_id", "text").mapInArrow(
        _sketches(width), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_SKETCH}"), "sketches")
    classes = stored(sketched.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.count("key").alias("copies"),
        F.min("tokens").alias("tokens")), "classes")
    groups = connected_components(_candidate_links(classes, threshold, recall))
    members = stored(classes.drop("tokens").join(groups.select(F.col("node").alias("key"), "component"), "key"), "members")
    compared = stored(_exact_links(docs, members, threshold, width), "compared")
    found = connected_components(compared.where("root <> key").select(F.col("key").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    linked = (classes.select("key", "doc_id", "copies").join(found.withColumnRenamed("node", "key"), "key", "left")
              .join(links, "key", "left")
              .withColumn("component", F.coalesce("component", "key")))
    heads = linked.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("head"))
    linked = linked.join(heads, "component").select(
        "key", F.col("head.doc_id").alias("class_id"), F.col("head.key").alias("head_key"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketched.select("doc_id", "key").join(linked, "key", "left").select(
        "doc_id", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.col("key").alias("text_key"),
        (F.col("key").isNull() | F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("key") == F.col("head_key"))).alias("kept"))


def without_near_copies(docs: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.99) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest doc_id.

    All columns are kept. Of repeated rows with that doc_id and text, one stays. Documents without
    words all stay.
    """
    found = stored(similar_documents(docs, threshold, width, recall), "kept")
    heads = found.where("kept").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_head")).distinct()
    ids = found.groupBy(F.col("doc_id").alias("_id")).agg(F.count(F.lit(1)).alias("_rows"), F.max("kept").alias("_kept"))
    own, (doc_id, text) = numbered(docs, "doc_id", "text")
    rows = own.join(ids.where("_kept"), F.col(doc_id).eqNullSafe(F.col("_id"))).drop("_id", "_kept")
    # The texts of a repeated doc_id are told apart by their keys.
    again = rows.where("_rows > 1")
    again = (again.mapInArrow(_with_keys(width, text), fields_of(again, "_key long"))
             .join(heads, F.col(doc_id).eqNullSafe(F.col("_id")) & F.col("_key").eqNullSafe(F.col("_head"))))
    return (renamed(rows.where("_rows = 1"), docs)
            .unionAll(renamed(again.where("_key is not null").dropDuplicates(["_key"]), docs))
            .unionAll(renamed(again.where("_key is null"), docs)))


def _key(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _with_keys(width: int, text: str) -> Callable:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_key(s) for s in shingle_sets(batch.column(text).to_pylist(), width)]
            yield batch.append_column("_key", pa.array(keys, pa.int64()))
    return add


def _sketches(width: int) -> Callable:
    """(doc_id, text) -> key of the shingle set, its size, and one min-hash token per coordinate."""
    def tokens(shingles: np.ndarray) -> bytes:
        least = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
        high = (shingles >> np.uint64(32)).astype(np.uint32)
        low = shingles.astype(np.uint32)
        for at in range(0, len(high), 4096):
            part = (high[at: at + 4096, None] * _FACTORS) ^ (low[at: at + 4096, None] >> np.uint32(7))
            part *= np.uint32(0x85EBCA6B)
            np.minimum(least, part.min(axis=0), out=least)
        return least.tobytes()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, sketches = [], [], []
            for shingles in shingle_sets(batch.column("text").to_pylist(), width):
                keys.append(_key(shingles))
                sizes.append(len(shingles))
                sketches.append(tokens(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())],
                names=["doc_id", "key", "n_shingles", "tokens"])
    return sketch


def _candidate_links(classes: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Links (a, b) that connect all classes whose estimated similarity comes near the threshold."""
    floor = threshold - SLACK * math.sqrt(threshold * (1 - threshold) / COORDINATES)
    starts = F.explode(F.array(*[F.lit(int(x)) for x in mixed(np.arange(1, runs_for(recall) + 1, dtype=np.uint64)).astype(np.int64)]))
    rows = classes.select("key", "tokens", starts.alias("path")).mapInArrow(_split(threshold), "path long, key long, print binary")
    links = None
    for depth in range(1, DEPTH + 1):
        large = stored(rows.groupBy("path").count().where(F.col("count") > BUCKET), "paths")
        small = rows.join(large, "path", "left_anti").withColumn("block", F.lit(0))
        found = _bucket_links(small, floor)
        links = found if links is None else links.unionByName(found)
        if large.isEmpty():
            return links
        rest = rows.join(large, "path")
        if depth < DEPTH:
            rows = stored(rest.select("path", "key").join(classes.select("key", "tokens"), "key")
                          .mapInArrow(_split(threshold), "path long, key long, print binary"), "split")
    return links.unionByName(_bucket_links(_block_pairs(rest, 2 * F.col("count") / BUCKET, "key"), floor))


def _block_pairs(rows: DataFrame, blocks, key: str) -> DataFrame:
    """Each row once for every pair of blocks that its own block is in; ``block`` numbers the pair.

    ``side`` is 0 for rows of the pair's first block, 1 for the second's, and 2 where both are the same.
    """
    n = F.ceil(blocks).cast("long")
    own = F.pmod(F.xxhash64(F.lit(7), F.col(key)), F.col("_n"))
    return (rows.withColumn("_n", F.greatest(n, F.lit(1))).withColumn("_own", own)
            .withColumn("_other", F.explode(F.expr("sequence(0L, _n - 1)")))
            .withColumn("block", F.least("_own", "_other") * F.col("_n") + F.greatest("_own", "_other"))
            .withColumn("side", F.expr("case when _own = _other then 2 when _own < _other then 0 else 1 end"))
            .drop("_n", "_own", "_other", "count"))


def _split(threshold: float) -> Callable:
    """Rows (key, tokens, path) -> the paths that continue over sampled tokens, 1/threshold of them on average."""
    chosen = np.uint64(2**32 / (threshold * COORDINATES))
    places = mixed(np.arange(101, 101 + COORDINATES, dtype=np.uint64))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint32).reshape(-1, COORDINATES)
            paths = batch.column("path").to_numpy().view(np.uint64)
            draw = mixed(paths[:, None] + places)
            row, place = np.nonzero(draw & np.uint64(0xFFFFFFFF) < chosen)
            onward = mixed(draw[row, place] ^ tokens[row, place].astype(np.uint64))
            prints = np.ascontiguousarray((tokens * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8))
            yield pa.RecordBatch.from_arrays(
                [pa.array(onward.view(np.int64)), batch.column("key").take(pa.array(row)),
                 pa.array([prints[i].tobytes() for i in row], pa.binary())], names=["path", "key", "print"])
    return split


def _bucket_links(rows: DataFrame, floor: float) -> DataFrame:
    """Compare all sets of a path (and block) on their fingerprints; a spanning tree of what is alike."""
    return (rows.select("path", "block", "key", "print").repartition("path", "block").sortWithinPartitions("path", "block")
            .mapInArrow(_alike(floor), "a long, b long"))


def _alike(floor: float) -> Callable:
    need = math.floor(floor * COORDINATES)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["path", "block"]):
            keys = table.column("key").to_numpy()
            prints = np.frombuffer(b"".join(table.column("print").to_pylist()), np.uint8).reshape(-1, COORDINATES)
            ends = group_ends(table, ["path", "block"])
            left, right = [], []
            at, step = np.arange(len(keys)), 1
            while len(at := at[at + step < ends[at]]):
                for part in np.array_split(at, len(at) // 100_000 + 1):
                    same = (prints[part] == prints[part + step]).sum(axis=1) >= need
                    left.append(part[same])
                    right.append(part[same] + step)
                step += 1
            roots = spanning_roots(len(keys), np.concatenate([*left, at]), np.concatenate([*right, at]))
            moved = np.flatnonzero(roots != np.arange(len(keys)))
            yield pa.RecordBatch.from_arrays([pa.array(keys[moved]), pa.array(keys[roots[moved]])], names=["a", "b"])
    return compare


def whole_groups(batches: Iterator[pa.RecordBatch], by: list[str], rows: int = 20_000) -> Iterator[pa.Table]:
    """Sorted batches as tables that never part the rows of a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        starts = _starts(table, by)
        if starts[-1]:
            yield table.slice(0, starts[-1])
            held = table.slice(starts[-1]).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _starts(table: pa.Table, by: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for name in by:
        values = table.column(name).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def group_ends(table: pa.Table, by: list[str]) -> np.ndarray:
    """For each row, the place after the last row of its group."""
    bounds = np.append(_starts(table, by), table.num_rows)
    return np.repeat(bounds[1:], np.diff(bounds))


def spanning_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest place that each of ``n`` places reaches over the links left-right."""
    roots = np.arange(n)
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return roots
        np.minimum.at(roots, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (up := roots[roots]).tobytes() != roots.tobytes():
            roots = up


def _exact_links(docs: DataFrame, members: DataFrame, threshold: float, width: int) -> DataFrame:
    """(key, n_links, root) for each class and block pair of its group, from the full shingle sets."""
    # Merge joins at every size: both sides grow with the documents.
    texts = docs.select("doc_id", "text").join(
        members.select(F.col("doc_id").alias("_id"), F.col("key").alias("_key")).hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id")))
    sets = texts.select("text", F.col("_key").alias("key")).mapInArrow(_member_sets(width), "key long, shingles binary")
    sizes = members.groupBy("component").agg(F.count("key").alias("count"))
    grouped = _block_pairs(members.select("key", "component", "copies").join(sizes, "component"),
                           F.when(F.col("count") <= 2 * BLOCK, F.lit(1)).otherwise(F.col("count") / BLOCK), "key")
    return (grouped.hint("merge").join(sets, "key").repartition("component", "block").sortWithinPartitions("component", "block", "key")
            .mapInArrow(_exact(threshold), "key long, n_links long, root long"))


def _member_sets(width: int) -> Callable:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sets = [], []
            for key, shingles in zip(batch.column("key").to_pylist(), shingle_sets(batch.column("text").to_pylist(), width), strict=True):
                if _key(shingles) == key:  # a repeated doc_id brings other texts too
                    keys.append(key)
                    sets.append(shingles.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sets, pa.binary())], names=["key", "shingles"])
    return build


def _exact(threshold: float) -> Callable:
    def common(sets: list[np.ndarray]) -> np.ndarray:
        """Sizes of all pairwise intersections."""
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        _, place = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(place, kind="stable")
        owner, place = owner[order], place[order]
        out, columns = np.zeros((len(sets), len(sets)), np.float64), 16_384
        for low in range(0, int(place[-1]) + 1, columns):
            a, b = np.searchsorted(place, [low, low + columns])
            has = np.zeros((len(sets), columns), np.float32)
            has[owner[a:b], place[a:b] - low] = 1
            out += has @ has.T
        return out

    def links(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, first = np.unique(group.column("key").to_numpy(), return_index=True)  # equal sets of a repeated doc_id
        sets = [np.frombuffer(group.column("shingles")[int(i)].as_py(), np.uint64) for i in first]
        copies, side = group.column("copies").to_numpy()[first], group.column("side").to_numpy()[first]
        shared, sizes = common(sets), np.array([len(s) for s in sets])
        linked = shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-9
        linked &= (side[:, None] != side) | (side[:, None] == 2)
        np.fill_diagonal(linked, False)
        return keys, linked @ copies, keys[spanning_roots(len(keys), *np.nonzero(linked))]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["component", "block"], rows=2_000):
            starts = _starts(table, ["component", "block"])
            found = [links(table.slice(a, b - a)) for a, b in zip(starts, np.append(starts[1:], table.num_rows), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found, strict=True)],
                                             names=["key", "n_links", "root"])
    return compare
