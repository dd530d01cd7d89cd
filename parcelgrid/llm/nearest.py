"""Nearest vectors by inner product, over neighbour graphs that improve by looking at neighbours of neighbours.

Equal vectors form one class. Each class goes to a shard by its hash, and the shard's vectors are kept as a file in the shared folder. Every
vector starts with neighbours from random splits of its shard. Then each turn is a join: the neighbour lists of a vector's neighbours, and of those
that chose it, are sent to where it stands, and it keeps the nearest vectors that they name. When hardly any list changes, queries
search each shard's graph greedily, with a beam that was widened until a sample of searches found what brute force finds.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from parcelgrid.llm.storage import file_system, stored
from parcelgrid.llm.vector_dedup import all_finite, padded_rows
from parcelgrid.session import shared_work_dir

#: Numbers in a shard's vectors, tasks that improve its lists, and queries that search a shard in one task.
SHARD, PARTS, BLOCK = 1 << 23, 8, 512
#: Neighbours of a vector, and how many of those that chose it a search follows too.
NEIGHBOURS, CHOSEN_BY = 20, 24
#: Random splits at the start, and vectors of their smallest parts.
SPLITS, LEAF = 4, 64
#: Turns end when fewer than this share of all neighbours change, or after so many: a wider beam then costs less than better lists.
SETTLED, TURNS = 0.05, 3
#: Share of the true nearest vectors that searches must find in each shard, on average over a sample of this size.
RECALL, SAMPLE = 0.97, 256
#: Pairs that are scored at a time, and queries searched together.
PAIRS, TOGETHER = 1 << 19, 128

_LISTS = "part int, node int, near array<int>, sims array<float>"


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) with the largest inner product with each query, itself left out.

    One row per pair: query_id, rank (from 1, equal scores by vec_id), vec_id and score (in double precision). All rows are searched; the
    graphs find nearly all true neighbours (``RECALL``). A query has fewer rows only if there are fewer vectors. Rows whose vector is null, empty or zero,
    or holds a null or non-finite number, and rows without a vec_id take no part. A shorter vector counts as filled up with zeros. Of
    rows with the same vec_id, the one with the smallest vector counts. An empty table gives no row. Other columns are ignored.
    """
    usable = vectors.where(all_finite("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    rows = stored(usable.groupBy("vec_id").agg(F.min(F.struct("embedding", is_query.alias("is_query"))).alias("row")).select("vec_id", "row.*"), "vectors")
    # Of equal vectors, no query can want more than the k + 1 smallest ids.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    classes = (rows.select("vec_id", "embedding").withColumn("nth", F.row_number().over(copies)).where(F.col("nth") <= k + 1)
               .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    count, size = rows.agg(F.count("vec_id"), F.max(F.size("embedding"))).first()
    size = size or 1
    shards = max(1, math.ceil(count * size / SHARD))
    folder = shared_work_dir(vectors.sparkSession, "graphs")
    kind = vectors.schema["vec_id"].dataType.simpleString()

    lists = stored(classes.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
                   .groupBy("shard").applyInArrow(_start(folder, size), _LISTS), "neighbours")
    for _ in range(TURNS):
        lists, before = stored(_turn(lists, folder), "neighbours"), lists
        if _changed(before, lists) < SETTLED:
            break
    files = stored(lists.withColumn("shard", F.expr(f"part div {PARTS}").cast("int")).groupBy("shard").applyInArrow(_finish(folder, k), "file string"), "graphs")

    blocks = max(1, math.ceil(rows.where("is_query").count() / BLOCK))
    graphs = F.explode(F.array(*[F.lit(r.file) for r in files.toLocalIterator()] or [F.lit("")])).alias("file")
    queries = rows.where("is_query").select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), graphs)
    queries = queries.repartition(shards * blocks, "file", "block").sortWithinPartitions("file")
    found = queries.mapInArrow(_search(folder, size, k), f"query_id {kind}, vec_id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def _turn(lists: DataFrame, folder: str) -> DataFrame:
    """Send each vector's list to all vectors that are in it or that hold it, and let these take the nearest from what they get."""
    links = lists.select("part", "node", F.explode("near").alias("other"))
    own_part = F.expr(f"part div {PARTS} * {PARTS} + other % {PARTS}").cast("int")
    wanted = links.select(F.col("part").alias("to"), own_part.alias("part"), F.col("other").alias("node"))
    offered = links.select(own_part.alias("to"), "part", "node")
    sent = wanted.unionByName(offered).distinct().join(lists.select("part", "node", "near"), ["part", "node"]).select("to", F.col("node").alias("known"), F.col("near").alias("list"))
    return lists.groupBy("part").cogroup(sent.groupBy("to")).applyInArrow(_improve(folder), _LISTS)


def _changed(before: DataFrame, after: DataFrame) -> float:
    both = before.select("part", "node", F.col("near").alias("old")).join(after, ["part", "node"])
    new, of = both.agg(F.sum(F.size(F.array_except("near", "old"))), F.sum(F.size("near"))).first()
    return (new or 0) / (of or 1)


def _write(folder: str, name: str, *arrays: np.ndarray) -> None:
    store, path = file_system(folder)
    store.create_dir(path)
    with store.open_output_stream(f"{path}/{name}") as out:
        for array in arrays:
            np.save(out, array)


@lru_cache(maxsize=2)
def _read(folder: str, name: str, count: int) -> tuple[np.ndarray, ...]:
    store, path = file_system(folder)
    with store.open_input_stream(f"{path}/{name}") as source:
        data = BytesIO(source.read())
    return tuple(np.load(data) for _ in range(count))


def _flat(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more dimension that gives all the same length, so that nearest by angle is nearest by inner product."""
    vectors = vectors / np.abs(vectors).max()
    square = np.einsum("ij,ij->i", vectors, vectors)
    return (np.column_stack([vectors, np.sqrt(square.max() - square)]) / np.sqrt(square.max())).astype(np.float32)


def _start(folder: str, size: int) -> Callable:
    """Write a shard's vectors and ids, and give each vector its nearest ones in small parts of random splits."""
    def start(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        shard = table.column("shard")[0].as_py()
        exact, ids = padded_rows(table.column("embedding").combine_chunks(), size), table.column("ids").combine_chunks()
        flat = _flat(exact)
        ends = np.append(0, np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False)))
        _write(folder, f"vectors-{shard}", flat)
        _write(folder, f"exact-{shard}", exact, ends, ids.flatten().to_numpy(zero_copy_only=False))
        near = np.full((len(flat), NEIGHBOURS), -1, np.int32)
        sims = np.full((len(flat), NEIGHBOURS), -2, np.float32)
        draw = np.random.default_rng(7)
        for _ in range(SPLITS):
            for leaf in _leaves(flat, draw):
                found = flat[leaf] @ flat[leaf].T
                np.fill_diagonal(found, -2)
                near[leaf], sims[leaf] = _nearest(np.hstack([near[leaf], np.broadcast_to(leaf, found.shape)]), np.hstack([sims[leaf], found]))
        return _as_lists(np.arange(len(flat)), near, sims, shard)
    return start


def _leaves(vectors: np.ndarray, draw: np.random.Generator) -> list[np.ndarray]:
    leaves = [draw.permutation(len(vectors)).astype(np.int32)]
    while len(leaves[0]) > LEAF:
        directions = draw.normal(size=(len(leaves), vectors.shape[1])).astype(np.float32)
        halves = ((leaf, np.argpartition(vectors[leaf] @ d, len(leaf) // 2)) for leaf, d in zip(leaves, directions, strict=True))
        leaves = [part for leaf, order in halves for part in (leaf[order[: len(leaf) // 2]], leaf[order[len(leaf) // 2:]])]
    return leaves


def _nearest(places: np.ndarray, sims: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``NEIGHBOURS`` nearest different ones of each row."""
    order = np.lexsort((places, -sims), axis=1)[:, : 2 * NEIGHBOURS * SPLITS]
    places, sims = np.take_along_axis(places, order, 1), np.take_along_axis(sims, order, 1)
    again = np.zeros(places.shape, bool)
    again[:, 1:] = places[:, 1:] == places[:, :-1]
    order = np.argsort(np.where(again, 2, -sims), axis=1, kind="stable")[:, :NEIGHBOURS]
    return np.take_along_axis(places, order, 1), np.where(np.take_along_axis(again, order, 1), -2, np.take_along_axis(sims, order, 1))


def _as_lists(nodes: np.ndarray, near: np.ndarray, sims: np.ndarray, shard: int) -> pa.Table:
    real = sims > -2
    ends = pa.array(np.append(0, np.cumsum(real.sum(axis=1))).astype(np.int32))
    return pa.table({"part": (shard * PARTS + nodes % PARTS).astype(np.int32), "node": nodes.astype(np.int32),
                     "near": pa.ListArray.from_arrays(ends, pa.array(near[real].astype(np.int32))),
                     "sims": pa.ListArray.from_arrays(ends, pa.array(sims[real].astype(np.float32)))})


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of stretches that begin at ``starts``."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _improve(folder: str) -> Callable:
    def improve(own: pa.Table, sent: pa.Table) -> pa.Table:
        if not len(own):
            return own
        own, sent = own.combine_chunks(), sent.combine_chunks()
        shard = own.column("part")[0].as_py() // PARTS
        flat, = _read(folder, f"vectors-{shard}", 1)
        nodes = own.column("node").to_numpy()
        known, lists = sent.column("known").to_numpy(), sent.column("list").combine_chunks()
        sizes, near = lists.value_lengths().to_numpy(zero_copy_only=False), lists.flatten().to_numpy()
        starts = np.cumsum(sizes) - sizes
        row_of, list_of = np.full(len(flat), -1), np.full(len(flat), -1)
        row_of[nodes], list_of[known] = np.arange(len(nodes)), np.arange(len(known))

        held = own.column("near").combine_chunks()
        chooser, chosen = np.repeat(np.arange(len(nodes)), held.value_lengths().to_numpy(zero_copy_only=False)), held.flatten().to_numpy()
        by_row, by_node = row_of[near], np.repeat(known, sizes)
        rows, through = np.concatenate([chooser, by_row[by_row >= 0]]), np.concatenate([chosen, by_node[by_row >= 0]])
        place = _spread(np.zeros(len(nodes), np.int64), held.value_lengths().to_numpy(zero_copy_only=False))
        near_now, sims_now = np.full((len(nodes), NEIGHBOURS), -1, np.int32), np.full((len(nodes), NEIGHBOURS), -2, np.float32)
        near_now[chooser, place], sims_now[chooser, place] = chosen, own.column("sims").combine_chunks().flatten().to_numpy()
        worst = sims_now.min(axis=1)
        reach = np.cumsum(sizes[list_of[through]])
        cuts = [0, *(np.searchsorted(reach, np.arange(PAIRS, reach[-1] if len(reach) else 0, PAIRS)) + 1), len(rows)]
        better = [np.zeros((3, 0))]
        for a, b in zip(cuts, cuts[1:], strict=False):  # about PAIRS candidates at a time
            of = list_of[through[a: b]]
            r = np.concatenate([rows[a: b], np.repeat(rows[a: b], sizes[of])])
            u = np.concatenate([through[a: b], near[_spread(starts[of], sizes[of])]])
            value = np.einsum("ij,ij->i", flat[nodes[r]], flat[u])
            kept = (value > worst[r]) & (nodes[r] != u)
            better.append(np.unique(np.stack([r[kept], -value[kept], u[kept]]), axis=1))
        r, value, u = np.unique(np.hstack([np.stack([chooser, -sims_now[chooser, place], chosen]), *better]), axis=1)
        r = r.astype(np.int64)
        rank = np.arange(len(r)) - np.searchsorted(r, r)
        kept = rank < NEIGHBOURS
        near_now[r[kept], rank[kept]], sims_now[r[kept], rank[kept]] = u[kept], -value[kept]
        return _as_lists(nodes, near_now, sims_now, shard)
    return improve


def _finish(folder: str, k: int) -> Callable:
    """Write a shard's graph with the links of both directions, and the beam that its searches need."""
    def finish(table: pa.Table) -> pa.Table:
        table = table.sort_by("node").combine_chunks()
        shard, lists = table.column("shard")[0].as_py(), table.column("near").combine_chunks()
        flat, = _read(folder, f"vectors-{shard}", 1)
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        links = np.full((len(flat), NEIGHBOURS + CHOSEN_BY), -1, np.int32)
        source, place = np.repeat(np.arange(len(flat)), sizes), _spread(np.zeros(len(flat), np.int64), sizes)
        target = lists.flatten().to_numpy()
        links[source, place] = target
        order = np.lexsort((place, target))  # of those that chose a vector, the ones it is nearest to
        source, target = source[order], target[order]
        rank = np.arange(len(target)) - np.searchsorted(target, target)
        links[target[rank < CHOSEN_BY], NEIGHBOURS + rank[rank < CHOSEN_BY]] = source[rank < CHOSEN_BY]

        sample = np.random.default_rng(5).permutation(len(flat))[:SAMPLE]
        wanted = min(k, len(flat))
        true = np.concatenate([np.argpartition(-(flat[sample[i: i + 32]] @ flat.T), wanted - 1, axis=1)[:, :wanted] for i in range(0, len(sample), 32)])
        beam = 4 * k
        while beam < len(flat):
            found = np.concatenate([greedy_search(flat, links, flat[sample[i: i + TOGETHER]], beam)[0] for i in range(0, len(sample), TOGETHER)])
            if np.mean([len(np.intersect1d(f, t)) for f, t in zip(found, true, strict=True)]) >= RECALL * wanted:
                break
            beam *= 2
        name = f"graph-{uuid.uuid4().hex}"
        exact = _read(folder, f"exact-{shard}", 3)
        _write(folder, name, flat, links, np.array(beam), *exact)
        return pa.table({"file": [name]})
    return finish


def greedy_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and similarities of up to ``beam`` vectors for each query: from the best of a few, follow links from the nearest ones on."""
    rows, beam = np.arange(len(queries))[:, None], min(beam, len(vectors))
    entries = np.unique(np.linspace(0, len(vectors) - 1, max(2 * beam, len(vectors) // 64)).astype(np.int64))
    sims = queries @ vectors[entries].T
    top = np.argpartition(-sims, min(beam, len(entries)) - 1, axis=1)[:, :beam]
    places, sims = entries[top], np.take_along_axis(sims, top, 1)
    seen = np.zeros((len(queries), len(vectors) + 1), bool)  # the last column stands for no link
    seen[:, -1] = True
    seen[rows, places] = True
    waiting = np.ones(places.shape, bool)
    while waiting.any():
        best = np.argpartition(np.where(waiting, -sims, 2), min(16, sims.shape[1]) - 1, axis=1)[:, :16]
        live = np.take_along_axis(waiting, best, 1)
        np.put_along_axis(waiting, best, False, 1)
        near = np.where(live[:, :, None], links[np.take_along_axis(places, best, 1)], -1).reshape(len(queries), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        q, c = np.nonzero(~seen[rows, near])
        seen[rows, near] = True
        more = np.full(near.shape, -2, np.float32)
        more[q, c] = np.einsum("ij,ij->i", vectors[near[q, c]], queries[q])
        places, sims, waiting = np.hstack([places, near]), np.hstack([sims, more]), np.hstack([waiting, more > -2])
        top = np.argpartition(-sims, beam - 1, axis=1)[:, :beam]
        places, sims, waiting = (np.take_along_axis(a, top, 1) for a in (places, sims, waiting))
    return places, sims


def _search(folder: str, size: int, k: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = batch.column("file").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(files[1:] != files[:-1]) + 1
            for a, b in zip([0, *cuts], [*cuts, len(files)], strict=True):
                if a < b:
                    held = _read(folder, files[a], 6)
                    for at in range(int(a), int(b), TOGETHER):
                        yield _found(batch.slice(at, min(TOGETHER, int(b) - at)), held, size, k)
    return search


def _found(batch: pa.RecordBatch, held: tuple[np.ndarray, ...], size: int, k: int) -> pa.RecordBatch:
    """The nearest ids for some queries: of k + 1 classes, since a query's own may be one of them and hold no other id."""
    flat, links, beam, exact, ends, ids = held
    queries = padded_rows(batch.column("embedding"), size)
    unit = queries / np.abs(queries).max(axis=1, keepdims=True)
    unit = np.pad(unit / np.linalg.norm(unit, axis=1, keepdims=True), ((0, 0), (0, 1))).astype(np.float32)
    places, sims = greedy_search(flat, links, unit, int(beam))
    q, c = np.nonzero(sims > -2)
    at = places[q, c]
    score = np.einsum("ij,ij->i", queries[q], exact[at])
    order = np.lexsort((ids[ends[at]], -score, q))
    q, at, score = q[order], at[order], score[order]
    kept = np.arange(len(q)) - np.searchsorted(q, q) <= k
    q, at, score = q[kept], at[kept], score[kept]
    copies = ends[at + 1] - ends[at]
    own = batch.column("vec_id")
    q, found = np.repeat(q, copies), ids[_spread(ends[at], copies)]
    other = own.to_numpy(zero_copy_only=False)[q] != found
    return pa.RecordBatch.from_arrays([own.take(pa.array(q[other])), pa.array(found[other], own.type), pa.array(np.repeat(score, copies)[other])],
                                      names=["query_id", "vec_id", "score"])
