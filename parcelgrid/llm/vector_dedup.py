"""Near-duplicate vectors by cosine, over one navigable graph per shard.

Equal vectors form one class first. Each class goes to a shard by its hash; every shard's graph is built once and kept as a file
in the shared folder. All classes then query all shards, in blocks. Pairs that the graphs find are checked in double precision; a block
hands on its link counts and only those links that hold its components together, however large a group is.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from parcelgrid.llm.components import connected_components
from parcelgrid.llm.jaccard_join import spanning_roots
from parcelgrid.llm.storage import file_system, stored
from parcelgrid.llm.vector_graph import TOGETHER, VectorGraph
from parcelgrid.session import shared_work_dir

#: Vectors of a shard, and the fewest shards.
SHARD_ROWS, LEAST_SHARDS = 200_000, 8
#: Vectors that query a shard in one task.
BLOCK_ROWS = 50_000
#: Share of its brute-force links that a query must find in each graph, on average over a sample.
RECALL = 0.995
#: About how many vectors of all shards test the graphs of the other shards.
GUESTS = 1024


def similar_vectors(vectors: DataFrame, floor: float = 0.95) -> DataFrame:
    """Links between all rows of ``vectors`` (vec_id, embedding) with a cosine of at least ``floor``.

    One row per row: vec_id, n_links (other vectors linked directly, equal ones included), component_id (smallest vec_id
    reachable by links) and kept (vec_id = component_id). Vectors that are null, empty or zero, or hold a null or
    non-finite number, link with nothing. A shorter vector counts as filled up with zeros. Repeated rows are vectors of their own;
    a null vec_id sorts last. Other columns are ignored.
    """
    usable = all_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding", F.when(usable, F.xxhash64("embedding")).alias("key"))
    classes = stored(rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("vec_id"), F.count("key").alias("copies"), F.first("embedding").alias("embedding")), "vectors")
    size = classes.agg(F.count("key"), F.max(F.size("embedding"))).first()
    shards = max(LEAST_SHARDS, math.ceil(size[0] / SHARD_ROWS))
    blocks = max(1, math.ceil(size[0] / BLOCK_ROWS))
    folder = shared_work_dir(vectors.sparkSession, "graphs")
    homes = classes.withColumn("home", F.pmod(F.xxhash64("key", F.lit(1)), F.lit(shards)).cast("int"))
    guests = (homes.where(F.pmod(F.xxhash64("key", F.lit(3)), F.lit(math.ceil(size[0] / GUESTS) or 1)) == 0)
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home"))
    files = stored(homes.withColumn("shard", F.col("home")).unionByName(guests)
                   .groupBy("shard").applyInArrow(_build(folder, size[1] or 0, floor), "shard int, file string"), "shards")
    graphs = F.explode(F.array(*[F.lit(r.file) for r in files.orderBy("shard").select("file").toLocalIterator()] or [F.lit("")]))
    queries = (classes.select("key", "copies", "embedding", F.pmod(F.xxhash64("key", F.lit(2)), F.lit(blocks)).alias("block"), graphs.alias("file"))
               .repartition(shards * blocks, "file", "block").sortWithinPartitions("file"))
    found = stored(queries.mapInArrow(_query(folder, size[1] or 0, floor), "key long, n_links long, root long"), "found")
    groups = connected_components(found.where("root <> key").select(F.col("key").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    linked = (classes.select("key", "vec_id", "copies").join(links, "key", "left").join(groups.withColumnRenamed("node", "key"), "key", "left")
              .withColumn("component", F.coalesce("component", "key")))
    heads = linked.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    linked = linked.join(heads, "component").select("key", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.select("vec_id", "key").join(linked, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def all_finite(vector: str) -> Column:
    """Whether a vector holds neither null nor a non-finite number. Null for null."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def padded_rows(lists: pa.Array, dimensions: int) -> np.ndarray:
    """A column of lists of numbers as rows of doubles, filled up with zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), dimensions))
    out[np.arange(dimensions) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _unit(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # squares of very large or small numbers stay finite
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build(folder: str, dimensions: int, floor: float) -> Callable:
    """Build the graph of a shard, widen its beam until it finds enough, and write it with its keys and copies.

    Vectors whose home is another shard only test the graph.
    """
    def build(table: pa.Table) -> pa.Table:
        at_home = pc.equal(table.column("home"), table.column("shard"))
        guests, table = table.filter(pc.invert(at_home)).combine_chunks(), table.filter(at_home).combine_chunks()
        if not len(table):
            return pa.table({"shard": pa.array([], pa.int32()), "file": pa.array([], pa.string())})
        order = np.random.default_rng(1).permutation(np.argsort(table.column("key").to_numpy()))
        exact = _unit(padded_rows(table.column("embedding").combine_chunks(), dimensions))[order]
        graph = VectorGraph(exact.astype(np.float32))
        others = _unit(padded_rows(guests.column("embedding").combine_chunks(), dimensions)).astype(np.float32) if len(guests) else None
        graph.widen(floor, RECALL, others)
        store, path = file_system(folder)
        store.create_dir(path)
        name = uuid.uuid4().hex
        with store.open_output_stream(f"{path}/{name}") as out:
            np.save(out, table.column("key").to_numpy()[order])
            np.save(out, table.column("copies").to_numpy()[order])
            np.save(out, exact)
            out.write(graph.save())
        return pa.table({"shard": table.column("shard").slice(0, 1), "file": [name]})
    return build


def _query(folder: str, dimensions: int, floor: float) -> Callable:
    def links(batch: pa.RecordBatch, keys: np.ndarray, copies: np.ndarray, exact: np.ndarray, graph: VectorGraph) -> tuple[np.ndarray, ...]:
        """(key, links, root) of all classes that the batch's links touch."""
        own = batch.column("key").to_numpy()
        queries = _unit(padded_rows(batch.column("embedding"), dimensions))
        counts = np.zeros(len(own), np.int64)
        touched = roots = np.zeros(0, np.int64)
        for q, at in graph.within(queries.astype(np.float32), floor - 1e-5):
            near = np.concatenate([np.einsum("ij,ij->i", queries[q[i: i + 50_000]], exact[at[i: i + 50_000]]) for i in range(0, len(q), 50_000)])
            true = (near >= floor) & (own[q] != keys[at])
            q, at = q[true], at[true]
            np.add.at(counts, q, copies[at])
            ends, place = np.unique(np.concatenate([touched, own[q], roots, keys[at]]), return_inverse=True)
            touched, roots = ends, ends[spanning_roots(len(ends), *np.split(place, 2))]
        linked = counts > 0
        totals = np.zeros(len(touched), np.int64)
        totals[np.searchsorted(touched, own[linked])] = counts[linked]
        return touched, totals, roots

    def query(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        name, held = None, None
        for batch in batches:
            files = batch.column("file").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(files[1:] != files[:-1]) + 1
            for a, b in zip([0, *cuts], [*cuts, len(files)], strict=True):
                if a < b and files[a] != name:
                    name = files[a]
                    with store.open_input_stream(f"{path}/{name}") as source:
                        data = BytesIO(source.read())
                    held = (np.load(data), np.load(data), np.load(data), VectorGraph.load(data.read()))
                for at in range(int(a), int(b), TOGETHER):
                    found = links(batch.slice(at, min(TOGETHER, int(b) - at)), *held)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["key", "n_links", "root"])
    return query
