"""Distributed global ranking.

A ``row_number()`` over an unpartitioned window runs in one task. Here the rows
are range-partitioned and sorted by Spark, tagged with a partition-local
sequence, and checkpointed to the cluster's shared checkpoint folder so the
partition layout is fixed; per-partition row counts (one row per partition)
then give each partition its offset. The result is 1-based ranks in the
requested order, computed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from parcelgrid.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def _in_order(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` sorted over range partitions and kept so, with ``_part`` and ``_mid`` (ascending over all rows)."""
    checkpoint_dir(df.sparkSession)
    return (df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
            .withColumn("_part", F.shiftright(F.col("_mid"), 33)))


def _earlier(window_function: Column) -> Column:
    """A window function over all earlier partitions, for frames with one row per partition."""
    return window_function.over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))


def _rank() -> Column:
    return F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1


def global_rank(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` with ``_rank`` (1-based) in the order given by ``order`` (a total order)."""
    tagged = _in_order(df, order)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = F.broadcast(counts.select("_part", F.coalesce(_earlier(F.sum("_n")), F.lit(0)).alias("_offset")))
    return tagged.join(offsets, "_part").withColumn("_rank", _rank()).drop("_mid", "_part", "_offset")


def sequence_within(df: DataFrame, key, order: list[Column], carry: list[str]) -> DataFrame:
    """Number rows within each ``key`` (a column name or a list of them) in ``order`` and
    attach the previous row's ``carry`` columns.

    Adds ``_seq`` (1-based within the key) and ``_prev_<c>`` (NULL for the first
    row of a key). Windows run over the range partitions, never over a key: what
    a partition needs from earlier ones (the row before it, and where its first
    key began) is one row per partition. A key holding a large share of all rows
    is therefore spread over many tasks.
    """
    keys = [key] if isinstance(key, str) else list(key)
    tagged = _in_order(df, [*[F.col(k).asc_nulls_first() for k in keys], *order])
    own = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keys)], *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)])
    parts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.max_by(own, "_mid").alias("_end"))
    parts = F.broadcast(parts.select("_part", F.coalesce(_earlier(F.sum("_n")), F.lit(0)).alias("_offset"),
                                     F.lag("_end").over(Window.orderBy("_part")).alias("_before")))
    here = Window.partitionBy("_part").orderBy("_mid")
    rows = (tagged.join(parts, "_part").withColumn("_rank", _rank())
            .withColumn("_prev", F.coalesce(F.lag(own).over(here), F.col("_before"))))
    same_key = F.col("_prev").isNotNull()
    for i, k in enumerate(keys):
        same_key &= F.col(k).eqNullSafe(F.col(f"_prev.k{i}"))
    rows = rows.withColumn("_start", F.when(~same_key, F.col("_rank")))
    begun = rows.groupBy("_part").agg(F.max("_start").alias("_s"))
    begun = F.broadcast(begun.select("_part", _earlier(F.max("_s")).alias("_begun")))
    first = F.coalesce(F.max("_start").over(here), F.col("_begun"))
    out = rows.join(begun, "_part").withColumn("_seq", F.col("_rank") - first + 1)
    for i, c in enumerate(carry):
        out = out.withColumn(f"_prev_{c}", F.when(F.col("_start").isNull(), F.col(f"_prev.c{i}")))
    return out.drop("_mid", "_part", "_offset", "_before", "_prev", "_start", "_begun")
