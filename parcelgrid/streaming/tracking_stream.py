"""The tracking job as a stream: each order's current normalized event, across micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from parcelgrid.operators.events import tracking_outcomes
from parcelgrid.operators.tracking_rows import TRACKING_COLUMNS, all_tracking_rows
from parcelgrid.streaming.common import append_epoch, read_epochs, read_stream, run
from parcelgrid.streaming.versions import newest_per_key

STATE_COLUMNS = ["marketplace_order_id", "reason", "_raw_marketplace", "_raw_company_id"] + TRACKING_COLUMNS[1:]


def start_tracking_sync_stream(spark: SparkSession, log_location: str, tenants: DataFrame, rules: DataFrame,
                               out_dir: str, checkpoint: str, trigger: str = "availableNow",
                               max_files_per_trigger: int | None = None):
    """Per micro-batch: the touched orders' newest versions → tracking rules → one state row per order.

    A state row is the order's event (``reason`` NULL), its reject reason, or a
    tombstone (``reason`` 'no_event') when the newest version yields no tracking row.
    """
    stream = read_stream(spark, log_location, "orders_enriched", max_files_per_trigger)
    newest = newest_per_key(stream, "marketplace_order_id", "processed_at", ["loaded_at"])

    def sink(batch: DataFrame, epoch: int) -> None:
        append_tracking_state(batch, tenants, rules, out_dir, epoch)

    writer = newest.writeStream.outputMode("update").foreachBatch(sink)
    return run(writer, checkpoint, trigger)


def append_tracking_state(batch: DataFrame, tenants: DataFrame, rules: DataFrame, out_dir: str, epoch: int) -> None:
    """Append one state row per order of a micro-batch of newest versions."""
    rows = all_tracking_rows(None, latest=batch, keep_helpers=True)
    out = tracking_outcomes(rows, tenants, rules).select(
        "marketplace_order_id", "reason", "_raw_marketplace", "_raw_company_id", *TRACKING_COLUMNS[1:])
    touched = batch.select("marketplace_order_id").distinct()
    emitted = out.select(F.col("marketplace_order_id").alias("_emitted"))
    silent = touched.join(emitted, F.col("marketplace_order_id").eqNullSafe(F.col("_emitted")), "left_anti")
    tomb = silent.select("marketplace_order_id", F.lit("no_event").alias("reason"),
                         *[F.lit(None).cast("string").alias(c) for c in STATE_COLUMNS[2:]])
    tomb = tomb.select(*[F.col(c) if c in ("marketplace_order_id", "reason") else F.col(c).cast(out.schema[c].dataType)
                         for c in STATE_COLUMNS])
    append_epoch(out.unionByName(tomb), out_dir, epoch)


def _current(spark: SparkSession, out_dir: str) -> DataFrame | None:
    rows = read_epochs(spark, out_dir)
    if rows is None:
        return None
    pick = F.struct("_epoch", *STATE_COLUMNS[1:])
    return rows.groupBy("marketplace_order_id").agg(F.max(pick).alias("_s")).select("marketplace_order_id", "_s.*")


def read_tracking_events(spark: SparkSession, out_dir: str) -> DataFrame:
    cur = _current(spark, out_dir)
    if cur is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in TRACKING_COLUMNS))
    return cur.where(F.col("reason").isNull()).select(*TRACKING_COLUMNS)


def read_tracking_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    cur = _current(spark, out_dir)
    if cur is None:
        return spark.createDataFrame([], "marketplace_order_id string, marketplace string, company_id string, reason string")
    return cur.where(F.col("reason").isNotNull() & (F.col("reason") != "no_event")).select(
        "marketplace_order_id", F.col("_raw_marketplace").alias("marketplace"),
        F.col("_raw_company_id").alias("company_id"), "reason")
