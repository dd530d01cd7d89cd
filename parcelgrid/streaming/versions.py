"""Newest version per order across micro-batches (a late older version never wins)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from parcelgrid.sources.schemas import ORDER_LOG
from parcelgrid.streaming.common import append_epoch, read_epochs, read_stream, run, with_epoch


def newest_per_key(stream: DataFrame, key: str, order_by: str, tie_break: list[str]) -> DataFrame:
    """Streaming aggregate: per key, the max over (version, tie-breaks, other columns).

    The state store holds one row per key; in update mode each micro-batch emits
    the keys it touched with their current newest row.
    """
    cols = stream.columns
    rest = [c for c in cols if c not in (key, order_by) and c not in tie_break]
    ranking = F.struct(order_by, *tie_break, *rest)
    return stream.groupBy(key).agg(F.max(ranking).alias("_newest")).select(key, "_newest.*").select(*cols)


def start_latest_version_stream(spark: SparkSession, log_location: str, out_dir: str, checkpoint: str,
                                trigger: str = "availableNow", max_files_per_trigger: int | None = None):
    """Keep the newest version of every order of the streamed log in ``out_dir``."""
    stream = read_stream(spark, log_location, "orders_enriched", max_files_per_trigger)
    newest = newest_per_key(stream, "marketplace_order_id", "processed_at", ["loaded_at"])

    def sink(batch: DataFrame, epoch: int) -> None:
        append_epoch(batch, out_dir, epoch)

    writer = newest.writeStream.outputMode("update").foreachBatch(sink)
    return run(writer, checkpoint, trigger)


def read_latest_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current state: the newest row per order among everything the stream emitted."""
    from parcelgrid.operators.versions import latest_order_versions

    rows = read_epochs(spark, out_dir, with_epoch(ORDER_LOG))
    if rows is None:
        return spark.createDataFrame([], ORDER_LOG)
    return latest_order_versions(rows.drop("_epoch"))
