"""Running event and distinct-order counts per status and received date, as rows are appended.

The state store keeps one running count per (status, date, order); each
micro-batch emits the triples it touched. Final counts sum the latest count of
each triple (total events) and count the triples (distinct orders), so a
replayed micro-batch cannot double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from parcelgrid.streaming.common import append_epoch, read_epochs, read_stream, run


def start_status_counts_stream(spark: SparkSession, tracking_location: str, out_dir: str, checkpoint: str,
                               trigger: str = "availableNow", max_files_per_trigger: int | None = None):
    stream = read_stream(spark, tracking_location, "shipment_tracking", max_files_per_trigger)
    per_order = (stream.groupBy("event_status", F.to_date("received_at").alias("date_received"), "order_id")
                 .agg(F.count(F.lit(1)).alias("n")))

    def sink(batch: DataFrame, epoch: int) -> None:
        append_epoch(batch, out_dir, epoch)

    writer = per_order.writeStream.outputMode("update").foreachBatch(sink)
    return run(writer, checkpoint, trigger)


def read_status_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_epochs(spark, out_dir)
    if rows is None:
        return spark.createDataFrame([], "event_status string, date_received date, total_events bigint, unique_orders bigint")
    latest = rows.groupBy("event_status", "date_received", "order_id").agg(F.max("n").alias("n"))
    return (latest.groupBy("event_status", "date_received")
            .agg(F.sum("n").alias("total_events"), F.count(F.lit(1)).alias("unique_orders")))
