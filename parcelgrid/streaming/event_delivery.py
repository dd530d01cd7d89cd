"""Sending each order's new tracking event as the order log arrives, once.

Every micro-batch first decides which request carries which event and stores that in an outbox; a line in ``commits`` makes the
decision final. Only then are the requests sent. A micro-batch that is repeated after a stop finds its line and sends the same requests under
their old idempotency keys, so a receiver that knows them already does nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from parcelgrid.operators.events import event_batches
from parcelgrid.operators.tracking_rows import TRACKING_COLUMNS
from parcelgrid.streaming.common import append_epoch, read_epochs, read_stream, run
from parcelgrid.streaming.tracking_stream import append_tracking_state, read_tracking_events
from parcelgrid.streaming.versions import newest_per_key

EVENT = ["marketplace_order_id", "event_status", "event_timestamp"]


def start_event_delivery_stream(spark: SparkSession, log_location: str, tenants: DataFrame, rules: DataFrame, out_dir: str, checkpoint: str,
                                send: Callable[[DataFrame, str, int, dt.datetime], object], trigger: str = "availableNow",
                                max_files_per_trigger: int | None = None):
    """Send the events that are new since the last micro-batch, in requests of at most 100.

    ``send(batches, receipts_path, run_id, started)`` sends the requests and writes one receipt per attempt. An event that was
    sent before is not sent again, and an older version of an order that arrives late changes nothing.
    """
    stream = read_stream(spark, log_location, "orders_enriched", max_files_per_trigger)
    newest = newest_per_key(stream, "marketplace_order_id", "processed_at", ["loaded_at"])

    def sink(batch: DataFrame, epoch: int) -> None:
        append_tracking_state(batch, tenants, rules, f"{out_dir}/events", epoch)  # a repeat adds equal rows, which count once
        run_id = _committed(spark, out_dir, epoch) or _decide(spark, out_dir, epoch)
        requests = spark.read.parquet(f"{out_dir}/outbox").where(F.col("run_id") == run_id).drop("run_id", "_epoch")
        started = dt.datetime.fromtimestamp(run_id / 1_000_000, dt.timezone.utc)
        send(requests, f"{out_dir}/receipts/{run_id}-{uuid.uuid4().hex[:8]}", run_id, started)

    return run(newest.writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger)


def _committed(spark: SparkSession, out_dir: str, epoch: int) -> int | None:
    """The run that carries a micro-batch's requests, once that is decided."""
    commits = read_epochs(spark, f"{out_dir}/commits")
    return None if commits is None else commits.where(F.col("_epoch") == epoch).agg(F.min("run_id")).first()[0]


def _decide(spark: SparkSession, out_dir: str, epoch: int) -> int:
    run_id = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1_000_000)
    events = read_epochs(spark, f"{out_dir}/events").where((F.col("_epoch") == epoch) & F.col("reason").isNull()).select(*TRACKING_COLUMNS).distinct()
    if (sent := _carried(spark, out_dir)) is not None:
        events = events.join(sent, EVENT, "left_anti")
    append_epoch(event_batches(events.select(*TRACKING_COLUMNS)).withColumn("run_id", F.lit(run_id)), f"{out_dir}/outbox", epoch)
    append_epoch(spark.range(1).select(F.lit(run_id).alias("run_id")), f"{out_dir}/commits", epoch)
    return run_id


def _carried(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Each event in a request: its key, run_id and batch_no. What a stopped micro-batch left undecided does not count."""
    outbox, commits = (read_epochs(spark, f"{out_dir}/{name}") for name in ("outbox", "commits"))
    if outbox is None or commits is None:
        return None
    decided = outbox.join(commits.select("run_id"), "run_id", "left_semi")
    return decided.select("run_id", "batch_no", F.explode("events").alias("e")).select("run_id", "batch_no", *[f"e.{c}" for c in EVENT])


def read_event_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each order's current event with the number of different requests that carried it."""
    events, carried = read_tracking_events(spark, f"{out_dir}/events"), _carried(spark, out_dir)
    columns = ["marketplace_order_id", "company_id", "event_status", "event_timestamp"]
    if carried is None:
        return events.select(*columns, F.lit(0).cast("bigint").alias("requests"))
    counts = carried.distinct().groupBy(*EVENT).agg(F.count("run_id").alias("requests"))
    return events.join(counts, EVENT, "left").select(*columns, F.coalesce("requests", F.lit(0)).alias("requests"))
