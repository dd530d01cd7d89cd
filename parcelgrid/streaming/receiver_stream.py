"""Apply inbound event requests to the stored tracking table continuously, in whatever order they arrive.

Every micro-batch first stores its events in an inbox. It then settles, from all that
the inbox holds, the requests it touched and the event keys of those requests: a request
that turns out invalid loses what it had created or changed, and an older event that
arrives late never overwrites a newer one. The result is appended to a change log with
the micro-batch's id. The current table is the base snapshot with the latest change per
row, so a repeated micro-batch changes nothing. Inbox and change log are partitioned by
date, and a micro-batch reads only the dates between its earliest and latest event. The
time of a micro-batch is the latest ``received_at`` of its requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from parcelgrid.functions.time import parse_instant
from parcelgrid.operators import inbound as ib
from parcelgrid.sources.schemas import INBOUND_EVENTS, TRACKING_TABLE_COLUMNS
from parcelgrid.streaming.common import append_epoch, read_epochs, read_stream, run

_COLUMNS = [f.name for f in INBOUND_EVENTS.fields]
_KEY = ["marketplace_order_id", "company_id", "event_status", "_event_at"]


def current_table(base: DataFrame, changes: DataFrame | None) -> DataFrame:
    """The base snapshot with the latest change of each row; withdrawn changes leave the base row or none."""
    base = base.select(*TRACKING_TABLE_COLUMNS)
    if changes is None:
        return base
    values = [c for c in TRACKING_TABLE_COLUMNS if c not in ("id", "created_at")]
    rows = (base.withColumn("_epoch", F.lit(-1).cast("bigint")).withColumn("_withdrawn", F.lit(False))
            .unionByName(changes.select(*TRACKING_TABLE_COLUMNS, "_epoch", "_withdrawn")))
    row = F.struct("_epoch", "_withdrawn", *values)
    merged = rows.groupBy("id").agg(F.max(row).alias("_last"), F.max(F.when(F.col("_epoch") == -1, row)).alias("_base"),
                                    F.min("created_at").alias("created_at"))
    return (merged.withColumn("_row", F.when(F.col("_last._withdrawn"), F.col("_base")).otherwise(F.col("_last")))
            .where(F.col("_row").isNotNull())
            .select("id", "created_at", *[f"_row.{c}" for c in values]).select(*TRACKING_TABLE_COLUMNS))


def _between_dates(rows: DataFrame, column: str, of: DataFrame) -> DataFrame:
    """``rows`` whose date lies in the range of dates of ``of``; the two bounds become a partition filter."""
    low, high = of.agg(F.min(column), F.max(column)).first()
    return rows.where(F.col(column).between(F.lit(low), F.lit(high)))


def _settle(inbox: DataFrame, epoch: int) -> DataFrame:
    """Whole requests that share an event key with the micro-batch's requests; ``_settled`` marks
    the events whose key or request is complete here."""
    batch = inbox.where(F.col("_epoch") == epoch)
    inbox = inbox.drop("_epoch")
    asked = batch.select("batch_id").distinct()
    touched = _between_dates(inbox, "received_date", batch).join(asked, "batch_id", "left_semi")
    keys = touched.select(*_KEY).dropna().distinct()
    related = _between_dates(inbox, "event_date", touched).join(keys, _KEY, "left_semi")
    requests = related.select("batch_id", "received_date").unionByName(touched.select("batch_id", "received_date")).distinct()
    whole = ib.distinct_events(_between_dates(inbox, "received_date", requests)
                               .join(requests.select("batch_id").distinct(), "batch_id", "left_semi"))
    return (whole.join(asked.withColumn("_asked", F.lit(True)), "batch_id", "left")
            .join(keys.withColumn("_keyed", F.lit(True)), _KEY, "left")
            .withColumn("_settled", F.coalesce("_asked", "_keyed", F.lit(False)))
            .select(*_COLUMNS, "_event_at", "_settled"))


def start_receiver_ingest_stream(spark: SparkSession, inbound_location: str, orders: DataFrame, base: DataFrame,
                                 out_dir: str, checkpoint: str, trigger: str = "availableNow",
                                 max_files_per_trigger: int | None = None):
    stream = read_stream(spark, inbound_location, "inbound_events", max_files_per_trigger)
    inbox_dir, change_dir, outcome_dir = f"{out_dir}/inbox", f"{out_dir}/changes", f"{out_dir}/outcomes"

    def sink(batch: DataFrame, epoch: int) -> None:
        stamped = batch.withColumn("_event_at", parse_instant(F.col("event_timestamp")))
        append_epoch(stamped.withColumn("received_date", F.to_date("received_at")).withColumn("event_date", F.to_date("_event_at")),
                     inbox_dir, epoch, partition_by=["received_date", "event_date"])
        inbox = read_epochs(spark, inbox_dir, before=epoch + 1)
        run_at = None if inbox is None else inbox.where(F.col("_epoch") == epoch).agg(F.max("received_at")).first()[0]
        if run_at is None:
            return
        outcomes = ib.ingest_outcomes(_settle(inbox, epoch), orders, base).where("_settled").persist()
        append_epoch(ib.receiver_ingest_run(outcomes), outcome_dir, epoch)
        _, rows = ib.tracking_changes(outcomes, base, run_at)
        changed = rows.where("_touched").select(*TRACKING_TABLE_COLUMNS, F.lit(False).alias("_withdrawn")).persist()
        earlier = read_epochs(spark, change_dir, before=epoch)
        log = changed
        if earlier is not None:
            keys = ib.resolve_event_orders(outcomes.drop("order_ref").select(*_KEY).dropna().distinct(), orders)
            withdrawn = (earlier.select(*TRACKING_TABLE_COLUMNS).dropDuplicates(["id"])
                         .join(keys.select(F.col("order_ref").alias("order_id"), "event_status",
                                           F.col("_event_at").alias("event_timestamp")), ib.EVENT_KEY, "left_semi")
                         .join(changed.select("id"), "id", "left_anti"))
            log = changed.unionByName(withdrawn.withColumn("_withdrawn", F.lit(True)))
        append_epoch(log.withColumn("event_date", F.to_date("event_timestamp")), change_dir, epoch,
                     partition_by=["event_date"])
        changed.unpersist()
        outcomes.unpersist()

    writer = stream.writeStream.foreachBatch(sink)
    return run(writer, checkpoint, trigger)


def read_tracking_table(spark: SparkSession, base: DataFrame, out_dir: str) -> DataFrame:
    return current_table(base, read_epochs(spark, f"{out_dir}/changes"))


def read_outcomes(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The latest outcome of every event."""
    rows = read_epochs(spark, f"{out_dir}/outcomes")
    if rows is None:
        return None
    return (rows.groupBy("batch_id", "position").agg(F.max(F.struct("_epoch", "outcome", "order_ref")).alias("_r"))
            .select("batch_id", "position", "_r.outcome", "_r.order_ref"))
