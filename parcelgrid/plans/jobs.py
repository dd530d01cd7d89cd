"""Scheduled jobs with their side effects: each writes its outputs as new tables and returns counts.

Each job first writes its per-row outcomes once to a table under ``out_dir``
(which must be a fresh folder in the shared file system), then derives every
output from that stored table. This cuts the lineage, so a lost executor never
re-runs the upstream plan, and the counts always agree with the written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from parcelgrid.operators import delivery as dl
from parcelgrid.operators import documents as docs
from parcelgrid.operators import events as ev
from parcelgrid.operators import inbound as ib
from parcelgrid.operators import log_reports as lr
from parcelgrid.operators import recovery as rc
from parcelgrid.operators import stored as sr
from parcelgrid.plans import delivery, orders as order_plans, recovery, receiver as receiver_plans, tracking as tracking_plans
from parcelgrid.session import shared_work_dir, use_utc
from parcelgrid.sources.sinks import write_snapshot, write_table
from parcelgrid.sources.tables import read_table


def run_order_job(spark: SparkSession, root: str, out_dir: str, as_of=None, lookback_minutes=None,
                  walm_tenant: str | None = None, marketplaces=None) -> dict:
    """Documents, rejects and JSON bodies of the window. An empty window writes empty tables."""
    outcomes = order_plans.order_outcomes(spark, root, as_of, lookback_minutes, walm_tenant, marketplaces)
    write_table(outcomes, f"{out_dir}/outcomes")
    stored = spark.read.parquet(f"{out_dir}/outcomes")
    documents = docs.order_documents(stored)
    write_table(documents, f"{out_dir}/documents")
    write_table(docs.order_rejects(stored), f"{out_dir}/rejects")
    write_table(docs.order_payloads(spark.read.parquet(f"{out_dir}/documents")), f"{out_dir}/payloads")
    counts = stored.agg(F.count(F.lit(1)).alias("orders_in"),
                        F.count_if("documented").alias("documents_out"),
                        F.count_if(~F.col("documented") & F.col("reason").isNotNull()).alias("rejected")).first()
    return counts.asDict()


def run_tracking_job(spark: SparkSession, root: str, out_dir: str, as_of=None, lookback_minutes=None,
                     marketplaces=None, batch_size: int = ev.DEFAULT_BATCH_SIZE, batch_by: list[str] | None = None) -> dict:
    """Events, rejects with reasons, requests of at most ``batch_size`` events with JSON bodies, counts.

    ``batch_by`` (for example ``["company_id", "marketplace"]``) keeps each request to one group.
    """
    outcomes = tracking_plans.tracking_outcomes(spark, root, as_of, lookback_minutes, marketplaces)
    write_table(outcomes, f"{out_dir}/outcomes")
    stored = spark.read.parquet(f"{out_dir}/outcomes")
    write_table(ev.tracking_events(stored), f"{out_dir}/events")
    write_table(ev.tracking_rejects(stored), f"{out_dir}/rejects")
    write_table(ev.event_batches(spark.read.parquet(f"{out_dir}/events"), batch_size, batch_by), f"{out_dir}/batches")
    write_table(ev.batch_bodies(spark.read.parquet(f"{out_dir}/batches")), f"{out_dir}/requests")
    return ev.transform_counts(stored).first().asDict()


def order_delivery_job(spark: SparkSession, root: str, as_of=None, lookback_minutes=None, walm_tenant: str | None = None, marketplaces=None,
                       receiver=None, headers: dict | None = None, out_dir: str | None = None, concurrency: int = 8) -> DataFrame:
    """The hourly order job as a whole: build the window's documents, send each to ``receiver`` and report the run in one row.

    Below ``out_dir``, a fresh folder, it writes what ``run_order_job`` writes, ``receipts`` (one per attempt), ``sent_items`` (the
    document of each request, with its tenant) and the ``summary``, which is computed from the stored receipts. Without a receiver
    nothing is sent, and every document counts as not sent.
    """
    out_dir = out_dir or shared_work_dir(spark, "order-delivery")
    run_order_job(spark, root, out_dir, as_of, lookback_minutes, walm_tenant, marketplaces)
    run_id, started = delivery.new_run(None)
    write_table(dl.sent_documents(spark.read.parquet(f"{out_dir}/documents"), run_id), f"{out_dir}/sent_items")
    receipts = delivery.send_orders(spark.read.parquet(f"{out_dir}/payloads"), f"{out_dir}/receipts", run_id, started, receiver, headers, concurrency)
    write_table(dl.order_run_report(receipts), f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")


def tracking_delivery_job(spark: SparkSession, root: str, as_of=None, lookback_minutes=None, marketplaces=None, batch_size: int = ev.DEFAULT_BATCH_SIZE,
                          receiver=None, headers: dict | None = None, out_dir: str | None = None, concurrency: int = 8) -> DataFrame:
    """The fifteen-minute tracking job as a whole: build the window's events, send them in requests and report the run in one row.

    It writes what ``run_tracking_job`` writes, and receipts, sent items and summary as ``order_delivery_job`` does. Sent items carry
    the receiver's result, where its reply tells.
    """
    out_dir = out_dir or shared_work_dir(spark, "tracking-delivery")
    counts = run_tracking_job(spark, root, out_dir, as_of, lookback_minutes, marketplaces, batch_size)
    run_id, started = delivery.new_run(None)
    batches = spark.read.parquet(f"{out_dir}/batches")
    receipts = delivery.send_events(batches, f"{out_dir}/receipts", run_id, started, receiver, headers, concurrency)
    write_table(dl.sent_events(batches, receipts, run_id), f"{out_dir}/sent_items")
    report = dl.event_run_report(receipts).select(F.lit(counts["input_rows"]).cast("bigint").alias("source_rows"), "*")
    write_table(report, f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")


def run_missed_event_replay(spark: SparkSession, root: str, out_dir: str, batch_size: int = ev.DEFAULT_BATCH_SIZE) -> int:
    """Write the events that the receiver has missed, and the requests to send them with; return their number."""
    write_table(recovery.missed_event_replay(spark, root), f"{out_dir}/events")
    events = spark.read.parquet(f"{out_dir}/events")
    write_table(ev.batch_bodies(ev.event_batches(events, batch_size)), f"{out_dir}/requests")
    return events.count()


def run_missed_order_replay(spark: SparkSession, root: str, out_dir: str, as_of=None, walm_tenant: str | None = None, marketplaces=None) -> dict:
    """Write the documents to send again and their JSON bodies; return the number for each reason."""
    write_table(recovery.missed_order_replay(spark, root, as_of, walm_tenant, marketplaces), f"{out_dir}/documents")
    documents = spark.read.parquet(f"{out_dir}/documents")
    write_table(docs.order_payloads(documents), f"{out_dir}/payloads")
    return {row["reason"]: row["count"] for row in documents.groupBy("reason").count().collect()}


def run_order_registration(spark: SparkSession, root: str, out_dir: str, as_of=None) -> dict:
    """Write the new register and, apart, the orders that only other tenants hold; return the orders for each outcome."""
    write_table(recovery.registration_outcomes(spark, root, as_of), f"{out_dir}/outcomes")
    outcomes = spark.read.parquet(f"{out_dir}/outcomes")
    register = rc.order_registration(outcomes, read_table(spark, root, "receiver_orders"), recovery.registration_time(spark, root, as_of))
    write_snapshot(register, f"{out_dir}/receiver_orders.parquet")
    write_table(outcomes.where(F.col("outcome") == "conflict").drop("outcome"), f"{out_dir}/conflicts")
    found = {row["outcome"]: row["count"] for row in outcomes.groupBy("outcome").count().collect()}
    return {outcome: found.get(outcome, 0) for outcome in ("added", "registered", "conflict", "no_tenant")}


def run_order_log_compaction(spark: SparkSession, root: str, out_dir: str) -> dict:
    """Rewrite the order log at ``{out_dir}/orders_enriched``, in folders by processing date; return the rows read, written and dropped."""
    write_snapshot(recovery.order_log_compaction(spark, root), f"{out_dir}/orders_enriched", partition_by="processed_date")
    rows_read = read_table(spark, root, "orders_enriched").count()
    written = spark.read.parquet(f"{out_dir}/orders_enriched").count()
    return {"rows_read": rows_read, "rows_written": written, "rows_dropped": rows_read - written}


def run_receiver_job(spark: SparkSession, root: str, out_dir: str, as_of=None) -> dict:
    """Validate requests before any write, quarantine invalid ones, write the new tracking snapshot
    (partitioned by event date) and the per-request responses."""
    use_utc(spark)
    events = ib.distinct_events(read_table(spark, root, "inbound_events"))
    validation = ib.inbound_batch_validation(events)
    write_table(validation, f"{out_dir}/validation")
    validation = spark.read.parquet(f"{out_dir}/validation")
    write_table(ib.inbound_event_quarantine(events), f"{out_dir}/quarantine")
    tracking = read_table(spark, root, "shipment_tracking")
    outcomes = ib.ingest_outcomes(events, read_table(spark, root, "receiver_orders"), tracking)
    write_table(outcomes, f"{out_dir}/outcomes")
    outcomes = spark.read.parquet(f"{out_dir}/outcomes")
    as_of = receiver_plans.latest_receipt(spark, root) if as_of is None else as_of
    write_snapshot(ib.tracking_upsert(outcomes, tracking, as_of), f"{out_dir}/shipment_tracking",
                   date_of="event_timestamp")
    write_table(ib.ingest_summary(outcomes, validation), f"{out_dir}/responses")
    return outcomes.groupBy("outcome").count().toPandas().set_index("outcome")["count"].to_dict()


def run_tracking_compaction(spark: SparkSession, root: str, out_dir: str) -> str:
    """Rewrite the stored tracking table with one row per event key, as a new snapshot by event date."""
    use_utc(spark)
    table = sr.tracking_table_compaction(read_table(spark, root, "shipment_tracking"))
    return write_snapshot(table, f"{out_dir}/shipment_tracking", date_of="event_timestamp")


def run_json_quarantine(spark: SparkSession, root: str, out_dir: str):
    """Write order-log rows with unreadable JSON, whole, to a side table; return the clean rows."""
    use_utc(spark)
    log = read_table(spark, root, "orders_enriched")
    flagged = lr.json_problems(log)
    write_table(flagged.where(F.size("_problems") > 0), f"{out_dir}/quarantine")
    return flagged.where(F.size("_problems") == 0).drop("_problems")


# ---------------------------------------------------------------------------
# Check SQL (DuckDB) for the delivery jobs without a receiver.
# ---------------------------------------------------------------------------

ORDER_DELIVERY_JOB_SQL = f"""SELECT count(*) AS total_orders, 0::BIGINT AS successful, 0::BIGINT AS failed, count(*) AS not_sent, CAST([] AS VARCHAR[]) AS errors
FROM ({order_plans.ORDER_SYNC_RUN_SQL})"""

TRACKING_DELIVERY_JOB_SQL = f"""SELECT (SELECT count(*) FROM ({tracking_plans.ALL_TRACKING_ROWS_SQL})) AS source_rows, count(*) AS total_events,
  0::BIGINT AS successful, 0::BIGINT AS failed, count(*) AS not_sent, CAST([] AS VARCHAR[]) AS errors
FROM ({tracking_plans.TRACKING_SYNC_RUN_SQL})"""
