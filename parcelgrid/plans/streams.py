"""Stream plans: run each Structured Streaming job over the tables read as streams until
all input is consumed (``availableNow``), then return its final state as a DataFrame.

Checkpoints and outputs go to a fresh folder under the cluster's checkpoint
directory. Pass ``work_dir`` to resume a previous run from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelgrid.plans import delivery, orders as _orders, receiver as _receiver, reports as _reports, tracking as _tracking
from parcelgrid.session import shared_work_dir, use_utc
from parcelgrid.sources.tables import read_table, table_path
from parcelgrid.streaming import event_delivery, order_stream, receiver_stream, replays, status_counts, tracking_stream, versions


def _dirs(spark, purpose, work_dir):
    work = work_dir or shared_work_dir(spark, purpose)
    return f"{work}/out", f"{work}/checkpoint"


def latest_version_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Newest version per order, kept by a stream over the order log."""
    use_utc(spark)
    out, ckpt = _dirs(spark, "latest-versions", work_dir)
    versions.start_latest_version_stream(spark, table_path(root, "orders_enriched"), out, ckpt)
    return versions.read_latest_versions(spark, out)


def tracking_sync_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Each order's current tracking event, kept by a stream over the order log."""
    use_utc(spark)
    out, ckpt = _dirs(spark, "tracking-sync", work_dir)
    tracking_stream.start_tracking_sync_stream(spark, table_path(root, "orders_enriched"),
                                               read_table(spark, root, "tenants"),
                                               read_table(spark, root, "status_rules"), out, ckpt)
    return tracking_stream.read_tracking_events(spark, out)


def event_delivery_stream(spark: SparkSession, root: str, receiver=None, headers: dict | None = None, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Each order's current event and how many requests carried it, after a stream sent every new event once.

    Without a receiver, requests are recorded and not sent.
    """
    use_utc(spark)
    out, ckpt = _dirs(spark, "event-delivery", work_dir)

    def send(batches, path, run_id, started):
        delivery.send_events(batches, path, run_id, started, receiver, headers)
    event_delivery.start_event_delivery_stream(spark, table_path(root, "orders_enriched"), read_table(spark, root, "tenants"),
                                               read_table(spark, root, "status_rules"), out, ckpt, send, max_files_per_trigger=max_files_per_trigger)
    return event_delivery.read_event_deliveries(spark, out)


def order_sync_stream(spark: SparkSession, root: str, work_dir: str | None = None,
                      walm_tenant: str | None = None) -> DataFrame:
    """Each order's current document, kept by a stream over both order logs."""
    use_utc(spark)
    out, ckpt = _dirs(spark, "order-sync", work_dir)
    order_stream.start_order_sync_stream(spark, table_path(root, "orders_enriched"), table_path(root, "raw_orders"),
                                         out, ckpt, walm_tenant)
    return order_stream.read_documents(spark, out)


def receiver_ingest_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The stored tracking table after a stream applied every inbound request once."""
    use_utc(spark)
    out, ckpt = _dirs(spark, "receiver-ingest", work_dir)
    base = read_table(spark, root, "shipment_tracking")
    receiver_stream.start_receiver_ingest_stream(spark, table_path(root, "inbound_events"),
                                                 read_table(spark, root, "receiver_orders"), base, out, ckpt)
    return receiver_stream.read_tracking_table(spark, base, out)


def drop_replayed_events(spark: SparkSession, root: str, work_dir: str | None = None,
                         delay_minutes: int = 20) -> DataFrame:
    """Inbound events kept by a stream that drops replays within the delay."""
    use_utc(spark)
    out, ckpt = _dirs(spark, "drop-replays", work_dir)
    replays.start_drop_replayed_events(spark, table_path(root, "inbound_events"), out, ckpt, delay_minutes)
    return replays.read_kept_events(spark, out, delay_minutes)


def status_counts_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Running event and distinct-order counts per status and received date."""
    use_utc(spark)
    out, ckpt = _dirs(spark, "status-counts", work_dir)
    status_counts.start_status_counts_stream(spark, table_path(root, "shipment_tracking"), out, ckpt)
    return status_counts.read_status_counts(spark, out)


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): after all input is consumed, each stream's state
# equals a batch query over the whole tables.
# ---------------------------------------------------------------------------
LATEST_VERSION_STREAM_SQL = _orders.LATEST_ORDER_VERSIONS_SQL
TRACKING_SYNC_STREAM_SQL = _tracking.TRACKING_SYNC_RUN_SQL
EVENT_DELIVERY_STREAM_SQL = f"""SELECT marketplace_order_id, company_id, event_status, event_timestamp, 1::BIGINT AS requests
FROM ({_tracking.TRACKING_SYNC_RUN_SQL})"""
ORDER_SYNC_STREAM_SQL = _orders.ORDER_SYNC_RUN_SQL
RECEIVER_INGEST_STREAM_SQL = _receiver.TRACKING_UPSERT_SQL
STATUS_COUNTS_STREAM_SQL = _reports.DAILY_STATUS_COUNTS_SQL
DROP_REPLAYED_EVENTS_SQL = """WITH d AS (SELECT DISTINCT * FROM inbound_events),
s AS (SELECT *, lag(received_at) OVER (PARTITION BY company_id, marketplace_order_id, event_status, event_timestamp
                                       ORDER BY received_at, batch_id, position) AS prev FROM d)
SELECT batch_id, position, received_at, marketplace_order_id, marketplace, company_id, event_status, event_timestamp,
       event_location, courier_name, tracking_number, notes
FROM s
WHERE company_id IS NULL OR marketplace_order_id IS NULL OR event_status IS NULL OR event_timestamp IS NULL
   OR prev IS NULL OR received_at - prev > INTERVAL 20 MINUTE"""
