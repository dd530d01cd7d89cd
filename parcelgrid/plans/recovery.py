"""After outages or late data: what was never delivered and where it was lost, orders missing in the register, and the log rewritten by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from parcelgrid.operators import delivery as dl, order_lines as ol, recovery as rc
from parcelgrid.operators.params import instant
from parcelgrid.operators.versions import latest_order_versions
from parcelgrid.plans import orders
from parcelgrid.plans.sql_common import LATEST_CTE, blank
from parcelgrid.plans.tracking import TRACKING_BACKFILL_SQL, tracking_backfill
from parcelgrid.session import use_utc
from parcelgrid.sources.tables import read_table


def missed_event_replay(spark: SparkSession, root: str) -> DataFrame:
    """Events that past runs should have delivered and the receiver has not stored, ready to send again."""
    use_utc(spark)
    events = rc.distinct_events(tracking_backfill(spark, root))
    return rc.missed_events(events, read_table(spark, root, "receiver_orders"), read_table(spark, root, "shipment_tracking"))


def order_resend_queue(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose latest delivery failed, and whether sending them again can help."""
    use_utc(spark)
    return dl.order_resend_queue(read_table(spark, root, "delivery_attempts"))


def event_loss_trace(spark: SparkSession, root: str) -> DataFrame:
    """Every event that past runs should have delivered, and the stage that it got to."""
    use_utc(spark)
    events = rc.distinct_events(tracking_backfill(spark, root))
    sendings = rc.event_sendings(read_table(spark, root, "sent_items"), dl.request_outcomes(read_table(spark, root, "delivery_attempts")))
    return rc.event_loss_trace(events, sendings, read_table(spark, root, "receiver_orders"), read_table(spark, root, "shipment_tracking"))


def missed_order_replay(spark: SparkSession, root: str, as_of=None, walm_tenant: str | None = None, marketplaces=None) -> DataFrame:
    """Order documents that the order webhook never accepted, or not since the order last changed, ready to send again."""
    use_utc(spark)
    log, nested = read_table(spark, root, "orders_enriched"), read_table(spark, root, "raw_orders")
    lines = ol.all_order_lines(log, nested, as_of, None, walm_tenant, marketplaces, marks=True)
    requests = dl.request_outcomes(read_table(spark, root, "delivery_attempts"))
    if as_of is not None:
        requests = requests.where(F.col("run_started_at") <= instant(as_of))
    return rc.missed_documents(orders.docs.order_documents(orders.docs.order_outcomes(lines)),
                               ol.order_sources(log, nested, as_of, None, marketplaces), requests)


def registration_outcomes(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each order of the log: to be added to the register, there already, held by another tenant, or without a tenant."""
    use_utc(spark)
    latest = latest_order_versions(read_table(spark, root, "orders_enriched"), as_of, ["marketplace_order_id", "company_id"])
    return rc.registration_outcomes(latest, read_table(spark, root, "tenants"), read_table(spark, root, "receiver_orders"))


def registration_time(spark: SparkSession, root: str, as_of=None):
    """``as_of``, or else the latest ``processed_at`` of the order log."""
    return read_table(spark, root, "orders_enriched").select(F.max("processed_at")).scalar() if as_of is None else instant(as_of)


def order_registration(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The receiver's order register with the orders of the log that it does not know yet."""
    return rc.order_registration(registration_outcomes(spark, root, as_of), read_table(spark, root, "receiver_orders"),
                                 registration_time(spark, root, as_of))


def order_log_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The order log without repeated rows, with the date that its table is partitioned by."""
    use_utc(spark)
    return rc.order_log_compaction(read_table(spark, root, "orders_enriched"))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB) for the plans above.
# ---------------------------------------------------------------------------

MISSED_EVENT_REPLAY_SQL = f"""WITH b AS ({TRACKING_BACKFILL_SQL}),
e AS (SELECT * EXCLUDE (run_at) FROM b
  QUALIFY row_number() OVER (PARTITION BY marketplace_order_id, company_id, event_status, event_timestamp ORDER BY run_at DESC) = 1)
SELECT * FROM e WHERE EXISTS (FROM receiver_orders r WHERE r.order_id = e.marketplace_order_id AND r.company_id = e.company_id)
  AND NOT EXISTS (SELECT 1 FROM receiver_orders r JOIN shipment_tracking t ON t.order_id = r.id
    WHERE r.order_id = e.marketplace_order_id AND r.company_id = e.company_id AND t.event_status = e.event_status
      AND epoch_us(t.event_timestamp) = epoch_us(CAST(e.event_timestamp AS TIMESTAMPTZ)))"""

EVENT_LOSS_TRACE_SQL = f"""WITH b AS ({TRACKING_BACKFILL_SQL}),
e AS (SELECT DISTINCT marketplace_order_id, company_id, event_status, event_timestamp FROM b),
kept AS (
  SELECT DISTINCT r.order_id, r.company_id, t.event_status, epoch_us(t.event_timestamp) AS at
  FROM receiver_orders r JOIN shipment_tracking t ON t.order_id = r.id),
q AS (
  SELECT run_id, request_key, arg_max(coalesce(http_status, 0), (attempt, sent_at, attempt_id)) = 200 AS ok
  FROM delivery_attempts WHERE run_kind = 'events' GROUP BY ALL),
s AS (
  SELECT marketplace_order_id, company_id, event_status, epoch_us(event_timestamp) AS at, count(DISTINCT (run_id, request_key)) AS requests,
    bool_or(ok) AS ok, list(DISTINCT result) FILTER (ok AND result IS NOT NULL) AS results
  FROM sent_items JOIN q USING (run_id, request_key) GROUP BY ALL)
SELECT e.*, coalesce(requests, 0) AS requests, CASE WHEN kept.at IS NOT NULL THEN 'stored' WHEN requests IS NULL THEN 'not_sent'
  WHEN NOT ok THEN 'not_delivered' WHEN list_has_any(results, ['created', 'updated']) THEN 'lost'
  WHEN list_has_any(results, ['skipped', 'error']) THEN 'refused' ELSE 'unconfirmed' END AS stage
FROM e LEFT JOIN kept ON kept.order_id = e.marketplace_order_id AND kept.company_id = e.company_id AND kept.event_status = e.event_status
    AND kept.at = epoch_us(CAST(e.event_timestamp AS TIMESTAMPTZ))
  LEFT JOIN s ON s.marketplace_order_id = e.marketplace_order_id AND s.company_id = e.company_id AND s.event_status = e.event_status
    AND s.at = epoch_us(CAST(e.event_timestamp AS TIMESTAMPTZ))"""

MISSED_ORDER_REPLAY_SQL = f"""WITH {orders.DOCUMENT_CTES},
src AS (
  SELECT coalesce(custom_fields->>'$.pack_id', marketplace_order_id) AS o, marketplace_order_id AS id, loaded_at AS landed FROM meli_flagged WHERE NOT bad AND len(its) > 0
  UNION ALL SELECT onum, marketplace_order_id, loaded_at FROM fala_flagged WHERE NOT bad AND len(its) > 0
  UNION ALL SELECT marketplace_order_id, marketplace_order_id, loaded_at FROM cenc_flagged WHERE NOT bad AND len(its) > 0
  UNION ALL SELECT customerOrderId, purchaseOrderId, created_at FROM walm_flagged
    WHERE NOT bad AND list_sum(list_transform(orderLines.orderLine, lambda t: coalesce(len(t.orderLineStatuses.orderLineStatus), 0))) > 0),
r AS (
  SELECT request_key, min(run_started_at) AS started, arg_max(coalesce(http_status, 0), (attempt, sent_at, attempt_id)) IN (200, 201) AS ok
  FROM delivery_attempts WHERE run_kind = 'orders' GROUP BY run_id, request_key),
state AS (
  SELECT o, max(landed) AS landed, (SELECT max(started) FROM r WHERE ok AND (request_key = o OR request_key IN (SELECT id FROM src x WHERE x.o = src.o))) AS delivered
  FROM src GROUP BY o)
SELECT docs.*, CASE WHEN delivered IS NULL THEN 'never_delivered' ELSE 'outdated' END AS reason
FROM docs JOIN state ON o = "order" WHERE delivered IS NULL OR landed > delivered"""

ORDER_REGISTRATION_SQL = f"""WITH {LATEST_CTE},
run AS (SELECT max(processed_at) AS run_at FROM orders_enriched),
new AS (
  SELECT sha256(concat_ws('|', 'order', marketplace_order_id, company_uuid)) AS h, marketplace_order_id AS order_id, company_uuid AS company_id, run_at AS created_at
  FROM latest JOIN tenants ON company_name = latest.company_id, run
  WHERE NOT {blank('marketplace_order_id')} AND marketplace_order_id NOT IN (SELECT order_id FROM receiver_orders))
SELECT id, order_id, company_id, created_at FROM receiver_orders
UNION ALL SELECT concat_ws('-', h[1:8], h[9:12], h[13:16], h[17:20], h[21:32]), order_id, company_id, created_at FROM new"""

ORDER_RESEND_QUEUE_SQL = """WITH f AS (
  SELECT request_key, run_id, min(run_started_at) AS started, arg_max(coalesce(http_status, 0), attempt) AS status,
    arg_max(coalesce(error_kind, ''), attempt) AS error, arg_max(coalesce(marketplace, ''), attempt) AS marketplace
  FROM delivery_attempts WHERE run_kind = 'orders' GROUP BY ALL),
n AS (SELECT *, status IN (200, 201) AS ok, row_number() OVER (PARTITION BY request_key ORDER BY started DESC, run_id DESC) AS back FROM f)
SELECT request_key AS order_id, nullif(max(marketplace) FILTER (back = 1), '') AS marketplace, max(run_id) FILTER (back = 1) AS last_run_id,
  nullif(max(status) FILTER (back = 1), 0) AS last_status, nullif(max(error) FILTER (back = 1), '') AS last_error,
  coalesce(min(back) FILTER (ok) - 1, count(*)) AS failed_runs,
  bool_or(status >= 500 OR error = 'timeout') FILTER (back = 1) AS retryable
FROM n GROUP BY request_key HAVING NOT bool_or(ok AND back = 1)"""

ORDER_LOG_COMPACTION_SQL = "SELECT DISTINCT *, CAST(processed_at AT TIME ZONE 'UTC' AS DATE) AS processed_date FROM orders_enriched"
