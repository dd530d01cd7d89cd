"""Report plans over the stored tracking table, the order log, the register and sender receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from parcelgrid.operators import delivery as dl
from parcelgrid.operators import delivery_metrics as dm
from parcelgrid.operators import inbound as ib
from parcelgrid.operators import log_reports as lr
from parcelgrid.operators import stored as sr
from parcelgrid.operators.order_lines import all_order_lines
from parcelgrid.operators.params import instant
from parcelgrid.operators.versions import latest_order_versions
from parcelgrid.plans.orders import order_crosswalk
from parcelgrid.plans.sql_common import LATEST_CTE, ws_trim
from parcelgrid.session import checkpoint_dir, use_utc
from parcelgrid.sources.tables import read_table


def _t(spark, root, name):
    use_utc(spark)
    return read_table(spark, root, name)


# --- stored tracking table -------------------------------------------------

def tenant_tracking_view(spark: SparkSession, root: str, company_uuid: str | None = None) -> DataFrame:
    """One tenant's stored events; without ``company_uuid``, the tenant with the smallest UUID."""
    if company_uuid is None:
        company_uuid = _t(spark, root, "tenants").agg(F.min("company_uuid")).first()[0]
    return sr.tenant_tracking_view(_t(spark, root, "shipment_tracking"), company_uuid)


def duplicate_tracking_keys(spark: SparkSession, root: str) -> DataFrame:
    """Event keys stored more than once, with their ids and whether the copies disagree."""
    return sr.duplicate_tracking_keys(_t(spark, root, "shipment_tracking"))


def tracking_table_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The stored tracking table with one row per event key (most recently received copy)."""
    return sr.tracking_table_compaction(_t(spark, root, "shipment_tracking"))


def orphan_tracking_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored events of unknown orders or of a tenant other than the order's."""
    return sr.orphan_tracking_rows(_t(spark, root, "shipment_tracking"), _t(spark, root, "receiver_orders"))


def daily_status_counts(spark: SparkSession, root: str, as_of=None, window_minutes: int | None = 60) -> DataFrame:
    """Per status and received date; ``as_of=None`` counts the whole table."""
    return sr.daily_status_counts(_t(spark, root, "shipment_tracking"), as_of, window_minutes)


def tenant_event_counts(spark: SparkSession, root: str, as_of=None, window_minutes: int | None = 60) -> DataFrame:
    """Stored events per tenant over the window (the whole table without ``as_of``)."""
    return sr.tenant_event_counts(_t(spark, root, "shipment_tracking"), as_of, window_minutes)


def order_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each order's stored events in time order, numbered, with the previous status."""
    return sr.order_timeline(_t(spark, root, "shipment_tracking"))


def orders_in_transit(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose latest stored event says they are on their way."""
    return sr.orders_in_transit(_t(spark, root, "shipment_tracking"))


def stuck_orders(spark: SparkSession, root: str, as_of=None, threshold_hours: float = 72) -> DataFrame:
    """Without ``as_of``, measure against the latest stored event time."""
    tracking = _t(spark, root, "shipment_tracking")
    if as_of is None:
        as_of = tracking.select(F.max("event_timestamp")).scalar()
    return sr.stuck_orders(tracking, as_of, threshold_hours)


def tracking_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant: active registered orders with at least one stored event, and the share."""
    return sr.tracking_coverage(_t(spark, root, "receiver_orders"), _t(spark, root, "shipment_tracking"))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant: counts of consecutive stored-status transitions within orders."""
    return sr.status_transitions(_t(spark, root, "shipment_tracking"))


def tracking_latency(spark: SparkSession, root: str, lookback_minutes: int = 20) -> DataFrame:
    """Per tenant and received date: how late events reach the receiving side."""
    return sr.tracking_latency(_t(spark, root, "shipment_tracking"), lookback_minutes)


def delivered_without_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """Orders delivered with no stored on-the-way event before the first delivery."""
    return sr.delivered_without_dispatch(_t(spark, root, "shipment_tracking"))


# --- order log ----------------------------------------------------------------

def status_change_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per order version whose raw status changed, over the whole log."""
    return lr.status_change_log(_t(spark, root, "orders_enriched"))


def reprocessing_hotspots(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The orders with the most distinct versions (a top-k report)."""
    return lr.reprocessing_hotspots(_t(spark, root, "orders_enriched"), top)


def lookback_misses(spark: SparkSession, root: str, cadence_minutes: int = 15, lookback_minutes: int = 20) -> DataFrame:
    """Order versions that landed too late for any tracking run's lookback to see them."""
    return lr.lookback_misses(_t(spark, root, "orders_enriched"), cadence_minutes, lookback_minutes)


def daily_active_orders_approx(spark: SparkSession, root: str) -> DataFrame:
    """Versions and approximate distinct orders per day and marketplace."""
    return lr.daily_active_orders_approx(_t(spark, root, "orders_enriched"))


def order_log_json_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Order-log rows whose JSON columns are invalid or of the wrong kind."""
    return lr.order_log_json_quarantine(_t(spark, root, "orders_enriched"))


def unmapped_tenants(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Tenant names of the log without a UUID, with their order count and a likely match."""
    return lr.unmapped_tenants(latest_order_versions(_t(spark, root, "orders_enriched"), as_of, ["marketplace_order_id", "company_id"]),
                               _t(spark, root, "tenants"))


def order_tracking_reconciliation(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each newest order version: unmapped tenant, not registered, no events, or tracked."""
    latest = latest_order_versions(_t(spark, root, "orders_enriched"), as_of, ["marketplace_order_id", "marketplace", "company_id"])
    return lr.order_tracking_reconciliation(latest, _t(spark, root, "tenants"), _t(spark, root, "receiver_orders"),
                                            _t(spark, root, "shipment_tracking"))


def repeated_inbound_events(spark: SparkSession, root: str) -> DataFrame:
    """Event identities delivered in two or more requests."""
    return ib.repeated_inbound_events(ib.distinct_events(_t(spark, root, "inbound_events")))


# --- delivery performance -------------------------------------------------------

def delivery_facts(spark: SparkSession, root: str, as_of=None, walm_tenant: str | None = None, undelivered: bool = False) -> DataFrame:
    """Per delivered marketplace order (``undelivered``: per order): marketplace, courier, delivery time, promise and creation."""
    log, nested = _t(spark, root, "orders_enriched"), _t(spark, root, "raw_orders")
    lines = all_order_lines(log, nested, as_of, None, walm_tenant)
    cross = order_crosswalk(log, nested, as_of)
    return dm.delivered_vs_promise(cross, lines, _t(spark, root, "receiver_orders"), _t(spark, root, "shipment_tracking"), undelivered)


def on_time_rate(spark: SparkSession, root: str, as_of=None, walm_tenant: str | None = None) -> DataFrame:
    """Share of delivered orders delivered no later than promised, per marketplace with a promised order."""
    return dm.on_time_rate(delivery_facts(spark, root, as_of, walm_tenant, undelivered=True), ["marketplace"])


def delivery_risk(spark: SparkSession, root: str, as_of=None, walm_tenant: str | None = None) -> DataFrame:
    """Every open order with a promised date: overdue, or how likely it is to be late, by its marketplace's record.

    Without ``as_of``, the logs count as a whole and time is measured against the latest stored event.
    """
    log, nested, tracking = _t(spark, root, "orders_enriched"), _t(spark, root, "raw_orders"), _t(spark, root, "shipment_tracking")
    run_at = tracking.select(F.max("event_timestamp")).scalar() if as_of is None else instant(as_of)
    promised = dm.promised_orders(order_crosswalk(log, nested, as_of), all_order_lines(log, nested, as_of, None, walm_tenant),
                                  _t(spark, root, "receiver_orders"), tracking, run_at)
    checkpoint_dir(spark)
    # Rates and open orders both come from these few columns, so the logs are read once for both.
    return dm.delivery_risk(promised.checkpoint(), run_at)


def courier_on_time_rates(spark: SparkSession, root: str, as_of=None, walm_tenant: str | None = None) -> DataFrame:
    """Share of deliveries on time per marketplace and courier of the first delivered event."""
    return dm.on_time_rate(delivery_facts(spark, root, as_of, walm_tenant), ["marketplace", "courier_name"])


def delivery_time_quantiles(spark: SparkSession, root: str, as_of=None, walm_tenant: str | None = None) -> DataFrame:
    """Approximate median, p90 and p99 hours from creation to delivery, per marketplace."""
    return dm.delivery_time_quantiles(delivery_facts(spark, root, as_of, walm_tenant))


# --- sender receipts ----------------------------------------------------------

def delivery_request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Final outcome of every sender request and whether its retries kept the rule."""
    return dl.delivery_request_outcomes(_t(spark, root, "delivery_attempts"))


def order_delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per order delivery run: orders sent, delivered, failed and the first ten errors."""
    return dl.order_delivery_summary(_t(spark, root, "delivery_attempts"))


def event_delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per event delivery run: events sent, accepted and failed, and the first ten errors."""
    return dl.event_delivery_summary(_t(spark, root, "delivery_attempts"))


def delivery_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Daily error rate of order and event deliveries against the one-percent target."""
    attempts = _t(spark, root, "delivery_attempts")
    return dl.delivery_error_rate(dl.order_delivery_summary(attempts), dl.event_delivery_summary(attempts))


def tenant_daily_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and day: documents and events sent, failures of both, against the one-percent target."""
    return dl.tenant_daily_report(_t(spark, root, "sent_items"), _t(spark, root, "delivery_attempts"), _t(spark, root, "tenants"))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB) for the plans above with their default parameters.
# ---------------------------------------------------------------------------
_DATE = "CAST(timezone('UTC', {}) AS DATE)"
_TRACK_COLS = ("id, order_id, company_id, event_status, event_timestamp, event_location, courier_name, "
               "tracking_number, notes, received_at, created_at")
_LATEST_EVENT = """latest_ev AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id
      ORDER BY event_timestamp DESC, received_at DESC, id DESC) AS rn FROM shipment_tracking) WHERE rn = 1)"""

TENANT_TRACKING_VIEW_SQL = (f"SELECT {_TRACK_COLS} FROM shipment_tracking "
                            f"WHERE company_id = (SELECT min(company_uuid) FROM tenants)")
DUPLICATE_TRACKING_KEYS_SQL = """SELECT order_id, event_status, event_timestamp, count(*) AS copies,
  list_sort(list(id)) AS ids,
  count(DISTINCT {'l': event_location, 'c': courier_name, 't': tracking_number, 'n': notes}) > 1 AS differs
FROM shipment_tracking GROUP BY order_id, event_status, event_timestamp HAVING count(*) > 1"""
TRACKING_TABLE_COMPACTION_SQL = f"""SELECT {_TRACK_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, event_status, event_timestamp
                               ORDER BY received_at DESC, created_at DESC, id ASC) AS rn FROM shipment_tracking)
WHERE rn = 1"""
ORPHAN_TRACKING_ROWS_SQL = """SELECT t.id, t.order_id, t.company_id,
  CASE WHEN r.id IS NULL THEN 'unknown_order' ELSE 'tenant_mismatch' END AS problem
FROM shipment_tracking t LEFT JOIN receiver_orders r ON r.id = t.order_id
WHERE r.id IS NULL OR r.company_id <> t.company_id"""
DAILY_STATUS_COUNTS_SQL = f"""SELECT event_status, {_DATE.format('received_at')} AS date_received,
  count(*) AS total_events, count(DISTINCT order_id) AS unique_orders FROM shipment_tracking GROUP BY 1, 2"""
TENANT_EVENT_COUNTS_SQL = "SELECT company_id, count(*) AS event_count FROM shipment_tracking GROUP BY company_id"
ORDER_TIMELINE_SQL = """SELECT id, order_id, event_status, event_timestamp,
  row_number() OVER w AS seq, lag(event_status) OVER w AS previous_status,
  coalesce(event_status = lag(event_status) OVER w, false) AS is_repeat
FROM shipment_tracking WINDOW w AS (PARTITION BY order_id ORDER BY event_timestamp, received_at, id)"""
ORDERS_IN_TRANSIT_SQL = f"""WITH {_LATEST_EVENT}
SELECT order_id, company_id, event_status, event_timestamp, courier_name, tracking_number FROM latest_ev
WHERE event_status IN ('dispatched', 'in_transit', 'out_for_delivery')"""
STUCK_ORDERS_SQL = """WITH run AS (SELECT max(event_timestamp) AS run_at FROM shipment_tracking),
latest_ev AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id
      ORDER BY event_timestamp DESC, received_at DESC, id DESC) AS rn
    FROM shipment_tracking WHERE event_timestamp <= (SELECT run_at FROM run)) WHERE rn = 1)
SELECT * FROM (
  SELECT order_id, company_id, event_status, event_timestamp,
    (epoch_us((SELECT run_at FROM run)) - epoch_us(event_timestamp)) / 3600000000.0 AS hours_since
  FROM latest_ev WHERE event_status NOT IN ('delivered', 'cancelled', 'returned'))
WHERE hours_since > 72"""
TRACKING_COVERAGE_SQL = f"""WITH {_LATEST_EVENT},
j AS (SELECT r.company_id, l.order_id IS NOT NULL AS has_events,
        (l.event_status IS NULL OR l.event_status NOT IN ('delivered', 'cancelled', 'returned')) AS active
      FROM receiver_orders r LEFT JOIN latest_ev l ON l.order_id = r.id)
SELECT company_id, count(*) FILTER (WHERE active) AS active_orders,
  count(*) FILTER (WHERE active AND has_events) AS covered_orders,
  CASE WHEN count(*) FILTER (WHERE active) > 0
       THEN (count(*) FILTER (WHERE active AND has_events))::DOUBLE / count(*) FILTER (WHERE active) END AS coverage
FROM j GROUP BY company_id"""

STATUS_TRANSITIONS_SQL = """SELECT company_id, from_status, to_status, count(*) AS transitions,
  count(DISTINCT order_id) AS orders
FROM (SELECT company_id, order_id, event_status AS to_status,
        lag(event_status) OVER (PARTITION BY order_id ORDER BY event_timestamp, received_at, id) AS from_status
      FROM shipment_tracking)
GROUP BY ALL"""
TRACKING_LATENCY_SQL = f"""SELECT company_id, {_DATE.format('received_at')} AS date_received, count(*) AS events,
  avg((epoch_us(received_at) - epoch_us(event_timestamp)) / 60000000.0) AS mean_delay_minutes,
  max((epoch_us(received_at) - epoch_us(event_timestamp)) / 60000000.0) AS max_delay_minutes,
  count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(event_timestamp)) / 60000000.0 > 20) AS late_events
FROM shipment_tracking GROUP BY 1, 2"""
DELIVERED_WITHOUT_DISPATCH_SQL = """SELECT order_id, company_id, first_delivered_at FROM (
  SELECT order_id, min(company_id) AS company_id,
    min(event_timestamp) FILTER (WHERE event_status = 'delivered') AS first_delivered_at,
    min(event_timestamp) FILTER (WHERE event_status IN ('dispatched', 'in_transit', 'out_for_delivery')) AS moving
  FROM shipment_tracking GROUP BY order_id)
WHERE first_delivered_at IS NOT NULL AND (moving IS NULL OR moving >= first_delivered_at)"""
STATUS_CHANGE_LOG_SQL = """WITH d AS (SELECT DISTINCT * FROM orders_enriched
                                      WHERE marketplace_order_id IS NOT NULL AND processed_at IS NOT NULL),
s AS (SELECT marketplace_order_id, processed_at, order_status,
        row_number() OVER w AS rn, lag(order_status) OVER w AS previous_status
      FROM d WINDOW w AS (PARTITION BY marketplace_order_id ORDER BY processed_at, loaded_at, order_status NULLS FIRST))
SELECT marketplace_order_id, processed_at, previous_status, order_status FROM s
WHERE rn = 1 OR order_status IS DISTINCT FROM previous_status"""
REPROCESSING_HOTSPOTS_SQL = """WITH d AS (SELECT DISTINCT * FROM orders_enriched WHERE marketplace_order_id IS NOT NULL),
per AS (SELECT marketplace_order_id, count(*) AS versions, min(processed_at) AS first_processed_at,
               max(processed_at) AS last_processed_at FROM d GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY versions DESC, marketplace_order_id ASC) AS INTEGER) AS rank,
  marketplace_order_id, versions, first_processed_at, last_processed_at
FROM per ORDER BY versions DESC, marketplace_order_id ASC LIMIT 20"""
LOOKBACK_MISSES_SQL = """SELECT order_id, marketplace_order_id, marketplace, processed_at, loaded_at,
  (epoch_us(loaded_at) - epoch_us(processed_at)) / 60000000.0 AS delay_minutes
FROM (SELECT DISTINCT * FROM orders_enriched WHERE processed_at IS NOT NULL)
WHERE ((epoch_us(loaded_at) + 899999999) // 900000000) * 900000000 > epoch_us(processed_at) + 1200000000"""


def _json_problem(col: str, want: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN NOT json_valid({col}) THEN 'invalid_json' "
            f"WHEN json_type({col}) <> '{want.upper()}' THEN 'not_{want}' END")


ORDER_LOG_JSON_QUARANTINE_SQL = f"""WITH d AS (SELECT DISTINCT * FROM orders_enriched),
p AS (
  SELECT order_id, marketplace_order_id, marketplace, processed_at, loaded_at, 'items' AS json_column,
         {_json_problem('items', 'array')} AS problem FROM d
  UNION ALL SELECT order_id, marketplace_order_id, marketplace, processed_at, loaded_at, 'shipping_info',
         {_json_problem('shipping_info', 'object')} FROM d
  UNION ALL SELECT order_id, marketplace_order_id, marketplace, processed_at, loaded_at, 'buyer_info',
         {_json_problem('buyer_info', 'object')} FROM d
  UNION ALL SELECT order_id, marketplace_order_id, marketplace, processed_at, loaded_at, 'custom_fields',
         {_json_problem('custom_fields', 'object')} FROM d)
SELECT * FROM p WHERE problem IS NOT NULL"""
UNMAPPED_TENANTS_SQL = f"""WITH {LATEST_CTE},
u AS (SELECT * FROM latest l WHERE NOT EXISTS (SELECT 1 FROM tenants t WHERE t.company_name = l.company_id)),
per AS (SELECT company_id, count(DISTINCT marketplace_order_id) AS orders FROM u GROUP BY company_id),
folded AS (SELECT lower({ws_trim('company_name')}) AS fold, min(company_name) AS close_match FROM tenants GROUP BY 1)
SELECT per.company_id, per.orders, f.close_match FROM per
LEFT JOIN folded f ON f.fold = lower({ws_trim('per.company_id')})"""
ORDER_TRACKING_RECONCILIATION_SQL = f"""WITH {LATEST_CTE},
reg AS (SELECT order_id, company_id, min(id) AS order_ref FROM receiver_orders GROUP BY ALL),
cnt AS (SELECT order_id, count(*) AS n FROM shipment_tracking GROUP BY order_id),
r AS (SELECT l.marketplace_order_id, l.marketplace, t.company_uuid AS tenant_uuid, reg.order_ref AS registered_id,
        coalesce(cnt.n, 0) AS events
      FROM latest l LEFT JOIN tenants t ON t.company_name = l.company_id
      LEFT JOIN reg ON reg.order_id = l.marketplace_order_id AND reg.company_id = t.company_uuid
      LEFT JOIN cnt ON cnt.order_id = reg.order_ref
      WHERE l.marketplace_order_id IS NOT NULL)
SELECT marketplace_order_id, marketplace, tenant_uuid, registered_id,
  CASE WHEN tenant_uuid IS NULL THEN 'unmapped_tenant' WHEN registered_id IS NULL THEN 'not_registered'
       WHEN events = 0 THEN 'no_events' ELSE 'tracked' END AS state, events
FROM r"""
REPEATED_INBOUND_EVENTS_SQL = """SELECT company_id, marketplace_order_id, event_status, event_timestamp,
  count(DISTINCT batch_id) AS requests, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM inbound_events)
WHERE company_id IS NOT NULL AND marketplace_order_id IS NOT NULL AND event_status IS NOT NULL
  AND event_timestamp IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT batch_id) >= 2"""


def _delivery_facts_sql() -> str:
    from parcelgrid.plans.orders import _ALL_LINES_CTES, _CROSSWALK_SELECT

    cross = _CROSSWALK_SELECT
    return f"""{_ALL_LINES_CTES},
cross_ids AS ({cross}),
prom AS (SELECT order_id, min(shipping_promise_date) AS promise, min(order_created_at) AS created
         FROM all_lines WHERE order_id IS NOT NULL GROUP BY order_id),
deliv AS (
  SELECT m, event_timestamp AS delivered_at, courier_name FROM (
    SELECT r.order_id AS m, t.event_timestamp, t.courier_name,
      row_number() OVER (PARTITION BY r.order_id ORDER BY t.event_timestamp, t.received_at DESC, t.id) AS rn
    FROM shipment_tracking t JOIN receiver_orders r ON r.id = t.order_id WHERE t.event_status = 'delivered')
  WHERE rn = 1),
facts AS (
  SELECT c.marketplace_order_id, c.marketplace, d.courier_name, d.delivered_at, p.promise, p.created
  FROM cross_ids c JOIN deliv d ON d.m = c.marketplace_order_id LEFT JOIN prom p ON p.order_id = c.document_order_id)"""


def _on_time_sql(by: str) -> str:
    return f"""WITH {_delivery_facts_sql()}
SELECT {by}, count(*) AS delivered, count(*) FILTER (WHERE delivered_at <= promise) AS on_time,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE delivered_at <= promise))::DOUBLE / count(*) END AS rate
FROM facts WHERE promise IS NOT NULL GROUP BY {by}"""


_PROMISED = f"""{_delivery_facts_sql()},
promised AS (
  SELECT c.marketplace_order_id, c.marketplace, p.promise, d.delivered_at
  FROM cross_ids c JOIN prom p ON p.order_id = c.document_order_id LEFT JOIN deliv d ON d.m = c.marketplace_order_id
  WHERE p.promise IS NOT NULL),
rates AS (
  SELECT marketplace, count(delivered_at) AS delivered, count(*) FILTER (WHERE delivered_at <= promise) AS on_time,
    on_time::DOUBLE / nullif(delivered, 0) AS rate
  FROM promised GROUP BY marketplace)"""

ON_TIME_RATE_SQL = f"WITH {_PROMISED}\nSELECT * FROM rates"
DELIVERY_RISK_SQL = f"""WITH {_PROMISED},
run AS (SELECT max(event_timestamp) AS run_at FROM shipment_tracking),
last AS (
  SELECT r.order_id AS m, arg_max(t.event_status, (t.event_timestamp, t.received_at, t.id)) AS latest_status
  FROM receiver_orders r LEFT JOIN shipment_tracking t ON t.order_id = r.id GROUP BY r.order_id)
SELECT marketplace_order_id, marketplace, promise AS promised_at, latest_status, (epoch_us(promise) - epoch_us(run_at)) / 3600000000.0 AS hours_left,
  CASE WHEN promise < run_at THEN 1.0 ELSE 1 - rate END AS risk
FROM promised JOIN last ON m = marketplace_order_id JOIN rates USING (marketplace), run
WHERE latest_status IS NULL OR latest_status NOT IN ('delivered', 'cancelled', 'returned')"""
COURIER_ON_TIME_RATES_SQL = _on_time_sql("marketplace, courier_name")

_REQ = """req AS (
  SELECT run_id, request_key, count(*) AS attempts, min(run_kind) AS run_kind, min(run_started_at) AS run_started_at,
    min(sent_at) AS first_sent, min(attempt) AS min_attempt, count(DISTINCT attempt) AS n_distinct,
    count(*) FILTER (WHERE retry AND NOT ok) AS retry_fail,
    arg_max_null(attempt, (attempt, sent_at, attempt_id)) AS f_attempt,
    arg_max_null(http_status, (attempt, sent_at, attempt_id)) AS f_status,
    arg_max_null(error_kind, (attempt, sent_at, attempt_id)) AS f_error,
    arg_max_null(body, (attempt, sent_at, attempt_id)) AS f_body,
    arg_max_null(ok, (attempt, sent_at, attempt_id)) AS f_ok,
    arg_max_null(retry, (attempt, sent_at, attempt_id)) AS f_retry,
    arg_max_null(marketplace, (attempt, sent_at, attempt_id)) AS f_marketplace,
    arg_max_null(event_count, (attempt, sent_at, attempt_id)) AS f_count
  FROM (SELECT *, coalesce(CASE WHEN run_kind = 'orders' THEN http_status IN (200, 201) ELSE http_status = 200 END,
                           false) AS ok,
               coalesce(http_status >= 500, false) OR coalesce(error_kind = 'timeout', false) AS retry
        FROM delivery_attempts) a
  GROUP BY run_id, request_key),
outc AS (
  SELECT *, f_ok AS succeeded,
    (min_attempt = 1 AND f_attempt = attempts AND n_distinct = attempts AND attempts <= 4
     AND retry_fail - CASE WHEN f_retry AND NOT f_ok THEN 1 ELSE 0 END = attempts - 1
     AND (attempts = 4 OR f_ok OR NOT f_retry)) AS policy_ok
  FROM req)"""

DELIVERY_REQUEST_OUTCOMES_SQL = f"""WITH {_REQ}
SELECT run_id, request_key, run_kind, attempts, f_status AS final_status, f_error AS final_error, succeeded, policy_ok
FROM outc"""

_ORDER_SUMMARY = """osum AS (
  SELECT run_id, min(run_started_at) AS run_started_at, count(*) AS total_orders,
    count(*) FILTER (WHERE succeeded) AS successful
  FROM outc WHERE run_kind = 'orders' GROUP BY run_id),
omsg AS (
  SELECT run_id, list(message ORDER BY first_sent, request_key) AS msgs FROM (
    SELECT run_id, first_sent, request_key, 'Order ' || request_key || ' (' || coalesce(f_marketplace, 'None') || '): ' ||
      CASE WHEN f_status IS NOT NULL THEN 'Failed: ' || CAST(f_status AS VARCHAR) || ' - ' || substr(coalesce(f_body, ''), 1, 100)
           WHEN f_error = 'timeout' THEN 'Timeout after 30s' ELSE 'Exception: connection error' END AS message
    FROM outc WHERE run_kind = 'orders' AND NOT succeeded) GROUP BY run_id),
orders_summary AS (
  SELECT s.run_id, s.run_started_at, s.total_orders, s.successful, s.total_orders - s.successful AS failed,
    coalesce(list_slice(m.msgs, 1, 10), CAST([] AS VARCHAR[])) AS errors
  FROM osum s LEFT JOIN omsg m USING (run_id))"""

_EVENT_SUMMARY = """ev0 AS (
  SELECT *, coalesce(CAST(f_count AS BIGINT), 0) AS n, CASE WHEN json_valid(f_body) THEN f_body END AS jb
  FROM outc WHERE run_kind = 'events'),
ev AS (
  SELECT *, coalesce(f_status = 200 AND json_type(jb) = 'OBJECT' AND len(json_keys(jb)) > 0, false) AS counted
  FROM ev0),
ev2 AS (
  SELECT *,
    CASE WHEN counted THEN coalesce(TRY_CAST(json_extract(jb, '$.created') AS BIGINT), 0)
                         + coalesce(TRY_CAST(json_extract(jb, '$.updated') AS BIGINT), 0)
         WHEN f_ok THEN n ELSE 0 END AS s,
    CASE WHEN counted THEN coalesce(TRY_CAST(json_extract(jb, '$.errors') AS BIGINT), 0)
         WHEN f_ok THEN 0 ELSE n END AS f,
    CASE WHEN counted THEN coalesce(from_json(json_extract(jb, '$.details.error_messages'), '["VARCHAR"]'),
                                    CAST([] AS VARCHAR[]))
         WHEN f_ok THEN CAST([] AS VARCHAR[])
         ELSE ['Batch ' || request_key || ': ' ||
               CASE WHEN f_status IS NOT NULL THEN 'Failed: ' || CAST(f_status AS VARCHAR) || ' - ' ||
                         substr(coalesce(f_body, ''), 1, 200)
                    WHEN f_error = 'timeout' THEN 'Timeout after 30s' ELSE 'Connection error' END] END AS msgs
  FROM ev),
esum AS (SELECT run_id, min(run_started_at) AS run_started_at, CAST(sum(n) AS BIGINT) AS total_events,
                CAST(sum(s) AS BIGINT) AS successful, CAST(sum(f) AS BIGINT) AS failed FROM ev2 GROUP BY run_id),
emsg AS (
  SELECT run_id, list(message ORDER BY TRY_CAST(request_key AS BIGINT) NULLS LAST, request_key, pos) AS msgs FROM (
    SELECT run_id, request_key, unnest(msgs) AS message, generate_subscripts(msgs, 1) AS pos FROM ev2)
  GROUP BY run_id),
events_summary AS (
  SELECT s.run_id, s.run_started_at, s.total_events, s.successful, s.failed,
    coalesce(list_slice(m.msgs, 1, 10), CAST([] AS VARCHAR[])) AS errors
  FROM esum s LEFT JOIN emsg m USING (run_id))"""

ORDER_DELIVERY_SUMMARY_SQL = f"WITH {_REQ},\n{_ORDER_SUMMARY}\nSELECT * FROM orders_summary"
EVENT_DELIVERY_SUMMARY_SQL = f"WITH {_REQ},\n{_EVENT_SUMMARY}\nSELECT * FROM events_summary"
DELIVERY_ERROR_RATE_SQL = f"""WITH {_REQ},
{_ORDER_SUMMARY},
{_EVENT_SUMMARY},
u AS (SELECT {_DATE.format('run_started_at')} AS day, 'orders' AS run_kind, total_orders AS t, failed AS f FROM orders_summary
      UNION ALL SELECT {_DATE.format('run_started_at')}, 'events', total_events, failed FROM events_summary),
g AS (SELECT day, run_kind, sum(t) AS total, sum(f) AS failed FROM u GROUP BY day, run_kind)
SELECT day, run_kind, CAST(total AS BIGINT) AS total, CAST(failed AS BIGINT) AS failed,
  CASE WHEN total > 0 THEN failed::DOUBLE / total END AS error_rate,
  CASE WHEN total > 0 THEN failed::DOUBLE / total < 0.01 END AS meets_target
FROM g"""
TENANT_DAILY_DELIVERY_REPORT_SQL = f"""WITH o AS ({DELIVERY_REQUEST_OUTCOMES_SQL}),
d AS (SELECT run_id, request_key, {_DATE.format('min(run_started_at)')} AS day FROM delivery_attempts GROUP BY ALL),
i AS (SELECT d.day, s.result, o.succeeded, o.run_kind = 'orders' AS document,
  CASE WHEN o.run_kind = 'orders' THEN s.company_id
       ELSE coalesce((SELECT min(company_name) FROM tenants WHERE company_uuid = s.company_id), s.company_id) END AS tenant
  FROM sent_items s JOIN o USING (run_id, request_key) JOIN d USING (run_id, request_key)),
c AS (SELECT day, tenant, count(*) FILTER (document) AS documents_sent, count(*) FILTER (NOT document) AS events_sent,
  count(*) FILTER (document AND NOT succeeded) AS documents_failed,
  count(*) FILTER (NOT document AND (NOT succeeded OR result IS NOT DISTINCT FROM 'error')) AS events_failed
  FROM i GROUP BY day, tenant)
SELECT *, (documents_failed + events_failed) / (documents_sent + events_sent)::DOUBLE AS failure_rate,
  (documents_failed + events_failed) / (documents_sent + events_sent)::DOUBLE < 0.01 AS meets_target FROM c"""
