"""Receiver plans: validation, order resolution, ingest outcomes, the tracking upsert, responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from parcelgrid.operators import inbound as ib
from parcelgrid.plans.sql_common import blank, parse_instant
from parcelgrid.session import use_utc
from parcelgrid.sources.tables import read_table


def _events(spark, root):
    use_utc(spark)
    return ib.distinct_events(read_table(spark, root, "inbound_events"))


def latest_receipt(spark: SparkSession, root: str):
    """Default run time of receiver plans: the latest request's ``received_at``, as a scalar
    subquery evaluated inside the plan (no separate job, nothing collected)."""
    return read_table(spark, root, "inbound_events").select(F.max("received_at")).scalar()


def inbound_event_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Inbound events failing payload validation, with the first failed check."""
    return ib.inbound_event_quarantine(_events(spark, root))


def inbound_batch_validation(spark: SparkSession, root: str) -> DataFrame:
    """Accept or refuse each inbound request as a whole, before any data is touched."""
    return ib.inbound_batch_validation(_events(spark, root))


def resolve_event_orders(spark: SparkSession, root: str) -> DataFrame:
    """The registered internal order of every event of a valid request."""
    events = _events(spark, root)
    valid = ib.valid_events(events, ib.inbound_batch_validation(events))
    return ib.resolve_event_orders(valid, read_table(spark, root, "receiver_orders")).select(
        "batch_id", "position", "marketplace_order_id", "company_id", "order_ref")


def tenant_mismatch_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid events whose order is registered only under other tenants."""
    events = _events(spark, root)
    orders = read_table(spark, root, "receiver_orders")
    valid = ib.valid_events(events, ib.inbound_batch_validation(events))
    return ib.tenant_mismatch_events(ib.resolve_event_orders(valid, orders), orders)


def ingest_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct inbound event with its outcome and resolved order."""
    return ib.ingest_outcomes(_events(spark, root), read_table(spark, root, "receiver_orders"),
                              read_table(spark, root, "shipment_tracking"))


def receiver_ingest_run(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every inbound event: created, updated, skipped, error or invalid."""
    return ib.receiver_ingest_run(ingest_outcomes(spark, root))


def tracking_upsert(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The whole stored tracking table after applying the inbound events once."""
    as_of = latest_receipt(spark, root) if as_of is None else as_of
    return ib.tracking_upsert(ingest_outcomes(spark, root), read_table(spark, root, "shipment_tracking"), as_of)


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """The receiver's response for every request: status, counts and skipped orders."""
    events = _events(spark, root)
    outcomes = ib.ingest_outcomes(events, read_table(spark, root, "receiver_orders"),
                                  read_table(spark, root, "shipment_tracking"))
    return ib.ingest_summary(outcomes, ib.inbound_batch_validation(events))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB) for the plans above.
# ---------------------------------------------------------------------------
_UUID_RE = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
_INGEST_CTES = f"""ev AS (SELECT DISTINCT * FROM inbound_events),
q AS (
  SELECT *, CASE WHEN {blank('marketplace_order_id')} THEN 'missing_marketplace_order_id'
    WHEN {blank('marketplace')} THEN 'missing_marketplace' WHEN {blank('company_id')} THEN 'missing_company_id'
    WHEN {blank('event_status')} THEN 'missing_event_status' WHEN {blank('event_timestamp')} THEN 'missing_event_timestamp'
    WHEN marketplace NOT IN ('meli', 'fala', 'walm', 'cenc') THEN 'bad_marketplace'
    WHEN NOT regexp_full_match(company_id, '{_UUID_RE}') THEN 'bad_company_id'
    WHEN {parse_instant('event_timestamp')} IS NULL THEN 'bad_timestamp' END AS reason
  FROM ev),
bv AS (
  SELECT batch_id, min(received_at) AS received_at, CAST(count(*) AS INTEGER) AS event_count,
         arg_min(reason, position) FILTER (WHERE reason IS NOT NULL) AS first_bad, count(reason) AS nbad
  FROM q GROUP BY batch_id),
validation AS (
  SELECT batch_id, received_at, event_count, (event_count <= 100 AND nbad = 0) AS valid,
         CASE WHEN event_count > 100 THEN 'too_many_events' ELSE first_bad END AS reason FROM bv),
reg AS (SELECT order_id, company_id, min(id) AS order_ref FROM receiver_orders GROUP BY ALL),
own AS (SELECT order_id, list_sort(list_distinct(list(company_id))) AS owners FROM receiver_orders GROUP BY order_id),
vev AS (SELECT q.* FROM q JOIN validation v USING (batch_id) WHERE v.valid),
res AS (SELECT vev.*, reg.order_ref FROM vev LEFT JOIN reg
        ON reg.order_id = vev.marketplace_order_id AND reg.company_id = vev.company_id),
hits AS (SELECT *, {parse_instant('event_timestamp')} AS ts FROM res WHERE order_ref IS NOT NULL),
firsts AS (SELECT *, row_number() OVER (PARTITION BY order_ref, event_status, ts
                                        ORDER BY received_at, batch_id, position) AS k FROM hits),
sk AS (SELECT DISTINCT order_id, event_status, event_timestamp FROM shipment_tracking),
classified AS (
  SELECT f.batch_id, f.position, CASE WHEN f.k = 1 AND sk.order_id IS NULL THEN 'created' ELSE 'updated' END AS outcome,
         f.order_ref
  FROM firsts f LEFT JOIN sk ON sk.order_id = f.order_ref AND sk.event_status = f.event_status
                            AND sk.event_timestamp = f.ts),
outcomes AS (
  SELECT q.batch_id, q.position, 'invalid' AS outcome, CAST(NULL AS VARCHAR) AS order_ref
  FROM q JOIN validation v USING (batch_id) WHERE NOT v.valid
  UNION ALL
  SELECT res.batch_id, res.position, CASE WHEN len(coalesce(own.owners, [])) > 0 THEN 'error' ELSE 'skipped' END,
         CAST(NULL AS VARCHAR)
  FROM res LEFT JOIN own ON own.order_id = res.marketplace_order_id WHERE res.order_ref IS NULL
  UNION ALL SELECT * FROM classified)"""

INBOUND_EVENT_QUARANTINE_SQL = f"WITH {_INGEST_CTES}\nSELECT batch_id, position, reason FROM q WHERE reason IS NOT NULL"
INBOUND_BATCH_VALIDATION_SQL = f"WITH {_INGEST_CTES}\nSELECT * FROM validation"
RESOLVE_EVENT_ORDERS_SQL = (f"WITH {_INGEST_CTES}\nSELECT batch_id, position, marketplace_order_id, company_id, order_ref "
                            f"FROM res")
TENANT_MISMATCH_EVENTS_SQL = f"""WITH {_INGEST_CTES}
SELECT * FROM (
  SELECT res.batch_id, res.position, res.marketplace_order_id, res.company_id,
         list_sort(list_filter(own.owners, lambda c: c <> res.company_id)) AS owner_company_ids
  FROM res JOIN own ON own.order_id = res.marketplace_order_id WHERE res.order_ref IS NULL)
WHERE len(owner_company_ids) > 0"""
RECEIVER_INGEST_RUN_SQL = f"WITH {_INGEST_CTES}\nSELECT * FROM outcomes"

_FIELDS = ["event_location", "courier_name", "tracking_number", "notes"]
TRACKING_UPSERT_SQL = f"""WITH {_INGEST_CTES},
run AS (SELECT max(received_at) AS run_at FROM inbound_events),
applied AS (
  SELECT h.*, o.outcome, row_number() OVER (PARTITION BY h.order_ref, h.event_status, h.ts
                                            ORDER BY h.received_at, h.batch_id, h.position) AS ord
  FROM hits h JOIN outcomes o USING (batch_id, position) WHERE o.outcome IN ('created', 'updated')),
perkey AS (
  SELECT order_ref, event_status, ts, bool_or(outcome = 'created') AS created, arg_min(company_id, ord) AS company_id,
    {", ".join(f"arg_max({c}, ord) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _FIELDS)}
  FROM applied GROUP BY order_ref, event_status, ts)
SELECT s.id, s.order_id, s.company_id, s.event_status, s.event_timestamp,
  {", ".join(f"coalesce(p.{c}, s.{c}) AS {c}" for c in _FIELDS)},
  CASE WHEN p.order_ref IS NOT NULL THEN (SELECT run_at FROM run) ELSE s.received_at END AS received_at, s.created_at
FROM shipment_tracking s LEFT JOIN perkey p
  ON p.order_ref = s.order_id AND p.event_status = s.event_status AND p.ts = s.event_timestamp
UNION ALL
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' ||
       substr(h, 21, 12) AS id, order_ref, company_id, event_status, ts,
       {", ".join(_FIELDS)}, (SELECT run_at FROM run), (SELECT run_at FROM run)
FROM (SELECT *, sha256(order_ref || '|' || event_status || '|' || CAST(epoch_us(ts) AS VARCHAR)) AS h
      FROM perkey WHERE created)"""

INGEST_SUMMARY_SQL = f"""WITH {_INGEST_CTES},
per AS (
  SELECT o.batch_id, count(*) AS n, count(*) FILTER (WHERE o.outcome = 'created') AS created,
    count(*) FILTER (WHERE o.outcome = 'updated') AS updated, count(*) FILTER (WHERE o.outcome = 'skipped') AS skipped,
    count(*) FILTER (WHERE o.outcome = 'error') AS errors,
    list(coalesce(q.marketplace_order_id, 'None') || ' (Order not found in Supabase)' ORDER BY q.position)
      FILTER (WHERE o.outcome = 'skipped') AS sk
  FROM outcomes o JOIN q USING (batch_id, position) GROUP BY o.batch_id)
SELECT per.batch_id,
  CASE WHEN NOT v.valid THEN 'error' WHEN skipped = 0 AND errors = 0 THEN 'success' ELSE 'partial_success' END AS status,
  CASE WHEN v.valid THEN n ELSE 0 END AS processed, CASE WHEN v.valid THEN created ELSE 0 END AS created,
  CASE WHEN v.valid THEN updated ELSE 0 END AS updated, CASE WHEN v.valid THEN skipped ELSE 0 END AS skipped,
  CASE WHEN v.valid THEN errors ELSE 0 END AS errors,
  CASE WHEN v.valid THEN coalesce(sk, CAST([] AS VARCHAR[])) ELSE CAST([] AS VARCHAR[]) END AS skipped_orders,
  CASE WHEN NOT v.valid THEN 'Invalid payload: ' || v.reason END AS message
FROM per JOIN validation v USING (batch_id)"""
