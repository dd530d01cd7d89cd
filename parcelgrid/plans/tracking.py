"""Tracking-side plans: raw tracking rows, normalization, the tracking job and its side outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelgrid.operators import events as ev
from parcelgrid.operators import statuses as st
from parcelgrid.operators import tracking_rows as tr
from parcelgrid.plans.sql_common import LATEST_CTE, LOG_COLUMNS_DESC, blank, el, integer_or_null, items_of, iso_utc, js, location, ws_trim
from parcelgrid.session import use_utc
from parcelgrid.sources.tables import read_table


def _lookback(as_of, lookback_minutes):
    """Tracking feeds default to a 20-minute lookback when a run time is given; 0 means 0."""
    if as_of is None:
        return None
    return tr.DEFAULT_TRACKING_LOOKBACK if lookback_minutes is None else lookback_minutes


def _log(spark, root):
    use_utc(spark)
    return read_table(spark, root, "orders_enriched")


def meli_tracking_rows(spark: SparkSession, root: str, as_of=None, lookback_minutes=None) -> DataFrame:
    """Raw MELI tracking rows of the window."""
    return tr.public(tr.meli_tracking_rows(_log(spark, root), as_of, _lookback(as_of, lookback_minutes)))


def fala_tracking_rows(spark: SparkSession, root: str, as_of=None, lookback_minutes=None) -> DataFrame:
    """Raw FALA tracking rows of the window."""
    return tr.public(tr.fala_tracking_rows(_log(spark, root), as_of, _lookback(as_of, lookback_minutes)))


def walm_tracking_rows(spark: SparkSession, root: str, as_of=None, lookback_minutes=None) -> DataFrame:
    """Raw WALM tracking rows of the window."""
    return tr.public(tr.walm_tracking_rows(_log(spark, root), as_of, _lookback(as_of, lookback_minutes)))


def cenc_tracking_rows(spark: SparkSession, root: str, as_of=None, lookback_minutes=None) -> DataFrame:
    """Raw CENC tracking rows of the window."""
    return tr.public(tr.cenc_tracking_rows(_log(spark, root), as_of, _lookback(as_of, lookback_minutes)))


def all_tracking_rows(spark: SparkSession, root: str, as_of=None, lookback_minutes=None,
                      marketplaces=None) -> DataFrame:
    """Raw tracking rows of the chosen marketplaces under one 9-column schema."""
    return tr.all_tracking_rows(_log(spark, root), as_of, _lookback(as_of, lookback_minutes), marketplaces)


def normalized_statuses(spark: SparkSession, root: str, as_of=None, lookback_minutes=None,
                        marketplaces=None) -> DataFrame:
    """Canonical status of every raw tracking status, with the rule level that matched."""
    rows = all_tracking_rows(spark, root, as_of, lookback_minutes, marketplaces)
    return st.normalized_statuses(rows, read_table(spark, root, "status_rules"))


def unmapped_statuses(spark: SparkSession, root: str, as_of=None, lookback_minutes=None,
                      marketplaces=None) -> DataFrame:
    """Raw tracking statuses that matched no rule, per marketplace, with their count."""
    return st.unmapped_statuses(normalized_statuses(spark, root, as_of, lookback_minutes, marketplaces))


def status_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Raw statuses known per marketplace and for the general rules, with their statuses."""
    return st.status_vocabulary(read_table(spark, root, "status_rules"))


def status_rule_check(spark: SparkSession, root: str) -> DataFrame:
    """Status rules pointing outside the nine canonical statuses."""
    return st.status_rule_check(read_table(spark, root, "status_rules"))


def tracking_outcomes(spark: SparkSession, root: str, as_of=None, lookback_minutes=None,
                      marketplaces=None) -> DataFrame:
    """Every raw tracking row with its event columns and first failing reason."""
    rows = tr.all_tracking_rows(_log(spark, root), as_of, _lookback(as_of, lookback_minutes), marketplaces,
                                keep_helpers=True)
    return ev.tracking_outcomes(rows, read_table(spark, root, "tenants"), read_table(spark, root, "status_rules"))


def tracking_sync_run(spark: SparkSession, root: str, as_of=None, lookback_minutes=None,
                      marketplaces=None) -> DataFrame:
    """One normalized, validated event per recently processed order (the 15-minute job's output)."""
    return ev.tracking_events(tracking_outcomes(spark, root, as_of, lookback_minutes, marketplaces))


def tracking_rejects(spark: SparkSession, root: str, as_of=None, lookback_minutes=None,
                     marketplaces=None) -> DataFrame:
    """Tracking rows the tracking job skips, with the first reason."""
    return ev.tracking_rejects(tracking_outcomes(spark, root, as_of, lookback_minutes, marketplaces))


def transform_counts(spark: SparkSession, root: str, as_of=None, lookback_minutes=None,
                     marketplaces=None) -> DataFrame:
    """Rows in, valid events out and rows skipped by the tracking job."""
    return ev.transform_counts(tracking_outcomes(spark, root, as_of, lookback_minutes, marketplaces))


def tracking_number_fallback(spark: SparkSession, root: str, as_of=None, lookback_minutes=None,
                             marketplaces=None) -> DataFrame:
    """Tracking numbers filled from the shipping id, the sub-order number or N/A."""
    return ev.tracking_number_fallback(tracking_outcomes(spark, root, as_of, lookback_minutes, marketplaces))


def event_batches(spark: SparkSession, root: str, as_of=None, lookback_minutes=None, marketplaces=None,
                  batch_size: int = ev.DEFAULT_BATCH_SIZE) -> DataFrame:
    """The tracking job's events cut into requests of at most ``batch_size``, newest first."""
    return ev.event_batches(tracking_sync_run(spark, root, as_of, lookback_minutes, marketplaces), batch_size)


def tracking_backfill(spark: SparkSession, root: str, cadence_minutes: int = 15, lookback_minutes: int = 20) -> DataFrame:
    """Events of every quarter-hour run over the whole history."""
    from parcelgrid.operators.backfill import tracking_backfill as replay

    return replay(_log(spark, root), read_table(spark, root, "tenants"), read_table(spark, root, "status_rules"),
                  cadence_minutes, lookback_minutes)


def facility_couriers(spark: SparkSession, root: str, as_of=None, lookback_minutes=None) -> DataFrame:
    """Courier of each CENC tracking row from its first item's facility id."""
    rows = tr.cenc_tracking_rows(_log(spark, root), as_of, _lookback(as_of, lookback_minutes))
    return ev.facility_couriers(rows, read_table(spark, root, "facilities"))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB) for the plans above with their default parameters
# (whole history). Tests compare each plan with its statement.
# ---------------------------------------------------------------------------

def _first(items: str, path: str) -> str:
    return f"list_filter(list_transform({items}, lambda x: {el('x', path)}), lambda v: v IS NOT NULL)[1]"


def _ladder(items: str, path: str, ladder, contains: bool = False) -> str:
    cases = []
    for label, values in ladder:
        if contains:
            test = " OR ".join(f"lower({el('x', path)}) LIKE '{v}'" for v in values)
        else:
            test = "lower(" + el('x', path) + ") IN (" + ", ".join(f"'{v}'" for v in values) + ")"
        cases.append(f"WHEN list_bool_or(list_transform({items}, lambda x: {test})) THEN '{label}'")
    return "(CASE " + " ".join(cases) + " END)"


def _tracking_sql_ctes(base: str = LATEST_CTE, extra: str = "") -> str:
    from parcelgrid.functions.recode import CENC_LADDER, FALA_LADDER, MELI_COURIERS, WALM_LADDER

    courier = "CASE " + " ".join(f"WHEN lt = '{k}' THEN '{v}'" for k, v in MELI_COURIERS.items())
    courier += " WHEN lt IS NULL THEN 'Mercado Envíos' ELSE lt END"
    si = "shipping_info"
    return f"""{base},
meli_t AS (
  SELECT *, {js(si, '$.status')} AS st, {js(si, '$.logistic_type')} AS lt FROM latest
  WHERE marketplace = 'MELI' AND enrichment_status = 'COMPLETE'),
meli_rows AS (
  SELECT marketplace_order_id, company_id, st AS event_status, processed_at AS event_timestamp,
    {location(js(si, '$.receiver_address.city'), js(si, '$.receiver_address.state'))} AS event_location,
    {courier} AS courier_name, {js(si, '$.tracking_number')} AS tracking_number, {js(si, '$.substatus')} AS notes,
    'meli' AS marketplace, {js(si, '$.shipping_id')} AS h_shipping_id, CAST(NULL AS VARCHAR) AS h_sub_order_id,
    CAST(NULL AS VARCHAR) AS h_facility{extra}
  FROM meli_t WHERE marketplace_order_id IS NOT NULL AND {js(si, '$.shipping_id')} IS NOT NULL
    AND st IS NOT NULL AND st NOT IN ('', 'null')),
fala_t AS (
  SELECT *, {items_of('items')} AS its FROM latest WHERE marketplace = 'FALA' AND enrichment_status = 'COMPLETE'),
fala_r AS (SELECT *, {_ladder('its', '$.status', FALA_LADDER)} AS rs FROM fala_t WHERE its IS NOT NULL),
fala_rows AS (
  SELECT marketplace_order_id, company_id, rs AS event_status, processed_at AS event_timestamp,
    {location(js('buyer_info', '$.shipping_address.City'), js('buyer_info', '$.shipping_address.State'))} AS event_location,
    coalesce({js(si, '$.shipping_provider_type')}, {js(si, '$.shipment_provider')}, 'Falabella Logistics') AS courier_name,
    {js(si, '$.tracking_code')} AS tracking_number,
    coalesce({_first('its', '$.cancel_reason')} || ' - ' || {_first('its', '$.reason_detail')},
             {_first('its', '$.cancel_reason')}, {_first('its', '$.reason_detail')}) AS notes,
    'fala' AS marketplace, CAST(NULL AS VARCHAR) AS h_shipping_id, CAST(NULL AS VARCHAR) AS h_sub_order_id,
    CAST(NULL AS VARCHAR) AS h_facility{extra}
  FROM fala_r WHERE rs IS NOT NULL),
walm_t AS (
  SELECT *, {items_of('items')} AS its FROM latest WHERE marketplace = 'WALM' AND enrichment_status = 'COMPLETE'),
walm_r AS (SELECT *, {_ladder('its', '$.status', WALM_LADDER)} AS rs FROM walm_t WHERE its IS NOT NULL),
walm_rows AS (
  SELECT marketplace_order_id, company_id, rs AS event_status, processed_at AS event_timestamp,
    {location(js(si, '$.postal_address.city'), js(si, '$.postal_address.state'))} AS event_location,
    coalesce({_first('its', '$.carrier_name')}, {js(si, '$.method_code')}, 'Walmart Logistics') AS courier_name,
    coalesce({_first('its', '$.tracking_number')}, {js(si, '$.tracking_number')}) AS tracking_number,
    {_first('its', '$.cancellation_reason')} AS notes,
    'walm' AS marketplace, CAST(NULL AS VARCHAR) AS h_shipping_id, CAST(NULL AS VARCHAR) AS h_sub_order_id,
    CAST(NULL AS VARCHAR) AS h_facility{extra}
  FROM walm_r WHERE rs IS NOT NULL),
cenc_t AS (
  SELECT *, {items_of('items')} AS its FROM latest
  WHERE marketplace = 'CENC' AND enrichment_status IN ('COMPLETE', 'PARTIAL')),
cenc_r AS (SELECT *, {_ladder('its', '$.status_name', CENC_LADDER, contains=True)} AS rs FROM cenc_t WHERE its IS NOT NULL),
cenc_rows AS (
  SELECT marketplace_order_id, company_id, rs AS event_status, processed_at AS event_timestamp,
    {location(_first('its', '$.shipping_address.city'), _first('its', '$.shipping_address.region'))} AS event_location,
    {js(si, '$.carrier')} AS courier_name, {_first('its', '$.tracking_number')} AS tracking_number,
    list_filter(list_transform(its, lambda x: coalesce({el('x', '$.status_description')}, {el('x', '$.fulfillment.notes')})),
                lambda v: v IS NOT NULL)[1] AS notes,
    'cenc' AS marketplace, CAST(NULL AS VARCHAR) AS h_shipping_id, {_first('its', '$.sub_order_id')} AS h_sub_order_id,
    {_first('its', '$.facility_config_id')} AS h_facility{extra}
  FROM cenc_r WHERE rs IS NOT NULL),
tracking_wide AS (
  SELECT * FROM meli_rows UNION ALL SELECT * FROM fala_rows UNION ALL SELECT * FROM walm_rows
  UNION ALL SELECT * FROM cenc_rows),
win_rules AS (SELECT marketplace, raw_status, arg_min(status, rule_id) AS status FROM status_rules GROUP BY ALL),
normalized AS (
  SELECT w.*, coalesce(m.status, g.status, 'pending') AS canonical,
    CASE WHEN m.status IS NOT NULL THEN 'marketplace' WHEN g.status IS NOT NULL THEN 'general' ELSE 'default' END
      AS match_level
  FROM tracking_wide w
  LEFT JOIN win_rules m ON m.marketplace = w.marketplace AND m.raw_status = lower({ws_trim('w.event_status')})
  LEFT JOIN win_rules g ON g.marketplace IS NULL AND g.raw_status = lower({ws_trim('w.event_status')})),
outcomes AS (
  SELECT n.*, t.company_uuid,
    CASE WHEN {blank('n.marketplace_order_id')} THEN 'missing_marketplace_order_id'
         WHEN {blank('n.marketplace')} THEN 'missing_marketplace'
         WHEN {blank('n.company_id')} THEN 'missing_company_id'
         WHEN {blank('n.event_status')} THEN 'missing_event_status'
         WHEN n.event_timestamp IS NULL THEN 'missing_event_timestamp'
         WHEN t.company_uuid IS NULL THEN 'unmapped_tenant' END AS reason
  FROM normalized n LEFT JOIN tenants t ON t.company_name = n.company_id),
events AS (
  SELECT marketplace_order_id, company_uuid AS company_id, canonical AS event_status,
    {iso_utc('event_timestamp')} AS event_timestamp,
    nullif({ws_trim('event_location')}, '') AS event_location, nullif({ws_trim('courier_name')}, '') AS courier_name,
    nullif({ws_trim('tracking_number')}, '') AS tracking_number, nullif({ws_trim('notes')}, '') AS notes,
    lower(marketplace) AS marketplace, h_shipping_id, h_sub_order_id{extra}
  FROM outcomes WHERE reason IS NULL)"""


_TRACKING_COLS = ("marketplace_order_id, company_id, event_status, event_timestamp, event_location, courier_name, "
                  "tracking_number, notes, marketplace")
_CTES = _tracking_sql_ctes()

MELI_TRACKING_ROWS_SQL = f"WITH {_CTES}\nSELECT {_TRACKING_COLS} FROM meli_rows"
FALA_TRACKING_ROWS_SQL = f"WITH {_CTES}\nSELECT {_TRACKING_COLS} FROM fala_rows"
WALM_TRACKING_ROWS_SQL = f"WITH {_CTES}\nSELECT {_TRACKING_COLS} FROM walm_rows"
CENC_TRACKING_ROWS_SQL = f"WITH {_CTES}\nSELECT {_TRACKING_COLS} FROM cenc_rows"
ALL_TRACKING_ROWS_SQL = f"WITH {_CTES}\nSELECT {_TRACKING_COLS} FROM tracking_wide"
NORMALIZED_STATUSES_SQL = (f"WITH {_CTES}\nSELECT marketplace_order_id, marketplace, event_status AS raw_status, "
                           f"canonical AS status, match_level FROM normalized")
UNMAPPED_STATUSES_SQL = (f"WITH {_CTES}\nSELECT marketplace, event_status AS raw_status, count(*) AS \"rows\" "
                         f"FROM normalized WHERE match_level = 'default' GROUP BY ALL")
TRACKING_SYNC_RUN_SQL = f"WITH {_CTES}\nSELECT {_TRACKING_COLS} FROM events"
TRACKING_REJECTS_SQL = (f"WITH {_CTES}\nSELECT marketplace_order_id, marketplace, company_id, reason FROM outcomes "
                        f"WHERE reason IS NOT NULL")
TRANSFORM_COUNTS_SQL = (f"WITH {_CTES}\nSELECT count(*) AS input_rows, count(*) FILTER (WHERE reason IS NULL) AS valid_rows, "
                        f"count(*) FILTER (WHERE reason IS NOT NULL) AS skipped_rows FROM outcomes")
TRACKING_NUMBER_FALLBACK_SQL = f"""WITH {_CTES},
fb AS (SELECT *, CASE marketplace WHEN 'meli' THEN h_shipping_id WHEN 'cenc' THEN h_sub_order_id END AS alt FROM events)
SELECT marketplace_order_id,
  CASE WHEN {blank('tracking_number')} THEN CASE WHEN {blank('alt')} THEN 'N/A' ELSE alt END ELSE tracking_number END
    AS tracking_number,
  {blank('tracking_number')} AS filled
FROM fb"""
EVENT_BATCHES_SQL = f"""WITH {_CTES},
numbered AS (SELECT *, row_number() OVER (ORDER BY CAST(event_timestamp AS TIMESTAMPTZ) DESC,
                                          marketplace_order_id ASC) AS n FROM events)
SELECT (n - 1) // 100 + 1 AS batch_no, CAST(count(*) AS INTEGER) AS event_count,
  list({{'marketplace_order_id': marketplace_order_id, 'company_id': company_id, 'event_status': event_status,
         'event_timestamp': event_timestamp, 'event_location': event_location, 'courier_name': courier_name,
         'tracking_number': tracking_number, 'notes': notes, 'marketplace': marketplace}} ORDER BY n) AS events
FROM numbered GROUP BY 1"""
FACILITY_COURIERS_SQL = f"""WITH {_CTES},
fc AS (SELECT marketplace_order_id, {integer_or_null('h_facility')} AS facility_id FROM cenc_rows)
SELECT fc.marketplace_order_id, fc.facility_id, f.courier_name AS facility_courier
FROM fc LEFT JOIN facilities f ON f.facility_id = fc.facility_id"""
STATUS_VOCABULARY_SQL = """WITH win AS (SELECT marketplace, raw_status, arg_min(status, rule_id) AS status
                                        FROM status_rules GROUP BY ALL)
SELECT coalesce(marketplace, 'general') AS marketplace, list_sort(list_distinct(list(raw_status))) AS raw_statuses,
       list_sort(list_distinct(list(status))) AS statuses FROM win GROUP BY 1"""
STATUS_RULE_CHECK_SQL = """SELECT rule_id, marketplace, raw_status, status FROM status_rules
WHERE status NOT IN ('pending', 'ready_to_ship', 'dispatched', 'in_transit', 'out_for_delivery', 'delivered',
                     'delivery_failed', 'cancelled', 'returned')"""

_RUN_BASE = f"""bounds AS (SELECT ((epoch_us(max(processed_at)) + 899999999) // 900000000) * 900000000 AS last_us
                FROM orders_enriched),
runs AS (
  SELECT o.*, unnest(generate_series(((epoch_us(processed_at) + 899999999) // 900000000) * 900000000,
                                     least(((epoch_us(processed_at) + 1200000000) // 900000000) * 900000000,
                                           (SELECT last_us FROM bounds)), 900000000)) AS run_us
  FROM orders_enriched o WHERE processed_at IS NOT NULL),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY marketplace_order_id, run_us ORDER BY {LOG_COLUMNS_DESC}) AS rn
    FROM runs) WHERE rn = 1)"""
TRACKING_BACKFILL_SQL = (f"WITH {_tracking_sql_ctes(_RUN_BASE, ', run_us')}\n"
                         f"SELECT make_timestamptz(run_us) AS run_at, {_TRACKING_COLS} FROM events")
