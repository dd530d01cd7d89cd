"""Order-side plans: versions, the four order-line feeds, documents, rejects, payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from parcelgrid.operators import documents as docs
from parcelgrid.functions.time import minus_minutes
from parcelgrid.operators import order_lines as ol
from parcelgrid.operators.params import instant
from parcelgrid.operators.versions import latest_nested_versions, latest_order_versions as _latest
from parcelgrid.plans.sql_common import (
    LATEST_CTE, LATEST_NESTED_CTE, bad_instant, bad_integer, el, integer_or_null, iso_local, items_of, js,
    parse_instant,
)
from parcelgrid.session import use_utc
from parcelgrid.sources.tables import read_table


def _lookback(as_of, lookback_minutes):
    """Order feeds default to a 65-minute lookback when a run time is given."""
    if as_of is None:
        return None
    return ol.DEFAULT_ORDER_LOOKBACK if lookback_minutes is None else lookback_minutes


def latest_order_versions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Newest version of every order of the enriched log at ``as_of`` (all history without it)."""
    use_utc(spark)
    return _latest(read_table(spark, root, "orders_enriched"), as_of)


def meli_order_lines(spark: SparkSession, root: str, as_of=None, lookback_minutes=None) -> DataFrame:
    """MELI order lines of the window: packs folded into one order id, logistics recoded."""
    use_utc(spark)
    return ol.meli_order_lines(read_table(spark, root, "orders_enriched"), as_of, _lookback(as_of, lookback_minutes))


def fala_order_lines(spark: SparkSession, root: str, as_of=None, lookback_minutes=None) -> DataFrame:
    """FALA order lines of the window, keyed on the order number, with quantity and promise defaults."""
    use_utc(spark)
    return ol.fala_order_lines(read_table(spark, root, "orders_enriched"), as_of, _lookback(as_of, lookback_minutes))


def cenc_order_lines(spark: SparkSession, root: str, as_of=None, lookback_minutes=None) -> DataFrame:
    """CENC order lines of the window, one per distinct sub-order item."""
    use_utc(spark)
    return ol.cenc_order_lines(read_table(spark, root, "orders_enriched"), as_of, _lookback(as_of, lookback_minutes))


def walm_order_lines(spark: SparkSession, root: str, as_of=None, lookback_minutes=None,
                     walm_tenant: str | None = None) -> DataFrame:
    """WALM order lines from the nested log, one per line and line status, filtered on order date."""
    use_utc(spark)
    return ol.walm_order_lines(read_table(spark, root, "raw_orders"), as_of, _lookback(as_of, lookback_minutes),
                               walm_tenant)


def all_order_lines(spark: SparkSession, root: str, as_of=None, lookback_minutes=None,
                    walm_tenant: str | None = None, marketplaces=None) -> DataFrame:
    """Order lines of the chosen marketplaces under the one 14-column schema."""
    use_utc(spark)
    return ol.all_order_lines(read_table(spark, root, "orders_enriched"), read_table(spark, root, "raw_orders"),
                              as_of, _lookback(as_of, lookback_minutes), walm_tenant, marketplaces)


def order_outcomes(spark: SparkSession, root: str, as_of=None, lookback_minutes=None,
                   walm_tenant: str | None = None, marketplaces=None) -> DataFrame:
    """Per order id of the window: header, SKU entries, whether it is documented, and why not."""
    use_utc(spark)
    log, nested = read_table(spark, root, "orders_enriched"), read_table(spark, root, "raw_orders")
    lb = _lookback(as_of, lookback_minutes)
    return docs.order_outcomes(ol.all_order_lines(log, nested, as_of, lb, walm_tenant, marketplaces, marks=True))


def order_sync_run(spark: SparkSession, root: str, as_of=None, lookback_minutes=None,
                   walm_tenant: str | None = None, marketplaces=None) -> DataFrame:
    """One nested document per order id of the window (the hourly order job's output)."""
    return docs.order_documents(order_outcomes(spark, root, as_of, lookback_minutes, walm_tenant, marketplaces))


def order_rejects(spark: SparkSession, root: str, as_of=None, lookback_minutes=None,
                  walm_tenant: str | None = None, marketplaces=None) -> DataFrame:
    """Orders of the window that yield no document, with the first reason."""
    return docs.order_rejects(order_outcomes(spark, root, as_of, lookback_minutes, walm_tenant, marketplaces))


def order_payloads(spark: SparkSession, root: str, as_of=None, lookback_minutes=None,
                   walm_tenant: str | None = None, marketplaces=None) -> DataFrame:
    """The JSON request body of every order document."""
    return docs.order_payloads(order_sync_run(spark, root, as_of, lookback_minutes, walm_tenant, marketplaces))


def order_document_changes(spark: SparkSession, root: str, as_of=None, previous_as_of=None, lookback_minutes=None,
                           walm_tenant: str | None = None, marketplaces=None) -> DataFrame:
    """Documents that are new or changed since the previous run, so that only these are sent again.

    The previous run is 60 minutes before ``as_of`` unless given. Without ``as_of``, both runs take the whole
    history up to their time, the current one at the log's latest ``processed_at``.
    """
    use_utc(spark)
    log, nested = read_table(spark, root, "orders_enriched"), read_table(spark, root, "raw_orders")
    lookback = _lookback(as_of, lookback_minutes)
    now = log.select(F.max("processed_at")).scalar() if as_of is None else instant(as_of)
    before = minus_minutes(now, 60) if previous_as_of is None else instant(previous_as_of)

    def documents(at):
        return docs.order_documents(docs.order_outcomes(
            ol.all_order_lines(log, nested, at, lookback, walm_tenant, marketplaces, marks=True)))
    return docs.document_changes(documents(now), documents(before))


def order_id_crosswalk(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Tracking id (marketplace_order_id) → the order id its document uses."""
    use_utc(spark)
    return order_crosswalk(read_table(spark, root, "orders_enriched"), read_table(spark, root, "raw_orders"), as_of)


def order_crosswalk(log: DataFrame, nested: DataFrame, as_of=None) -> DataFrame:
    """Tracking id (marketplace_order_id) → the order id its document uses, from newest versions."""
    from parcelgrid.functions.json import parse_object, text_struct

    latest = _latest(log, as_of, ["marketplace_order_id", "marketplace", "custom_fields"])
    nested_latest = latest_nested_versions(nested, as_of, ["purchaseOrderId", "customerOrderId"])
    rows = latest.where(F.col("marketplace_order_id").isNotNull()
                        & F.col("marketplace").isin("MELI", "FALA", "WALM", "CENC"))
    cf = parse_object(F.col("custom_fields"), text_struct("pack_id", "order_number"))
    rows = rows.select("marketplace_order_id", "marketplace", cf.alias("_cf"))
    walm = nested_latest.select(F.col("purchaseOrderId").alias("_po"), F.col("customerOrderId").alias("_co"))
    m = F.col("marketplace")
    joined = rows.join(walm, (m == "WALM") & (F.col("marketplace_order_id") == F.col("_po")), "left")
    doc_id = (F.when(m == "MELI", F.coalesce(F.col("_cf.pack_id"), F.col("marketplace_order_id")))
              .when(m == "FALA", F.col("_cf.order_number"))
              .when(m == "CENC", F.col("marketplace_order_id"))
              .when(m == "WALM", F.col("_co")))
    return joined.select("marketplace_order_id", F.lower(m).alias("marketplace"), doc_id.alias("document_order_id"))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB) for the plans above with their default parameters
# (whole history). Tests compare each plan with its statement.
# ---------------------------------------------------------------------------

LATEST_ORDER_VERSIONS_SQL = f"""WITH {LATEST_CTE}
SELECT order_id, marketplace_order_id, marketplace, company_id, order_status, order_created_at, processed_at,
       loaded_at, enrichment_status, items, shipping_info, buyer_info, custom_fields FROM latest"""

_MELI_LOGISTIC = """CASE WHEN lt = 'fulfillment' THEN 'full' WHEN lt = 'self_service' THEN 'flex'
  WHEN lt = 'cross_docking' THEN 'colecta' WHEN lt = 'xd_drop_off' THEN 'centro envio'
  WHEN lower(lt) LIKE 'blue%' AND lower(lt) LIKE '%express' THEN 'bluexpress'
  WHEN lt IS NULL THEN 'full' ELSE lt END"""

_MELI_LINES = f"""meli_rows AS (
  SELECT *, {items_of('items')} AS its, {js('shipping_info', '$.logistic_type')} AS lt FROM latest WHERE marketplace = 'MELI'),
meli_flagged AS (
  SELECT *, coalesce(list_bool_or(list_transform(its, lambda x: {bad_integer(el('x', '$.quantity'))})), false) AS bad
  FROM meli_rows),
meli_lines AS (
  SELECT DISTINCT 'meli' AS marketplace, coalesce({js('custom_fields', '$.pack_id')}, marketplace_order_id) AS order_id,
    {js('shipping_info', '$.shipping_id')} AS shipping_id, {_MELI_LOGISTIC} AS logistic_type, order_status AS status,
    {js('shipping_info', '$.status')} AS shipping_status, {el('it', '$.seller_sku')} AS seller_sku,
    {el('it', '$.marketplace_item_id')} AS market_place_match_id, {el('it', '$.title')} AS sku_name,
    {integer_or_null(el('it', '$.quantity'))} AS quantity, order_created_at,
    order_created_at + INTERVAL 48 HOUR AS shipping_promise_date,
    coalesce({el('it', '$.variation_id')}, '') AS order_item_id, company_id
  FROM meli_flagged, unnest(its) AS u(it) WHERE NOT bad)"""

_FALA_LINES = f"""fala_rows AS (
  SELECT *, {items_of('items')} AS its, {js('shipping_info', '$.promised_shipping_time')} AS pst,
         {js('custom_fields', '$.order_number')} AS onum FROM latest WHERE marketplace = 'FALA'),
fala_flagged AS (
  SELECT *, (coalesce(list_bool_or(list_transform(its, lambda x: {bad_integer(el('x', '$.quantity'))})), false)
             OR {bad_instant('pst')}) AS bad FROM fala_rows),
fala_lines AS (
  SELECT DISTINCT 'fala' AS marketplace, onum AS order_id, onum AS shipping_id,
    {js('shipping_info', '$.shipment_provider')} AS logistic_type, order_status AS status, 'active' AS shipping_status,
    {el('it', '$.seller_sku')} AS seller_sku, {el('it', '$.marketplace_sku')} AS market_place_match_id,
    {el('it', '$.title')} AS sku_name, coalesce({integer_or_null(el('it', '$.quantity'))}, 1) AS quantity,
    order_created_at, coalesce({parse_instant('pst')}, order_created_at) AS shipping_promise_date,
    {el('it', '$.marketplace_item_id')} AS order_item_id, company_id
  FROM fala_flagged, unnest(its) AS u(it) WHERE NOT bad)"""

_CENC_FIELDS = ["order_item_id", "sub_order_id", "seller_sku", "marketplace_product_id", "product_name", "quantity",
                "carrier", "arrival_date", "status_name"]
_CENC_STRUCT = ", ".join(f"'{f}': {el('x', '$.' + f)}" for f in _CENC_FIELDS)
_CENC_LINES = f"""cenc_rows AS (
  SELECT *, list_distinct(list_transform({items_of('items')}, lambda x: {{{_CENC_STRUCT}}})) AS its
  FROM latest WHERE marketplace = 'CENC'),
cenc_flagged AS (
  SELECT *, coalesce(list_bool_or(list_transform(its, lambda x:
      {bad_integer('x.quantity')} OR {bad_instant('x.arrival_date')})), false) AS bad FROM cenc_rows),
cenc_lines AS (
  SELECT 'cenc' AS marketplace, marketplace_order_id AS order_id, it.sub_order_id AS shipping_id,
    coalesce(it.carrier, 'Unknown') AS logistic_type, coalesce(it.status_name, order_status) AS status,
    'active' AS shipping_status, regexp_replace(it.seller_sku, '-1$', '') AS seller_sku,
    it.marketplace_product_id AS market_place_match_id, it.product_name AS sku_name,
    coalesce({integer_or_null('it.quantity')}, 1) AS quantity, order_created_at,
    {parse_instant('it.arrival_date')} AS shipping_promise_date, it.order_item_id AS order_item_id, company_id
  FROM cenc_flagged, unnest(its) AS u(it) WHERE NOT bad)"""

_WALM_LINES = f"""walm_flagged AS (
  SELECT *, coalesce(list_bool_or(list_transform(orderLines.orderLine,
      lambda t: {bad_integer('t.orderLineQuantity.amount')})), false) AS bad FROM latest_nested),
walm_pairs AS (
  SELECT w.*, t FROM walm_flagged w, unnest(w.orderLines.orderLine) AS u(t) WHERE NOT bad),
walm_lines AS (
  SELECT DISTINCT 'walm' AS marketplace, customerOrderId AS order_id, purchaseOrderId AS shipping_id,
    shippingInfo.methodCode AS logistic_type, s.status AS status, s.trackingInfo.packageStatus AS shipping_status,
    t.item.sku AS seller_sku, t.item.sku AS market_place_match_id, t.item.productName AS sku_name,
    {integer_or_null('t.orderLineQuantity.amount')} AS quantity, timezone('UTC', epoch_ms(orderDate)) AS order_created_at,
    timezone('UTC', epoch_ms(shippingInfo.estimatedShipDate)) AS shipping_promise_date,
    purchaseOrderId AS order_item_id, CAST(NULL AS VARCHAR) AS company_id
  FROM walm_pairs, unnest(t.orderLineStatuses.orderLineStatus) AS v(s))"""

_LINE_COLS = ("marketplace, order_id, shipping_id, logistic_type, status, shipping_status, seller_sku, "
              "market_place_match_id, sku_name, quantity, order_created_at, shipping_promise_date, order_item_id, "
              "company_id")

MELI_ORDER_LINES_SQL = f"WITH {LATEST_CTE},\n{_MELI_LINES}\nSELECT {_LINE_COLS} FROM meli_lines"
FALA_ORDER_LINES_SQL = f"WITH {LATEST_CTE},\n{_FALA_LINES}\nSELECT {_LINE_COLS} FROM fala_lines"
CENC_ORDER_LINES_SQL = f"WITH {LATEST_CTE},\n{_CENC_LINES}\nSELECT {_LINE_COLS} FROM cenc_lines"
WALM_ORDER_LINES_SQL = f"WITH {LATEST_NESTED_CTE},\n{_WALM_LINES}\nSELECT {_LINE_COLS} FROM walm_lines"

_ALL_LINES_CTES = f"""{LATEST_CTE},
{LATEST_NESTED_CTE},
{_MELI_LINES},
{_FALA_LINES},
{_CENC_LINES},
{_WALM_LINES},
all_lines AS (
  SELECT {_LINE_COLS} FROM walm_lines UNION ALL SELECT {_LINE_COLS} FROM cenc_lines
  UNION ALL SELECT {_LINE_COLS} FROM fala_lines UNION ALL SELECT {_LINE_COLS} FROM meli_lines)"""

ALL_ORDER_LINES_SQL = f"WITH {_ALL_LINES_CTES}\nSELECT * FROM all_lines"

_LINE_ORDER = ("marketplace ASC NULLS LAST, order_created_at DESC NULLS LAST, order_item_id ASC NULLS LAST, "
               "shipping_id ASC NULLS LAST, logistic_type ASC NULLS LAST, status ASC NULLS LAST, "
               "shipping_status ASC NULLS LAST, seller_sku ASC NULLS LAST, market_place_match_id ASC NULLS LAST, "
               "sku_name ASC NULLS LAST, quantity ASC NULLS LAST, shipping_promise_date ASC NULLS LAST, "
               "company_id ASC NULLS LAST")

DOCUMENT_CTES = f"""{_ALL_LINES_CTES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_LINE_ORDER}) AS pos,
         coalesce(seller_sku, 'None') AS sku_key
  FROM all_lines WHERE order_id IS NOT NULL),
per_order AS (
  SELECT order_id, bool_or(quantity IS NULL) AS null_qty FROM ranked GROUP BY order_id),
heads AS (SELECT r.*, p.null_qty FROM ranked r JOIN per_order p USING (order_id) WHERE r.pos = 1),
sku_last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, sku_key ORDER BY pos DESC) AS back FROM ranked)
  WHERE back = 1),
sku_maps AS (
  SELECT order_id, map_from_entries(list({{'k': sku_key, 'v': {{'quantity': quantity, 'name': coalesce(sku_name, 'None'),
      'market_place_match_id': coalesce(market_place_match_id, 'None'),
      'order_item_id': coalesce(order_item_id, 'None')}}}} ORDER BY sku_key)) AS sku
  FROM sku_last GROUP BY order_id),
docs AS (
  SELECT h.order_id AS "order", coalesce(h.shipping_id, 'None') AS shipping_id, coalesce(h.status, 'None') AS status,
    coalesce(h.shipping_status, 'None') AS shipping_status, coalesce(h.logistic_type, 'None') AS logistic_type,
    coalesce(h.marketplace, 'None') AS market_place, {iso_local('h.order_created_at')} AS order_created_at,
    {iso_local('h.shipping_promise_date')} AS shipping_promise_date, coalesce(h.company_id, 'None') AS client_id,
    m.sku
  FROM heads h JOIN sku_maps m USING (order_id)
  WHERE NOT h.null_qty AND h.order_created_at IS NOT NULL)"""

ORDER_SYNC_RUN_SQL = f"WITH {DOCUMENT_CTES}\nSELECT * FROM docs"

_CANDIDATES = f"""cand AS (
  SELECT coalesce({js('custom_fields', '$.pack_id')}, marketplace_order_id) AS order_id, 'meli' AS marketplace, bad,
         coalesce(len(its), 0) AS elements FROM meli_flagged
  UNION ALL SELECT onum, 'fala', bad, coalesce(len(its), 0) FROM fala_flagged
  UNION ALL SELECT marketplace_order_id, 'cenc', bad, coalesce(len(its), 0) FROM cenc_flagged
  UNION ALL SELECT customerOrderId, 'walm', bad,
         coalesce(list_sum(list_transform(orderLines.orderLine,
                  lambda t: coalesce(len(t.orderLineStatuses.orderLineStatus), 0))), 0) FROM walm_flagged)"""

ORDER_REJECTS_SQL = f"""WITH {DOCUMENT_CTES},
{_CANDIDATES},
marks AS (SELECT order_id, min(marketplace) AS marketplace, bool_or(bad AND elements > 0) AS bad FROM cand
          WHERE order_id IS NOT NULL GROUP BY order_id),
line_orders AS (
  SELECT order_id, min(marketplace) AS marketplace, bool_or(quantity IS NULL) AS null_qty,
         bool_or(pos = 1 AND order_created_at IS NULL) AS no_created FROM ranked GROUP BY order_id),
everything AS (
  SELECT coalesce(l.order_id, m.order_id) AS order_id,
         CASE WHEN l.marketplace IS NULL THEN m.marketplace WHEN m.marketplace IS NULL THEN l.marketplace
              ELSE least(l.marketplace, m.marketplace) END AS marketplace,
         coalesce(m.bad, false) AS bad, coalesce(l.null_qty, false) AS null_qty,
         coalesce(l.no_created, false) AS no_created
  FROM line_orders l FULL OUTER JOIN marks m USING (order_id))
SELECT order_id, marketplace,
       CASE WHEN bad THEN 'bad_value' WHEN null_qty THEN 'missing_quantity' ELSE 'missing_created_at' END AS reason
FROM everything WHERE order_id NOT IN (SELECT "order" FROM docs) AND (bad OR null_qty OR no_created)"""

_CROSSWALK_SELECT = f"""SELECT l.marketplace_order_id, lower(l.marketplace) AS marketplace,
  CASE l.marketplace WHEN 'MELI' THEN coalesce({js('l.custom_fields', '$.pack_id')}, l.marketplace_order_id)
    WHEN 'FALA' THEN {js('l.custom_fields', '$.order_number')} WHEN 'CENC' THEN l.marketplace_order_id
    WHEN 'WALM' THEN n.customerOrderId END AS document_order_id
FROM latest l LEFT JOIN latest_nested n ON l.marketplace = 'WALM' AND n.purchaseOrderId = l.marketplace_order_id
WHERE l.marketplace_order_id IS NOT NULL AND l.marketplace IN ('MELI', 'FALA', 'WALM', 'CENC')"""

ORDER_ID_CROSSWALK_SQL = f"""WITH {LATEST_CTE},
{LATEST_NESTED_CTE}
{_CROSSWALK_SELECT}"""

ORDER_PAYLOADS_SQL = f"""WITH {DOCUMENT_CTES}
SELECT "order", CAST(to_json({{'order': "order", 'shipping_id': shipping_id, 'status': status,
  'shipping_status': shipping_status, 'logistic_type': logistic_type, 'market_place': market_place,
  'order_created_at': order_created_at, 'shipping_promise_date': shipping_promise_date, 'client_id': client_id,
  'sku': sku}}) AS VARCHAR) AS body
FROM docs"""
