"""Canonical order lines of the four marketplace feeds, under one 14-column schema.

MELI, FALA and CENC come from one pass over the newest versions of the
enriched log: each marketplace's rules are a spec of expressions picked by the
row's marketplace with ``CASE WHEN``, so the log is scanned and ranked once.
Per row: one JSON parse per column → flag whole orders with unreadable values
(``_bad``) → explode items (inner: NULL, invalid or empty arrays give no
lines) → conform. WALM comes from the nested purchase-order log (lines ×
line statuses). ``log_order_candidates`` and ``order_candidates`` return the
rows before exploding, with ``_bad`` and ``_elements`` (the number of lines the
row would give), which the order job uses to report rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from parcelgrid.functions.json import any_item, parse_items, parse_object, text_struct
from parcelgrid.functions.recode import meli_logistic_type
from parcelgrid.functions.text import bad_integer, integer_or_null, strip_sku_suffix
from parcelgrid.functions.time import bad_instant, from_epoch_millis, minus_minutes, parse_instant, plus_hours
from parcelgrid.operators.params import choose_marketplaces, instant, union_all
from parcelgrid.operators.versions import latest_nested_versions, recent_latest_versions

LINE_COLUMNS = [
    "marketplace", "order_id", "shipping_id", "logistic_type", "status", "shipping_status",
    "seller_sku", "market_place_match_id", "sku_name", "quantity", "order_created_at",
    "shipping_promise_date", "order_item_id", "company_id",
]
ORDER_FEEDS = ["walm", "cenc", "fala", "meli"]
DEFAULT_ORDER_LOOKBACK = 65

# One schema per JSON column covering the fields the three log-based feeds read.
LOG_ITEM = text_struct("seller_sku", "marketplace_item_id", "title", "quantity", "variation_id", "marketplace_sku",
                       "order_item_id", "sub_order_id", "marketplace_product_id", "product_name", "carrier",
                       "arrival_date", "status_name")
LOG_SHIPPING = text_struct("shipping_id", "status", "logistic_type", "shipment_provider", "promised_shipping_time")
LOG_CUSTOM = text_struct("pack_id", "order_number")
# Item fields whose values decide whether two CENC items are the same.
CENC_ITEM_FIELDS = ["order_item_id", "sub_order_id", "seller_sku", "marketplace_product_id", "product_name",
                    "quantity", "carrier", "arrival_date", "status_name"]
LOG_FEEDS = ["meli", "fala", "cenc"]


def _meli_rows(si: Column, cf: Column, items: Column):
    return {"items": items, "order_id": F.coalesce(cf["pack_id"], F.col("marketplace_order_id")),
            "bad": any_item(items, lambda it: bad_integer(it["quantity"]))}


def _fala_rows(si: Column, cf: Column, items: Column):
    bad = any_item(items, lambda it: bad_integer(it["quantity"])) | bad_instant(si["promised_shipping_time"])
    return {"items": items, "order_id": cf["order_number"], "bad": bad}


def _cenc_rows(si: Column, cf: Column, items: Column):
    keep = set(CENC_ITEM_FIELDS)
    own = F.array_distinct(F.transform(items, lambda x: F.struct(*[
        (x[f.name] if f.name in keep else F.lit(None).cast("string")).alias(f.name) for f in LOG_ITEM.fields])))
    bad = any_item(own, lambda it: bad_integer(it["quantity"]) | bad_instant(it["arrival_date"]))
    return {"items": own, "order_id": F.col("marketplace_order_id"), "bad": bad}


def _meli_line(it: Column, si: Column) -> dict:
    return {
        "order_id": F.col("_order_id"), "shipping_id": si["shipping_id"],
        "logistic_type": meli_logistic_type(si["logistic_type"]), "status": F.col("order_status"),
        "shipping_status": si["status"], "seller_sku": it["seller_sku"], "market_place_match_id": it["marketplace_item_id"],
        "sku_name": it["title"], "quantity": integer_or_null(it["quantity"]),
        "shipping_promise_date": plus_hours(F.col("order_created_at"), 48),
        "order_item_id": F.coalesce(it["variation_id"], F.lit("")),
    }


def _fala_line(it: Column, si: Column) -> dict:
    return {
        "order_id": F.col("_order_id"), "shipping_id": F.col("_order_id"), "logistic_type": si["shipment_provider"],
        "status": F.col("order_status"), "shipping_status": F.lit("active"), "seller_sku": it["seller_sku"],
        "market_place_match_id": it["marketplace_sku"], "sku_name": it["title"],
        "quantity": F.coalesce(integer_or_null(it["quantity"]), F.lit(1).cast("bigint")),
        "shipping_promise_date": F.coalesce(parse_instant(si["promised_shipping_time"]), F.col("order_created_at")),
        "order_item_id": it["marketplace_item_id"],
    }


def _cenc_line(it: Column, si: Column) -> dict:
    return {
        "order_id": F.col("marketplace_order_id"), "shipping_id": it["sub_order_id"],
        "logistic_type": F.coalesce(it["carrier"], F.lit("Unknown")),
        "status": F.coalesce(it["status_name"], F.col("order_status")), "shipping_status": F.lit("active"),
        "seller_sku": strip_sku_suffix(it["seller_sku"]), "market_place_match_id": it["marketplace_product_id"],
        "sku_name": it["product_name"], "quantity": F.coalesce(integer_or_null(it["quantity"]), F.lit(1).cast("bigint")),
        "shipping_promise_date": parse_instant(it["arrival_date"]), "order_item_id": it["order_item_id"],
    }


_ROW_SPECS = {"meli": _meli_rows, "fala": _fala_rows, "cenc": _cenc_rows}
_LINE_SPECS = {"meli": _meli_line, "fala": _fala_line, "cenc": _cenc_line}


def _pick(chosen, values: dict) -> Column:
    expr = None
    for code in chosen:
        cond = F.col("marketplace") == code.upper()
        expr = F.when(cond, values[code]) if expr is None else expr.when(cond, values[code])
    return expr


def log_order_candidates(log: DataFrame, as_of, lookback_minutes=DEFAULT_ORDER_LOOKBACK, marketplaces=None,
                         latest: DataFrame | None = None) -> DataFrame:
    """Newest versions of the chosen log feeds with their items, output order id and flags.

    ``_bad``: some value of the order is present but unreadable (the order gives
    no lines); ``_elements``: how many lines its items would give.
    """
    chosen = [m for m in choose_marketplaces(marketplaces, ORDER_FEEDS, ORDER_FEEDS) if m in LOG_FEEDS]
    if latest is None:
        latest = recent_latest_versions(log, as_of, lookback_minutes)
    rows = latest.where(F.col("marketplace").isin([c.upper() for c in chosen])).select(
        "*", parse_items(F.col("items"), LOG_ITEM).alias("_raw_items"),
        parse_object(F.col("shipping_info"), LOG_SHIPPING).alias("_si"),
        parse_object(F.col("custom_fields"), LOG_CUSTOM).alias("_cf"))
    specs = {c: _ROW_SPECS[c](F.col("_si"), F.col("_cf"), F.col("_raw_items")) for c in chosen}
    return rows.select(
        "*",
        _pick(chosen, {c: specs[c]["items"] for c in chosen}).alias("_items"),
        _pick(chosen, {c: specs[c]["order_id"] for c in chosen}).alias("_order_id"),
        F.coalesce(_pick(chosen, {c: specs[c]["bad"] for c in chosen}), F.lit(False)).alias("_bad"),
        F.lower(F.col("marketplace")).alias("_marketplace"),
    ).withColumn("_elements", F.coalesce(F.size("_items"), F.lit(0))).drop("_raw_items")


def log_order_lines(log: DataFrame, as_of, lookback_minutes=DEFAULT_ORDER_LOOKBACK, marketplaces=None,
                    marks: bool = False) -> DataFrame:
    """Lines of the chosen log feeds (MELI, FALA, CENC) in one pass over the newest versions.

    Without ``marks``, repeated lines collapse within MELI and FALA; CENC items were
    already made distinct per order, and its lines are kept as they are.
    """
    chosen = [m for m in choose_marketplaces(marketplaces, ORDER_FEEDS, ORDER_FEEDS) if m in LOG_FEEDS]
    cands = log_order_candidates(log, as_of, lookback_minutes, chosen)
    bad = F.col("_bad")
    if marks:
        element = F.when(bad | (F.col("_elements") == 0), F.array(F.lit(None).cast(LOG_ITEM))).otherwise(F.col("_items"))
    else:
        cands = cands.where(~bad)
        element = F.col("_items")
    exploded = cands.select("*", F.posexplode(element).alias("_pos", "it"))
    it, si = F.col("it"), F.col("_si")
    lines = {c: _LINE_SPECS[c](it, si) for c in chosen}
    cols = [F.col("_marketplace").alias("marketplace")]
    for name in LINE_COLUMNS[1:]:
        if name in ("order_created_at", "company_id"):
            cols.append(F.col(name))
        else:
            cols.append(_pick(chosen, {c: lines[c][name] for c in chosen}).alias(name))
    if marks:
        some = F.col("_elements") > 0
        return exploded.select(*cols, (~bad & some).alias("_line"), (bad & some).alias("_bad"))
    keep_apart = F.when(F.col("marketplace") == "CENC", F.struct("marketplace_order_id", "_pos"))
    return exploded.select(*cols, keep_apart.alias("_apart")).distinct().drop("_apart")


def meli_order_lines(log: DataFrame, as_of, lookback_minutes=DEFAULT_ORDER_LOOKBACK, marks: bool = False) -> DataFrame:
    """MELI lines: orders fold into packs; logistics recoded; promise = creation + 48 h."""
    return log_order_lines(log, as_of, lookback_minutes, ["meli"], marks)


def fala_order_lines(log: DataFrame, as_of, lookback_minutes=DEFAULT_ORDER_LOOKBACK, marks: bool = False) -> DataFrame:
    """FALA lines keyed on the order number; quantity defaults to 1, promise to creation."""
    return log_order_lines(log, as_of, lookback_minutes, ["fala"], marks)


def cenc_order_lines(log: DataFrame, as_of, lookback_minutes=DEFAULT_ORDER_LOOKBACK, marks: bool = False) -> DataFrame:
    """CENC lines per distinct sub-order item, with item carrier, status, promise and cleaned SKU."""
    return log_order_lines(log, as_of, lookback_minutes, ["cenc"], marks)


def walm_order_candidates(nested: DataFrame, as_of, lookback_minutes: int = DEFAULT_ORDER_LOOKBACK) -> DataFrame:
    rows = latest_nested_versions(nested, as_of)
    if as_of is not None and lookback_minutes is not None:
        cutoff_ms = F.unix_millis(minus_minutes(instant(as_of), lookback_minutes))
        rows = rows.where(F.col("orderDate") >= cutoff_ms)
    lines = F.col("orderLines.orderLine")
    return rows.select(
        "*",
        F.col("customerOrderId").alias("_order_id"),
        any_item(lines, lambda t: bad_integer(t["orderLineQuantity"]["amount"])).alias("_bad"),
        F.coalesce(F.aggregate(lines, F.lit(0),
                               lambda acc, t: acc + F.coalesce(F.size(t["orderLineStatuses"]["orderLineStatus"]), F.lit(0))),
                   F.lit(0)).alias("_elements"),
        F.lit("walm").alias("_marketplace"),
    )


def walm_order_lines(nested: DataFrame, as_of, lookback_minutes: int = DEFAULT_ORDER_LOOKBACK,
                     walm_tenant: str | None = None, marks: bool = False) -> DataFrame:
    """WALM lines: one per order line and line status, from the nested log."""
    rows = walm_order_candidates(nested, as_of, lookback_minutes)
    bad = F.col("_bad")
    if marks:
        rows = rows.where(~bad | (F.col("_elements") > 0))
    else:
        rows = rows.where(~bad)
    line_type = nested.schema["orderLines"].dataType["orderLine"].dataType
    status_type = line_type.elementType["orderLineStatuses"].dataType["orderLineStatus"].dataType
    one_line = F.array(F.lit(None).cast(line_type.elementType))
    one_status = F.array(F.lit(None).cast(status_type.elementType))
    t, s = F.col("t"), F.col("s")
    out = (rows.select("*", F.explode(F.when(bad, one_line).otherwise(F.col("orderLines.orderLine"))).alias("t"))
            .select("*", F.explode(F.when(bad, one_status).otherwise(F.col("t.orderLineStatuses.orderLineStatus"))).alias("s"))
            .select(
                F.lit("walm").alias("marketplace"),
                F.col("customerOrderId").alias("order_id"),
                F.col("purchaseOrderId").alias("shipping_id"),
                F.col("shippingInfo.methodCode").alias("logistic_type"),
                s["status"].alias("status"),
                s["trackingInfo"]["packageStatus"].alias("shipping_status"),
                t["item"]["sku"].alias("seller_sku"),
                t["item"]["sku"].alias("market_place_match_id"),
                t["item"]["productName"].alias("sku_name"),
                integer_or_null(t["orderLineQuantity"]["amount"]).alias("quantity"),
                from_epoch_millis(F.col("orderDate")).alias("order_created_at"),
                from_epoch_millis(F.col("shippingInfo.estimatedShipDate")).alias("shipping_promise_date"),
                F.col("purchaseOrderId").alias("order_item_id"),
                F.lit(walm_tenant).cast("string").alias("company_id"),
                (~bad).alias("_line"), bad))
    if marks:
        return out
    return out.drop("_line", "_bad").distinct()


def all_order_lines(log: DataFrame, nested: DataFrame, as_of, lookback_minutes: int = DEFAULT_ORDER_LOOKBACK,
                    walm_tenant: str | None = None, marketplaces=None, marks: bool = False) -> DataFrame:
    """Union of the chosen feeds (default walm, cenc, fala, meli), columns matched by name.

    The log feeds come from one pass over the enriched log, WALM from the nested
    log. With ``marks``, each feed also keeps one marker row per order with
    unreadable values (``_line`` false) and skips its de-duplication: that is the
    input of the order job, which needs both and is insensitive to repeated lines.
    """
    chosen = choose_marketplaces(marketplaces, ORDER_FEEDS, ORDER_FEEDS)
    cols = LINE_COLUMNS + (["_line", "_bad"] if marks else [])
    parts = []
    if any(m in LOG_FEEDS for m in chosen):
        parts.append(log_order_lines(log, as_of, lookback_minutes, chosen, marks).select(*cols))
    if "walm" in chosen:
        parts.append(walm_order_lines(nested, as_of, lookback_minutes, walm_tenant, marks).select(*cols))
    return union_all(parts)


def order_candidates(log: DataFrame, nested: DataFrame, as_of, lookback_minutes: int = DEFAULT_ORDER_LOOKBACK,
                     marketplaces=None) -> DataFrame:
    """Per source row of the chosen feeds: output order id, marketplace, ``_bad`` and ``_elements``."""
    chosen = choose_marketplaces(marketplaces, ORDER_FEEDS, ORDER_FEEDS)
    cols = [F.col("_order_id").alias("order_id"), F.col("_marketplace").alias("marketplace"), "_bad", "_elements"]
    parts = []
    if any(m in LOG_FEEDS for m in chosen):
        parts.append(log_order_candidates(log, as_of, lookback_minutes, chosen).select(*cols))
    if "walm" in chosen:
        parts.append(walm_order_candidates(nested, as_of, lookback_minutes).select(*cols))
    return union_all(parts)


def order_sources(log: DataFrame, nested: DataFrame, as_of, lookback_minutes: int = DEFAULT_ORDER_LOOKBACK, marketplaces=None) -> DataFrame:
    """The order versions that lines come from: output order id, the version's own id and when it landed."""
    chosen = choose_marketplaces(marketplaces, ORDER_FEEDS, ORDER_FEEDS)
    gives_lines = F.col("_order_id").isNotNull() & ~F.col("_bad") & (F.col("_elements") > 0)
    parts = []
    if any(m in LOG_FEEDS for m in chosen):
        parts.append(log_order_candidates(log, as_of, lookback_minutes, chosen).where(gives_lines).select(
            F.col("_order_id").alias("order_id"), F.col("marketplace_order_id").alias("source_id"), F.col("loaded_at").alias("landed_at")))
    if "walm" in chosen:
        parts.append(walm_order_candidates(nested, as_of, lookback_minutes).where(gives_lines).select(
            F.col("_order_id").alias("order_id"), F.col("purchaseOrderId").alias("source_id"), F.col("created_at").alias("landed_at")))
    return union_all(parts)
