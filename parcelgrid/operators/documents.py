"""Order documents: one nested document per order id, with rejected orders set aside.

Two aggregation stages, both with partial (map-side) aggregation and no join:
lines are reduced per (order, SKU) — keeping the SKU's last line and the
order's first line — then per order. The first line in *line order* gives the
header; the last line with a SKU gives its entry (quantities are not summed).
Line order: marketplace, order_created_at descending, order_item_id, then the
other columns ascending, NULLs last throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from parcelgrid.functions.time import LOCAL_ZONE, iso_local

DOCUMENT_COLUMNS = [
    "order", "shipping_id", "status", "shipping_status", "logistic_type", "market_place",
    "order_created_at", "shipping_promise_date", "client_id", "sku",
]
NULL_TEXT = "None"


def _asc(name: str) -> Column:
    c = F.col(name)
    return F.struct(c.isNull().alias("n"), c.alias("v"))


def _desc_instant(name: str) -> Column:
    c = F.col(name)
    return F.struct(c.isNull().alias("n"), (-F.unix_micros(c)).alias("v"))


def line_order_key() -> Column:
    """Sort key of a line within its order (see module docstring)."""
    parts = [_asc("marketplace"), _desc_instant("order_created_at"), _asc("order_item_id")]
    parts += [_asc(c) for c in ("shipping_id", "logistic_type", "status", "shipping_status", "seller_sku",
                                "market_place_match_id", "sku_name", "quantity", "shipping_promise_date",
                                "company_id")]
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(NULL_TEXT))


def order_outcomes(lines: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """Per order id: header, SKU map and rejection flags.

    ``lines`` has the 14 line columns, and optionally the ``_line``/``_bad``
    marker columns of ``all_order_lines(..., marks=True)``; ``candidates``
    (optional) the per-row flags of the feeds (``order_id, marketplace, _bad,
    _elements``). Either way an order whose rows all carried unreadable values
    is reported as a reject.
    """
    if "_line" in lines.columns:
        line_rows = lines.where(F.col("order_id").isNotNull())
    else:
        line_rows = lines.where(F.col("order_id").isNotNull()).select(
            "*", F.lit(True).alias("_line"), F.lit(False).alias("_bad"))
    if candidates is not None:
        marks = (candidates.where(F.col("order_id").isNotNull() & F.col("_bad") & (F.col("_elements") > 0))
                 .select("order_id", "marketplace", F.lit(False).alias("_line"), F.lit(True).alias("_bad")))
        line_rows = line_rows.unionByName(marks, allowMissingColumns=True)

    key = line_order_key()
    is_line = F.col("_line")
    header = F.struct(key.alias("key"), "shipping_id", "status", "shipping_status", "logistic_type",
                      "marketplace", "company_id", "order_created_at", "shipping_promise_date")
    entry = F.struct(
        key.alias("key"),
        F.struct(F.col("quantity").alias("quantity"), _text(F.col("sku_name")).alias("name"),
                 _text(F.col("market_place_match_id")).alias("market_place_match_id"),
                 _text(F.col("order_item_id")).alias("order_item_id")).alias("value"))

    per_sku = (line_rows.withColumn("_sku", F.when(is_line, _text(F.col("seller_sku"))))
               .groupBy("order_id", "_sku")
               .agg(F.min(F.when(is_line, header)).alias("first"),
                    F.max(F.when(is_line, entry)).alias("last"),
                    F.bool_or(is_line & F.col("quantity").isNull()).alias("null_qty"),
                    F.bool_or(F.col("_bad")).alias("bad"),
                    F.min("marketplace").alias("marketplace")))
    per_order = (per_sku.groupBy("order_id")
                 .agg(F.min("first").alias("first"),
                      F.collect_list(F.when(F.col("last").isNotNull(),
                                            F.struct(F.col("_sku").alias("k"), F.col("last.value").alias("v"))))
                      .alias("entries"),
                      F.bool_or("null_qty").alias("null_qty"),
                      F.bool_or("bad").alias("bad"),
                      F.min("marketplace").alias("marketplace")))
    first = F.col("first")
    reason = (F.when(F.col("bad"), F.lit("bad_value"))
              .when(F.col("null_qty"), F.lit("missing_quantity"))
              .when(first.isNotNull() & first["order_created_at"].isNull(), F.lit("missing_created_at")))
    return per_order.where(first.isNotNull() | F.col("bad")).select(
        "order_id", "marketplace", "first", "entries",
        (first.isNotNull() & ~F.col("null_qty") & first["order_created_at"].isNotNull()).alias("documented"),
        reason.alias("reason"))


def order_documents(outcomes: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """One document per accepted order; instants as local ISO text in ``zone``."""
    first = F.col("first")
    return outcomes.where("documented").select(
        F.col("order_id").alias("order"),
        _text(first["shipping_id"]).alias("shipping_id"),
        _text(first["status"]).alias("status"),
        _text(first["shipping_status"]).alias("shipping_status"),
        _text(first["logistic_type"]).alias("logistic_type"),
        _text(first["marketplace"]).alias("market_place"),
        iso_local(first["order_created_at"], zone).alias("order_created_at"),
        iso_local(first["shipping_promise_date"], zone).alias("shipping_promise_date"),
        _text(first["company_id"]).alias("client_id"),
        F.map_from_entries(F.array_sort(F.col("entries"))).alias("sku"),
    )


def order_rejects(outcomes: DataFrame) -> DataFrame:
    """Orders that yield no document although their items give lines, with the first reason."""
    return (outcomes.where(~F.col("documented") & F.col("reason").isNotNull())
            .select("order_id", "marketplace", "reason"))


def order_payloads(documents: DataFrame) -> DataFrame:
    """The JSON request body of each document; a NULL promise stays as JSON null."""
    body = F.to_json(F.struct(*DOCUMENT_COLUMNS), {"ignoreNullFields": "false"})
    return documents.select("order", body.alias("body"))


def document_changes(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Current documents that are new or differ from the previous one of their order, with ``change``.

    Text compares exactly, NULL equals NULL, and the order of a SKU map's entries does not matter.
    """
    def content(sku):
        return F.struct(*[F.col(c) for c in DOCUMENT_COLUMNS if c not in ("order", "sku")], F.array_sort(F.map_entries(sku)).alias("sku"))

    before = previous.select(F.col("order").alias("_order"), content(F.col("sku")).alias("_before"))
    both = current.withColumn("_now", content(F.col("sku"))).join(before, F.col("order") == F.col("_order"), "left")
    change = F.when(F.col("_order").isNull(), "new").when(~F.col("_now").eqNullSafe(F.col("_before")), "changed")
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(*current.columns, "change")
