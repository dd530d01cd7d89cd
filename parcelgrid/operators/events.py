"""Tracking events: validate, resolve the tenant, normalize, format, batch.

``tracking_outcomes`` keeps every raw tracking row with ``reason`` (NULL for a
valid row) and the event columns, so events, rejects and counts all come from
one plan and always add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from parcelgrid.functions.text import clean_optional, is_blank
from parcelgrid.functions.time import iso_utc
from parcelgrid.operators.statuses import normalize_status
from parcelgrid.operators.tracking_rows import TRACKING_COLUMNS

REQUIRED_FIELDS = ["marketplace_order_id", "marketplace", "company_id", "event_status", "event_timestamp"]
OPTIONAL_FIELDS = ["event_location", "courier_name", "tracking_number", "notes"]
DEFAULT_BATCH_SIZE = 100


def resolve_tenant(df: DataFrame, tenants: DataFrame, name: str = "company_id") -> DataFrame:
    """Add ``_tenant_uuid``: exact, case- and space-sensitive tenant name → UUID."""
    dim = tenants.select(F.col("company_name").alias("_tn"), F.col("company_uuid").alias("_tenant_uuid"))
    return df.join(dim, F.col(name) == F.col("_tn"), "left").drop("_tn")


def tracking_outcomes(rows: DataFrame, tenants: DataFrame, rules: DataFrame) -> DataFrame:
    """Each raw tracking row with its first failing ``reason`` and its event columns."""
    reason = None
    for field in REQUIRED_FIELDS:
        blank = is_blank(F.col(field).cast("string"))
        label = F.lit(f"missing_{field}")
        reason = F.when(blank, label) if reason is None else reason.when(blank, label)
    with_tenant = resolve_tenant(rows, tenants)
    reason = reason.when(F.col("_tenant_uuid").isNull(), F.lit("unmapped_tenant"))
    normalized = normalize_status(with_tenant.withColumn("reason", reason), rules)
    event = [
        F.col("marketplace_order_id"),
        F.col("_tenant_uuid").alias("company_id"),
        F.col("status").alias("event_status"),
        iso_utc(F.col("event_timestamp")).alias("event_timestamp"),
        *[clean_optional(F.col(c)).alias(c) for c in OPTIONAL_FIELDS],
        F.lower(F.col("marketplace")).alias("marketplace"),
    ]
    helpers = [c for c in normalized.columns if c.startswith("_") and c != "_tenant_uuid"]
    return normalized.select(
        "reason", F.col("company_id").alias("_raw_company_id"), F.col("event_timestamp").alias("_event_instant"),
        F.col("marketplace").alias("_raw_marketplace"), *event, *helpers)


def tracking_events(outcomes: DataFrame) -> DataFrame:
    """Valid rows as events: UUID tenant, canonical status, UTC ISO time, cleaned optional fields."""
    return outcomes.where(F.col("reason").isNull()).select(*TRACKING_COLUMNS)


def tracking_rejects(outcomes: DataFrame) -> DataFrame:
    """Skipped rows with the first failing reason."""
    return outcomes.where(F.col("reason").isNotNull()).select(
        "marketplace_order_id", F.col("_raw_marketplace").alias("marketplace"),
        F.col("_raw_company_id").alias("company_id"), "reason")


def transform_counts(outcomes: DataFrame) -> DataFrame:
    """One row: input, valid and skipped rows (input = valid + skipped)."""
    return outcomes.agg(F.count(F.lit(1)).alias("input_rows"),
                        F.count_if(F.col("reason").isNull()).alias("valid_rows"),
                        F.count_if(F.col("reason").isNotNull()).alias("skipped_rows"))


def tracking_number_fallback(outcomes: DataFrame) -> DataFrame:
    """Missing tracking numbers → MELI shipping id, CENC first sub-order id, else 'N/A'."""
    ev = outcomes.where(F.col("reason").isNull())
    given = F.col("tracking_number")
    market = F.col("marketplace")
    fallback = F.when(market == "meli", F.col("_shipping_id")).when(market == "cenc", F.col("_sub_order_id"))
    fallback = F.when(is_blank(fallback), F.lit("N/A")).otherwise(fallback)
    filled = is_blank(given)
    return ev.select("marketplace_order_id",
                     F.when(filled, fallback).otherwise(given).alias("tracking_number"),
                     filled.alias("filled"))


def event_batches(events: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE, by: list[str] | None = None) -> DataFrame:
    """Consecutive requests of ``batch_size`` events, newest first (then order id).

    Event numbers come from a distributed global rank (see ``ordering``), so no
    single task sees all events; each batch then holds at most ``batch_size``.
    With ``by`` (for example ``["company_id", "marketplace"]``) events are numbered
    and batched within each group, and ``batch_no`` counts on across groups in
    group order.
    """
    from parcelgrid.operators.ordering import global_rank, sequence_within

    timed = events.withColumn("_instant", F.col("event_timestamp").cast("timestamp"))
    order = [F.col("_instant").desc(), F.col("marketplace_order_id").asc()]
    item = F.struct(*TRACKING_COLUMNS)
    if not by:
        numbered = global_rank(timed, order).withColumn("batch_no",
                                                        F.floor((F.col("_rank") - 1) / batch_size).cast("bigint") + 1)
    else:
        seq = sequence_within(timed, list(by), order, [])
        local = F.floor((F.col("_seq") - 1) / batch_size).cast("bigint")
        groups = seq.groupBy(*by).agg(F.max("_seq").alias("_n"), F.min("_rank").alias("_start"))
        offsets = groups.select(*[F.col(b).alias(f"_g{i}") for i, b in enumerate(by)], F.coalesce(
            F.sum(F.floor((F.col("_n") - 1) / batch_size) + 1).over(
                Window.orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("bigint").alias("_off"))
        cond = None
        for i, b in enumerate(by):
            c = F.col(b).eqNullSafe(F.col(f"_g{i}"))
            cond = c if cond is None else cond & c
        numbered = (seq.join(offsets, cond).withColumn("batch_no", F.col("_off") + local + 1)
                    .withColumnRenamed("_seq", "_r").withColumn("_rank", F.col("_r")))
    return (numbered.groupBy("batch_no")
            .agg(F.count(F.lit(1)).cast("int").alias("event_count"),
                 F.array_sort(F.collect_list(F.struct(F.col("_rank").alias("r"), item.alias("e")))).alias("_events"))
            .select("batch_no", "event_count", F.transform("_events", lambda x: x["e"]).alias("events")))


def batch_bodies(batches: DataFrame) -> DataFrame:
    """The JSON request body {"events": [...]} of each batch; absent optional keys are omitted."""
    return batches.select("batch_no", F.to_json(F.struct(F.col("events").alias("events"))).alias("body"))


def facility_couriers(cenc_rows: DataFrame, facilities: DataFrame) -> DataFrame:
    """Courier of each CENC row's first item facility id (opt-in; courier_name is unchanged)."""
    from parcelgrid.functions.text import integer_or_null

    dim = facilities.select(F.col("facility_id").alias("_fid"), F.col("courier_name").alias("facility_courier"))
    rows = cenc_rows.select("marketplace_order_id", integer_or_null(F.col("_facility_text")).alias("facility_id"))
    return rows.join(dim, F.col("facility_id") == F.col("_fid"), "left").select(
        "marketplace_order_id", "facility_id", "facility_courier")
