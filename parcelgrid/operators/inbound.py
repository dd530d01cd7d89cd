"""Receiving side: validate inbound requests, resolve events to registered orders,
classify each event, and upsert the stored tracking table.

All steps are set operations over whole inputs: validation is a per-request
aggregate, order resolution an equi join against the register reduced to one
row per (order id, tenant), and the upsert a per-key aggregate joined to the
stored rows of the event dates it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from parcelgrid.functions.text import digest_uuid, is_blank
from parcelgrid.functions.time import parse_instant
from parcelgrid.operators.events import OPTIONAL_FIELDS, REQUIRED_FIELDS
from parcelgrid.operators.params import instant
from parcelgrid.sources.schemas import TRACKING_TABLE_COLUMNS

MARKETPLACE_CODES = ["meli", "fala", "walm", "cenc"]
UUID_TEXT = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
MAX_EVENTS_PER_REQUEST = 100
EVENT_KEY = ["order_id", "event_status", "event_timestamp"]
# Text the receiver puts in its response for an event whose order is not registered.
NOT_FOUND_SUFFIX = " (Order not found in Supabase)"


def distinct_events(inbound: DataFrame) -> DataFrame:
    """Identical rows count once; rows equal in (batch_id, position) are copies."""
    return inbound.dropDuplicates(["batch_id", "position"])


def quarantine_reason() -> Column:
    """First failing payload check of an inbound event, NULL when it passes."""
    reason = None
    for field in REQUIRED_FIELDS:
        label = F.lit(f"missing_{field}")
        blank = is_blank(F.col(field))
        reason = F.when(blank, label) if reason is None else reason.when(blank, label)
    return (reason
            .when(~F.col("marketplace").isin(MARKETPLACE_CODES), F.lit("bad_marketplace"))
            .when(~F.col("company_id").rlike(UUID_TEXT), F.lit("bad_company_id"))
            .when(parse_instant(F.col("event_timestamp")).isNull(), F.lit("bad_timestamp")))


def inbound_event_quarantine(events: DataFrame) -> DataFrame:
    """Events failing validation, with the first failed check."""
    return (events.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())
            .select("batch_id", "position", "reason"))


def inbound_batch_validation(events: DataFrame) -> DataFrame:
    """Accept or refuse each request as a whole, before any data is touched."""
    flagged = events.withColumn("_reason", quarantine_reason())
    per_batch = flagged.groupBy("batch_id").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).cast("int").alias("event_count"),
        F.min(F.when(F.col("_reason").isNotNull(), F.struct("position", "_reason"))).alias("_first_bad"))
    too_many = F.col("event_count") > MAX_EVENTS_PER_REQUEST
    return per_batch.select(
        "batch_id", "received_at", "event_count",
        (~too_many & F.col("_first_bad").isNull()).alias("valid"),
        F.when(too_many, F.lit("too_many_events")).otherwise(F.col("_first_bad._reason")).alias("reason"))


def registered_orders(orders: DataFrame) -> DataFrame:
    """The register reduced to its smallest internal id per (order id, tenant)."""
    return orders.groupBy("order_id", "company_id").agg(F.min("id").alias("order_ref"))


def order_owners(orders: DataFrame) -> DataFrame:
    """Tenants under which each order id is registered, sorted."""
    return orders.groupBy("order_id").agg(F.array_sort(F.collect_set("company_id")).alias("_owners"))


def valid_events(events: DataFrame, validation: DataFrame) -> DataFrame:
    ok = validation.where("valid").select("batch_id")
    return events.join(ok, "batch_id", "left_semi")


def resolve_event_orders(events: DataFrame, orders: DataFrame) -> DataFrame:
    """``order_ref``: smallest register id with the event's order id and tenant UUID (exact text)."""
    reg = registered_orders(orders).select(F.col("order_id").alias("_oid"), F.col("company_id").alias("_cid"), "order_ref")
    return events.join(reg, (F.col("marketplace_order_id") == F.col("_oid")) & (F.col("company_id") == F.col("_cid")),
                       "left").drop("_oid", "_cid")


def with_owners(resolved: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``_owners``: tenants registering the order id (only for unresolved events)."""
    owners = order_owners(orders).withColumnRenamed("order_id", "_oid")
    unresolved = resolved.where(F.col("order_ref").isNull())
    matched = unresolved.join(owners, F.col("marketplace_order_id") == F.col("_oid"), "left").drop("_oid")
    return resolved.where(F.col("order_ref").isNotNull()).withColumn(
        "_owners", F.lit(None).cast("array<string>")).unionByName(matched)


def tenant_mismatch_events(resolved: DataFrame, orders: DataFrame) -> DataFrame:
    """Unresolved valid events whose order id is registered only under other tenants."""
    rows = with_owners(resolved, orders).where(F.col("order_ref").isNull())
    others = F.array_sort(F.filter(F.col("_owners"), lambda c: c != F.col("company_id")))
    return (rows.select("batch_id", "position", "marketplace_order_id", "company_id", others.alias("owner_company_ids"))
            .where(F.size("owner_company_ids") > 0))


def _apply_order() -> Column:
    return F.struct("received_at", "batch_id", "position")


def _with_event_date(tracking: DataFrame) -> DataFrame:
    """``tracking`` with ``_event_date``: its partition column ``event_date`` where the table has one."""
    return tracking.withColumn("_event_date", F.col("event_date") if "event_date" in tracking.columns else F.to_date("event_timestamp"))


def _stored_on(tracking: DataFrame, dates: DataFrame) -> DataFrame:
    """Stored rows of the event dates in ``dates`` (``_d``).

    Of a table partitioned by ``event_date``, only the folders of these dates are read: their list is known before the
    scan begins. One stray event of long ago adds one folder.
    """
    stored = _with_event_date(tracking)
    if "event_date" in tracking.columns:
        stored = stored.where(F.array_contains(dates.select(F.collect_set("_d")).scalar(), F.col("_event_date")))
    return stored.join(dates, F.col("_event_date") == F.col("_d"), "left_semi")


def stored_keys(tracking: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Distinct event keys of the stored table, with their event date.

    With ``dates`` (a small frame of ``_d`` event dates), only stored rows of those
    dates count.
    """
    stored = _with_event_date(tracking) if dates is None else _stored_on(tracking, dates)
    return stored.select(*EVENT_KEY, "_event_date").distinct().withColumn("_stored", F.lit(True))


def ingest_outcomes(events: DataFrame, orders: DataFrame, tracking: DataFrame) -> DataFrame:
    """Every distinct inbound event with ``outcome`` and ``order_ref``.

    Invalid requests → 'invalid'; unresolved → 'error' when the id is registered
    under another tenant, else 'skipped'; resolved → 'updated' when the stored
    table or an earlier event of the run has the key, else 'created'.
    One linear plan: left joins to the request verdicts, the register and the
    owners, then the first event per key in apply order, then the stored keys
    of the event dates the run touches.
    """
    validation = inbound_batch_validation(events).select("batch_id", "valid")
    reg = registered_orders(orders).select(F.col("order_id").alias("_oid"), F.col("company_id").alias("_cid"),
                                           F.col("order_ref").alias("_ref"))
    owners = order_owners(orders).withColumnRenamed("order_id", "_owner_oid")
    x = (events.join(validation, "batch_id", "left")
         .join(reg, (F.col("marketplace_order_id") == F.col("_oid")) & (F.col("company_id") == F.col("_cid")), "left")
         .join(owners, F.col("marketplace_order_id") == F.col("_owner_oid"), "left"))
    valid = F.coalesce(F.col("valid"), F.lit(False))
    x = (x.withColumn("order_ref", F.when(valid, F.col("_ref")))
         .withColumn("_ts", F.when(F.col("order_ref").isNotNull(), parse_instant(F.col("event_timestamp"))))
         .withColumn("_order", _apply_order()))
    # Unresolved rows get a key of their own, so they never share a window partition.
    solo = F.concat(F.lit("~"), F.col("batch_id").cast("string"), F.lit("/"), F.col("position").cast("string"))
    key = [F.coalesce(F.col("order_ref"), solo), F.col("event_status"), F.col("_ts")]
    x = x.withColumn("_first", F.min("_order").over(Window.partitionBy(*key)))
    dates = (events.select(F.to_date(parse_instant(F.col("event_timestamp"))).alias("_d"))
             .where(F.col("_d").isNotNull()).distinct())
    keys = stored_keys(tracking, dates).select(F.col("order_id").alias("_k_ref"), F.col("event_status").alias("_k_status"),
                                               F.col("event_timestamp").alias("_k_ts"), "_event_date", "_stored")
    x = x.join(keys, (F.col("order_ref") == F.col("_k_ref")) & (F.col("event_status") == F.col("_k_status"))
               & (F.col("_ts") == F.col("_k_ts")) & (F.to_date("_ts") == F.col("_event_date")), "left")
    outcome = (F.when(~valid, F.lit("invalid"))
               .when(F.col("order_ref").isNull(),
                     F.when(F.size(F.coalesce("_owners", F.array())) > 0, F.lit("error")).otherwise(F.lit("skipped")))
               .when((F.col("_order") == F.col("_first")) & F.col("_stored").isNull(), F.lit("created"))
               .otherwise(F.lit("updated")))
    return x.select(*events.columns, "order_ref", outcome.alias("outcome"))


def receiver_ingest_run(outcomes: DataFrame) -> DataFrame:
    return outcomes.select("batch_id", "position", "outcome", "order_ref")


def new_row_id(order_ref: Column, status: Column, ts: Column) -> Column:
    """A UUID-formatted id derived from the event key, so reruns and retries agree."""
    return digest_uuid(order_ref, status, F.unix_micros(ts).cast("string"))


def tracking_upsert(outcomes: DataFrame, tracking: DataFrame, as_of) -> DataFrame:
    """The whole new tracking table after applying created and updated events.

    Per key, each optional field takes the last non-NULL value among the applied
    events (in apply order); a stored row keeps its value when none is given.
    Stored rows of event dates the run does not touch pass through untouched.
    """
    untouched, rows = tracking_changes(outcomes, tracking, as_of)
    return untouched.unionByName(rows.drop("_touched", "_new"))


def tracking_changes(outcomes: DataFrame, tracking: DataFrame, as_of):
    """Split the new table: (stored rows of untouched event dates, rows of touched dates).

    Rows of touched dates carry ``_touched`` (an event updated or created the row)
    and ``_new`` (the row was created by the events)."""
    run_at = instant(as_of)
    applied = (outcomes.where(F.col("outcome").isin("created", "updated"))
               .withColumn("_ts", parse_instant(F.col("event_timestamp")))
               .withColumn("_order", _apply_order()))
    last = [F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("_order").alias("o"), F.col(c).alias("v"))))
            .alias(f"_last_{c}") for c in OPTIONAL_FIELDS]
    per_key = (applied.groupBy(F.col("order_ref").alias("_k_ref"), F.col("event_status").alias("_k_status"),
                               F.col("_ts").alias("_k_ts"))
               .agg(F.bool_or(F.col("outcome") == "created").alias("_created"),
                    F.min(F.struct(F.col("_order").alias("o"), F.col("company_id").alias("v"))).alias("_creator"),
                    *last)
               .withColumn("_k_date", F.to_date("_k_ts")))
    # Always small enough to broadcast: there are fewer than four million dates.
    touched = F.broadcast(outcomes.where(F.col("outcome").isin("created", "updated"))
                          .select(F.to_date(parse_instant(F.col("event_timestamp"))).alias("_d")).distinct())
    untouched = _with_event_date(tracking).join(touched, F.col("_event_date") == F.col("_d"), "left_anti")
    hit = _stored_on(tracking, touched)
    j = hit.join(per_key, (F.col("order_id") == F.col("_k_ref")) & (F.col("event_status") == F.col("_k_status"))
                 & (F.col("event_timestamp") == F.col("_k_ts")) & (F.col("_event_date") == F.col("_k_date")), "full_outer")
    is_new = F.col("id").isNull()
    cols = []
    for c in TRACKING_TABLE_COLUMNS:
        if c in OPTIONAL_FIELDS:
            cols.append(F.coalesce(F.col(f"_last_{c}.v"), F.col(c)).alias(c))
        elif c == "received_at":
            cols.append(F.when(F.col("_k_ref").isNotNull(), run_at).otherwise(F.col(c)).alias(c))
        elif c == "created_at":
            cols.append(F.when(is_new, run_at).otherwise(F.col(c)).alias(c))
        elif c == "id":
            cols.append(F.when(is_new, new_row_id(F.col("_k_ref"), F.col("_k_status"), F.col("_k_ts")))
                        .otherwise(F.col("id")).alias("id"))
        elif c == "order_id":
            cols.append(F.coalesce(F.col("order_id"), F.col("_k_ref")).alias(c))
        elif c == "company_id":
            cols.append(F.coalesce(F.col("company_id"), F.col("_creator.v")).alias(c))
        elif c == "event_status":
            cols.append(F.coalesce(F.col("event_status"), F.col("_k_status")).alias(c))
        elif c == "event_timestamp":
            cols.append(F.coalesce(F.col("event_timestamp"), F.col("_k_ts")).alias(c))
        else:
            cols.append(F.col(c))
    rows = j.where(~is_new | F.col("_created")).select(*cols, F.col("_k_ref").isNotNull().alias("_touched"),
                                                      is_new.alias("_new"))
    return untouched.select(*TRACKING_TABLE_COLUMNS), rows


def ingest_summary(outcomes: DataFrame, validation: DataFrame) -> DataFrame:
    """The receiver's response per request: status, counts, skipped orders, message."""
    o = F.col("outcome")
    per_batch = outcomes.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(o == "created").alias("created"),
        F.count_if(o == "updated").alias("updated"),
        F.count_if(o == "skipped").alias("skipped"),
        F.count_if(o == "error").alias("errors"),
        F.array_sort(F.collect_list(F.when(o == "skipped", F.struct(
            F.col("position").alias("p"),
            F.concat(F.coalesce(F.col("marketplace_order_id"), F.lit("None")), F.lit(NOT_FOUND_SUFFIX)).alias("m")))))
        .alias("_skipped"))
    v = validation.select("batch_id", "valid", F.col("reason").alias("_reason"))
    j = per_batch.join(v, "batch_id")
    valid = F.col("valid")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "batch_id",
        F.when(~valid, F.lit("error"))
         .when((F.col("skipped") == 0) & (F.col("errors") == 0), F.lit("success"))
         .otherwise(F.lit("partial_success")).alias("status"),
        F.when(valid, F.col("_n")).otherwise(zero).alias("processed"),
        *[F.when(valid, F.col(c)).otherwise(zero).alias(c) for c in ("created", "updated", "skipped", "errors")],
        F.when(valid, F.transform("_skipped", lambda x: x["m"])).otherwise(F.array().cast("array<string>"))
         .alias("skipped_orders"),
        F.when(~valid, F.concat(F.lit("Invalid payload: "), F.col("_reason"))).alias("message"))


def repeated_inbound_events(events: DataFrame) -> DataFrame:
    """Event identities (exact received text) delivered in two or more requests."""
    ident = ["company_id", "marketplace_order_id", "event_status", "event_timestamp"]
    rows = events
    for c in ident:
        rows = rows.where(F.col(c).isNotNull())
    return (rows.groupBy(*ident)
            .agg(F.count_distinct("batch_id").alias("requests"), F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"))
            .where(F.col("requests") >= 2))
