"""Reports over the stored tracking table and the order register.

"Latest event per order" is a ``max`` over a struct led by the ordering
columns, so it aggregates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from parcelgrid.functions.recode import FINAL_STATUSES, ON_THE_WAY_STATUSES
from parcelgrid.functions.time import minus_minutes
from parcelgrid.operators.inbound import EVENT_KEY
from parcelgrid.operators.ordering import sequence_within
from parcelgrid.operators.params import instant
from parcelgrid.sources.schemas import TRACKING_TABLE_COLUMNS

_OPTIONAL = ["event_location", "courier_name", "tracking_number", "notes"]


def tenant_tracking_view(tracking: DataFrame, company_uuid: str) -> DataFrame:
    """Rows of one tenant, unchanged (a filter for exports, not access control)."""
    return tracking.where(F.col("company_id") == F.lit(company_uuid))


def duplicate_tracking_keys(tracking: DataFrame) -> DataFrame:
    """Event keys stored more than once, their ids, and whether the copies disagree."""
    return (tracking.groupBy(*EVENT_KEY)
            .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("id")).alias("ids"),
                 (F.count_distinct(F.struct(*_OPTIONAL)) > 1).alias("differs"))
            .where(F.col("copies") > 1))


def tracking_table_compaction(tracking: DataFrame) -> DataFrame:
    """One row per event key: the most recently received copy (then newest created, then smallest id)."""
    pick = F.struct((-F.unix_micros("received_at")).alias("_r"), (-F.unix_micros("created_at")).alias("_c"),
                    *[F.col(c) for c in TRACKING_TABLE_COLUMNS])
    return (tracking.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(EVENT_KEY)])
            .agg(F.min(pick).alias("_row")).select(*[F.col(f"_row.{c}").alias(c) for c in TRACKING_TABLE_COLUMNS]))


def orphan_tracking_rows(tracking: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored events of unknown orders, or of a tenant other than the order's."""
    reg = orders.select(F.col("id").alias("_rid"), F.col("company_id").alias("_rcompany"))
    j = tracking.join(reg, F.col("order_id") == F.col("_rid"), "left")
    problem = (F.when(F.col("_rid").isNull(), F.lit("unknown_order"))
               .when(F.col("_rcompany") != F.col("company_id"), F.lit("tenant_mismatch")))
    return j.select("id", "order_id", "company_id", problem.alias("problem")).where(F.col("problem").isNotNull())


def received_since(tracking: DataFrame, as_of=None, window_minutes: int | None = 60) -> DataFrame:
    if as_of is None or window_minutes is None:
        return tracking
    return tracking.where(F.col("received_at") >= minus_minutes(instant(as_of), window_minutes))


def daily_status_counts(tracking: DataFrame, as_of=None, window_minutes: int | None = 60) -> DataFrame:
    """Events and distinct orders per status and UTC received date, over the window."""
    rows = received_since(tracking, as_of, window_minutes)
    return (rows.groupBy("event_status", F.to_date("received_at").alias("date_received"))
            .agg(F.count(F.lit(1)).alias("total_events"), F.count_distinct("order_id").alias("unique_orders")))


def tenant_event_counts(tracking: DataFrame, as_of=None, window_minutes: int | None = 60) -> DataFrame:
    """Stored events per tenant over the window."""
    rows = received_since(tracking, as_of, window_minutes)
    return rows.groupBy("company_id").agg(F.count(F.lit(1)).alias("event_count"))


def latest_events(tracking: DataFrame) -> DataFrame:
    """Per order: the event with the greatest event_timestamp, then received_at, then id."""
    pick = F.struct("event_timestamp", "received_at", "id", "company_id", "event_status", "courier_name",
                    "tracking_number")
    return tracking.groupBy("order_id").agg(F.max(pick).alias("_e")).select("order_id", "_e.*")


def orders_in_transit(tracking: DataFrame) -> DataFrame:
    """Orders whose latest event is dispatched, in transit or out for delivery."""
    return (latest_events(tracking).where(F.col("event_status").isin(ON_THE_WAY_STATUSES))
            .select("order_id", "company_id", "event_status", "event_timestamp", "courier_name", "tracking_number"))


def stuck_orders(tracking: DataFrame, as_of, threshold_hours: float = 72) -> DataFrame:
    """Orders whose latest event (at or before ``as_of``) is not final and older than the threshold."""
    run_at = instant(as_of)
    latest = latest_events(tracking.where(F.col("event_timestamp") <= run_at))
    age_h = (F.unix_micros(run_at) - F.unix_micros("event_timestamp")) / F.lit(3_600_000_000.0)
    return (latest.where(~F.col("event_status").isin(FINAL_STATUSES))
            .select("order_id", "company_id", "event_status", "event_timestamp", age_h.alias("hours_since"))
            .where(F.col("hours_since") > F.lit(float(threshold_hours))))


def tracking_coverage(orders: DataFrame, tracking: DataFrame) -> DataFrame:
    """Per tenant: active registered orders, those with at least one event, and the share."""
    latest = latest_events(tracking).select(F.col("order_id").alias("_oid"), F.col("event_status").alias("_last"))
    j = orders.select("id", "company_id").join(latest, F.col("id") == F.col("_oid"), "left")
    active = F.col("_last").isNull() | ~F.col("_last").isin(FINAL_STATUSES)
    agg = j.groupBy("company_id").agg(F.count_if(active).alias("active_orders"),
                                      F.count_if(active & F.col("_oid").isNotNull()).alias("covered_orders"))
    return agg.withColumn("coverage", F.when(F.col("active_orders") > 0,
                                             F.col("covered_orders") / F.col("active_orders")).cast("double"))


def order_timeline(tracking: DataFrame) -> DataFrame:
    """Each order's events in time order, numbered, with the previous status and a repeat flag."""
    seq = sequence_within(tracking.select("id", "order_id", "event_status", "event_timestamp", "received_at"),
                          "order_id", [F.col("event_timestamp").asc(), F.col("received_at").asc(), F.col("id").asc()],
                          ["event_status"])
    return seq.select("id", "order_id", "event_status", "event_timestamp", F.col("_seq").alias("seq"),
                      F.col("_prev_event_status").alias("previous_status"),
                      F.coalesce(F.col("event_status") == F.col("_prev_event_status"), F.lit(False)).alias("is_repeat"))


def status_transitions(tracking: DataFrame) -> DataFrame:
    """Per tenant: how often each stored status follows another within an order (first events from NULL).

    Moves that go backwards (delivered → pending) point at reprocessed or
    misrouted events. Built on the skew-safe per-order sequence.
    """
    seq = sequence_within(tracking.select("id", "order_id", "company_id", "event_status", "event_timestamp", "received_at"),
                          "order_id", [F.col("event_timestamp").asc(), F.col("received_at").asc(), F.col("id").asc()],
                          ["event_status"])
    return (seq.groupBy("company_id", F.col("_prev_event_status").alias("from_status"),
                        F.col("event_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders")))


def tracking_latency(tracking: DataFrame, lookback_minutes: int = 20) -> DataFrame:
    """Per tenant and UTC received date: events, mean and max minutes from event time to receipt,
    and events received later than the tracking job's lookback after their event time."""
    delay = (F.unix_micros("received_at") - F.unix_micros("event_timestamp")) / F.lit(60_000_000.0)
    return (tracking.groupBy("company_id", F.to_date("received_at").alias("date_received"))
            .agg(F.count(F.lit(1)).alias("events"), F.avg(delay).alias("mean_delay_minutes"),
                 F.max(delay).alias("max_delay_minutes"),
                 F.count_if(delay > F.lit(float(lookback_minutes))).alias("late_events")))


def delivered_without_dispatch(tracking: DataFrame) -> DataFrame:
    """Orders whose first delivered event has no earlier on-the-way event (dispatched, in transit or
    out for delivery): the steps between were never stored, as when tracking runs missed them."""
    ts = F.col("event_timestamp")
    per_order = tracking.groupBy("order_id").agg(
        F.min(F.when(F.col("event_status") == "delivered", ts)).alias("first_delivered_at"),
        F.min(F.when(F.col("event_status").isin(ON_THE_WAY_STATUSES), ts)).alias("_first_moving"),
        F.min("company_id").alias("company_id"))
    gap = F.col("first_delivered_at").isNotNull() & (
        F.col("_first_moving").isNull() | (F.col("_first_moving") >= F.col("first_delivered_at")))
    return per_order.where(gap).select("order_id", "company_id", "first_delivered_at")
