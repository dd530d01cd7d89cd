"""Delivery performance: promises from order lines against the first delivered event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from parcelgrid.operators.stored import FINAL_STATUSES


def promises(lines: DataFrame) -> DataFrame:
    """Per document order id: earliest promise and earliest creation time of its lines."""
    return (lines.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.min("shipping_promise_date").alias("promise"), F.min("order_created_at").alias("created")))


def first_deliveries(orders: DataFrame, tracking: DataFrame) -> DataFrame:
    """Per marketplace order id: the earliest delivered event (ties: latest received, then smallest id)."""
    delivered = tracking.where(F.col("event_status") == "delivered").select(
        F.col("order_id").alias("_ref"), "event_timestamp", "received_at", "id", "courier_name")
    reg = orders.select(F.col("id").alias("_rid"), F.col("order_id").alias("m"))
    pick = F.struct("event_timestamp", (-F.unix_micros("received_at")).alias("_r"), "id", "courier_name")
    return (delivered.join(reg, F.col("_ref") == F.col("_rid"))
            .groupBy("m").agg(F.min(pick).alias("_d"))
            .select("m", F.col("_d.event_timestamp").alias("delivered_at"), F.col("_d.courier_name").alias("courier_name")))


def delivered_vs_promise(crosswalk: DataFrame, lines: DataFrame, orders: DataFrame, tracking: DataFrame,
                         undelivered: bool = False) -> DataFrame:
    """Per marketplace order id with a delivery (``undelivered``: any): marketplace, courier, delivery time, promise, creation."""
    d = first_deliveries(orders, tracking)
    p = promises(lines).withColumnRenamed("order_id", "_doc")
    return (crosswalk.join(d, F.col("marketplace_order_id") == F.col("m"), "left" if undelivered else "inner")
            .join(p, F.col("document_order_id") == F.col("_doc"), "left")
            .select("marketplace_order_id", "marketplace", "courier_name", "delivered_at", "promise", "created"))


def promised_orders(crosswalk: DataFrame, lines: DataFrame, orders: DataFrame, tracking: DataFrame, run_at: Column) -> DataFrame:
    """Per marketplace order id with a promise: marketplace, promise, registered, delivered_at and latest_status.

    ``delivered_at`` is the first delivered event at any time; ``latest_status`` that of the last event up to ``run_at``.
    Events are reduced per stored order before they meet the register, so an order with very many events is one row there.
    """
    last = F.struct("event_timestamp", "received_at", "id", "event_status")
    events = tracking.groupBy(F.col("order_id").alias("_ref")).agg(
        F.min(F.when(F.col("event_status") == "delivered", F.col("event_timestamp"))).alias("_delivered"),
        F.max(F.when(F.col("event_timestamp") <= run_at, last)).alias("_last"))
    known = (orders.select(F.col("id").alias("_id"), F.col("order_id").alias("m")).join(events, F.col("_id") == F.col("_ref"), "left")
             .groupBy("m").agg(F.min("_delivered").alias("delivered_at"), F.max("_last").alias("_last")))
    promised = promises(lines).where(F.col("promise").isNotNull()).select(F.col("order_id").alias("_doc"), "promise")
    return (crosswalk.join(promised, F.col("document_order_id") == F.col("_doc"))
            .join(known, F.col("marketplace_order_id") == F.col("m"), "left")
            .select("marketplace_order_id", "marketplace", "promise", F.col("m").isNotNull().alias("registered"), "delivered_at",
                    F.col("_last.event_status").alias("latest_status")))


def delivery_risk(promised: DataFrame, run_at: Column) -> DataFrame:
    """Each registered order still open at ``run_at``, with the hours left and the risk to miss its promise.

    An overdue order has risk 1, any other the share of late deliveries of its marketplace (NULL before its first delivery).
    """
    # One row for each marketplace.
    rates = F.broadcast(on_time_rate(promised, ["marketplace"]).select(F.col("marketplace").alias("_of"), "rate"))
    still_open = F.col("latest_status").isNull() | ~F.col("latest_status").isin(FINAL_STATUSES)
    hours = (F.unix_micros("promise") - F.unix_micros(run_at)) / F.lit(3_600_000_000.0)
    return (promised.where(F.col("registered") & still_open).join(rates, F.col("marketplace") == F.col("_of"), "left")
            .select("marketplace_order_id", "marketplace", F.col("promise").alias("promised_at"), "latest_status", hours.alias("hours_left"),
                    F.when(F.col("promise") < run_at, F.lit(1.0)).otherwise(1 - F.col("rate")).alias("risk")))


def on_time_rate(facts: DataFrame, by: list[str]) -> DataFrame:
    """Delivered orders with a promise, those on time, and the share, grouped by ``by``; NULL where nothing was delivered."""
    rows = facts.where(F.col("promise").isNotNull())
    return (rows.groupBy(*by)
            .agg(F.count("delivered_at").alias("delivered"),
                 F.count_if(F.col("delivered_at") <= F.col("promise")).alias("on_time"))
            .withColumn("rate", F.when(F.col("delivered") > 0, F.col("on_time") / F.col("delivered")).cast("double")))


def delivery_time_quantiles(facts: DataFrame, accuracy: int = 20_000) -> DataFrame:
    """Approximate p50, p90, p99 of hours from creation to first delivery, per marketplace."""
    hours = (F.unix_micros("delivered_at") - F.unix_micros("created")) / F.lit(3_600_000_000.0)
    rows = facts.select("marketplace", hours.alias("h")).where(F.col("h").isNotNull() & (F.col("h") >= 0))
    q = F.percentile_approx("h", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("marketplace").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("marketplace", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))
