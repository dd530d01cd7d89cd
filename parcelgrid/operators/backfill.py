"""Replay the fifteen-minute tracking job over the whole history in one job.

A run at time r sees the newest version of each order with processed_at ≤ r,
and emits it only when processed_at ≥ r − lookback. So a version with
processed_at p can only appear in the runs r with p ≤ r ≤ p + lookback: each
version is exploded into those (one or two) runs, and the newest candidate per
(order, run) is exactly that run's latest version whenever it is inside the
lookback. This is a partial aggregate keyed by (order, run), which also splits
an order with a huge version history over many groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from parcelgrid.operators.events import tracking_outcomes
from parcelgrid.operators.tracking_rows import TRACKING_COLUMNS, all_tracking_rows
from parcelgrid.operators.versions import latest_version

_MINUTE_US = 60_000_000


def run_versions(log: DataFrame, last_run_us, cadence_minutes: int = 15, lookback_minutes: int = 20) -> DataFrame:
    """Each order version paired with every run (``_run_at``) that would emit it if newest."""
    q, lb = cadence_minutes * _MINUTE_US, lookback_minutes * _MINUTE_US
    p = F.unix_micros("processed_at")
    lo = F.expr(f"((unix_micros(processed_at) + {q - 1}) div {q}) * {q}")
    last = last_run_us if isinstance(last_run_us, Column) else F.lit(int(last_run_us))
    hi = F.least(F.expr(f"((unix_micros(processed_at) + {lb}) div {q}) * {q}"), last)
    runs = F.when(lo <= hi, F.sequence(lo, hi, F.lit(q))).otherwise(F.array().cast("array<bigint>"))
    exploded = log.where(p.isNotNull()).withColumn("_run_us", F.explode(runs))
    # Few versions share an order and a run, so reducing them before the shuffle would only sort the whole wide log once more.
    exploded = exploded.repartition("marketplace_order_id", "_run_us")
    latest = latest_version(exploded, ["marketplace_order_id", "_run_us"], "processed_at", tie_break=["loaded_at"])
    return latest.withColumn("_run_at", F.timestamp_micros("_run_us")).drop("_run_us")


def last_run_micros(log: DataFrame, cadence_minutes: int = 15) -> Column:
    """The first run at or after the latest processed_at, as a scalar subquery of the plan."""
    q = cadence_minutes * _MINUTE_US
    return log.select(F.expr(f"((max(unix_micros(processed_at)) + {q - 1}) div {q}) * {q}")).scalar()


def tracking_backfill(log: DataFrame, tenants: DataFrame, rules: DataFrame, cadence_minutes: int = 15,
                      lookback_minutes: int = 20) -> DataFrame:
    """The events every past run would have produced, one row per (run_at, order)."""
    latest = run_versions(log, last_run_micros(log, cadence_minutes), cadence_minutes, lookback_minutes)
    rows = all_tracking_rows(None, latest=latest, keep_helpers=True, carry=["_run_at"])
    out = tracking_outcomes(rows, tenants, rules)
    return out.where(F.col("reason").isNull()).select(F.col("_run_at").alias("run_at"), *TRACKING_COLUMNS)
