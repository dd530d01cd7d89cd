"""Approximate reports stay within their error bounds of the exact answer."""

import os

from pyspark.sql import functions as F

from parcelgrid.plans import reports
from parcelgrid.sources.tables import read_table


def test_distinct_orders_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    approx = reports.daily_active_orders_approx(spark, root)
    log = read_table(spark, root, "orders_enriched").where("processed_at IS NOT NULL AND marketplace_order_id IS NOT NULL")
    exact = log.groupBy(F.to_date("processed_at").alias("day"), "marketplace").agg(
        F.count_distinct("marketplace_order_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    e = exact.withColumnRenamed("day", "_day").withColumnRenamed("marketplace", "_m")
    j = approx.join(e, (approx["day"] == e["_day"]) & approx["marketplace"].eqNullSafe(e["_m"]), "full_outer").collect()
    for r in j:
        assert r.versions == r.n
        assert abs(r.distinct_orders - r.exact) <= 0.05 * r.exact


def test_delivery_quantiles_within_two_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    facts = reports.delivery_facts(spark, root)
    hours = ((F.unix_micros("delivered_at") - F.unix_micros("created")) / 3.6e9).alias("h")
    values = {}
    for r in facts.select("marketplace", hours).where("h IS NOT NULL AND h >= 0").collect():
        values.setdefault(r.marketplace, []).append(r.h)
    got = {r.marketplace: r for r in reports.delivery_time_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for m, vs in values.items():
        vs.sort()
        assert got[m].orders == len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = next(v for i, v in enumerate(vs) if i + 1 >= q * len(vs))
            assert abs(getattr(got[m], col) - exact) <= 0.02 * abs(exact) + 1e-9
