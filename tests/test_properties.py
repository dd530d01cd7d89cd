"""Properties of the newest-version step, checked on generated logs (all rows are made up)."""

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from parcelgrid.operators.versions import latest_order_versions, latest_version
from parcelgrid.sources.schemas import ORDER_LOG

BASE = dt.datetime(2026, 1, 1)
_row = st.tuples(
    st.sampled_from(["A", "B", "C", None]),          # marketplace_order_id
    st.sampled_from(["MELI", "FALA", "cenc", None]),  # marketplace
    st.one_of(st.none(), st.integers(0, 30)),        # processed_at, minutes after BASE
    st.integers(0, 3),                               # loaded_at offset
    st.sampled_from(["paid", "shipped", None]),      # order_status
)


def _df(spark, rows, partitions):
    data = []
    for moid, market, p, l, status in rows:
        t = None if p is None else BASE + dt.timedelta(minutes=p)
        data.append(("uuid", moid, market, "tenant_a", status, BASE, t, BASE + dt.timedelta(minutes=l), "COMPLETE",
                     "[]", "{}", None, None))
    return spark.createDataFrame(data, ORDER_LOG).repartition(partitions)


def _set(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@settings(max_examples=12, deadline=None)
@given(rows=st.lists(_row, min_size=1, max_size=25), parts=st.integers(1, 4))
def test_newest_version_ignores_order_and_partitioning(spark, rows, parts):
    assert _set(latest_order_versions(_df(spark, rows, parts))) == _set(latest_order_versions(_df(spark, rows[::-1], 1)))


@settings(max_examples=12, deadline=None)
@given(rows=st.lists(_row, min_size=1, max_size=25), cutoff=st.integers(0, 30))
def test_filtering_before_ranking_equals_filtering_after(spark, rows, cutoff):
    df = _df(spark, rows, 2)
    since = F.lit((BASE + dt.timedelta(minutes=cutoff)).isoformat() + "Z").cast("timestamp")
    before = latest_version(df, since=since, tie_break=["loaded_at"])
    after = latest_order_versions(df).where(F.col("processed_at") >= since)
    assert _set(before) == _set(after)
