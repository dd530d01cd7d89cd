"""Each plan equals its check SQL (run by DuckDB) over whole tables."""

import os

import pytest

from parcelgrid.plans import jobs, orders, receiver, recovery, reports, streams, tracking
from parcelgrid.testing.compare import compare

MODULES = [orders, tracking, receiver, reports, recovery, jobs]
CASES = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and not name.startswith("_")]


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_plan_matches_sql(spark, data_dir, module, name):
    for root in _folders(data_dir):
        ok, msg = compare(getattr(module, name)(spark, root), getattr(module, name.upper() + "_SQL"), root)
        assert ok, f"{root}: {msg}"


@pytest.mark.parametrize("name", ["latest_version_stream", "tracking_sync_stream", "event_delivery_stream", "status_counts_stream",
                                  "drop_replayed_events", "receiver_ingest_stream", "order_sync_stream"])
def test_stream_final_state_matches_sql(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.001")
    ok, msg = compare(getattr(streams, name)(spark, root), getattr(streams, name.upper() + "_SQL"), root)
    assert ok, msg
