"""Streams give the batch result when input arrives late, in pieces or twice. All rows are made up for the tests."""

import tempfile

from parcelgrid.operators import inbound as ib
from parcelgrid.streaming import receiver_stream, replays
from tests.builders import TENANT_UUID, inbound, naive, tracking_table, ts


def _event(batch_id, position, at, order="o1", event_at="2026-01-27T10:00:00Z", **more):
    return {"batch_id": batch_id, "position": position, "received_at": ts(at), "marketplace_order_id": order,
            "marketplace": "meli", "company_id": TENANT_UUID, "event_status": "delivered", "event_timestamp": event_at} | more


def _kept(spark, deliveries):
    work = tempfile.mkdtemp(prefix="replays-")
    for rows in deliveries:
        inbound(spark, rows).coalesce(1).write.mode("append").parquet(f"{work}/in")
        replays.start_drop_replayed_events(spark, f"{work}/in", f"{work}/out", f"{work}/checkpoint")
    rows = replays.read_kept_events(spark, f"{work}/out").collect()
    return sorted((r.batch_id, r.position) for r in rows)


def test_replays_are_judged_by_time_not_by_arrival(spark):
    first, within, after = (_event(1, 0, "2026-01-27T12:00:00Z"), _event(2, 0, "2026-01-27T12:20:00Z"),
                            _event(3, 0, "2026-01-27T12:40:01Z"))
    nameless = _event(4, 0, "2026-01-27T08:00:00Z", order=None)
    long_ago = _event(5, 0, "2026-01-27T09:00:00Z")
    expected = [(1, 0), (3, 0), (4, 0), (5, 0)]
    assert _kept(spark, [[first, within, after, nameless, long_ago]]) == expected
    assert _kept(spark, [[after, within], [first, first], [long_ago, nameless], [nameless]]) == expected


def test_a_dropped_event_still_suppresses_the_next(spark):
    rows = [_event(n, 0, f"2026-01-27T12:{15 * (n - 1):02d}:00Z") for n in (1, 2, 3, 4)]
    assert _kept(spark, [rows[::-1][:2], rows[:2]]) == [(1, 0)]


def _table(rows):
    return sorted((r.order_id, r.event_status, r.event_timestamp, r.courier_name, r.notes) for r in rows.collect())


def test_receiver_table_is_the_same_in_any_order_of_arrival(spark):
    orders = spark.createDataFrame([(f"r{n}", f"o{n}", TENANT_UUID, naive("2026-01-01T00:00:00Z")) for n in (1, 2, 3, 4)],
                                   "id string, order_id string, company_id string, created_at timestamp")
    stored = tracking_table(spark, [{
        "id": "s4", "order_id": "r4", "company_id": TENANT_UUID, "event_status": "delivered",
        "event_timestamp": ts("2026-01-27T10:00:00Z"), "notes": "stored", "received_at": ts("2026-01-27T11:00:00Z"),
        "created_at": ts("2026-01-27T11:00:00Z")}])
    older = _event(1, 0, "2026-01-27T12:00:00Z", notes="older", courier_name="first courier")
    newer = _event(2, 0, "2026-01-27T13:00:00Z", notes="newer")
    split = [_event(3, 0, "2026-01-27T14:00:00Z", order="o2"), _event(3, 1, "2026-01-27T14:00:00Z", order="o4", notes="refused"),
             _event(3, 2, "2026-01-27T14:00:00Z", order="o3", event_at="not a time")]
    good = _event(4, 0, "2026-01-27T15:00:00Z", order="o3")
    deliveries = [[newer, *split[:2]], [older, split[2]], [good, newer]]

    work = tempfile.mkdtemp(prefix="receiver-")
    for rows in deliveries:
        inbound(spark, rows).coalesce(1).write.mode("append").parquet(f"{work}/in")
        receiver_stream.start_receiver_ingest_stream(spark, f"{work}/in", orders, stored, f"{work}/out", f"{work}/checkpoint")
    events = ib.distinct_events(inbound(spark, [r for rows in deliveries for r in rows]))
    outcomes = ib.ingest_outcomes(events, orders, stored)
    at = naive("2026-01-27T10:00:00Z")
    table = receiver_stream.read_tracking_table(spark, stored, f"{work}/out")
    assert _table(table) == [("r1", "delivered", at, "first courier", "newer"), ("r3", "delivered", at, None, None),
                             ("r4", "delivered", at, None, "stored")]
    assert _table(table) == _table(ib.tracking_upsert(outcomes, stored, "2026-01-27T16:00:00Z"))
    assert (sorted(map(tuple, receiver_stream.read_outcomes(spark, f"{work}/out").collect()))
            == sorted(map(tuple, ib.receiver_ingest_run(outcomes).collect())))
