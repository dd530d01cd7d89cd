"""Reports over hand-made rows, with results worked out by hand. All rows are made up for the tests."""

from parcelgrid.operators import delivery_metrics as dm, stored as sr

from tests.builders import naive, tracking_table, ts

REGISTER = "id string, order_id string, company_id string, created_at timestamp"


def _event(event_id, order, status, when, received=None, **more):
    return {"id": event_id, "order_id": order, "company_id": "t1", "event_status": status, "event_timestamp": ts(when),
            "received_at": ts(received or when), "created_at": ts(received or when)} | more


def test_timeline_orders_ties_by_receipt(spark):
    rows = [_event("late", "a", "pending", "2026-01-01T10:00:00Z", "2026-01-01T10:05:00Z"),
            _event("early", "a", "pending", "2026-01-01T10:00:00Z", "2026-01-01T10:01:00Z"),
            _event("last", "a", "delivered", "2026-01-01T11:00:00Z"), _event("only", "b", "delivered", "2026-01-01T09:00:00Z")]
    got = {r.id: (r.seq, r.previous_status, r.is_repeat) for r in sr.order_timeline(tracking_table(spark, rows)).collect()}
    assert got == {"early": (1, None, False), "late": (2, "pending", True), "last": (3, "pending", False), "only": (1, None, False)}


def test_timeline_of_an_order_that_spans_partitions(spark):
    hot = [_event(f"{n:03}", "b", f"s{n}", f"2026-01-01T{n // 60:02}:{n % 60:02}:00Z") for n in range(400)]
    rows = [_event("first", "a", "x", "2026-01-01T00:00:00Z"), *hot, _event("next", "c", "y", "2026-01-01T00:00:00Z")]
    got = {r.id: (r.seq, r.previous_status) for r in sr.order_timeline(tracking_table(spark, rows).repartition(4)).collect()}
    assert got == {"first": (1, None), "next": (1, None)} | {f"{n:03}": (n + 1, f"s{n - 1}" if n else None) for n in range(400)}


def test_coverage_counts_active_orders_only(spark):
    created = ts("2026-01-01T00:00:00Z")
    register = spark.createDataFrame([("r1", "1", "t1", created), ("r2", "2", "t1", created), ("r3", "3", "t1", created),
                                      ("r4", "4", "t2", created)], REGISTER)
    events = tracking_table(spark, [
        _event("1", "r1", "delivered", "2026-01-02T00:00:00Z"), _event("2", "r1", "pending", "2026-01-01T00:00:00Z", "2026-01-03T00:00:00Z"),
        _event("3", "r2", "in_transit", "2026-01-02T00:00:00Z"), _event("4", "r4", "cancelled", "2026-01-02T00:00:00Z")])
    got = {r.company_id: (r.active_orders, r.covered_orders, r.coverage) for r in sr.tracking_coverage(register, events).collect()}
    assert got == {"t1": (2, 1, 0.5), "t2": (0, 0, None)}


def test_on_time_needs_a_promise_and_takes_the_first_delivery(spark):
    created, promise = ts("2026-01-01T00:00:00Z"), ts("2026-01-05T00:00:00Z")
    crosswalk = spark.createDataFrame([("1", "meli", "d1"), ("2", "meli", "d2"), ("3", "meli", "d3")],
                                      "marketplace_order_id string, marketplace string, document_order_id string")
    lines = spark.createDataFrame([("d1", promise, created), ("d2", promise, created), ("d3", None, created)],
                                  "order_id string, shipping_promise_date timestamp, order_created_at timestamp")
    register = spark.createDataFrame([(f"r{n}", str(n), "t1", created) for n in (1, 2, 3)], REGISTER)
    events = tracking_table(spark, [
        _event("1", "r1", "delivered", "2026-01-05T00:00:00Z"), _event("2", "r1", "delivered", "2026-01-09T00:00:00Z"),
        _event("3", "r2", "delivered", "2026-01-05T00:00:01Z"), _event("4", "r3", "delivered", "2026-01-02T00:00:00Z")])
    facts = dm.delivered_vs_promise(crosswalk, lines, register, events)
    assert [tuple(r) for r in dm.on_time_rate(facts, ["marketplace"]).collect()] == [("meli", 2, 1, 0.5)]
    assert {r.marketplace_order_id: r.delivered_at for r in facts.collect()}["1"] == naive("2026-01-05T00:00:00Z")
