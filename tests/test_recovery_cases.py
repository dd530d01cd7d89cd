"""Finding what was never delivered, over hand-made rows. All rows are made up for the tests."""

import os
import tempfile

from parcelgrid.functions.time import iso_utc
from parcelgrid.operators import delivery_metrics as dm, recovery as rc
from parcelgrid.operators.params import instant
from parcelgrid.plans import jobs
from pyspark.sql import functions as F

from tests.builders import naive, tracking_table, ts

REGISTER = "id string, order_id string, company_id string, created_at timestamp"
CREATED = ts("2026-01-01T00:00:00Z")


def _event(event_id, order, status, when):
    return {"id": event_id, "order_id": order, "company_id": "t1", "event_status": status, "event_timestamp": ts(when),
            "received_at": ts(when), "created_at": ts(when)}


def test_risk_of_open_orders(spark):
    promise = {"late": "2026-01-09T00:00:00Z"}
    names = ["open", "late", "future", "done", "was_late", "no_events", "unregistered"]
    crosswalk = spark.createDataFrame([(n, "meli", n) for n in names] + [("fresh", "cenc", "fresh"), ("no_promise", "cenc", "no_promise")],
                                      "marketplace_order_id string, marketplace string, document_order_id string")
    lines = spark.createDataFrame([(n, ts(promise.get(n, "2026-01-11T00:00:00Z")), CREATED) for n in [*names, "fresh"]] + [("no_promise", None, CREATED)],
                                  "order_id string, shipping_promise_date timestamp, order_created_at timestamp")
    register = spark.createDataFrame([(f"r-{n}", n, "t1", CREATED) for n in [*names, "fresh", "no_promise"] if n != "unregistered"], REGISTER)
    events = tracking_table(spark, [
        _event("1", "r-open", "in_transit", "2026-01-09T00:00:00Z"), _event("2", "r-late", "pending", "2026-01-02T00:00:00Z"),
        _event("3", "r-future", "pending", "2026-01-02T00:00:00Z"), _event("4", "r-future", "cancelled", "2026-01-10T00:00:01Z"),
        _event("5", "r-done", "delivered", "2026-01-05T00:00:00Z"), _event("6", "r-was_late", "delivered", "2026-01-12T00:00:00Z"),
        _event("7", "r-was_late", "returned", "2026-01-03T00:00:00Z")])
    now = instant("2026-01-10T00:00:00Z")
    promised = dm.promised_orders(crosswalk, lines, register, events, now)
    got = {r.marketplace_order_id: (r.latest_status, r.hours_left, r.risk) for r in dm.delivery_risk(promised, now).collect()}
    # One of two deliveries was late, also counting the one after the run time.
    assert got == {"open": ("in_transit", 24.0, 0.5), "late": ("pending", -24.0, 1.0), "future": ("pending", 24.0, 0.5),
                   "no_events": (None, 24.0, 0.5), "fresh": (None, 24.0, None)}
    rates = {r.marketplace: (r.delivered, r.on_time, r.rate) for r in dm.on_time_rate(promised, ["marketplace"]).collect()}
    assert rates == {"meli": (2, 1, 0.5), "cenc": (0, 0, None)}


def test_stage_at_which_an_event_was_lost(spark):
    when = ts("2026-01-02T10:00:00Z")
    names = ["stored", "not_sent", "not_delivered", "lost", "refused", "unconfirmed"]
    events = (spark.createDataFrame([(n, "t1", "dispatched", when) for n in names], "marketplace_order_id string, company_id string, event_status string, _at timestamp")
              .withColumn("event_timestamp", iso_utc(F.col("_at"))).drop("_at"))
    register = spark.createDataFrame([("r1", "stored", "t1", CREATED), ("r2", "stored", "t2", CREATED), ("r3", "lost", "t2", CREATED)], REGISTER)
    tracking = tracking_table(spark, [_event("1", "r1", "dispatched", "2026-01-02T10:00:00Z"), _event("2", "r1", "dispatched", "2026-01-02T10:00:00Z"),
                                      _event("3", "r3", "dispatched", "2026-01-02T10:00:00Z")])
    requests = spark.createDataFrame([(1, "1", "events", False), (2, "1", "events", True), (2, "2", "events", True), (3, "1", "orders", True)],
                                     "run_id long, request_key string, run_kind string, succeeded boolean")
    sent = spark.createDataFrame(
        [(run, key, order, "t1", "dispatched", when, result) for run, key, order, result in [
            (1, "1", "not_delivered", "created"), (1, "1", "lost", None), (2, "1", "lost", "created"), (2, "1", "lost", "created"), (2, "2", "lost", "skipped"),
            (2, "1", "refused", "skipped"), (2, "1", "unconfirmed", None), (3, "1", "not_sent", None)]],
        "run_id long, request_key string, marketplace_order_id string, company_id string, event_status string, event_timestamp timestamp, result string")
    traced = rc.event_loss_trace(events, rc.event_sendings(sent, requests), register, tracking).collect()
    assert {r.marketplace_order_id: r.stage for r in traced} == {n: n for n in names} and len(traced) == len(names)
    assert {r.marketplace_order_id: r.requests for r in traced} == {"stored": 0, "not_sent": 0, "not_delivered": 1, "lost": 3, "refused": 1, "unconfirmed": 1}


def test_documents_to_send_again(spark):
    def at(hour):
        return ts(f"2026-01-02T{hour:02}:00:00Z")

    documents = spark.createDataFrame([(n,) for n in ("new", "sent", "changed", "pack", "failed")], "order string")
    sources = spark.createDataFrame([("new", "new", at(1)), ("sent", "sent", at(1)), ("changed", "changed", at(3)), ("pack", "a", at(1)), ("pack", "b", at(1)),
                                     ("failed", "failed", at(1))], "order_id string, source_id string, landed_at timestamp")
    requests = spark.createDataFrame([("sent", "orders", at(1), True), ("changed", "orders", at(2), True), ("b", "orders", at(2), True), ("b", "orders", at(3), False),
                                      ("failed", "orders", at(2), False), ("new", "events", at(2), True)],
                                     "request_key string, run_kind string, run_started_at timestamp, succeeded boolean")
    got = {r.order: r.reason for r in rc.missed_documents(documents, sources, requests).collect()}
    assert got == {"new": "never_delivered", "changed": "outdated", "failed": "never_delivered"}


def test_registering_orders_takes_none_from_another_tenant(spark):
    latest = spark.createDataFrame([("1", "a"), ("2", "a"), ("3", "a"), ("4", "A"), (" ", "a"), (None, "a"), ("5", None)],
                                   "marketplace_order_id string, company_id string")
    tenants = spark.createDataFrame([("a", "t1"), ("b", "t2")], "company_name string, company_uuid string")
    register = spark.createDataFrame([("r1", "1", "t1", CREATED), ("r2", "1", "t1", CREATED), ("r3", "1", "t2", CREATED), ("r4", "2", "t2", CREATED)], REGISTER)
    outcomes = rc.registration_outcomes(latest, tenants, register)
    assert {r.order_id: r.outcome for r in outcomes.collect()} == {"1": "registered", "2": "conflict", "3": "added", "4": "no_tenant", "5": "no_tenant"}
    now = instant("2026-01-10T00:00:00Z")
    after = rc.order_registration(outcomes, register, now)
    rows = after.collect()
    assert len(rows) == 5 and len({r.id for r in rows}) == 5
    assert [(r.order_id, r.company_id, r.created_at) for r in rows if r.id not in ("r1", "r2", "r3", "r4")] == [("3", "t1", naive("2026-01-10T00:00:00Z"))]
    assert rc.registration_outcomes(latest, tenants, after).where("outcome = 'added'").count() == 0


def test_jobs_write_what_they_count(spark, data_dir):
    root, out = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="recovery-")
    counts = jobs.run_order_registration(spark, root, f"{out}/register")
    old, new = (spark.read.parquet(f"{folder}/receiver_orders.parquet").count() for folder in (root, f"{out}/register"))
    assert new == old + counts["added"] and spark.read.parquet(f"{out}/register/conflicts").count() == counts["conflict"]
    reasons = jobs.run_missed_order_replay(spark, root, f"{out}/orders")
    assert spark.read.parquet(f"{out}/orders/payloads").count() == sum(reasons.values()) > 0
