"""Sender retries and accounting with an in-process transport (no server, no port)."""

import datetime as dt

from pyspark.sql import functions as F

from parcelgrid.operators import delivery as dl
from parcelgrid.sources.http_sink import send_with_retries, deliver


class Scripted:
    def __init__(self, replies):
        self.replies = list(replies)
        self.keys = []

    def post(self, body, key=None):
        self.keys.append(key)
        r = self.replies.pop(0)
        if isinstance(r, Exception):
            raise r
        return r


def _clock():
    return dt.datetime(2026, 1, 27, 15, 0, tzinfo=dt.timezone.utc)


def test_retry_rule():
    sleeps = []
    transport = Scripted([(500, "x"), (500, "x"), (200, "")])
    ok = send_with_retries(transport, "{}", {200}, sleeps.append, _clock, key="7:o1")
    assert [r["http_status"] for r in ok] == [500, 500, 200] and sleeps == [1, 2]
    assert transport.keys == ["7:o1"] * 3
    fail = send_with_retries(Scripted([(500, "x")] * 4), "{}", {200}, lambda s: None, _clock)
    assert len(fail) == 4
    final = send_with_retries(Scripted([(429, "slow")]), "{}", {200}, lambda s: None, _clock)
    assert len(final) == 1
    conn = send_with_retries(Scripted([ConnectionError("down")]), "{}", {200}, lambda s: None, _clock)
    assert [r["error_kind"] for r in conn] == ["connection"]
    slow = send_with_retries(Scripted([TimeoutError(), (201, "")]), "{}", {200, 201}, lambda s: None, _clock)
    assert [r["error_kind"] for r in slow] == ["timeout", None]


def test_created_is_success_for_orders_only(spark):
    reqs = spark.createDataFrame([("o1", "{}", "meli", None)], "request_key string, body string, marketplace string, event_count int")
    orders = deliver(reqs, lambda: Scripted([(201, "")]), 7, "orders", _clock(), {200, 201}, 1, clock=_clock)
    assert dl.order_delivery_summary(orders).first().successful == 1
    events = deliver(reqs.withColumn("event_count", F.lit(3)), lambda: Scripted([(201, "")]), 8, "events", _clock(), {200},
                     1, clock=_clock)
    s = dl.event_delivery_summary(events).first()
    assert (s.total_events, s.successful, s.failed) == (3, 0, 3)
    assert s.errors == ["Batch o1: Failed: 201 - "]


def test_event_counts_from_reply(spark):
    body = '{"created": 5, "updated": 2, "skipped": 2, "errors": 1, "details": {"error_messages": ["bad one"]}}'
    reqs = spark.createDataFrame([("1", "{}", None, 10)], "request_key string, body string, marketplace string, event_count int")
    receipts = deliver(reqs, lambda: Scripted([(200, body)]), 9, "events", _clock(), {200}, 1, clock=_clock)
    s = dl.event_delivery_summary(receipts).first()
    assert (s.total_events, s.successful, s.failed, s.errors) == (10, 7, 1, ["bad one"])
