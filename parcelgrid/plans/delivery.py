"""Delivery runs: send order documents and event requests, record receipts, summarize them.

Receipts are written once to a table and read back; the run summary is then an
aggregate over the stored receipts, so nothing is sent twice by a second action.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from parcelgrid.operators.events import batch_bodies
from parcelgrid.plans import orders as order_plans, tracking as tracking_plans
from parcelgrid.session import shared_work_dir, use_utc
from parcelgrid.sources.http_sink import DryRunTransport, HttpTransport, deliver
from parcelgrid.sources.sinks import write_table

ORDER_SUCCESS = {200, 201}
EVENT_SUCCESS = {200}


def _transport_factory(url, headers: dict | None):
    """``url`` may also be a function that makes a transport, as ``http_sink.deliver`` takes it."""
    if url is None:
        return DryRunTransport
    if callable(url):
        return url
    return lambda: HttpTransport(url, headers)


def send_orders(documents_payloads: DataFrame, out_path: str, run_id: int, run_started_at: dt.datetime,
                url: str | None = None, headers: dict | None = None, concurrency: int = 8, **kw) -> DataFrame:
    """One POST per order document; receipts written once to ``out_path`` and returned from there."""
    requests = documents_payloads.select(F.col("order").alias("request_key"), "body",
                                         F.get_json_object("body", "$.market_place").alias("marketplace"),
                                         F.lit(None).cast("int").alias("event_count"))
    receipts = deliver(requests, _transport_factory(url, headers), run_id, "orders", run_started_at, ORDER_SUCCESS,
                       concurrency, **kw)
    write_table(receipts, out_path)
    return documents_payloads.sparkSession.read.parquet(out_path)


def send_events(batches: DataFrame, out_path: str, run_id: int, run_started_at: dt.datetime,
                url: str | None = None, headers: dict | None = None, concurrency: int = 8, **kw) -> DataFrame:
    """One POST per event request of at most 100 events; receipts written once and returned from there."""
    requests = batch_bodies(batches).join(batches.select("batch_no", "event_count"), "batch_no").select(
        F.col("batch_no").cast("string").alias("request_key"), "body", F.lit(None).cast("string").alias("marketplace"),
        "event_count")
    receipts = deliver(requests, _transport_factory(url, headers), run_id, "events", run_started_at, EVENT_SUCCESS,
                       concurrency, **kw)
    write_table(receipts, out_path)
    return batches.sparkSession.read.parquet(out_path)


def new_run(run_id: int | None) -> tuple[int, dt.datetime]:
    """The run's id and start. Without an id, the start in microseconds, so no two runs share an idempotency key."""
    started = dt.datetime.now(dt.timezone.utc)
    return (int(started.timestamp() * 1_000_000) if run_id is None else run_id), started


def order_delivery_run(spark: SparkSession, root: str, url: str | None = None, headers: dict | None = None,
                       run_id: int | None = None, as_of=None, lookback_minutes=None, walm_tenant: str | None = None,
                       out_path: str | None = None, concurrency: int = 8) -> DataFrame:
    """Send every order document of the window; return one receipt per attempt.

    Without ``url`` the run is a dry run, whose receipts never count as deliveries.
    ``concurrency`` is the number of tasks that send at once.
    """
    use_utc(spark)
    payloads = order_plans.order_payloads(spark, root, as_of, lookback_minutes, walm_tenant)
    out_path = out_path or shared_work_dir(spark, "order-receipts")
    run_id, started = new_run(run_id)
    return send_orders(payloads, out_path, run_id, started, url, headers, concurrency)


def event_delivery_run(spark: SparkSession, root: str, url: str | None = None, headers: dict | None = None,
                       run_id: int | None = None, as_of=None, lookback_minutes=None, out_path: str | None = None, concurrency: int = 8) -> DataFrame:
    """Send the tracking job's events in requests of at most 100; return one receipt per attempt.

    ``url`` and ``concurrency`` as for ``order_delivery_run``.
    """
    use_utc(spark)
    batches = tracking_plans.event_batches(spark, root, as_of, lookback_minutes)
    out_path = out_path or shared_work_dir(spark, "event-receipts")
    run_id, started = new_run(run_id)
    return send_events(batches, out_path, run_id, started, url, headers, concurrency)

