"""Job runners: outputs are written once, counts add up, empty windows succeed, reruns add no rows."""

import json
import os
import tempfile
import zlib

from pyspark.sql import functions as F

from parcelgrid.operators import delivery as dl, inbound as ib, recovery
from parcelgrid.plans import jobs
from parcelgrid.sources.schemas import DELIVERY_ATTEMPTS, SENT_ITEMS, TRACKING_TABLE_COLUMNS
from parcelgrid.sources.tables import read_table
from tests.builders import ts


def test_order_job_counts_and_empty_window(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="orders-job-")
    counts = jobs.run_order_job(spark, root, f"{out}/full")
    docs = spark.read.parquet(f"{out}/full/documents").count()
    rejects = spark.read.parquet(f"{out}/full/rejects").count()
    assert counts["documents_out"] == docs and counts["rejected"] == rejects and docs > 0
    assert spark.read.parquet(f"{out}/full/payloads").count() == docs
    empty = jobs.run_order_job(spark, root, f"{out}/empty", as_of="2020-01-01T00:00:00Z")
    assert empty == {"orders_in": 0, "documents_out": 0, "rejected": 0}


def test_tracking_job_counts_add_up(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="tracking-job-")
    c = jobs.run_tracking_job(spark, root, out)
    assert c["input_rows"] == c["valid_rows"] + c["skipped_rows"]
    assert spark.read.parquet(f"{out}/events").count() == c["valid_rows"]
    assert spark.read.parquet(f"{out}/rejects").count() == c["skipped_rows"]
    sizes = [r.n for r in spark.read.parquet(f"{out}/requests").select(
        F.size(F.from_json("body", "struct<events: array<string>>")["events"]).alias("n")).collect()]
    assert sum(sizes) == c["valid_rows"] and max(sizes) <= 100


def test_applying_the_same_events_twice_changes_only_received_at(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    events = ib.distinct_events(read_table(spark, root, "inbound_events"))
    orders = read_table(spark, root, "receiver_orders")
    stored = read_table(spark, root, "shipment_tracking")
    once = ib.tracking_upsert(ib.ingest_outcomes(events, orders, stored), stored, "2026-05-01T00:00:00Z")
    path = tempfile.mkdtemp(prefix="upsert-") + "/t"
    once.write.parquet(path)
    once = spark.read.parquet(path)
    twice = ib.tracking_upsert(ib.ingest_outcomes(events, orders, once), once, "2026-05-02T00:00:00Z")
    outcomes = {r.outcome for r in ib.ingest_outcomes(events, orders, once).collect()}
    assert "created" not in outcomes
    cols = [c for c in TRACKING_TABLE_COLUMNS if c != "received_at"]
    assert sorted(map(tuple, once.select(*cols).collect()), key=repr) == sorted(map(tuple, twice.select(*cols).collect()), key=repr)


def test_receiver_job_writes_a_snapshot_by_event_date(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="receiver-job-")
    counts = jobs.run_receiver_job(spark, root, out)
    assert sum(counts.values()) == ib.distinct_events(read_table(spark, root, "inbound_events")).count()
    snapshot = spark.read.parquet(f"{out}/shipment_tracking")
    assert "event_date" in snapshot.columns
    assert snapshot.where(F.col("event_date") != F.to_date("event_timestamp")).count() == 0


class Flaky:
    """A receiver made up for the test: by order id, it accepts, refuses, breaks off or answers with too little."""

    def post(self, body, key=None):
        data = json.loads(body)
        if "events" in data:
            return 200, json.dumps({"created": len(data["events"])})
        kind = zlib.crc32(data["order"].encode()) % 4
        if kind == 3:
            raise ConnectionError("reply cut off")
        return (200, 201, 422)[kind], "made-up reply"


def test_order_delivery_reports_what_it_sent(spark, data_dir):
    root, out = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="delivery-job-")
    run = jobs.order_delivery_job(spark, root, receiver=Flaky, out_dir=f"{out}/sent").first()
    kinds = [zlib.crc32(r.order.encode()) % 4 for r in spark.read.parquet(f"{out}/sent/documents").collect()]
    assert (run.total_orders, run.successful, run.failed, run.not_sent) == (len(kinds), sum(k < 2 for k in kinds), sum(k > 1 for k in kinds), 0)
    assert len(run.errors) == 10 and run.failed > 10
    items, receipts = spark.read.parquet(f"{out}/sent/sent_items"), spark.read.parquet(f"{out}/sent/receipts")
    assert items.join(receipts, ["run_id", "request_key"]).count() == items.count() == receipts.count() == len(kinds)
    assert items.where("company_id is null").count() < len(kinds) / 2 and items.schema == SENT_ITEMS

    dry = jobs.order_delivery_job(spark, root, out_dir=f"{out}/dry").first()
    assert (dry.total_orders, dry.successful, dry.failed, dry.not_sent, dry.errors) == (len(kinds), 0, 0, len(kinds), [])
    assert spark.read.parquet(f"{out}/dry/receipts").where("error_kind = 'not_sent'").count() == len(kinds)
    empty = jobs.order_delivery_job(spark, root, as_of="2020-01-01T00:00:00Z", receiver=Flaky).collect()
    assert [tuple(r) for r in empty] == [(0, 0, 0, 0, [])]


def test_tracking_delivery_reports_what_it_sent(spark, data_dir):
    root, out = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="delivery-job-")
    run = jobs.tracking_delivery_job(spark, root, receiver=Flaky, out_dir=out).first()
    items = spark.read.parquet(f"{out}/sent_items")
    assert run.total_events == run.successful == items.where("result = 'created'").count() > 0 and run.not_sent == run.failed == 0
    assert run.source_rows >= run.total_events and items.schema == SENT_ITEMS
    assert items.groupBy("request_key").agg(F.max("position").alias("p")).where("p > 99").count() == 0
    empty = jobs.tracking_delivery_job(spark, root, as_of="2020-01-01T00:00:00Z").collect()
    assert [tuple(r) for r in empty] == [(0, 0, 0, 0, 0, [])]


def test_missed_events_are_gone_once_stored(spark, data_dir):
    root, out = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="replay-")
    missed = jobs.run_missed_event_replay(spark, root, out)
    assert missed > 0
    events, register = spark.read.parquet(f"{out}/events"), read_table(spark, root, "receiver_orders")
    ids = register.select(F.col("id").alias("order_id"), F.col("order_id").alias("marketplace_order_id"), "company_id")
    added = events.withColumn("event_timestamp", F.col("event_timestamp").cast("timestamp")).join(ids, ["marketplace_order_id", "company_id"])
    stored = read_table(spark, root, "shipment_tracking").unionByName(added.drop("marketplace_order_id", "marketplace"), allowMissingColumns=True)
    assert recovery.missed_events(events, register, stored).count() == 0


def test_compacting_the_order_log_twice_changes_nothing(spark, data_dir):
    out = tempfile.mkdtemp(prefix="compaction-")
    first = jobs.run_order_log_compaction(spark, os.path.join(data_dir, "odd"), f"{out}/1")
    assert first["rows_dropped"] > 0 and first["rows_read"] == first["rows_written"] + first["rows_dropped"]
    os.rename(f"{out}/1/orders_enriched", f"{out}/1/orders_enriched.parquet")
    again = jobs.run_order_log_compaction(spark, f"{out}/1", f"{out}/2")
    assert again == {"rows_read": first["rows_written"], "rows_written": first["rows_written"], "rows_dropped": 0}


def test_orders_to_resend(spark):
    def attempt(run, order, status, error=None, n=1):
        return (run * 100 + n, run, "orders", ts(f"2026-01-{run:02d}T10:00:00Z"), order, "meli", n, ts(f"2026-01-{run:02d}T10:00:0{n}Z"), status, error, None, None)
    rows = [attempt(1, "later fine", 500), attempt(2, "later fine", 200), attempt(1, "broken", 201), attempt(2, "broken", 500), attempt(3, "broken", 500),
            attempt(3, "broken", 422, n=2), attempt(1, "slow", None, "timeout"), attempt(2, "unsent", None, "not_sent"), attempt(1, "unsent", 200)]
    found = dl.order_resend_queue(spark.createDataFrame(rows, DELIVERY_ATTEMPTS)).orderBy("order_id").collect()
    assert [tuple(r) for r in found] == [("broken", "meli", 3, 422, None, 2, False), ("slow", "meli", 1, None, "timeout", 1, True)]
