"""Streams consume input arriving in several files and micro-batches, and resume from their checkpoint."""

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from parcelgrid.operators.versions import latest_order_versions
from parcelgrid.sources.tables import read_table
from parcelgrid.streaming import versions
from parcelgrid.testing.compare import _norm


def _rows(df):
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def test_latest_version_stream_resumes_and_late_versions_never_win(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    log = read_table(spark, root, "orders_enriched")
    work = tempfile.mkdtemp(prefix="stream-")
    src = f"{work}/in"
    # newest versions land first, older ones later, in separate files
    log.where("processed_at >= timestamp'2026-03-01'").write.parquet(f"{src}/part=1")
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    versions.start_latest_version_stream(spark, f"{src}/part=1", out, ckpt)
    first = versions.read_latest_versions(spark, out).count()
    assert first > 0
    log.where("processed_at < timestamp'2026-03-01' OR processed_at IS NULL").write.mode("append").parquet(f"{src}/part=1")
    versions.start_latest_version_stream(spark, f"{src}/part=1", out, ckpt)
    assert _rows(versions.read_latest_versions(spark, out)) == _rows(latest_order_versions(log))



def test_tracking_stream_resumes_and_equals_the_batch_job(spark, data_dir):
    from parcelgrid.operators import events as ev
    from parcelgrid.operators import tracking_rows as tr
    from parcelgrid.streaming import tracking_stream

    root = os.path.join(data_dir, "sf0.001")
    log, tenants, rules = (read_table(spark, root, n) for n in ("orders_enriched", "tenants", "status_rules"))
    work = tempfile.mkdtemp(prefix="tstream-")
    log.where("processed_at >= timestamp'2026-03-01'").write.parquet(f"{work}/in")
    tracking_stream.start_tracking_sync_stream(spark, f"{work}/in", tenants, rules, f"{work}/out", f"{work}/ckpt")
    log.where("processed_at < timestamp'2026-03-01' OR processed_at IS NULL").write.mode("append").parquet(f"{work}/in")
    tracking_stream.start_tracking_sync_stream(spark, f"{work}/in", tenants, rules, f"{work}/out", f"{work}/ckpt")
    batch = ev.tracking_events(ev.tracking_outcomes(tr.all_tracking_rows(log, None, None, keep_helpers=True), tenants, rules))
    assert _rows(tracking_stream.read_tracking_events(spark, f"{work}/out")) == _rows(batch)
    rejects = ev.tracking_rejects(ev.tracking_outcomes(tr.all_tracking_rows(log, None, None, keep_helpers=True), tenants, rules))
    assert _rows(tracking_stream.read_tracking_rejects(spark, f"{work}/out")) == _rows(rejects)


def test_status_counts_stream_resumes_without_double_counting(spark, data_dir):
    from parcelgrid.operators.stored import daily_status_counts
    from parcelgrid.streaming import status_counts

    root = os.path.join(data_dir, "sf0.001")
    tracking = read_table(spark, root, "shipment_tracking")
    work = tempfile.mkdtemp(prefix="cstream-")
    tracking.where("received_at < timestamp'2026-03-01'").write.parquet(f"{work}/in")
    status_counts.start_status_counts_stream(spark, f"{work}/in", f"{work}/out", f"{work}/ckpt")
    status_counts.start_status_counts_stream(spark, f"{work}/in", f"{work}/out", f"{work}/ckpt")
    tracking.where("received_at >= timestamp'2026-03-01'").write.mode("append").parquet(f"{work}/in")
    status_counts.start_status_counts_stream(spark, f"{work}/in", f"{work}/out", f"{work}/ckpt")
    assert _rows(status_counts.read_status_counts(spark, f"{work}/out")) == _rows(daily_status_counts(tracking))


def test_events_are_sent_in_one_request_across_stops(spark, data_dir):
    from parcelgrid.operators import events as ev, tracking_rows as tr
    from parcelgrid.plans.delivery import send_events
    from parcelgrid.streaming import event_delivery

    root = os.path.join(data_dir, "sf0.001")
    log, tenants, rules = (read_table(spark, root, n) for n in ("orders_enriched", "tenants", "status_rules"))
    work, sent = tempfile.mkdtemp(prefix="dstream-"), []

    def start(stop_after_sending):
        def send(batches, path, run_id, started):
            sent.append({(run_id, r.batch_no, e.marketplace_order_id) for r in batches.collect() for e in r.events})
            if stop_after_sending:
                raise RuntimeError("stopped before the receipts were written")
            send_events(batches, path, run_id, started)
        event_delivery.start_event_delivery_stream(spark, f"{work}/in", tenants, rules, f"{work}/out", f"{work}/ckpt", send)

    log.where("processed_at >= timestamp'2026-03-01'").write.parquet(f"{work}/in")
    with pytest.raises(StreamingQueryException):
        start(True)
    start(False)
    assert sent[0] == sent[1] and sent[0]  # the same events in the same requests, under the same run
    log.where("processed_at < timestamp'2026-03-01' OR processed_at IS NULL").unionByName(log.limit(500)).write.mode("append").parquet(f"{work}/in")
    start(False)
    found = event_delivery.read_event_deliveries(spark, f"{work}/out")
    batch = ev.tracking_events(ev.tracking_outcomes(tr.all_tracking_rows(log, None, None, keep_helpers=True), tenants, rules))
    assert {r.requests for r in found.collect()} == {1}
    assert _rows(found.drop("requests")) == _rows(batch.select("marketplace_order_id", "company_id", "event_status", "event_timestamp"))
