"""Physical plans: filters reach the scan, dimensions broadcast, no Python in the core jobs."""

import os

from parcelgrid.plans import orders, tracking


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_window_reaches_the_parquet_scan(spark, data_dir):
    df = tracking.tracking_sync_run(spark, os.path.join(data_dir, "sf0.001"), as_of="2026-03-01T00:00:00Z")
    plan = _plan(df)
    assert "PushedFilters: [" in plan and "processed_at" in plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]


def test_dimensions_broadcast_and_no_python(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    events = _plan(tracking.tracking_sync_run(spark, root))
    assert "BroadcastHashJoin" in events or "BroadcastExchange" in events
    docs = _plan(orders.order_sync_run(spark, root))
    for plan in (events, docs):
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_log_partitioned_by_processing_date_prunes_folders(spark, data_dir):
    import tempfile

    from pyspark.sql import functions as F

    from parcelgrid.operators.tracking_rows import all_tracking_rows
    from parcelgrid.sources.tables import read_order_log, read_table

    log = read_table(spark, os.path.join(data_dir, "sf0.001"), "orders_enriched")
    path = tempfile.mkdtemp(prefix="log-by-date-") + "/orders_enriched"
    log.withColumn("processed_date", F.to_date("processed_at")).write.partitionBy("processed_date").parquet(path)
    partitioned = read_order_log(spark, path)
    as_of = "2026-03-01T00:10:00Z"
    df = all_tracking_rows(partitioned, as_of, 20)
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "processed_date" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, all_tracking_rows(log, as_of, 20).collect()))


def test_crosswalk_reads_no_item_lists(spark, data_dir):
    plan = _plan(orders.order_id_crosswalk(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema" in plan and "items:" not in plan and "shipping_info" not in plan


def test_ingest_prunes_a_stored_table_partitioned_by_event_date(spark, data_dir):
    import tempfile

    from parcelgrid.operators import inbound as ib
    from parcelgrid.sources.sinks import write_snapshot
    from parcelgrid.sources.tables import read_table

    root = os.path.join(data_dir, "sf0.001")
    stored = read_table(spark, root, "shipment_tracking")
    lake = tempfile.mkdtemp(prefix="tracking-by-date-")
    write_snapshot(stored, f"{lake}/shipment_tracking.parquet", date_of="event_timestamp")
    by_date = read_table(spark, lake, "shipment_tracking")
    events = ib.distinct_events(read_table(spark, root, "inbound_events"))
    register = read_table(spark, root, "receiver_orders")
    pruned = ib.ingest_outcomes(events, register, by_date)
    filters = [part.split("]", 1)[0] for part in _plan(pruned).split("PartitionFilters: [")[1:]]
    assert any("event_date" in f and "ubquery" in f for f in filters)
    tables = [ib.tracking_upsert(ib.ingest_outcomes(events, register, t), t, "2026-05-01T00:00:00Z") for t in (stored, by_date)]
    assert tables[0].exceptAll(tables[1]).isEmpty() and tables[1].exceptAll(tables[0]).isEmpty()


def test_a_stray_old_event_adds_one_date_to_those_read(spark):
    """Folders of other dates hold a file that cannot be read (made up for the test), so reading one would fail."""
    import os
    import tempfile

    from parcelgrid.operators import inbound as ib
    from parcelgrid.sources.sinks import write_snapshot
    from parcelgrid.sources.tables import read_table

    from tests.builders import inbound, tracking_table, ts

    tenant = "00000000-0000-4000-8000-00000000000a"
    stored = tracking_table(spark, [
        {"id": day, "order_id": "r1", "company_id": tenant, "event_status": "pending", "event_timestamp": ts(f"{day}T10:00:00Z"),
         "received_at": ts("2026-01-05T00:00:00Z"), "created_at": ts("2026-01-05T00:00:00Z")} for day in ("1970-01-01", "2026-01-02")])
    lake = tempfile.mkdtemp(prefix="tracking-by-date-")
    write_snapshot(stored, f"{lake}/shipment_tracking.parquet", date_of="event_timestamp")
    for day in ("1999-01-01", "2026-01-01"):
        os.makedirs(f"{lake}/shipment_tracking.parquet/event_date={day}")
        with open(f"{lake}/shipment_tracking.parquet/event_date={day}/broken.parquet", "w") as file:
            file.write("not a table")
    events = inbound(spark, [
        {"batch_id": 1, "position": n, "received_at": ts("2026-01-05T00:00:00Z"), "marketplace_order_id": "1", "marketplace": "meli",
         "company_id": tenant, "event_status": "pending", "event_timestamp": f"{day}T10:00:00Z"} for n, day in enumerate(("1970-01-01", "2026-01-02"))])
    register = spark.createDataFrame([("r1", "1", tenant)], "id string, order_id string, company_id string")
    outcomes = ib.ingest_outcomes(events, register, read_table(spark, lake, "shipment_tracking"))
    assert [r.outcome for r in outcomes.collect()] == ["updated", "updated"]


def test_tracing_sent_events_keeps_few_copies_of_them_in_memory(spark, data_dir):
    from parcelgrid.operators import backfill, recovery as rc
    from parcelgrid.operators.delivery import request_outcomes
    from parcelgrid.sources.tables import read_table

    root = os.path.join(data_dir, "sf0.001")
    log = _plan(backfill.run_versions(read_table(spark, root, "orders_enriched"), 1 << 60))
    before_shuffle = log.split("Exchange hashpartitioning(marketplace_order_id", 1)[1]
    assert "Aggregate" not in before_shuffle and "Sort" not in before_shuffle
    requests = request_outcomes(read_table(spark, root, "delivery_attempts")).select("run_id", "request_key", "run_kind", "succeeded").localCheckpoint()
    assert "HashAggregate" not in _plan(rc.event_sendings(read_table(spark, root, "sent_items"), requests))
