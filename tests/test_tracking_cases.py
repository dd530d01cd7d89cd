"""Hand-worked tracking-side cases. All rows are made up for the tests."""

import json
import os

from parcelgrid.operators import events as ev
from parcelgrid.operators import statuses as st
from parcelgrid.operators import tracking_rows as tr
from parcelgrid.sources.tables import read_table

from tests.builders import AS_OF, TENANT_UUID, log_row, order_log, tenants


def _rules(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.001"), "status_rules")


def _events(spark, data_dir, rows, lookback=20):
    log = order_log(spark, rows)
    out = ev.tracking_outcomes(tr.all_tracking_rows(log, AS_OF, lookback, keep_helpers=True), tenants(spark),
                               _rules(spark, data_dir))
    return out


def test_meli_needs_complete_newest_version(spark, data_dir):
    rows = [log_row("A", processed_at="2026-01-27T14:45:00Z", shipping={"shipping_id": "S", "status": "shipped"}),
            log_row("A", processed_at="2026-01-27T14:55:00Z", enrichment="PARTIAL",
                    shipping={"shipping_id": "S", "status": "shipped"})]
    assert tr.meli_tracking_rows(order_log(spark, rows), AS_OF).count() == 0


def test_lookback_is_inclusive(spark):
    rows = [log_row("IN", processed_at="2026-01-27T14:40:00Z", shipping={"shipping_id": "S", "status": "shipped"}),
            log_row("OUT", processed_at="2026-01-27T14:39:59Z", shipping={"shipping_id": "S", "status": "shipped"})]
    assert [r.marketplace_order_id for r in tr.meli_tracking_rows(order_log(spark, rows), AS_OF).collect()] == ["IN"]


def test_status_ladders(spark, data_dir):
    def fala(moid, statuses):
        return log_row(moid, marketplace="FALA", items=[{"status": s} for s in statuses], shipping={})

    def walm(moid, statuses):
        return log_row(moid, marketplace="WALM", items=[{"status": s} for s in statuses], shipping={})

    def cenc(moid, names):
        return log_row(moid, marketplace="CENC", items=[{"status_name": s} for s in names], shipping={})

    rows = [fala("F1", ["pending", "canceled"]), fala("F2", ["returned", "returned"]), walm("W1", ["created", "cancelled"]),
            cenc("C1", ["No entregada"]), cenc("C2", ["Entregado"]), cenc("C3", ["EN TRÁNSITO"])]
    out = _events(spark, data_dir, rows)
    got = {r.marketplace_order_id: r.event_status for r in ev.tracking_events(out).collect()}
    assert got == {"F1": "cancelled", "W1": "pending", "C1": "delivered", "C3": "in_transit"}


def test_normalization_levels(spark, data_dir):
    df = spark.createDataFrame([("1", "walm", "acknowledged"), ("2", "meli", "acknowledged"), ("3", "meli", "en tránsito"),
                                ("4", "meli", "whatever"), ("5", "meli", None), ("6", "cenc", " \tEN TRÁNSITO ")],
                               "marketplace_order_id string, marketplace string, event_status string")
    got = {r.marketplace_order_id: (r.status, r.match_level) for r in st.normalized_statuses(df, _rules(spark, data_dir)).collect()}
    assert got == {"1": ("ready_to_ship", "marketplace"), "2": ("pending", "general"), "3": ("dispatched", "general"),
                   "4": ("pending", "default"), "5": ("pending", "default"), "6": ("in_transit", "marketplace")}


def test_location_courier_notes_and_time_text(spark, data_dir):
    rows = [log_row("A", processed_at="2026-01-27T14:50:00Z",
                    shipping={"shipping_id": "S", "status": "shipped", "receiver_address": {"city": "Talca"},
                              "logistic_type": " X ", "substatus": "  "}),
            log_row("B", processed_at="2026-01-27T14:50:00.12Z",
                    shipping={"shipping_id": "S", "status": "shipped", "receiver_address": {"state": "Maule"}})]
    out = ev.tracking_events(_events(spark, data_dir, rows)).collect()
    got = {r.marketplace_order_id: r for r in out}
    assert got["A"].event_location == "Talca" and got["B"].event_location is None
    assert got["A"].courier_name == "X" and got["A"].notes is None and got["B"].courier_name == "Mercado Envíos"
    assert got["A"].event_timestamp == "2026-01-27T14:50:00+00:00"
    assert got["B"].event_timestamp == "2026-01-27T14:50:00.120000+00:00"
    assert got["A"].company_id == TENANT_UUID and got["A"].marketplace == "meli"
    body = json.loads(ev.batch_bodies(ev.event_batches(ev.tracking_events(_events(spark, data_dir, rows)))).first().body)
    first = [e for e in body["events"] if e["marketplace_order_id"] == "A"][0]
    assert "notes" not in first and "tracking_number" not in first


def test_rejects_and_counts_add_up(spark, data_dir):
    ship = {"shipping_id": "S", "status": "shipped"}
    rows = [log_row("OK", shipping=ship), log_row("NT", company="nobody", shipping=ship),
            log_row("BL", company="  ", shipping=ship), log_row("SP", company="tenant_a ", shipping=ship)]
    out = _events(spark, data_dir, rows)
    rejects = {r.marketplace_order_id: r.reason for r in ev.tracking_rejects(out).collect()}
    assert rejects == {"NT": "unmapped_tenant", "BL": "missing_company_id", "SP": "unmapped_tenant"}
    c = ev.transform_counts(out).first()
    assert (c.input_rows, c.valid_rows, c.skipped_rows) == (4, 1, 3)


def test_batches_of_100_newest_first(spark):
    rows = [(f"O{i:03d}", TENANT_UUID, "dispatched", f"2026-01-27T{10 + i // 60:02d}:{i % 60:02d}:00+00:00",
             None, None, None, None, "meli") for i in range(250)]
    events = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in tr.TRACKING_COLUMNS))
    batches = ev.event_batches(events).orderBy("batch_no").collect()
    assert [b.event_count for b in batches] == [100, 100, 50]
    assert batches[0].events[0].marketplace_order_id == "O249" and batches[2].events[-1].marketplace_order_id == "O000"


def test_tracking_number_fallback(spark, data_dir):
    rows = [log_row("M", shipping={"shipping_id": "SHIP-1", "status": "shipped"}),
            log_row("C", marketplace="CENC", items=[{"status_name": "entregada", "sub_order_id": "SUB-9"}], shipping={}),
            log_row("F", marketplace="FALA", items=[{"status": "shipped"}], shipping={"tracking_code": " "})]
    got = {r.marketplace_order_id: (r.tracking_number, r.filled)
           for r in ev.tracking_number_fallback(_events(spark, data_dir, rows)).collect()}
    assert got == {"M": ("SHIP-1", True), "C": ("SUB-9", True), "F": ("N/A", True)}


def test_batches_by_tenant_and_marketplace(spark):
    rows = [(f"O{i:03d}", "t1" if i < 130 else "t2", "dispatched", f"2026-01-27T{10 + i // 60:02d}:{i % 60:02d}:00+00:00",
             None, None, None, None, "meli") for i in range(180)]
    events = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in tr.TRACKING_COLUMNS))
    batches = ev.event_batches(events, 100, by=["company_id", "marketplace"]).orderBy("batch_no").collect()
    assert [b.event_count for b in batches] == [100, 30, 50]
    assert [{e.company_id for e in b.events} for b in batches] == [{"t1"}, {"t1"}, {"t2"}]
    assert batches[0].events[0].marketplace_order_id == "O129"


def test_unmapped_tenant_rejects_event_but_keeps_document(spark, data_dir):
    from parcelgrid.operators import documents as docs
    from parcelgrid.operators import order_lines as ol

    rows = [log_row("U", company="shop_without_uuid", items=[{"seller_sku": "A", "quantity": 1}],
                    shipping={"shipping_id": "S", "status": "shipped"})]
    out = _events(spark, data_dir, rows)
    assert [(r.marketplace_order_id, r.reason) for r in ev.tracking_rejects(out).collect()] == [("U", "unmapped_tenant")]
    documents = docs.order_documents(docs.order_outcomes(ol.meli_order_lines(order_log(spark, rows), AS_OF))).collect()
    assert [(d.order, d.client_id) for d in documents] == [("U", "shop_without_uuid")]


def test_empty_items_give_no_lines_but_meli_tracking_is_unaffected(spark, data_dir):
    from parcelgrid.operators import order_lines as ol

    rows = [log_row("E", items=[], shipping={"shipping_id": "S", "status": "delivered"})]
    assert ol.meli_order_lines(order_log(spark, rows), AS_OF).count() == 0
    got = [(r.marketplace_order_id, r.event_status) for r in ev.tracking_events(_events(spark, data_dir, rows)).collect()]
    assert got == [("E", "delivered")]


def test_zero_lookback_keeps_only_versions_at_the_run_time(spark):
    ship = {"shipping_id": "S", "status": "shipped"}
    rows = [log_row("AT", processed_at="2026-01-27T15:00:00Z", shipping=ship),
            log_row("BEFORE", processed_at="2026-01-27T14:59:59.999999Z", shipping=ship)]
    got = [r.marketplace_order_id for r in tr.meli_tracking_rows(order_log(spark, rows), AS_OF, 0).collect()]
    assert got == ["AT"]
