"""Receiver cases: create, repeat → update, unknown order → skipped, invalid payload. Rows are made up."""

from parcelgrid.operators import inbound as ib

from tests.builders import TENANT_UUID, inbound, naive, tracking_table, ts

ORDERS = [("ref-1", "1001", TENANT_UUID, ts("2026-01-01T00:00:00Z")),
          ("ref-0", "1001", TENANT_UUID, ts("2026-01-01T00:00:00Z")),
          ("ref-7", "2002", "11111111-1111-4111-8111-111111111111", ts("2026-01-01T00:00:00Z"))]


def _event(batch, pos, moid="1001", status="delivered", when="2026-01-27T15:00:00Z", received="2026-01-27T15:01:00Z",
           **kw):
    row = {"batch_id": batch, "position": pos, "received_at": ts(received), "marketplace_order_id": moid,
           "marketplace": "meli", "company_id": TENANT_UUID, "event_status": status, "event_timestamp": when}
    row.update(kw)
    return row


def _run(spark, rows, stored=()):
    orders = spark.createDataFrame(ORDERS, "id string, order_id string, company_id string, created_at timestamp")
    events = ib.distinct_events(inbound(spark, rows))
    tracking = tracking_table(spark, list(stored))
    outcomes = ib.ingest_outcomes(events, orders, tracking)
    return outcomes, tracking, events


def test_create_then_repeat_updates_and_unknown_is_skipped(spark):
    rows = [_event(1, 0), _event(2, 0, received="2026-01-27T15:05:00Z", notes="second"),
            _event(3, 0, moid="FAKE-999", received="2026-01-27T15:06:00Z"),
            _event(4, 0, moid="2002", received="2026-01-27T15:07:00Z")]
    outcomes, tracking, events = _run(spark, rows)
    got = {(r.batch_id, r.position): (r.outcome, r.order_ref) for r in ib.receiver_ingest_run(outcomes).collect()}
    assert got == {(1, 0): ("created", "ref-0"), (2, 0): ("updated", "ref-0"), (3, 0): ("skipped", None),
                   (4, 0): ("error", None)}
    table = ib.tracking_upsert(outcomes, tracking, "2026-01-27T16:00:00Z").collect()
    assert len(table) == 1 and table[0].notes == "second" and table[0].received_at == naive("2026-01-27T16:00:00Z")
    again = ib.tracking_upsert(outcomes, tracking, "2026-01-27T16:00:00Z").collect()
    assert again[0].id == table[0].id
    summary = {r.batch_id: r for r in ib.ingest_summary(outcomes, ib.inbound_batch_validation(events)).collect()}
    assert summary[3].status == "partial_success" and summary[3].skipped_orders == ["FAKE-999 (Order not found in Supabase)"]
    assert summary[1].status == "success" and summary[1].created == 1


def test_invalid_payloads(spark):
    rows = [_event(1, 0, marketplace=None, company_id=None, event_status=None, event_timestamp=None),
            _event(2, 0, marketplace="MELI"), _event(3, 0, company_id="not-a-uuid"), _event(4, 0, when="27/01/2026 15:00"),
            _event(5, 0, when="2026-02-30T10:00:00Z")]
    rows += [_event(6, i) for i in range(101)]
    outcomes, _, events = _run(spark, rows)
    reasons = {r.batch_id: r.reason for r in ib.inbound_batch_validation(events).collect()}
    assert reasons == {1: "missing_marketplace", 2: "bad_marketplace", 3: "bad_company_id", 4: "bad_timestamp",
                       5: "bad_timestamp", 6: "too_many_events"}
    assert {r.outcome for r in outcomes.collect()} == {"invalid"}


def test_stored_row_keeps_fields_when_events_omit_them(spark):
    stored = [{"id": "row-1", "order_id": "ref-0", "company_id": TENANT_UUID, "event_status": "delivered",
               "event_timestamp": ts("2026-01-27T15:00:00Z"), "courier_name": "Old", "notes": "keep",
               "received_at": ts("2026-01-27T15:00:30Z"), "created_at": ts("2026-01-27T15:00:30Z")}]
    outcomes, tracking, _ = _run(spark, [_event(1, 0, courier_name="New")], stored)
    assert [r.outcome for r in outcomes.collect()] == ["updated"]
    row = ib.tracking_upsert(outcomes, tracking, "2026-01-27T16:00:00Z").collect()[0]
    assert (row.id, row.courier_name, row.notes, row.created_at) == ("row-1", "New", "keep", naive("2026-01-27T15:00:30Z"))
