"""Hand-worked order-side cases. All rows are made up for the tests."""

import json

from pyspark.sql import functions as F

from parcelgrid.operators import documents as docs
from parcelgrid.operators import order_lines as ol
from parcelgrid.operators.versions import latest_order_versions

from tests.builders import AS_OF, log_row, naive, nested_log, order_log, ts


def _item(sku, qty=1, **extra):
    d = {"seller_sku": sku, "marketplace_item_id": f"MI-{sku}", "title": f"t-{sku}", "quantity": qty}
    d.update(extra)
    return d


def test_newest_version_wins_and_null_versions_rank_lowest(spark):
    log = order_log(spark, [
        log_row("A", processed_at="2026-01-27T14:45:00Z", status="old"),
        log_row("A", processed_at="2026-01-27T14:55:00Z", status="new"),
        log_row("A", processed_at=None, status="none"),
        log_row("B", processed_at=None, status="only-null"),
        log_row("C", processed_at="2026-01-27T15:30:00Z", status="future"),
        log_row("C", processed_at="2026-01-27T14:00:00Z", status="past"),
    ])
    got = {r.marketplace_order_id: r.order_status for r in latest_order_versions(log, AS_OF).collect()}
    assert got == {"A": "new", "B": "only-null", "C": "past"}


def test_lines_come_from_newest_version_even_if_partial(spark):
    log = order_log(spark, [
        log_row("A", processed_at="2026-01-27T14:45:00Z", items=[_item("OLD")], shipping={"shipping_id": "S"}),
        log_row("A", processed_at="2026-01-27T14:55:00Z", enrichment="PARTIAL", items=[_item("NEW")],
                shipping={"shipping_id": "S"}),
    ])
    skus = [r.seller_sku for r in ol.meli_order_lines(log, AS_OF).collect()]
    assert skus == ["NEW"]


def test_meli_logistic_recode_and_promise(spark):
    rows = []
    for i, lt in enumerate([None, "Blue Express", "drop_off", "fulfillment", "BLUE-EXPRESS"]):
        rows.append(log_row(f"M{i}", items=[_item("S")], shipping={"shipping_id": "S", "logistic_type": lt}))
    got = {r.order_id: (r.logistic_type, r.shipping_promise_date) for r in ol.meli_order_lines(order_log(spark, rows), AS_OF).collect()}
    assert {k: v[0] for k, v in got.items()} == {"M0": "full", "M1": "bluexpress", "M2": "drop_off", "M3": "full",
                                                   "M4": "bluexpress"}
    assert got["M0"][1] == naive("2026-01-29T10:00:00Z")


def test_meli_pack_folds_two_orders_into_one_document(spark):
    log = order_log(spark, [
        log_row("P1", items=[_item("A")], custom={"pack_id": "PACK"}, shipping={"shipping_id": "S1"}),
        log_row("P2", items=[_item("B")], custom={"pack_id": "PACK"}, shipping={"shipping_id": "S2"}),
    ])
    lines = ol.meli_order_lines(log, AS_OF)
    out = docs.order_documents(docs.order_outcomes(lines)).collect()
    assert len(out) == 1 and out[0].order == "PACK" and sorted(out[0].sku) == ["A", "B"]


def test_missing_quantity_rejects_meli_but_defaults_elsewhere(spark):
    log = order_log(spark, [
        log_row("M", items=[_item("A"), {"seller_sku": "B"}], shipping={"shipping_id": "S"}),
        log_row("F", marketplace="FALA", items=[{"seller_sku": "A", "marketplace_item_id": "1"}],
                custom={"order_number": "F"}),
        log_row("C", marketplace="CENC", items=[{"seller_sku": "A", "order_item_id": "1"}]),
    ])
    lines = ol.all_order_lines(log, nested_log(spark, []), AS_OF, 65, marketplaces=["meli", "fala", "cenc"])
    cands = ol.order_candidates(log, nested_log(spark, []), AS_OF, 65, marketplaces=["meli", "fala", "cenc"])
    outcomes = docs.order_outcomes(lines, cands)
    rejects = {r.order_id: r.reason for r in docs.order_rejects(outcomes).collect()}
    assert rejects == {"M": "missing_quantity"}
    qty = {r.order: r.sku["A"].quantity for r in docs.order_documents(outcomes).collect()}
    assert qty == {"F": 1, "C": 1}


def test_a_reject_has_the_smallest_marketplace_that_knows_its_id(spark):
    log = order_log(spark, [
        log_row("X", items=[{"seller_sku": "B"}], shipping={"shipping_id": "S"}), log_row("X", marketplace="CENC", items=[]),
        log_row("Y", marketplace="CENC", items=[]), log_row("Z", items=[_item("A")], shipping={"shipping_id": "S"})])
    # Versions are newest per order id, so the second marketplace of X comes from a log of its own.
    lines = ol.all_order_lines(log.where("marketplace = 'MELI'"), nested_log(spark, []), AS_OF, 65, marks=True).unionByName(
        ol.all_order_lines(log.where("marketplace = 'CENC'"), nested_log(spark, []), AS_OF, 65, marks=True))
    outcomes = docs.order_outcomes(lines)
    assert [tuple(r) for r in docs.order_rejects(outcomes).collect()] == [("X", "cenc", "missing_quantity")]
    assert [r.order for r in docs.order_documents(outcomes).collect()] == ["Z"] and outcomes.count() == 2


def test_non_integer_quantity_rejects_the_order_as_bad_value(spark):
    log = order_log(spark, [log_row("M", items=[_item("A", qty="2.0")], shipping={"shipping_id": "S"})])
    assert ol.meli_order_lines(log, AS_OF).count() == 0
    cands = ol.order_candidates(log, nested_log(spark, []), AS_OF, 65, marketplaces=["meli"])
    outcomes = docs.order_outcomes(ol.meli_order_lines(log, AS_OF), cands)
    assert [(r.order_id, r.reason) for r in docs.order_rejects(outcomes).collect()] == [("M", "bad_value")]


def test_repeated_sku_keeps_one_entry_without_summing(spark):
    log = order_log(spark, [log_row("F", marketplace="FALA", custom={"order_number": "F"}, items=[
        {"seller_sku": "A", "marketplace_item_id": "1", "quantity": 1},
        {"seller_sku": "A", "marketplace_item_id": "2", "quantity": 1}])])
    out = docs.order_documents(docs.order_outcomes(ol.fala_order_lines(log, AS_OF))).collect()
    assert len(out[0].sku) == 1 and out[0].sku["A"].quantity == 1 and out[0].sku["A"].order_item_id == "2"


def test_cenc_sku_suffix_and_null_promise_in_payload(spark):
    log = order_log(spark, [log_row("C", marketplace="CENC", items=[
        {"seller_sku": s, "order_item_id": str(i)} for i, s in enumerate(["A-1", "A-1-1", "A-11"])])])
    lines = ol.cenc_order_lines(log, AS_OF)
    assert sorted(r.seller_sku for r in lines.collect()) == ["A", "A-1", "A-11"]
    body = json.loads(docs.order_payloads(docs.order_documents(docs.order_outcomes(lines))).first().body)
    assert "shipping_promise_date" in body and body["shipping_promise_date"] is None
    assert set(body) == {"order", "shipping_id", "status", "shipping_status", "logistic_type", "market_place",
                         "order_created_at", "shipping_promise_date", "client_id", "sku"}


def test_fala_promise_defaults_to_creation_and_bad_promise_rejects(spark):
    log = order_log(spark, [
        log_row("F1", marketplace="FALA", custom={"order_number": "F1"}, items=[{"seller_sku": "A"}], shipping={}),
        log_row("F2", marketplace="FALA", custom={"order_number": "F2"}, items=[{"seller_sku": "A"}],
                shipping={"promised_shipping_time": "pronto"}),
    ])
    got = {r.order_id: r.shipping_promise_date for r in ol.fala_order_lines(log, AS_OF).collect()}
    assert got == {"F1": naive("2026-01-27T10:00:00Z")}


def test_empty_null_object_and_cut_items_give_no_lines(spark):
    log = order_log(spark, [
        log_row("E1", items=[], shipping={"shipping_id": "S"}),
        log_row("E2", raw_items=None, shipping={"shipping_id": "S"}),
        log_row("E3", raw_items='{"seller_sku": "A"}', shipping={"shipping_id": "S"}),
        log_row("E4", raw_items='[{"seller_sku": "A"', shipping={"shipping_id": "S"}),
    ])
    assert ol.meli_order_lines(log, AS_OF).count() == 0


def test_walm_line_with_two_statuses_gives_two_full_lines(spark):
    ms = int(ts("2026-01-27T14:30:00Z").timestamp() * 1000)
    line = {"item": {"sku": "W", "productName": "w"}, "orderLineQuantity": {"amount": "3"},
            "orderLineStatuses": {"orderLineStatus": [{"status": "Created", "trackingInfo": None},
                                                      {"status": "Shipped", "trackingInfo": {"packageStatus": "x"}}]}}
    nested = nested_log(spark, [{"purchaseOrderId": "PO", "customerOrderId": "CO", "created_at": ts("2026-01-27T14:31:00Z"),
                                 "orderDate": ms, "shippingInfo": {"methodCode": "std", "estimatedShipDate": None},
                                 "orderLines": {"orderLine": [line]}}])
    rows = ol.walm_order_lines(nested, AS_OF, 65, "shop").collect()
    assert sorted((r.status, r.quantity) for r in rows) == [("Created", 3), ("Shipped", 3)]
    assert {r.company_id for r in rows} == {"shop"}


def test_local_iso_text_across_clock_changes(spark):
    df = spark.createDataFrame([(ts(t),) for t in ["2026-01-27T15:00:00Z", "2026-07-01T15:00:00Z",
                                                    "2026-04-05T02:30:00Z", "2026-04-05T03:30:00Z"]], "t timestamp")
    from parcelgrid.functions.time import iso_local
    got = [r[0] for r in df.select(iso_local(F.col("t"))).collect()]
    assert got == ["2026-01-27T12:00:00-03:00", "2026-07-01T11:00:00-04:00", "2026-04-04T23:30:00-03:00",
                   "2026-04-04T23:30:00-04:00"]


def test_unknown_marketplace_names_are_ignored_and_none_left_fails(spark):
    import pytest
    log = order_log(spark, [])
    nested = nested_log(spark, [])
    assert ol.all_order_lines(log, nested, AS_OF, marketplaces=["meli", "amazon"]).count() == 0
    with pytest.raises(ValueError):
        ol.all_order_lines(log, nested, AS_OF, marketplaces=["amazon"])


def test_local_text_gaps_and_overlaps_give_null(spark):
    from parcelgrid.functions.time import iso_local_text
    texts = ["2026-01-27T12:00:00", "2026-04-04 23:30:00", "2026-09-06T00:30:00", "2026-07-01T11:00:00.5", "pronto"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(iso_local_text(F.col("t"))).collect()]
    # 2026-04-04 23:30 happens twice in Santiago (clocks go back at midnight); 2026-09-06 00:30 never happens.
    assert got == ["2026-01-27T12:00:00-03:00", None, None, "2026-07-01T11:00:00-04:00", None]
