"""Which documents are sent again. All orders are made up for the tests."""

from parcelgrid.plans.orders import order_document_changes
from tests.builders import log_row, nested_log, order_log


def test_only_new_and_changed_documents_are_sent_again(spark, tmp_path):
    item = [{"seller_sku": "S1", "quantity": 1, "title": "cup", "marketplace_item_id": "m1"}]
    more = [{**item[0], "quantity": 2}]
    order_log(spark, [
        log_row("same", processed_at="2026-01-27T13:50:00Z", items=item), log_row("same", processed_at="2026-01-27T14:50:00Z", items=item),
        log_row("other", processed_at="2026-01-27T13:50:00Z", items=item), log_row("other", processed_at="2026-01-27T14:50:00Z", items=more),
        log_row("fresh", processed_at="2026-01-27T14:55:00Z", items=item), log_row("gone", processed_at="2026-01-27T13:40:00Z", items=item),
    ]).write.parquet(f"{tmp_path}/orders_enriched.parquet")
    nested_log(spark, []).write.parquet(f"{tmp_path}/raw_orders.parquet")

    def found(**run):
        return {r.order: r.change for r in order_document_changes(spark, str(tmp_path), **run).collect()}
    assert found(as_of="2026-01-27T15:00:00Z") == {"other": "changed", "fresh": "new"}
    assert found(as_of="2026-01-27T15:00:00Z", previous_as_of="2026-01-27T15:00:00Z") == {}
    assert found() == {"other": "changed", "fresh": "new"}
