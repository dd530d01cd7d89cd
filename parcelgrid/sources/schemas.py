"""Declared schemas of every input table. Inputs are never schema-inferred."""

from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


ORDER_LOG = _struct(
    ("order_id", S), ("marketplace_order_id", S), ("marketplace", S), ("company_id", S),
    ("order_status", S), ("order_created_at", TS), ("processed_at", TS), ("loaded_at", TS),
    ("enrichment_status", S), ("items", S), ("shipping_info", S), ("buyer_info", S),
    ("custom_fields", S),
)

ORDER_LINE_STATUS = _struct(("status", S), ("trackingInfo", _struct(("packageStatus", S))))
ORDER_LINE = _struct(
    ("item", _struct(("sku", S), ("productName", S))),
    ("orderLineQuantity", _struct(("amount", S))),
    ("orderLineStatuses", _struct(("orderLineStatus", T.ArrayType(ORDER_LINE_STATUS, True)))),
)
NESTED_ORDERS = _struct(
    ("purchaseOrderId", S), ("customerOrderId", S), ("created_at", TS), ("orderDate", L),
    ("shippingInfo", _struct(("methodCode", S), ("estimatedShipDate", L))),
    ("orderLines", _struct(("orderLine", T.ArrayType(ORDER_LINE, True)))),
)

TENANTS = _struct(("company_name", S), ("company_uuid", S))
STATUS_RULES = _struct(("rule_id", L), ("marketplace", S), ("raw_status", S), ("status", S))
FACILITIES = _struct(("facility_id", L), ("courier_name", S))
RECEIVER_ORDERS = _struct(("id", S), ("order_id", S), ("company_id", S), ("created_at", TS))
SHIPMENT_TRACKING = _struct(
    ("id", S), ("order_id", S), ("company_id", S), ("event_status", S), ("event_timestamp", TS),
    ("event_location", S), ("courier_name", S), ("tracking_number", S), ("notes", S),
    ("received_at", TS), ("created_at", TS),
)
INBOUND_EVENTS = _struct(
    ("batch_id", L), ("position", I), ("received_at", TS), ("marketplace_order_id", S),
    ("marketplace", S), ("company_id", S), ("event_status", S), ("event_timestamp", S),
    ("event_location", S), ("courier_name", S), ("tracking_number", S), ("notes", S),
)
DELIVERY_ATTEMPTS = _struct(
    ("attempt_id", L), ("run_id", L), ("run_kind", S), ("run_started_at", TS), ("request_key", S),
    ("marketplace", S), ("attempt", I), ("sent_at", TS), ("http_status", I), ("error_kind", S),
    ("event_count", I), ("body", S),
)

#: The error kind of a request that was recorded but never handed to a receiver.
NOT_SENT = "not_sent"

SENT_ITEMS = _struct(
    ("item_id", L), ("run_id", L), ("request_key", S), ("position", I), ("marketplace_order_id", S),
    ("company_id", S), ("event_status", S), ("event_timestamp", TS), ("result", S),
)

SCHEMAS = {
    "orders_enriched": ORDER_LOG,
    "raw_orders": NESTED_ORDERS,
    "tenants": TENANTS,
    "status_rules": STATUS_RULES,
    "facilities": FACILITIES,
    "receiver_orders": RECEIVER_ORDERS,
    "shipment_tracking": SHIPMENT_TRACKING,
    "inbound_events": INBOUND_EVENTS,
    "delivery_attempts": DELIVERY_ATTEMPTS,
    "sent_items": SENT_ITEMS,
}

TRACKING_TABLE_COLUMNS = [f.name for f in SHIPMENT_TRACKING.fields]
