"""Small input tables built inside the tests. All names, ids and texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from parcelgrid.sources.schemas import INBOUND_EVENTS, NESTED_ORDERS, ORDER_LOG, SHIPMENT_TRACKING, TENANTS

AS_OF = "2026-01-27T15:00:00Z"
TENANT = "tenant_a"
TENANT_UUID = "00000000-0000-4000-8000-00000000000a"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


def naive(text: str) -> dt.datetime:
    """A UTC instant as the naive datetime Spark returns on collect."""
    return ts(text).replace(tzinfo=None)


def log_row(moid, marketplace="MELI", processed_at="2026-01-27T14:50:00Z", status="paid", items=None,
            shipping=None, custom=None, buyer=None, enrichment="COMPLETE", company=TENANT,
            created="2026-01-27T10:00:00Z", loaded_at=None, raw_items=None):
    return {
        "order_id": f"uuid-{moid}", "marketplace_order_id": moid, "marketplace": marketplace, "company_id": company,
        "order_status": status, "order_created_at": ts(created) if created else None,
        "processed_at": ts(processed_at) if processed_at else None,
        "loaded_at": ts(loaded_at or processed_at or "2026-01-27T14:50:00Z"), "enrichment_status": enrichment,
        "items": raw_items if raw_items is not None else (json.dumps(items) if items is not None else None),
        "shipping_info": json.dumps(shipping) if shipping is not None else None,
        "buyer_info": json.dumps(buyer) if buyer is not None else None,
        "custom_fields": json.dumps(custom) if custom is not None else None,
    }


def order_log(spark, rows):
    cols = [f.name for f in ORDER_LOG.fields]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], ORDER_LOG)


def nested_log(spark, rows):
    return spark.createDataFrame(rows, NESTED_ORDERS)


def tenants(spark, pairs=((TENANT, TENANT_UUID),)):
    return spark.createDataFrame(list(pairs), TENANTS)


def inbound(spark, rows):
    cols = [f.name for f in INBOUND_EVENTS.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], INBOUND_EVENTS)


def tracking_table(spark, rows):
    cols = [f.name for f in SHIPMENT_TRACKING.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SHIPMENT_TRACKING)
