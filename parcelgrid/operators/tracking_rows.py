"""Raw tracking rows: one order-level shipment status per recently processed order.

All four marketplaces are produced in one pass over the newest versions: each
marketplace's rules are a spec (a row filter and one expression per output
column), and the pass picks the spec by the row's marketplace with
``CASE WHEN``. So the order log is scanned and ranked once, whatever the number
of marketplaces. Item statuses are rolled up with the marketplace's ladder
through higher-order functions over each row's own item array (no shuffle).
Helper columns (prefixed ``_``) serve opt-in operators; ``TRACKING_COLUMNS`` are
the 9 public columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from parcelgrid.functions.json import first_present, parse_items, parse_object, text_struct
from parcelgrid.functions.recode import CENC_LADDER, FALA_LADDER, WALM_LADDER, meli_courier, rollup_status
from parcelgrid.functions.text import join_notes, location
from parcelgrid.operators.params import choose_marketplaces
from parcelgrid.operators.versions import recent_latest_versions

TRACKING_COLUMNS = [
    "marketplace_order_id", "company_id", "event_status", "event_timestamp", "event_location",
    "courier_name", "tracking_number", "notes", "marketplace",
]
TRACKING_FEEDS = ["meli", "fala", "walm", "cenc"]
DEFAULT_TRACKING_LOOKBACK = 20

_CITY_STATE = text_struct("city", "state")
# One schema per JSON column covering the fields every marketplace reads.
TRACK_SHIPPING = text_struct("shipping_id", "status", "substatus", "logistic_type", "tracking_number",
                             ("receiver_address", _CITY_STATE), "shipment_provider", "shipping_provider_type",
                             "tracking_code", "method_code", ("postal_address", _CITY_STATE), "carrier")
TRACK_ITEM = text_struct("status", "cancel_reason", "reason_detail", "tracking_number", "cancellation_reason",
                         "carrier_name", "status_name", "status_description", "sub_order_id",
                         ("facility_config_id", T.StringType()), ("fulfillment", text_struct("notes")),
                         ("shipping_address", text_struct("city", "region")))
TRACK_BUYER = text_struct(("shipping_address", text_struct("City", "State")))



def _null() -> Column:
    return F.lit(None).cast("string")


def _complete() -> Column:
    return F.col("enrichment_status") == "COMPLETE"


def _meli(si: Column, items: Column, bi: Column):
    status = si["status"]
    keep = (_complete() & F.col("marketplace_order_id").isNotNull() & si["shipping_id"].isNotNull()
            & status.isNotNull() & ~status.isin("", "null"))
    return keep, {
        "event_status": status,
        "event_location": location(si["receiver_address"]["city"], si["receiver_address"]["state"]),
        "courier_name": meli_courier(si["logistic_type"]),
        "tracking_number": si["tracking_number"],
        "notes": si["substatus"],
        "_shipping_id": si["shipping_id"],
    }


def _fala(si: Column, items: Column, bi: Column):
    status = rollup_status(items, lambda it: it["status"], FALA_LADDER)
    addr = bi["shipping_address"]
    return _complete() & items.isNotNull(), {
        "event_status": status,
        "event_location": location(addr["City"], addr["State"]),
        "courier_name": F.coalesce(si["shipping_provider_type"], si["shipment_provider"], F.lit("Falabella Logistics")),
        "tracking_number": si["tracking_code"],
        "notes": join_notes(first_present(items, lambda it: it["cancel_reason"]),
                            first_present(items, lambda it: it["reason_detail"])),
    }


def _walm(si: Column, items: Column, bi: Column):
    status = rollup_status(items, lambda it: it["status"], WALM_LADDER)
    return _complete() & items.isNotNull(), {
        "event_status": status,
        "event_location": location(si["postal_address"]["city"], si["postal_address"]["state"]),
        "courier_name": F.coalesce(first_present(items, lambda it: it["carrier_name"]), si["method_code"],
                                   F.lit("Walmart Logistics")),
        "tracking_number": F.coalesce(first_present(items, lambda it: it["tracking_number"]), si["tracking_number"]),
        "notes": first_present(items, lambda it: it["cancellation_reason"]),
    }


def _cenc(si: Column, items: Column, bi: Column):
    status = rollup_status(items, lambda it: it["status_name"], CENC_LADDER, contains=True)
    keep = F.col("enrichment_status").isin("COMPLETE", "PARTIAL") & items.isNotNull()
    return keep, {
        "event_status": status,
        "event_location": location(first_present(items, lambda it: it["shipping_address"]["city"]),
                                   first_present(items, lambda it: it["shipping_address"]["region"])),
        "courier_name": si["carrier"],
        "tracking_number": first_present(items, lambda it: it["tracking_number"]),
        "notes": first_present(items, lambda it: F.coalesce(it["status_description"], it["fulfillment"]["notes"])),
        "_sub_order_id": first_present(items, lambda it: it["sub_order_id"]),
        "_facility_text": first_present(items, lambda it: it["facility_config_id"]),
    }


_SPECS = {"meli": _meli, "fala": _fala, "walm": _walm, "cenc": _cenc}
_OUTPUTS = ["event_status", "event_location", "courier_name", "tracking_number", "notes", "_shipping_id",
            "_sub_order_id", "_facility_text"]


def tracking_rows(latest: DataFrame, marketplaces, carry=()) -> DataFrame:
    """Raw tracking rows of the chosen marketplaces from newest versions, in one pass."""
    chosen = choose_marketplaces(marketplaces, TRACKING_FEEDS, TRACKING_FEEDS)
    rows = latest.where(F.col("marketplace").isin([c.upper() for c in chosen]))
    rows = rows.select("*", parse_items(F.col("items"), TRACK_ITEM).alias("_items"),
                       parse_object(F.col("shipping_info"), TRACK_SHIPPING).alias("_si"),
                       parse_object(F.col("buyer_info"), TRACK_BUYER).alias("_bi"))
    specs = {c: _SPECS[c](F.col("_si"), F.col("_items"), F.col("_bi")) for c in chosen}
    market = F.col("marketplace")

    def pick(values) -> Column:
        expr = None
        for code, value in values:
            cond = market == code.upper()
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        return expr

    outputs = {name: pick([(c, specs[c][1].get(name, _null())) for c in chosen]).alias(name) for name in _OUTPUTS}
    keep = pick([(c, specs[c][0]) for c in chosen])
    shaped = rows.select(
        "marketplace_order_id", "company_id", outputs["event_status"], F.col("processed_at").alias("event_timestamp"),
        outputs["event_location"], outputs["courier_name"], outputs["tracking_number"], outputs["notes"],
        F.lower(market).alias("marketplace"), outputs["_shipping_id"], outputs["_sub_order_id"],
        outputs["_facility_text"], keep.alias("_keep"), *carry)
    return shaped.where(F.col("_keep") & F.col("event_status").isNotNull()).drop("_keep")


def _feed(code: str):
    def feed(log: DataFrame | None, as_of=None, lookback_minutes=DEFAULT_TRACKING_LOOKBACK,
             latest: DataFrame | None = None, carry=()) -> DataFrame:
        if latest is None:
            latest = recent_latest_versions(log, as_of, lookback_minutes)
        return tracking_rows(latest, [code], carry)
    feed.__name__ = f"{code}_tracking_rows"
    return feed


meli_tracking_rows = _feed("meli")
meli_tracking_rows.__doc__ = "Order-level MELI shipment status of fully enriched orders with a shipment."
fala_tracking_rows = _feed("fala")
fala_tracking_rows.__doc__ = "FALA item statuses rolled up; location from the buyer; cancellation notes."
walm_tracking_rows = _feed("walm")
walm_tracking_rows.__doc__ = "WALM bilingual roll-up; item carrier and tracking number beat order-level ones."
cenc_tracking_rows = _feed("cenc")
cenc_tracking_rows.__doc__ = "CENC substring roll-up; location, tracking number and notes from the items."


def all_tracking_rows(log: DataFrame | None, as_of=None, lookback_minutes=DEFAULT_TRACKING_LOOKBACK,
                      marketplaces=None, keep_helpers: bool = False, latest: DataFrame | None = None,
                      carry=()) -> DataFrame:
    """Raw tracking rows of the chosen marketplaces (default meli, fala, walm, cenc).

    ``latest`` replaces the newest-version step with rows already reduced to one
    per order (as the backfill and the streams do); ``carry`` names extra columns
    of those rows to keep.
    """
    if latest is None:
        latest = recent_latest_versions(log, as_of, lookback_minutes)
    cols = TRACKING_COLUMNS + (["_shipping_id", "_sub_order_id"] if keep_helpers else []) + list(carry)
    return tracking_rows(latest, marketplaces, carry).select(*cols)


def public(df: DataFrame) -> DataFrame:
    return df.select(*TRACKING_COLUMNS)
