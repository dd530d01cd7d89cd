"""Marketplace recodes and status ladders, as data plus one expression builder each."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from parcelgrid.functions.json import any_item

# MELI raw logistic_type → short logistics code used in order lines.
MELI_LOGISTIC_CODES = {
    "fulfillment": "full",
    "self_service": "flex",
    "cross_docking": "colecta",
    "xd_drop_off": "centro envio",
}

# MELI raw logistic_type → courier name used in tracking rows.
MELI_COURIERS = {
    "fulfillment": "Mercado Envíos Full",
    "self_service": "Mercado Envíos Flex",
    "cross_docking": "Mercado Envíos Colecta",
    "xd_drop_off": "Mercado Envíos Centro",
    "drop_off": "Mercado Envíos Drop Off",
}
MELI_COURIER_DEFAULT = "Mercado Envíos"

# Status ladders: (label, values), highest priority first. A row takes the label
# of the first rung that any of its items matches; no match drops the row.
FALA_LADDER = [
    ("delivered", ["delivered"]),
    ("shipped", ["shipped"]),
    ("ready_to_ship", ["ready_to_ship"]),
    ("canceled", ["canceled", "cancelled"]),
    ("pending", ["pending"]),
]
WALM_LADDER = [
    ("Delivered", ["delivered", "entregado"]),
    ("Shipped", ["shipped", "enviado"]),
    ("Acknowledged", ["acknowledged", "confirmado"]),
    ("Created", ["created", "creado"]),
    ("Cancelled", ["cancelled", "canceled", "cancelado"]),
]
# CENC rungs match substrings (LIKE patterns) of the lower-cased status name.
CENC_LADDER = [
    ("Entregada", ["%entregada%", "%delivered%"]),
    ("En Tránsito", ["%tránsito%", "%shipped%", "%transit%"]),
    ("Lista para Despacho", ["%lista%despacho%", "%ready%"]),
    ("Cancelada", ["%cancelada%", "%cancelled%", "%deleted%"]),
    ("Pendiente", ["%pendiente%", "%pending%"]),
]

CANONICAL_STATUSES = [
    "pending", "ready_to_ship", "dispatched", "in_transit", "out_for_delivery",
    "delivered", "delivery_failed", "cancelled", "returned",
]
FINAL_STATUSES = ["delivered", "cancelled", "returned"]
ON_THE_WAY_STATUSES = ["dispatched", "in_transit", "out_for_delivery"]


def _lookup(value: Column, mapping: dict[str, str]) -> Column:
    expr = None
    for raw, code in mapping.items():
        expr = (F.when(value == raw, F.lit(code)) if expr is None
                else expr.when(value == raw, F.lit(code)))
    return expr


def meli_logistic_type(raw: Column) -> Column:
    """MELI logistics recode: known codes, any 'blue…express' spelling, NULL → 'full'."""
    low = F.lower(raw)
    return (_lookup(raw, MELI_LOGISTIC_CODES)
            .when(low.startswith("blue") & low.endswith("express"), F.lit("bluexpress"))
            .when(raw.isNull(), F.lit("full"))
            .otherwise(raw))


def meli_courier(raw: Column) -> Column:
    """MELI courier recode: known logistics types, NULL → 'Mercado Envíos', else unchanged."""
    return (_lookup(raw, MELI_COURIERS)
            .when(raw.isNull(), F.lit(MELI_COURIER_DEFAULT))
            .otherwise(raw))


def _rung_matcher(pick, values, contains: bool):
    def matches(item):
        low = F.lower(pick(item))
        if not contains:
            return low.isin(values)
        cond = low.like(values[0])
        for pattern in values[1:]:
            cond = cond | low.like(pattern)
        return cond
    return matches


def rollup_status(items: Column, pick, ladder, contains: bool = False) -> Column:
    """Highest-priority ladder label matched by any item's lower-cased ``pick(item)``."""
    expr = None
    for label, values in ladder:
        hit = any_item(items, _rung_matcher(pick, values, contains))
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    return expr
