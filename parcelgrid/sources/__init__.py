"""Declared schemas, table readers and snapshot writers."""

from parcelgrid.sources.schemas import SCHEMAS
from parcelgrid.sources.tables import (
    read_order_log,
    read_nested_orders,
    read_table,
    read_tables,
)

__all__ = ["SCHEMAS", "read_order_log", "read_nested_orders", "read_table", "read_tables"]
