"""Readers for the order logs, dimensions and receiver tables.

Every reader declares its schema, so Parquet column pruning and filter pushdown
reach the scan and a drifting file cannot silently change a type. A table is
either a folder of Parquet files or a single Parquet file at ``{root}/{name}.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelgrid.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def read_order_log(spark: SparkSession, location: str) -> DataFrame:
    """Scan the enriched order log (``orders_enriched``) at a Parquet location.

    A log laid out in ``processed_date=YYYY-MM-DD`` folders (the UTC date of
    ``processed_at``) gains that partition column, and windowed runs prune to it.
    """
    return spark.read.schema(SCHEMAS["orders_enriched"]).parquet(location)


def read_nested_orders(spark: SparkSession, location: str) -> DataFrame:
    """Scan the typed, nested WALM purchase-order log (``raw_orders``)."""
    return spark.read.schema(SCHEMAS["raw_orders"]).parquet(location)
