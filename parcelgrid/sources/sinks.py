"""Writers: fresh snapshots, partitioned by a date column, never overwriting a table being read."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def write_snapshot(df: DataFrame, path: str, partition_by: str | None = None,
                   date_of: str | None = None) -> str:
    """Write ``df`` as a new Parquet snapshot at ``path`` (which must not exist yet).

    With ``date_of``, a UTC date column ``partition_by`` is derived from that
    timestamp column and used as the directory partition, so later reads and
    upserts prune to the dates they touch.
    """
    if date_of is not None:
        partition_by = partition_by or "event_date"
        df = df.withColumn(partition_by, F.to_date(F.col(date_of)))
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def write_table(df: DataFrame, path: str) -> str:
    """Write a side table (quarantine, rejects, receipts) once, as Parquet."""
    df.write.mode("errorifexists").parquet(path)
    return path
