"""Stream sources, epoch-tagged sinks and a run-to-completion helper."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from parcelgrid.sources.schemas import SCHEMAS


def read_stream(spark: SparkSession, location: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream of a named table, with its declared schema.

    ``location`` is a folder of Parquet files (new files are picked up as they
    land). A single local Parquet file is streamed as its folder filtered to
    that file name.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(location):
        folder, name = os.path.split(location)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(location)


def append_epoch(df: DataFrame, path: str, epoch: int, partition_by: list[str] | None = None) -> None:
    """Append one micro-batch's rows, tagged with its id, to an output table."""
    writer = df.withColumn("_epoch", F.lit(int(epoch)).cast("bigint")).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def with_epoch(schema: T.StructType) -> T.StructType:
    """``schema`` plus the ``_epoch`` column of epoch-tagged tables (a new object)."""
    return T.StructType(list(schema.fields) + [T.StructField("_epoch", T.LongType(), True)])


def read_epochs(spark: SparkSession, path: str, schema=None, before: int | None = None) -> DataFrame | None:
    """Rows of an epoch-tagged output table (optionally only epochs before ``before``); None if empty."""
    try:
        df = spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)
    except Exception as exc:  # the table does not exist before the first micro-batch
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    if before is not None:
        df = df.where(F.col("_epoch") < before)
    return df


def run(writer, checkpoint: str, trigger: str = "availableNow", timeout_s: float | None = None) -> StreamingQuery:
    """Start a stream writer with a checkpoint; with ``availableNow``, wait until the input is consumed."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger == "availableNow":
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination(timeout_s)
    else:
        query = writer.trigger(processingTime=trigger).start()
    return query
