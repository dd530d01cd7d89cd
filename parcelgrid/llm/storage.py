"""Tables and files kept in the cluster's shared work folder."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import Column, DataFrame, functions as F, types as T

from parcelgrid.session import shared_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh Parquet table in the shared work folder and read it back.

    Cuts the lineage: later steps read the files, whichever executor is lost.
    """
    path = shared_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, *used: str) -> tuple[DataFrame, list[str]]:
    """``df`` with columns named c0, c1 and so on, which clash with no helper column, and the new names of ``used``."""
    names = df.columns
    return df.toDF(*[f"c{k}" for k in range(len(names))]), [f"c{names.index(u)}" for u in used]


def renamed(df: DataFrame, like: DataFrame, *more: Column) -> DataFrame:
    """The columns c0, c1 and so on of ``df`` under the names of ``like``, then ``more``; other columns go."""
    return df.select(*[F.col(f"c{k}").alias(name) for k, name in enumerate(like.columns)], *more)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path on it for a URI that tasks open directly.

    Works for the stores that Arrow supports (local or mounted folders, S3, GCS, Azure, HDFS).
    """
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def fields_of(df: DataFrame, more: str = "") -> T.StructType:
    """The fields of ``df``, all nullable, and those of the schema text ``more``: what a function over its batches returns."""
    own = [T.StructField(f.name, f.dataType) for f in df.schema.fields]
    return T.StructType(own + (T.StructType.fromDDL(more).fields if more else []))
