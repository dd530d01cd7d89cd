"""Parameter helpers: instants as literal columns, marketplace selection."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, functions as F

log = logging.getLogger("parcelgrid")


def instant(value) -> Column:
    """A timestamp literal from ISO text or a datetime (naive datetimes are UTC)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        value = value.astimezone(dt.timezone.utc).isoformat()
    return F.lit(str(value)).cast("timestamp")


def choose_marketplaces(requested, known: list[str], default: list[str]) -> list[str]:
    """Keep the known names in request order; warn about the others; fail when none is left."""
    names = list(default if requested is None else requested)
    chosen = [n for n in names if n in known]
    ignored = [n for n in names if n not in known]
    if ignored:
        log.warning("ignoring unknown marketplaces: %s", ", ".join(map(str, ignored)))
    if not chosen:
        raise ValueError(f"no known marketplace among {names!r}; known: {known}")
    return chosen


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
