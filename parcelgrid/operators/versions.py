"""Newest version per key in a versioned log.

The newest row per key is picked with a ``max`` over a struct whose first field
is the version column, so the work is a hash/sort aggregate with a partial
(map-side) stage. A key that holds a large share of all rows (an order that is
re-enriched endlessly) is reduced inside every map task before the shuffle,
instead of being funnelled through one task as a ranking window would do.
Ties on the version column are broken by the remaining columns, descending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from parcelgrid.functions.time import minus_minutes
from parcelgrid.operators.params import instant


# Partition column of an order log laid out by the UTC date of processed_at.
PROCESSED_DATE = "processed_date"


def latest_version(df: DataFrame, key="marketplace_order_id", order_by: str = "processed_at",
                   as_of=None, since=None, tie_break: list[str] | None = None,
                   columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_by``; NULL ranks lowest.

    ``as_of`` keeps only versions at or before it (NULL versions stay). ``since``
    drops versions before it *before* ranking: the newest version passes a lower
    bound exactly when any version does, so the result equals filtering after
    ranking, while the predicate reaches the Parquet scan. ``columns`` chooses
    what to return: nothing else but the version and tie-break columns is read or
    shuffled, which matters for a log with wide JSON columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    version = F.col(order_by)
    if as_of is not None:
        df = df.where(version.isNull() | (version <= instant(as_of)))
    if since is not None:
        df = df.where(version >= instant(since))
    if columns is not None:
        df = df.select(*dict.fromkeys([*keys, order_by, *(tie_break or []), *columns]))
    rest = [c for c in df.columns if c not in keys and c != order_by]
    first = [c for c in (tie_break or []) if c in rest]
    ranking = F.struct(*([order_by] + first + [c for c in rest if c not in first]))
    return (df.groupBy(*keys).agg(F.max(ranking).alias("_newest"))
              .select(*keys, "_newest.*").select(*(columns or df.columns)))


def latest_order_versions(log: DataFrame, as_of=None, columns: list[str] | None = None) -> DataFrame:
    """Newest version of every order of the enriched log, before any other filter."""
    return latest_version(log, "marketplace_order_id", "processed_at", as_of=as_of,
                          tie_break=["loaded_at"], columns=columns)


def latest_nested_versions(nested: DataFrame, as_of=None, columns: list[str] | None = None) -> DataFrame:
    """Newest version of every WALM purchase order of the nested log, by ``created_at``."""
    return latest_version(nested, "purchaseOrderId", "created_at", as_of=as_of,
                          tie_break=["customerOrderId", "orderDate"], columns=columns)


def recent_latest_versions(log: DataFrame, as_of, lookback_minutes: int | None) -> DataFrame:
    """Latest versions whose ``processed_at`` lies in [as_of − lookback, as_of].

    ``as_of=None`` means no upper limit and ``lookback_minutes=None`` no lower
    limit, which replays the whole log (a full resync).
    """
    cutoff = None
    if as_of is not None and lookback_minutes is not None:
        cutoff = minus_minutes(instant(as_of), lookback_minutes)
        if PROCESSED_DATE in log.columns:
            # A log partitioned by processing date: prune whole folders, not only row groups.
            log = log.where(F.col(PROCESSED_DATE).between(F.to_date(cutoff), F.to_date(instant(as_of))))
    return latest_version(log, "marketplace_order_id", "processed_at", as_of=as_of, since=cutoff,
                          tie_break=["loaded_at"])
