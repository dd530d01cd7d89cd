"""Run check SQL in DuckDB over Parquet tables and compare with a Spark DataFrame.

Rows are compared as multisets after normalizing values: timestamps to UTC
microseconds, maps to sorted key/value lists, floats rounded.
"""

from __future__ import annotations

import collections
import datetime as dt
import os

TABLES = ["orders_enriched", "raw_orders", "tenants", "status_rules", "facilities", "receiver_orders",
          "shipment_tracking", "inbound_events", "delivery_attempts", "sent_items"]


def duckdb_rows(sql: str, root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            target = path if os.path.isfile(path) else os.path.join(path, "**", "*.parquet")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{target}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits=9):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return round(v, digits)
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return ("map", tuple(sorted(((_norm(k), _norm(x)) for k, x in v.items()), key=repr)))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, sql: str, root: str, show: int = 5):
    """Return (ok, message). ``ok`` when columns and the multiset of rows agree."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, root)
    if s_cols != d_cols:
        return False, f"columns differ: spark={s_cols} sql={d_cols}"
    sc = collections.Counter(tuple(_norm(v) for v in r) for r in s_rows)
    dc = collections.Counter(tuple(_norm(v) for v in r) for r in d_rows)
    if sc == dc:
        return True, f"{len(s_rows)} rows agree"
    only_s = list((sc - dc).elements())[:show]
    only_d = list((dc - sc).elements())[:show]
    return False, (f"spark={len(s_rows)} sql={len(d_rows)} rows; only in spark: {only_s}\n only in sql: {only_d}")
