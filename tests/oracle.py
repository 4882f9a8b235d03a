"""Compare a Spark result with a SQL statement of the same result, run by DuckDB
over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame

# Tables a data folder may hold; each is registered as a DuckDB view of its name.
TABLE_NAMES = (
    "payment_records", "merchant_snapshots", "merchant_versions", "posted_payments", "method_keys",
    "status_keys", "load_control", "feed_lines", "kpi_requests",
)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v, "f")
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duckdb_rows(sql: str, data_dir: str) -> Counter:
    import duckdb

    con = duckdb.connect()
    import os

    for name in TABLE_NAMES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    return f"only in spark ({sum((left - right).values())}): {only_l}\nonly in sql ({sum((right - left).values())}): {only_r}"
