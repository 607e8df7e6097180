"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

from pyspark.sql import DataFrame, Row

def data_root() -> str:
    """Folder holding the sample table sets sf0.001, sf0.01 and odd."""
    return os.environ["TEST_DATA_DIR"]


# Decimal places kept of floating-point values before comparing; distances
# are in km, so this is a tolerance of a millimetre.
FLOAT_PLACES = 6


def canon(v):
    """A hashable, engine-neutral form of one value."""
    if isinstance(v, Row):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, FLOAT_PLACES) + 0.0
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else round(float(v), FLOAT_PLACES)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return list(rel.columns), Counter(tuple(canon(x) for x in r) for r in rel.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in spark ({sum((a - b).values())}): {only_a}\nonly in duckdb ({sum((b - a).values())}): {only_b}"


def duck_connection(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in ("geo_events", "geo_cities", "tz_names"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
