"""Compare a Spark DataFrame with the rows of a DuckDB query."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import Row


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits=6):
    if isinstance(v, Row):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return [norm(tuple(r)) for r in df.collect()]


def rows_of_sql(con, sql):
    return [norm(tuple(r)) for r in con.execute(sql).fetchall()]


def _key(r):
    return tuple((x is None, repr(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in r)


def assert_same_rows(spark_rows, sql_rows):
    a = sorted(spark_rows, key=repr)
    b = sorted(sql_rows, key=repr)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row:\nspark {x}\nsql   {y}"
