"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = ["form_response", "form_activity", "form_payment", "config_commission_relationship",
              "config_commission", "config_bonus", "config_draw"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, Decimal):
        return ("dec", format(v.normalize(), "f") if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("float", "nan")
        return ("float", float(f"{v:.9g}"))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("int", v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sql_rows(con, sql):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(df, folder: str, sql: str):
    got = spark_rows(df)
    con = duck(folder)
    cols = [d[0] for d in con.execute(sql).description]
    want = sql_rows(con, sql)
    assert df.columns == cols, (df.columns, cols)
    gc, wc = Counter(got), Counter(want)
    missing = list((wc - gc).elements())[:5]
    extra = list((gc - wc).elements())[:5]
    assert not missing and not extra, f"rows {len(got)} vs {len(want)}\nmissing {missing}\nextra {extra}"
    return len(got)
