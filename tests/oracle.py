"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["event_log", "mortality", "patients", "encounters", "encounter_dx", "lab_results",
          "medication_orders", "criteria", "admissions", "admission_dx", "stay_outcomes", "signals"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v.asDict().values())
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def rows_equal(spark_rows, duck_rows, digits: int = 6) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v, digits) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return False, f"first difference: spark {x} vs duckdb {y}"
    return True, "ok"


def compare(df, sql: str, data_dir: str, digits: int = 6) -> tuple[bool, str]:
    con = duck(data_dir)
    got = [tuple(r) for r in df.collect()]
    cur = con.execute(sql)
    want = cur.fetchall()
    names = [d[0] for d in cur.description]
    if names != df.columns:
        return False, f"columns differ: spark {df.columns} vs duckdb {names}"
    return rows_equal(got, want, digits)
