"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from pathlib import Path

import duckdb

TABLES = (
    "cdc_messages", "change_log", "load_watermarks", "dim_geography", "dim_customer",
    "dim_products", "dim_suppliers", "dim_employees", "dim_shippers", "dim_date", "fact_orders",
    "dim_territories", "fact_employee_territories",
)


def data_dir(scale: str) -> str:
    """The folder of one scale of the test tables, under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) if abs(v) < 10**12 else str(v.normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _canonical_json(text):
    if text is None:
        return None

    def fix(v):
        if isinstance(v, float) and v.is_integer():
            return int(v)
        if isinstance(v, dict):
            return {k: fix(x) for k, x in v.items()}
        if isinstance(v, list):
            return [fix(x) for x in v]
        return v

    try:
        return json.dumps(fix(json.loads(text)), sort_keys=True)
    except ValueError:
        return "invalid:" + text


def assert_same(df, folder: str, sql: str, json_cols: tuple[str, ...] = ()) -> None:
    """The Spark frame and the SQL give the same column names and rows (any order).

    Columns in ``json_cols`` hold JSON text and are compared as parsed JSON.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    idx = [s_cols.index(c) for c in json_cols]
    if idx:
        def canon(rows):
            return [tuple(_canonical_json(v) if i in idx else v for i, v in enumerate(r)) for r in rows]
        s_rows, d_rows = canon(s_rows), canon(d_rows)
    s, d = normalized(s_rows), normalized(d_rows)
    assert len(s) == len(d), (len(s), len(d))
    for a, b in zip(s, d):
        assert a == b, (a, b)
