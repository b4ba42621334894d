"""Compare a Spark DataFrame with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re
from collections import Counter

import duckdb


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.01``...) or ``odd`` under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    tables = set(re.findall(r"\b(?:FROM|JOIN)\s+([a-z_]+)", sql, flags=re.IGNORECASE))
    for name in tables:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**53 else ("int", v)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("seq", tuple(_norm(x) for x in v))
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def diff(spark_df, sql: str, folder: str, limit: int = 5) -> str | None:
    """None when both sides hold the same rows, else a short description."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs duckdb {d_cols}"
    a, b = normalized(s_rows), normalized(d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (f"rows differ: spark {len(s_rows)} vs duckdb {len(d_rows)};"
            f"\n only spark: {only_s}\n only duckdb: {only_d}")
