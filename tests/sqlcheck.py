"""Compare a Spark result with the same report stated in DuckDB SQL.

Both sides are reduced to sorted lists of normalized rows: dates and
timestamps as ISO text (timestamps in UTC), doubles rounded to 9 places,
arrays as tuples and maps as sorted tuples. Row order never matters.
"""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = [
    "user_visit_action",
    "user_info",
    "product_info",
    "city_info",
    "ads_log",
    "ad_blacklist",
    "report_requests",
]
SQL_DIR = Path(__file__).resolve().parent.parent / "martlens" / "plans" / "sql"


def duckdb_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v):
            return tuple(sorted((_norm(a), _norm(b)) for a, b in v))
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=repr)


def statement_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same rows; else a short description."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = sql_rows(con, sql)
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    if s_rows == d_rows:
        return None
    s_set, d_set = set(s_rows), set(d_rows)
    only_s = [r for r in s_rows if r not in d_set][:limit]
    only_d = [r for r in d_rows if r not in s_set][:limit]
    return f"rows differ: spark={len(s_rows)} sql={len(d_rows)}; only spark {only_s}; only sql {only_d}"
