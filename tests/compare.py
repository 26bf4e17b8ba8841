"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "file_drops", "doc_chunks", "index_entries", "ask_requests", "endpoint_replies",
    "question_vectors", "chat_history", "model_versions", "documents", "benchmark", "embeddings",
]


def duck(folder: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return norm(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str):
    return [tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()]


def same_rows(a, b):
    key = lambda r: repr(r)
    return sorted(a, key=key) == sorted(b, key=key)


def diff(a, b, n: int = 5):
    sa, sb = set(map(repr, a)), set(map(repr, b))
    return {"only_spark": sorted(sa - sb)[:n], "only_sql": sorted(sb - sa)[:n], "n_spark": len(a), "n_sql": len(b)}
