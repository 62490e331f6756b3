"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb

TABLES = ["topic_records", "sentence_lines", "word_requests", "word_ticks",
          "number_triples", "count_updates", "phrase_pool",
          "landing_commits"]


def duckdb_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, json_text: bool):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if json_text and isinstance(value, str):
        return json.dumps(json.loads(value))
    return value


def normalized(rows, json_cols=()) -> Counter:
    out = Counter()
    for row in rows:
        out[tuple(_norm(v, i in json_cols) for i, v in enumerate(row))] += 1
    return out


def assert_same_rows(spark_df, con, sql: str, json_cols: tuple[str, ...] = ()) -> int:
    """Assert the Spark DataFrame and the SQL give the same rows and columns."""
    rel = con.sql(sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel.columns]
    idx = tuple(i for i, c in enumerate(spark_df.columns) if c in json_cols)
    got = normalized([tuple(r) for r in spark_df.collect()], idx)
    want = normalized(rel.fetchall(), idx)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
    return sum(want.values())
