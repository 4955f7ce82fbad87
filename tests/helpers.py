"""Comparison helpers: Spark results against DuckDB statements."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "booking_events", "rental_resources", "rental_users", "rental_categories",
    "country_currencies", "usd_rates", "crash_messages", "street_states",
    "net_connections", "posts", "polarity_lexicon", "tagged_sentences",
    "documents", "benchmark", "embeddings",
]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, datetime.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, datetime.date):
        return v.strftime("%Y-%m-%d 00:00:00.000000")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    return v


def rows_of(records, cols, places):
    return sorted(
        (tuple(_norm(r[c], places) for c in cols) for r in records),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def assert_same(spark_df, duck_df: pd.DataFrame, places: int = 6):
    cols = spark_df.columns
    assert list(duck_df.columns) == cols, (list(duck_df.columns), cols)
    left = rows_of([r.asDict() for r in spark_df.collect()], cols, places)
    right_records = duck_df.astype(object).where(duck_df.notna(), None).to_dict("records")
    right = rows_of(right_records, cols, places)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert a == b, (a, b)
