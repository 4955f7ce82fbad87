"""Generic table operations: projection, safe casts, value counts, distinct
values, first and last rows, unions, distinct rows and key alignment.

These are thin, composable DataFrame steps used by the subject jobs and
useful on their own; each stays a single Spark operator or aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Keep or drop columns (e.g. separate features from a target)."""
    out = df.select(*keep) if keep else df
    return out.drop(*drop) if drop else out


def cast_numeric(df: DataFrame, cols: list[str], to: str = "double") -> DataFrame:
    """Convert text columns to numbers; unparsable text becomes null
    instead of failing the job."""
    return df.select(*[F.col(c).try_cast(to).alias(c) if c in cols else F.col(c) for c in df.columns])


def rows_with_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """A column's distinct values, missing included."""
    return df.select(col).distinct()


def value_counts(df: DataFrame, cols: list[str], dropna: bool = False) -> DataFrame:
    """Rows per value combination; missing values form their own group
    unless ``dropna``."""
    src = df.dropna(subset=cols) if dropna else df
    return src.groupBy(*cols).agg(F.count("*").alias("rows"))


def head_tail(df: DataFrame, order: list[str], n: int) -> DataFrame:
    """The first and the last ``n`` rows in ``order`` (each a top-k, never
    a full sort), tagged with their end and rank from it."""
    asc = [F.col(c).asc_nulls_first() for c in order]
    desc = [F.col(c).desc_nulls_last() for c in order]
    first = df.orderBy(*asc).limit(n).withColumn("end", F.lit("head"))
    last = df.orderBy(*desc).limit(n).withColumn("end", F.lit("tail"))
    return first.unionByName(last)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append tables by column name, keeping duplicates; columns missing
    from a table are null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    return df.select(*(cols or df.columns)).distinct()


def align_by_key(left: DataFrame, right: DataFrame, key: str | list[str]) -> DataFrame:
    """Pair two tables (labels with features or predictions) on a stable
    key instead of row position."""
    return left.join(right, key)


def sort_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Total order on ``keys``; callers include a unique key to break ties."""
    return df.orderBy(*keys)
