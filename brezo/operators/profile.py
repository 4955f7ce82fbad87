"""Table profiling: shape, missing values, summary statistics, histograms,
density curves, extremes, outliers, duplicates and correlations.

Every statistic is one aggregate pass (or one per column group) that
partial-aggregates on each task; only the statistics reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("rows")).withColumn("columns", F.lit(len(df.columns)))


def null_counts(df: DataFrame, nan_as_null: tuple[str, ...] = ()) -> DataFrame:
    """Missing values per column (NaN counts as missing in ``nan_as_null``
    columns), computed in one pass and unpivoted to one row per column."""
    aggs = []
    for c in df.columns:
        missing = F.col(c).isNull()
        if c in nan_as_null:
            missing = missing | F.isnan(F.col(c))
        aggs.append(F.count_if(missing).alias(c))
    wide = df.agg(F.count("*").alias("__rows"), *aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return wide.selectExpr(
        f"stack({len(df.columns)}, {stack}) as (column, nulls)", "__rows as rows"
    ).select("column", F.col("nulls").cast("bigint"), F.col("rows").cast("bigint"))


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float],
                    buckets: int = 1024, limit: int = 10_000) -> dict:
    """Exact linearly interpolated quantiles (position p * (n - 1) among the
    sorted non-null values) of several columns, without holding a column
    in one task.

    Each target rank is found by bracket refinement: a pass counts, per
    target, the values of its current bracket in ``buckets`` equal-width
    buckets (a small grouped aggregate), and the bracket shrinks to the
    bucket holding the rank.  A bracket of one distinct value is final; a
    bracket of at most ``limit`` values is collected and read directly.
    Passes needed grow with log(rows) / log(buckets); a value repeated in
    a large share of rows ends its bracket at once.
    """
    spark = df.sparkSession
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("c"), F.col(c).cast("double").alias("x")) for i, c in enumerate(cols)
    ])).alias("v")).select("v.*").where(F.col("x").isNotNull())
    stats = {r["c"]: r for r in long.groupBy("c").agg(
        F.count("*").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).collect()}
    # target id -> [column, rank, lo, hi, values below lo, values in bracket]
    targets, ranks = {}, {}
    for i in range(len(cols)):
        st = stats.get(i)
        for p in probs:
            if st is None:
                ranks[(i, p)] = None
                continue
            h = p * (st["n"] - 1)
            lo_r, hi_r = int(math.floor(h)), int(math.ceil(h))
            ranks[(i, p)] = (lo_r, hi_r, h - lo_r)
            for r in (lo_r, hi_r):
                targets.setdefault((i, r), [i, r, st["lo"], st["hi"], 0, st["n"]])
    found = {}
    while True:
        active = {k: t for k, t in targets.items() if k not in found}
        for k, t in list(active.items()):
            if t[2] == t[3]:
                found[k] = t[2]
                del active[k]
        if not active:
            break
        ids = list(active)
        table = spark.createDataFrame(
            [(j, active[k][0], float(active[k][2]), float(active[k][3]), active[k][5] <= limit)
             for j, k in enumerate(ids)],
            "tid int, c int, lo double, hi double, gather boolean",
        )
        inside = long.join(F.broadcast(table), "c").where(F.col("x").between(F.col("lo"), F.col("hi")))
        small = inside.where("gather").groupBy("tid").agg(F.sort_array(F.collect_list("x")).alias("xs"))
        for r in small.collect():
            t = active[ids[r["tid"]]]
            found[ids[r["tid"]]] = r["xs"][t[1] - t[4]]
        width = (F.col("hi") - F.col("lo")) / buckets
        bucket = F.least(F.floor((F.col("x") - F.col("lo")) / width).cast("int"), F.lit(buckets - 1))
        counts = (
            inside.where(~F.col("gather"))
            .groupBy("tid", bucket.alias("b"))
            .agg(F.count("*").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
            .collect()
        )
        by_target = {}
        for r in counts:
            by_target.setdefault(r["tid"], []).append(r)
        for tid, rows in by_target.items():
            t = active[ids[tid]]
            need, seen = t[1] - t[4], 0
            for r in sorted(rows, key=lambda r: r["b"]):
                if seen + r["n"] > need:
                    t[2], t[3], t[4], t[5] = r["lo"], r["hi"], t[4] + seen, r["n"]
                    break
                seen += r["n"]
    out = {}
    for (i, p), rk in ranks.items():
        if rk is None:
            out[(cols[i], p)] = None
            continue
        lo_r, hi_r, frac = rk
        a, b = found[(i, lo_r)], found[(i, hi_r)]
        out[(cols[i], p)] = a + frac * (b - a)
    return out


def describe_numeric(df: DataFrame, cols: list[str], with_nulls: bool = False,
                     name: str = "column") -> DataFrame:
    """Count, mean, sample deviation, extremes and linearly interpolated
    quartiles per column, over non-null values.

    Moments and extremes are one aggregate over one scan; the quartiles
    come from ``exact_quantiles``.  The result is one row per column.
    """
    spark = df.sparkSession
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"), F.count_if(x.isNull()).alias(f"z{i}"),
            F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
        ]
    row = df.agg(*aggs).first()
    qs = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    rows = []
    for i, c in enumerate(cols):
        n = row[f"n{i}"]
        rows.append((
            c, n, row[f"z{i}"], row[f"m{i}"], row[f"s{i}"] if n >= 2 else None,
            row[f"lo{i}"], qs[(c, 0.25)], qs[(c, 0.5)], qs[(c, 0.75)], row[f"hi{i}"],
        ))
    schema = (f"{name} string, count bigint, nulls bigint, mean double, stddev double, "
              "min double, q1 double, median double, q3 double, max double")
    out = spark.createDataFrame(rows, schema)
    return out if with_nulls else out.drop("nulls")


def histogram(df: DataFrame, col: str, bins: int = 20, by: str | None = None) -> DataFrame:
    """Equal-width bins between the minimum and maximum; the maximum falls
    in the last bin; empty bins are kept with count 0; no rows when every
    value is equal.  The bounds are a two-number summary; counting is one
    hash aggregate on the bin number (and the ``by`` group, e.g. a cluster,
    whose histograms then share the global bins)."""
    spark = df.sparkSession
    x = F.col(col).cast("double")
    keys = [by] if by else []
    values = df.select(*keys, x.alias("x")).where(F.col("x").isNotNull())
    lo, hi = values.agg(F.min("x"), F.max("x")).first()
    schema = ([f"{by} {df.schema[by].dataType.simpleString()}"] if by else []) + [
        "bin int", "lower double", "upper double", "count bigint"]
    if lo is None or not hi > lo:
        return spark.createDataFrame([], ", ".join(schema))
    width = (hi - lo) / bins
    idx = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = values.groupBy(*keys, idx.alias("bin")).count()
    every_bin = F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    grid = values.select(*keys).distinct().select(*keys, every_bin) if by else spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"))
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys, "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def density_curve(df: DataFrame, col: str, points: int = 100, by: str | None = None) -> DataFrame:
    """Gaussian kernel density on an even grid from the minimum to the
    maximum, bandwidth s * n^(-1/5) (the sample deviation s).

    The grid is fixed by a four-number summary; then a single aggregate
    accumulates the kernel sum of every grid point at once (``points``
    sums per task, merged in the final aggregate), so rows are read once
    and no row is paired with another.  No rows when s is 0 or n < 2.
    With ``by`` (e.g. a cluster) each group gets its own curve on the
    shared grid and bandwidth, scaled by the group's size.
    """
    spark = df.sparkSession
    x = F.col(col).cast("double")
    keys = [by] if by else []
    values = df.select(*keys, x.alias("x")).where(F.col("x").isNotNull())
    n, s, lo, hi = values.agg(
        F.count("*"), F.stddev_samp("x"), F.min("x"), F.max("x")
    ).first()
    schema = ([f"{by} {df.schema[by].dataType.simpleString()}"] if by else []) + [
        "point int", "x double", "density double"]
    if n < 2 or s is None or not s > 0:
        return spark.createDataFrame([], ", ".join(schema))
    h = s * n ** -0.2
    grid = [lo + (hi - lo) * i / (points - 1) for i in range(points)]
    sums = values.groupBy(*keys).agg(
        F.count("*").alias("__n"),
        *[F.sum(F.exp(-0.5 * F.pow((F.lit(g) - F.col("x")) / F.lit(h), 2))).alias(f"k{i}")
          for i, g in enumerate(grid)],
    )
    stack = ", ".join(f"{i}, CAST({g!r} AS DOUBLE), k{i}" for i, g in enumerate(grid))
    norm = F.lit(1.0 / (h * math.sqrt(2 * math.pi))) / F.col("__n")
    return sums.select(*keys, "__n", F.expr(f"stack({points}, {stack}) as (point, x, k)")).select(
        *keys, F.col("point").cast("int"), "x", (F.col("k") * norm).alias("density")
    )


def column_extremes(df: DataFrame, cols: list[str], k: int = 10) -> DataFrame:
    """The k largest and k smallest values of each column; repeats take
    their own ranks.  Columns are unpivoted to (column, value) and ranked
    per column; the rank filter lets Spark keep only k rows per column in
    each task before the shuffle (a window group limit)."""
    long = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols
        ])).alias("v")
    ).select("v.*").where(F.col("value").isNotNull())
    out = None
    for side, order in (("largest", F.col("value").desc()), ("smallest", F.col("value").asc())):
        ranked = long.withColumn(
            "rank", F.row_number().over(Window.partitionBy("column").orderBy(order))
        ).where(F.col("rank") <= k).select(
            "column", F.lit(side).alias("side"), F.col("rank").cast("int"), "value"
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out


def filter_thresholds(df: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """Rows with a non-null value strictly outside its [low, high] range,
    with ``reason`` naming the column, or ``both`` for two columns."""
    flags = {c: (F.col(c) < lo) | (F.col(c) > hi) for c, (lo, hi) in bounds.items()}
    names = list(bounds)
    flagged = df.select("*", *[F.coalesce(flags[c], F.lit(False)).alias(f"__{c}") for c in names])
    any_flag = F.lit(False)
    for c in names:
        any_flag = any_flag | F.col(f"__{c}")
    reason = F.lit(None).cast("string")
    for c in reversed(names):
        reason = F.when(F.col(f"__{c}"), F.lit(c)).otherwise(reason)
    if len(names) == 2:
        reason = F.when(F.col(f"__{names[0]}") & F.col(f"__{names[1]}"), F.lit("both")).otherwise(reason)
    return flagged.where(any_flag).withColumn("reason", reason).drop(*[f"__{c}" for c in names])


def duplicate_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Every repeat of a row after its first occurrence (nulls equal nulls).

    Rows are counted per distinct value (a hash aggregate that treats nulls
    as equal) and each value is emitted count - 1 times, so no group of
    copies is ever gathered into one task's memory.
    """
    cols = cols or df.columns
    counted = df.groupBy(*cols).count().where(F.col("count") > 1)
    return counted.select(
        *cols, F.explode(F.sequence(F.lit(2), F.col("count"))).alias("__copy")
    ).drop("__copy")


def correlation_matrix(df: DataFrame, features: str, size: int) -> DataFrame:
    """Pearson correlation of every pair a < b of an array column's
    positions, over rows where both are non-null; null when fewer than two
    such rows or either side is constant there.

    Each task reduces its rows to masked sufficient statistics for all
    pairs at once with matrix products (counts, sums, squares, cross
    products, and per-pair minimum and maximum), emitting size x size rows;
    a hash aggregate merges the tasks.  Values are shifted by the column
    means first so the sums do not cancel.  Cost is one pass over the rows
    and a shuffle of size^2 rows per task.
    """
    import numpy as np
    import pandas as pd

    means_row = df.agg(*[F.avg(F.col(features)[i]).alias(f"m{i}") for i in range(size)]).first()
    shift = np.array([means_row[f"m{i}"] or 0.0 for i in range(size)])
    pairs_schema = ("a int, b int, n double, sa double, sb double, saa double, sbb double, "
                    "sab double, mina double, maxa double, minb double, maxb double")

    def stats(batches):
        acc = None
        for pdf in batches:
            vals = pdf[features].tolist()
            if not vals:
                continue
            x = np.array(
                [[np.nan if v is None else v for v in (row if row is not None else [None] * size)]
                 for row in vals],
                dtype=float,
            ) - shift
            m = ~np.isnan(x)
            xz = np.where(m, x, 0.0)
            mf = m.astype(float)
            n = mf.T @ mf
            sa = xz.T @ mf
            saa = (xz * xz).T @ mf
            sab = xz.T @ xz
            mina = np.full((size, size), np.inf)
            maxa = np.full((size, size), -np.inf)
            for b in range(size):
                both = m & m[:, b:b + 1]
                mina[:, b] = np.where(both, x, np.inf).min(axis=0)
                maxa[:, b] = np.where(both, x, -np.inf).max(axis=0)
            part = (n, sa, saa, sab, mina, maxa)
            if acc is None:
                acc = list(part)
            else:
                acc[0] += n
                acc[1] += sa
                acc[2] += saa
                acc[3] += sab
                acc[4] = np.minimum(acc[4], mina)
                acc[5] = np.maximum(acc[5], maxa)
        if acc is None:
            return
        n, sa, saa, sab, mina, maxa = acc
        a_idx, b_idx = np.triu_indices(size, k=1)
        yield pd.DataFrame({
            "a": a_idx.astype("int32"), "b": b_idx.astype("int32"),
            "n": n[a_idx, b_idx], "sa": sa[a_idx, b_idx], "sb": sa[b_idx, a_idx],
            "saa": saa[a_idx, b_idx], "sbb": saa[b_idx, a_idx], "sab": sab[a_idx, b_idx],
            "mina": mina[a_idx, b_idx], "maxa": maxa[a_idx, b_idx],
            "minb": mina[b_idx, a_idx], "maxb": maxa[b_idx, a_idx],
        })

    merged = df.select(features).mapInPandas(stats, pairs_schema).groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")],
        F.min("mina").alias("mina"), F.max("maxa").alias("maxa"),
        F.min("minb").alias("minb"), F.max("maxb").alias("maxb"),
    )
    n = F.col("n")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    defined = (n >= 2) & (F.col("maxa") > F.col("mina")) & (F.col("maxb") > F.col("minb"))
    corr = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(va * vb)))
    grid = df.sparkSession.createDataFrame(
        [(a, b) for a in range(size) for b in range(a + 1, size)], "feature_a int, feature_b int"
    )
    return grid.join(
        merged.select(F.col("a").alias("feature_a"), F.col("b").alias("feature_b"),
                      F.when(defined & (va > 0) & (vb > 0), corr).alias("corr")),
        ["feature_a", "feature_b"], "left",
    )
