"""One-dimensional k-means clustering of a numeric column and the removal
of small outlying clusters.

Spark ML's ``KMeans`` (k-means||, seeded) gives the starting centres; Lloyd
steps then run as Spark aggregates until the assignment is stable, so at
the end every value sits in the cluster of its nearest centre (ties to the
lower cluster) and every centre is the mean of its members.  Clusters are
numbered by ascending centre.  The values are persisted while iterating.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brezo.session import materialize


def _assign(centres: list[float]) -> F.Column:
    """Cluster number of ``value``: how many midpoints lie strictly below it."""
    mids = [(a + b) / 2 for a, b in zip(centres, centres[1:])]
    idx = F.lit(0)
    for m in mids:
        idx = idx + (F.col("value") > F.lit(m)).cast("int")
    return idx


def kmeans_1d(values: DataFrame, k: int, seed: int, max_iter: int = 100) -> list[float]:
    """Sorted centres of a converged 1-D k-means over ``values.value``."""
    model = KMeans(k=k, seed=seed, featuresCol="v", maxIter=50).fit(
        values.select(array_to_vector(F.array("value")).alias("v"))
    )
    centres = sorted({float(c[0]) for c in model.clusterCenters()})
    distinct = values.select("value").distinct().limit(k).count()
    if len(centres) < min(k, distinct):
        qs = values.agg(F.percentile_approx(
            "value", [(2 * i + 1) / (2 * k) for i in range(k)], 100_000)).first()[0]
        centres = sorted(set(centres) | {float(q) for q in qs})[:k]
    for _ in range(max_iter):
        stats = {
            r["c"]: r["m"]
            for r in values.groupBy(_assign(centres).alias("c")).agg(F.avg("value").alias("m")).collect()
        }
        new = []
        for i, c in enumerate(centres):
            new.append(float(stats[i]) if i in stats else c)
        missing = [i for i in range(len(centres)) if i not in stats]
        if missing:
            # Re-seed an empty cluster at the value farthest from its centre.
            far = values.select(
                "value", F.abs(F.col("value") - F.element_at(
                    F.array(*[F.lit(c) for c in centres]), _assign(centres) + 1)).alias("d")
            ).orderBy(F.desc("d")).first()
            new[missing[0]] = float(far["value"])
        new = sorted(new)
        if new == centres:
            break
        centres = new
    return centres


def cluster_column(df: DataFrame, key: str, col: str, k: int = 5, seed: int = 42) -> DataFrame:
    """(key, value, cluster) for the non-null values of ``col``."""
    values = df.select(key, F.col(col).cast("double").alias("value")).where(
        F.col("value").isNotNull()
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres = kmeans_1d(values, k, seed)
        return materialize(values.select(key, "value", _assign(centres).cast("int").alias("cluster")))
    finally:
        values.unpersist()


def drop_outlier_clusters(df: DataFrame, key: str, cols: list[str], k: int = 5,
                          min_share: float = 0.01, seed: int = 42) -> tuple[DataFrame, list[dict]]:
    """Column by column, cluster the surviving rows' values and remove every
    row of a cluster holding under ``min_share`` of the surviving rows.

    Rows with a null value survive that step.  Returns the survivors and
    one report entry per step with the rows removed.
    """
    survivors = df
    report = []
    for col in cols:
        total = survivors.count()
        clustered = cluster_column(survivors, key, col, k, seed)
        sizes = clustered.groupBy("cluster").count().collect()
        small = [r["cluster"] for r in sizes if r["count"] < min_share * total]
        removed = clustered.where(F.col("cluster").isin(small)).select(key)
        survivors = survivors.join(removed, key, "left_anti")
        survivors = materialize(survivors)
        report.append({"column": col, "rows_before": total,
                       "removed": total - survivors.count(), "clusters_removed": small})
    return survivors, report
