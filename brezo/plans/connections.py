"""Connection-record jobs bound to the stored ``net_connections`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brezo.operators import connections as N
from brezo.operators import profile as P
from brezo.session import new_work_dir, read_table

SPLIT_TEST, SPLIT_SEED = 0.2, 42
UNDERSAMPLE_SEED = 7


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, _ = N.parse_connections(read_table(spark, data_dir, "net_connections"))
    return parsed


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir).where(F.col("source") == "train")


def parse_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records; lines without 42 fields go to a rejects table."""
    parsed, rejects = N.parse_connections(read_table(spark, data_dir, "net_connections"))
    rejects.write.mode("overwrite").parquet(new_work_dir(spark, "connection_rejects"))
    return parsed


def connection_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.label_counts(records(spark, data_dir))


def zscore_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    means, devs = N.feature_stats(_train(spark, data_dir), sample=False)
    return N.zscore(records(spark, data_dir), means, devs).select(
        "line_no", "source", "label", "features")


def standard_scale_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    means, devs = N.feature_stats(_train(spark, data_dir), sample=True)
    return N.standard_scale(records(spark, data_dir), means, devs).select(
        "line_no", "source", "label", "features")


def index_connection_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = N.label_codes(_train(spark, data_dir))
    return N.index_labels(records(spark, data_dir), labels).select(
        "line_no", "source", "label", "label_index")


def one_hot_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _train(spark, data_dir)
    cats = {c: N.categories(train, c) for c in N.CATEGORICAL}
    return records(spark, data_dir).select(
        "line_no", *[N.one_hot(c, cats[c]).alias(f"{c}_vec") for c in N.CATEGORICAL]
    )


def split_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.split_sides(_train(spark, data_dir), "line_no", SPLIT_TEST, SPLIT_SEED).select(
        "line_no", "side")


def undersample_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _train(spark, data_dir)
    cap = train.where(F.col("label") == "normal.").count()
    return N.undersample(train, "label", "line_no", cap, UNDERSAMPLE_SEED).select(
        "line_no", "label")


def connection_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.correlation_matrix(records(spark, data_dir), "features", N.N_FEATURES)


def connection_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _train(spark, data_dir).select(
        *[F.col("features")[i].alias(f"f{i}") for i in range(N.N_FEATURES)]
    )
    prof = P.describe_numeric(train, [f"f{i}" for i in range(N.N_FEATURES)],
                              with_nulls=True, name="feature")
    return prof.withColumn("feature", F.substring("feature", 2, 3).cast("int"))
