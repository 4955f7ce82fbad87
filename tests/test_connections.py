import pytest
from pyspark.sql import functions as F

from brezo.operators import connections as N
from brezo.plans import connections as plans
from brezo.plans import oracle
from tests.helpers import assert_same, duck

JOBS = [
    "parse_connections", "connection_label_counts", "zscore_connections",
    "standard_scale_connections", "index_connection_labels", "split_connections", "one_hot_connections",
    "connection_correlations", "connection_feature_profile",
]


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, job):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(plans, job)(spark, data_dir), duck(data_dir, oracle.statement(job)))


def test_attack_flag(spark):
    df = spark.createDataFrame([("normal.",), ("smurf.",), ("abnormal",)], "label string")
    assert [r[0] for r in df.select(N.attack_flag(F.col("label"))).collect()] == [0, 1, 0]


def test_scalers_on_two_values(spark):
    df = spark.createDataFrame([([1.0] * 38,), ([3.0] * 38,)], "features array<double>")
    m, s = N.feature_stats(df, sample=False)
    z = [r[0][0] for r in N.zscore(df, m, s).collect()]
    assert z == pytest.approx([-1.0, 1.0], abs=1e-6)
    m, s = N.feature_stats(df, sample=True)
    z = [r[0][0] for r in N.standard_scale(df, m, s).collect()]
    assert z == pytest.approx([-0.7071, 0.7071], abs=1e-4)


def test_one_hot_drops_first_and_unseen(spark):
    df = spark.createDataFrame([("icmp",), ("tcp",), ("udp",), ("new",)], "protocol string")
    vecs = [r[0] for r in df.select(N.one_hot("protocol", ["icmp", "tcp", "udp"])).collect()]
    assert vecs == [[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]


def test_split_is_repeatable_across_partitionings(spark, sf001):
    a = plans.split_connections(spark, sf001)
    b = plans.split_connections(spark, sf001).repartition(3)
    assert sorted(a.collect()) == sorted(b.collect())


def test_undersample_does_not_depend_on_partitions(spark):
    from brezo.operators.connections import undersample

    rows = spark.range(30_000).selectExpr("id", "CASE WHEN id % 10 = 0 THEN 'few' ELSE 'many' END AS label")
    kept = [undersample(rows.repartition(n), "label", "id", 3000, 7) for n in (1, 13)]
    assert kept[0].exceptAll(kept[1]).count() == kept[1].exceptAll(kept[0]).count() == 0
    counts = {r["label"]: r["count"] for r in kept[0].groupBy("label").count().collect()}
    assert counts["few"] == 3000 and abs(counts["many"] - 3000) <= 1


def test_undersample_keeps_subset(spark, sf001):
    kept = plans.undersample_connections(spark, sf001)
    train = plans._train(spark, sf001)
    cap = train.where("label = 'normal.'").count()
    assert kept.join(train, "line_no", "left_anti").count() == 0
    assert kept.select("line_no").distinct().count() == kept.count()
    for r in kept.groupBy("label").count().collect():
        full = train.where(F.col("label") == r["label"]).count()
        if full <= cap:
            assert r["count"] == full
        elif cap > 100:
            assert 0.8 * cap <= r["count"] <= 1.2 * cap
