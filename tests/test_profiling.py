import pytest

from brezo.operators import profile as P
from brezo.plans import oracle
from brezo.plans import profiling as plans
from tests.helpers import assert_same, duck

JOBS = [
    "booking_duplicates", "booking_null_counts", "booking_numeric_profile",
    "duration_histogram", "duration_density", "booking_extremes", "booking_outliers",
    "booking_country_counts", "booking_table_shape",
]


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, job):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(plans, job)(spark, data_dir), duck(data_dir, oracle.statement(job)))


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (8,), (None,)], "v int")
    row = P.describe_numeric(df, ["v"]).first()
    assert (row["q1"], row["median"], row["count"]) == (1.75, 3.0, 4)


def test_histogram_puts_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (10.0,), (None,)], "v double")
    rows = {r["bin"]: r["count"] for r in P.histogram(df, "v", bins=5).collect()}
    assert rows == {1: 1, 2: 0, 3: 0, 4: 0, 5: 2}


def test_histogram_of_constant_is_empty(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert P.histogram(df, "v").count() == 0


def test_duplicates_emit_count_minus_one(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", None), ("b", 1)], "k string, v int")
    assert P.duplicate_rows(df).count() == 2


@pytest.mark.parametrize("seed", range(4))
def test_exact_quantiles_match_sorting(spark, seed):
    import numpy as np

    rng = np.random.default_rng(seed)
    # Many repeats of one value plus a spread of others, and a null.
    vals = [7.0] * 300 + [float(x) for x in rng.normal(0, 100, 700)] + [None]
    df = spark.createDataFrame([(v, v) for v in vals], "a double, b double")
    got = P.exact_quantiles(df, ["a"], [0.25, 0.5, 0.75, 0.0, 1.0], buckets=8, limit=20)
    xs = sorted(v for v in vals if v is not None)
    for p in (0.25, 0.5, 0.75, 0.0, 1.0):
        h = p * (len(xs) - 1)
        lo, hi = int(np.floor(h)), int(np.ceil(h))
        assert got[("a", p)] == pytest.approx(xs[lo] + (h - lo) * (xs[hi] - xs[lo]))


def test_histogram_and_density_per_group(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 1.0), ("b", 10.0), ("b", 10.0), ("b", None)],
                               "g string, v double")
    rows = {(r["g"], r["bin"]): r["count"] for r in P.histogram(df, "v", bins=2, by="g").collect()}
    assert rows == {("a", 1): 2, ("a", 2): 0, ("b", 1): 0, ("b", 2): 2}
    whole = {r["point"]: r["density"] for r in P.density_curve(df, "v", points=5).collect()}
    parts = {}
    for r in P.density_curve(df, "v", points=5, by="g").collect():
        parts.setdefault(r["point"], []).append((r["g"], r["density"]))
    # Group curves weighted by group size add up to the whole curve.
    for p, dens in whole.items():
        assert sum((2 if g == "a" else 2) * d for g, d in parts[p]) / 4 == pytest.approx(dens)
