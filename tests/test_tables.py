"""Generic table steps on small rows built here."""

from pyspark.sql import functions as F

from brezo.operators import tables as T
from brezo.sources.readers import scan_csv


def test_casts_counts_and_distinct_values(spark):
    df = spark.createDataFrame([("1", "a"), ("x", "a"), (None, "b"), ("2.5", None)], "n string, k string")
    cast = T.cast_numeric(df, ["n"])
    assert [r["n"] for r in cast.collect()] == [1.0, None, None, 2.5]
    assert T.rows_with_null(df, "k").count() == 1
    assert sorted((r["k"] or "") for r in T.distinct_values(df, "k").collect()) == ["", "a", "b"]
    counts = {r["k"]: r["rows"] for r in T.value_counts(df, ["k"]).collect()}
    assert counts == {"a": 2, "b": 1, None: 1}
    assert {r["k"] for r in T.value_counts(df, ["k"], dropna=True).collect()} == {"a", "b"}


def test_union_distinct_align_sort_project(spark):
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    b = spark.createDataFrame([(1, 2.0), (1, 2.0)], "id int, w double")
    u = T.union_all(a, b)
    assert u.count() == 3 and set(u.columns) == {"id", "v", "w"}
    assert T.distinct_rows(b).count() == 1
    aligned = T.align_by_key(a, T.distinct_rows(b), "id").collect()
    assert [(r["id"], r["v"], r["w"]) for r in aligned] == [(1, "x", 2.0)]
    assert [r["id"] for r in T.sort_rows(spark.range(3).select((2 - F.col("id")).alias("id")), ["id"]).collect()] == [0, 1, 2]
    assert T.project(a, drop=["v"]).columns == ["id"]
    ends = T.head_tail(spark.range(10), ["id"], 2).collect()
    assert sorted((r["end"], r["id"]) for r in ends) == [("head", 0), ("head", 1), ("tail", 8), ("tail", 9)]


def test_csv_scan_with_and_without_schema(spark, scratch):
    path = f"{scratch}/t.csv"
    with open(path, "w") as fh:
        fh.write("date,hour,value\n01/02/2023,10:00,1.5\n02/02/2023,11:00,2\n")
    declared = scan_csv(spark, path, csv_schema())
    inferred = scan_csv(spark, path)
    assert [r["value"] for r in declared.collect()] == [1.5, 2.0]
    assert dict(inferred.dtypes)["value"] == "double"


def csv_schema():
    from pyspark.sql import types as ST

    return ST.StructType([ST.StructField("date", ST.StringType()), ST.StructField("hour", ST.StringType()),
                          ST.StructField("value", ST.DoubleType())])
