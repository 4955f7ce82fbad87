"""Readers and writers round-trip through their formats."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from brezo.operators.rentals import BOOKING_SCHEMA
from brezo.operators.sentiment import read_lexicon_file, scan_lexicon
from brezo.sources import readers as RD

REPORT = "position int, date date, categoryId string, categoryName string, resourceId string, resourceName string"


def test_json_tree_skips_reports_and_matches_by_name(spark, scratch):
    root = f"{scratch}/lake"
    os.makedirs(f"{root}/2023-01-01")
    os.makedirs(f"{root}/reports")
    with open(f"{root}/2023-01-01/a.json", "w") as fh:
        # Made-up events: fields in another order, one unknown field, one missing.
        fh.write('{"userId": "u1", "eventId": "e1", "created": "2023-01-01T00:00:00", "extra": 5}\n')
        fh.write('{"eventId": "e2", "duration": 30, "itemPrice": 2.5, "created": "2023-01-01T01:00:00"}\n')
    with open(f"{root}/reports/top.json", "w") as fh:
        fh.write('{"eventId": "not an event"}\n')
    df = RD.scan_json_tree(spark, root, BOOKING_SCHEMA)
    got = sorted((r["eventId"], r["userId"], r["duration"]) for r in df.collect())
    assert got == [("e1", "u1", None), ("e2", None, 30)]
    assert df.columns == [f.name for f in BOOKING_SCHEMA.fields]


def test_lexicon_file(spark, scratch):
    path = f"{scratch}/lexicon.txt"
    with open(path, "w", encoding="utf-8") as fh:
        # A made-up lexicon with a comment, a blank line, padding, a tab and a repeat.
        fh.write("# comment\n\n  bueno positive\nmalo\tnegative\nbueno negative\nroto x y\n")
    got = {r["word"]: r["polarity"] for r in scan_lexicon(read_lexicon_file(spark, path)).collect()}
    assert got == {"bueno": "negative", "malo": "negative"}


def test_delimited_lines(spark):
    lines = spark.createDataFrame([(1, 'a,"b,c'), (2, "x")], "line_no long, line string")
    got = [tuple(r) for r in RD.scan_delimited_lines(lines, ",", ["f0", "f1", "f2"]).orderBy("line_no").collect()]
    assert got == [(1, "a", '"b', "c"), (2, "x", None, None)]


def test_checked_broadcast_only_when_small(spark):
    from brezo.session import checked_broadcast

    small = spark.range(5)
    big = spark.range(50)
    join_small = spark.range(100).join(checked_broadcast(small, max_rows=10), "id")
    join_big = spark.range(100).join(checked_broadcast(big, max_rows=10), "id")
    assert "ResolvedHint (strategy=broadcast)" in join_small._jdf.queryExecution().analyzed().toString()
    assert "strategy=broadcast" not in join_big._jdf.queryExecution().analyzed().toString()


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    from brezo.session import checkpoint_root, new_work_dir

    root = checkpoint_root(spark)
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b
