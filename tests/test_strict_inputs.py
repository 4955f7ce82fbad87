"""Inputs at the edge of what the readers and decoders accept."""

from pyspark.sql import functions as F

from brezo.functions.time import int_text
from brezo.operators import crash
from brezo.session import read_table
from brezo.sources import readers


def test_only_single_valid_objects_are_decoded(spark):
    good = ['{"unique_id":"1"}', ' {"unique_id":"2","more":[1,{"a":2}]} ']
    #: Deliberately malformed messages.
    bad = ['{"unique_id":"3"} tail', '{"unique_id":"4"}{"unique_id":"5"}', '{"unique_id":"6"},{"unique_id":"7"}',
           "{'unique_id':'8'}", '{"unique_id":NaN}', '{"unique_id":"9"', "[]", "", "12"]
    rows = [(i, v) for i, v in enumerate([*good, *bad, None])]
    messages = spark.createDataFrame(rows, "offset long, value string").withColumns(
        {"topic": F.lit("t"), "partition": F.lit(0), "value": F.col("value").cast("binary")})
    decoded = {r["offset"]: r for r in crash.decode_records(messages).collect()}
    assert [decoded[i]["unique_id"] for i in range(2)] == ["1", "2"]
    for i in range(2, len(rows)):
        assert all(decoded[i][name] is None for name in crash.CRASH_FIELDS), rows[i]
    rejected = {r["offset"] for r in crash.malformed_messages(messages).collect()}
    assert rejected == set(range(2, len(rows)))


def test_lake_below_a_reports_folder(spark, scratch):
    root = f"{scratch}/reports/my lake"
    events = spark.createDataFrame([("a",)], "eventId string")
    events.write.json(f"{root}/2023-01-01")
    events.write.json(f"{root}/reports/daily")
    assert readers.scan_json_tree(spark, root, events.schema).count() == 1


def test_long_whole_numbers(spark):
    texts = ["0000000000000000000012", " 7 ", "99999999999999999999", "1.5", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(int_text(F.col("t")).alias("n")).collect()
    assert [r["n"] for r in rows] == [12, 7, None, None, None]
