import pytest
from brezo.plans import rentals as plans
from tests.helpers import assert_same, duck

JOBS = [
    "daily_top_resources", "day_resource_counts", "enrich_bookings", "convert_to_usd",
    "monthly_royalties", "usage_by_country", "usage_by_timezone",
    "land_booking_events", "current_resources", "current_users", "audit_booking_references",
]


def test_dimension_upsert_is_incremental_and_idempotent(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from brezo.plans.oracle import statement

    regs = plans.read_table(spark, sf001, "rental_resources")
    early = F.col("created") < F.lit("2022-09")
    store = f"{scratch}/dim"
    plans.upsert_resource_dimension(spark, regs.where(early), store)
    plans.upsert_resource_dimension(spark, regs.where(~early | F.col("created").isNull()), store)
    plans.upsert_resource_dimension(spark, regs.where(early), store)
    assert_same(spark.read.parquet(store), duck(sf001, statement("current_resources")))


def test_traffic_timestamp_join(spark):
    from brezo.operators import traffic as TR

    # Made-up hourly tables with one unmatched hour and one unparsable text.
    st = spark.createDataFrame([("even", "2023-03-05", "08", 3), ("odd", "2023-03-05", "09", 1),
                                ("odd", "bad", "08", 1)], "station string, date string, hour string, jams long")
    we = spark.createDataFrame([("05/03/2023", "08:00", 2)], "Date string, Time string, closed long")
    out = TR.join_on_timestamp(st, we, ("date", "hour", "yyyy-MM-dd HH"), ("Date", "Time", "dd/MM/yyyy HH:mm"))
    rows = [(r["station"], str(r["ts"]), r["weekday"], r["date_dmy"]) for r in out.collect()]
    assert rows == [("even", "2023-03-05 08:00:00", 6, "05-03-2023")]
