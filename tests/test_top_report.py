"""The stored daily reports, kept day by day, against the report over all bookings."""

from brezo.operators import rentals, top_report
from brezo.plans import oracle
from brezo.plans import rentals as plans
from brezo.session import read_table
from tests.helpers import assert_same, duck, rows_of

#: Made-up deliveries: late ones, a repeat on a later day, a changed repeat on the same day, missing fields.
DELIVERIES = [
    ("e1", "2023-01-01T10:00:00", "2023-01-01T09:00:00Z", "r1"),
    ("e2", "2023-01-01T11:00:00", "2023-01-01T09:00:00Z", "r2"),
    ("e2", "2023-01-01T12:00:00", "2023-01-01T09:00:00Z", "r1"),
    ("e3", "2023-01-02T10:00:00", "2023-01-01T23:30:00Z", "r2"),
    ("e1", "2023-01-02T10:00:00", "2023-01-01T09:00:00Z", "r1"),
    ("e4", "2023-01-03T10:00:00", "2023-01-02T23:30:00-02:00", "r3"),
    ("e5", "2023-01-03T10:00:00", "2023-01-02T10:00:00Z", None),
    ("e6", "2023-01-04T10:00:00", "not a time", "r1"),
    ("e7", "2023-01-05T10:00:00", "2023-01-01T10:00:00Z", "r2"),
]


def same(a, b):
    assert rows_of([r.asDict() for r in a.collect()], a.columns, 6) == rows_of(
        [r.asDict() for r in b.collect()], a.columns, 6)


def test_all_days_in_order_equal_the_whole_report(spark, scratch):
    events = spark.createDataFrame(DELIVERIES, "eventId string, created string, eventTime string, resourceId string")
    resources = spark.createDataFrame(
        [("t", f"r{i}", f"House {i}", "c1", "p", False, "2022") for i in (1, 2, 3)],
        "tenant string, id string, name string, categoryId string, providerId string, promotion boolean, created string")
    categories = spark.createDataFrame([("c1", "Houses")], "categoryId string, categoryName string")
    top_report.land_deliveries(events, scratch)
    reissued = {}
    for day in ["2023-01-01", "2023-01-02", "2023-01-03", "2023-01-04", "2023-01-05", "2023-01-03"]:
        report = top_report.refresh_reports(spark, scratch, day, resources, categories)
        reissued[day] = {str(r.date) for r in report.collect()}
    assert reissued == {"2023-01-01": {"2023-01-01"}, "2023-01-02": {"2023-01-01"}, "2023-01-03": {"2023-01-03"},
                        "2023-01-04": set(), "2023-01-05": {"2023-01-01"}}
    whole = rentals.daily_top_resources(events, resources, categories)
    same(top_report.current_reports(spark, scratch), whole)

    # Counting all days at once gives the same numbers as counting them one by one.
    counts = spark.read.parquet(f"{scratch}/bookings").orderBy("landed", "date", "resourceId").collect()
    top_report.count_all_bookings(spark, scratch, "2023-02-01")
    assert spark.read.parquet(f"{scratch}/bookings").orderBy("landed", "date", "resourceId").collect() == counts


def test_one_day_matches_duckdb(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        assert_same(plans.refresh_top_resources(spark, d), duck(d, oracle.statement("refresh_top_resources")))


def test_days_of_the_stored_tables(spark, tiny, scratch):
    tables = [read_table(spark, tiny, t) for t in ("booking_events", "rental_resources", "rental_categories")]
    top_report.land_deliveries(tables[0], scratch)
    top_report.count_all_bookings(spark, scratch, "2023-04-25")
    days = [r[0] for r in tables[0].selectExpr("substr(created, 1, 10)").distinct().collect()]
    for day in sorted(d for d in days if d >= "2023-04-25"):
        top_report.refresh_reports(spark, scratch, day, *tables[1:])
    stored = top_report.current_reports(spark, scratch)
    dates = [r[0] for r in stored.select("date").distinct().collect()]
    whole = rentals.daily_top_resources(*tables)
    same(stored, whole.where(whole["date"].isin(dates)))
