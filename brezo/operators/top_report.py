"""Upkeep of the stored daily top-ten reports as bookings land day by day.

A booking may land days after its date, so a landing day touches the reports
of several dates.  Three folders under one root hold the state, each split by
landing day:

- ``lake``: the deliveries of the day, as received;
- ``bookings``: how many new bookings it brought for each date and resource;
- ``reports``: the reports of all dates it touched.

A run reads its own day's deliveries, the ids (nothing else) of earlier ones,
and the small booking counts.  It writes only its own day's folders, so a rerun
changes nothing, and a date's report is the one of the last day that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brezo.functions.time import date_of_utc_text
from brezo.operators.rentals import daily_bookings, first_delivery, rank_resources
from brezo.session import broadcast_below
from brezo.sources.writers import write_partitioned

DELIVERY = "eventId string, created string, eventTime string, resourceId string"
_BOOKINGS = "date date, resourceId string, bookings long, landed date"
_REPORT = (
    "position int, date date, categoryId string, categoryName string, "
    "resourceId string, resourceName string, landed date"
)


def land_deliveries(events: DataFrame, root: str) -> None:
    """Store deliveries under their landing day (the UTC date of ``created``)."""
    dated = events.select("eventId", "created", "eventTime", "resourceId").withColumn(
        "landed", date_of_utc_text(F.col("created")))
    write_partitioned(dated, f"{root}/lake", ["landed"])


def _lake(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(f"{DELIVERY}, landed date").parquet(f"{root}/lake")


def count_all_bookings(spark: SparkSession, root: str, before: str) -> None:
    """Fill ``bookings`` for all days before ``before`` in one pass over the lake."""
    earlier = _lake(spark, root).where(F.col("landed") < F.lit(before).cast("date"))
    first = first_delivery(earlier, ["eventTime", "resourceId", "landed"])
    write_partitioned(daily_bookings(first, "landed"), f"{root}/bookings", ["landed"])


def count_day_bookings(spark: SparkSession, root: str, day: str) -> None:
    """Fill ``bookings`` for one day: its deliveries whose event never landed before."""
    lake, landed = _lake(spark, root), F.lit(day).cast("date")
    arrived = first_delivery(lake.where(F.col("landed") == landed), ["eventTime", "resourceId"])
    ids = broadcast_below(lake.where(F.col("landed") == landed).select("eventId").distinct(), F.length("eventId"))
    known = lake.where(F.col("landed") < landed).select("eventId").join(ids, "eventId", "left_semi").distinct()
    new = arrived.join(known, "eventId", "left_anti")
    write_partitioned(daily_bookings(new).withColumn("landed", landed), f"{root}/bookings", ["landed"])


def refresh_reports(
    spark: SparkSession, root: str, day: str, resources: DataFrame, categories: DataFrame
) -> DataFrame:
    """Reissue the reports of all dates that the landing day ``day`` touches.

    ``bookings`` must hold the days before.  Returns the reissued reports.
    """
    count_day_bookings(spark, root, day)
    landed = F.lit(day).cast("date")
    bookings = spark.read.schema(_BOOKINGS).parquet(f"{root}/bookings").where(F.col("landed") <= landed)
    touched = bookings.where(F.col("landed") == landed).select("date").distinct()
    counts = (
        bookings.where(F.col("resourceId").isNotNull())
        .join(broadcast_below(touched, F.lit(8)), "date", "left_semi")
        .groupBy("date", "resourceId").agg(F.sum("bookings").alias("bookings"))
    )
    report = rank_resources(counts, resources, categories).withColumn("landed", landed)
    write_partitioned(report, f"{root}/reports", ["landed"])
    return _reports(spark, root).where(F.col("landed") == landed).drop("landed")


def _reports(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_REPORT).parquet(f"{root}/reports")


def current_reports(spark: SparkSession, root: str) -> DataFrame:
    """The valid report of every date: that of the last landing day that touched it."""
    bookings = spark.read.schema(_BOOKINGS).parquet(f"{root}/bookings")
    last = bookings.groupBy("date").agg(F.max("landed").alias("landed"))
    return _reports(spark, root).join(last, ["date", "landed"]).drop("landed").select(
        "position", "date", "categoryId", "categoryName", "resourceId", "resourceName")
