"""Booking lake jobs bound to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brezo.operators import rentals as R
from brezo.operators import top_report
from brezo.session import materialize, new_work_dir, path_exists, read_table
from brezo.sources.writers import (
    write_json_lines,
    write_partitioned,
    write_report_csv,
)

REPORT_DAY = "2023-01-15"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "booking_events").select(*R.BOOKING_COLUMNS)


def daily_top_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily top ten resources per category, written as a pipe-separated CSV."""
    report = materialize(
        R.daily_top_resources(
            _events(spark, data_dir),
            read_table(spark, data_dir, "rental_resources"),
            read_table(spark, data_dir, "rental_categories"),
        )
    )
    write_report_csv(report, new_work_dir(spark, "daily_top_resources"))
    return report


def refresh_top_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily reports that the bookings landed on 2023-01-15 change, late arrivals included.

    Lands the deliveries up to that day first, and counts the earlier ones in one pass.
    """
    root = new_work_dir(spark, "refresh_top_resources")
    events = _events(spark, data_dir)
    top_report.land_deliveries(events.where(F.substring("created", 1, 10) <= REPORT_DAY), root)
    top_report.count_all_bookings(spark, root, REPORT_DAY)
    return top_report.refresh_reports(
        spark, root, REPORT_DAY,
        read_table(spark, data_dir, "rental_resources"), read_table(spark, data_dir, "rental_categories"),
    )


def audit_booking_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings of users or resources that were not registered before."""
    return R.audit_references(
        _events(spark, data_dir), read_table(spark, data_dir, "rental_users"), read_table(spark, data_dir, "rental_resources")
    )


def day_resource_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-resource event counts for the landing day 2023-01-15."""
    return R.day_resource_counts(_events(spark, data_dir), REPORT_DAY)


def monthly_royalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly provider royalties in USD, written as JSON lines per month."""
    report = materialize(
        R.monthly_royalties(
            _events(spark, data_dir),
            read_table(spark, data_dir, "rental_resources"),
            read_table(spark, data_dir, "rental_categories"),
            read_table(spark, data_dir, "country_currencies"),
            read_table(spark, data_dir, "usd_rates"),
        )
    )
    write_json_lines(
        report.withColumn("month", F.col("date")),
        new_work_dir(spark, "monthly_royalties"),
        partition_by=["month"],
    )
    return report


def usage_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly usage shares per country, written as partitioned Parquet."""
    report = materialize(R.usage_by_country(_events(spark, data_dir)))
    write_partitioned(report, new_work_dir(spark, "usage_by_country"), ["date", "countryCode"])
    return report


def usage_by_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly usage shares per time zone, written as partitioned Parquet."""
    report = materialize(
        R.usage_by_timezone(
            _events(spark, data_dir), read_table(spark, data_dir, "country_currencies")
        )
    )
    write_partitioned(report, new_work_dir(spark, "usage_by_timezone"), ["date", "timeZone"])
    return report


def enrich_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings with resource and category attributes."""
    return R.enrich_bookings(
        _events(spark, data_dir),
        read_table(spark, data_dir, "rental_resources"),
        read_table(spark, data_dir, "rental_categories"),
    )


def convert_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings converted to US dollars."""
    return R.convert_to_usd(
        _events(spark, data_dir),
        read_table(spark, data_dir, "country_currencies"),
        read_table(spark, data_dir, "usd_rates"),
    )


def land_booking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the received events into a JSON lake partitioned by arrival date
    and read the lake back.  Re-running replaces the landed partitions."""
    lake = new_work_dir(spark, "booking_lake")
    landed = R.land_events(_events(spark, data_dir))
    write_json_lines(landed, lake, partition_by=["ingest_date"])
    stored = read_landed_lake(spark, lake)
    acknowledgements(stored).write.mode("overwrite").parquet(f"{lake}-acks")
    return stored


def read_landed_lake(spark: SparkSession, lake: str) -> DataFrame:
    """The landed lake with its ``ingest_date`` partition column."""
    from pyspark.sql import types as T

    schema = T.StructType(
        list(R.BOOKING_SCHEMA.fields) + [T.StructField("ingest_date", T.DateType())]
    )
    return spark.read.schema(schema).json(lake)


def acknowledgements(landed: DataFrame) -> DataFrame:
    """What the landing service answers for each stored event: its id and
    the arrival day it was filed under."""
    return landed.select(F.col("eventId").alias("ack"), "ingest_date")


def current_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the registrations into a stored resource dimension and return
    the stored dimension."""
    store = new_work_dir(spark, "resource_dimension")
    upsert_resource_dimension(spark, read_table(spark, data_dir, "rental_resources"), store)
    return spark.read.parquet(store)


def upsert_resource_dimension(spark: SparkSession, registrations: DataFrame, store: str) -> None:
    """Merge new registrations into the stored dimension at ``store``.

    The merge is the latest-version rule over stored rows plus new ones; the
    merged table is checkpointed before it replaces the store, so the store
    is never read and overwritten by the same plan.
    """
    merged = registrations.select(*R.RESOURCE_COLUMNS)
    if path_exists(spark, f"{store}/_SUCCESS"):
        merged = spark.read.parquet(store).select(*R.RESOURCE_COLUMNS).unionByName(merged)
    materialize(R.current_resources(merged)).write.mode("overwrite").parquet(store)


def ingest_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate registrations, append valid documents to the resource store
    and write rejects beside it; return the stored documents."""
    valid, rejects = R.ingest_resources(read_table(spark, data_dir, "rental_resources"))
    base = new_work_dir(spark, "resource_store")
    valid.write.mode("append").parquet(f"{base}/documents")
    rejects.write.mode("append").parquet(f"{base}/rejects")
    return spark.read.parquet(f"{base}/documents")


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate user registrations, append valid users to the user store and
    write rejects beside it; return the stored users."""
    valid, rejects = R.ingest_users(read_table(spark, data_dir, "rental_users"))
    base = new_work_dir(spark, "user_store")
    valid.write.mode("append").parquet(f"{base}/users")
    rejects.write.mode("append").parquet(f"{base}/rejects")
    return spark.read.parquet(f"{base}/users")


def current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension: the latest registration of each user id."""
    return R.current_users(read_table(spark, data_dir, "rental_users"))
