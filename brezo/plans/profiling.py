"""Profiling jobs over the stored booking events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brezo.operators import profile as P
from brezo.operators import tables as T
from brezo.operators.rentals import BOOKING_COLUMNS
from brezo.session import read_table

NUMERIC = ["duration", "itemPrice"]
# Plausible booking limits: one minute to thirty days, one cent to a million.
OUTLIER_LIMITS = {"duration": (60, 2_592_000), "itemPrice": (0.01, 1_000_000)}


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "booking_events").select(*BOOKING_COLUMNS)


def booking_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_rows(_events(spark, data_dir))


def booking_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.null_counts(_events(spark, data_dir), nan_as_null=("itemPrice",))


def booking_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_numeric(_events(spark, data_dir), NUMERIC)


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.histogram(_events(spark, data_dir), "duration", bins=20)


def duration_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.density_curve(_events(spark, data_dir), "duration", points=100)


def booking_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.column_extremes(_events(spark, data_dir), NUMERIC, k=10)


def booking_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = P.filter_thresholds(_events(spark, data_dir), OUTLIER_LIMITS)
    return flagged.select("eventId", "created", "duration", "itemPrice", "reason")


def booking_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per country code exactly as stored, missing included."""
    return T.value_counts(_events(spark, data_dir), ["countryCode"])


def booking_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the stored booking events."""
    return P.table_shape(_events(spark, data_dir))
