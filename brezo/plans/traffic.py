"""Street traffic jobs bound to the stored ``street_states`` readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brezo.operators import traffic as TR
from brezo.session import read_table

HOLIDAY_START = "2023-03-16"
HOLIDAY_END = "2023-03-19"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "street_states")


def clean_street_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.clean_street_states(_raw(spark, data_dir))


def traffic_cleaning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.cleaning_loss(_raw(spark, data_dir))


def street_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.state_counts(_raw(spark, data_dir))


def street_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.name_check(_raw(spark, data_dir))


def street_rows_missing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.rows_missing_state(_raw(spark, data_dir))


def traffic_date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.date_span(_raw(spark, data_dir))


def jams_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.jams_by_day(_raw(spark, data_dir))


def worst_jam_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.worst_jam_day(_raw(spark, data_dir))


def worst_jam_street(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.worst_jam_street(_raw(spark, data_dir))


def weekday_jam_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.weekday_jam_extremes(_raw(spark, data_dir))


def jams_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.jams_by_hour(_raw(spark, data_dir))


def hour_weekday_jam_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.hour_weekday_matrix(_raw(spark, data_dir), spark)


def holiday_jam_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.period_impact(_raw(spark, data_dir), HOLIDAY_START, HOLIDAY_END)


def street_id_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.street_id_edges(_raw(spark, data_dir))


def jam_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.jam_episodes(_raw(spark, data_dir))
