"""Streaming jobs bound to stored tables: each table is read as a file
stream, processed to the end, stopped, and restarted from its checkpoint
(the restart must add nothing); the job's stored output is returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brezo.operators.crash import ENVELOPE_SCHEMA
from brezo.operators.rentals import BOOKING_SCHEMA
from brezo.session import new_work_dir, read_table
from brezo.streaming import bookings as SB
from brezo.streaming import collisions
from brezo.streaming import crash as SC
from brezo.streaming.sources import table_stream


def _run_twice(start) -> None:
    """Run a query to the end of its input, then restart it once."""
    for _ in range(2):
        q = start()
        q.awaitTermination()


def crash_stream_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the collision topic to an output topic folder as keyed JSON."""
    work = new_work_dir(spark, "crash_relay")
    _run_twice(lambda: SC.start_relay(
        spark, table_stream(spark, data_dir, "crash_messages", ENVELOPE_SCHEMA),
        f"{work}/topic", f"{work}/checkpoint",
    ))
    return spark.read.parquet(f"{work}/topic").select("key", "value")


def index_crash_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index collision messages as documents; a full replay with a fresh
    checkpoint adds nothing."""
    work = new_work_dir(spark, "crash_index")
    for run in ("first", "replay"):
        SC.start_index(
            table_stream(spark, data_dir, "crash_messages", ENVELOPE_SCHEMA),
            f"{work}/documents", f"{work}/checkpoint-{run}",
        ).awaitTermination()
    return SC.read_index(spark, f"{work}/documents")


def stream_collision_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons, injured and killed of each collision, kept current from the collision topic."""
    work = new_work_dir(spark, "collision_totals")
    store = collisions.collision_store(spark, f"{work}/store")
    _run_twice(lambda: collisions.start_totals(
        table_stream(spark, data_dir, "crash_messages", ENVELOPE_SCHEMA), store, f"{work}/checkpoint",
    ))
    return store.read("totals")


def land_booking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the booking stream into the date-partitioned lake."""
    work = new_work_dir(spark, "booking_stream_lake")
    _run_twice(lambda: SB.start_landing(
        table_stream(spark, data_dir, "booking_events", BOOKING_SCHEMA),
        f"{work}/lake", f"{work}/checkpoint",
    ))
    return SB.read_lake(spark, f"{work}/lake")


def stream_usage_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly per-country usage shares kept current from the booking stream."""
    work = new_work_dir(spark, "usage_stream")
    _run_twice(lambda: SB.start_usage(
        table_stream(spark, data_dir, "booking_events", BOOKING_SCHEMA),
        f"{work}/state", f"{work}/checkpoint",
    ))
    return SB.current_shares(spark, f"{work}/state")


def stream_usage_timezone_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly per-time-zone usage shares kept current from the booking stream."""
    work = new_work_dir(spark, "usage_stream_zones")
    _run_twice(lambda: SB.start_usage(
        table_stream(spark, data_dir, "booking_events", BOOKING_SCHEMA),
        f"{work}/state", f"{work}/checkpoint",
    ))
    return SB.current_zone_shares(spark, f"{work}/state", read_table(spark, data_dir, "country_currencies"))
