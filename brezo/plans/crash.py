"""Collision jobs bound to the stored ``crash_messages`` envelope table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brezo.operators import crash as C
from brezo.operators import tables as T
from brezo.session import new_work_dir, read_table


def decode_crash_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records; malformed values are also written to a rejects table."""
    messages = read_table(spark, data_dir, "crash_messages")
    C.malformed_messages(messages).write.mode("overwrite").parquet(
        new_work_dir(spark, "crash_rejects")
    )
    return C.decode_records(messages)


def crash_person_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.person_counts(read_table(spark, data_dir, "crash_messages"))


def crash_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first and last five messages in (topic, partition, offset) order,
    decoded."""
    decoded = C.decode_records(read_table(spark, data_dir, "crash_messages"))
    return T.head_tail(decoded, ["topic", "partition", "offset"], 5)
