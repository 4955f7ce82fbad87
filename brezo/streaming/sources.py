"""Stream sources with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """The stored table ``<name>.parquet`` (or ``<name>*.parquet``) under
    ``folder`` read as a stream: each new file is new input.  A table may be
    one file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def topic_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """A Kafka topic from its earliest offset, in the envelope columns.

    Needs the Kafka connector on the classpath; file folders holding the
    same envelope columns serve where it is absent (see ``table_stream``).
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
