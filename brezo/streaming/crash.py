"""Collision streams: relay decoded records to an output topic through a
SQL view, and index each message as one document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brezo.operators.crash import CRASH_FIELDS, decode_records, document_id, encode_records
from brezo.session import path_exists

RELAY_VIEW = "crash_records"
RELAY_SQL = f"SELECT * FROM {RELAY_VIEW}"


def relay(spark: SparkSession, messages: DataFrame, sql: str = RELAY_SQL,
          view: str = RELAY_VIEW) -> DataFrame:
    """Decode the stream, expose it as ``view``, run ``sql`` over it and
    encode the result as keyed JSON messages."""
    decode_records(messages, keep=()).createOrReplaceTempView(view)
    return encode_records(spark.sql(sql))


def start_relay(spark: SparkSession, messages: DataFrame, sink: str, checkpoint: str,
                sink_format: str = "parquet", options: dict | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Append relayed messages to ``sink`` (a folder, or a Kafka topic with
    ``sink_format="kafka"`` and its options) with a checkpoint, so a restart
    neither loses nor repeats a message."""
    writer = (
        relay(spark, messages).writeStream.outputMode("append")
        .format(sink_format).option("checkpointLocation", checkpoint)
        .options(**(options or {}))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    if sink_format == "kafka":
        return writer.start()
    return writer.start(sink)


def index_batch(batch: DataFrame, table: str) -> None:
    """Store the batch's messages as documents, skipping ids already stored.

    Only stored rows of the same topic partitions and offset range can
    collide.  The batch's per-partition offset bounds are a small summary
    (one row per topic partition): as a plain filter they rule out the stored
    table's other folders, and the parts of its files with other offsets.
    """
    spark = batch.sparkSession
    docs = decode_records(batch, keep=("topic", "partition", "offset")).withColumn(
        "doc_id", document_id()
    ).dropDuplicates(["doc_id"])
    if path_exists(spark, table):
        bounds = batch.groupBy("topic", "partition").agg(
            F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
        if not bounds:
            return
        near_offsets = F.lit(False)
        for b in bounds:
            near_offsets = near_offsets | (
                (F.col("topic") == b["topic"]) & (F.col("partition") == b["partition"])
                & F.col("offset").between(b["lo"], b["hi"]))
        near = spark.read.parquet(table).where(near_offsets).select("doc_id")
        docs = docs.join(near, "doc_id", "left_anti")
    (
        docs.select("doc_id", *CRASH_FIELDS, "topic", "partition", "offset")
        .write.mode("append").partitionBy("topic", "partition").parquet(table)
    )


def start_index(messages: DataFrame, table: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Index every message of the stream into the document table."""
    writer = (
        messages.writeStream.foreachBatch(lambda df, _id: index_batch(df, table))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_index(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select("doc_id", *CRASH_FIELDS)
