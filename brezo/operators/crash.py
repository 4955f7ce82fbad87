"""Collision record jobs over a topic's message envelope.

Messages carry ``key``, ``value`` (UTF-8 JSON), ``topic``, ``partition``,
``offset``, ``timestamp`` and ``timestampType``, as Spark's Kafka source
delivers them.  Values hold nine text fields per involved person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CRASH_FIELDS = [
    "unique_id", "collision_id", "crash_date", "crash_time", "person_id",
    "person_type", "person_injury", "ped_role", "person_sex",
]
CRASH_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in CRASH_FIELDS])

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _only_object(text: F.Column, kind: T.DataType) -> F.Column:
    """The value if ``text`` is exactly one JSON object, else null.

    Read as the content of an array, text after the object or a second object
    no longer goes unnoticed.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(kind), STRICT)
    return F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))


def decode_records(messages: DataFrame,
                   keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Parse each message value against the declared nine text fields.

    Missing fields and JSON nulls give null, extra fields are ignored, a
    number keeps its JSON text, and a value that is not one JSON object
    gives nulls in all nine fields (the row itself is kept).
    """
    text = F.col("value").cast("string")
    parsed = _only_object(text, CRASH_SCHEMA)
    return messages.select(*keep, parsed.alias("r")).select(
        *keep, *[F.col(f"r.{n}").alias(n) for n in CRASH_FIELDS]
    )


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is not one JSON object: the rejects output."""
    text = F.col("value").cast("string")
    as_map = _only_object(text, T.MapType(T.StringType(), T.StringType()))
    return messages.where(as_map.isNull()).select(
        "topic", "partition", "offset", text.alias("raw_value")
    )


def encode_records(records: DataFrame, key: str = "unique_id") -> DataFrame:
    """Keyed compact JSON: ``key`` as text and the nine fields as one JSON
    object, in declared order, omitting null fields (all null gives ``{}``)."""
    return records.select(
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*CRASH_FIELDS), {"ignoreNullFields": "true"}).alias("value"),
    )


def document_id() -> F.Column:
    """``topic+partition+offset``, the id of a stored message document."""
    return F.concat_ws("+", F.col("topic"), F.col("partition").cast("string"),
                       F.col("offset").cast("string"))


def person_counts(messages: DataFrame) -> DataFrame:
    """Persons and collisions per (person type, injury), each record once.

    Repeated deliveries collapse per unique_id to the copy with the smallest
    (partition, offset), a hash aggregate rather than a window.
    """
    decoded = decode_records(messages).where(F.col("unique_id").isNotNull())
    others = [n for n in CRASH_FIELDS if n != "unique_id"]
    first = (
        decoded.groupBy("unique_id")
        .agg(F.min_by(F.struct(*others), F.struct("partition", "offset")).alias("r"))
        .select("unique_id", "r.*")
    )
    return first.groupBy("person_type", "person_injury").agg(
        F.count_distinct("unique_id").alias("persons"),
        F.count_distinct("collision_id").alias("collisions"),
    )
