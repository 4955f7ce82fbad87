"""Totals of each collision, kept current from the message stream.

A person counts once, through the delivery with the smallest topic, partition
and offset, whenever it arrives.  The store therefore keeps every person's
first delivery, the persons of each collision, and the totals.  A batch reads
and rewrites only the buckets of its own persons and of their collisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brezo.operators.crash import decode_records
from brezo.session import materialize
from brezo.streaming.store import KeyedStore

_PERSON = "unique_id string, collision_id string, crash_date string, person_type string, person_injury string"
_DELIVERY = "topic string, partition int, offset long"
_FIELDS = ["collision_id", "crash_date", "person_type", "person_injury"]


def collision_store(spark: SparkSession, folder: str, buckets: int = 64) -> KeyedStore:
    return KeyedStore(spark, folder, {
        "persons": ("unique_id", f"{_PERSON}, {_DELIVERY}"),
        "members": ("collision_id", _PERSON),
        "totals": ("collision_id", "collision_id string, crash_date string, persons long, injured long, "
                                   "killed long, pedestrians long"),
    }, buckets)


def first_deliveries(persons: DataFrame) -> DataFrame:
    """Each person through its delivery with the smallest topic, partition and offset."""
    place = F.struct("topic", "partition", "offset")
    fields = F.struct(*_FIELDS, "topic", "partition", "offset")
    known = persons.where(F.col("unique_id").isNotNull())
    return known.groupBy("unique_id").agg(F.min_by(fields, place).alias("first")).select("unique_id", "first.*")


def collision_totals(persons: DataFrame) -> DataFrame:
    """One row for each collision; ``persons`` has a row for each person.  Persons without a collision are left out."""
    count = lambda condition: F.count(F.when(condition, 1))
    return persons.where(F.col("collision_id").isNotNull()).groupBy("collision_id").agg(
        F.min("crash_date").alias("crash_date"), F.count("*").alias("persons"),
        count(F.col("person_injury") == "Injured").alias("injured"),
        count(F.col("person_injury") == "Killed").alias("killed"),
        count(F.col("person_type") == "Pedestrian").alias("pedestrians"),
    )


def count_batch(messages: DataFrame, store: KeyedStore) -> None:
    """Bring the store up to date with a batch; a batch that comes again changes nothing."""
    arrived = materialize(first_deliveries(decode_records(messages)))
    persons_at = store.buckets_of(arrived, "unique_id")
    if not persons_at:
        return
    change = store.change()
    before = change.old("persons", persons_at)
    persons = change.replace("persons", persons_at, first_deliveries(before.unionByName(arrived)))

    # Persons that are new, or whose first delivery has turned out to be another one.
    touched = arrived.select("unique_id")
    place = ["unique_id", "topic", "partition", "offset"]
    changed = persons.join(touched, "unique_id", "left_semi").join(before, place, "left_anti")
    left = before.join(changed, "unique_id", "left_semi").select("collision_id")
    moved = materialize(changed.select("unique_id", *_FIELDS))
    collisions = moved.select("collision_id").unionByName(left).where(F.col("collision_id").isNotNull())
    collisions_at = store.buckets_of(collisions, "collision_id")
    if collisions_at:
        stay = change.old("members", collisions_at).join(moved, "unique_id", "left_anti")
        come = moved.where(F.col("collision_id").isNotNull())
        members = change.replace("members", collisions_at, stay.unionByName(come))
        change.replace("totals", collisions_at, collision_totals(members))
    change.commit()


def start_totals(messages: DataFrame, store: KeyedStore, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the totals current from a stream of messages."""
    writer = messages.writeStream.foreachBatch(lambda batch, _: count_batch(batch, store)).option(
        "checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
