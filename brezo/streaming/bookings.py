"""Booking streams: continuous landing into the lake, and usage shares kept
current as events arrive.

Both sinks use ``foreachBatch`` with writes that are safe to repeat: a
landing batch re-run after a failure finds its own rows already stored and
adds nothing, and a usage batch starts from the state before its batch id.  Per-event memory of the usage stream lives in Spark's streaming state
store, checkpointed with the query, so restarts never count an event twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from brezo.functions.time import instant, utc_month
from brezo.operators import rentals as R
from brezo.session import checked_broadcast, materialize, path_exists
from brezo.streaming.store import KeyedStore


LAKE_SCHEMA = T.StructType(
    list(R.BOOKING_SCHEMA.fields) + [T.StructField("ingest_date", T.DateType())]
)


def land_batch(batch: DataFrame, lake: str) -> None:
    """Append the batch's new (ingest_date, eventId) pairs to the lake.

    Within the batch the latest copy of a pair wins; pairs already in the
    lake are skipped, reading only the arrival days present in the batch.
    Nothing is dropped for arriving late.  An empty batch writes nothing.
    """
    spark = batch.sparkSession
    landed = R.land_events(batch.select(*R.BOOKING_COLUMNS))
    if path_exists(spark, lake):
        # The batch's arrival days are a few values: filtering the lake's
        # partition column on them prunes every other day's folder.
        days = [r["ingest_date"] for r in landed.select("ingest_date").distinct().collect()]
        if not days:
            return
        known = read_lake(spark, lake).where(F.col("ingest_date").isin(days)).select("ingest_date", "eventId")
        landed = landed.join(known, ["ingest_date", "eventId"], "left_anti")
    landed.write.mode("append").partitionBy("ingest_date").json(lake)


def start_landing(events: DataFrame, lake: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    writer = (
        events.writeStream.foreachBatch(lambda df, _id: land_batch(df, lake))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_lake(spark: SparkSession, lake: str) -> DataFrame:
    return spark.read.schema(LAKE_SCHEMA).json(lake)


# ---------------------------------------------------------------- usage shares

_CONTRIBUTION = "date string, resourceId string, countryCode string, seconds long, events long"
_FIRST_COPY = ("created string, date string, resourceId string, countryCode string, "
               "duration long, counted boolean")


def _usage_rows(events: DataFrame) -> DataFrame:
    """Each delivered copy with what it would contribute if it is the
    event's first: month, resource, normalised country, seconds, and
    whether it counts at all (valid instant, no missing field)."""
    ts = instant(F.col("eventTime"))
    counted = (
        ts.isNotNull() & F.col("resourceId").isNotNull()
        & F.col("countryCode").isNotNull() & F.col("duration").isNotNull()
    )
    return events.select(
        "eventId", "created", utc_month(ts).alias("date"), "resourceId",
        R.normalise_country().alias("countryCode"), F.col("duration").cast("long"),
        F.coalesce(counted, F.lit(False)).alias("counted"),
    )


def _first_copy(key, batches, state):
    """Keep each event's earliest copy in the state store and emit what
    changes: its contribution the first time, and a retraction plus the
    new contribution if an earlier copy arrives later."""
    import pandas as pd

    frames = list(batches)
    pdf = frames[0] if len(frames) == 1 else pd.concat(frames)
    created = pdf["created"].to_numpy()
    i = 0 if len(created) == 1 else int(min(range(len(created)), key=lambda j: (created[j], j)))
    best = {c: pdf[c].to_numpy()[i] for c in ("created", "date", "resourceId", "countryCode",
                                               "duration", "counted")}
    cols = {"date": [], "resourceId": [], "countryCode": [], "seconds": [], "events": []}

    def emit(date, res, country, seconds, events):
        for name, v in zip(cols, (date, res, country, seconds, events)):
            cols[name].append(v)

    if state.exists:
        old = state.get
        if not best["created"] < old[0]:
            return
        if old[5]:
            emit(old[1], old[2], old[3], -int(old[4]), -1)
    duration = None if pd.isna(best["duration"]) else int(best["duration"])
    if bool(best["counted"]):
        emit(best["date"], best["resourceId"], best["countryCode"], duration, 1)
    state.update((best["created"], best["date"], best["resourceId"], best["countryCode"],
                  duration, bool(best["counted"])))
    if cols["events"]:
        yield pd.DataFrame(cols)


def first_copy_contributions(events: DataFrame) -> DataFrame:
    """Per-event usage contributions, each event counted once through its
    earliest copy, kept exactly with the streaming state store (one small
    state row per eventId, checkpointed with the query)."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    return _usage_rows(events).groupBy("eventId").applyInPandasWithState(
        _first_copy, _CONTRIBUTION, _FIRST_COPY, "append", GroupStateTimeout.NoTimeout
    )


def first_arrivals(events: DataFrame) -> DataFrame:
    """Per eventId, its earliest copy so far and the first and last
    micro-batch times it was seen in, kept by a streaming aggregation (the
    state store holds one row per event; Spark runs it in the JVM).

    Emitted in update mode, a row whose first and last arrival are equal
    is an event first seen in this batch; for a stream in landing order
    its earliest copy is then final.
    """
    arrived = F.current_timestamp()
    copy = F.struct("created", "date", "resourceId", "countryCode", "duration", "counted")
    return _usage_rows(events).withColumn("arrived", arrived).groupBy("eventId").agg(
        F.min_by(copy, F.col("created")).alias("first"),
        F.min("arrived").alias("first_arrival"),
        F.max("arrived").alias("last_arrival"),
    )


def new_event_contributions(batch: DataFrame) -> DataFrame:
    """Contributions of the events first seen in this batch."""
    new = batch.where((F.col("first_arrival") == F.col("last_arrival")) & F.col("first.counted"))
    return new.select(
        F.col("first.date").alias("date"), F.col("first.resourceId").alias("resourceId"),
        F.col("first.countryCode").alias("countryCode"), F.col("first.duration").alias("seconds"),
        F.lit(1).cast("long").alias("events"),
    )


_SHARES = ("date string, resourceId string, countryCode string, usagePercentTotal double, "
           "usagePercentRelativeCountry double, totalDurationInSec long")


def usage_store(spark: SparkSession, folder: str) -> KeyedStore:
    """Usage by month: a batch reads and rewrites the months that its events belong to."""
    return KeyedStore(spark, folder, {"seconds": ("date", _CONTRIBUTION), "shares": ("date", _SHARES)})


def usage_batch(batch: DataFrame, batch_id: int, state: str) -> None:
    """Add the batch's net seconds and events per (month, resource, country),
    and renew the shares of its months.  A repeated batch counts once."""
    store = usage_store(batch.sparkSession, state)
    amounts = [F.sum("seconds").alias("seconds"), F.sum("events").alias("events")]
    added = materialize(batch.groupBy("date", "resourceId", "countryCode").agg(*amounts))
    months_at = store.buckets_of(added, "date")
    if not months_at:
        return
    change = store.change(batch_id)
    together = change.old("seconds", months_at).unionByName(added)
    seconds = change.replace("seconds", months_at, together.groupBy("date", "resourceId", "countryCode").agg(*amounts))
    change.replace("shares", months_at, R.usage_shares(_used(seconds), "countryCode", "usagePercentRelativeCountry"))
    change.commit()


def _used(seconds: DataFrame) -> DataFrame:
    """Resources and countries that have events left after retractions."""
    return seconds.where(F.col("events") > 0).select(
        "date", "resourceId", "countryCode", F.col("seconds").alias("totalDurationInSec"))


def current_shares(spark: SparkSession, state: str) -> DataFrame:
    """Per-country shares over every batch folded in so far."""
    return usage_store(spark, state).read("shares")


def current_zone_shares(spark: SparkSession, state: str, countries: DataFrame) -> DataFrame:
    """Per-time-zone shares from the same state: a country's zone is fixed,
    so zone seconds are the sums of its countries' seconds."""
    zones = checked_broadcast(
        countries.where(F.col("timeZone").isNotNull()).select("countryCode", "timeZone"))
    seconds = (
        _used(usage_store(spark, state).read("seconds")).join(zones, "countryCode")
        .groupBy("date", "resourceId", "timeZone")
        .agg(F.sum("totalDurationInSec").alias("totalDurationInSec"))
    )
    return R.usage_shares(seconds, "timeZone", "usagePercentRelativeTz")


def start_usage(events: DataFrame, state: str, checkpoint: str,
                available_now: bool = True, out_of_order: bool = False) -> StreamingQuery:
    """Keep usage shares current from a booking stream.

    By default the stream is taken to arrive in landing order, so each
    event's first arrival carries its earliest copy: a JVM streaming
    aggregation finds first arrivals and only those contribute.  With
    ``out_of_order=True`` an earlier copy arriving later replaces the
    earlier contribution (a retraction), at the cost of a Python call per
    event key (``applyInPandasWithState``).
    """
    if out_of_order:
        stream = first_copy_contributions(events).writeStream
    else:
        stream = first_arrivals(events).writeStream.outputMode("update")

    def fold(df: DataFrame, bid: int) -> None:
        usage_batch(df if out_of_order else new_event_contributions(df), bid, state)

    writer = stream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
