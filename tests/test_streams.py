"""Streams over several micro-batches with a stop and restart in between,
checked against the batch jobs over the same rows.  The booking and
collision rows below are made up for the tests."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from brezo.operators import crash as C
from brezo.operators import rentals as R
from brezo.operators.rentals import BOOKING_COLUMNS
from brezo.streaming import bookings as SB
from brezo.streaming import crash as SC
from brezo.streaming.sources import table_stream

BOOKING_TYPES = pa.schema([
    ("countryCode", pa.string()), ("created", pa.string()), ("duration", pa.int32()),
    ("eventId", pa.string()), ("eventTime", pa.string()), ("externalId", pa.string()),
    ("itemPrice", pa.float64()), ("processTime", pa.string()), ("resourceId", pa.string()),
    ("tenantId", pa.string()), ("userId", pa.string()),
])


def booking(eid, created, event_time, res="R1", country="es", duration=100):
    return {"countryCode": country, "created": created, "duration": duration, "eventId": eid,
            "eventTime": event_time, "externalId": None, "itemPrice": 10.0,
            "processTime": event_time, "resourceId": res, "tenantId": "t", "userId": "u"}


DELIVERIES = [
    [booking("e1", "2023-01-01T10:00:00.000000", "2023-01-01T11:00:00.000000000+01:00"),
     booking("e2", "2023-01-01T11:00:00.000000", "2023-01-01T10:00:00.000000000Z", res="R2")],
    # A retry of e1 on the same day, and a late event processed days later.
    [booking("e1", "2023-01-01T12:00:00.000000", "2023-01-01T11:00:00.000000000+01:00"),
     booking("e3", "2023-01-03T09:00:00.000000", "2022-12-30T09:00:00.000000000-05:00", country="FR")],
    # A retry of e2 on a later day, a bad instant, and a null country.
    [booking("e2", "2023-01-04T08:00:00.000000", "2023-01-01T10:00:00.000000000Z", res="R2"),
     booking("e4", "2023-01-04T09:00:00.000000", "not a time"),
     booking("e5", "2023-01-04T10:00:00.000000", "2023-01-04T10:00:00.000000000Z", country=None)],
]


def _deliver(folder, name, rows, schema, n):
    path = os.path.join(folder, f"{name}-{n}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    stamp = time.time() - 100 + n
    os.utime(path, (stamp, stamp))


def _run(start):
    q = start()
    q.awaitTermination()


def test_landing_stream_restarts_without_copies(spark, scratch):
    src, lake, ckpt = f"{scratch}/src", f"{scratch}/lake", f"{scratch}/ckpt"
    os.makedirs(src)

    def start():
        return SB.start_landing(table_stream(spark, src, "bookings", R.BOOKING_SCHEMA, 1), lake, ckpt)

    for n, rows in enumerate(DELIVERIES[:2]):
        _deliver(src, "bookings", rows, BOOKING_TYPES, n)
    _run(start)
    _deliver(src, "bookings", DELIVERIES[2], BOOKING_TYPES, 2)
    _run(start)
    _run(start)
    got = sorted((str(r["ingest_date"]), r["eventId"]) for r in SB.read_lake(spark, lake).collect())
    assert got == [("2023-01-01", "e1"), ("2023-01-01", "e2"), ("2023-01-03", "e3"),
                   ("2023-01-04", "e2"), ("2023-01-04", "e4"), ("2023-01-04", "e5")]


def test_usage_stream_equals_batch(spark, scratch):
    src, state, ckpt = f"{scratch}/src", f"{scratch}/state", f"{scratch}/ckpt"
    os.makedirs(src)

    def start():
        return SB.start_usage(table_stream(spark, src, "bookings", R.BOOKING_SCHEMA, 1), state, ckpt)

    _deliver(src, "bookings", DELIVERIES[0], BOOKING_TYPES, 0)
    _run(start)
    for n in (1, 2):
        _deliver(src, "bookings", DELIVERIES[n], BOOKING_TYPES, n)
    _run(start)
    streamed = sorted(tuple(r) for r in SB.current_shares(spark, state).collect())
    rows = [r for d in DELIVERIES for r in d]
    batch = R.usage_by_country(spark.createDataFrame(rows, R.BOOKING_SCHEMA).select(*BOOKING_COLUMNS))
    assert streamed == sorted(tuple(r) for r in batch.collect())


ENVELOPE_TYPES = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
    ("partition", pa.int32()), ("offset", pa.int64()),
    ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])


def message(offset, value, partition=0):
    import datetime

    return {"key": None, "value": value.encode(), "topic": "crashes", "partition": partition,
            "offset": offset, "timestamp": datetime.datetime(2023, 1, 1, tzinfo=datetime.timezone.utc),
            "timestampType": 0}


def test_relay_and_index_survive_restarts_and_replays(spark, scratch):
    src = f"{scratch}/topic"
    os.makedirs(src)
    first = [message(0, '{"unique_id": "1", "collision_id": 7}'), message(1, "not json")]
    second = [message(2, '{"unique_id": "1", "person_sex": null, "extra": 1}'), message(0, '{"unique_id": "9"}', 1)]
    _deliver(src, "crash", first, ENVELOPE_TYPES, 0)

    def relay():
        return SC.start_relay(spark, table_stream(spark, src, "crash", C.ENVELOPE_SCHEMA, 1),
                              f"{scratch}/out", f"{scratch}/ck-relay")

    def index(checkpoint):
        return SC.start_index(table_stream(spark, src, "crash", C.ENVELOPE_SCHEMA, 1),
                              f"{scratch}/docs", f"{scratch}/{checkpoint}")

    _run(relay)
    _run(lambda: index("ck-a"))
    _deliver(src, "crash", second, ENVELOPE_TYPES, 1)
    _run(relay)
    _run(lambda: index("ck-a"))
    _run(lambda: index("ck-replay"))
    out = sorted((str(r["key"]), r["value"]) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert out == sorted([("1", '{"unique_id":"1","collision_id":"7"}'), ("None", "{}"),
                          ("1", '{"unique_id":"1"}'), ("9", '{"unique_id":"9"}')])
    docs = sorted(r["doc_id"] for r in SC.read_index(spark, f"{scratch}/docs").collect())
    assert docs == ["crashes+0+0", "crashes+0+1", "crashes+0+2", "crashes+1+0"]


def test_usage_stream_retracts_when_an_earlier_copy_arrives_late(spark, scratch):
    src, state, ckpt = f"{scratch}/src", f"{scratch}/state", f"{scratch}/ckpt"
    os.makedirs(src)
    late_first = [
        [booking("e9", "2023-01-05T00:00:00.000000", "2023-01-04T10:00:00.000000000Z", res="R1", duration=50)],
        [booking("e9", "2023-01-02T00:00:00.000000", "2023-01-01T10:00:00.000000000Z", res="R2", duration=70),
         booking("e8", "2023-01-02T00:00:00.000000", "2023-01-01T10:00:00.000000000Z", res="R1", duration=0)],
    ]

    def start():
        return SB.start_usage(table_stream(spark, src, "bookings", R.BOOKING_SCHEMA, 1), state, ckpt,
                              out_of_order=True)

    for n, rows in enumerate(late_first):
        _deliver(src, "bookings", rows, BOOKING_TYPES, n)
    _run(start)
    streamed = sorted(tuple(r) for r in SB.current_shares(spark, state).collect())
    rows = [r for d in late_first for r in d]
    batch = R.usage_by_country(spark.createDataFrame(rows, R.BOOKING_SCHEMA).select(*BOOKING_COLUMNS))
    assert streamed == sorted(tuple(r) for r in batch.collect())
