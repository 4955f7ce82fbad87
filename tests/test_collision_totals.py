"""Collision totals from batches in any order, and what a batch reads and writes."""

import json
import random

import pytest

from brezo.operators.crash import ENVELOPE_SCHEMA, decode_records
from brezo.plans import oracle, streams
from brezo.streaming import collisions
from brezo.streaming.store import KeyedStore
from tests.helpers import assert_same, duck, rows_of


def message(offset, person, collision, **fields):
    """A made-up message."""
    value = json.dumps({"unique_id": person, "collision_id": collision, **fields}).encode()
    return (None, value, "crashes", offset % 2, offset, None, 0)


def made_up_messages():
    """Repeats, persons that a later or an earlier delivery puts into another collision, and broken ones."""
    pick = random.Random(4)
    for offset in range(60):
        person, collision = pick.choice([None, *"abcdefghij"]), pick.choice([None, "c1", "c2", "c3", "c4"])
        yield message(offset, person, collision, crash_date=pick.choice([None, "2023-01-02", "2023-01-01"]),
                      person_injury=pick.choice(["Injured", "Killed", "Unspecified"]),
                      person_type=pick.choice(["Pedestrian", "Occupant"]))
    yield (None, b"not json", "crashes", 0, 99, None, 0)


def rows(df):
    return rows_of([r.asDict() for r in df.collect()], df.columns, 6)


def test_any_order_gives_the_same_totals(spark, scratch):
    messages = list(made_up_messages())
    everything = spark.createDataFrame(messages, ENVELOPE_SCHEMA)
    expected = rows(collisions.collision_totals(collisions.first_deliveries(decode_records(everything))))
    assert len(expected) == 4
    for seed in (1, 2):
        shuffled = random.Random(seed).sample(messages, len(messages))
        store = collisions.collision_store(spark, f"{scratch}/{seed}", buckets=4)
        for start in range(0, len(shuffled), 16):
            collisions.count_batch(spark.createDataFrame(shuffled[start : start + 16], ENVELOPE_SCHEMA), store)
        assert rows(store.read("totals")) == expected
        collisions.count_batch(spark.createDataFrame(shuffled[:20], ENVELOPE_SCHEMA), store)
        assert rows(store.read("totals")) == expected


def test_stream_matches_duckdb(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        assert_same(streams.stream_collision_totals(spark, d), duck(d, oracle.statement("stream_collision_totals")))


def test_store_reads_and_rewrites_only_its_own_buckets(spark, scratch):
    store = KeyedStore(spark, scratch, {"t": ("k", "k string, n long")}, buckets=8)
    rows_in = lambda *pairs: spark.createDataFrame(list(pairs), "k string, n long")
    first = rows_in(*[(f"k{i}", i) for i in range(40)])
    change = store.change()
    change.replace("t", store.buckets_of(first, "k"), first)
    assert store.read("t").count() == 0  # not yet in place
    change.commit()
    assert store.read("t").count() == 40

    mine = store.buckets_of(rows_in(("k7", 0)), "k")
    change = store.change()
    old = change.old("t", mine)
    assert len(mine) == 1 and 0 < old.count() < 40
    assert all("bucket=%d/" % mine[0] in f for f in old.inputFiles())
    change.replace("t", mine, old.where("k != 'k7'"))
    change.commit()
    assert sorted(r.k for r in store.read("t").collect()) == sorted(f"k{i}" for i in range(40) if i != 7)


@pytest.mark.parametrize("times", [1, 3])
def test_a_numbered_batch_counts_once(spark, scratch, times):
    store = KeyedStore(spark, scratch, {"t": ("k", "k string, n long")}, buckets=2)
    for number in [0, *[1] * times]:
        change = store.change(version=number)
        added = spark.createDataFrame([("a", 1)], "k string, n long")
        at = store.buckets_of(added, "k")
        change.replace("t", at, change.old("t", at).unionByName(added).groupBy("k").agg({"n": "sum"}).toDF("k", "n"))
        change.commit()
    assert [tuple(r) for r in store.read("t").collect()] == [("a", 2)]
