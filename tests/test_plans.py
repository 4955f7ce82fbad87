"""Physical plans stay JVM-side: no row-at-a-time Python UDFs, no
Cartesian products or nested-loop joins, no window over unpartitioned raw
rows, and scans read only the columns they need."""

import pytest

from brezo.plans import corpus, crash, posts, profiling, rentals, traffic

JOBS = [
    (rentals, "enrich_bookings"), (rentals, "convert_to_usd"), (rentals, "day_resource_counts"),
    (traffic, "jams_by_day"), (traffic, "holiday_jam_impact"), (traffic, "hour_weekday_jam_matrix"),
    (crash, "crash_person_counts"), (corpus, "tag_bigrams"), (corpus, "lexical_probabilities"),
    (posts, "tokenize_corpus"), (posts, "lexicon_sentiment"), (posts, "bag_of_words"),
    (profiling, "booking_duplicates"), (profiling, "booking_extremes"),
]
FORBIDDEN = ["BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,job", JOBS)
def test_plan_is_jvm_side(spark, tiny, module, job):
    plan = _plan(getattr(module, job)(spark, tiny))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_event_scan_is_pruned(spark, tiny):
    plan = _plan(rentals.enrich_bookings(spark, tiny))
    scan = [line for line in plan.splitlines() if "booking_events.parquet" in line][0]
    assert "processTime" not in scan and "itemPrice" not in scan


def test_landing_day_filter_reaches_scan(spark, tiny):
    plan = _plan(rentals.day_resource_counts(spark, tiny))
    assert "StringStartsWith(created," in plan


def test_windows_are_partitioned(spark, tiny):
    import re

    plan = _plan(profiling.booking_extremes(spark, tiny))
    windows = [ln for ln in plan.splitlines() if re.search(r"\bWindow \[", ln)]
    assert windows
    for line in windows:
        # Window [functions], [partition keys], [order keys]
        keys = re.search(r"Window \[.*\], \[(.*?)\], \[", line)
        assert keys and keys.group(1).strip(), line
