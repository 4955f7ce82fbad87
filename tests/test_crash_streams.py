import tempfile

import pytest

from brezo.plans import crash, oracle, streams
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("job", ["decode_crash_messages", "crash_person_counts", "crash_head_tail"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_matches_duckdb(spark, data_root, folder, job):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(crash, job)(spark, data_dir), duck(data_dir, oracle.statement(job)))


@pytest.mark.parametrize("job", ["crash_stream_relay", "index_crash_stream", "stream_usage_shares",
                                 "stream_usage_timezone_shares"])
def test_streams_match_duckdb(spark, data_root, job):
    data_dir = f"{data_root}/odd"
    assert_same(getattr(streams, job)(spark, data_dir), duck(data_dir, oracle.statement(job)))


def test_landing_stream_keys(spark, data_root):
    data_dir = f"{data_root}/odd"
    landed = streams.land_booking_stream(spark, data_dir).select("ingest_date", "eventId")
    keys = duck(data_dir, "SELECT DISTINCT CAST(substr(created, 1, 10) AS DATE) AS ingest_date, "
                          "eventId FROM booking_events")
    assert_same(landed, keys)


@pytest.fixture(scope="module")
def parted(spark, data_root):
    """The odd tables with each streamed one as a folder of part files."""
    folder = tempfile.mkdtemp(prefix="brezo-test-", dir="/tmp")
    for name in ("crash_messages", "booking_events"):
        spark.read.parquet(f"{data_root}/odd/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_relay_reads_part_files(spark, data_root, parted):
    assert_same(streams.crash_stream_relay(spark, parted),
                duck(f"{data_root}/odd", oracle.statement("crash_stream_relay")))


def test_index_reads_part_files(spark, data_root, parted):
    assert_same(streams.index_crash_stream(spark, parted),
                duck(f"{data_root}/odd", oracle.statement("index_crash_stream")))


def test_landing_reads_part_files(spark, data_root, parted):
    keys = ["ingest_date", "eventId"]
    landed = streams.land_booking_stream(spark, parted).select(keys)
    whole = streams.land_booking_stream(spark, f"{data_root}/odd").select(keys)
    assert landed.count() == whole.count() > 0
    assert landed.exceptAll(whole).count() == 0
