import pytest

from brezo.operators import traffic as TR
from brezo.plans import oracle
from brezo.plans import traffic as plans
from tests.helpers import assert_same, duck

JOBS = [
    "clean_street_states", "traffic_cleaning_loss", "street_state_counts",
    "street_name_check", "street_rows_missing_state", "traffic_date_span", "jams_by_day",
    "worst_jam_day", "worst_jam_street", "weekday_jam_extremes", "jams_by_hour",
    "hour_weekday_jam_matrix", "holiday_jam_impact", "street_id_edges", "jam_episodes",
]


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, job):
    data_dir = f"{data_root}/{folder}"
    result = getattr(plans, job)(spark, data_dir)
    assert_same(result, duck(data_dir, oracle.statement(job)))


def test_jam_episodes_cross_midnight_and_end_at_gaps(spark):
    # Made-up readings: hour, minute and state of one street on two days.
    rows = [("28", "23", "50", "1"), ("1", "0", "5", "2"), ("1", "0", "14", "0"), ("1", "0", "15", "1"), ("1", "0", "45", "1"),
            ("1", "1", "0", "3"), ("1", "0", "45", "1"), ("30", "0", "0", "1")]
    raw = spark.createDataFrame(
        [("2023", "2" if int(d) > 5 else "3", d, h, m, "7", "Calle", s) for d, h, m, s in rows],
        "any string, mes string, dia string, hora string, minut string, id string, carrer string, estat string")
    found = sorted((str(r.start_ts), str(r.end_ts), r.quarters) for r in TR.jam_episodes(raw).collect())
    assert found == [("2023-02-28 23:45:00", "2023-03-01 00:30:00", 3), ("2023-03-01 00:45:00", "2023-03-01 01:00:00", 1)]
