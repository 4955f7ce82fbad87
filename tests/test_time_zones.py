"""Results do not depend on the session time zone."""

import pytest

from brezo.plans import oracle, rentals, traffic
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("module,job", [
    (rentals, "daily_top_resources"), (rentals, "monthly_royalties"), (rentals, "land_booking_events"),
    (traffic, "clean_street_states"), (traffic, "weekday_jam_extremes"),
])
def test_same_result_in_another_zone(spark, sf001, module, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(getattr(module, job)(spark, sf001), duck(sf001, oracle.statement(job)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
