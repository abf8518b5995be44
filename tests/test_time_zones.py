"""Results do not depend on the session time zone: cutoffs are absolute instants."""

from __future__ import annotations

import pytest

from adrank import jobs
from tests.conftest import as_bag, data_dir

SF = data_dir("sf0.001")


@pytest.mark.parametrize("name", ["late_arrival_summary", "top_products_at_cutoff", "late_data_restatement"])
def test_same_result_in_any_session_time_zone(spark, name):
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    results = []
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set(key, tz)
            results.append(as_bag(getattr(jobs, name)(spark, SF).collect()))
    finally:
        spark.conf.set(key, before)
    assert results[0] == results[1] == results[2]
    assert sum(results[0].values()) > 0
