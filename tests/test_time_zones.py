"""Days, hours, minutes and wire text are UTC whatever the session time zone."""

import datetime as dt

import pytest

from logwarden.operators import business, ingest, sketches, traffic, windows
from tests.rows import lake_df

T = dt.datetime(2026, 3, 19, 23, 59, 30)


@pytest.fixture
def logs(spark):
    rows = [(f"ip{i % 3}", "/home", "GET", 200 if i % 4 else 500,
             T + dt.timedelta(seconds=7 * i), i, T + dt.timedelta(seconds=7 * i + 90))
            for i in range(40)]
    return lake_df(spark, rows)


def snapshot(logs):
    return {
        "daily": sorted(map(tuple, business.daily_conversion(logs).collect())),
        "summary": sorted(map(tuple, traffic.daily_traffic_summary(logs).collect())),
        "errors": sorted(map(tuple, traffic.server_error_rate(logs).collect())),
        "late": sorted(map(tuple, ingest.late_arrivals(logs, 60).collect())),
        "hours": sorted(map(tuple, sketches.approx_distinct_ips_per_hour(logs).collect())),
        "minutes": sorted(map(tuple, windows.peak_window_counts(logs).collect())),
        "wire": sorted(bytes(r[0]) for r in ingest.encode_logs(logs).collect()),
    }


def test_results_do_not_depend_on_the_session_zone(spark, logs):
    base = snapshot(logs)
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert snapshot(logs) == base, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
    assert [d[0] for d in base["daily"]] == [dt.date(2026, 3, 19), dt.date(2026, 3, 20)]
    assert any(b'"time":"2026-03-19 23:59:30"' in w for w in base["wire"])
