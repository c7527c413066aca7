"""Event-time behaviour: trend anchoring, windows, slow and split bursts."""

import datetime as dt

from logwarden.operators import detect, traffic, windows
from logwarden.operators.filters import recent_logs
from tests.rows import lake_df

T = dt.datetime(2026, 3, 19, 10, 5, 0)


def row(ip, status, t, url="/login"):
    return (ip, url, "POST", status, t, 1, T)


def test_trend_edges(spark):
    times = [T - dt.timedelta(seconds=61), T - dt.timedelta(seconds=60), T,
             T + dt.timedelta(milliseconds=900), None]
    logs = lake_df(spark, [row("x", 200, t) for t in times])
    got = {r["time_sec"]: r["requests"] for r in traffic.traffic_trend(logs).collect()}
    assert got == {T - dt.timedelta(seconds=60): 1, T: 2}
    assert recent_logs(logs).count() == 3


def test_trend_as_of_pins_the_window(spark):
    times = [T - dt.timedelta(seconds=61), T - dt.timedelta(seconds=60), T,
             T + dt.timedelta(seconds=1)]
    logs = lake_df(spark, [row("x", 200, t) for t in times])
    got = {r["time_sec"]: r["requests"] for r in traffic.trend_as_of(logs, T).collect()}
    assert got == {T - dt.timedelta(seconds=60): 1, T: 1}


def test_slow_attacker(spark):
    logs = lake_df(spark, [row("slow", 401, T + dt.timedelta(minutes=i)) for i in range(11)])
    assert detect.brute_force_ips(logs).count() == 1
    assert windows.tumbling_offenders(logs).count() == 0
    assert windows.sliding_offenders(logs).count() == 0
    slow = windows.low_and_slow_ips(logs).collect()
    assert [(r["ip"], r["rule"], r["count"], r["peak_minute_count"]) for r in slow] == [
        ("slow", "brute_force", 11, 1)]


def test_burst_across_a_minute_boundary(spark):
    base = dt.datetime(2026, 3, 19, 0, 0, 0)
    rows = ([row("burst", 401, base + dt.timedelta(seconds=58))] * 6
            + [row("burst", 401, base + dt.timedelta(seconds=61))] * 6)
    logs = lake_df(spark, rows)
    assert detect.brute_force_ips(logs).count() == 1
    assert windows.tumbling_offenders(logs).count() == 0
    sliding = windows.sliding_offenders(logs).collect()
    assert sliding and all(r["count"] == 12 for r in sliding)
    # Windows start every 3 s; those holding both 00:00:58 and 00:01:01 start in (00:00:01, 00:00:58].
    starts = sorted(r["window_start"] for r in sliding)
    assert starts[0] == base + dt.timedelta(seconds=3)
    assert starts[-1] == base + dt.timedelta(seconds=57)
    assert all(r["window_end"] - r["window_start"] == dt.timedelta(seconds=60) for r in sliding)


def test_sliding_matches_spark_window_function(spark):
    """Slot pre-aggregation gives the same windows as Spark's own sliding window()."""
    from pyspark.sql import functions as F
    base = dt.datetime(2026, 3, 19, 0, 0, 0)
    rows = [row(f"ip{i % 3}", 401, base + dt.timedelta(seconds=(i * 7) % 200, microseconds=i))
            for i in range(400)]
    logs = lake_df(spark, rows)
    ours = {(r["window_start"], r["ip"], r["count"]) for r in windows.sliding_offenders(logs).collect()}
    spark_windows = (logs.groupBy(F.window("time", "60 seconds", "3 seconds"), "ip")
                     .agg(F.count(F.lit(1)).alias("n")).where("n > 10").collect())
    theirs = {(r["window"]["start"], r["ip"], r["n"]) for r in spark_windows}
    assert ours == theirs


def test_server_error_rate(spark):
    rows = [row("x", 500, T), row("x", 200, T), row("x", None, T),
            row("x", 503, T + dt.timedelta(minutes=1))]
    got = {r["window_start"]: (r["requests"], r["errors"], r["error_pct"])
           for r in traffic.server_error_rate(lake_df(spark, rows)).collect()}
    assert got == {T: (3, 1, 33.33), T + dt.timedelta(minutes=1): (1, 1, 100.0)}
