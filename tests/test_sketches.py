"""Sketch results against exact answers computed with plain aggregation."""

import os

from pyspark.sql import functions as F

from logwarden.functions.time import floor_hour, seconds_between
from logwarden.operators import sketches
from logwarden.sources.tables import read_access_log
from tests.rows import lake_df


def test_distinct_ips_per_hour_within_bounds(spark, data_root):
    logs = read_access_log(spark, os.path.join(data_root, "sf0.1"))
    est = {r["hour"]: (r["requests"], r["distinct_ips_est"])
           for r in sketches.approx_distinct_ips_per_hour(logs).collect()}
    exact = {r["hour"]: (r["requests"], r["d"]) for r in
             logs.where(F.col("time").isNotNull()).groupBy(floor_hour("time").alias("hour"))
             .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("d")).collect()}
    assert est.keys() == exact.keys()
    for hour, (req, d) in exact.items():
        got_req, got = est[hour]
        assert got_req == req
        if d < 100:
            assert got == d, hour
        else:
            assert abs(got - d) <= 0.05 * d, hour


def test_top_talkers_bounds(spark, data_root):
    for scale in ("sf0.01", "odd"):
        logs = read_access_log(spark, os.path.join(data_root, scale))
        named = logs.where(F.col("ip").isNotNull())
        n = named.count()
        truth = {r["ip"]: r["c"] for r in named.groupBy("ip").agg(F.count(F.lit(1)).alias("c")).collect()}
        got = {r["ip"]: r["est_requests"] for r in sketches.approx_top_talkers(logs).collect()}
        for ip, c in truth.items():
            if c >= 0.01 * n:
                assert ip in got
            if c < 0.005 * n:
                assert ip not in got
        for ip, est in got.items():
            assert abs(est - truth[ip]) <= 0.001 * n


def test_top_talkers_with_a_third_of_rows_on_one_client(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 1)
    rows = [("hot", "/", "GET", 200, t, 1, t)] * 3000
    rows += [(f"c{i}", "/", "GET", 200, t, 1, t) for i in range(6000)]
    rows += [("mid", "/", "GET", 200, t, 1, t)] * 200
    got = {r["ip"]: r["est_requests"] for r in sketches.approx_top_talkers(lake_df(spark, rows)).collect()}
    assert set(got) == {"hot", "mid"}
    assert abs(got["hot"] - 3000) <= 9 and abs(got["mid"] - 200) <= 9


def test_delay_quantiles_rank_error(spark, data_root):
    logs = read_access_log(spark, os.path.join(data_root, "sf0.01"))
    row = sketches.approx_delay_quantiles(logs).collect()[0]
    delays = sorted(r[0] for r in logs.where(F.col("time").isNotNull())
                    .select(seconds_between("time", "ingested_at")).collect())
    n = len(delays)
    assert row["rows"] == n and row["max_sec"] == delays[-1]
    import bisect
    for q, col in ((0.5, "p50_sec"), (0.9, "p90_sec"), (0.99, "p99_sec")):
        lo = bisect.bisect_left(delays, row[col])
        hi = bisect.bisect_right(delays, row[col])
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, col
