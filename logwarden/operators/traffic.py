"""Traffic over time: per-second trend, site health per window, daily overview."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.metrics import safe_pct
from logwarden.functions.time import floor_second, floor_time, lookback_start, utc_date
from logwarden.operators.detect import blocklist, to_join
from logwarden.operators.filters import drop_untimed, newest_second
from logwarden.rules import DEFAULT_RULES


def per_second(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(floor_second("time").alias("time_sec"))
                .agg(F.count(F.lit(1)).alias("requests")))


def traffic_trend(logs: DataFrame, seconds: int = 60) -> DataFrame:
    """(time_sec, requests) for the trailing ``seconds`` before the newest event second.

    Both ends are inclusive, so up to ``seconds + 1`` buckets; empty seconds
    are absent. A future-dated row moves the anchor; ``trend_as_of`` pins it.
    """
    anchor = newest_second(logs)
    start = lookback_start(anchor, seconds)
    # The window starts on a whole second, so the raw time gives the same test
    # and can prune Parquet row groups by their min/max statistics.
    recent = drop_untimed(logs).where(F.col("time") >= start)
    return per_second(recent)


def trend_as_of(logs: DataFrame, as_of, seconds: int = 60) -> DataFrame:
    """(time_sec, requests) for seconds s with as_of - seconds <= s <= as_of.

    ``as_of`` is a whole-second instant (a ``datetime`` taken as UTC when
    naive, or a timestamp Column). The bounds are literals, so the scan can
    skip files and row groups outside the window; late rows are included.
    """
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        micros = int(as_of.timestamp()) * 1_000_000
        end = F.timestamp_micros(F.lit(micros))
    else:
        end = as_of
    start = lookback_start(end, seconds)
    rows = logs.where((F.col("time") >= start) & (F.col("time") < end + F.expr("INTERVAL 1 SECOND")))
    return per_second(rows)


def server_error_rate(logs: DataFrame, size: int = 60) -> DataFrame:
    """(window_start, window_end, requests, errors, error_pct) per fixed UTC window."""
    start = floor_time("time", size)
    return (drop_untimed(logs)
            .groupBy(start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("status").between(500, 599)).alias("errors"))
            .select("window_start",
                    (F.col("window_start") + F.make_dt_interval(secs=F.lit(size))).alias("window_end"),
                    "requests", "errors", safe_pct("errors", "requests").alias("error_pct")))


def daily_traffic_summary(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Per UTC day: requests, distinct IPs, status classes and blocked clients' requests.

    Rows are first reduced to one per (day, ip), which also gives the exact
    distinct count; only then is the blocklist attached.
    """
    status = F.col("status")
    per_ip_day = (drop_untimed(logs)
                  .groupBy(utc_date("time").alias("day"), "ip")
                  .agg(F.count(F.lit(1)).alias("requests"),
                       F.count_if(status.between(200, 299)).alias("ok_2xx"),
                       F.count_if(status.between(400, 499)).alias("client_4xx"),
                       F.count_if(status.between(500, 599)).alias("server_5xx")))
    blocked = to_join(blocklist(logs, rules)).withColumn("blocked", F.lit(True))
    joined = per_ip_day.join(blocked, "ip", "left")
    return (joined.groupBy("day")
            .agg(F.sum("requests").alias("requests"),
                 F.count("ip").alias("distinct_ips"),
                 F.sum("ok_2xx").alias("ok_2xx"),
                 F.sum("client_4xx").alias("client_4xx"),
                 F.sum("server_5xx").alias("server_5xx"),
                 F.coalesce(F.sum(F.when(F.col("blocked"), F.col("requests"))),
                            F.lit(0)).cast("bigint").alias("blocked_requests")))


def blocked_traffic_share(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Per UTC day: the share of requests and of successful hits that blocked clients send.

    (day, requests, blocked_requests, blocked_pct, ok_hits, blocked_ok_hits,
    blocked_ok_pct); blocking uses all history, and percentages are rounded
    half-to-even to 2 places (0.0 on a day without such rows).
    """
    per_ip_day = (drop_untimed(logs)
                  .groupBy(utc_date("time").alias("day"), "ip")
                  .agg(F.count(F.lit(1)).alias("requests"),
                       F.count_if(F.col("status") == F.lit(200)).alias("ok_hits")))
    blocked = to_join(blocklist(logs, rules)).withColumn("blocked", F.lit(True))
    daily = (per_ip_day.join(blocked, "ip", "left").groupBy("day")
             .agg(F.sum("requests").alias("requests"),
                  F.coalesce(F.sum(F.when(F.col("blocked"), F.col("requests"))),
                             F.lit(0)).cast("bigint").alias("blocked_requests"),
                  F.sum("ok_hits").alias("ok_hits"),
                  F.coalesce(F.sum(F.when(F.col("blocked"), F.col("ok_hits"))),
                             F.lit(0)).cast("bigint").alias("blocked_ok_hits")))
    return daily.select("day", "requests", "blocked_requests",
                        safe_pct("blocked_requests", "requests").alias("blocked_pct"),
                        "ok_hits", "blocked_ok_hits",
                        safe_pct("blocked_ok_hits", "ok_hits").alias("blocked_ok_pct"))
