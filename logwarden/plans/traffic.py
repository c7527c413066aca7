"""Traffic jobs: per-second trend, recent rows, site health, daily overview."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from logwarden.operators import filters, traffic
from logwarden.plans.detection import FLAGGED_CTE
from logwarden.sources.tables import read_access_log, read_rules

# The instant the pinned trend looks back from, unless the caller passes one.
DEFAULT_AS_OF = dt.datetime(2026, 3, 15, 12, 0, 0, tzinfo=dt.timezone.utc)

TRAFFIC_TREND_SQL = """
WITH t AS (
  SELECT to_timestamp(epoch_us(time) // 1000000) AS time_sec FROM access_log
  WHERE time IS NOT NULL),
a AS (SELECT max(time_sec) AS anchor FROM t)
SELECT time_sec, count(*) AS requests FROM t, a
WHERE time_sec >= anchor - INTERVAL 60 SECOND GROUP BY time_sec
"""

TREND_AS_OF_SQL = """
WITH t AS (
  SELECT to_timestamp(epoch_us(time) // 1000000) AS time_sec FROM access_log
  WHERE time IS NOT NULL)
SELECT time_sec, count(*) AS requests FROM t
WHERE time_sec BETWEEN TIMESTAMPTZ '2026-03-15 11:59:00+00' AND TIMESTAMPTZ '2026-03-15 12:00:00+00'
GROUP BY time_sec
"""

RECENT_LOGS_SQL = """
WITH a AS (
  SELECT max(epoch_us(time) // 1000000) AS anchor FROM access_log WHERE time IS NOT NULL)
SELECT l.ip, l.url, l.method, l.status, l.time, l.batch_id, l.ingested_at
FROM access_log l, a
WHERE l.time IS NOT NULL AND epoch_us(l.time) // 1000000 >= a.anchor - 60
"""

SERVER_ERROR_RATE_SQL = """
WITH w AS (
  SELECT to_timestamp(epoch_us(time) // 60000000 * 60) AS window_start, count(*) AS requests,
         count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors
  FROM access_log WHERE time IS NOT NULL GROUP BY 1)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, requests, errors,
       CAST(round_even(errors * 100.0 / requests, 2) AS DOUBLE) AS error_pct
FROM w
"""

DAILY_TRAFFIC_SUMMARY_SQL = f"""
WITH {FLAGGED_CTE}, b AS (SELECT DISTINCT ip FROM flagged)
SELECT CAST(l.time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests,
       count(DISTINCT l.ip) AS distinct_ips,
       count(*) FILTER (WHERE l.status BETWEEN 200 AND 299) AS ok_2xx,
       count(*) FILTER (WHERE l.status BETWEEN 400 AND 499) AS client_4xx,
       count(*) FILTER (WHERE l.status BETWEEN 500 AND 599) AS server_5xx,
       count(*) FILTER (WHERE b.ip IS NOT NULL) AS blocked_requests
FROM access_log l LEFT JOIN b ON b.ip = l.ip
WHERE l.time IS NOT NULL GROUP BY 1
"""


def traffic_trend(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Requests per second over the trailing minute, anchored at the newest event."""
    return traffic.traffic_trend(read_access_log(spark, data_dir), seconds)


def trend_as_of(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                seconds: int = 60) -> DataFrame:
    """Requests per second in the minute before ``as_of``, late rows included."""
    return traffic.trend_as_of(read_access_log(spark, data_dir), as_of, seconds)


def recent_logs(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Raw rows of the last minute of activity."""
    return filters.recent_logs(read_access_log(spark, data_dir), seconds)


def server_error_rate(spark: SparkSession, data_dir: str, size: int = 60) -> DataFrame:
    """Server-error share of requests per fixed window."""
    return traffic.server_error_rate(read_access_log(spark, data_dir), size)


def daily_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day requests, distinct clients, status classes and blocked clients' requests."""
    return traffic.daily_traffic_summary(read_access_log(spark, data_dir),
                                         read_rules(spark, data_dir))


BLOCKED_TRAFFIC_SHARE_SQL = f"""
WITH {FLAGGED_CTE}, b AS (SELECT DISTINCT ip FROM flagged),
d AS (
  SELECT CAST(l.time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests,
         count(*) FILTER (WHERE b.ip IS NOT NULL) AS blocked_requests,
         count(*) FILTER (WHERE l.status = 200) AS ok_hits,
         count(*) FILTER (WHERE l.status = 200 AND b.ip IS NOT NULL) AS blocked_ok_hits
  FROM access_log l LEFT JOIN b ON b.ip = l.ip
  WHERE l.time IS NOT NULL GROUP BY 1)
SELECT day, requests, blocked_requests,
       CAST(CASE WHEN requests > 0 THEN round_even(blocked_requests * 100.0 / requests, 2)
                 ELSE 0.0 END AS DOUBLE) AS blocked_pct,
       ok_hits, blocked_ok_hits,
       CAST(CASE WHEN ok_hits > 0 THEN round_even(blocked_ok_hits * 100.0 / ok_hits, 2)
                 ELSE 0.0 END AS DOUBLE) AS blocked_ok_pct
FROM d
"""


def blocked_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the share of requests and successful hits sent by blocked clients."""
    return traffic.blocked_traffic_share(read_access_log(spark, data_dir),
                                         read_rules(spark, data_dir))
