"""Windowed detection jobs: per-minute rules, peaks, low-and-slow clients, timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwarden.operators import anomalies, runs, windows
from logwarden.plans.detection import FLAGGED_CTE
from logwarden.sources.tables import read_access_log, read_rules

TUMBLING_OFFENDERS_SQL = """
WITH w AS (
  SELECT to_timestamp(epoch_us(time) // 60000000 * 60) AS window_start, ip, status,
         count(*) AS n
  FROM access_log
  WHERE time IS NOT NULL AND ip IS NOT NULL AND status IS NOT NULL GROUP BY ALL)
SELECT w.window_start, w.window_start + INTERVAL 60 SECOND AS window_end, w.ip, r.rule,
       w.n AS count
FROM w JOIN detection_rules r ON r.status = w.status WHERE w.n > r.threshold
"""

# Brute force: every row is copied into each of the 20 windows that contain it.
SLIDING_OFFENDERS_SQL = """
WITH r AS (
  SELECT ip, status, epoch_us(time) AS us FROM access_log
  WHERE time IS NOT NULL AND ip IS NOT NULL AND status IS NOT NULL),
x AS (
  SELECT ip, status,
         unnest(range(CAST(floor((us - 60000000) / 3000000) AS BIGINT) + 1,
                      CAST(floor(us / 3000000) AS BIGINT) + 1)) AS k
  FROM r),
c AS (SELECT ip, status, k, count(*) AS n FROM x GROUP BY ALL)
SELECT to_timestamp(c.k * 3) AS window_start, to_timestamp(c.k * 3 + 60) AS window_end,
       c.ip, d.rule, c.n AS count
FROM c JOIN detection_rules d ON d.status = c.status WHERE c.n > d.threshold
"""

_PEAKS_CTE = """
w AS (
  SELECT ip, status, CASE WHEN time IS NOT NULL THEN epoch_us(time) // 60000000 END AS m,
         count(*) AS n
  FROM access_log
  WHERE ip IS NOT NULL AND status IN (SELECT status FROM detection_rules) GROUP BY ALL),
p AS (
  SELECT ip, status, CAST(sum(n) AS BIGINT) AS total_count,
         CAST(max(n) FILTER (WHERE m IS NOT NULL) AS BIGINT) AS peak_count
  FROM w GROUP BY ALL)"""

PEAK_WINDOW_COUNTS_SQL = f"""
WITH {_PEAKS_CTE}
SELECT p.ip, r.rule, p.total_count, p.peak_count
FROM p JOIN detection_rules r ON r.status = p.status WHERE p.peak_count IS NOT NULL
"""

LOW_AND_SLOW_IPS_SQL = f"""
WITH {_PEAKS_CTE}
SELECT p.ip, r.rule, p.total_count AS count, coalesce(p.peak_count, 0) AS peak_minute_count
FROM p JOIN detection_rules r ON r.status = p.status
WHERE p.total_count > r.threshold AND coalesce(p.peak_count, 0) <= r.threshold
"""

OFFENDER_TIMELINE_SQL = f"""
WITH {FLAGGED_CTE}, d AS (SELECT ip, arg_min(rule, priority) AS rule FROM flagged GROUP BY ip)
SELECT d.ip, d.rule, count(*) AS requests, min(l.time) AS first_seen, max(l.time) AS last_seen,
       count(DISTINCT epoch_us(l.time) // 60000000) AS active_minutes
FROM d JOIN access_log l ON l.ip = d.ip GROUP BY d.ip, d.rule
"""


def tumbling_offenders(spark: SparkSession, data_dir: str, size: int = 60) -> DataFrame:
    """Each rule applied per client inside fixed one-minute windows."""
    return windows.tumbling_offenders(read_access_log(spark, data_dir),
                                      read_rules(spark, data_dir), size)


def sliding_offenders(spark: SparkSession, data_dir: str, size: int = 60,
                      slide: int = 3) -> DataFrame:
    """Each rule applied per client inside one-minute windows sliding by three seconds."""
    return windows.sliding_offenders(read_access_log(spark, data_dir),
                                     read_rules(spark, data_dir), size, slide)


def peak_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest one-minute window and all-history total per client and rule."""
    return windows.peak_window_counts(read_access_log(spark, data_dir), read_rules(spark, data_dir))


def low_and_slow_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients flagged over all history that never cross a threshold within one minute."""
    return windows.low_and_slow_ips(read_access_log(spark, data_dir), read_rules(spark, data_dir))


def offender_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last request, total and active minutes of each blocked client."""
    return windows.offender_timeline(read_access_log(spark, data_dir), read_rules(spark, data_dir))


NEW_OFFENDERS_PER_DAY_SQL = """
WITH r AS (
  SELECT l.ip, d.rule, d.threshold, l.time
  FROM access_log l JOIN detection_rules d ON l.status = d.status
  WHERE l.ip IS NOT NULL AND l.time IS NOT NULL),
k AS (
  SELECT ip, rule, threshold, time,
         row_number() OVER (PARTITION BY ip, rule ORDER BY time) AS rn
  FROM r)
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, rule, count(*) AS new_offenders
FROM k WHERE rn = threshold + 1 GROUP BY 1, 2
"""


def new_offenders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients whose all-history count first crossed a rule's threshold, per UTC day."""
    return windows.new_offenders_per_day(read_access_log(spark, data_dir),
                                         read_rules(spark, data_dir))


ATTACK_INCIDENTS_SQL = """
WITH hits AS (
  SELECT l.ip, d.rule, d.threshold, l.url, l.time,
         coalesce(l.time - lag(l.time) OVER w > INTERVAL 5 MINUTE, true) AS new
  FROM access_log l JOIN detection_rules d ON l.status = d.status
  WHERE l.ip IS NOT NULL AND l.time IS NOT NULL
  WINDOW w AS (PARTITION BY l.ip, d.rule ORDER BY l.time)
), runs AS (
  SELECT *, sum(new::INT) OVER (PARTITION BY ip, rule ORDER BY time ROWS UNBOUNDED PRECEDING) AS run FROM hits)
SELECT ip, rule, min(time) AS started_at, max(time) AS ended_at, count(*) AS requests, count(DISTINCT url) AS urls
FROM runs GROUP BY ip, rule, run, threshold HAVING count(*) > threshold
"""

BLOCKING_IMPACT_SQL = """
WITH hits AS (
  SELECT l.ip, d.rule, d.priority, d.status, d.threshold, l.ingested_at,
         count(*) OVER (PARTITION BY l.ip, d.rule ORDER BY l.ingested_at) AS so_far
  FROM access_log l JOIN detection_rules d ON l.status = d.status WHERE l.ip IS NOT NULL
), crossed AS (
  SELECT ip, rule, priority, status, min(ingested_at) AS detected_at
  FROM hits WHERE so_far > threshold GROUP BY ALL
), found AS (
  SELECT * FROM crossed QUALIFY row_number() OVER (PARTITION BY ip ORDER BY detected_at, priority) = 1
), impact AS (
  SELECT f.ip, f.rule, f.detected_at,
         min(l.time) FILTER (WHERE l.status = f.status AND l.ingested_at <= f.detected_at) AS first_hit_at,
         count(*) FILTER (WHERE l.ingested_at <= f.detected_at) AS requests_before,
         count(*) FILTER (WHERE l.ingested_at > f.detected_at) AS requests_after
  FROM found f JOIN access_log l ON l.ip = f.ip GROUP BY ALL)
SELECT ip, rule, first_hit_at, detected_at,
       ((epoch_us(detected_at) - epoch_us(first_hit_at)) / 1000000.0)::DOUBLE AS detect_sec, requests_before, requests_after
FROM impact
"""

CLIENT_ANOMALY_SCORES_SQL = """
WITH a AS (
  SELECT ip, count(*) FILTER (WHERE status = 200) AS ok_200, count(*) FILTER (WHERE status = 401) AS auth_401,
         count(*) FILTER (WHERE status = 404) AS notfound_404,
         count(DISTINCT epoch_us(time) // 60000000) AS active_minutes
  FROM access_log WHERE ip IS NOT NULL GROUP BY ip
), t AS (
  SELECT *, count(*) OVER () AS n, count(*) OVER (ORDER BY ok_200 DESC) AS t1, count(*) OVER (ORDER BY auth_401 DESC) AS t2,
         count(*) OVER (ORDER BY notfound_404 DESC) AS t3, count(*) OVER (ORDER BY active_minutes DESC) AS t4
  FROM a)
SELECT ip, ok_200, auth_401, notfound_404, active_minutes, ln(n / t1) + ln(n / t2) + ln(n / t3) + ln(n / t4) AS score
FROM t
"""


def attack_incidents(spark: SparkSession, data_dir: str, gap: int = 300) -> DataFrame:
    """Hostile requests grouped into incidents: which client and rule, from when to when, how many."""
    return runs.attack_incidents(read_access_log(spark, data_dir), read_rules(spark, data_dir), gap)


def blocking_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How quickly each offender was detected, and how many requests blocking it then would have stopped."""
    return windows.blocking_impact(read_access_log(spark, data_dir), read_rules(spark, data_dir))


def client_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual every client's behaviour is among all clients."""
    return anomalies.client_anomaly_scores(read_access_log(spark, data_dir))
