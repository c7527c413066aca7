"""Streaming jobs over the lake: the access log is read as a file stream, drained
with an ``availableNow`` trigger, and the published result is read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwarden.schema import LAKE_SCHEMA
from logwarden.session import scratch_dir
from logwarden.sources.tables import read_access_log, read_rules, stream_path
from logwarden.streaming import alerts, floods, live_metrics, traffic
from logwarden.streaming.runner import drain

LIVE_METRICS_STREAM_SQL = """
WITH r AS (SELECT rule, status, threshold FROM detection_rules),
p AS (
  SELECT ip, count(*) AS requests,
         count(*) FILTER (WHERE status = 401) AS n401,
         count(*) FILTER (WHERE status = 404) AS n404,
         count(*) FILTER (WHERE status = 200) AS n200,
         count(*) FILTER (WHERE status = 200 AND url = '/home') AS home,
         count(*) FILTER (WHERE status = 200 AND url = '/products') AS products,
         count(*) FILTER (WHERE status = 200 AND url = '/cart') AS cart,
         count(*) FILTER (WHERE status = 200 AND url = '/checkout') AS checkout
  FROM access_log GROUP BY ip),
f AS (
  SELECT p.*,
         ip IS NOT NULL AND n401 > (SELECT threshold FROM r WHERE rule = 'brute_force') AS bf,
         ip IS NOT NULL AND n404 > (SELECT threshold FROM r WHERE rule = 'scanner') AS sc,
         ip IS NOT NULL AND n200 > (SELECT threshold FROM r WHERE rule = 'scraper') AS sr
  FROM p),
t AS (
  SELECT CAST(sum(requests) AS BIGINT) AS total_requests,
         count(*) FILTER (WHERE bf) AS brute_force_ips,
         count(*) FILTER (WHERE sc) AS scanner_ips,
         count(*) FILTER (WHERE sr) AS scraper_ips,
         count(*) FILTER (WHERE bf OR sc OR sr) AS blocked_ips,
         CAST(coalesce(sum(home) FILTER (WHERE NOT (bf OR sc OR sr)), 0) AS BIGINT) AS home_visits,
         CAST(coalesce(sum(products) FILTER (WHERE NOT (bf OR sc OR sr)), 0) AS BIGINT)
           AS product_views,
         CAST(coalesce(sum(cart) FILTER (WHERE NOT (bf OR sc OR sr)), 0) AS BIGINT) AS cart_adds,
         CAST(coalesce(sum(checkout) FILTER (WHERE NOT (bf OR sc OR sr)), 0) AS BIGINT) AS checkouts
  FROM f)
SELECT *, CAST(CASE WHEN home_visits > 0 THEN round_even(checkouts * 100.0 / home_visits, 2)
                    ELSE 0.0 END AS DOUBLE) AS cvr_pct
FROM t
"""

ALERT_STREAM_SQL = """
WITH r AS (
  SELECT l.ip, d.rule, d.threshold, l.time
  FROM access_log l JOIN detection_rules d ON l.status = d.status WHERE l.ip IS NOT NULL),
c AS (SELECT ip, rule, threshold, count(*) AS hits FROM r GROUP BY ALL HAVING count(*) > threshold),
t AS (
  SELECT ip, rule, time, row_number() OVER (PARTITION BY ip, rule ORDER BY time) AS k
  FROM r WHERE time IS NOT NULL)
SELECT c.ip, c.rule, c.hits, t.time AS crossed_at
FROM c LEFT JOIN t ON t.ip = c.ip AND t.rule = c.rule AND t.k = c.threshold + 1
"""

REQUESTS_PER_SECOND_SQL = """
SELECT to_timestamp(epoch_us(time) // 1000000) AS time_sec, count(*) AS requests
FROM access_log WHERE time IS NOT NULL GROUP BY 1
"""

FLOOD_WATCH_SQL = """
WITH rows AS (
  SELECT ip, ingested_at, time_bucket(INTERVAL 1 MINUTE, least(time, ingested_at)) AS window_start
  FROM access_log WHERE time IS NOT NULL
), m AS (
  SELECT window_start, count(*) AS requests, count(DISTINCT ip) AS clients FROM rows
  WHERE ingested_at <= window_start + INTERVAL 2 MINUTE GROUP BY 1
), u AS (
  SELECT *, coalesce(sum(requests) OVER (ORDER BY window_start
    RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING), 0) / 60.0 AS usual
  FROM m)
SELECT window_start, requests, clients, CAST(usual AS DOUBLE) AS usual,
       CAST(CASE WHEN usual > 0 THEN requests / usual END AS DOUBLE) AS ratio
FROM u
"""


def log_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None):
    """The access log of a data folder as a file stream with the lake schema."""
    reader = spark.readStream.schema(LAKE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(data_dir, "access_log"))


def live_metrics_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Headline security and business numbers kept current over the log stream."""
    work = work or scratch_dir(spark, "live-metrics")
    rules = read_rules(spark, data_dir)
    drain(live_metrics.live_metrics(log_stream(spark, data_dir), f"{work}/out",
                                    f"{work}/checkpoint", rules, available_now=True))
    return live_metrics.read_live_metrics(spark, f"{work}/out", rules)


def alert_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """One alert per client and rule crossing an all-history threshold on the stream.

    The crossing time comes from the stored log rows of the alerted clients.
    """
    work = work or scratch_dir(spark, "alerts")
    rules = read_rules(spark, data_dir)
    out, checkpoint = f"{work}/out", f"{work}/checkpoint"
    for query in alerts.alert_stream(log_stream(spark, data_dir), out, checkpoint, rules,
                                     available_now=True, start_blocklist=False):
        drain(query)
    drain(alerts.start_blocklist_stream(spark, out, checkpoint, available_now=True))
    return alerts.read_alerts(spark, out, read_access_log(spark, data_dir), rules)


def requests_per_second(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Requests per event-time second over the whole stream."""
    work = work or scratch_dir(spark, "rps")
    drain(traffic.requests_per_second(log_stream(spark, data_dir), f"{work}/out",
                                      f"{work}/checkpoint", available_now=True))
    return traffic.read_requests_per_second(spark, f"{work}/out")


def windowed_alert_stream(spark: SparkSession, data_dir: str,
                          work: str | None = None) -> DataFrame:
    """Per-minute alerts on the stream, each stored once; late rows are dropped."""
    work = work or scratch_dir(spark, "window-alerts")
    drain(alerts.windowed_alert_stream(log_stream(spark, data_dir), f"{work}/out",
                                       f"{work}/checkpoint", read_rules(spark, data_dir),
                                       available_now=True))
    return alerts.read_windowed_alerts(spark, f"{work}/out").drop("batch_id")


def stream_tumbling_offenders(spark: SparkSession, data_dir: str,
                              work: str | None = None) -> DataFrame:
    """Per-minute counts over threshold, emitted as windows close under a watermark."""
    work = work or scratch_dir(spark, "stream-tumbling")
    drain(alerts.stream_tumbling_offenders(log_stream(spark, data_dir), f"{work}/out",
                                           f"{work}/checkpoint", read_rules(spark, data_dir),
                                           available_now=True))
    return spark.read.parquet(f"{work}/out")


def flood_watch(spark: SparkSession, data_dir: str, lateness: int = 60, work: str | None = None) -> DataFrame:
    """How far each minute of traffic lies above the hour before it; the last minutes, still open, as they stand."""
    work = work or scratch_dir(spark, "floods")
    drain(floods.watch_floods(log_stream(spark, data_dir), f"{work}/out", f"{work}/checkpoint", lateness,
                              available_now=True))
    return floods.read_floods(spark, f"{work}/out", read_access_log(spark, data_dir), lateness)
