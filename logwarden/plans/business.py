"""Business jobs: shop metrics over traffic with abusive clients removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwarden.operators import business, runs
from logwarden.plans.detection import FLAGGED_CTE
from logwarden.sources.tables import read_access_log, read_funnel_stages, read_rules

# Clean rows: status 200 from an IP that is NULL or on no rule's list.
CLEAN_CTE = FLAGGED_CTE + """, blocked AS (
  SELECT DISTINCT ip FROM flagged
), clean AS (
  SELECT l.* FROM access_log l
  WHERE l.status = 200 AND NOT EXISTS (SELECT 1 FROM blocked b WHERE b.ip = l.ip)
)"""

CLEAN_TRAFFIC_SQL = f"""
WITH {CLEAN_CTE}
SELECT ip, url, method, status, time, batch_id, ingested_at FROM clean
"""

BUSINESS_KPIS_SQL = f"""
WITH {CLEAN_CTE}
SELECT count(*) FILTER (WHERE url = '/home') AS home_visits,
       count(*) FILTER (WHERE url = '/products') AS product_views,
       count(*) FILTER (WHERE url = '/cart') AS cart_adds,
       count(*) FILTER (WHERE url = '/checkout') AS checkouts
FROM clean
"""

CONVERSION_RATE_SQL = f"""
WITH {CLEAN_CTE}, k AS (
  SELECT count(*) FILTER (WHERE url = '/home') AS visits,
         count(*) FILTER (WHERE url = '/checkout') AS sales
  FROM clean)
SELECT visits, sales,
       CASE WHEN visits > 0 THEN round_even(sales * 100.0 / visits, 2) ELSE 0.0 END::DOUBLE
         AS cvr_pct
FROM k
"""

CONVERSION_FUNNEL_SQL = f"""
WITH {CLEAN_CTE}, hits AS (
  SELECT url, count(*) AS n FROM clean GROUP BY url)
SELECT s.step, s.stage, s.url, h.n AS count
FROM funnel_stages s LEFT JOIN hits h ON h.url = s.url
ORDER BY s.step
"""

PAGE_SHARE_SQL = f"""
WITH {CLEAN_CTE}, hits AS (
  SELECT url, count(*) AS count FROM clean WHERE url IS NOT NULL GROUP BY url)
SELECT url, count, count * 100.0 / sum(count) OVER () AS pct FROM hits
"""

DAILY_CONVERSION_SQL = f"""
WITH {CLEAN_CTE}, d AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day,
         count(*) FILTER (WHERE url = '/home') AS home_visits,
         count(*) FILTER (WHERE url = '/products') AS product_views,
         count(*) FILTER (WHERE url = '/cart') AS cart_adds,
         count(*) FILTER (WHERE url = '/checkout') AS checkouts
  FROM clean WHERE time IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN home_visits > 0 THEN round_even(checkouts * 100.0 / home_visits, 2)
               ELSE 0.0 END::DOUBLE AS cvr_pct
FROM d
"""

# Visits are cut where a client pauses for more than half an hour. The earliest time at which each step can follow the
# one before is found step by step.
VISIT_FUNNEL_SQL = f"""
WITH RECURSIVE {CLEAN_CTE}, timed AS (
  SELECT ip, url, time, coalesce(time - lag(time) OVER (PARTITION BY ip ORDER BY time) > INTERVAL 30 MINUTE, true) AS new
  FROM clean WHERE ip IS NOT NULL AND time IS NOT NULL
), visits AS (
  SELECT ip, url, time, sum(new::INT) OVER (PARTITION BY ip ORDER BY time ROWS UNBOUNDED PRECEDING) AS visit FROM timed
), steps AS (
  SELECT step, stage, url, row_number() OVER (ORDER BY step) AS place FROM funnel_stages
), reached AS (
  SELECT v.ip, v.visit, 1::BIGINT AS place, min(v.time) AS at
  FROM visits v JOIN steps s ON s.place = 1 AND s.url = v.url GROUP BY v.ip, v.visit
  UNION ALL
  SELECT r.ip, r.visit, s.place, min(v.time) AS at
  FROM reached r JOIN steps s ON s.place = r.place + 1
  JOIN visits v ON v.ip = r.ip AND v.visit = r.visit AND v.url = s.url AND v.time >= r.at
  GROUP BY r.ip, r.visit, s.place
), counted AS (
  SELECT s.step, s.stage, s.url, count(r.ip) AS visits
  FROM steps s LEFT JOIN reached r ON r.place = s.place GROUP BY s.step, s.stage, s.url)
SELECT step, stage, url, visits,
       coalesce(visits * 100.0 / nullif(first(visits) OVER (ORDER BY step), 0), 0.0)::DOUBLE AS pct
FROM counted
"""

PAGE_FLOW_SQL = f"""
WITH {CLEAN_CTE}, timed AS (
  SELECT ip, url, time, row_number() OVER (PARTITION BY ip ORDER BY time, url) AS place FROM clean
  WHERE ip IS NOT NULL AND url IS NOT NULL AND time IS NOT NULL
), pairs AS (
  SELECT a.ip, a.url AS from_url, b.url AS to_url, b.time - a.time <= INTERVAL 30 MINUTE AS joined
  FROM timed a FULL JOIN timed b ON b.ip = a.ip AND b.place = a.place + 1
), moves AS (
  SELECT from_url, to_url FROM pairs WHERE joined
  UNION ALL SELECT from_url, NULL FROM pairs WHERE joined IS NOT TRUE AND from_url IS NOT NULL
  UNION ALL SELECT NULL, to_url FROM pairs WHERE joined IS NOT TRUE AND to_url IS NOT NULL
), counted AS (SELECT from_url, to_url, count(*) AS moves FROM moves GROUP BY ALL)
SELECT from_url, to_url, moves, (moves * 100.0 / sum(moves) OVER (PARTITION BY from_url))::DOUBLE AS pct FROM counted
"""

# For each day, clients are blocked by what was stored before its end.
CONVERSION_RESTATEMENT_SQL = f"""
WITH {CLEAN_CTE}, days AS (
  SELECT DISTINCT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day FROM access_log WHERE status = 200 AND time IS NOT NULL
), known AS (
  SELECT d.day, l.ip, l.url, l.status, CAST(l.time AT TIME ZONE 'UTC' AS DATE) AS dated
  FROM days d JOIN access_log l ON l.ingested_at < timezone('UTC', (d.day + 1)::TIMESTAMP)
), blocked_then AS (
  SELECT DISTINCT k.day, k.ip FROM known k JOIN detection_rules r ON r.status = k.status
  WHERE k.ip IS NOT NULL GROUP BY k.day, k.ip, r.rule, r.threshold HAVING count(*) > r.threshold
), first_known AS (
  SELECT k.day, count(*) FILTER (WHERE k.url = '/home') AS visits, count(*) FILTER (WHERE k.url = '/checkout') AS sales
  FROM known k WHERE k.status = 200 AND k.dated = k.day
    AND NOT EXISTS (SELECT 1 FROM blocked_then b WHERE b.day = k.day AND b.ip = k.ip) GROUP BY k.day
), now_known AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) FILTER (WHERE url = '/home') AS visits,
         count(*) FILTER (WHERE url = '/checkout') AS sales
  FROM clean WHERE time IS NOT NULL GROUP BY 1
), both_known AS (
  SELECT d.day, coalesce(f.visits, 0) AS fv, coalesce(f.sales, 0) AS fs, coalesce(n.visits, 0) AS nv,
         coalesce(n.sales, 0) AS ns
  FROM days d LEFT JOIN first_known f ON f.day = d.day LEFT JOIN now_known n ON n.day = d.day)
SELECT day, fv AS first_visits, fs AS first_sales,
       CASE WHEN fv > 0 THEN round_even(fs * 100.0 / fv, 2) ELSE 0.0 END::DOUBLE AS first_cvr_pct,
       nv AS current_visits, ns AS current_sales,
       CASE WHEN nv > 0 THEN round_even(ns * 100.0 / nv, 2) ELSE 0.0 END::DOUBLE AS current_cvr_pct
FROM both_known
"""

BUSINESS_SUMMARY_SQL = f"""
WITH {CLEAN_CTE}, k AS (
  SELECT count(*) FILTER (WHERE url = '/home') AS home_visits,
         count(*) FILTER (WHERE url = '/products') AS product_views,
         count(*) FILTER (WHERE url = '/cart') AS cart_adds,
         count(*) FILTER (WHERE url = '/checkout') AS checkouts
  FROM clean)
SELECT *, CASE WHEN home_visits > 0 THEN round_even(checkouts * 100.0 / home_visits, 2)
               ELSE 0.0 END::DOUBLE AS cvr_pct
FROM k
"""


def clean_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status-200 rows of clients no rule blocks: the basis of every business metric."""
    return business.clean_traffic(read_access_log(spark, data_dir), read_rules(spark, data_dir))


def business_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean hits on the home, product, cart and checkout pages."""
    return business.business_kpis(read_access_log(spark, data_dir), read_rules(spark, data_dir))


def conversion_rate(spark: SparkSession, data_dir: str, entry: str = "/home",
                    goal: str = "/checkout") -> DataFrame:
    """Clean goal-page hits as a percentage of clean entry-page hits."""
    return business.conversion_rate(read_access_log(spark, data_dir),
                                    read_rules(spark, data_dir), entry, goal)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean hits per purchase-funnel stage, in stage order, empty stages kept."""
    return business.conversion_funnel(read_access_log(spark, data_dir),
                                      read_funnel_stages(spark, data_dir),
                                      read_rules(spark, data_dir))


def page_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean traffic per page."""
    return business.page_share(read_access_log(spark, data_dir), read_rules(spark, data_dir))


def daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean page hits and conversion rate per UTC day, blocking over all history."""
    return business.daily_conversion(read_access_log(spark, data_dir), read_rules(spark, data_dir))


def visit_funnel(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """Clean visits that pass the funnel's pages in order, up to each stage."""
    return runs.visit_funnel(read_access_log(spark, data_dir), read_funnel_stages(spark, data_dir),
                             read_rules(spark, data_dir), gap)


def conversion_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's conversion as known at the day's end, beside the figures known now."""
    return business.conversion_restatement(read_access_log(spark, data_dir), read_rules(spark, data_dir))


def page_flow(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """Where clean visits enter the shop, which page they open next and where they leave."""
    return runs.page_flow(read_access_log(spark, data_dir), read_rules(spark, data_dir), gap)
