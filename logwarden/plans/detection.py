"""Detection jobs: offenders per rule, blocklists, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwarden.operators import detect
from logwarden.sources.tables import read_access_log, read_rules

# Rule counts per (ip, rule) in SQL, shared by several of the SQL statements below.
FLAGGED_CTE = """
rule_counts AS (
  SELECT l.ip, r.rule, r.priority, r.threshold, count(*) AS n
  FROM access_log l JOIN detection_rules r ON l.status = r.status
  WHERE l.ip IS NOT NULL
  GROUP BY l.ip, r.rule, r.priority, r.threshold
), flagged AS (
  SELECT * FROM rule_counts WHERE n > threshold
)"""

BRUTE_FORCE_IPS_SQL = """
SELECT ip, count(*) AS count FROM access_log
WHERE status = 401 AND ip IS NOT NULL GROUP BY ip HAVING count(*) > 10
"""

SCANNER_IPS_SQL = """
SELECT ip, count(*) AS count FROM access_log
WHERE status = 404 AND ip IS NOT NULL GROUP BY ip HAVING count(*) > 10
"""

SCRAPER_IPS_SQL = """
SELECT ip, count(*) AS count FROM access_log
WHERE status = 200 AND ip IS NOT NULL GROUP BY ip HAVING count(*) > 30
"""

BLOCKLIST_SQL = f"WITH {FLAGGED_CTE} SELECT DISTINCT ip FROM flagged"

INTRUDER_IPS_SQL = """
SELECT DISTINCT ip FROM (
  SELECT ip, status FROM access_log
  WHERE ip IS NOT NULL AND status IN (401, 404)
  GROUP BY ip, status HAVING count(*) > 10)
"""

BLOCKLIST_DETAIL_SQL = f"""
WITH {FLAGGED_CTE}
SELECT ip, arg_min(rule, priority) AS rule, arg_min(n, priority) AS count
FROM flagged GROUP BY ip
"""

BLOCKED_IP_COUNT_SQL = f"WITH {FLAGGED_CTE} SELECT count(DISTINCT ip) AS blocked_ips FROM flagged"

RULE_OVERLAP_SQL = f"""
WITH {FLAGGED_CTE}, per_ip AS (
  SELECT ip,
         bool_or(rule = 'brute_force') AS is_brute_force,
         bool_or(rule = 'scanner') AS is_scanner,
         bool_or(rule = 'scraper') AS is_scraper
  FROM flagged GROUP BY ip)
SELECT is_brute_force, is_scanner, is_scraper, count(*) AS ips
FROM per_ip GROUP BY ALL
"""

IP_PROFILE_SQL = """
WITH t AS (
  SELECT max(threshold) FILTER (WHERE rule = 'brute_force') AS t_bf,
         max(threshold) FILTER (WHERE rule = 'scanner') AS t_sc,
         max(threshold) FILTER (WHERE rule = 'scraper') AS t_sr
  FROM detection_rules
), p AS (
  SELECT ip, count(*) AS requests,
         count(*) FILTER (WHERE status = 200) AS ok_200,
         count(*) FILTER (WHERE status = 401) AS auth_401,
         count(*) FILTER (WHERE status = 404) AS notfound_404,
         count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_5xx,
         count(*) FILTER (WHERE status IS NULL) AS no_status
  FROM access_log GROUP BY ip
)
SELECT p.*,
       coalesce(ip IS NOT NULL AND auth_401 > t_bf, false) AS is_brute_force,
       coalesce(ip IS NOT NULL AND notfound_404 > t_sc, false) AS is_scanner,
       coalesce(ip IS NOT NULL AND ok_200 > t_sr, false) AS is_scraper,
       coalesce(ip IS NOT NULL AND (auth_401 > t_bf OR notfound_404 > t_sc OR ok_200 > t_sr),
                false) AS is_blocked
FROM p, t
"""


def brute_force_ips(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    """Password guessers: IPs with more than ``threshold`` 401 responses over all history."""
    return detect.brute_force_ips(read_access_log(spark, data_dir), threshold)


def scanner_ips(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    """Vulnerability scanners: IPs with more than ``threshold`` 404 responses."""
    return detect.scanner_ips(read_access_log(spark, data_dir), threshold)


def scraper_ips(spark: SparkSession, data_dir: str, threshold: int = 30) -> DataFrame:
    """Scrapers: IPs with more than ``threshold`` 200 responses."""
    return detect.scraper_ips(read_access_log(spark, data_dir), threshold)


def blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every IP flagged by a rule of the detection_rules table."""
    return detect.blocklist(read_access_log(spark, data_dir), read_rules(spark, data_dir))


def intruder_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """IPs flagged for password guessing or scanning."""
    return detect.intruder_ips(read_access_log(spark, data_dir))


def blocklist_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each blocked IP with the first rule that flags it and that rule's count."""
    return detect.blocklist_detail(read_access_log(spark, data_dir), read_rules(spark, data_dir))


def blocked_ip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of blocked IPs."""
    return detect.blocked_ip_count(read_access_log(spark, data_dir), read_rules(spark, data_dir))


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocked IPs per combination of rule flags."""
    return detect.rule_overlap(read_access_log(spark, data_dir), read_rules(spark, data_dir))


def ip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One behaviour profile per IP: counts by status and rule flags."""
    return detect.ip_profile(read_access_log(spark, data_dir), read_rules(spark, data_dir))
