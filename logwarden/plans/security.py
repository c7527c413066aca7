"""Security-view jobs: headline numbers, offender lists, map, gauge, drill-downs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators import blocklists, campaigns, filters, security
from logwarden.plans.detection import FLAGGED_CTE, INTRUDER_IPS_SQL
from logwarden.session import scratch_dir
from logwarden.sources.published import current_version, read_published
from logwarden.sources.tables import read_access_log, read_rules, read_table

TOTAL_REQUESTS_SQL = "SELECT count(*) AS total_requests FROM access_log"

SECURITY_KPIS_SQL = f"""
WITH {FLAGGED_CTE}
SELECT (SELECT count(*) FROM access_log) AS total_requests,
       (SELECT count(DISTINCT ip) FROM flagged WHERE rule = 'brute_force') AS brute_force_ips,
       (SELECT count(DISTINCT ip) FROM flagged WHERE rule = 'scanner') AS scanner_ips,
       (SELECT count(DISTINCT ip) FROM flagged) AS blocked_ips
"""

RISK_GAUGE_SQL = f"""
WITH {FLAGGED_CTE}, b AS (
  SELECT count(DISTINCT ip) AS blocked_ips FROM flagged
), g AS (
  SELECT blocked_ips, greatest(150, blocked_ips + 50) AS gauge_max FROM b)
SELECT blocked_ips, gauge_max,
       0.3 * CAST(gauge_max AS DOUBLE) AS low_end,
       0.7 * CAST(gauge_max AS DOUBLE) AS medium_end,
       CASE WHEN blocked_ips < 0.3 * CAST(gauge_max AS DOUBLE) THEN 'low'
            WHEN blocked_ips < 0.7 * CAST(gauge_max AS DOUBLE) THEN 'medium'
            ELSE 'high' END AS band
FROM g
"""

# MD5 as a 128-bit number, reduced mod 57600 by folding four 32-bit hex chunks.
THREAT_MAP_SQL = f"""
WITH {FLAGGED_CTE}, d AS (
  SELECT ip, arg_min(n, priority) AS count, md5(ip) AS hx FROM flagged GROUP BY ip
), m AS (
  SELECT ip, count,
    ((((((CAST('0x' || substr(hx, 1, 8) AS BIGINT) % 57600) * 4294967296
         + CAST('0x' || substr(hx, 9, 8) AS BIGINT)) % 57600) * 4294967296
         + CAST('0x' || substr(hx, 17, 8) AS BIGINT)) % 57600) * 4294967296
         + CAST('0x' || substr(hx, 25, 8) AS BIGINT)) % 57600 AS m
  FROM d)
SELECT ip, count, CAST(m % 160 - 80 AS INTEGER) AS lat, CAST(m // 160 - 180 AS INTEGER) AS lon
FROM m
"""

TOP_OFFENDERS_SQL = f"""
WITH {FLAGGED_CTE}, r AS (
  SELECT rule, CAST(row_number() OVER (PARTITION BY rule ORDER BY n DESC, ip) AS INTEGER) AS rank,
         ip, n AS count
  FROM flagged)
SELECT * FROM r WHERE rank <= 100
"""

INTRUSION_TRAFFIC_SQL = f"""
WITH intruders AS ({INTRUDER_IPS_SQL})
SELECT l.ip, l.url, l.method, l.status, l.time, l.batch_id, l.ingested_at
FROM access_log l WHERE l.status IN (401, 404) AND l.ip IN (SELECT ip FROM intruders)
"""

SCRAPER_TRAFFIC_SQL = """
WITH scrapers AS (
  SELECT ip FROM access_log WHERE status = 200 AND ip IS NOT NULL
  GROUP BY ip HAVING count(*) > 30)
SELECT l.ip, l.url, l.method, l.status, l.time, l.batch_id, l.ingested_at
FROM access_log l WHERE l.status = 200 AND l.ip IN (SELECT ip FROM scrapers)
"""

ATTACKED_URLS_SQL = f"""
WITH t AS ({INTRUSION_TRAFFIC_SQL})
SELECT url, count(*) AS count FROM t WHERE url IS NOT NULL GROUP BY url ORDER BY count, url
"""

SCRAPED_URLS_SQL = f"""
WITH t AS ({SCRAPER_TRAFFIC_SQL})
SELECT url, count(*) AS count FROM t WHERE url IS NOT NULL GROUP BY url ORDER BY count, url
"""

STATUS_DISTRIBUTION_SQL = """
WITH c AS (
  SELECT status, count(*) AS count FROM access_log WHERE status IS NOT NULL GROUP BY status)
SELECT c.status, coalesce(l.label, CAST(c.status AS VARCHAR)) AS label, c.count,
       CAST(c.count * 100.0 / sum(c.count) OVER () AS DOUBLE) AS pct
FROM c LEFT JOIN status_labels l ON l.status = c.status
"""

STATUS_FILTER_SQL = """
SELECT ip, url, method, status, time, batch_id, ingested_at FROM access_log
WHERE status IN (401, 404)
"""

URL_FILTER_SQL = """
SELECT ip, url, method, status, time, batch_id, ingested_at FROM access_log
WHERE url IN ('/home', '/products', '/cart', '/checkout')
"""

BLOCKLIST_DIFF_SQL = f"""
WITH {FLAGGED_CTE}, cur AS (SELECT DISTINCT ip FROM flagged),
st AS (SELECT DISTINCT ip FROM blocklist_history)
SELECT coalesce(c.ip, s.ip) AS ip,
       CASE WHEN s.ip IS NULL THEN 'new' WHEN c.ip IS NULL THEN 'dropped' ELSE 'kept' END AS change
FROM cur c FULL OUTER JOIN st s ON c.ip = s.ip
"""

BLOCKLIST_UPSERT_SQL = f"""
WITH {FLAGGED_CTE}, run AS (SELECT max(ingested_at) AS run_at FROM access_log),
hist AS (
  SELECT ip, rule, max(hits) AS s_hits, min(first_alert_at) AS s_first,
         max(last_alert_at) AS s_last, bool_or(source = 'manual') AS s_manual
  FROM blocklist_history GROUP BY ip, rule),
cur AS (SELECT ip, rule, n FROM flagged),
keys AS (SELECT ip, rule FROM hist UNION SELECT ip, rule FROM cur)
SELECT k.ip, k.rule,
       CASE WHEN c.n IS NOT NULL THEN c.n ELSE h.s_hits END AS hits,
       CASE WHEN c.n IS NOT NULL THEN coalesce(h.s_first, run.run_at) ELSE h.s_first END
         AS first_alert_at,
       CASE WHEN c.n IS NOT NULL THEN run.run_at ELSE h.s_last END AS last_alert_at,
       CASE WHEN coalesce(h.s_manual, false) THEN 'manual' ELSE 'auto' END AS source
FROM keys k
LEFT JOIN hist h ON h.ip = k.ip AND h.rule IS NOT DISTINCT FROM k.rule
LEFT JOIN cur c ON c.ip = k.ip AND c.rule IS NOT DISTINCT FROM k.rule
CROSS JOIN run
"""


def total_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request row in the lake, unparsed and repeated ones included."""
    return security.total_requests(read_access_log(spark, data_dir))


def security_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total requests, brute-force IPs, scanner IPs and blocked IPs."""
    return security.security_kpis(read_access_log(spark, data_dir), read_rules(spark, data_dir))


def risk_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blocked-IP count on the risk gauge, with its band."""
    return security.risk_gauge(read_access_log(spark, data_dir), read_rules(spark, data_dir))


def threat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocked IPs on stable made-up map coordinates, sized by their first-rule count."""
    return security.threat_map(read_access_log(spark, data_dir), read_rules(spark, data_dir))


def top_offenders(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k worst offenders of each rule, ranked by count."""
    return security.top_offenders(read_access_log(spark, data_dir), read_rules(spark, data_dir), k)


def intrusion_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 401 and 404 rows of intruding IPs."""
    return security.intrusion_traffic(read_access_log(spark, data_dir))


def scraper_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 200 rows of scraper IPs."""
    return security.scraper_traffic(read_access_log(spark, data_dir))


def attacked_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths intruders hit, smallest count first."""
    return security.attacked_urls(read_access_log(spark, data_dir))


def scraped_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths scrapers harvest, smallest count first."""
    return security.scraped_urls(read_access_log(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status-code mix of all traffic with labels and shares."""
    return security.status_distribution(read_access_log(spark, data_dir),
                                        read_table(spark, data_dir, "status_labels"))


def status_filter(spark: SparkSession, data_dir: str, codes=(401, 404)) -> DataFrame:
    """Log rows whose status is one of ``codes``."""
    return filters.filter_status(read_access_log(spark, data_dir), codes)


def url_filter(spark: SparkSession, data_dir: str,
               urls=("/home", "/products", "/cart", "/checkout")) -> DataFrame:
    """Log rows whose url is exactly one of ``urls``."""
    return filters.filter_urls(read_access_log(spark, data_dir), urls)


def blocklist_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored blocklist against the current one: new, kept and dropped IPs."""
    return blocklists.blocklist_diff(read_access_log(spark, data_dir),
                                     read_table(spark, data_dir, "blocklist_history"),
                                     read_rules(spark, data_dir))


def blocklist_upsert(spark: SparkSession, data_dir: str, run_at=None,
                     store: str | None = None) -> DataFrame:
    """The stored blocklist merged with the current offenders.

    ``run_at`` defaults to the lake's latest ingest time, so that a rerun over
    the same lake gives the same table. The merged table replaces the published
    blocklist in ``store`` (a new folder by default) in one commit. The next run
    with that store starts from it, so offenders of earlier runs stay.
    """
    store = store or scratch_dir(spark, "blocklist")
    logs = read_access_log(spark, data_dir)
    if run_at is None:
        run_at = logs.select(F.max("ingested_at")).scalar()
    if current_version(spark, store) is not None:
        stored = read_published(spark, store, "blocklist")
    else:
        stored = read_table(spark, data_dir, "blocklist_history")
    merged = blocklists.blocklist_upsert(logs, stored, run_at, read_rules(spark, data_dir))
    blocklists.store_blocklist(spark, merged, store)
    return read_published(spark, store, "blocklist")


PATH_THREATS_SQL = """
WITH flags AS (
  SELECT ip, count(*) FILTER (WHERE status = 401) > 10 OR count(*) FILTER (WHERE status = 404) > 10 AS intruder,
         count(*) FILTER (WHERE status = 200) > 30 AS scraper
  FROM access_log WHERE ip IS NOT NULL GROUP BY ip
), marked AS (
  SELECT l.url, l.ip, coalesce(f.intruder AND l.status IN (401, 404), false) AS attacked,
         coalesce(f.scraper AND l.status = 200, false) AS scraped
  FROM access_log l LEFT JOIN flags f ON f.ip = l.ip WHERE l.url IS NOT NULL)
SELECT url, count(*) AS requests, count(*) FILTER (WHERE attacked) AS attacked,
       count(DISTINCT ip) FILTER (WHERE attacked) AS intruder_ips, count(*) FILTER (WHERE scraped) AS scraped,
       count(DISTINCT ip) FILTER (WHERE scraped) AS scraper_ips
FROM marked GROUP BY url HAVING bool_or(attacked OR scraped)
"""

SUCCESSFUL_ATTACKS_SQL = """
WITH success AS (
  SELECT DISTINCT ip, url, time FROM access_log
  WHERE status = 200 AND ip IS NOT NULL AND url IS NOT NULL AND time IS NOT NULL
), since AS (
  SELECT *, lag(time) OVER (PARTITION BY ip, url ORDER BY time) AS before FROM success
), guessed AS (
  SELECT s.ip, s.url, s.time, count(*) AS failures
  FROM since s JOIN access_log l ON l.ip = s.ip AND l.url = s.url AND l.status = 401 AND l.time <= s.time
    AND (s.before IS NULL OR l.time > s.before)
  GROUP BY ALL HAVING count(*) > 10
), scanners AS (
  SELECT ip, count(*) AS failures FROM access_log WHERE status = 404 GROUP BY ip HAVING count(*) > 10)
SELECT 'guessed_password' AS kind, ip, url, time AS succeeded_at, failures FROM guessed
UNION ALL
SELECT 'exposed_path', s.ip, s.url, s.time, c.failures FROM success s JOIN scanners c ON c.ip = s.ip
WHERE s.url IN ('/admin', '/.env', '/config.php', '/wp-login.php', '/backup.zip')
"""


def path_threats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each path's traffic is intrusion attempts and scraping, and from how many clients."""
    return security.path_threats(read_access_log(spark, data_dir))


def successful_attacks(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    """Passwords guessed after many failed logins, and vulnerable paths that answered a scanner."""
    return security.successful_attacks(read_access_log(spark, data_dir), threshold)


HIDDEN_ATTACKERS_SQL = """
WITH flags AS (
  SELECT ip, count(*) FILTER (WHERE status = 401) > 10 OR count(*) FILTER (WHERE status = 404) > 10 AS intruder,
         count(*) FILTER (WHERE status = 200) > 30 AS scraper
  FROM access_log WHERE ip IS NOT NULL GROUP BY ip
), rows AS (
  SELECT l.ip, url, status, intruder, scraper FROM access_log l JOIN flags f ON f.ip = l.ip
  WHERE url IS NOT NULL AND status IS NOT NULL
), kinds AS (
  SELECT url, status, count(DISTINCT ip) FILTER (WHERE intruder) / count(DISTINCT ip) AS share FROM rows GROUP BY ALL)
SELECT ip, count(*) AS requests, avg(share) AS avg_share, max(share) AS max_share
FROM rows JOIN kinds USING (url, status) WHERE NOT intruder AND NOT scraper GROUP BY ip
"""

COORDINATED_ATTACKERS_SQL = """
WITH RECURSIVE intruders AS (
  SELECT ip FROM access_log WHERE ip IS NOT NULL GROUP BY ip
  HAVING count(*) FILTER (WHERE status = 401) > 10 OR count(*) FILTER (WHERE status = 404) > 10
), t AS (
  SELECT DISTINCT ip, url, epoch_us(time) // 3600000000 AS hour FROM access_log JOIN intruders USING (ip)
  WHERE status IN (401, 404) AND url IS NOT NULL AND time IS NOT NULL
), n AS (SELECT ip, count(*) AS n FROM t GROUP BY ip
), shared AS (
  SELECT a.ip, b.ip AS other, count(*) AS both_have FROM t a JOIN t b USING (url, hour) WHERE a.ip <> b.ip GROUP BY ALL
), links AS (
  SELECT s.ip, s.other FROM shared s JOIN n a ON a.ip = s.ip JOIN n b ON b.ip = s.other
  WHERE both_have * 2 >= a.n + b.n - both_have
), reached AS (
  SELECT ip, ip AS other FROM intruders
  UNION SELECT r.ip, l.other FROM reached r JOIN links l ON l.ip = r.other)
SELECT r.ip, min(other) AS group_id, count(*) AS members, coalesce(any_value(n.n), 0) AS targets
FROM reached r LEFT JOIN n ON n.ip = r.ip GROUP BY r.ip
"""


def hidden_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the requests of each client that isn't blocked are those that intruders make."""
    return campaigns.hidden_attackers(read_access_log(spark, data_dir))


def coordinated_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intruders grouped by the paths that they attack in the same hours."""
    return campaigns.coordinated_attackers(read_access_log(spark, data_dir))
