"""The security view: headline numbers, offender lists, drill-downs, status mix."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.geo import pseudo_geo
from logwarden.functions.labels import status_label
from logwarden.functions.metrics import gauge_max, share_pct
from logwarden.operators.detect import (blocklist_detail, flagged_ips, intruder_ips,
                                        offenders, scanner_ips, scraper_ips, to_join)
from logwarden.operators.filters import filter_status
from logwarden.rules import DEFAULT_RULES, INTRUSION_RULES

# Paths that a shop should never serve: administration, settings and backups.
EXPOSED_PATHS = ("/admin", "/.env", "/config.php", "/wp-login.php", "/backup.zip")
# Display labels of the status mix, used when no labels table is given.
DEFAULT_STATUS_LABELS = {
    200: "200 (OK)",
    401: "401 (Authentication error)",
    404: "404 (Not found)",
    500: "500 (Server error)",
}


def total_requests(logs: DataFrame) -> DataFrame:
    """(total_requests): every row, unparsed and repeated ones included."""
    return logs.agg(F.count(F.lit(1)).alias("total_requests"))


def security_kpis(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """(total_requests, brute_force_ips, scanner_ips, blocked_ips) in one row."""
    total = logs.select(F.count(F.lit(1))).scalar()
    names = {r.name for r in rules}
    bf = F.count_if(F.col("is_brute_force")) if "brute_force" in names else F.lit(0).cast("bigint")
    sc = F.count_if(F.col("is_scanner")) if "scanner" in names else F.lit(0).cast("bigint")
    return (flagged_ips(logs, rules)
            .agg(bf.alias("brute_force_ips"), sc.alias("scanner_ips"),
                 F.count(F.lit(1)).alias("blocked_ips"))
            .select(total.alias("total_requests"), "brute_force_ips", "scanner_ips",
                    "blocked_ips"))


def risk_gauge(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Blocked-IP count on the gauge scale: bands cut at 30% and 70% of its maximum.

    Lower edges are inclusive: with the default maximum of 150, 0-44 is low,
    45-116 medium (the maximum grows past 166) and 117 on high.
    """
    n = F.col("blocked_ips")
    top = F.col("gauge_max")
    return (flagged_ips(logs, rules).agg(F.count(F.lit(1)).alias("blocked_ips"))
            .withColumn("gauge_max", gauge_max(n))
            .withColumn("low_end", F.lit(0.3) * top)
            .withColumn("medium_end", F.lit(0.7) * top)
            .withColumn("band", F.when(n < F.col("low_end"), F.lit("low"))
                                 .when(n < F.col("medium_end"), F.lit("medium"))
                                 .otherwise(F.lit("high"))))


def threat_map(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """(ip, count, lat, lon): blocked IPs on made-up, stable map coordinates."""
    return (blocklist_detail(logs, rules)
            .select("ip", "count", pseudo_geo("ip").alias("geo"))
            .select("ip", "count", "geo.lat", "geo.lon"))


def rank_offenders(offenders_df: DataFrame, k: int = 100, by=("rule",)) -> DataFrame:
    """(…by, rank, ip, count): the k highest counts per group, numbered 1..k, ties by ip.

    ``row_number`` over the group with a ``rank <= k`` filter lets Spark keep
    only k rows per group in each task before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(F.col("count").desc(), F.col("ip").asc())
    return (offenders_df
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= F.lit(k))
            .select(*by, "rank", "ip", "count"))


def top_offenders(logs: DataFrame, rules=DEFAULT_RULES, k: int = 100) -> DataFrame:
    """(rule, rank, ip, count): the k highest counts of each rule, ties by ip."""
    return rank_offenders(offenders(logs, rules), k)


def intrusion_traffic(logs: DataFrame, rules=INTRUSION_RULES) -> DataFrame:
    """Every 401 or 404 row of an intruding IP, whichever rule flagged it."""
    statuses = sorted({r.status for r in rules})
    return filter_status(logs, statuses).join(to_join(intruder_ips(logs, rules)), "ip", "left_semi")


def scraper_traffic(logs: DataFrame, threshold: int = 30) -> DataFrame:
    """Every 200 row of a scraper IP."""
    scrapers = scraper_ips(logs, threshold).select("ip")
    return filter_status(logs, [200]).join(to_join(scrapers), "ip", "left_semi")


def url_counts(rows: DataFrame) -> DataFrame:
    """(url, count) over non-null urls, smallest count first, ties by url."""
    return (rows.where(F.col("url").isNotNull())
                .groupBy("url").agg(F.count(F.lit(1)).alias("count"))
                .orderBy(F.col("count").asc(), F.col("url").asc()))


def attacked_urls(logs: DataFrame, rules=INTRUSION_RULES) -> DataFrame:
    return url_counts(intrusion_traffic(logs, rules))


def scraped_urls(logs: DataFrame, threshold: int = 30) -> DataFrame:
    return url_counts(scraper_traffic(logs, threshold))


def status_distribution(logs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """(status, label, count, pct) over all traffic; NULL statuses are left out.

    ``labels`` is a (status, label) table; codes it does not name are shown as
    their digits.
    """
    counts = (logs.where(F.col("status").isNotNull())
                  .groupBy("status").agg(F.count(F.lit(1)).alias("count")))
    if labels is None:
        with_label = counts.withColumn("label", status_label("status", DEFAULT_STATUS_LABELS))
    else:
        with_label = (counts.join(labels.select("status", F.col("label").alias("_label")),
                                  "status", "left")
                      .withColumn("label", F.coalesce("_label", F.col("status").cast("string"))))
    total = counts.select(F.sum("count")).scalar()
    return with_label.select("status", "label", "count",
                             share_pct(F.col("count"), total).alias("pct"))


def path_threats(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """(url, requests, attacked, intruder_ips, scraped, scraper_ips) of every attacked or scraped path.

    ``attacked`` counts failed requests of intruders, ``scraped`` successful ones
    of scrapers. Only rows of flagged clients are counted per client.
    """
    intrusion = [r for r in rules if r.name in {i.name for i in INTRUSION_RULES}]
    flag = lambda chosen: reduce(lambda a, b: a | b, [F.col(r.flag_col) for r in chosen], F.lit(False))
    clients = to_join(flagged_ips(logs, rules).select(
        "ip", flag(intrusion).alias("intruder"), flag([r for r in rules if r not in intrusion]).alias("scraper")))
    attacked = F.col("intruder") & F.col("status").isin([r.status for r in intrusion])
    scraped = F.col("scraper") & F.col("status").isin([r.status for r in rules if r not in intrusion])
    with_url = logs.where(F.col("url").isNotNull())
    per_client = with_url.join(clients, "ip").where(attacked | scraped).groupBy("url", "ip").agg(
        F.count_if(attacked).alias("attacked"), F.count_if(scraped).alias("scraped"))
    threats = per_client.groupBy("url").agg(
        F.sum("attacked").alias("attacked"), F.count_if(F.col("attacked") > 0).alias("intruder_ips"),
        F.sum("scraped").alias("scraped"), F.count_if(F.col("scraped") > 0).alias("scraper_ips"))
    requests = with_url.groupBy("url").agg(F.count(F.lit(1)).alias("requests"))
    return threats.join(requests, "url").select(
        "url", "requests", "attacked", "intruder_ips", "scraped", "scraper_ips")


def successful_attacks(logs: DataFrame, threshold: int = 10, exposed=EXPOSED_PATHS) -> DataFrame:
    """(kind, ip, url, succeeded_at, failures): attacks that got through.

    ``guessed_password``: a successful request after more than ``threshold``
    failed logins at the same url since the client's success before it there.
    ``exposed_path``: a successful request for one of the ``exposed`` paths by a
    client with more than ``threshold`` not-found responses. Equal times count
    once, and only clients with enough failures are looked at.
    """
    timed = logs.where(F.col("ip").isNotNull() & F.col("url").isNotNull() & F.col("time").isNotNull())
    failed, ok = F.col("status") == 401, F.col("status") == 200
    pairs = timed.where(failed).groupBy("ip", "url").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > threshold)
    moments = timed.where(failed | ok).join(to_join(pairs.select("ip", "url")), ["ip", "url"], "left_semi").groupBy(
        "ip", "url", "time").agg(F.count_if(failed).alias("failures"), F.max(F.when(ok, F.col("time"))).alias("success"))
    onwards = Window.partitionBy("ip", "url").orderBy("time").rowsBetween(0, Window.unboundedFollowing)
    guessed = (moments.withColumn("succeeded_at", F.first("success", ignorenulls=True).over(onwards))
               .where(F.col("succeeded_at").isNotNull()).groupBy("ip", "url", "succeeded_at")
               .agg(F.sum("failures").alias("failures")).where(F.col("failures") > threshold))
    scanners = to_join(scanner_ips(logs, threshold).withColumnRenamed("count", "failures"))
    opened = timed.where(ok & F.col("url").isin(*exposed)).select("ip", "url", F.col("time").alias("succeeded_at")).distinct()
    columns = ["ip", "url", "succeeded_at", "failures"]
    return guessed.select(F.lit("guessed_password").alias("kind"), *columns).union(
        opened.join(scanners, "ip").select(F.lit("exposed_path").alias("kind"), *columns))
