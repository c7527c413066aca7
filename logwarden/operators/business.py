"""The business view: shop metrics over clean traffic.

Clean traffic is every status-200 row whose client no rule flags, judged over
all history, so a client that becomes blocked loses its earlier rows too.
Metrics over a fixed set of pages come from one aggregation by ``ip`` that
carries both the rule counts and the page hits, so no join with the log is
needed. Open-ended groupings (every url, every day) anti-join the rows with
the blocklist; adaptive execution broadcasts the blocklist once it has
measured it, or falls back to a skew-aware sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.metrics import safe_pct, share_pct
from logwarden.functions.time import utc_date
from logwarden.operators.detect import blocklist, rule_counts, to_join
from logwarden.operators.windows import detection_times
from logwarden.rules import DEFAULT_RULES

SHOP_PAGES = (("home_visits", "/home"), ("product_views", "/products"),
              ("cart_adds", "/cart"), ("checkouts", "/checkout"))
DEFAULT_STAGES = ((1, "Home", "/home"), (2, "Products", "/products"),
                  (3, "Cart", "/cart"), (4, "Checkout", "/checkout"))
OK = 200


def clean_traffic(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Status-200 rows whose ip is NULL or not blocked, all columns, copies kept."""
    ok = logs.where(F.col("status") == F.lit(OK))
    return ok.join(to_join(blocklist(logs, rules)), "ip", "left_anti").select(*logs.columns)


def clean_page_hits(logs: DataFrame, pages, rules=DEFAULT_RULES) -> DataFrame:
    """One row with the clean hit count of each (name, url) page, 0 when none."""
    hits = [F.count_if((F.col("status") == F.lit(OK)) & (F.col("url") == F.lit(url))).alias(name)
            for name, url in pages]
    per_ip = rule_counts(logs, rules, extra_aggs=hits, keep_null_ip=True, also_statuses=[OK])
    return (per_ip.where(~F.col("is_blocked"))
                  .agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
                         for name, _ in pages]))


def business_kpis(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """(home_visits, product_views, cart_adds, checkouts): clean hits on the shop pages."""
    return clean_page_hits(logs, SHOP_PAGES, rules)


def conversion_rate(logs: DataFrame, rules=DEFAULT_RULES, entry: str = "/home",
                    goal: str = "/checkout") -> DataFrame:
    """(visits, sales, cvr_pct): clean goal hits as a percentage of clean entry hits."""
    hits = clean_page_hits(logs, (("visits", entry), ("sales", goal)), rules)
    return hits.withColumn("cvr_pct", safe_pct("sales", "visits"))


def business_summary(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """The four page KPIs and the home-to-checkout conversion rate in one row."""
    return business_kpis(logs, rules).withColumn("cvr_pct", safe_pct("checkouts", "home_visits"))


def conversion_funnel(logs: DataFrame, stages=DEFAULT_STAGES, rules=DEFAULT_RULES) -> DataFrame:
    """(step, stage, url, count): clean hits per funnel stage in step order.

    Hits, not users: a later stage may be larger. A stage without hits keeps
    its row with a NULL count.
    """
    stages = sorted(stages)
    pages = [(f"stage_{i}", url) for i, (_, _, url) in enumerate(stages)]
    hits = clean_page_hits(logs, pages, rules)
    rows = F.array(*[
        F.struct(F.lit(step).cast("bigint").alias("step"), F.lit(stage).alias("stage"),
                 F.lit(url).alias("url"),
                 F.when(F.col(f"stage_{i}") > 0, F.col(f"stage_{i}")).alias("count"))
        for i, (step, stage, url) in enumerate(stages)])
    return hits.select(F.inline(rows))


def align_stages(url_counts: DataFrame, stages: DataFrame) -> DataFrame:
    """(step, stage, url, count): counts aligned to an ordered stage list.

    Every stage keeps its row; a stage whose url has no count gets NULL. Both
    inputs are small (a stage list and per-url counts), and the stage list is
    the preserved side of the join.
    """
    counts = url_counts.select("url", F.col("count").alias("_count"))
    return (stages.select("step", "stage", "url").join(counts, "url", "left")
            .select("step", "stage", "url", F.col("_count").alias("count"))
            .orderBy("step"))


def page_share(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """(url, count, pct): clean hits per url, as a share of clean rows with a url."""
    counts = (clean_traffic(logs, rules).where(F.col("url").isNotNull())
              .groupBy("url").agg(F.count(F.lit(1)).alias("count")))
    total = counts.select(F.sum("count")).scalar()
    return counts.withColumn("pct", share_pct(F.col("count"), total))


def daily_conversion(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Clean page hits and conversion rate per UTC day; blocking uses all history."""
    # The blocklist comes from the whole log, not only from the timed rows.
    ok = logs.where((F.col("status") == F.lit(OK)) & F.col("time").isNotNull())
    clean = ok.join(to_join(blocklist(logs, rules)), "ip", "left_anti")
    day = (clean.groupBy(utc_date("time").alias("day"))
           .agg(*[F.count_if(F.col("url") == F.lit(url)).alias(name) for name, url in SHOP_PAGES]))
    return day.withColumn("cvr_pct", safe_pct("checkouts", "home_visits"))


def conversion_restatement(logs: DataFrame, rules=DEFAULT_RULES, entry: str = "/home",
                           goal: str = "/checkout") -> DataFrame:
    """Each UTC day's conversion as known when the day ended (``first_…``) and as known now (``current_…``).

    (day, first_visits, first_sales, first_cvr_pct, current_visits,
    current_sales, current_cvr_pct) for every day with successful requests.
    The first figures leave out rows stored after the day and clients whose
    rows gave reason to block them only later. One pass finds when each client
    was detected, which answers for all days at once.
    """
    detected = to_join(detection_times(logs, rules).select("ip", "detected_at"))
    ok = logs.where((F.col("status") == F.lit(OK)) & F.col("time").isNotNull()).select("ip", "url", "time", "ingested_at")
    day = utc_date("time")
    midnight = F.timestamp_seconds((F.unix_date(day) + F.lit(1)).cast("bigint") * F.lit(86400))
    rows = ok.join(detected, "ip", "left").withColumns({"day": day, "midnight": midnight})
    now = F.col("detected_at").isNull()
    then = (F.col("ingested_at") < F.col("midnight")) & (now | (F.col("detected_at") >= F.col("midnight")))
    hits = lambda known, url: F.count_if(known & (F.col("url") == F.lit(url)))
    days = rows.groupBy("day").agg(
        hits(then, entry).alias("first_visits"), hits(then, goal).alias("first_sales"),
        hits(now, entry).alias("current_visits"), hits(now, goal).alias("current_sales"))
    return days.select("day", "first_visits", "first_sales", safe_pct("first_sales", "first_visits").alias("first_cvr_pct"),
                       "current_visits", "current_sales",
                       safe_pct("current_sales", "current_visits").alias("current_cvr_pct"))
