"""Whole dashboard views computed in one pass over shared intermediate results.

The security view derives its headline numbers, offender lists, map and gauge
from one per-IP rule aggregation, cached because it is small (flagged clients
only); the business view derives its KPIs, conversion rate and funnel from one
aggregation of clean page hits.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.geo import pseudo_geo
from logwarden.functions.metrics import gauge_max, safe_pct
from logwarden.operators import security, traffic
from logwarden.operators.business import DEFAULT_STAGES, SHOP_PAGES, clean_page_hits, page_share
from logwarden.operators.detect import first_rule, flagged_ips
from logwarden.rules import DEFAULT_RULES, INTRUSION_RULES


@dataclass
class View:
    """The tables of one dashboard view and the shared frames cached to build them."""

    tables: dict[str, DataFrame]
    cached: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        """Drop the shared frames from the cache once the tables are written."""
        for df in self.cached:
            df.unpersist()


def security_view(logs: DataFrame, rules=DEFAULT_RULES, labels: DataFrame | None = None,
                  k: int = 100) -> View:
    """Every table of the security dashboard; the flagged clients are computed once."""
    flagged = flagged_ips(logs, rules).persist()
    names = {r.name for r in rules}
    total = logs.select(F.count(F.lit(1))).scalar()
    n = F.count(F.lit(1))
    kpis = flagged.agg(
        (F.count_if("is_brute_force") if "brute_force" in names else F.lit(0)).alias("brute_force_ips"),
        (F.count_if("is_scanner") if "scanner" in names else F.lit(0)).alias("scanner_ips"),
        n.alias("blocked_ips")).select(total.alias("total_requests"), "*")
    top = gauge_max(F.col("blocked_ips"))
    gauge = (kpis.select("blocked_ips", top.alias("gauge_max"))
             .withColumn("low_end", F.lit(0.3) * F.col("gauge_max"))
             .withColumn("medium_end", F.lit(0.7) * F.col("gauge_max"))
             .withColumn("band", F.when(F.col("blocked_ips") < F.col("low_end"), "low")
                                  .when(F.col("blocked_ips") < F.col("medium_end"), "medium")
                                  .otherwise("high")))
    detail = flagged.select("ip", first_rule(rules).alias("f")).select("ip", "f.rule", "f.count")
    threat = detail.select("ip", "count", pseudo_geo("ip").alias("g")).select(
        "ip", "count", "g.lat", "g.lon")
    long = flagged.select("ip", F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.col(r.count_col).alias("count"),
                 F.col(r.flag_col).alias("hit")) for r in rules])).alias("o")).where("o.hit")
    w = Window.partitionBy("rule").orderBy(F.col("count").desc(), F.col("ip").asc())
    offenders = (long.select("ip", "o.rule", "o.count")
                 .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                 .select("rule", "rank", "ip", "count"))
    return View({
        "kpis": kpis,
        "risk_gauge": gauge,
        "threat_map": threat,
        "top_offenders": offenders,
        "traffic_trend": traffic.traffic_trend(logs),
        "status_distribution": security.status_distribution(logs, labels),
        "attacked_urls": security.attacked_urls(logs, INTRUSION_RULES),
    }, [flagged])


def business_view(logs: DataFrame, rules=DEFAULT_RULES, stages=DEFAULT_STAGES) -> View:
    """KPIs with conversion rate, funnel and page share; page hits come from one aggregation."""
    stages = sorted(stages)
    pages = list(SHOP_PAGES) + [(f"stage_{i}", url) for i, (_, _, url) in enumerate(stages)]
    hits = clean_page_hits(logs, pages, rules).persist()
    summary = hits.select(*[name for name, _ in SHOP_PAGES]).withColumn(
        "cvr_pct", safe_pct("checkouts", "home_visits"))
    funnel = hits.select(F.inline(F.array(*[
        F.struct(F.lit(step).cast("bigint").alias("step"), F.lit(stage).alias("stage"),
                 F.lit(url).alias("url"),
                 F.when(F.col(f"stage_{i}") > 0, F.col(f"stage_{i}")).alias("count"))
        for i, (step, stage, url) in enumerate(stages)])))
    return View({"summary": summary, "conversion_funnel": funnel,
                 "page_share": page_share(logs, rules)}, [hits])
