"""Approximate aggregates for very large logs, built on Spark's mergeable sketches.

* Distinct clients per hour: an HLL sketch per hour (``hll_sketch_agg``). For
  small hours the sketch still lists its items exactly, so estimates below a
  few hundred are exact; above that the relative error is about 0.8% at
  lgConfigK = 14. Sketches merge (``hll_union_agg``), so hourly figures can be
  rolled up or maintained per micro-batch.
* Heavy clients: a frequent-items sketch (``approx_top_k``) tracks a bounded
  number of items, so the memory is fixed however many clients there are.
  With ``tracked`` items its count error is at most about 3.5 / tracked of the
  rows; the report keeps clients whose estimate reaches the midpoint between
  the two share bounds, which no error within that bound can move across.
* Delay quantiles: a KLL sketch (``kll_sketch_agg_double``) whose rank error is
  about 0.2% at k = 2000.

Sketches are merged in two levels. A global aggregate would merge one partial
sketch per input split in a single task, which on a very large log means
hundreds of thousands of merges in one place. Instead the first level groups
rows by their input split (``spark_partition_id() % MERGE_GROUPS``), so each
split contributes one partial sketch to one group and the groups merge in
parallel; the second level merges at most ``MERGE_GROUPS`` sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.time import floor_hour, seconds_between

HLL_LG_K = 14
KLL_K = 2000
MERGE_GROUPS = 1024


def _split_group():
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("split_group")


def approx_distinct_ips_per_hour(logs: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """(hour, requests, distinct_ips_est) per UTC hour with timed rows."""
    partial = (logs.where(F.col("time").isNotNull())
               .groupBy(floor_hour("time").alias("hour"), _split_group())
               .agg(F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("ip", lg_k).alias("s")))
    return partial.groupBy("hour").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.hll_sketch_estimate(F.hll_union_agg("s")).alias("distinct_ips_est"))


def approx_top_talkers(logs: DataFrame, report_share: float = 0.01, floor_share: float = 0.005,
                       tracked: int = 10_000) -> DataFrame:
    """(ip, est_requests): clients holding at least about ``report_share`` of the rows.

    Every client with a true share of at least ``report_share`` is reported,
    none below ``floor_share``; estimates are within 3.5 / ``tracked`` of N.
    """
    cut = (report_share + floor_share) / 2
    max_reported = int(1 / cut) + 1
    rows = logs.where(F.col("ip").isNotNull())
    partial = rows.groupBy(_split_group()).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k_accumulate(ip, {int(tracked)})").alias("s"))
    # One group, not a global aggregate: with no rows there is no group to merge.
    summary = (partial.groupBy(F.lit(1).alias("one"))
               .agg(F.sum("n").alias("n"), F.expr("approx_top_k_combine(s)").alias("c"))
               .select("n", F.expr(f"approx_top_k_estimate(c, {max_reported})").alias("top")))
    items = summary.select("n", F.explode("top").alias("t"))
    return (items.where(F.col("t.count") >= F.lit(cut) * F.col("n"))
            .select(F.col("t.item").alias("ip"), F.col("t.count").cast("bigint").alias("est_requests")))


def approx_delay_quantiles(lake: DataFrame, k: int = KLL_K) -> DataFrame:
    """(rows, p50_sec, p90_sec, p99_sec, max_sec) of event-to-lake delay."""
    delay = seconds_between("time", "ingested_at")
    timed = lake.where(F.col("time").isNotNull()).select(delay.alias("d"))
    partial = timed.groupBy(_split_group()).agg(
        F.count(F.lit(1)).alias("n"), F.max("d").alias("mx"),
        F.expr(f"kll_sketch_agg_double(d, {int(k)})").alias("s"))
    merged = partial.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                         F.max("mx").alias("max_sec"),
                         F.expr("kll_merge_agg_double(s)").alias("m"))

    def quantile(q: float):
        # With no timed rows the merged sketch is empty and has no quantiles.
        return F.when(F.col("rows") > 0, F.expr(f"kll_sketch_get_quantile_double(m, {q})"))
    return merged.select("rows", quantile(0.5).alias("p50_sec"), quantile(0.9).alias("p90_sec"),
                         quantile(0.99).alias("p99_sec"), "max_sec")
