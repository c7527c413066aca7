"""Detection inside time windows, as opposed to over all history.

Counts are pre-aggregated per (ip, status, time slot) before any window is
formed, so a sliding window multiplies distinct slots, never raw rows, and a
hot client is collapsed on the map side.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.time import MICROS, floor_minute, floor_time, seconds_between, utc_date
from logwarden.operators.detect import blocklist_detail, to_join
from logwarden.rules import DEFAULT_RULES, matching_rules


def _rule_rows(logs: DataFrame, rules) -> DataFrame:
    statuses = sorted({r.status for r in rules})
    return logs.where(F.col("ip").isNotNull() & F.col("status").isin(statuses))


def flagged_pairs(logs: DataFrame, rules) -> DataFrame:
    """(ip, status) pairs whose all-history count exceeds the lowest threshold for that status.

    A window never holds more rows than all history, so only these pairs can
    exceed a threshold inside a window. The set is small (offenders only);
    joining with it first keeps ordinary clients out of the window fan-out.
    """
    lowest = {}
    for r in rules:
        lowest[r.status] = min(r.threshold, lowest.get(r.status, r.threshold))
    limit = F.lit(None).cast("bigint")
    for status, threshold in lowest.items():
        limit = F.when(F.col("status") == F.lit(status), F.lit(threshold)).otherwise(limit)
    counts = _rule_rows(logs, rules).groupBy("ip", "status").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > limit).select("ip", "status")


def _candidate_rows(logs: DataFrame, rules) -> DataFrame:
    return _rule_rows(logs, rules).join(to_join(flagged_pairs(logs, rules)), ["ip", "status"], "left_semi")


def _attach_rules(counts: DataFrame, rules) -> DataFrame:
    """Explode each (…, status, count) row into one row per rule reading that status."""
    return counts.withColumn("r", F.explode(matching_rules(rules, F.col("status"))))


def tumbling_offenders(logs: DataFrame, rules=DEFAULT_RULES, size: int = 60) -> DataFrame:
    """(window_start, window_end, ip, rule, count) over fixed, epoch-aligned windows."""
    rows = _candidate_rows(logs, rules).where(F.col("time").isNotNull())
    counts = (rows.groupBy(floor_time("time", size).alias("window_start"), "ip", "status")
                  .agg(F.count(F.lit(1)).alias("count")))
    return (_attach_rules(counts, rules)
            .where(F.col("count") > F.col("r.threshold"))
            .select("window_start",
                    (F.col("window_start") + F.make_dt_interval(secs=F.lit(size))).alias("window_end"),
                    "ip", F.col("r.rule").alias("rule"), "count"))


def sliding_offenders(logs: DataFrame, rules=DEFAULT_RULES, size: int = 60,
                      slide: int = 3) -> DataFrame:
    """As ``tumbling_offenders`` over windows of ``size`` seconds starting every ``slide``.

    A window [k*slide, k*slide + size) is a union of slots of width
    gcd(size, slide); rows are counted per slot, and each slot count is then
    added to the size/slide windows that contain it.
    """
    if size <= 0 or slide <= 0:
        raise ValueError("size and slide must be positive")
    g = math.gcd(size, slide)
    rows = _candidate_rows(logs, rules).where(F.col("time").isNotNull())
    slot = F.floor(F.unix_micros("time") / F.lit(g * MICROS)).cast("bigint")
    slots = rows.groupBy("ip", "status", slot.alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    s = F.col("slot")
    # Window k holds slot s iff k*slide <= s*g and (s+1)*g <= k*slide + size.
    k_lo = F.ceil(((s + F.lit(1)) * F.lit(g) - F.lit(size)) / F.lit(slide)).cast("bigint")
    k_hi = F.floor(s * F.lit(g) / F.lit(slide)).cast("bigint")
    expanded = slots.withColumn("k", F.explode(F.sequence(k_lo, k_hi)))
    counts = expanded.groupBy("ip", "status", "k").agg(F.sum("n").alias("count"))
    start = F.timestamp_micros(F.col("k") * F.lit(slide * MICROS))
    return (_attach_rules(counts, rules)
            .where(F.col("count") > F.col("r.threshold"))
            .select(start.alias("window_start"),
                    (start + F.make_dt_interval(secs=F.lit(size))).alias("window_end"),
                    "ip", F.col("r.rule").alias("rule"), "count"))


def peak_counts(logs: DataFrame, rules=DEFAULT_RULES, size: int = 60,
                only_flagged: bool = False) -> DataFrame:
    """(ip, rule, total_count, peak_count) per non-null ip and rule.

    total_count covers all rows of the rule's status, timeless ones included;
    peak_count is the busiest fixed window (NULL when no row has a time).
    ``only_flagged`` limits the work to pairs over a threshold in all history.
    """
    rows = _candidate_rows(logs, rules) if only_flagged else _rule_rows(logs, rules)
    bucket = F.when(F.col("time").isNotNull(), floor_time("time", size))
    per_window = rows.groupBy("ip", "status", bucket.alias("w")).agg(F.count(F.lit(1)).alias("n"))
    per_ip = (per_window.groupBy("ip", "status")
              .agg(F.sum("n").alias("total_count"),
                   F.max(F.when(F.col("w").isNotNull(), F.col("n"))).alias("peak_count")))
    return (_attach_rules(per_ip, rules)
            .select("ip", F.col("r.rule").alias("rule"), "total_count", "peak_count",
                    F.col("r.threshold").alias("threshold")))


def peak_window_counts(logs: DataFrame, rules=DEFAULT_RULES, size: int = 60) -> DataFrame:
    """Busiest window and total per (ip, rule) with at least one timed row."""
    return (peak_counts(logs, rules, size).where(F.col("peak_count").isNotNull())
            .select("ip", "rule", "total_count", "peak_count"))


def low_and_slow_ips(logs: DataFrame, rules=DEFAULT_RULES, size: int = 60) -> DataFrame:
    """(ip, rule, count, peak_minute_count): flagged over all history, never in one window."""
    peaks = peak_counts(logs, rules, size, only_flagged=True).withColumn(
        "peak_minute_count", F.coalesce("peak_count", F.lit(0)).cast("bigint"))
    return (peaks.where((F.col("total_count") > F.col("threshold"))
                        & (F.col("peak_minute_count") <= F.col("threshold")))
            .select("ip", "rule", F.col("total_count").alias("count"), "peak_minute_count"))


def offender_timeline(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """(ip, rule, requests, first_seen, last_seen, active_minutes) per blocked IP.

    The blocked IPs are found first; only their rows are then reduced to one
    row per (ip, minute) and one per ip, so ordinary traffic is never shuffled
    a second time.
    """
    # Found and stored once, for the semi join and the final join.
    detail = to_join(blocklist_detail(logs, rules).select("ip", "rule"))
    rows = logs.join(detail, "ip", "left_semi")
    minute = F.when(F.col("time").isNotNull(), floor_minute("time"))
    per_minute = (rows.groupBy("ip", minute.alias("m"))
                  .agg(F.count(F.lit(1)).alias("requests"),
                       F.min("time").alias("first_seen"), F.max("time").alias("last_seen")))
    per_ip = (per_minute.groupBy("ip")
              .agg(F.sum("requests").alias("requests"),
                   F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                   F.count("m").alias("active_minutes")))
    return (per_ip.join(detail, "ip")
            .select("ip", "rule", "requests", "first_seen", "last_seen", "active_minutes"))


def crossing_rows(logs: DataFrame, rules=DEFAULT_RULES, order: str = "time") -> DataFrame:
    """(ip, rule, priority, crossed_at): when each offender's count first passed its threshold.

    That is the (threshold + 1)-th earliest value of ``order`` among the rows of
    the (ip, rule): ``time`` for when it happened, ``ingested_at`` for when it
    could be known. Rows with equal values count together. Only offending pairs
    are read, and ``row_number() <= k`` lets Spark keep at most k rows per pair
    in each task before the shuffle.
    """
    k_max = max(r.threshold for r in rules) + 1
    rows = (_candidate_rows(logs, rules).where(F.col(order).isNotNull())
            .withColumn("r", F.explode(matching_rules(rules, F.col("status"))))
            .select("ip", "r.rule", "r.priority", "r.threshold", F.col(order).alias("crossed_at")))
    w = Window.partitionBy("ip", "rule").orderBy("crossed_at")
    ranked = rows.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= F.lit(k_max))
    return ranked.where("rn = threshold + 1").select("ip", "rule", "priority", "crossed_at")


def detection_times(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """(ip, rule, detected_at): when the stored log first gave reason to block each client, and by which rule.

    Of several rules exceeded at that moment, the one with the smallest priority is named.
    """
    first = F.min(F.struct("crossed_at", "priority", "rule")).alias("first")
    return crossing_rows(logs, rules, "ingested_at").groupBy("ip").agg(first).select(
        "ip", "first.rule", F.col("first.crossed_at").alias("detected_at"))


def blocking_impact(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """How fast each offender was detected, and what blocking from then on would have stopped.

    (ip, rule, first_hit_at, detected_at, detect_sec, requests_before,
    requests_after): ``first_hit_at`` is the earliest time among the rule's rows
    stored by ``detected_at``. The requests, of any status, are split by when
    they were stored, and add up to all of the client's rows.
    """
    found = detection_times(logs, rules)
    status = F.create_map(*[x for r in rules for x in (F.lit(r.name), F.lit(r.status))])
    found = to_join(found.withColumn("rule_status", F.element_at(status, F.col("rule"))))
    known = F.col("ingested_at") <= F.col("detected_at")
    hits = F.when(known & (F.col("status") == F.col("rule_status")), F.col("time"))
    return (logs.select("ip", "status", "time", "ingested_at").join(found, "ip")
            .groupBy("ip", "rule", "detected_at")
            .agg(F.min(hits).alias("first_hit_at"), F.count_if(known).alias("requests_before"),
                 F.count_if(F.coalesce(~known, F.lit(True))).alias("requests_after"))
            .select("ip", "rule", "first_hit_at", "detected_at",
                    seconds_between("first_hit_at", "detected_at").alias("detect_sec"),
                    "requests_before", "requests_after"))


def new_offenders_per_day(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """(day, rule, new_offenders): clients whose count first crossed a threshold that UTC day."""
    return (crossing_rows(logs, rules)
            .groupBy(utc_date("crossed_at").alias("day"), "rule")
            .agg(F.count(F.lit(1)).alias("new_offenders")))
