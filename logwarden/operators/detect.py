"""Threshold detection of abusive clients.

Every detection result comes from one per-IP aggregation: the log is filtered
to the statuses the rules read, grouped by ``ip`` with one conditional count
per rule, and compared with the thresholds. Spark combines counts on the map
side before the shuffle, so a client that sends a third of all requests still
reaches the reducers as a single partial row per input partition.

Rows with a NULL ip are never flagged; identical rows all count; IPs are
compared as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.rules import DEFAULT_RULES, INTRUSION_RULES, rules_array

# Most clients, and most text in their addresses, that are sent to every executor for a join.
MAX_BROADCAST_ROWS, MAX_BROADCAST_BYTES = 500_000, 32 << 20


def _statuses(rules) -> list[int]:
    return sorted({r.status for r in rules})


def _any(columns):
    out = columns[0]
    for c in columns[1:]:
        out = out | c
    return out


def status_offenders(logs: DataFrame, status: int, threshold: int) -> DataFrame:
    """(ip, count): non-null IPs with more than ``threshold`` rows of ``status``."""
    return (logs.where((F.col("status") == F.lit(status)) & F.col("ip").isNotNull())
                .groupBy("ip").agg(F.count(F.lit(1)).alias("count"))
                .where(F.col("count") > F.lit(threshold)))


def brute_force_ips(logs: DataFrame, threshold: int = 10) -> DataFrame:
    """Password guessers: IPs with more than ``threshold`` 401 responses."""
    return status_offenders(logs, 401, threshold)


def scanner_ips(logs: DataFrame, threshold: int = 10) -> DataFrame:
    """Vulnerability scanners: IPs with more than ``threshold`` 404 responses."""
    return status_offenders(logs, 404, threshold)


def scraper_ips(logs: DataFrame, threshold: int = 30) -> DataFrame:
    """Scrapers: IPs with more than ``threshold`` 200 responses."""
    return status_offenders(logs, 200, threshold)


def rule_counts(logs: DataFrame, rules=DEFAULT_RULES, extra_aggs=(),
                keep_null_ip: bool = False, all_statuses: bool = False,
                also_statuses=()) -> DataFrame:
    """One row per IP with ``n_<rule>`` counts and ``is_<rule>`` flags plus ``is_blocked``.

    Only rows with a status some rule reads (plus ``also_statuses``) are
    scanned, unless ``all_statuses`` is set. ``extra_aggs`` are added to the
    same aggregation, so KPIs that depend on the flags need no join. The
    NULL-ip group, kept on request, is never flagged.
    """
    rows = logs
    if not all_statuses:
        wanted = sorted(set(_statuses(rules)) | {int(s) for s in also_statuses})
        rows = rows.where(F.col("status").isin(wanted))
    if not keep_null_ip:
        rows = rows.where(F.col("ip").isNotNull())
    counts = rows.groupBy("ip").agg(
        *[F.count_if(F.col("status") == F.lit(r.status)).alias(r.count_col) for r in rules],
        *extra_aggs)
    not_null = F.col("ip").isNotNull()
    flags = {r.flag_col: not_null & r.flag() for r in rules}
    counts = counts.withColumns(flags)
    return counts.withColumn("is_blocked", _any([F.col(c) for c in flags]))


def flagged_ips(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Per-rule counts and flags of the IPs that at least one rule flags."""
    return rule_counts(logs, rules).where(F.col("is_blocked"))


def blocklist(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """(ip): every client some rule flags."""
    return flagged_ips(logs, rules).select("ip")


def to_join(clients: DataFrame, key: str = "ip") -> DataFrame:
    """The same clients, ready to be joined with the log on ``ip`` or another ``key`` of text.

    They are stored and measured first. A list within
    ``MAX_BROADCAST_ROWS`` and ``MAX_BROADCAST_BYTES`` is broadcast, so the log is filtered where it is
    read, without a shuffle. For a longer list both sides shuffle, and adaptive
    execution splits a client with very many rows. It can't do so if the join
    reuses the shuffle of the aggregate that found the clients, so the key is
    computed anew.
    """
    stored = clients.checkpoint()
    rows, size = stored.agg(F.count(F.lit(1)), F.sum(F.octet_length(key))).first()
    if rows <= MAX_BROADCAST_ROWS and (size or 0) <= MAX_BROADCAST_BYTES:
        return F.broadcast(stored)
    return stored.withColumn(key, F.concat(key, F.lit("")))


def intruder_ips(logs: DataFrame, rules=INTRUSION_RULES) -> DataFrame:
    """(ip): clients flagged for password guessing or scanning (scrapers left out)."""
    return blocklist(logs, rules)


def first_rule(rules) -> "F.Column":
    """struct<rule, count> of the first flagging rule in priority order."""
    ordered = sorted(rules, key=lambda r: (r.priority, r.name))
    return F.coalesce(*[
        F.when(F.col(r.flag_col), F.struct(F.lit(r.name).alias("rule"),
                                           F.col(r.count_col).alias("count")))
        for r in ordered])


def blocklist_detail(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """(ip, rule, count): each blocked IP with its first rule and that rule's count."""
    return (flagged_ips(logs, rules)
            .select("ip", first_rule(rules).alias("first"))
            .select("ip", "first.rule", "first.count"))


def blocked_ip_count(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """(blocked_ips): exact number of distinct flagged IPs; 0 on an empty log."""
    return flagged_ips(logs, rules).agg(F.count(F.lit(1)).alias("blocked_ips"))


def offenders(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """(ip, rule, count) for every flagged (ip, rule) pair, in long form.

    Aggregates per (ip, status) first, then attaches the rules reading that
    status, so several rules may share a status.
    """
    per_status = (logs.where(F.col("ip").isNotNull() & F.col("status").isin(_statuses(rules)))
                      .groupBy("ip", "status").agg(F.count(F.lit(1)).alias("count")))
    matched = per_status.select(
        "ip", "count",
        F.explode(F.filter(rules_array(rules), lambda r: r["status"] == F.col("status"))).alias("r"))
    return (matched.where(F.col("count") > F.col("r.threshold"))
                   .select("ip", F.col("r.rule").alias("rule"), "count"))


def rule_overlap(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """How many blocked IPs carry each combination of rule flags."""
    flags = [r.flag_col for r in rules]
    return flagged_ips(logs, rules).groupBy(*flags).agg(F.count(F.lit(1)).alias("ips"))


def ip_profile(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """One behaviour row per IP (and one for NULL ip): counts by status and rule flags."""
    status = F.col("status")
    extra = [
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status == 200).alias("ok_200"),
        F.count_if(status == 401).alias("auth_401"),
        F.count_if(status == 404).alias("notfound_404"),
        F.count_if(status.between(500, 599)).alias("server_5xx"),
        F.count_if(status.isNull()).alias("no_status"),
    ]
    prof = rule_counts(logs, rules, extra_aggs=extra, keep_null_ip=True, all_statuses=True)
    return prof.select("ip", "requests", "ok_200", "auth_401", "notfound_404", "server_5xx",
                       "no_status", *[r.flag_col for r in rules], "is_blocked")
