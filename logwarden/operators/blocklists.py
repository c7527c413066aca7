"""The stored blocklist: comparing it with the current offenders and merging them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.operators.detect import blocklist, offenders
from logwarden.rules import DEFAULT_RULES


def blocklist_diff(logs: DataFrame, stored: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """(ip, change): 'new' (only current), 'kept' (both) or 'dropped' (only stored)."""
    current = blocklist(logs, rules).withColumn("in_current", F.lit(True))
    kept = stored.select("ip").distinct().withColumn("in_stored", F.lit(True))
    both = current.join(kept, "ip", "full_outer")
    return both.select(
        "ip",
        F.when(F.col("in_stored").isNull(), F.lit("new"))
         .when(F.col("in_current").isNull(), F.lit("dropped"))
         .otherwise(F.lit("kept")).alias("change"))


def blocklist_upsert(logs: DataFrame, stored: DataFrame, run_at, rules=DEFAULT_RULES) -> DataFrame:
    """Merge current offenders into the stored blocklist, one row per (ip, rule).

    A current offender gets its count as ``hits`` and ``run_at`` as its last
    alert, keeping the earliest stored first alert; a stored-only pair keeps
    its history. A NULL rule (a manual entry) is a key of its own. Repeated
    stored rows collapse, and rerunning with the same inputs and ``run_at``
    gives the same table.
    """
    run_at = F.lit(run_at) if not isinstance(run_at, F.Column) else run_at
    history = (stored.groupBy("ip", "rule")
               .agg(F.max("hits").alias("s_hits"),
                    F.min("first_alert_at").alias("s_first"),
                    F.max("last_alert_at").alias("s_last"),
                    F.max(F.col("source") == F.lit("manual")).alias("s_manual")))
    current = offenders(logs, rules).withColumn("is_current", F.lit(True))
    merged = history.join(current, ["ip", "rule"], "full_outer")
    cur = F.coalesce(F.col("is_current"), F.lit(False))
    return merged.select(
        "ip", "rule",
        F.when(cur, F.col("count")).otherwise(F.col("s_hits")).alias("hits"),
        F.when(cur, F.coalesce("s_first", run_at)).otherwise(F.col("s_first")).alias("first_alert_at"),
        F.when(cur, run_at).otherwise(F.col("s_last")).alias("last_alert_at"),
        F.when(F.coalesce("s_manual", F.lit(False)), F.lit("manual")).otherwise(F.lit("auto"))
         .alias("source"))


def store_blocklist(spark, merged: DataFrame, root: str) -> int:
    """Replace the stored blocklist with ``merged`` in one commit; returns the version.

    The table is written under a new version and committed by a single
    manifest row, so readers see either the old or the new blocklist.
    """
    from logwarden.sources.published import publish_tables
    return publish_tables(spark, {"blocklist": merged}, root)
