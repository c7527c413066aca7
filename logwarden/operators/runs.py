"""Runs of activity: rows of one key that follow each other without a longer gap.

Rows are first counted per key and slot, where a slot is as long as the gap: two
rows of one slot are always in one run. Only slots are then put in order, so a
client with very many rows costs as much as one that is active in as many slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.metrics import share_pct
from logwarden.functions.time import MICROS
from logwarden.operators.business import DEFAULT_STAGES, clean_traffic
from logwarden.operators.detect import to_join
from logwarden.operators.windows import _attach_rules, _candidate_rows
from logwarden.rules import DEFAULT_RULES

MAX_STAGES = 62


def slot_of(gap: int) -> Column:
    """The number of the slot of ``gap`` seconds that holds ``time``."""
    return F.floor(F.unix_micros("time") / F.lit(gap * MICROS)).cast("bigint")


def join_slots(slots: DataFrame, keys, gap: int) -> DataFrame:
    """Adds ``started_at``, the start of the slot's run, to slots with ``first, last`` (earliest, latest time).

    A run goes on while the next row comes at most ``gap`` seconds later.
    """
    order = Window.partitionBy(*keys).orderBy("first")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    starts = slots.withColumn("start", F.when(F.coalesce(pause > gap * MICROS, F.lit(True)), F.col("first")))
    return starts.withColumn("started_at", F.last("start", ignorenulls=True).over(order)).drop("start")


def attack_incidents(logs: DataFrame, rules=DEFAULT_RULES, gap: int = 300) -> DataFrame:
    """(ip, rule, started_at, ended_at, requests, urls): runs of hostile requests with more rows than the threshold.

    A run holds a client's timed rows with the rule's status, each at most
    ``gap`` seconds after the one before. ``urls`` counts its distinct paths.
    """
    keys = ["ip", "status"]
    timed = _candidate_rows(logs, rules).where(F.col("time").isNotNull()).withColumn("slot", slot_of(gap))
    slots = join_slots(timed.groupBy(*keys, "slot").agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("n")), keys, gap)
    runs = slots.groupBy(*keys, "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("n").alias("count"), F.collect_list("slot").alias("slots"))
    incidents = (_attach_rules(runs, rules).where(F.col("count") > F.col("r.threshold"))
                 .select(*keys, "r.rule", "started_at", "ended_at", F.col("count").alias("requests"), "slots"))
    incidents = to_join(incidents)
    # Paths are looked up for the slots of incidents only. They differ in slot, so a hot client's rows spread.
    places = to_join(incidents.select(*keys, "started_at", F.explode("slots").alias("slot")).distinct())
    paths = (timed.where(F.col("url").isNotNull()).join(places, [*keys, "slot"])
             .groupBy(*keys, "started_at", "url").agg(F.lit(1).alias("one"))
             .groupBy(*keys, "started_at").agg(F.count(F.lit(1)).alias("urls")))
    return incidents.join(paths, [*keys, "started_at"], "left").select(
        "ip", "rule", "started_at", "ended_at", "requests", F.coalesce("urls", F.lit(0)).cast("bigint").alias("urls"))


def visit_funnel(logs: DataFrame, stages=DEFAULT_STAGES, rules=DEFAULT_RULES, gap: int = 1800) -> DataFrame:
    """(step, stage, url, visits, pct): clean visits that pass all funnel pages up to each one, in order.

    A visit holds the clean rows of one client, each at most ``gap`` seconds
    after the one before. It reaches a stage when it has rows for every page up
    to it, at times that never decrease. ``pct`` is the share of the visits that
    reach the first stage.

    Pages seen at the same time are taken in order of their stages. How far a
    slot takes a visit is worked out for every stage the visit may have reached
    before, so the slots of a visit only need to be chained.
    """
    stages = sorted(stages)
    if len(stages) > MAX_STAGES:
        raise ValueError(f"a funnel may have at most {MAX_STAGES} stages")
    clean = clean_traffic(logs, rules).where(F.col("ip").isNotNull() & F.col("time").isNotNull())
    stages_of: dict[str, list[int]] = {}
    for i, (_, _, url) in enumerate(stages):
        stages_of.setdefault(url, []).append(i)
    seen = []
    for nth in range(max(map(len, stages_of.values()))):  # more than once only if a page stands for several stages
        stage = F.coalesce(*[F.when(F.col("url") == F.lit(url), F.lit(found[nth]))
                             for url, found in stages_of.items() if nth < len(found)])
        seen.append(F.collect_set(F.when(stage.isNotNull(), F.struct("time", stage.alias("stage")))))
    slots = clean.groupBy("ip", slot_of(gap).alias("slot")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.sort_array(F.concat(*seen)).alias("seen"))

    before = F.array(*[F.lit(i) for i in range(len(stages) + 1)])
    slots = slots.select("ip", "first", "last", F.aggregate("seen", before, lambda reach, m: F.transform(
        reach, lambda reached: F.when(reached == m["stage"], reached + 1).otherwise(reached))).alias("reach"))
    visits = join_slots(slots, ["ip"], gap).groupBy("ip", "started_at").agg(
        F.sort_array(F.collect_list(F.struct("first", "reach"))).alias("slots"))
    reached = F.aggregate("slots", F.lit(0), lambda at, s: F.get(s["reach"], at))
    totals = visits.select(reached.alias("reached")).agg(
        *[F.count_if(F.col("reached") > i).alias(f"stage_{i}") for i in range(len(stages))])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(step).cast("bigint").alias("step"), F.lit(stage).alias("stage"), F.lit(url).alias("url"),
                 F.col(f"stage_{i}").alias("visits"),
                 F.coalesce(share_pct(f"stage_{i}", "stage_0"), F.lit(0.0)).alias("pct"))
        for i, (step, stage, url) in enumerate(stages)])))


def page_flow(logs: DataFrame, rules=DEFAULT_RULES, gap: int = 1800) -> DataFrame:
    """(from_url, to_url, moves, pct): how clean visits go from page to page.

    A visit enters with a move from NULL and leaves with one to NULL. ``pct`` is
    the share of all moves with that ``from_url``. Rows at one time are taken in
    order of their url. Moves inside a slot and moves between slots are counted
    apart, so no client's rows have to be in one order.
    """
    rows = clean_traffic(logs, rules).where(
        F.col("ip").isNotNull() & F.col("url").isNotNull() & F.col("time").isNotNull()).select(
        "ip", slot_of(gap).alias("slot"), F.struct("time", "url").alias("row"))
    move = lambda start, end: F.struct(start.alias("from_url"), end.alias("to_url"))
    nothing = F.lit(None).cast("string")
    inside = Window.partitionBy("ip", "slot").orderBy("row")
    within = rows.select(F.col("row.url").alias("from_url"), F.lead("row.url").over(inside).alias("to_url")).where(
        "to_url IS NOT NULL")

    slots = rows.groupBy("ip", "slot").agg(F.min("row").alias("first_row"), F.max("row").alias("last_row"))
    order = Window.partitionBy("ip").orderBy("slot")
    slots = slots.withColumns({"before": F.lag("last_row").over(order), "ends": F.lead("slot").over(order).isNull()})
    before = F.col("before")
    pause = F.unix_micros("first_row.time") - F.unix_micros("before.time")
    first, last = F.col("first_row.url"), F.col("last_row.url")
    between = slots.select(F.inline(F.array_compact(F.array(
        F.when(pause <= gap * MICROS, move(before["url"], first)).otherwise(move(nothing, first)),
        F.when(pause > gap * MICROS, move(before["url"], nothing)),
        F.when(F.col("ends"), move(last, nothing))))))
    moves = within.union(between).groupBy("from_url", "to_url").agg(F.count(F.lit(1)).alias("moves"))
    return moves.withColumn("pct", share_pct("moves", F.sum("moves").over(Window.partitionBy("from_url"))))
