"""Attackers that thresholds alone don't show: quiet ones, and groups that act together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.time import floor_hour
from logwarden.operators.components import connected_components
from logwarden.operators.detect import flagged_ips, intruder_ips, to_join
from logwarden.rules import DEFAULT_RULES, INTRUSION_RULES

# A kind of request that more clients make is common. There are few such kinds, as each takes so many rows.
COMMON_CLIENTS = 100_000


def hidden_attackers(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """(ip, requests, avg_share, max_share) of every client that no rule blocks.

    A kind of request is a url with a status. Its share is the part of the
    clients making it that are intruders; a client is scored by the mean and the
    largest share over its requests. Requests are first counted per client and
    kind. Shares of common kinds are broadcast, so that the many clients of a
    popular page never meet in one task. Of the other kinds, only those that some
    intruder makes are joined back, as the rest have share 0.
    """
    intrusion = {r.name for r in INTRUSION_RULES}
    intruder = reduce(lambda a, b: a | b, [F.col(r.flag_col) for r in rules if r.name in intrusion], F.lit(False))
    flagged = to_join(flagged_ips(logs, rules).select("ip", intruder.alias("intruder")))
    made = (logs.where(F.col("ip").isNotNull() & F.col("url").isNotNull() & F.col("status").isNotNull())
            .groupBy("ip", "url", "status").agg(F.count(F.lit(1)).alias("n")).join(flagged, "ip", "left").checkpoint())
    share = F.count_if("intruder") / F.count(F.lit(1))
    kinds = made.groupBy("url", "status").agg(share.alias("share"), F.count(F.lit(1)).alias("clients")).where(
        (F.col("share") > 0) | (F.col("clients") > COMMON_CLIENTS)).checkpoint()
    common = F.broadcast(kinds.where(F.col("clients") > COMMON_CLIENTS).drop("clients"))
    others = to_join(kinds.where(F.col("clients") <= COMMON_CLIENTS).drop("clients"), "url")
    kind, quiet = ["url", "status"], made.where(F.col("intruder").isNull())
    scored = quiet.join(common, kind).unionByName(quiet.join(common, kind, "left_anti").join(others, kind, "left")).withColumn(
        "share", F.coalesce("share", F.lit(0.0)))
    return scored.groupBy("ip").agg(
        F.sum("n").alias("requests"), (F.sum(F.col("n") * F.col("share")) / F.sum("n")).alias("avg_share"),
        F.max("share").alias("max_share"))


def _targets(logs: DataFrame, intruders: DataFrame, rules) -> DataFrame:
    """(ip, url, hour): the paths that each intruder attacked, by UTC hour."""
    failed = F.col("status").isin(sorted({r.status for r in rules}))
    return logs.where(failed & F.col("url").isNotNull() & F.col("time").isNotNull()).join(intruders, "ip").select(
        "ip", "url", floor_hour("time").alias("hour")).distinct()


def _similar(sets: DataFrame, targets: DataFrame) -> DataFrame:
    """(ip, other): clients that share at least half of all targets that either has.

    ``sets`` holds ``ip, size``, and no two of its clients have the same targets.
    Two such clients must share one of their rarest targets: of n targets, one of
    the first n/2 + 1 of the larger set and of the first n/3 + 1 of the smaller.
    So clients meet at those only, and a target that very many attack brings few
    of them together. Those that meet are compared over all targets.
    """
    spread = targets.groupBy("url", "hour").agg(F.count(F.lit(1)).alias("spread")).withColumn("url", F.concat("url", F.lit("")))
    rarest = Window.partitionBy("ip").orderBy("spread", "hour", "url")
    placed = (targets.join(to_join(sets), "ip").join(spread, ["url", "hour"])
              .withColumn("after", F.col("size") - F.row_number().over(rarest))
              .where(F.col("size") - F.col("after") <= F.floor(F.col("size") / 2) + 1).checkpoint())
    small = placed.where(F.col("size") - F.col("after") <= F.floor(F.col("size") / 3) + 1).select(
        F.concat("url", F.lit("")).alias("url"), "hour", F.col("ip").alias("other"), F.col("size").alias("other_size"),
        F.col("after").alias("other_after"))
    sizes = F.col("size") + F.col("other_size")
    larger = F.struct("size", "ip") > F.struct("other_size", "other")
    # At the first target that two clients share, what follows in both sets limits how many more they can share.
    enough = 3 * (1 + F.least("after", "other_after")) >= sizes
    meeting = placed.join(small, ["url", "hour"]).where(larger & enough).select("ip", "other", sizes.alias("sizes")).distinct()
    shared = meeting.join(targets, "ip").join(targets.withColumnRenamed("ip", "other"), ["other", "url", "hour"])
    return shared.groupBy("ip", "other", "sizes").agg(F.count(F.lit(1)).alias("n")).where(
        3 * F.col("n") >= F.col("sizes")).select("ip", "other")


def coordinated_attackers(logs: DataFrame, rules=INTRUSION_RULES) -> DataFrame:
    """(ip, group_id, members, targets): intruders that attack the same paths in the same hours form a group.

    Two intruders are linked if they share at least half of all targets (url and
    UTC hour) that either has, and groups are chains of links. The smallest ip
    names the group. Intruders with the same targets, told by 128 bits of hashes
    of them, are compared with others as one.
    """
    intruders = intruder_ips(logs, rules).checkpoint()
    targets = _targets(logs, to_join(intruders), rules).checkpoint()
    marks = [F.sum(F.xxhash64(F.lit(salt), "url", "hour").cast("decimal(38,0)")).alias(f"mark{salt}") for salt in (0, 1)]
    owned = targets.groupBy("ip").agg(F.count(F.lit(1)).alias("size"), *marks).checkpoint()
    same = ["size", "mark0", "mark1"]
    alike = owned.groupBy(*same).agg(F.min("ip").alias("first")).checkpoint()
    linked = connected_components(_similar(alike.select(F.col("first").alias("ip"), "size"), targets))
    groups = alike.join(linked, F.col("first") == F.col("node"), "left").select(
        *same, F.coalesce("component", "first").alias("group_id"))
    grouped = intruders.join(owned.join(groups, same).select("ip", "group_id", "size"), "ip", "left").select(
        "ip", F.coalesce("group_id", "ip").alias("group_id"), F.coalesce("size", F.lit(0).cast("long")).alias("targets")).checkpoint()
    members = to_join(grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("members")), "group_id")
    return grouped.join(members, "group_id").select("ip", "group_id", "members", "targets")
