"""How unusual each client is among all clients, without thresholds or samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.time import floor_minute

# The counts in which clients are compared, and the status that each one counts.
STATUS_FEATURES = {"ok_200": 200, "auth_401": 401, "notfound_404": 404}
FEATURES = [*STATUS_FEATURES, "active_minutes"]
MAX_BROADCAST_VALUES = 2_000_000


def client_activity(logs: DataFrame) -> DataFrame:
    """(ip, ok_200, auth_401, notfound_404, active_minutes) of every non-null ip."""
    per_minute = logs.where(F.col("ip").isNotNull()).groupBy("ip", floor_minute("time").alias("minute")).agg(
        *[F.count_if(F.col("status") == F.lit(status)).alias(name) for name, status in STATUS_FEATURES.items()])
    return per_minute.groupBy("ip").agg(
        *[F.sum(name).alias(name) for name in STATUS_FEATURES], F.count("minute").alias("active_minutes"))


def client_anomaly_scores(logs: DataFrame) -> DataFrame:
    """(ip, ok_200, auth_401, notfound_404, active_minutes, score) of every client; a higher score is more unusual.

    The score adds up, over the four counts, -ln of the share of clients that
    have at least as many. That share is exact: clients are counted per distinct
    value, and these counts are summed from the top. Only distinct values are
    put in order. Counts over n rows have at most about the square root of 2n of
    them, so the tables of shares stay small at any size.
    """
    clients = client_activity(logs).checkpoint()
    values = clients.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(name).alias("value")) for name in FEATURES])))
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    from_top = Window.partitionBy("feature").orderBy(F.col("value").desc())
    everyone = Window.partitionBy("feature")
    tails = counts.select("feature", "value", F.ln(F.sum("n").over(everyone) / F.sum("n").over(from_top)).alias("weight"))
    tails = tails.checkpoint()
    small = tails.count() <= MAX_BROADCAST_VALUES
    scored = clients
    for name in FEATURES:
        weights = tails.where(F.col("feature") == name).select(F.col("value").alias(name), F.col("weight").alias(f"_{name}"))
        scored = scored.join(F.broadcast(weights) if small else weights, name)
    total = F.lit(0.0)
    for name in FEATURES:
        total = total + F.col(f"_{name}")
    return scored.select("ip", *FEATURES, total.alias("score"))
