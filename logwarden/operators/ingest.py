"""Ingest-side operators: decoding broker messages, validation, lake health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.codec import decode_messages, encode_log_value
from logwarden.functions.metrics import share_pct
from logwarden.functions.time import seconds_between, utc_date
from logwarden.schema import LOG_COLUMNS


def parse_messages(raw: DataFrame, keep=("partition", "offset"), extra=()) -> DataFrame:
    """One access-log row per message: ``keep`` columns, the five log columns and ``extra`` text fields.

    Bad records are kept as rows of NULLs, exactly as a permissive ingest
    stores them.
    """
    keep = [c for c in keep if c in raw.columns]
    return decode_messages(raw, "value", keep, extra=extra)


def validate_messages(raw: DataFrame) -> DataFrame:
    """(partition, offset, is_valid, reason) for every message."""
    checked = decode_messages(raw, "value", ["partition", "offset"], with_reason=True)
    return checked.select("partition", "offset", F.col("reason").isNull().alias("is_valid"),
                          "reason")


def check_messages(raw: DataFrame, lenient: bool = False) -> DataFrame:
    """(partition, offset, value, the five parsed log columns, reason NULL when valid).

    ``lenient`` allows numbers written as text (see ``decode_messages``).

    The payload is parsed once; only plain columns leave this step, so the
    result is cheap to cache and reuse for several outputs.
    """
    return decode_messages(raw, "value", ["partition", "offset", "value"], with_reason=True,
                           lenient=lenient)


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows parsed to the log schema, rejected messages with their reason)."""
    checked = check_messages(raw)
    valid = checked.where(F.col("reason").isNull()).select(*LOG_COLUMNS)
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "value", "reason")
    return valid, rejected


def quarantine_summary(raw: DataFrame) -> DataFrame:
    """(reason, messages, pct): messages per validation outcome ('valid' when accepted)."""
    outcomes = validate_messages(raw).select(F.coalesce("reason", F.lit("valid")).alias("reason"))
    counts = outcomes.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))
    total = counts.select(F.sum("messages")).scalar()
    return counts.withColumn("pct", share_pct(F.col("messages"), total))


def encode_logs(logs: DataFrame) -> DataFrame:
    """(value): each row as the producer's UTF-8 JSON message."""
    return logs.select(encode_log_value().alias("value"))


def union_logs(*frames: DataFrame) -> DataFrame:
    """UNION ALL matched by column name; missing columns become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def lake_with_backlog(lake: DataFrame, raw: DataFrame) -> DataFrame:
    """Lake rows (origin 'lake') plus parsed, not yet ingested messages (origin 'topic')."""
    stored = lake.select(*LOG_COLUMNS).withColumn("origin", F.lit("lake"))
    pending = parse_messages(raw, keep=()).withColumn("origin", F.lit("topic"))
    return union_logs(stored, pending)


def ingest_metrics(lake: DataFrame) -> DataFrame:
    """Throughput and event-to-lake delay from the lake's ingest times, in one row."""
    delay = F.when(F.col("time").isNotNull(), seconds_between("time", "ingested_at"))
    summary = lake.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("ingested_at").alias("first_ingest"),
        F.max("ingested_at").alias("last_ingest"),
        F.max(delay).alias("max_delay_sec"),
        F.avg(delay).alias("mean_delay_sec"),
        F.count_if(F.col("time") > F.col("ingested_at")).alias("negative_delay_rows"))
    seconds = seconds_between("first_ingest", "last_ingest")
    return summary.select(
        "rows", "batches", "first_ingest", "last_ingest", seconds.alias("seconds"),
        F.when(seconds > 0, F.col("rows") / seconds).alias("rows_per_sec"),
        "max_delay_sec", "mean_delay_sec", "negative_delay_rows")


def late_arrivals(lake: DataFrame, lateness_sec: int = 60) -> DataFrame:
    """Per UTC ingest day: rows, untimed, late (beyond ``lateness_sec``) and future-dated."""
    delay = seconds_between("time", "ingested_at")
    return (lake.groupBy(utc_date("ingested_at").alias("ingest_date"))
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.col("time").isNull()).alias("untimed_rows"),
                     F.count_if(delay > F.lit(float(lateness_sec))).alias("late_rows"),
                     F.count_if(F.col("time") > F.col("ingested_at")).alias("future_rows")))


def delivery_check(sent: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare sent messages with stored rows as multisets of the five log columns.

    One row: sent, stored, lost (sent copies with no stored copy), doubled
    (stored copies beyond those sent), lost_pct and doubled_pct. Each side is
    reduced to (row, copies) first, so a row repeated a million times is one
    row in the join.
    """
    key = [F.col(c) for c in LOG_COLUMNS]
    sent_n = sent.groupBy(*key).agg(F.count(F.lit(1)).alias("sent"))
    stored_n = stored.groupBy(*key).agg(F.count(F.lit(1)).alias("stored"))
    cond = [sent_n[c].eqNullSafe(stored_n[c]) for c in LOG_COLUMNS]
    both = sent_n.join(stored_n, cond, "full_outer").select(
        F.coalesce("sent", F.lit(0)).alias("sent"), F.coalesce("stored", F.lit(0)).alias("stored"))
    totals = both.agg(
        F.sum("sent").alias("sent"), F.sum("stored").alias("stored"),
        F.sum(F.greatest(F.col("sent") - F.col("stored"), F.lit(0))).alias("lost"),
        F.sum(F.greatest(F.col("stored") - F.col("sent"), F.lit(0))).alias("doubled"))
    return totals.select(
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("sent", "stored", "lost", "doubled")]
    ).withColumns({"lost_pct": share_pct("lost", "sent"), "doubled_pct": share_pct("doubled", "sent")})
