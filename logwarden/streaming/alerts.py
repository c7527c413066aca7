"""Alerts raised on the stream when a client crosses a rule's threshold.

* ``alert_stream`` - all-history rules, kept in the JVM: a streaming count per
  (ip, rule) publishes the keys over threshold every micro-batch, and a second
  stream de-duplicates them in Spark's state store so that each alert is
  appended once to the stored blocklist. The crossing time (the
  threshold + 1-th earliest event time) is resolved from the stored log rows of
  the alerted clients when alerts are read, exactly, late rows included.
* ``windowed_alert_stream`` - per-minute rules with a watermark. Window state
  is dropped once the watermark passes the window, so it stays bounded; an
  alert is stored once, in the batch where the count first exceeds the
  threshold. Rows later than the watermark are dropped. A row dated in the
  future counts when it arrived, so it can't push the watermark ahead.
* ``stream_tumbling_offenders`` - final per-minute counts: Spark's windowed
  aggregate in append mode emits each window once, when it closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwarden.operators.detect import to_join
from logwarden.rules import DEFAULT_RULES, matching_rules
from logwarden.streaming.publish import batch_path, latest_per_key, read_versions, write_version
from logwarden.streaming.runner import DEFAULT_TRIGGER, with_trigger

# How far a client's clock may run ahead of ours: a row dated later than that has a wrong time.
MAX_AHEAD_SEC = 60


def _rule_rows(log_stream: DataFrame, rules) -> DataFrame:
    statuses = sorted({r.status for r in rules})
    rows = log_stream.where(F.col("ip").isNotNull() & F.col("status").isin(statuses))
    return rows.withColumn("r", F.explode(matching_rules(rules, F.col("status"))))


UPDATE_SCHEMA = "ip string, rule string, hits long, alert_batch long"


def _thresholds(rules):
    return F.create_map(*[x for r in rules for x in (F.lit(r.name), F.lit(r.threshold))])


def rule_hit_counts(log_stream: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Streaming (ip, rule, hits) over all history, in Spark's own aggregate."""
    rows = _rule_rows(log_stream, rules)
    return rows.groupBy("ip", F.col("r.rule").alias("rule")).agg(
        F.count(F.lit(1)).alias("hits"))


def alert_stream(log_stream: DataFrame, out: str, checkpoint: str, rules=DEFAULT_RULES,
                 trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                 start_blocklist: bool = True) -> list[StreamingQuery]:
    """Raise one alert per (ip, rule) when its all-history count crosses the threshold.

    Two queries, both kept in the JVM:

    1. counts per (ip, rule) in update mode; each micro-batch publishes the keys
       over their threshold, with their current hits, to ``out/updates`` (one
       file per batch, overwritten if the batch is replayed);
    2. a file stream over those updates, one batch file at a time, de-duplicated
       by (ip, rule) in Spark's state store and appended with the transactional
       file sink to ``out/blocklist``: each alert is stored once, from the batch
       in which the key first crossed, even after restarts and replays.

    With ``available_now`` the caller drains the first query before the second
    (``start_blocklist=False``, then ``start_blocklist_stream``).
    """
    spark = log_stream.sparkSession
    thresholds = _thresholds(rules)
    # An empty first file gives the update stream its schema before any alert.
    spark.createDataFrame([], UPDATE_SCHEMA).coalesce(1).write.mode("append").parquet(
        batch_path(f"{out}/updates", -1))

    def sink(batch: DataFrame, batch_id: int) -> None:
        over = (batch.where(F.col("hits") > F.element_at(thresholds, F.col("rule")))
                .select("ip", "rule", "hits", F.lit(batch_id).cast("long").alias("alert_batch")))
        # A shuffle of the few alerts; coalesce would pull the counting itself into one task.
        write_version(over.repartition(1), f"{out}/updates", batch_id)

    counts = (rule_hit_counts(log_stream, rules).writeStream.outputMode("update")
              .foreachBatch(sink).option("checkpointLocation", f"{checkpoint}/counts"))
    queries = [with_trigger(counts, trigger, available_now).start()]
    if start_blocklist:
        queries.append(start_blocklist_stream(spark, out, checkpoint, trigger, available_now))
    return queries


def start_blocklist_stream(spark: SparkSession, out: str, checkpoint: str,
                           trigger: str | None = DEFAULT_TRIGGER,
                           available_now: bool = False) -> StreamingQuery:
    """Second half of ``alert_stream``: store each (ip, rule) alert once."""
    updates = (spark.readStream.schema(UPDATE_SCHEMA).option("maxFilesPerTrigger", 1)
               .parquet(f"{out}/updates/*"))
    firsts = updates.dropDuplicates(["ip", "rule"])
    writer = (firsts.writeStream.format("parquet").outputMode("append")
              .option("path", f"{out}/blocklist")
              .option("checkpointLocation", f"{checkpoint}/blocklist"))
    return with_trigger(writer, trigger, available_now).start()


def crossing_times(rows: DataFrame, keys: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """(ip, rule, crossed_at): the (threshold+1)-th earliest time of each key's rows.

    Only the rows of ``keys`` are read. ``row_number() <= k`` per key lets Spark
    keep at most k rows per key in each task before the shuffle, so a client
    with millions of rows costs no more than one with k.
    """
    k_max = max(r.threshold for r in rules) + 1
    timed = (_rule_rows(rows.where(F.col("time").isNotNull()), rules)
             .select("ip", F.col("r.rule").alias("rule"), "time")
             .join(to_join(keys.select("ip", "rule")), ["ip", "rule"], "left_semi"))
    w = Window.partitionBy("ip", "rule").orderBy("time")
    ranked = timed.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= F.lit(k_max))
    return (ranked.where(F.col("rn") == F.element_at(_thresholds(rules), F.col("rule")) + 1)
            .select("ip", "rule", F.col("time").alias("crossed_at")))


def read_alerts(spark: SparkSession, out: str, rows: DataFrame | None = None,
                rules=DEFAULT_RULES) -> DataFrame:
    """(ip, rule, hits, crossed_at): every alert with its latest count.

    ``crossed_at`` is resolved from the stored log ``rows`` when given (NULL
    otherwise, and when fewer than threshold + 1 rows carry a time).
    """
    versions = read_versions(spark, f"{out}/updates")
    latest = (latest_per_key(versions, ["ip", "rule"], ["hits"]) if versions is not None
              else spark.createDataFrame([], "ip string, rule string, hits long"))
    if rows is None:
        return latest.withColumn("crossed_at", F.lit(None).cast("timestamp"))
    return latest.join(crossing_times(rows, latest, rules), ["ip", "rule"], "left").select(
        "ip", "rule", "hits", "crossed_at")


def read_alert_blocklist(spark: SparkSession, out: str) -> DataFrame:
    """Stored alerts: one row per (ip, rule) with the hits and batch of its first alert."""
    return spark.read.parquet(f"{out}/blocklist")


def within_arrival(log_stream: DataFrame) -> DataFrame:
    """The stream with the ``time`` of rows dated in the future set to when they arrived.

    That is ``ingested_at`` where the stream has it, else the current time. One
    row dated days ahead would otherwise move the watermark there, and every
    row until then would be dropped as late.
    """
    arrived = F.current_timestamp()
    if "ingested_at" in log_stream.columns:
        arrived = F.coalesce("ingested_at", arrived)
    ahead = F.col("time") > arrived + F.make_dt_interval(secs=F.lit(MAX_AHEAD_SEC))
    return log_stream.withColumn("time", F.when(ahead, arrived).otherwise(F.col("time")))


def windowed_counts(log_stream: DataFrame, rules=DEFAULT_RULES, size: int = 60,
                    lateness: str = "2 minutes") -> DataFrame:
    """Streaming (window, ip, status) counts under a watermark on event time."""
    statuses = sorted({r.status for r in rules})
    rows = (within_arrival(log_stream)
            .where(F.col("time").isNotNull() & F.col("ip").isNotNull()
                   & F.col("status").isin(statuses))
            .withWatermark("time", lateness))
    return rows.groupBy(F.window("time", f"{size} seconds"), "ip", "status").agg(
        F.count(F.lit(1)).alias("count"))


def _over_threshold(counts: DataFrame, rules) -> DataFrame:
    return (counts.withColumn("r", F.explode(matching_rules(rules, F.col("status"))))
            .where(F.col("count") > F.col("r.threshold"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "ip",
                    F.col("r.rule").alias("rule"), "count"))


def windowed_alert_stream(log_stream: DataFrame, out: str, checkpoint: str, rules=DEFAULT_RULES,
                          size: int = 60, lateness: str = "2 minutes",
                          trigger: str | None = DEFAULT_TRIGGER,
                          available_now: bool = False) -> StreamingQuery:
    """Store each (window, ip, rule) alert once, in the batch where it is raised.

    The windowed aggregate runs in update mode, so a window is reported as
    soon as its count passes the threshold. It is reported again as the count
    grows; the sink drops keys already stored. Only windows the watermark still
    holds can be reported, so the lookup is limited to recent windows.
    """
    counts = windowed_counts(log_stream, rules, size, lateness)
    # Driver-side index: batch id -> newest window start it stored. A batch only
    # compares with the few stored batches whose windows can still repeat; the
    # index is rebuilt from the stored alerts once after a (re)start.
    index: dict = {}
    loaded: dict = {}

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not loaded:
            stored = read_versions(spark, out)
            if stored is not None:
                for r in (stored.where(F.col("batch_id") < F.lit(batch_id)).groupBy("batch_id")
                          .agg(F.max("window_start").alias("w")).collect()):
                    index[int(r["batch_id"])] = r["w"]
            loaded["done"] = True
        alerts = _over_threshold(batch, rules).persist()
        try:
            earliest = alerts.agg(F.min("window_start")).collect()[0][0]
            if earliest is None:
                return
            relevant = [b for b, w in index.items() if b < batch_id and w >= earliest]
            fresh = alerts
            if relevant:
                recent = spark.read.parquet(*[batch_path(out, b) for b in relevant])
                fresh = alerts.join(recent.select("window_start", "ip", "rule"),
                                    ["window_start", "ip", "rule"], "left_anti")
            write_version(fresh, out, batch_id)
            newest = spark.read.parquet(batch_path(out, batch_id)).agg(
                F.max("window_start")).collect()[0][0]
            if newest is not None:
                index[batch_id] = newest
        finally:
            alerts.unpersist()

    writer = (counts.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger, available_now).start()


def read_windowed_alerts(spark: SparkSession, out: str) -> DataFrame:
    """(window_start, window_end, ip, rule, count, batch_id): stored alerts, each once."""
    stored = read_versions(spark, out)
    if stored is None:
        return spark.createDataFrame(
            [], "window_start timestamp, window_end timestamp, ip string, rule string, "
                "count long, batch_id int")
    return stored


def stream_tumbling_counts(log_stream: DataFrame, rules=DEFAULT_RULES, size: int = 60,
                           lateness: str = "2 minutes") -> DataFrame:
    """Final per-window counts over threshold; each window is emitted when it closes."""
    return _over_threshold(windowed_counts(log_stream, rules, size, lateness), rules)


def stream_tumbling_offenders(log_stream: DataFrame, out: str, checkpoint: str,
                              rules=DEFAULT_RULES, size: int = 60, lateness: str = "2 minutes",
                              trigger: str | None = DEFAULT_TRIGGER,
                              available_now: bool = False) -> StreamingQuery:
    counts = stream_tumbling_counts(log_stream, rules, size, lateness)
    writer = counts.writeStream.outputMode("append").format("parquet") \
        .option("path", out).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger, available_now).start()
