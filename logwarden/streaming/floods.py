"""Traffic floods, minute by minute, as the log streams in.

A request belongs to the minute of its time, or of its arrival if its clock runs
ahead. A minute takes requests that arrive up to ``lateness`` after its end, and
is then closed. Spark counts requests per minute and client, in a state that
drops a minute when it closes. All clients of a minute leave it together, so
its requests and clients are summed up right there. Every closed minute is
published once, compared with the hour before it. The counts of that hour are
kept at hand, and read back after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwarden.functions.time import floor_minute
from logwarden.streaming.publish import read_versions, write_version
from logwarden.streaming.runner import DEFAULT_TRIGGER, with_trigger

USUAL_MINUTES = 60
COUNTS = ["window_start", "requests", "clients"]
SCHEMA = "window_start timestamp, requests long, clients long, usual double, ratio double"


def _in_time(logs: DataFrame, lateness: int) -> DataFrame:
    """(seen_at, ip) of the timed requests that arrive before their minute closes."""
    seen_at = F.least("time", "ingested_at")
    closes = F.unix_micros(floor_minute(seen_at)) + F.lit((60 + lateness) * 1_000_000)
    return logs.where(F.col("time").isNotNull() & (F.unix_micros("ingested_at") <= closes)).select(
        seen_at.alias("seen_at"), "ip")


def client_counts(logs: DataFrame, lateness: int = 60) -> DataFrame:
    """(window_start, ip, n) of each minute and client, for a stored log or a stream of it.

    A stream gives a minute, whole, when no request in order of arrival can reach it any more.
    """
    # A second more, since requests that arrive exactly at the limit still count.
    rows = _in_time(logs, lateness).withWatermark("seen_at", f"{lateness + 1} seconds")
    return rows.groupBy(F.window("seen_at", "1 minute").alias("minute"), "ip").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("minute.start").alias("window_start"), "ip", "n")


def _per_minute(per_client: DataFrame) -> DataFrame:
    return per_client.groupBy("window_start").agg(F.sum("n").alias("requests"), F.count("ip").alias("clients"))


def minute_counts(logs: DataFrame, lateness: int = 60) -> DataFrame:
    """(window_start, requests, clients) of each minute of a stored log."""
    return _per_minute(client_counts(logs, lateness))


def with_usual(minutes: DataFrame) -> DataFrame:
    """Adds ``usual``, the mean requests of the 60 minutes before, and ``ratio``, how many times that a minute has.

    The hour before a minute lies in its own clock hour and the one before that,
    so each clock hour is worked out alone, from its minutes and its predecessor's.
    """
    minute = F.floor(F.unix_seconds("window_start") / 60)
    own = F.floor(minute / USUAL_MINUTES)
    before = Window.partitionBy("hour").orderBy("minute").rangeBetween(-USUAL_MINUTES, -1)
    usual = F.coalesce(F.sum("requests").over(before), F.lit(0)) / F.lit(float(USUAL_MINUTES))
    return minutes.select(*COUNTS, minute.alias("minute"), F.explode(F.array(own, own + 1)).alias("hour")).withColumn(
        "usual", usual).where(F.col("hour") == own).select(*COUNTS, "usual").withColumn(
        "ratio", F.when(F.col("usual") > 0, F.col("requests") / F.col("usual")))


def _last_hour(minutes: DataFrame) -> list[tuple[int, int]]:
    """(start in seconds since 1970, requests) of the newest minutes, at most 60."""
    newest = minutes.select(F.unix_seconds("window_start").alias("second"), "requests").orderBy(F.desc("second"))
    return [tuple(row) for row in newest.limit(USUAL_MINUTES).collect()]


def _after(known: list[tuple[int, int]], minutes: DataFrame) -> DataFrame:
    """``minutes`` with what is usual, given the ``known`` ones, which all lie before them."""
    before = minutes.sparkSession.createDataFrame(known, "second long, requests long").select(
        F.timestamp_seconds("second").alias("window_start"), "requests", F.lit(None).cast("long").alias("clients"))
    last = max((second for second, _ in known), default=None)
    found = with_usual(before.union(minutes.select(*COUNTS)))
    return found if last is None else found.where(F.unix_seconds("window_start") > F.lit(last))


def watch_floods(log_stream: DataFrame, out: str, checkpoint: str, lateness: int = 60,
                 trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Publishes every minute with traffic once, soon after it closes.

    The stream brings rows in order of ``ingested_at``. A batch in which no minute
    closes writes nothing. One that is repeated after a failure replaces its own result.
    """
    known: list | None = None

    def publish(batch: DataFrame, batch_id: int) -> None:
        nonlocal known
        spark, closed = batch.sparkSession, _per_minute(batch).persist()
        try:
            if known is None:
                earlier = read_versions(spark, out)
                known = [] if earlier is None else _last_hour(earlier.where(F.col("batch_id") < F.lit(batch_id)))
            if not closed.isEmpty():
                write_version(_after(known, closed), out, batch_id)
                known = sorted(_last_hour(closed) + known, reverse=True)[:USUAL_MINUTES]
        finally:
            closed.unpersist()

    writer = (client_counts(log_stream, lateness).writeStream.outputMode("append").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger, available_now).start()


def read_floods(spark: SparkSession, out: str, logs: DataFrame | None = None, lateness: int = 60) -> DataFrame:
    """(window_start, requests, clients, usual, ratio) of every published minute.

    With the stored ``logs``, the minutes that are still open follow, as they stand now.
    """
    published = read_versions(spark, out)
    published = spark.createDataFrame([], SCHEMA) if published is None else published.drop("batch_id")
    if logs is None:
        return published
    known = _last_hour(published)
    if known:
        open_from = F.timestamp_seconds(F.lit(known[0][0] + 60))
        logs = logs.where((F.col("time") >= open_from) & (F.col("ingested_at") >= open_from))
    return published.union(_after(known, minute_counts(logs, lateness)))
