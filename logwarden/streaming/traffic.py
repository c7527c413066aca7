"""Requests per second of event time, maintained over the whole stream.

A streaming aggregate in update mode; every batch publishes the seconds it
changed, and readers take each second's newest count. Nothing is dropped for
lateness, so state holds one row per second that has traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwarden.functions.time import floor_second
from logwarden.streaming.publish import latest_per_key, read_versions, write_version
from logwarden.streaming.runner import DEFAULT_TRIGGER, with_trigger


def per_second_counts(log_stream: DataFrame) -> DataFrame:
    return (log_stream.where(F.col("time").isNotNull())
            .groupBy(floor_second("time").alias("time_sec"))
            .agg(F.count(F.lit(1)).alias("requests")))


def requests_per_second(log_stream: DataFrame, out: str, checkpoint: str,
                        trigger: str | None = DEFAULT_TRIGGER,
                        available_now: bool = False) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, out, batch_id)

    writer = per_second_counts(log_stream).writeStream.outputMode("update") \
        .foreachBatch(sink).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger, available_now).start()


def read_requests_per_second(spark: SparkSession, out: str) -> DataFrame:
    versions = read_versions(spark, out)
    if versions is None:
        return spark.createDataFrame([], "time_sec timestamp, requests long")
    return latest_per_key(versions, ["time_sec"], ["requests"])
