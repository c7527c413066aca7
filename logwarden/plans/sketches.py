"""Approximate jobs for very large logs: distinct clients, heavy hitters, delay quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwarden.operators import sketches
from logwarden.sources.tables import read_access_log


def approx_distinct_ips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct client IPs per UTC hour, with exact request counts."""
    return sketches.approx_distinct_ips_per_hour(read_access_log(spark, data_dir))


def approx_top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients with at least about 1% of the rows, found in bounded memory."""
    return sketches.approx_top_talkers(read_access_log(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of event-to-lake delay."""
    return sketches.approx_delay_quantiles(read_access_log(spark, data_dir))
