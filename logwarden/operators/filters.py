"""Row filters over the access log; all push down to the Parquet scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.time import floor_second, lookback_start

DEFAULT_STATUS_CODES = (401, 404)
FUNNEL_URLS = ("/home", "/products", "/cart", "/checkout")


def filter_status(logs: DataFrame, codes=DEFAULT_STATUS_CODES) -> DataFrame:
    """Rows whose status is one of ``codes``; a NULL status never matches."""
    return logs.where(F.col("status").isin([int(c) for c in codes]))


def filter_urls(logs: DataFrame, urls=FUNNEL_URLS) -> DataFrame:
    """Rows whose url equals one of ``urls`` exactly (case-sensitive, untrimmed)."""
    return logs.where(F.col("url").isin(list(urls)))


def drop_untimed(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("time").isNotNull())


def newest_second(logs: DataFrame):
    """Scalar subquery: the newest event time truncated to the second."""
    return drop_untimed(logs).select(F.max(floor_second("time"))).scalar()


def recent_logs(logs: DataFrame, seconds: int = 60) -> DataFrame:
    """Rows whose second is within ``seconds`` of the newest event second.

    The anchor is a scalar subquery, computed once by Spark; no row reaches
    the Python driver.
    """
    anchor = newest_second(logs)
    return logs.where(F.col("time") >= lookback_start(anchor, seconds))


def label_columns(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Rename result columns for presentation (for example ``{"count": "Requests"}``)."""
    return df.withColumnsRenamed(names)
