"""Readers for the tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwarden.rules import Rule, rules_from_table
from logwarden.schema import LAKE_COLUMNS

MAX_DIMENSION_ROWS = 10_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The table's path for a file stream, whether the table is one file or a folder of files.

    A stream takes a folder or a pattern, not a single file; this pattern matches the table alone.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log lake with its seven columns in their usual order."""
    return read_table(spark, data_dir, "access_log").select(*LAKE_COLUMNS)


def read_rules(spark: SparkSession, data_dir: str) -> tuple[Rule, ...]:
    return rules_from_table(read_table(spark, data_dir, "detection_rules"))


def read_small(df: DataFrame, limit: int = MAX_DIMENSION_ROWS) -> list:
    """Collect a configuration table after checking that it is small."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected a configuration table of at most {limit} rows")
    return rows


def read_funnel_stages(spark: SparkSession, data_dir: str) -> list[tuple[int, str, str]]:
    """Funnel stages as (step, stage, url), ordered by step."""
    rows = read_small(read_table(spark, data_dir, "funnel_stages").select("step", "stage", "url"))
    return sorted((int(r["step"]), r["stage"], r["url"]) for r in rows)


def read_status_labels(spark: SparkSession, data_dir: str) -> dict[int, str]:
    rows = read_small(read_table(spark, data_dir, "status_labels").select("status", "label"))
    return {int(r["status"]): r["label"] for r in rows}
