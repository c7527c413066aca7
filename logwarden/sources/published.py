"""Published result sets: several tables that readers must see together.

A refresh writes every table under ``<root>/v=<version>/<name>`` and then
appends one row to ``<root>/_manifest``. The manifest row is the commit: a
reader takes the newest version listed there, so it never sees a refresh that
is half written, and a failed refresh leaves the previous version in place.
One writer per root is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "version long, committed_at timestamp, tables string"


def _manifest(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).json(f"{root}/_manifest")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in (err.getCondition() or "") or "Path does not exist" in str(err):
            return None
        raise


def current_version(spark: SparkSession, root: str) -> int | None:
    manifest = _manifest(spark, root)
    if manifest is None:
        return None
    return manifest.agg(F.max("version")).collect()[0][0]


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                   version: int | None = None) -> int:
    """Write every table, then commit them together; returns the version."""
    if version is None:
        latest = current_version(spark, root)
        version = 0 if latest is None else latest + 1
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{root}/v={version}/{name}")
    commit = spark.createDataFrame(
        [(version, dt.datetime.now(dt.timezone.utc), ",".join(sorted(tables)))], MANIFEST_SCHEMA)
    commit.coalesce(1).write.mode("append").json(f"{root}/_manifest")
    return version


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The named table of the newest committed version."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing has been published under {root}")
    return spark.read.parquet(f"{root}/v={version}/{name}")
