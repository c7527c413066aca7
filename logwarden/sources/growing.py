"""A Parquet lake whose schema grows: new rows may bring columns that stored ones lack.

Each time the schema grows, its new version is added below ``<lake>/_schema``;
stored files are never rewritten. Readers take the newest version, and columns
that a file lacks are NULL there. So a read needs no look into every file, as
merging their schemas would.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from logwarden.sources.lake import MAX_RECORDS_PER_FILE, read_lake

VERSION = "version long, fields string"


def _newest(spark: SparkSession, path: str) -> tuple[int, StructType | None]:
    try:
        found = spark.read.schema(VERSION).json(f"{path}/_schema").agg(F.max(F.struct("version", "fields"))).first()[0]
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        found = None
    return (found["version"], StructType.fromJson(json.loads(found["fields"]))) if found else (0, None)


def lake_schema(spark: SparkSession, path: str) -> StructType:
    """The schema under which the whole lake is read; that of its files if it never grew, empty without a lake."""
    schema = _newest(spark, path)[1]
    if schema is None:
        try:
            schema = spark.read.option("recursiveFileLookup", "true").parquet(path).schema
        except AnalysisException as err:
            if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            schema = StructType()
    return schema


def grown(schema: StructType, rows: StructType) -> StructType:
    """``schema`` with the columns of ``rows`` that it lacks, all nullable; a column can't change its type."""
    known = {f.name.lower(): f for f in schema}
    for field in rows:
        if field.name.lower() in known and known[field.name.lower()].dataType != field.dataType:
            raise ValueError(f"column {field.name} is {known[field.name.lower()].dataType} in the lake, not {field.dataType}")
    new = [StructField(f.name, f.dataType, True) for f in rows if f.name.lower() not in known]
    return StructType([*schema.fields, *new])


def append_growing(rows: DataFrame, path: str) -> None:
    """Adds rows to the lake; columns that it doesn't have yet become part of its schema.

    The schema grows before the rows are written. After a stop in between, the
    lake has a column that is NULL in every row. One writer may add columns at a time.
    """
    spark, path = rows.sparkSession, path.rstrip("/")
    before = lake_schema(spark, path)
    after = grown(before, rows.schema)
    if after != before and before.fields:
        version = _newest(spark, path)[0] + 1
        spark.createDataFrame([(version, json.dumps(after.jsonValue()))], VERSION).coalesce(1).write.mode(
            "append").json(f"{path}/_schema")
    rows.write.mode("append").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)


def read_growing(spark: SparkSession, path: str) -> DataFrame:
    """All rows, old and new, under the lake's newest schema."""
    return read_lake(spark, path.rstrip("/"), "parquet", lake_schema(spark, path.rstrip("/")))
