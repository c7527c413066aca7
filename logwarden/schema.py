"""Schemas of the access log, the lake and the broker topic."""

from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

# The five columns every request carries on the wire and in the lake.
LOG_COLUMNS = ["ip", "url", "method", "status", "time"]

LOG_SCHEMA = StructType([
    StructField("ip", StringType(), True),
    StructField("url", StringType(), True),
    StructField("method", StringType(), True),
    StructField("status", IntegerType(), True),
    StructField("time", TimestampType(), True),
])

# The lake adds the micro-batch that stored a row and when it was written.
LAKE_COLUMNS = LOG_COLUMNS + ["batch_id", "ingested_at"]

LAKE_SCHEMA = StructType(LOG_SCHEMA.fields + [
    StructField("batch_id", LongType(), True),
    StructField("ingested_at", TimestampType(), True),
])

# One broker message: its coordinates and the raw payload.
TOPIC_SCHEMA = StructType([
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("broker_time", TimestampType(), True),
    StructField("value", BinaryType(), True),
])
