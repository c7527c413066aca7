"""Lake round trips and streaming ingest: restart, replay and intake bounds."""

import datetime as dt
import os

from pyspark.sql import functions as F

from logwarden.operators.ingest import encode_logs, parse_messages
from logwarden.schema import LOG_SCHEMA

T = dt.datetime(2026, 3, 19, 10, 5, 22, 123456)


def messages(spark, rows, partition=0, first_offset=0):
    logs = spark.createDataFrame(rows, LOG_SCHEMA)
    enc = encode_logs(logs).withColumn("i", F.monotonically_increasing_id())
    return enc.select(F.lit(partition).alias("partition"),
                      (F.lit(first_offset) + F.row_number().over(
                          __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("i")) - 1
                       ).cast("bigint").alias("offset"),
                      F.current_timestamp().alias("broker_time"), "value")


def sample_rows(n, tag):
    return [(f"10.0.0.{i % 7}", f"/{tag}/{i}", "GET", 200 + (i % 3), T.replace(microsecond=0))
            for i in range(n)]


def test_parse_undoes_encode_on_whole_seconds(spark):
    rows = sample_rows(10, "rt")
    raw = messages(spark, rows)
    back = parse_messages(raw, keep=()).collect()
    assert sorted(map(tuple, back)) == sorted(rows)


def test_blocklist_upsert_store_is_repeatable(spark, data_root, workdir):
    from logwarden.plans.security import blocklist_upsert
    data = os.path.join(data_root, "sf0.001")
    store = os.path.join(workdir, "store")
    first = sorted(map(tuple, blocklist_upsert(spark, data, store=store).collect()), key=str)
    second = sorted(map(tuple, blocklist_upsert(spark, data, store=store).collect()), key=str)
    assert first == second and len(first) > 0


def test_delivery_check_counts_lost_and_doubled(spark):
    from logwarden.operators.ingest import delivery_check
    sent = spark.createDataFrame(sample_rows(5, "d") + [(None, None, None, None, None)], LOG_SCHEMA)
    stored_rows = sample_rows(5, "d")[1:] + [sample_rows(5, "d")[2]] * 2 + [(None, None, None, None, None)]
    stored = spark.createDataFrame(stored_rows, LOG_SCHEMA)
    row = delivery_check(sent, stored).collect()[0]
    assert (row["sent"], row["stored"], row["lost"], row["doubled"]) == (6, 7, 1, 2)
    assert abs(row["lost_pct"] - 100 / 6) < 1e-9
