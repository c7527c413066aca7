"""Tables as folders of files, and second runs over data that is already stored."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logwarden.functions.time import coerce_time, utc_text
from logwarden.operators import business, detect, evaluate
from logwarden.operators.ingest import parse_messages
from logwarden.plans import ingest, security, streams
from logwarden.schema import TOPIC_SCHEMA
from tests.rows import boundary_log


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """The small tables, each rewritten as a folder of two files."""
    out = str(tmp_path_factory.mktemp("folders"))
    for name in ("access_log", "raw_messages", "detection_rules"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(2).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("job", [ingest.read_topic, ingest.ingest_messages_to_lake, ingest.ingest_exactly_once,
                                 streams.live_metrics_stream, streams.requests_per_second])
def test_folder_tables_are_read_whole(spark, data_root, folders, job):
    whole = job(spark, os.path.join(data_root, "sf0.001"))
    assert whole.count() > 0
    assert job(spark, folders).exceptAll(whole).isEmpty()


def _topic(spark, path, n):
    rows = [(0, i, dt.datetime(2026, 3, 1), b'{"ip":"a"}') for i in range(n)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(path)


def test_stored_blocklist_keeps_earlier_offenders(spark, data_root, folders, workdir):
    first = security.blocklist_upsert(spark, os.path.join(data_root, "sf0.001"), store=f"{workdir}/store")
    before = {(r["ip"], r["rule"]) for r in first.collect()}
    quiet = f"{workdir}/quiet"
    for name in ("access_log", "detection_rules", "blocklist_history"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        (table if name == "detection_rules" else table.limit(1)).write.parquet(f"{quiet}/{name}.parquet")
    after = security.blocklist_upsert(spark, quiet, store=f"{workdir}/store")
    assert before <= {(r["ip"], r["rule"]) for r in after.collect()}


def test_utc_text_in_the_hour_that_daylight_saving_skips(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = ["2026-03-08 02:30:00", "2026-11-01 01:30:00", "1969-12-31 23:59:59"]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        got = df.select(utc_text(coerce_time("t")).alias("t"), utc_text(coerce_time(F.left("t", F.lit(10)))).alias("d"))
        assert [tuple(r) for r in got.collect()] == [(t, t[:10] + " 00:00:00") for t in texts]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("value, ip", [
    (b'{"ip":"a"} xx', None), (b'{"ip":"a"}{"ip":"b"}', None), (b'{"ip":"a"},{"ip":"b"}', None),
    (b'{"ip":"a\xff"}', None), (b'["a"]', None), (b'{"ip":"a"}', "a"), (b' {"ip":"a"}\n', "a")])
def test_only_a_single_valid_object_is_read(spark, value, ip):
    raw = spark.createDataFrame([(0, 0, dt.datetime(2026, 3, 1), bytearray(value))], TOPIC_SCHEMA)
    assert parse_messages(raw).first()["ip"] == ip


@pytest.mark.parametrize("text", ["2026-03-01T07:00:00+07:00", "2026-03-01T07:00:00+0700", "2026-03-01T07:00:00+07",
                                  "2026-03-01T00:00:00.000000000Z"])
def test_iso_offsets(spark, text):
    raw = spark.createDataFrame(
        [(0, 0, dt.datetime(2026, 3, 1), bytearray(f'{{"time":"{text}"}}'.encode()))], TOPIC_SCHEMA)
    assert parse_messages(raw).select(utc_text("time")).first()[0] == "2026-03-01 00:00:00"


def test_joins_with_clients_broadcast_short_lists_and_split_hot_clients_for_long_ones(spark, monkeypatch):
    """A short list needs no shuffle of the log; for a long one both sides shuffle for the join itself."""
    planned = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        log = boundary_log(spark)
        labels = spark.createDataFrame([("b", True, "x", None)], "ip string, is_attacker boolean, labelled_by string, labelled_at timestamp")
        plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan(business.clean_traffic(log))
        assert plan(business.clean_traffic(log)).count("Exchange hashpartitioning") == 0
        monkeypatch.setattr(detect, "MAX_BROADCAST_ROWS", 0)
        join = plan(business.clean_traffic(log))
        assert "SortMergeJoin" in join and join.count("Exchange hashpartitioning") == 2
        assert evaluate.threshold_sweep(log, labels).count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", planned)
