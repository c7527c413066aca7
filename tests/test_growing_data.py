"""Lakes and rollups that grow over many runs, some of which stop midway."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from logwarden.plans import ingest as jobs
from logwarden.schema import  TOPIC_SCHEMA
from logwarden.streaming.rollups import RollupStore, batch_rollups
from tests.rows import lake_df

T = dt.datetime(2026, 3, 19)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def contents(path):
    files = [p for p in glob.glob(f"{path}/**", recursive=True) if p.endswith((".csv", ".parquet"))]
    return {p: open(p, "rb").read() for p in files}


def messages(spark, path, *numbers, day=1, payload='{"ip":"%d"}'):
    """Made-up messages, one for each number, that reached the topic on a day of March."""
    rows = [(0, n, dt.datetime(2026, 3, day), (payload % n if "%" in payload else payload).encode()) for n in numbers]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(path)


@pytest.fixture
def store(spark, workdir):
    return RollupStore(spark, f"{workdir}/rollups")


def rollups(spark, *batches):
    return spark.createDataFrame([(b, ip, "/", None, b + 1) for b in batches for ip in ("a", None)],
                                 "batch_id long, ip string, url string, status int, requests long")


def total(store):
    counts = {r["ip"]: r["requests"] for r in store.refresh().collect()}
    assert counts.get("a") == counts.get(None)
    return counts.get("a", 0)


def test_snapshots_count_every_batch_once(spark, store):
    assert total(store) == 0 and not store.compact(5)
    store.add(rollups(spark, 1, 2, 5, 6))
    assert total(store) == 2 + 3 + 6 + 7 and not store.compact(0)
    assert store.compact(5) and not store.compact(5)
    assert total(store) == 18
    store.add(rollups(spark, 2, 6))
    assert total(store) == 18
    # A batch below the cut that arrives late counts, and the next snapshot takes it.
    store.add(rollups(spark, 3))
    assert total(store) == 22
    assert store.compact(5) and total(store) == 22
    assert store.compact(9) and total(store) == 22
    assert store._state()[2] == []
    store.add(rollups(spark, 3, 10))
    assert total(store) == 33


def test_a_compaction_that_stops_midway_changes_nothing(spark, store, monkeypatch):
    store.add(rollups(spark, 1, 2))

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patched:
        patched.setattr(store, "_commit", stop)
        for change in (lambda: store.compact(1), lambda: store.add(rollups(spark, 7))):
            with pytest.raises(RuntimeError):
                change()
            assert total(store) == 5
    assert store.compact(1) and total(store) == 5
    store.add(rollups(spark, 7))
    assert total(store) == 13


def test_a_refresh_skips_what_the_snapshot_holds(spark, store):
    store.add(rollups(spark, *range(50)))
    store.compact(49)
    store.add(rollups(spark, 50))
    plan = store.refresh()._jdf.queryExecution().optimizedPlan().toString()
    files = store.refresh().inputFiles()
    assert not any("entry=0/rows" in f for f in files) and any("entry=2/rows" in f for f in files), plan


def test_only_batches_stored_again_are_told_apart_by_a_join(spark, store):
    joins = lambda: store.refresh()._jdf.queryExecution().optimizedPlan().toString().count("Join")
    store.add(rollups(spark, 1, 2, 5, 6))
    store.compact(2)
    store.add(rollups(spark, 2, 7))
    assert joins() == 0 and total(store) == 2 + 3 + 6 + 7 + 8
    store.add(rollups(spark, 5))
    assert joins() == 1 and total(store) == 26


def test_storing_rollups_shuffles_them_only_to_count_them(spark, store, monkeypatch):
    plans, write = [], DataFrameWriter.parquet

    def watched(writer, path, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    log = lake_df(spark, [(ip, "/", "GET", 200, T, batch, T) for batch in (3, 1, 2) for ip in ("a", "a", None)])
    counted = batch_rollups(log).persist()
    counted.count()
    store.add(counted)
    assert counted.storageLevel.useMemory
    counted.unpersist()
    store.add(batch_rollups(log))
    assert plans[2].count("Exchange hashpartitioning") == 1 and "Exchange rangepartitioning" not in plans[2]
    assert rows_of(store.batches()) == sorted(
        [(b, ip, "/", 200, n) for b in (1, 2, 3) for ip, n in (("a", 2), (None, 1))], key=str)
    for file in store.batches().inputFiles():
        stored = [r["batch_id"] for r in spark.read.parquet(file).select("batch_id").collect()] if "/rows/" in file else []
        assert stored == sorted(stored)


def test_validation_stores_both_kinds_and_counts_them(spark, workdir):
    messages(spark, f"{workdir}/raw_messages.parquet", 1, 2, payload='{"ip":"%d"}')
    found = jobs.validate_messages(spark, workdir, f"{workdir}/out")
    assert rows_of(found) == [(0, 1, False, "missing_field"), (0, 2, False, "missing_field")]
    assert spark.read.parquet(f"{workdir}/out/quarantine").count() == 2
    assert spark.read.parquet(f"{workdir}/out/lake").isEmpty()
    assert spark.read.parquet(f"{workdir}/out/metrics").select("valid", "rejected").first() == (0, 2)


def test_the_topic_can_be_read_from_its_latest_position(spark, workdir):
    messages(spark, f"{workdir}/raw_messages.parquet", 1)
    assert jobs.read_topic(spark, workdir).count() == 1
    assert jobs.read_topic(spark, workdir, "latest", f"{workdir}/state").isEmpty()
    later = [(0, 2, dt.datetime(2100, 1, 1), b"")]
    spark.createDataFrame(later, TOPIC_SCHEMA).write.mode("append").parquet(f"{workdir}/raw_messages.parquet")
    assert [r["offset"] for r in jobs.read_topic(spark, workdir, "latest", f"{workdir}/state").collect()] == [2]
