"""Small operators: labels, renames, stage alignment, time coercion, ranking."""

import datetime as dt

from pyspark.sql import functions as F

from logwarden.functions.labels import status_label
from logwarden.functions.metrics import gauge_max, safe_pct
from logwarden.functions.time import coerce_time, floor_second, lookback_start, utc_date
from logwarden.operators.business import align_stages
from logwarden.operators.filters import label_columns
from logwarden.operators.ingest import union_logs
from logwarden.operators.security import rank_offenders


def test_status_label(spark):
    df = spark.createDataFrame([(200,), (302,), (None,)], "status int")
    got = [r[0] for r in df.select(status_label("status", {200: "200 (OK)"})).collect()]
    assert got == ["200 (OK)", "302", None]


def test_label_columns_and_union(spark):
    a = spark.createDataFrame([(1, "x")], "n long, s string")
    b = spark.createDataFrame([("y",)], "s string")
    assert label_columns(a, {"n": "Requests"}).columns == ["Requests", "s"]
    assert sorted(map(tuple, union_logs(a, b).collect()), key=str) == [(1, "x"), (None, "y")]


def test_align_stages_keeps_empty_stages_in_order(spark):
    stages = spark.createDataFrame([(2, "Products", "/products"), (1, "Home", "/home"),
                                    (3, "Cart", "/cart")], "step long, stage string, url string")
    counts = spark.createDataFrame([("/home", 5), ("/cart", 1), ("/other", 9)],
                                   "url string, count long")
    got = [tuple(r) for r in align_stages(counts, stages).collect()]
    assert got == [(1, "Home", "/home", 5), (2, "Products", "/products", None),
                   (3, "Cart", "/cart", 1)]


def test_time_functions(spark):
    df = spark.createDataFrame([("2026-03-19 10:05:22",), ("2026-03-19T17:05:22+07:00",),
                                ("soon",), (None,)], "s string")
    got = [r[0] for r in df.select(coerce_time("s")).collect()]
    t = dt.datetime(2026, 3, 19, 10, 5, 22)
    assert got[:2] == [t, t] and got[2:] == [None, None]
    row = spark.createDataFrame([(dt.datetime(2026, 3, 19, 23, 59, 59, 900000),)], "t timestamp") \
        .select(floor_second("t").alias("s"), lookback_start("t", 60).alias("b"),
                utc_date("t").alias("d")).collect()[0]
    assert row["s"] == dt.datetime(2026, 3, 19, 23, 59, 59)
    assert row["b"] == dt.datetime(2026, 3, 19, 23, 58, 59, 900000)
    assert row["d"] == dt.date(2026, 3, 19)


def test_metric_helpers(spark):
    df = spark.createDataFrame([(1, 32, 44), (0, 0, 117), (2675, 100000, 0)], "a long, b long, n long")
    got = df.select(safe_pct("a", "b").alias("p"), gauge_max(F.col("n")).alias("g")).collect()
    assert [(r["p"], r["g"]) for r in got] == [(3.12, 150), (0.0, 167), (2.68, 150)]


def test_rank_offenders_breaks_ties_by_ip(spark):
    df = spark.createDataFrame([("r", "b", 5), ("r", "a", 5), ("r", "c", 9), ("s", "z", 1)],
                               "rule string, ip string, count long")
    got = [tuple(r) for r in rank_offenders(df, k=2).orderBy("rule", "rank").collect()]
    assert got == [("r", 1, "c", 9), ("r", 2, "a", 5), ("s", 1, "z", 1)]
