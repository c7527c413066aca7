"""Learned detectors: held-out quality, coverage and score ranges."""

import datetime as dt
import os

from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from logwarden.operators import learning
from logwarden.sources.tables import read_access_log, read_table
from tests.rows import lake_df


def test_classifier_held_out_quality_and_saved_model(spark, data_root, workdir):
    data = os.path.join(data_root, "sf0.01")
    logs = read_access_log(spark, data)
    path = os.path.join(workdir, "model")
    rows = learning.attacker_classifier(logs, read_table(spark, data, "ip_labels"),
                                        model_path=path).collect()
    tp = sum(r["predicted"] and r["is_attacker"] for r in rows)
    fp = sum(r["predicted"] and not r["is_attacker"] for r in rows)
    fn = sum((not r["predicted"]) and r["is_attacker"] for r in rows)
    assert tp / (tp + fn) >= 0.8 and tp / (tp + fp) >= 0.8
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    assert len({r["ip"] for r in rows}) == len(rows)
    scored = learning.score_clients(logs, PipelineModel.load(path))
    assert scored.count() == learning.ip_features(logs).count()


def test_classifier_runs_in_a_session_that_has_observed_metrics(spark):
    seen = Observation()
    assert spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).count() == 3 and seen.get["n"] == 3
    t = dt.datetime(2026, 3, 19)
    # Made-up clients: every other one asks for missing pages only.
    logs = lake_df(spark, [(f"c{i}", f"/p{j}", "GET", 404 if i % 2 else 200, t + dt.timedelta(seconds=j), 1, t)
                           for i in range(40) for j in range(3 + i % 5)])
    labels = spark.createDataFrame([(f"c{i}", bool(i % 2), t) for i in range(40)],
                                   "ip string, is_attacker boolean, labelled_at timestamp")
    rows = learning.attacker_classifier(logs, labels).collect()
    assert len(rows) == 40 and all(r["predicted"] == r["is_attacker"] for r in rows)


def test_kmeans_and_forest_cover_every_client(spark):
    t = dt.datetime(2026, 3, 19)
    rows = [(f"v{i}", "/home", "GET", 200, t + dt.timedelta(seconds=i), 1, t) for i in range(300)]
    rows += [("bot", f"/p{i}", "GET", 404, t + dt.timedelta(seconds=i % 30), 1, t) for i in range(400)]
    logs = lake_df(spark, rows)
    clusters = learning.kmeans_ip_clusters(logs, k=2).collect()
    assert len(clusters) == 301
    scores = {r["ip"]: r["score"] for r in learning.isolation_forest_scores(logs, trees=50).collect()}
    assert len(scores) == 301 and all(0 < s < 1 for s in scores.values())
    assert scores["bot"] > max(v for k, v in scores.items() if k != "bot")
