"""Label resolution and detection-quality arithmetic."""

import datetime as dt

from logwarden.operators import evaluate
from tests.rows import lake_df, lake_rows

LABELS = "ip string, is_attacker boolean, labelled_by string, labelled_at timestamp"
T = dt.datetime(2026, 3, 1)


def test_resolve_labels(spark):
    later = T + dt.timedelta(days=1)
    rows = [("a", True, "analyst", T), ("a", False, "analyst", later),      # reversed later
            ("b", False, "honeypot", later), ("b", True, "threat_feed", later),  # tie: attacker
            ("c", None, "analyst", later), ("c", False, "analyst", T),      # null ignored
            ("d", None, "analyst", T),                                      # nothing resolved
            (" a", True, "analyst", T)]                                     # different text
    got = {r["ip"]: r["is_attacker"] for r in
           evaluate.resolve_labels(spark.createDataFrame(rows, LABELS)).collect()}
    assert got == {"a": False, "b": True, "c": False, " a": True}


def test_published_confusion_arithmetic(spark):
    attackers = [f"att{i}" for i in range(25)]
    benign = [f"ok{i}" for i in range(75)]
    flagged = attackers[:21] + benign[:1]
    spec = [(ip, "/login", 401, 11) for ip in flagged]
    spec += [(ip, "/home", 200, 1) for ip in attackers[21:] + benign[1:]]
    logs = lake_df(spark, lake_rows(spec))
    labels = spark.createDataFrame([(ip, True, "analyst", T) for ip in attackers]
                                   + [(ip, False, "analyst", T) for ip in benign], LABELS)
    row = evaluate.detection_quality(logs, labels).collect()[0]
    assert (row["tp"], row["fp"], row["tn"], row["fn"]) == (21, 1, 74, 4)
    assert abs(row["accuracy"] - 0.95) < 1e-12 and abs(row["recall"] - 0.84) < 1e-12
    assert abs(row["precision"] - 21 / 22) < 1e-12 and abs(row["fpr"] - 1 / 75) < 1e-12


def test_threshold_sweep_and_search(spark):
    spec = [("burst", "/login", 401, 12), ("slow", "/login", 401, 1), ("calm", "/home", 200, 1)]
    rows = lake_rows(spec)
    # Spread the slow client over 12 minutes: 12 failures, never more than one a minute.
    rows += [("slow", "/login", "POST", 401, T + dt.timedelta(minutes=m), 1, T) for m in range(1, 12)]
    logs = lake_df(spark, rows)
    labels = spark.createDataFrame([("burst", True, "a", T), ("slow", True, "a", T),
                                    ("calm", False, "a", T)], LABELS)
    sweep = {r["threshold"]: (r["tp"], r["fn"]) for r in evaluate.threshold_sweep(logs, labels).collect()}
    assert sweep == {5: (1, 1), 10: (1, 1), 20: (0, 2)}
    best = {r["rule"]: (r["threshold"], r["f1"]) for r in
            evaluate.optimal_thresholds(logs, labels).collect()}
    assert best["brute_force"] == (0, 1.0)
