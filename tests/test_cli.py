"""The command-line entry point lists and runs jobs."""

import os

from logwarden.__main__ import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    assert {"conversion_funnel", "blocklist", "live_metrics_stream", "attacker_classifier",
            "security_dashboard_refresh", "approx_top_talkers"} <= names
    assert len(names) >= 70


def test_run_a_job_to_a_folder(spark, data_root, tmp_path):
    out = str(tmp_path / "funnel")
    assert main(["conversion_funnel", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    rows = spark.read.parquet(out).orderBy("step").collect()
    assert [r["stage"] for r in rows] == ["Home", "Products", "Cart", "Checkout"]
