"""Every operator accepts an empty log and returns typed, sensible results."""

import pytest

from logwarden.operators import (business, detect, evaluate, ingest, security, sketches, traffic,
                                 windows)
from logwarden.schema import LAKE_SCHEMA, TOPIC_SCHEMA

LABELS = "ip string, is_attacker boolean, labelled_by string, labelled_at timestamp"


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], LAKE_SCHEMA)


@pytest.mark.parametrize("op", [
    detect.blocklist, detect.blocklist_detail, detect.ip_profile, detect.rule_overlap,
    business.clean_traffic, business.page_share, business.daily_conversion,
    security.top_offenders, security.threat_map, security.attacked_urls, security.scraped_urls,
    security.status_distribution, traffic.traffic_trend, traffic.server_error_rate,
    traffic.daily_traffic_summary, traffic.blocked_traffic_share, windows.new_offenders_per_day,
    windows.tumbling_offenders, windows.sliding_offenders,
    windows.peak_window_counts, windows.low_and_slow_ips, windows.offender_timeline,
    sketches.approx_distinct_ips_per_hour, sketches.approx_top_talkers,
    ingest.late_arrivals, ingest.encode_logs,
], ids=lambda f: f.__name__)
def test_no_rows_out(empty, op):
    assert op(empty).count() == 0


def test_one_row_summaries(spark, empty):
    assert detect.blocked_ip_count(empty).collect()[0]["blocked_ips"] == 0
    assert security.total_requests(empty).collect()[0]["total_requests"] == 0
    metrics = ingest.ingest_metrics(empty).collect()[0]
    assert metrics["rows"] == 0 and metrics["rows_per_sec"] is None
    quantiles = sketches.approx_delay_quantiles(empty).collect()[0]
    assert quantiles["rows"] == 0 and quantiles["p50_sec"] is None
    labels = spark.createDataFrame([], LABELS)
    quality = evaluate.detection_quality(empty, labels).collect()[0]
    assert (quality["tp"], quality["accuracy"]) == (0, None)
    sweep = evaluate.threshold_sweep(empty, labels).collect()
    assert sorted((r["threshold"], r["tp"], r["fpr"]) for r in sweep) == [
        (5, 0, None), (10, 0, None), (20, 0, None)]
    best = evaluate.optimal_thresholds(empty, labels).collect()
    assert sorted((r["rule"], r["threshold"], r["f1"], r["precision"]) for r in best) == [
        ("brute_force", 0, 0.0, None), ("scanner", 0, 0.0, None), ("scraper", 0, 0.0, None)]


def test_empty_topic(spark):
    raw = spark.createDataFrame([], TOPIC_SCHEMA)
    assert ingest.parse_messages(raw).count() == 0
    assert ingest.quarantine_summary(raw).count() == 0
