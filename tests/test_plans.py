"""Physical plans of the batch jobs: no Python in the hot path, no cross joins,
no window without a partition key, filters reaching the scan."""

import os

import pytest

from logwarden.plans import business, detection, evaluation, security, traffic, windows

BATCH_JOBS = [
    detection.blocklist, detection.blocklist_detail, detection.ip_profile,
    business.clean_traffic, business.business_kpis, business.conversion_funnel,
    business.page_share, business.daily_conversion, security.security_kpis,
    security.top_offenders, security.threat_map, security.attacked_urls,
    security.status_distribution, security.blocklist_upsert, traffic.traffic_trend,
    traffic.daily_traffic_summary, windows.sliding_offenders, windows.low_and_slow_ips,
    windows.offender_timeline, windows.new_offenders_per_day, traffic.blocked_traffic_share,
    evaluation.detection_quality, evaluation.threshold_sweep,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_plan_shape(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    for node in FORBIDDEN:
        assert node not in plan, node
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition(" in line:
            assert "windowspecdefinition(specifiedwindowframe" not in line, line


def test_status_filter_reaches_the_scan(spark, data_root):
    df = business.business_kpis(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    assert "PushedFilters: [In(status" in plan or "PushedFilters: [IsNotNull(status)" in plan \
        or "In(status," in plan
    scans = [l for l in plan.splitlines() if "FileScan parquet" in l]
    assert scans and all("batch_id" not in l and "ingested_at" not in l for l in scans)
