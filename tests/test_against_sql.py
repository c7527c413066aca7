"""Every job that has a plain-SQL statement is compared with DuckDB on the same tables."""

import os

import pytest

from logwarden.plans import business, detection, evaluation, ingest, security, streams, traffic, windows
from tests.oracle import assert_same, duck

CASES = {
    "brute_force_ips": (detection.brute_force_ips, detection.BRUTE_FORCE_IPS_SQL),
    "scanner_ips": (detection.scanner_ips, detection.SCANNER_IPS_SQL),
    "scraper_ips": (detection.scraper_ips, detection.SCRAPER_IPS_SQL),
    "blocklist": (detection.blocklist, detection.BLOCKLIST_SQL),
    "intruder_ips": (detection.intruder_ips, detection.INTRUDER_IPS_SQL),
    "blocklist_detail": (detection.blocklist_detail, detection.BLOCKLIST_DETAIL_SQL),
    "blocked_ip_count": (detection.blocked_ip_count, detection.BLOCKED_IP_COUNT_SQL),
    "rule_overlap": (detection.rule_overlap, detection.RULE_OVERLAP_SQL),
    "ip_profile": (detection.ip_profile, detection.IP_PROFILE_SQL),
    "clean_traffic": (business.clean_traffic, business.CLEAN_TRAFFIC_SQL),
    "business_kpis": (business.business_kpis, business.BUSINESS_KPIS_SQL),
    "conversion_rate": (business.conversion_rate, business.CONVERSION_RATE_SQL),
    "page_share": (business.page_share, business.PAGE_SHARE_SQL),
    "daily_conversion": (business.daily_conversion, business.DAILY_CONVERSION_SQL),
    "total_requests": (security.total_requests, security.TOTAL_REQUESTS_SQL),
    "security_kpis": (security.security_kpis, security.SECURITY_KPIS_SQL),
    "risk_gauge": (security.risk_gauge, security.RISK_GAUGE_SQL),
    "threat_map": (security.threat_map, security.THREAT_MAP_SQL),
    "top_offenders": (security.top_offenders, security.TOP_OFFENDERS_SQL),
    "intrusion_traffic": (security.intrusion_traffic, security.INTRUSION_TRAFFIC_SQL),
    "scraper_traffic": (security.scraper_traffic, security.SCRAPER_TRAFFIC_SQL),
    "status_distribution": (security.status_distribution, security.STATUS_DISTRIBUTION_SQL),
    "status_filter": (security.status_filter, security.STATUS_FILTER_SQL),
    "url_filter": (security.url_filter, security.URL_FILTER_SQL),
    "blocklist_diff": (security.blocklist_diff, security.BLOCKLIST_DIFF_SQL),
    "blocklist_upsert": (security.blocklist_upsert, security.BLOCKLIST_UPSERT_SQL),
    "traffic_trend": (traffic.traffic_trend, traffic.TRAFFIC_TREND_SQL),
    "trend_as_of": (traffic.trend_as_of, traffic.TREND_AS_OF_SQL),
    "recent_logs": (traffic.recent_logs, traffic.RECENT_LOGS_SQL),
    "server_error_rate": (traffic.server_error_rate, traffic.SERVER_ERROR_RATE_SQL),
    "daily_traffic_summary": (traffic.daily_traffic_summary, traffic.DAILY_TRAFFIC_SUMMARY_SQL),
    "blocked_traffic_share": (traffic.blocked_traffic_share, traffic.BLOCKED_TRAFFIC_SHARE_SQL),
    "tumbling_offenders": (windows.tumbling_offenders, windows.TUMBLING_OFFENDERS_SQL),
    "sliding_offenders": (windows.sliding_offenders, windows.SLIDING_OFFENDERS_SQL),
    "peak_window_counts": (windows.peak_window_counts, windows.PEAK_WINDOW_COUNTS_SQL),
    "low_and_slow_ips": (windows.low_and_slow_ips, windows.LOW_AND_SLOW_IPS_SQL),
    "offender_timeline": (windows.offender_timeline, windows.OFFENDER_TIMELINE_SQL),
    "new_offenders_per_day": (windows.new_offenders_per_day, windows.NEW_OFFENDERS_PER_DAY_SQL),
    "attack_incidents": (windows.attack_incidents, windows.ATTACK_INCIDENTS_SQL),
    "blocking_impact": (windows.blocking_impact, windows.BLOCKING_IMPACT_SQL),
    "client_anomaly_scores": (windows.client_anomaly_scores, windows.CLIENT_ANOMALY_SCORES_SQL),
    "page_flow": (business.page_flow, business.PAGE_FLOW_SQL),
    "path_threats": (security.path_threats, security.PATH_THREATS_SQL),
    "hidden_attackers": (security.hidden_attackers, security.HIDDEN_ATTACKERS_SQL),
    "coordinated_attackers": (security.coordinated_attackers, security.COORDINATED_ATTACKERS_SQL),
    "successful_attacks": (security.successful_attacks, security.SUCCESSFUL_ATTACKS_SQL),
    "visit_funnel": (business.visit_funnel, business.VISIT_FUNNEL_SQL),
    "conversion_restatement": (business.conversion_restatement, business.CONVERSION_RESTATEMENT_SQL),
    "detection_quality": (evaluation.detection_quality, evaluation.DETECTION_QUALITY_SQL),
    "threshold_sweep": (evaluation.threshold_sweep, evaluation.THRESHOLD_SWEEP_SQL),
    "optimal_threshold_search": (evaluation.optimal_threshold_search,
                                 evaluation.OPTIMAL_THRESHOLD_SEARCH_SQL),
    "read_topic": (ingest.read_topic, ingest.READ_TOPIC_SQL),
    "parse_messages": (ingest.parse_messages, ingest.PARSE_MESSAGES_SQL),
    "validate_messages": (ingest.validate_messages, ingest.VALIDATE_MESSAGES_SQL),
    "quarantine_summary": (ingest.quarantine_summary, ingest.QUARANTINE_SUMMARY_SQL),
    "union_lake_and_backlog": (ingest.union_lake_and_backlog, ingest.UNION_LAKE_AND_BACKLOG_SQL),
    "ingest_metrics": (ingest.ingest_metrics, ingest.INGEST_METRICS_SQL),
    "late_arrivals": (ingest.late_arrivals, ingest.LATE_ARRIVALS_SQL),
    "batch_rollups": (ingest.batch_rollups, ingest.BATCH_ROLLUPS_SQL),
    "lake_to_parquet": (ingest.lake_to_parquet, ingest.LAKE_TO_PARQUET_SQL),
    "flood_watch": (streams.flood_watch, streams.FLOOD_WATCH_SQL),
    "reprocess_quarantine": (ingest.reprocess_quarantine, ingest.REPROCESS_QUARANTINE_SQL),
    "evolve_lake_schema": (ingest.evolve_lake_schema, ingest.EVOLVE_LAKE_SCHEMA_SQL),
    "ingest_into_existing_lake": (ingest.ingest_into_existing_lake, ingest.INGEST_INTO_EXISTING_LAKE_SQL),
    "compacted_rollups": (ingest.compacted_rollups, ingest.ROLLUP_REFRESH_SQL),
    "ingest_messages_to_lake": (ingest.ingest_messages_to_lake, ingest.INGESTED_ROWS_SQL),
    "ingest_exactly_once": (ingest.ingest_exactly_once, ingest.INGESTED_ROWS_SQL),
}

ORDERED = {
    "conversion_funnel": (business.conversion_funnel, business.CONVERSION_FUNNEL_SQL),
    "attacked_urls": (security.attacked_urls, security.ATTACKED_URLS_SQL),
    "scraped_urls": (security.scraped_urls, security.SCRAPED_URLS_SQL),
}

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, scale, name):
    data_dir, con = scale
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), con, sql)


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_matches_sql_in_order(spark, scale, name):
    data_dir, con = scale
    job, sql = ORDERED[name]
    assert_same(job(spark, data_dir), con, sql, ordered=True)


def test_funnel_at_smallest_scale(spark, data_root):
    rows = business.conversion_funnel(spark, os.path.join(data_root, "sf0.001")).collect()
    assert [r["step"] for r in rows] == [1, 2, 3, 4]
    assert [r["stage"] for r in rows] == ["Home", "Products", "Cart", "Checkout"]
