"""Thresholds, priorities, NULL keys and the empty log on a hand-built log."""

from logwarden.operators import business, detect, security
from tests.rows import boundary_log, lake_df


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_security_kpis(spark):
    row = security.security_kpis(boundary_log(spark)).collect()[0]
    assert row.asDict() == {"total_requests": 185, "brute_force_ips": 2, "scanner_ips": 2,
                            "blocked_ips": 4}


def test_strict_thresholds_and_null_ip(spark):
    logs = boundary_log(spark)
    assert as_dict(detect.brute_force_ips(logs), "ip", "count") == {"b": 11, "g": 11}
    assert as_dict(detect.scanner_ips(logs), "ip", "count") == {"d": 11, "g": 20}
    assert as_dict(detect.scraper_ips(logs), "ip", "count") == {"f": 31}


def test_top_offenders_ranked_with_ties_by_ip(spark):
    rows = security.top_offenders(boundary_log(spark)).orderBy("rule", "rank").collect()
    got = [(r["rule"], r["rank"], r["ip"], r["count"]) for r in rows]
    assert got == [("brute_force", 1, "b", 11), ("brute_force", 2, "g", 11),
                   ("scanner", 1, "g", 20), ("scanner", 2, "d", 11),
                   ("scraper", 1, "f", 31)]


def test_first_rule_wins(spark):
    rows = {r["ip"]: (r["rule"], r["count"])
            for r in detect.blocklist_detail(boundary_log(spark)).collect()}
    assert rows == {"b": ("brute_force", 11), "d": ("scanner", 11), "f": ("scraper", 31),
                    "g": ("brute_force", 11)}


def test_risk_gauge(spark):
    row = security.risk_gauge(boundary_log(spark)).collect()[0]
    assert (row["blocked_ips"], row["gauge_max"], row["band"]) == (4, 150, "low")
    assert abs(row["low_end"] - 45) < 1e-9 and abs(row["medium_end"] - 105) < 1e-9


def test_status_mix(spark):
    rows = {r["status"]: (r["label"], r["count"], r["pct"])
            for r in security.status_distribution(boundary_log(spark)).collect()}
    assert {k: v[1] for k, v in rows.items()} == {200: 97, 302: 1, 401: 43, 404: 43}
    assert rows[302][0] == "302" and rows[200][0] == "200 (OK)"
    assert abs(rows[200][2] - 97 * 100 / 184) < 1e-9
    assert abs(sum(v[2] for v in rows.values()) - 100) < 1e-9


def test_attacked_and_scraped_urls_in_order(spark):
    logs = boundary_log(spark)
    got = [(r["url"], r["count"]) for r in security.attacked_urls(logs).collect()]
    assert got == [("/admin", 13), ("/.env", 20), ("/login", 22)]
    got = [(r["url"], r["count"]) for r in security.scraped_urls(logs).collect()]
    assert got == [("/products", 31)]


def test_clean_traffic_and_kpis(spark):
    logs = boundary_log(spark)
    assert business.clean_traffic(logs).count() == 63
    assert business.business_kpis(logs).collect()[0].asDict() == {
        "home_visits": 32, "product_views": 30, "cart_adds": 0, "checkouts": 1}
    funnel = [(r["step"], r["count"]) for r in business.conversion_funnel(logs).collect()]
    assert funnel == [(1, 32), (2, 30), (3, None), (4, 1)]
    rate = business.conversion_rate(logs).collect()[0]
    assert (rate["visits"], rate["sales"], rate["cvr_pct"]) == (32, 1, 3.12)


def test_empty_log(spark):
    empty = lake_df(spark, [])
    assert security.security_kpis(empty).collect()[0].asDict() == {
        "total_requests": 0, "brute_force_ips": 0, "scanner_ips": 0, "blocked_ips": 0}
    assert business.conversion_rate(empty).collect()[0]["cvr_pct"] == 0.0
    funnel = business.conversion_funnel(empty).collect()
    assert [r["count"] for r in funnel] == [None] * 4
    assert security.risk_gauge(empty).collect()[0]["band"] == "low"
    assert detect.blocked_ip_count(empty).collect()[0]["blocked_ips"] == 0


def test_gauge_bands(spark):
    def band(n):
        spec = [(f"10.0.{i // 256}.{i % 256}", "/login", 401, 11) for i in range(n)]
        from tests.rows import lake_rows
        return security.risk_gauge(lake_df(spark, lake_rows(spec))).collect()[0]["band"]
    assert [band(n) for n in (44, 45, 116, 117)] == ["low", "medium", "medium", "high"]


def test_top_k_cut(spark):
    from tests.rows import lake_rows
    spec = [(f"ip{i:03d}", "/login", 401, 11) for i in range(101)]
    rows = security.top_offenders(lake_df(spark, lake_rows(spec)), k=100).collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, 101))
    assert sorted(r["ip"] for r in rows) == [f"ip{i:03d}" for i in range(100)]


def test_exact_text_ips(spark):
    from tests.rows import lake_rows
    spec = [("10.1.2.3", "/login", 401, 6), (" 10.1.2.3", "/login", 401, 6)]
    assert detect.brute_force_ips(lake_df(spark, lake_rows(spec))).count() == 0


def test_ip_profile_null_row_never_flagged(spark):
    rows = {r["ip"]: r for r in detect.ip_profile(boundary_log(spark)).collect()}
    assert rows[None]["requests"] == 24 and not rows[None]["is_blocked"]
    assert rows["g"]["is_brute_force"] and rows["g"]["is_scanner"] and rows["g"]["is_blocked"]
    assert rows["i"]["requests"] == 1 and not rows["i"]["is_blocked"]
