"""A client holding a third of all rows: results are the same whether the
blocklist is broadcast or joined by a sort-merge join that splits the skewed
partition."""

import datetime as dt

import pytest

from logwarden.operators import business, detect, security, windows
from tests.rows import lake_df

T = dt.datetime(2026, 3, 19)

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
}


@pytest.fixture
def skewed(spark):
    rows = [("hot", f"/products?page={i % 50}", "GET", 200, T + dt.timedelta(seconds=i), 1, T)
            for i in range(3000)]
    rows += [(f"v{i}", "/home", "GET", 200, T + dt.timedelta(seconds=i), 1, T) for i in range(5000)]
    rows += [(f"g{i % 40}", "/login", "POST", 401, T + dt.timedelta(seconds=i), 1, T)
             for i in range(1000)]
    return lake_df(spark, rows).repartition(16)


def results(logs):
    return {
        "clean": business.clean_traffic(logs).count(),
        "kpis": business.business_kpis(logs).collect()[0].asDict(),
        "shares": sorted(map(tuple, business.page_share(logs).collect())),
        "scraped": security.scraped_urls(logs).collect(),
        "timeline": sorted(map(tuple, windows.offender_timeline(logs).collect())),
        "detail": sorted(map(tuple, detect.blocklist_detail(logs).collect())),
    }


def test_same_results_without_broadcast(spark, skewed, monkeypatch):
    expected = results(skewed)
    monkeypatch.setattr(detect, "MAX_BROADCAST_ROWS", -1)
    saved = {k: spark.conf.get(k, None) for k in NO_BROADCAST}
    try:
        for k, v in NO_BROADCAST.items():
            spark.conf.set(k, v)
        plan = business.clean_traffic(skewed)
        plan.collect()
        assert "BroadcastHashJoin" not in plan._jdf.queryExecution().executedPlan().toString()
        assert results(skewed) == expected
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert expected["clean"] == 5000
    assert expected["kpis"]["home_visits"] == 5000
    assert [(r["url"], r["count"]) for r in expected["scraped"]][-1] == ("/products?page=9", 60)
