"""Dashboard refreshes publish all of their tables under one committed version."""

import os

import pytest

from logwarden.operators import business, security, views
from logwarden.sources.published import current_version, publish_tables, read_published
from tests.rows import boundary_log


def test_business_view_matches_single_queries(spark):
    logs = boundary_log(spark)
    view = views.business_view(logs).tables
    summary = view["summary"].collect()[0].asDict()
    assert summary == {**business.business_kpis(logs).collect()[0].asDict(), "cvr_pct": 3.12}
    assert view["conversion_funnel"].collect() == business.conversion_funnel(logs).collect()


def test_security_view_matches_single_queries(spark):
    logs = boundary_log(spark)
    view = views.security_view(logs).tables
    assert view["kpis"].collect() == security.security_kpis(logs).collect()
    assert view["risk_gauge"].collect() == security.risk_gauge(logs).collect()
    assert sorted(view["top_offenders"].collect()) == sorted(security.top_offenders(logs).collect())
    assert sorted(view["threat_map"].collect()) == sorted(security.threat_map(logs).collect())


def test_publish_is_versioned(spark, workdir):
    root = os.path.join(workdir, "pub")
    with pytest.raises(FileNotFoundError):
        read_published(spark, root, "t")
    v0 = publish_tables(spark, {"t": spark.range(3), "u": spark.range(1)}, root)
    v1 = publish_tables(spark, {"t": spark.range(5), "u": spark.range(2)}, root)
    assert (v0, v1, current_version(spark, root)) == (0, 1, 1)
    assert read_published(spark, root, "t").count() == 5
    # Tables written without a manifest row are not visible to readers.
    spark.range(9).write.parquet(os.path.join(root, "v=2", "t"))
    assert read_published(spark, root, "t").count() == 5
