"""Dashboard refresh jobs: recompute a whole view from the lake and publish it at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators import views
from logwarden.plans.business import BUSINESS_SUMMARY_SQL
from logwarden.session import scratch_dir
from logwarden.sources.published import publish_tables, read_published
from logwarden.sources.tables import (read_access_log, read_funnel_stages, read_rules,
                                      read_table)

BUSINESS_DASHBOARD_REFRESH_SQL = BUSINESS_SUMMARY_SQL


def security_dashboard_refresh(spark: SparkSession, data_dir: str,
                               out: str | None = None) -> DataFrame:
    """Publish every security table together; returns the published headline row.

    The row adds the risk band and the published version to the four KPIs.
    """
    out = out or scratch_dir(spark, "security-view")
    view = views.security_view(read_access_log(spark, data_dir), read_rules(spark, data_dir),
                               read_table(spark, data_dir, "status_labels"))
    try:
        version = publish_tables(spark, view.tables, out)
    finally:
        view.release()
    kpis = read_published(spark, out, "kpis")
    band = read_published(spark, out, "risk_gauge").select("band").collect()[0]["band"]
    return kpis.select("*", F.lit(band).alias("band"), F.lit(version).cast("bigint").alias("version"))


def business_dashboard_refresh(spark: SparkSession, data_dir: str,
                               out: str | None = None) -> DataFrame:
    """Publish KPIs, funnel and page share together; returns the published KPI row."""
    out = out or scratch_dir(spark, "business-view")
    view = views.business_view(read_access_log(spark, data_dir), read_rules(spark, data_dir),
                               read_funnel_stages(spark, data_dir))
    try:
        publish_tables(spark, view.tables, out)
    finally:
        view.release()
    return read_published(spark, out, "summary")
