"""Learned detection jobs over per-client behaviour profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwarden.operators import learning
from logwarden.session import scratch_dir
from logwarden.sources.tables import read_access_log, read_table


def kmeans_ip_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Behaviour clusters of clients and each client's distance to its centre."""
    return learning.kmeans_ip_clusters(read_access_log(spark, data_dir), k)


def attacker_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Held-out attacker scores of labelled clients; the fitted model is saved."""
    model_path = model_path or scratch_dir(spark, "attacker-model")
    return learning.attacker_classifier(read_access_log(spark, data_dir),
                                        read_table(spark, data_dir, "ip_labels"),
                                        model_path=model_path)


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest anomaly score of every client."""
    return learning.isolation_forest_scores(read_access_log(spark, data_dir))
