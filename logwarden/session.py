"""Session settings and scratch folders.

``recommended_conf`` lists the settings the jobs are designed for: adaptive
query execution (runtime broadcast of small join sides, skew splitting,
partition coalescing) and a UTC session clock. Jobs never rely on a
machine-local folder: anything they write for their own use goes below the
cluster's checkpoint directory (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # AQE turns a sort-merge join into a broadcast join only after it has
    # measured the small side; this is the size cap for that decision.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are tuned for; pass them to the session builder."""
    return dict(RECOMMENDED_CONF)


def build_session(app_name: str = "logwarden", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names.

    Reads ``spark.checkpoint.dir`` from the session (or the directory set with
    ``SparkContext.setCheckpointDir``). Raises when neither is set, because a
    machine-local fallback would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job state")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/logwarden/{job}-{uuid.uuid4().hex[:12]}"
