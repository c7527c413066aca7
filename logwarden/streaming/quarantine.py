"""A second, more lenient reading of rejected messages.

The quarantine is a published table (``sources.published``), so it is replaced
in one commit. A review reads its current version, stores what can now be
understood in a lake folder named for that version, and then publishes the
messages that are left as the next version. A review that stops before that
commit leaves the quarantine as it was; the next one reads the same version and
replaces the same folder, so no message is lost or stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators.ingest import check_messages
from logwarden.schema import LOG_COLUMNS
from logwarden.sources.lake import write_lake
from logwarden.sources.published import current_version, publish_tables, read_published

TABLE = "quarantine"


def quarantine_messages(rejected: DataFrame, quarantine: str) -> None:
    """Adds rejected messages (``partition, offset, value, reason``) to the quarantine; those it holds already stay once."""
    spark, new = rejected.sparkSession, rejected.select("partition", "offset", "value", "reason")
    if current_version(spark, quarantine) is not None:
        held = read_quarantine(spark, quarantine)
        new = held.union(new.join(held, ["partition", "offset"], "left_anti").select(*held.columns))
    publish_tables(spark, {TABLE: new}, quarantine)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """(partition, offset, value, reason) of the messages in quarantine."""
    return read_published(spark, quarantine, TABLE)


def review_quarantine(spark: SparkSession, quarantine: str, lake: str, fmt: str = "parquet") -> DataFrame:
    """Moves messages that a lenient reading understands from the quarantine to the lake.

    Returns a row per message that was in quarantine: ``partition, offset,
    recovered, reason`` (why it stays) and the log columns, null unless
    recovered. One review of a quarantine may run at a time.
    """
    version = current_version(spark, quarantine)
    checked = check_messages(read_quarantine(spark, quarantine), lenient=True).checkpoint()
    recovered = F.col("reason").isNull()
    understood = checked.where(recovered)
    if not understood.isEmpty():
        write_lake(understood.select(*LOG_COLUMNS, F.current_timestamp().alias("ingested_at")),
                   f"{lake.rstrip('/')}/review={version}", fmt, mode="overwrite")
        publish_tables(spark, {TABLE: checked.where(~recovered).select("partition", "offset", "value", "reason")},
                       quarantine, version + 1)
    return checked.select("partition", "offset", recovered.alias("recovered"), "reason",
                          *[F.when(recovered, F.col(c)).alias(c) for c in LOG_COLUMNS])
