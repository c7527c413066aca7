"""Ingest jobs: the topic backlog, message decoding and validation, lake health,
and the streaming jobs that move messages into the lake."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators import ingest
from logwarden.schema import LOG_COLUMNS
from logwarden.session import scratch_dir
from logwarden.sources.growing import append_growing, read_growing
from logwarden.sources.lake import read_lake, read_parquet_lake, write_lake, write_parquet_by_date
from logwarden.sources.published import current_version
from logwarden.sources.tables import read_access_log, stream_path, table_path
from logwarden.sources.topic import publish_to_backlog, read_backlog, stream_backlog
from logwarden.streaming import ingest as stream_ingest
from logwarden.streaming.quarantine import quarantine_messages, review_quarantine
from logwarden.streaming.rollups import RollupStore
from logwarden.streaming.rollups import batch_rollups as rollups_of
from logwarden.streaming.runner import drain

BACKLOG = "raw_messages"
log = logging.getLogger(__name__)

# Permissive decoding of each message in SQL: wrong JSON types and unreadable
# times are NULL, and a payload that is not a JSON object gives five NULLs.
PARSED_MESSAGES_CTE = """
m AS (SELECT partition, "offset", try(decode(value)) AS s FROM raw_messages),
j AS (
  SELECT partition, "offset",
         CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS o
  FROM m),
f AS (
  SELECT partition, "offset", o,
    CASE WHEN json_type(o, '$.ip') = 'VARCHAR' THEN json_extract_string(o, '$.ip') END AS ip,
    CASE WHEN json_type(o, '$.url') = 'VARCHAR' THEN json_extract_string(o, '$.url') END AS url,
    CASE WHEN json_type(o, '$.method') = 'VARCHAR'
         THEN json_extract_string(o, '$.method') END AS method,
    CASE WHEN json_type(o, '$.status') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(o, '$.status') AS INTEGER) END AS status,
    CASE WHEN json_type(o, '$.time') = 'VARCHAR'
         THEN json_extract_string(o, '$.time') END AS t
  FROM j),
parsed AS (
  SELECT partition, "offset", o, ip, url, method, status,
    coalesce(timezone('UTC', try_strptime(t, '%Y-%m-%d %H:%M:%S')),
             try_strptime(t, '%Y-%m-%dT%H:%M:%S%z'),
             try_strptime(t, '%Y-%m-%dT%H:%M:%S.%f%z')) AS time
  FROM f)"""

READ_TOPIC_SQL = 'SELECT partition, "offset", broker_time, value FROM raw_messages'

PARSE_MESSAGES_SQL = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT partition, "offset", ip, url, method, status, time FROM parsed
"""

# The lake after consuming the whole topic: one parsed row per message.
INGESTED_ROWS_SQL = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT ip, url, method, status, time FROM parsed
"""

VALIDATE_MESSAGES_SQL = f"""
WITH {PARSED_MESSAGES_CTE}, r AS (
  SELECT partition, "offset",
    CASE WHEN o IS NULL THEN 'not_json'
         WHEN coalesce(json_type(o, '$.ip') NOT IN ('VARCHAR', 'NULL'), false)
           OR coalesce(json_type(o, '$.url') NOT IN ('VARCHAR', 'NULL'), false)
           OR coalesce(json_type(o, '$.method') NOT IN ('VARCHAR', 'NULL'), false)
           OR coalesce(json_type(o, '$.status') <> 'NULL' AND status IS NULL, false)
           OR coalesce(json_type(o, '$.time') <> 'NULL' AND time IS NULL, false) THEN 'bad_type'
         WHEN ip IS NULL OR url IS NULL OR method IS NULL OR status IS NULL OR time IS NULL
           THEN 'missing_field'
    END AS reason
  FROM parsed)
SELECT partition, "offset", reason IS NULL AS is_valid, reason FROM r
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH v AS ({VALIDATE_MESSAGES_SQL}), c AS (
  SELECT coalesce(reason, 'valid') AS reason, count(*) AS messages FROM v GROUP BY 1)
SELECT reason, messages, CAST(messages * 100.0 / sum(messages) OVER () AS DOUBLE) AS pct FROM c
"""

UNION_LAKE_AND_BACKLOG_SQL = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT ip, url, method, status, time, 'lake' AS origin FROM access_log
UNION ALL
SELECT ip, url, method, status, time, 'topic' AS origin FROM parsed
"""

INGEST_METRICS_SQL = """
WITH a AS (
  SELECT count(*) AS rows, count(DISTINCT batch_id) AS batches,
         min(ingested_at) AS first_ingest, max(ingested_at) AS last_ingest,
         (epoch_us(max(ingested_at)) - epoch_us(min(ingested_at))) / 1000000.0 AS seconds,
         max((epoch_us(ingested_at) - epoch_us(time)) / 1000000.0) AS max_delay_sec,
         avg((epoch_us(ingested_at) - epoch_us(time)) / 1000000.0) AS mean_delay_sec,
         count(*) FILTER (WHERE time > ingested_at) AS negative_delay_rows
  FROM access_log)
SELECT rows, batches, first_ingest, last_ingest, CAST(seconds AS DOUBLE) AS seconds,
       CAST(CASE WHEN seconds > 0 THEN rows / seconds END AS DOUBLE) AS rows_per_sec,
       CAST(max_delay_sec AS DOUBLE) AS max_delay_sec,
       CAST(mean_delay_sec AS DOUBLE) AS mean_delay_sec, negative_delay_rows
FROM a
"""

LATE_ARRIVALS_SQL = """
SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date, count(*) AS rows,
       count(*) FILTER (WHERE time IS NULL) AS untimed_rows,
       count(*) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(time)) / 1000000.0 > 60)
         AS late_rows,
       count(*) FILTER (WHERE time > ingested_at) AS future_rows
FROM access_log GROUP BY 1
"""

BATCH_ROLLUPS_SQL = """
SELECT batch_id, ip, url, status, count(*) AS requests FROM access_log GROUP BY ALL
"""

ROLLUP_REFRESH_SQL = """
SELECT ip, url, status, count(*) AS requests FROM access_log GROUP BY ALL
"""

VALIDATED_INGEST_SQL = f"""
WITH v AS ({VALIDATE_MESSAGES_SQL})
SELECT partition, "offset", reason FROM v WHERE NOT is_valid
"""

# Status as text of digits and time as text of ten digits (Unix seconds) are understood as well.
REPROCESS_QUARANTINE_SQL = f"""
WITH {PARSED_MESSAGES_CTE}, v AS ({VALIDATE_MESSAGES_SQL}), w AS (
  SELECT partition, "offset", o, ip, url, method,
         coalesce(status, CASE WHEN json_type(o, '$.status') = 'VARCHAR'
                                AND regexp_full_match(json_extract_string(o, '$.status'), '[0-9]+')
                               THEN TRY_CAST(json_extract_string(o, '$.status') AS INTEGER) END) AS status,
         coalesce(time, CASE WHEN json_type(o, '$.time') = 'VARCHAR'
                              AND regexp_full_match(json_extract_string(o, '$.time'), '[0-9]{{10}}')
                             THEN to_timestamp(CAST(json_extract_string(o, '$.time') AS BIGINT)) END) AS time
  FROM parsed JOIN v USING (partition, "offset") WHERE NOT is_valid
), r AS (
  SELECT *, CASE WHEN o IS NULL THEN 'not_json'
         WHEN coalesce(json_type(o, '$.ip') <> 'NULL' AND ip IS NULL, false)
           OR coalesce(json_type(o, '$.url') <> 'NULL' AND url IS NULL, false)
           OR coalesce(json_type(o, '$.method') <> 'NULL' AND method IS NULL, false)
           OR coalesce(json_type(o, '$.status') <> 'NULL' AND status IS NULL, false)
           OR coalesce(json_type(o, '$.time') <> 'NULL' AND time IS NULL, false) THEN 'bad_type'
         WHEN ip IS NULL OR url IS NULL OR method IS NULL OR status IS NULL OR time IS NULL THEN 'missing_field'
    END AS reason
  FROM w)
SELECT partition, "offset", reason IS NULL AS recovered, reason,
       CASE WHEN reason IS NULL THEN ip END AS ip, CASE WHEN reason IS NULL THEN url END AS url,
       CASE WHEN reason IS NULL THEN method END AS method, CASE WHEN reason IS NULL THEN status END AS status,
       CASE WHEN reason IS NULL THEN time END AS time
FROM r
"""

# Two more text fields of each message; rows of the older lake lack them.
EVOLVE_LAKE_SCHEMA_SQL = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT ip, url, method, status, time, NULL::VARCHAR AS ua, NULL::VARCHAR AS ref FROM access_log
UNION ALL
SELECT ip, url, method, status, time,
       CASE WHEN json_type(o, '$.ua') = 'VARCHAR' THEN json_extract_string(o, '$.ua') END,
       CASE WHEN json_type(o, '$.ref') = 'VARCHAR' THEN json_extract_string(o, '$.ref') END
FROM parsed
"""

INGEST_INTO_EXISTING_LAKE_SQL = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT ip, url, method, status, time FROM access_log
UNION ALL
SELECT ip, url, method, status, time FROM parsed JOIN raw_messages USING (partition, "offset")
WHERE broker_time >= TIMESTAMPTZ '2026-03-30 00:00:00+00'
"""

LAKE_TO_PARQUET_SQL = """
SELECT ip, url, method, status, time, batch_id, ingested_at,
       CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM access_log
"""


def _backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_backlog(spark, table_path(data_dir, BACKLOG))


def read_topic(spark: SparkSession, data_dir: str, start: str = "earliest", checkpoint: str | None = None) -> DataFrame:
    """The log topic, raw, with broker metadata, from its earliest position or from its latest.

    With ``latest`` the first run returns what arrives after it starts. Later
    runs with the same ``checkpoint`` keep that starting position.
    """
    if start == "earliest":
        return _backlog(spark, data_dir)
    if start != "latest":
        raise ValueError(f"start is 'earliest' or 'latest', not {start!r}")
    return stream_ingest.from_start(_backlog(spark, data_dir), checkpoint or scratch_dir(spark, "read-topic"))


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded to the five log columns, bad records as NULL rows."""
    return ingest.parse_messages(_backlog(spark, data_dir))


def validate_messages(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Validity and rejection reason of every message.

    Valid messages are stored in ``work/lake``, the others in
    ``work/quarantine``, and the number of each in ``work/metrics``. A rerun
    replaces all three.
    """
    work = work or scratch_dir(spark, "validate")
    checked = ingest.check_messages(_backlog(spark, data_dir)).checkpoint()
    stream_ingest.store_checked(checked, f"{work}/lake", f"{work}/quarantine", f"{work}/metrics", 0)
    return checked.select("partition", "offset", F.col("reason").isNull().alias("is_valid"), "reason")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per validation outcome, with shares."""
    return ingest.quarantine_summary(_backlog(spark, data_dir))


def encode_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lake row as the producer's UTF-8 JSON message."""
    return ingest.encode_logs(read_access_log(spark, data_dir))


def replay_lake_to_topic(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Publish the lake's rows to a topic, one unkeyed message per row; returns the messages.

    The messages go to a file topic (``publish_to_backlog``) that the ingest
    streams can consume; ``publish_logs`` sends the same messages to Kafka. The
    number of messages sent is logged.
    """
    topic = topic or scratch_dir(spark, "replay-topic")
    log.info("sent %d messages to %s", publish_to_backlog(read_access_log(spark, data_dir), topic), topic)
    return spark.read.parquet(topic).select("value")


def union_lake_and_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full request history: lake rows plus parsed, not yet ingested messages."""
    return ingest.lake_with_backlog(read_access_log(spark, data_dir), _backlog(spark, data_dir))


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throughput and event-to-lake delay of the lake."""
    return ingest.ingest_metrics(read_access_log(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str, lateness_sec: int = 60) -> DataFrame:
    """Late, future-dated and untimed rows per ingest day."""
    return ingest.late_arrivals(read_access_log(spark, data_dir), lateness_sec)


def batch_rollups(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per micro-batch partial counts by client, path and status, stored and read back.

    Storing a batch again replaces its counts.
    """
    store = RollupStore(spark, root or scratch_dir(spark, "rollup-store"))
    store.add(rollups_of(read_access_log(spark, data_dir)))
    return store.batches()


def lake_to_parquet(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rewrite the lake as Parquet partitioned by event date and read it back."""
    out = out or scratch_dir(spark, "lake-parquet")
    write_parquet_by_date(read_access_log(spark, data_dir), out)
    return read_parquet_lake(spark, out)


def ingest_messages_to_lake(spark: SparkSession, data_dir: str, work: str | None = None,
                            fmt: str = "csv") -> DataFrame:
    """Stream the whole topic backlog into a CSV lake and read the lake back."""
    work = work or scratch_dir(spark, "ingest")
    raw = stream_backlog(spark, stream_path(data_dir, BACKLOG))
    drain(stream_ingest.ingest_to_lake(raw, f"{work}/lake", f"{work}/checkpoint", fmt=fmt,
                                       available_now=True))
    return stream_ingest.read_ingested_lake(spark, f"{work}/lake", fmt).select(*LOG_COLUMNS)


def ingest_exactly_once(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream the topic backlog through the transactional file sink and read the lake."""
    work = work or scratch_dir(spark, "ingest-once")
    raw = stream_backlog(spark, stream_path(data_dir, BACKLOG))
    drain(stream_ingest.ingest_exactly_once(raw, f"{work}/lake", f"{work}/checkpoint",
                                            available_now=True))
    return stream_ingest.read_committed_lake(spark, f"{work}/lake").select(*LOG_COLUMNS)


def ingest_loss_check(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Ingest the backlog exactly once, then compare messages sent with rows stored.

    One row: sent, stored, lost, doubled and their shares; an intact ingest
    gives zero lost and zero doubled.
    """
    sent = ingest.parse_messages(_backlog(spark, data_dir), keep=())
    stored = ingest_exactly_once(spark, data_dir, work)
    return ingest.delivery_check(sent, stored)


def reprocess_quarantine(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """A lenient second reading of every rejected message; those now understood move to the lake.

    The first run with a ``work`` folder puts the topic's invalid messages into
    ``work/quarantine`` and its valid ones into ``work/lake``. Later runs review what is still in quarantine.
    """
    work = work or scratch_dir(spark, "quarantine")
    if current_version(spark, f"{work}/quarantine") is None:
        checked = ingest.check_messages(_backlog(spark, data_dir)).checkpoint()
        valid = checked.where("reason IS NULL").select(*LOG_COLUMNS, F.current_timestamp().alias("ingested_at"))
        write_lake(valid, f"{work}/lake/batch_id=0", "parquet", mode="overwrite")
        quarantine_messages(checked.where("reason IS NOT NULL"), f"{work}/quarantine")
    return review_quarantine(spark, f"{work}/quarantine", f"{work}/lake")


def evolve_lake_schema(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """The five-column lake, then all messages with their browser and referrer: one lake under one schema."""
    lake = lake or scratch_dir(spark, "growing-lake")
    append_growing(read_access_log(spark, data_dir).select(*LOG_COLUMNS), lake)
    append_growing(ingest.parse_messages(_backlog(spark, data_dir), keep=(), extra=("ua", "ref")), lake)
    return read_growing(spark, lake)


def ingest_into_existing_lake(spark: SparkSession, data_dir: str, work: str | None = None,
                              start_at: dt.datetime = dt.datetime(2026, 3, 30), fmt: str = "parquet") -> DataFrame:
    """A new ingest job on a lake that holds data: it begins at the topic's position of ``start_at`` (UTC) and appends."""
    work = work or scratch_dir(spark, "existing-lake")
    if read_lake(spark, f"{work}/lake", fmt).isEmpty():
        write_lake(read_access_log(spark, data_dir).select(*LOG_COLUMNS), f"{work}/lake", fmt)
    raw = stream_ingest.from_start(stream_backlog(spark, stream_path(data_dir, BACKLOG)), f"{work}/checkpoint", start_at)
    drain(stream_ingest.ingest_to_lake(raw, f"{work}/lake", f"{work}/checkpoint", fmt=fmt, available_now=True))
    return read_lake(spark, f"{work}/lake", fmt)


def compacted_rollups(spark: SparkSession, data_dir: str, cut: int | None = None, root: str | None = None) -> DataFrame:
    """All-history (ip, url, status) counts from a snapshot up to batch ``cut`` and the batches after it.

    By default the snapshot holds the first half of the range of batch ids.
    """
    rollups = rollups_of(read_access_log(spark, data_dir))
    store = RollupStore(spark, root or scratch_dir(spark, "rollup-store"))
    store.add(rollups)
    if cut is None:
        cut = read_access_log(spark, data_dir).agg(
            F.coalesce(((F.min("batch_id") + F.max("batch_id")) / 2).cast("long"), F.lit(0))).first()[0]
    store.compact(cut)
    return store.refresh()


def rollup_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """All-history (ip, url, status) counts refreshed from stored per-batch rollups."""
    store = RollupStore(spark, root or scratch_dir(spark, "rollup-store"))
    store.add(rollups_of(read_access_log(spark, data_dir)))
    return store.refresh()


def validated_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream the backlog through validation; returns the quarantined messages."""
    work = work or scratch_dir(spark, "validated")
    raw = stream_backlog(spark, stream_path(data_dir, BACKLOG))
    drain(stream_ingest.ingest_validated(raw, f"{work}/lake", f"{work}/quarantine",
                                         f"{work}/metrics", f"{work}/checkpoint",
                                         available_now=True))
    return spark.read.parquet(f"{work}/quarantine").select("partition", "offset", "reason")
