"""Live security and business headline numbers over a stream of log rows.

Blocking is retroactive: once a client crosses a threshold, its earlier page
hits leave the business numbers. The job keeps everything inside Spark's own
streaming aggregate:

* every row is counted twice in one ``groupBy``: once under its ip and once
  under a single global key, so the aggregate carries both the per-client
  counts and the all-traffic totals (map-side combining keeps the global key
  cheap);
* in update mode each micro-batch emits the clients it touched plus the
  global totals;
* blocking is monotone (counts only grow), so the sink publishes, per batch,
  ``totals - hits of blocked clients``. It stores the counts of those blocked
  clients that the batch changed, and adds to the last totals what they gained.

What they had before is looked up in the stored counts: a snapshot of all
blocked clients, and the batches since. Every ``SNAPSHOT_EVERY`` batches a new
snapshot is written. State lives in the checkpointed state store, and a replayed
batch rewrites the same versions from the same predecessors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwarden.functions.metrics import safe_pct
from logwarden.operators.business import SHOP_PAGES
from logwarden.rules import DEFAULT_RULES
from logwarden.streaming.publish import batch_path, latest_version, stored_batches, write_version
from logwarden.streaming.runner import DEFAULT_TRIGGER, with_trigger

OK = 200
PER_IP, GLOBAL = 0, 1
# Batches whose changes of blocked clients are read one by one before they are merged.
SNAPSHOT_EVERY = 50


def _count_columns(rules, pages) -> list[str]:
    return ["requests"] + [r.count_col for r in rules] + [name for name, _ in pages]


def metric_names(rules=DEFAULT_RULES, pages=SHOP_PAGES) -> list[str]:
    return (["total_requests"] + [f"{r.name}_ips" for r in rules] + ["blocked_ips"]
            + [name for name, _ in pages])


def running_counts(log_stream: DataFrame, rules=DEFAULT_RULES, pages=SHOP_PAGES) -> DataFrame:
    """Streaming aggregate of per-client and global counts (kind 0 per ip, kind 1 global)."""
    status, url = F.col("status"), F.col("url")
    indicators = ([F.lit(1).alias("requests")]
                  + [F.when(status == F.lit(r.status), 1).otherwise(0).alias(r.count_col)
                     for r in rules]
                  + [F.when((status == F.lit(OK)) & (url == F.lit(u)), 1).otherwise(0).alias(n)
                     for n, u in pages])
    keys = F.array(F.struct(F.lit(PER_IP).alias("kind"), F.col("ip").alias("ip")),
                   F.struct(F.lit(GLOBAL).alias("kind"), F.lit(None).cast("string").alias("ip")))
    rows = log_stream.select(F.explode(keys).alias("k"), *indicators)
    return rows.groupBy(F.col("k.kind").alias("kind"), F.col("k.ip").alias("ip")).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in _count_columns(rules, pages)])


def _blocked_condition(rules):
    flags = [r.flag() for r in rules]
    return F.col("ip").isNotNull() & reduce(lambda a, b: a | b, flags)


def live_metrics(log_stream: DataFrame, out: str, checkpoint: str, rules=DEFAULT_RULES,
                 pages=SHOP_PAGES, trigger: str | None = DEFAULT_TRIGGER,
                 available_now: bool = False) -> StreamingQuery:
    """Keep the headline numbers current; batch n publishes ``out/totals/batch_id=n``."""
    counts = _count_columns(rules, pages)
    metrics = metric_names(rules, pages)
    page_names = [name for name, _ in pages]
    names = metrics + [f"all_{c}" for c in counts]

    # The sink runs on the driver: it remembers the totals that it published last and
    # which batches it must look into. Only the first batch after a (re)start looks them up.
    last: dict = {}

    def start_from(spark: SparkSession, batch_id: int) -> None:
        before = latest_version(spark, f"{out}/totals", before=batch_id)
        last["totals"] = before.asDict() if before else dict.fromkeys(names, 0)
        earlier = lambda folder: sorted(n for n in stored_batches(spark, f"{out}/{folder}") if n < batch_id)
        last["snapshot"] = (earlier("snapshots") or [None])[-1]
        last["changes"] = [n for n in earlier("blocked") if last["snapshot"] is None or n > last["snapshot"]]

    def stored(spark: SparkSession) -> DataFrame:
        """The latest stored counts of every blocked client, one row or more for each."""
        paths = [batch_path(f"{out}/blocked", n) for n in last["changes"]]
        if last["snapshot"] is not None:
            paths.append(batch_path(f"{out}/snapshots", last["snapshot"]))
        empty = spark.createDataFrame([], ", ".join(["ip string", *[f"{c} long" for c in counts]]))
        return spark.read.schema(empty.schema).parquet(*paths) if paths else empty

    def newest(rows: DataFrame) -> DataFrame:
        # Counts only grow, so the largest value is the latest one.
        return rows.groupBy("ip").agg(*[F.max(c).alias(c) for c in counts])

    def standing(clients: DataFrame) -> dict[str, int]:
        """How many clients each rule flags, all of them, and their page hits."""
        return clients.agg(
            *[F.count_if(r.flag()).alias(f"{r.name}_ips") for r in rules], F.count(F.lit(1)).alias("blocked_ips"),
            *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in page_names]).first().asDict()

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not last:
            start_from(spark, batch_id)
        batch = batch.persist()
        try:
            glob = batch.where(F.col("kind") == GLOBAL).first()
            before = last["totals"]
            totals = {c: int(glob[c]) if glob else before[f"all_{c}"] for c in counts}
            write_version(batch.where((F.col("kind") == PER_IP) & _blocked_condition(rules)).select("ip", *counts),
                          f"{out}/blocked", batch_id)
        finally:
            batch.unpersist()
        changed = spark.read.parquet(batch_path(f"{out}/blocked", batch_id))
        now, then = standing(changed), standing(newest(stored(spark).join(changed.select("ip"), "ip", "left_semi")))
        row = {"total_requests": totals["requests"], **{f"all_{c}": totals[c] for c in counts}}
        for name in [f"{r.name}_ips" for r in rules] + ["blocked_ips"]:
            row[name] = before[name] + now[name] - then[name]
        for name in page_names:
            row[name] = before[name] + totals[name] - before[f"all_{name}"] - (now[name] - then[name])
        last["changes"].append(batch_id)
        if len(last["changes"]) >= SNAPSHOT_EVERY:
            write_version(newest(stored(spark)), f"{out}/snapshots", batch_id)
            last.update(snapshot=batch_id, changes=[])
        write_version(spark.createDataFrame([[row[n] for n in names]], ", ".join(f"{n} long" for n in names)),
                      f"{out}/totals", batch_id)
        last["totals"] = row

    writer = (running_counts(log_stream, rules, pages).writeStream.outputMode("update")
              .foreachBatch(publish).option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger, available_now).start()


def read_live_metrics(spark: SparkSession, out: str, rules=DEFAULT_RULES,
                      pages=SHOP_PAGES) -> DataFrame:
    """The newest complete totals, with the entry-to-goal conversion rate."""
    metrics = metric_names(rules, pages)
    row = latest_version(spark, f"{out}/totals")
    values = [int(row[m]) for m in metrics] if row is not None else [0] * len(metrics)
    df = spark.createDataFrame([values], ", ".join(f"{m} long" for m in metrics))
    entry, goal = pages[0][0], pages[-1][0]
    return df.withColumn("cvr_pct", safe_pct(goal, entry))
