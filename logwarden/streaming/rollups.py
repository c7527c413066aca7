"""Per-micro-batch rollups, from which all-history counts refresh incrementally.

A rollup holds (batch_id, ip, url, status, requests). Summing ``requests`` over
batches gives the all-history count of each (ip, url, status); every detection
and business metric follows from those sums, so a refresh reads the compact
rollups instead of the raw lake.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_BATCHES = 2_000_000


def batch_rollups(lake: DataFrame) -> DataFrame:
    """(batch_id, ip, url, status, requests); NULLs form their own groups."""
    return (lake.groupBy("batch_id", "ip", "url", "status")
                .agg(F.count(F.lit(1)).alias("requests")))


def all_history(rollups: DataFrame) -> DataFrame:
    """(ip, url, status, requests) summed over every batch."""
    return rollups.groupBy("ip", "url", "status").agg(
        F.sum("requests").cast("bigint").alias("requests"))


class RollupStore:
    """Rollups kept in one folder, with snapshots that stand in for the batches they hold.

    Every change is an entry: a folder ``entry=<n>`` and then one row in the log,
    which makes it count. A change that stops midway has no such row, and the
    next one takes its number. Rollup entries hold ``rows`` and the ``batches``
    they are for. Snapshot entries hold the summed ``counts`` and all
    ``batches`` in them; the log names their ``cut``, and up to which entry
    everything is in the snapshot, so those entries are not opened again. One
    writer at a time is assumed.
    """

    LOG = "entry long, cut long, done long"
    COUNTS = ["ip", "url", "status", "requests"]

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.LOG).json(f"{self.root}/_log")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.LOG)

    def _state(self) -> tuple[int, int | None, list[int]]:
        """The last entry, the newest snapshot's entry, and the rollup entries that it doesn't hold in full."""
        log = self._log()
        last, snapshot = log.agg(F.max("entry"), F.max(F.when(F.col("cut").isNotNull(), F.struct("entry", "done")))).first()
        done = snapshot["done"] if snapshot else -1
        open_entries = log.where(F.col("cut").isNull() & (F.col("entry") > F.lit(done))).select("entry").collect()
        return (-1 if last is None else last), snapshot and snapshot["entry"], sorted(r["entry"] for r in open_entries)

    def _path(self, entry: int, part: str) -> str:
        return f"{self.root}/entry={entry}/{part}"

    def _commit(self, entry: int, cut: int | None = None, done: int | None = None) -> None:
        self.spark.createDataFrame([(entry, cut, done)], self.LOG).coalesce(1).write.mode("append").json(f"{self.root}/_log")

    def add(self, rollups: DataFrame) -> None:
        """Stores the rollups (``batch_id, ip, url, status, requests``) of one or many batches.

        A batch stored before is replaced, unless a snapshot holds it already.
        """
        entry = self._state()[0] + 1
        # Rollups just counted wait on the executors' disks, so that no task holds them for counting and for sorting
        # at once. Those that the caller keeps stay as they are.
        kept = rollups.storageLevel != StorageLevel.NONE
        if not kept:
            rollups.persist(StorageLevel.DISK_ONLY)
        try:
            # In order of batches within each file, so a reader can skip the pages of others.
            rollups.sortWithinPartitions("batch_id").write.mode("overwrite").parquet(self._path(entry, "rows"))
        finally:
            if not kept:
                rollups.unpersist()
        stored = self.spark.read.parquet(self._path(entry, "rows"))
        stored.select("batch_id").distinct().write.mode("overwrite").parquet(self._path(entry, "batches"))
        self._commit(entry)

    def _held(self, snapshot: int | None, part: str, schema: str) -> DataFrame:
        if snapshot is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self._path(snapshot, part))

    def _open_batches(self, snapshot: int | None, entries: list[int]) -> DataFrame:
        """``batch_id, entry``: the batches that the snapshot lacks, with the last entry that holds each."""
        stored = self._read(entries, "batches", "batch_id long")
        held = self._held(snapshot, "batches", "batch_id long")
        return stored.groupBy("batch_id").agg(F.max("entry").alias("entry")).join(held, "batch_id", "left_anti")

    def _read(self, entries: list[int], part: str, schema: str) -> DataFrame:
        if not entries:
            return self.spark.createDataFrame([], f"{schema}, entry long")
        paths = [self._path(entry, part) for entry in entries]
        return self.spark.read.option("basePath", self.root).parquet(*paths).withColumn("entry", F.col("entry").cast("long"))

    def _open_rows(self, entries: list[int], batches: DataFrame) -> DataFrame:
        """The rollups of stored ``batches``, read without the pages of earlier and later ones."""
        first, last, n = batches.agg(F.min("batch_id"), F.max("batch_id"), F.count("batch_id")).first()
        in_range = F.col("batch_id").between(F.lit(first), F.lit(last))
        rows = self._read(entries, "rows", "batch_id long, ip string, url string, status int, requests long").where(in_range)
        # Only if a batch came late or again may others lie between them, which a join then leaves out.
        if self._read(entries, "batches", "batch_id long").where(in_range).count() > n:
            few = F.broadcast(batches) if n <= MAX_BROADCAST_BATCHES else batches
            rows = rows.join(few, ["batch_id", "entry"], "left_semi")
        return rows.select("batch_id", *self.COUNTS)

    def compact(self, cut: int) -> bool:
        """Merges all batches up to ``cut`` that the snapshot lacks into a new one; false if there are none."""
        last, snapshot, entries = self._state()
        waiting = self._open_batches(snapshot, entries).checkpoint()
        merged = waiting.where(F.col("batch_id") <= F.lit(cut))
        if merged.isEmpty():
            return False
        counts = self._held(snapshot, "counts", "ip string, url string, status int, requests long").select(*self.COUNTS)
        batches = self._held(snapshot, "batches", "batch_id long").union(merged.select("batch_id"))
        all_history(self._open_rows(entries, merged).select(*self.COUNTS).union(counts)).write.mode("overwrite").parquet(self._path(last + 1, "counts"))
        batches.write.mode("overwrite").parquet(self._path(last + 1, "batches"))
        left = waiting.where(F.col("batch_id") > F.lit(cut)).agg(F.min("entry")).first()[0]
        self._commit(last + 1, cut, last if left is None else left - 1)
        return True

    def refresh(self) -> DataFrame:
        """(ip, url, status, requests) over all history: the snapshot, and the batches it lacks."""
        _, snapshot, entries = self._state()
        waiting = self._open_batches(snapshot, entries).checkpoint()
        counts = self._held(snapshot, "counts", "ip string, url string, status int, requests long").select(*self.COUNTS)
        return all_history(self._open_rows(entries, waiting).select(*self.COUNTS).union(counts))

    def batches(self) -> DataFrame:
        """(batch_id, ip, url, status, requests) of the batches that no snapshot holds."""
        _, snapshot, entries = self._state()
        return self._open_rows(entries, self._open_batches(snapshot, entries).checkpoint())
