"""Nearest neighbours by inner product: exact, or faster over shifted space-filling curves.

The exact search holds a block of queries against all vectors, and each task
keeps the best of what it has seen. Its work grows with queries times vectors.

The curves suit vectors that form clusters. Each curve projects the vectors to a few random directions, shifts them, and
orders them along a Hilbert curve. Spark range-partitions each order, so a
partition is a window of neighbouring keys. A query looks into the window of
its own key and the two beside it, on every curve; what it meets is ranked by
the exact inner product, and the finds of all curves are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.llm.tables import own_exchange
from logwarden.sources.tables import read_table

DIRECTIONS = 6
BITS = 8
# Distinct query vectors that are broadcast together, and those of them that are scored at once.
QUERIES_AT_ONCE = 32_768
SCORED_AT_ONCE = 512


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of integer coordinates below ``2**bits``.

    From the highest bit down, coordinates are swapped and mirrored as the
    curve turns; the Gray code of what results, read across the coordinates, is
    the position.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> level) & 1)
    return key


def _usable(vectors: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``vec_id, v`` of the rows in both tables that have a direction: finite, not null, not zero.

    The commonest length among ``vectors`` counts, the larger one of a tie; others can't be compared with it.
    """
    v = F.col("embedding").cast("array<double>")
    good = [rows.select(F.col("vec_id").cast("long"), v.alias("v")).where(
        F.col("vec_id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0)) for rows in (vectors, queries)]
    lengths = good[0].groupBy(F.size("v").alias("size")).count()
    commonest = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    return tuple(rows.where(F.size("v") == (commonest["size"] if commonest else 0)) for rows in good)


def _without_copies(usable: DataFrame, most: int) -> DataFrame:
    """Of equal vectors, the ``most`` of smallest vec_id."""
    same = Window.partitionBy("v").orderBy("vec_id")
    return usable.distinct().withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= most).drop("copy")


def _best_of_all(most: int, asked: Broadcast):
    """Per task: the ``most`` nearest vectors of each broadcast query, ties to the smaller vec_id."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, queries = asked.value
        floor = np.full(len(queries), -np.inf)
        best = {first: (np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0))
                for first in range(0, len(queries), SCORED_AT_ONCE)}
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, x = batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            for first, (row, found, score) in best.items():
                q, least = queries[first:first + SCORED_AT_ONCE], floor[first:first + SCORED_AT_ONCE]
                scores, bound = q @ x.T, least
                if len(x) > most and np.isinf(least).any():
                    bound = np.maximum(least, np.partition(scores, -most, axis=1)[:, -most])
                slack = np.where(np.isinf(bound), 0, 1e-9 * (1 + np.abs(bound)))
                near, column = np.nonzero(scores >= (bound - slack)[:, None])
                exact = (q[near] * x[column]).sum(1)  # the same sum for equal vectors, wherever they stand
                row, found, score = (np.concatenate(pair) for pair in (
                    (row, near), (found, ids[column]), (score, exact)))
                order = np.lexsort((found, -score, row))
                row, found, score = row[order], found[order], score[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                least[row[place == most - 1]] = score[place == most - 1]
                best[first] = tuple(part[place < most] for part in (row, found, score))
        for first, (row, found, score) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(names[first + row]), pa.array(found), pa.array(score)],
                                             ["vector", "vec_id", "score"])
    return search


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest of ``vectors`` for each row of ``queries``.

    Both hold ``vec_id, embedding``. Nearness, ties and vectors that take no part
    are as in ``nearest_neighbours``. Equal queries are searched once.
    """
    usable, asked = _usable(vectors, queries)
    kept = _without_copies(usable, k + 1).checkpoint()
    asked = asked.distinct().withColumn("vector", F.xxhash64("v"))
    once = asked.dropDuplicates(["vector"]).select("vector", "v").checkpoint()
    parts, found = -(-once.count() // QUERIES_AT_ONCE) or 1, []
    for part in range(parts):
        block = once.where(F.pmod("vector", F.lit(parts)) == part).toArrow().combine_chunks()
        matrix = np.array(block["v"].combine_chunks().flatten()).reshape(max(1, len(block)), -1)[:len(block)]
        sent = vectors.sparkSession.sparkContext.broadcast((block["vector"].to_numpy(), matrix))
        found.append(kept.mapInArrow(_best_of_all(k + 1, sent), "vector long, vec_id long, score double"))
    nearest = Window.partitionBy("vector").orderBy(F.desc("score"), "vec_id")
    best = reduce(DataFrame.union, found).withColumn("place", F.row_number().over(nearest)).where(
        F.col("place") <= k + 1).withColumn("vector", own_exchange(F.col("vector")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return asked.select(F.col("vec_id").alias("query_id"), own_exchange(F.col("vector")).alias("vector")).join(
        best, "vector").where("query_id != vec_id").withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _along_curves(vectors: DataFrame, curves: int, seed: int) -> DataFrame:
    """A row ``curve, key, vec_id, v`` for every vector and curve."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            unit = x / np.linalg.norm(x, axis=1, keepdims=True)
            for curve in range(curves):
                random = np.random.default_rng((seed, curve))
                seen = unit @ random.standard_normal((x.shape[1], DIRECTIONS)) + random.uniform(-0.5, 0.5, DIRECTIONS)
                # Projections of unit vectors on standard normal directions have unit spread.
                cells = np.clip((seen + 4) / 8 * (1 << BITS), 0, (1 << BITS) - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), curve, np.int32)), pa.array(hilbert_keys(cells, BITS)), *batch.columns],
                    ["curve", "key", "vec_id", "v"])

    return vectors.mapInArrow(place, "curve int, key long, vec_id long, v array<double>")


def _nearest_in_window(k: int):
    """Per window: the ``k`` nearest vectors of each query, ties to the smaller vec_id."""
    def search(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        # A window at the end of one curve and the start of the next may hold a vector twice.
        queries, found = queries.drop_duplicates("vec_id"), found.drop_duplicates("vec_id")
        if len(queries) and len(found):
            ids, x, q = found["vec_id"].to_numpy(), np.stack(found["v"]), np.stack(queries["v"])
            for query, one, scores in zip(queries["vec_id"], q, q @ x.T):
                scores[ids == query] = -np.inf
                least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                near = np.flatnonzero((scores >= least - 1e-9 * (1 + abs(least)) if np.isfinite(least) else True)
                                      & (ids != query))
                exact = (x[near] * one).sum(1)  # the same sum for equal vectors, wherever they stand
                best = np.lexsort((ids[near], -exact))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": exact[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, curves: int = 16,
                       window_rows: int = 2048, seed: int = 3) -> DataFrame:
    """``query_id, rank, vec_id, score``: about the ``k`` nearest of ``vectors`` for each row of ``queries``.

    Both hold ``vec_id, embedding``. Nearness is the inner product in double
    precision; ties go to the smaller vec_id, and a query never finds its own
    vec_id. Vectors that are null, zero, hold null or non-finite numbers, or
    differ in length from most others take no part. Of equal vectors only the ``k + 1`` of smallest vec_id can be
    among the nearest, so only those are indexed. ``window_rows`` sets how much
    a query sees: recall grows with its share of the data.
    """
    usable, asked = _usable(vectors, queries)
    kept = _without_copies(usable, k + 1)
    asked = asked.distinct().select(F.col("vec_id"), "v")
    along = _along_curves(kept, curves, seed).withColumn("query", F.lit(False)).union(
        _along_curves(asked, curves, seed).withColumn("query", F.lit(True)))
    windows = max(1, -(-kept.count() * curves // window_rows))
    placed = along.repartitionByRange(windows, "curve", "key").withColumn("window", F.spark_partition_id()).checkpoint()
    looking = placed.where("query").select(
        "vec_id", "v", F.explode(F.array(*[F.col("window") + d for d in (-1, 0, 1)])).alias("window"))
    found = looking.groupBy("window").cogroup(
        placed.where("NOT query").select("vec_id", "v", "window").groupBy("window")).applyInPandas(
        _nearest_in_window(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of ``embeddings``, among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
