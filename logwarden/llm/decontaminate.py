"""Benchmark passages in training documents, found by spaced seeds.

A seed hashes five of six neighbouring words and ignores the one that its mask
leaves out, so a passage is found although words were replaced. Every hit is
verified: the item is laid over the document where the seed met, and the words
that stand at the same places are marked. Inserted or missing words shift what
follows them, so marks of nearby layings count together. A leak is an item that
is marked for the most part, or a long enough stretch of it that is. Runs on
DataFrame expressions only.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.llm.tables import broadcast_if_small
from logwarden.sources.tables import read_table

MASKS = ("111011", "110111")
SPAN = 6
# Scripts that put no spaces between words; each of their characters counts as a word.
# Thai, Lao, Burmese, Khmer, Japanese and Chinese, as ranges, which match faster than script names.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
# Rows of a broadcast part of the benchmark; a larger benchmark is searched part by part.
SEEDS_AT_ONCE = 500_000
# Most documents with a hit whose ids are broadcast, so that no other document's words are shuffled.
MAX_BROADCAST_DOCS = 500_000


def _normal_words(text: Column) -> Column:
    """Lower-case runs of letters and digits, and single characters of scripts without spaces."""
    text = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    return F.filter(F.split(spaced, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _seeds(df: DataFrame, key: str) -> DataFrame:
    """``key``, each place ``at`` in the words, and per mask the hash ``seed`` of the words it keeps there.

    Texts too short for a mask have one seed, of all their words.
    """
    def hashes(at: Column) -> Column:
        return F.struct(at.alias("at"), F.array(*[
            F.xxhash64(F.lit(mask), *[F.get("words", at + k) for k in range(SPAN) if mask[k] == "1"])
            for mask in MASKS]).alias("seeds"))

    places = F.transform(F.sequence(F.lit(0), F.size("words") - SPAN), hashes)
    whole = F.array(F.struct(F.lit(0).alias("at"), F.array(F.xxhash64(F.lit("whole"), "words")).alias("seeds")))
    return df.select(key, F.inline(F.when(F.size("words") >= SPAN, places).when(F.size("words") > 0, whole))).select(
        key, "at", F.explode("seeds").alias("seed"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.8,
                       stretch_words: int = 13) -> DataFrame:
    """``doc_id, item_id, share``: documents that hold an item, or a stretch of ``stretch_words`` of its words.

    Of the item or the stretch, at least ``min_share`` of the words must stand in
    place. One row per pair, with the largest share of the whole item. Case and
    punctuation don't count. Null texts have no words; items of fewer than six
    words stand in many texts by chance, so they match only documents that
    consist of them; repeated rows don't repeat pairs.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.select("item_id", _normal_words(F.col("text")).alias("words")).distinct()
    texts = docs.select("doc_id", _normal_words(F.col("text")).alias("words"))
    seeds = _seeds(items, "item_id").withColumnRenamed("at", "item_at")
    parts = -(-seeds.count() // SEEDS_AT_ONCE) or 1
    places = _seeds(texts, "doc_id")
    hits = reduce(DataFrame.union, [
        places.join(F.broadcast(seeds.where(F.pmod("seed", F.lit(parts)) == part) if parts > 1 else seeds), "seed")
        for part in range(parts)])
    laid = hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("start")).distinct().checkpoint()
    hit = broadcast_if_small(laid.select("doc_id").distinct().checkpoint(), MAX_BROADCAST_DOCS)
    hit_texts = docs.join(hit, "doc_id", "left_semi").select("doc_id", _normal_words(F.col("text")).alias("words"))
    along = Window.partitionBy("doc_id", "item_id").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(along) > stretch_words, F.lit(False)).cast("int")
    laid = laid.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(along))
    same = F.filter(F.sequence(F.lit(0), F.size("item") - 1),
                    lambda k: F.get("words", F.col("start") + k) == F.get("item", k))
    marked = (laid.join(items.withColumnRenamed("words", "item"), "item_id").join(hit_texts, "doc_id")
              .select("doc_id", "item_id", "passage", F.size("item").alias("size"), F.explode(same).alias("place"))
              .groupBy("doc_id", "item_id", "passage", "size").agg(F.array_sort(F.collect_set("place")).alias("places")))
    enough = math.ceil(min_share * stretch_words)
    stretch = F.exists(F.transform("places", lambda p, i: F.get("places", i + enough - 1) - p < stretch_words),
                       lambda close: F.coalesce(close, F.lit(False)))
    return (marked.withColumn("share", F.size("places") / F.col("size")).where((F.col("share") >= min_share) | stretch)
            .groupBy("doc_id", "item_id").agg(F.max("share").alias("share")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns."""
    return docs.join(benchmark_overlaps(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leak of an item of ``benchmark`` into the ``documents`` table."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
