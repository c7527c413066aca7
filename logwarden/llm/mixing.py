"""Mixing sources to target weights by equal-token blocks.

Targets are handed out as whole blocks: first to the sources, then within each
source to its shards, both times by highest Sainte-Lague quotients (target
divided by 1, 3, 5, ...). In a shard the documents lie end to end in a seeded
order, as on a ring, and the shard's quota is a run of that many blocks from
the ring's start. So documents are taken whole except where a run ends, and a
run longer than the ring repeats documents. Runs on DataFrame expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.llm.tables import broadcast_if_small, word_count, words
from logwarden.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_SOURCES_TO_BROADCAST = 10_000


def source_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds ``target`` to ``source, source_size``: how many words the mix takes of each source.

    Sources weigh 5, 2, 1, repeating in code-point order, null last. Together
    they get ``share`` times all words. No target exceeds ``most`` times its
    source's size; the excess goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(WEIGHTS)
    weighed = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in WEIGHTS]), place)).withColumn(
        "cap", F.col("source_size") * F.lit(float(most)))
    # Were each source given level x weight, those of the smallest cap per weight would reach their cap first.
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    used = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    capped = weighed.withColumn("total", total).withColumn(
        "capped", used + F.col("cap") / F.col("weight") * weight_left <= F.col("total"))
    rest = (F.col("total") - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(everything)) / F.sum(
        F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))).over(everything)
    return capped.withColumn("target", F.when(F.col("capped"), F.col("cap")).otherwise(
        F.col("weight") * rest)).drop("weight", "cap", "total", "capped")


def apportion(df: DataFrame, weight: str, seats: str, within: list[str], keys: list[str]) -> DataFrame:
    """Adds ``quota``: the ``seats`` of each group ``within`` dealt to its rows by highest quotients.

    Dividing all weights by a number and rounding gives the same result as
    dealing seat by seat, once the number fits. A number slightly too large and
    one slightly too small bracket it, and only the seats between the two, at
    most two a row, are dealt by their quotients. ``keys`` break ties.
    """
    group = Window.partitionBy(*within)
    rows, total = F.count("*").over(group), F.sum(weight).over(group)
    share = lambda n: F.when(total > 0, F.floor(F.col(weight) / total * F.greatest(n, F.lit(0)) + 0.5)).otherwise(0)
    bracket = df.withColumn("low", share(F.col(seats) - rows / 2).cast("long")).withColumn(
        "high", F.greatest(F.col("low"), share(F.col(seats) + rows / 2 + 1).cast("long")))
    left = bracket.withColumn("left", F.col(seats) - F.sum("low").over(group))
    seat = left.where("high > low").withColumn("seat", F.explode(F.sequence(F.col("low"), F.col("high") - 1)))
    quotient = F.col(weight) / (2 * F.col("seat") + 1)
    won = (seat.withColumn("rank", F.row_number().over(group.orderBy(quotient.desc(), *keys, "seat")))
           .where(F.col("rank") <= F.col("left")).groupBy(*[F.col(k).alias(f"won_{k}") for k in keys]).agg(
               F.count("*").alias("won")))
    same = [F.col(k).eqNullSafe(F.col(f"won_{k}")) for k in keys]
    return left.join(won, same, "left").select(
        *df.columns, (F.col("low") + F.coalesce(F.col("won"), F.lit(0))).alias("quota"))


def _quotas(sized: DataFrame, share: float, most: float, block_words: int) -> DataFrame:
    """``source, shard, source_size, target, run``: the words that each shard gives."""
    shards = sized.groupBy("source", "shard").agg(F.sum("size").alias("shard_size")).checkpoint()
    sources = source_targets(shards.groupBy("source").agg(F.sum("shard_size").alias("source_size")), share, most)
    seats = sources.withColumn("seats", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long"))
    dealt = apportion(seats, "target", "seats", [], ["source"]).withColumnRenamed("quota", "source_seats")
    per_shard = shards.join(dealt.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        "source", "shard", "shard_size", "source_size", "target", "source_seats")
    quotas = apportion(per_shard, "shard_size", "source_seats", ["source"], ["source", "shard"])
    run = F.least(F.col("quota") * block_words, F.floor(F.col("shard_size") * F.lit(float(most))))
    return quotas.select("source", "shard", "shard_size", "source_size", "target", run.cast("long").alias("run"))


def mix(docs: DataFrame, share: float = 1.5, most: float = 2.0, block_words: int = 8, shards: int = 64,
        seed: int = 7) -> DataFrame:
    """The plan of the mix, one row per row of ``docs``.

    ``doc_id, source, size`` (words), ``source_size, target`` (words to take of
    its source), ``taken`` (words that the mix takes, repeats counted), and
    ``first, run, ring``: the document's place on its shard's ring of words, and
    the words taken from there. Null texts have size 0 and give nothing; the
    same input and seed give the same mix, in whatever order the rows come.
    """
    sized = docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text").cast("string")).alias("size"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(shards)).alias("shard")).checkpoint()
    quotas = broadcast_if_small(_quotas(sized, share, most, block_words).checkpoint(),
                                MAX_SOURCES_TO_BROADCAST * shards)
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size")
    placed = sized.withColumn("first", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    q = quotas.select(F.col("source").alias("s"), F.col("shard").alias("p"), "source_size", "target", "run",
                      F.col("shard_size").alias("ring"))
    joined = placed.join(q, F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("p")))
    return joined.withColumn("taken", _taken(F.lit(0)) + _taken(F.col("ring"))).select(
        "doc_id", "source", "size", "source_size", "target", "taken", "first", "run", "ring")


def _taken(lap: Column) -> Column:
    """Words of a document that the run covers on its first lap (0) or its second (the ring's length)."""
    return F.greatest(F.lit(0), F.least(F.col("size"), F.col("run") - lap - F.col("first"))).cast("long")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed training set: the documents' columns, one row per time that a document is taken.

    Where a run of blocks ends within a document, the text is its words up to
    there, a space between them. Documents that aren't taken don't appear. doc_id must be unique.
    """
    plan = mix(docs, **options).select(F.col("doc_id").alias("__id"), F.explode(F.array(
        _taken(F.lit(0)), _taken(F.col("ring")))).alias("__taken"), F.col("size").alias("__size")).where("__taken > 0")
    cut = F.array_join(F.slice(words(F.col("text")), F.lit(1), F.col("__taken").cast("int")), " ")
    text = F.when(F.col("__taken") < F.col("__size"), cut).otherwise(F.col("text"))
    joined = docs.join(plan, F.col("doc_id") == F.col("__id"))
    out = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every row of ``documents``."""
    return mix(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
