"""Exact copies among texts, found in steps that look at ever more of a text.

Texts of a length that occurs once have no copy. Of the others, only the first
characters are hashed, and only texts whose length and beginning both occur
again are hashed whole. What a step leaves over is handed on as a bit set of
fixed size, so texts never travel: shuffled are lengths, hashes and ids.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.sources.tables import read_table

PREFIX_CHARS = 256
# A bit set of 2^28 bits is at most 8,193 rows of 4 KB: small enough to broadcast, whatever the corpus. Two keys may
# share a bit, which costs a hash too many and loses nothing.
BITS = 1 << 28
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def without_capitals(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is; null reads as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without capitals, in lower-case hex."""
    return F.sha2(without_capitals(text), 256)


def _repeated(keys: DataFrame) -> DataFrame:
    """``bucket, bits``: the bit set of all keys that occur more than once in a bigint column ``key``."""
    slot = F.pmod("key", F.lit(BITS))
    again = keys.groupBy("key").count().where("count > 1").select(slot.alias("slot"))
    return again.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))


def _mark_repeated(rows: DataFrame, key: Column, bits: DataFrame, name: str) -> DataFrame:
    """Adds boolean ``name``: whether the row's key is in the bit set."""
    slot = F.pmod(key, F.lit(BITS))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(F.col("bits"), F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.floor(byte / F.pow(F.lit(2), place % 8)).cast("int") % 2 == 1
    found = rows.join(F.broadcast(bits), F.bitmap_bucket_number(slot) == F.col("bucket"), "left")
    return found.withColumn(name, F.coalesce(bit, F.lit(False))).drop("bucket", "bits")


def exact_copies(docs: DataFrame, carry: Mapping[str, Column] | None = None) -> DataFrame:
    """``doc_id, keep_id, group_size, kept`` for every document, and the columns of ``carry`` (name to expression).

    Texts are equal when they are identical without capitals (A-Z only); null
    equals empty. Of equal texts the one with the largest ``doc_id`` stays. Rows
    that repeat a ``doc_id`` together with its text stay or go together. A null
    id stays only if no equal text has an id. An empty table gives an empty
    result, texts may have any length, and further columns don't matter. A text
    with any number of copies is counted before the shuffle, and its rows can be
    split when they are joined with that count.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"),
                       *[expression.alias(f"_{i}") for i, expression in enumerate((carry or {}).values())])
    texts = docs.select(text.alias("text"))
    size = F.octet_length("text").cast("long")
    beginning = F.xxhash64(size, without_capitals(F.substring("text", 1, PREFIX_CHARS)))

    sizes = _repeated(texts.select(size.alias("key"))).checkpoint()
    same_size = _mark_repeated(texts, size, sizes, "same_size").where("same_size")
    beginnings = _repeated(same_size.select(beginning.alias("key"))).checkpoint()

    rows = _mark_repeated(rows, size, sizes, "same_size")
    rows = rows.withColumn("beginning", F.when(F.col("same_size"), beginning))
    rows = _mark_repeated(rows, F.col("beginning"), beginnings, "hash_whole")
    extra = [F.col(f"_{i}").alias(name) for i, name in enumerate(carry or {})]
    hashed = rows.select("doc_id", F.when(F.col("hash_whole"), text_digest(F.col("text"))).alias("digest"),
                         *extra).checkpoint()

    groups = (hashed.where("digest IS NOT NULL").groupBy("digest")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              # A key computed anew: both sides shuffle for the join, and a text with very many copies is split.
              .select(F.concat("digest", F.lit("")).alias("digest"), "keep_id", "group_size"))
    alone = hashed.where("digest IS NULL").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), *(carry or {}))
    copies = hashed.join(groups, "digest").select("doc_id", "keep_id", "group_size", *(carry or {}))
    return alone.union(copies).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), *(carry or {}))


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that ``exact_copies`` keeps, with all their columns."""
    gone = exact_copies(docs).where("NOT kept AND doc_id IS NOT NULL").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays, the number of equal texts, and the digest of its text."""
    docs = read_table(spark, data_dir, "documents")
    return exact_copies(docs, {"text_sha256": text_digest(docs["text"])})
