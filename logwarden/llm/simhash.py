"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, and texts that share most word shingles
get fingerprints that differ in few bits. Candidates are found by signatures
with one deleted bit: the fingerprint is cut into two halves, and two
fingerprints at most two bits apart differ by at most one bit in the upper half
or not at all in the lower one. So each distinct fingerprint is indexed under
its upper half with each single bit deleted, and under its lower half.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.llm.hashing import blocks, single_spaced, xxh64
from logwarden.operators.components import connected_components
from logwarden.sources.tables import read_table

HASH_SEED = 42


def _fingerprints_of(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """The 64-bit SimHash of every text, as signed numbers; 0 for texts without words.

    Shingles count as often as they occur; a text with fewer words than one
    shingle is one shingle. A bit is set if it is set in over half the hashes.
    """
    out = np.zeros(len(texts), np.int64)
    for first, end, joined, text_starts in blocks(texts, lower=True):
        data, starts, ends, per_text = single_spaced(joined, text_starts)
        shingles = np.where(per_text > 0, np.maximum(per_text - shingle_words + 1, 1), 0)
        text = np.repeat(np.arange(end - first), shingles)
        before = np.cumsum(shingles) - shingles
        word = np.arange(len(text)) - before[text] + (np.cumsum(per_text) - per_text)[text]
        last = word + np.minimum(per_text, shingle_words)[text] - 1
        bits = np.unpackbits(xxh64(data, starts[word], ends[last], HASH_SEED).astype("<u8").view(np.uint8),
                             bitorder="little").reshape(-1, 64)
        some = np.flatnonzero(shingles)
        if len(some):
            ones = np.add.reduceat(bits, before[some], axis=0, dtype=np.int64)
            set_bits = np.packbits(2 * ones > shingles[some][:, None], axis=1, bitorder="little")
            out[first + some] = set_bits.reshape(-1).view("<i8")
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fp`` for every document, fp as a signed bigint."""
    def of_batches(batches):
        for batch in batches:
            fp = pa.array(_fingerprints_of(batch.column(1), shingle_words))
            yield pa.RecordBatch.from_arrays([batch.column(0), fp], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of_batches, "doc_id long, fp long")


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges that connect all rows of ``id, fp`` (distinct fingerprints) within ``max_bits`` bits.

    Not every pair is listed, but two ids within the distance are always
    connected. Fingerprints that share a signature with another one are
    compared through the values at most one bit away from each: at most 65
    fingerprints can meet at such a value, so no group grows with the data.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("the signatures are built for at most 2 differing bits")
    if max_bits == 0:
        return prints.select("id", F.col("id").alias("other")).where(F.lit(False))
    signed = prints.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(32)))).withColumn(
        "signature", F.expr("""CASE WHEN i < 32
            THEN shiftleft(bigint(i), 32) | (shiftrightunsigned(fp, 32) & ~shiftleft(1L, i))
            ELSE shiftleft(32L, 32) | (fp & 4294967295L) END"""))
    same = Window.partitionBy("signature").orderBy("id")
    candidates = (signed.withColumn("mate", F.coalesce(F.lag("id").over(same), F.lead("id").over(same)))
                  .where("mate IS NOT NULL").select("id", "fp").distinct())
    # One bit apart: equal once the bit is deleted. Two bits: both one bit from a value between them.
    value = "struct(i, fp & ~shiftleft(1L, i))" if max_bits == 1 else \
        "struct(0 AS i, CASE WHEN i < 64 THEN fp ^ shiftleft(1L, i) ELSE fp END)"
    near = candidates.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(62 + max_bits)))).select(
        "id", "fp", F.expr(value).alias("meets"))
    first = F.min(F.struct("id", "fp")).over(Window.partitionBy("meets"))
    return (near.withColumn("first", first)
            .where((F.col("id") != F.col("first.id"))
                   & (F.bit_count(F.col("fp").bitwiseXOR(F.col("first.fp"))) <= max_bits))
            .select("id", F.col("first.id").alias("other")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest doc_id reachable over links between
    fingerprints that differ in at most ``max_bits`` bits. Null and empty texts
    have fingerprint zero and link like any other; repeated doc_ids keep their
    rows; further columns of ``docs`` are ignored; an empty table gives no rows.
    """
    prints = fingerprints(docs, shingle_words).checkpoint()
    groups = prints.groupBy("fp").agg(F.min("doc_id").alias("id")).where("id IS NOT NULL").checkpoint()
    linked = connected_components(fingerprint_links(groups, max_bits))
    classes = groups.join(linked, groups["id"] == linked["node"], "left").select(
        "fp", F.coalesce("component", "id").alias("component_id"))
    return prints.join(classes, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents with one kept of each near-duplicate group: that of the smallest doc_id."""
    kept = near_duplicates(docs, shingle_words, max_bits).where("doc_id = component_id").select("doc_id")
    return docs.join(kept.distinct(), "doc_id", "left_semi")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
