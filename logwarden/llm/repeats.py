"""Removal of word passages that repeat across documents.

The windows of 13 words are the edges of a De Bruijn graph: a window joins its
first twelve words to its last twelve. Each window has an anchor, the smallest
hash among its runs of five words. Equal windows have equal anchors, so windows
whose anchor occurs once are dropped on the spot, and neighbouring windows that
share their anchor form a path. Documents that share a passage walk the same
paths, whatever stands before and after it.

So paths are compared first: a document that walks a path after another one
loses all of it. Where the graph branches, that is where different paths have an
anchor in common, each distinct path is then opened into its windows, which
finds what they share in part, as at the ends of a passage. Both are joined back
to the documents' own places, and those words are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.hashing import P1, P2, blocks, single_spaced, xxh64
from logwarden.llm.tables import own_exchange
from logwarden.sources.tables import read_table

ANCHOR_WORDS = 5
ANCHOR_BITS = np.uint64((1 << 40) - 1)
# Windows of a path, at most; text that repeats one phrase over and over is cut into paths of this length.
PATH_WINDOWS = 64


def _runs_of_words(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of every ``k`` neighbouring words from the words' own hashes, so no word is hashed more than once."""
    runs = hashes[:len(hashes) - k + 1].copy()
    for shift in range(1, k):
        runs = runs * P1 + hashes[shift:len(hashes) - k + 1 + shift]
    return (runs ^ (runs >> np.uint64(32))) * P2


def _windows(texts: pa.Array, window: int) -> Iterator[tuple]:
    """Per block of rows: bytes, word starts and ends, and each window's row, place, first word and anchor."""
    for first, end, joined, text_starts in blocks(texts):
        data, starts, ends, per_text = single_spaced(joined, text_starts)
        count = np.maximum(per_text - window + 1, 0)
        row = np.repeat(np.arange(end - first), count)
        place = np.arange(len(row)) - (np.cumsum(count) - count)[row]
        word = place + (np.cumsum(per_text) - per_text)[row]
        if not len(word):
            continue
        k = min(ANCHOR_WORDS, window)
        smallest, wide = _runs_of_words(xxh64(data, starts, ends), k), 1
        while wide < window - k + 1:  # the smallest of so many neighbouring runs, doubled until it spans a window
            more = min(wide, window - k + 1 - wide)
            smallest, wide = np.minimum(smallest[:-more], smallest[more:]), wide + more
        yield data, starts, ends, first + row, place, word, smallest[word]


def _anchors(texts: DataFrame, window: int) -> DataFrame:
    """``anchor`` of every run of neighbouring windows that share theirs, cut to 40 bits, which shuffle smaller."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, row, _, _, anchor in _windows(batch.column(1), window):
                new = np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))
                yield pa.RecordBatch.from_arrays([pa.array((anchor[new] & ANCHOR_BITS).view(np.int64))], ["anchor"])

    return texts.mapInArrow(anchors, "anchor long")


def _repeated(anchors: DataFrame, filter_bits: int) -> Broadcast:
    """A bit set of ``2**filter_bits`` places with a bit for every ``anchor`` that has more than one row.

    Its size is fixed. If far more anchors repeat than it has bits, it lets
    more windows through, and only costs time.
    """
    place = F.col("anchor").bitwiseAND(F.lit((1 << filter_bits) - 1))
    bits = anchors.groupBy("anchor").count().where("count > 1").select(
        F.shiftright(place, 6).cast("int").alias("slot"),
        F.expr("shiftleft(1L, int(anchor & 63))").alias("bit")).groupBy("slot").agg(
        F.bit_or("bit").alias("bits")).toArrow()
    found = np.zeros(1 << (filter_bits - 6), np.uint64)
    found[bits["slot"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return anchors.sparkSession.sparkContext.broadcast(found)


def _paths(texts: DataFrame, window: int, among: Broadcast, opened: bool = False) -> DataFrame:
    """``path, anchor, doc_id, at, size`` for every path whose anchor is ``among`` a bit set; if ``opened``, ``edges`` too.

    ``path`` and ``edges`` are hashes of the words of the path and of each of its windows.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for data, starts, ends, row, place, word, anchor in _windows(batch.column(1), window):
                new = np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))
                along = np.arange(len(new)) - np.flatnonzero(new)[np.cumsum(new) - 1]
                begin = np.flatnonzero(along % PATH_WINDOWS == 0)
                size = np.diff(np.append(begin, len(new)))
                slot = anchor[begin] & np.uint64(64 * len(among.value) - 1)
                keep = (among.value[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                begin, size = begin[keep], size[keep]
                path = xxh64(data, starts[word[begin]], ends[word[begin + size - 1] + window - 1]).view(np.int64)
                columns = {"path": pa.array(path), "anchor": pa.array(anchor[begin].view(np.int64)),
                           "doc_id": pa.array(ids[row[begin]]), "at": pa.array(place[begin].astype(np.int32)),
                           "size": pa.array(size.astype(np.int32))}
                if opened:
                    until = np.cumsum(size)
                    inside = word[np.repeat(begin - until + size, size) + np.arange(size.sum())]
                    edges = xxh64(data, starts[inside], ends[inside + window - 1]).view(np.int64)
                    columns["edges"] = pa.ListArray.from_arrays(
                        pa.array(np.append(0, until).astype(np.int32)), pa.array(edges))
                yield pa.RecordBatch.from_pydict(columns)

    return texts.where("doc_id IS NOT NULL").mapInArrow(
        walk, "path long, anchor long, doc_id long, at int, size int" + (", edges array<long>" if opened else ""))


def repeated_windows(docs: DataFrame, window: int = 13, filter_bits: int = 28) -> DataFrame:
    """``doc_id, at, size``: runs of windows of ``window`` words that also start in a document of smaller doc_id.

    ``at`` is the first window's first word, counted from 0, and ``size`` the
    number of windows. Windows are compared by 64-bit hashes.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shared = _repeated(_anchors(texts, window), filter_bits)
    distinct = _paths(texts, window, shared).groupBy("path").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.min("anchor").alias("anchor")).checkpoint()
    branching = _repeated(distinct.select("anchor"), filter_bits)
    inside = _paths(texts, window, branching, opened=True).groupBy("path").agg(
        F.min("doc_id").alias("first"), F.any_value("edges").alias("edges")).checkpoint().select(
        "path", "first", F.posexplode("edges").alias("k", "edge"))
    earliest = inside.groupBy("edge").agg(F.min("first").alias("earliest"), F.max("first").alias("latest")).where(
        "earliest < latest").select(own_exchange(F.col("edge")).alias("edge"), "earliest")
    in_part = inside.join(earliest, "edge").where("first > earliest").select("path", "first", "k")
    verdicts = distinct.where("first < last").select("path", "first", F.lit(None).cast("int").alias("k")).union(
        in_part).groupBy("path").agg(F.min("first").alias("first"), F.collect_list("k").alias("part")).select(
        own_exchange(F.col("path")).alias("path"), "first", "part")
    run = lambda at, size: F.struct(at.alias("at"), size.alias("size"))
    cuts = F.when(F.col("doc_id") > F.col("first"), F.array(run(F.col("at"), F.col("size")))).otherwise(
        F.transform("part", lambda k: run(F.col("at") + k, F.lit(1))))
    return _paths(texts, window, shared).join(verdicts, "path").select("doc_id", F.inline(cuts))


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each text without the words of its repeated windows.

    A word goes if any window over it also starts in a document of smaller
    doc_id. ``kept`` holds the other words, one space between them. Null texts
    have no words; texts shorter than a window are kept whole. doc_id must be
    unique for a document to be cut only by others.
    """
    cuts = repeated_windows(docs, window).groupBy("doc_id").agg(
        F.collect_list("at").alias("at"), F.collect_list("size").alias("size"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, at, size in zip(*batch.columns[1:]):
                words = (text.as_py() or "").encode("utf-8", "replace").split()
                if at.is_valid:
                    gone, begin = np.zeros(len(words) + 1, np.int64), at.values.to_numpy()
                    np.add.at(gone, begin, 1)
                    np.add.at(gone, begin + size.values.to_numpy() + window - 1, -1)
                    kept = [w for w, g in zip(words, np.cumsum(gone)) if not g]
                else:
                    kept = words
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
            n_words, n_removed, kept = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    # Hashing the cuts spares sorting the texts, which are far larger.
    return texts.join(cuts.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeats leaves of every document: word counts and a digest of the kept text."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
