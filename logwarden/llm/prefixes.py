"""The tree of beginnings that conversations share.

A node is a sequence of turns with which at least one conversation starts.
Conversations are cut into shards of bounded size. In a shard, each pair of a
place and the turn said there has a bit set of the conversations that have it.
Going down depth-first, a node's bit set is intersected with those of the next
place: each non-empty result is a child. A node's id is a hash over its whole
sequence, so the trees of all shards can be merged by id.

Totals over a node's subtree need no walk over the merged tree: of all shards
that hold a node, one counts it, and each shard holds every ancestor of its
nodes. So shards add up what they count themselves, and their sums are added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

SHARD_CONVERSATIONS = 2048
SHARD_TURNS = 1 << 17
ROOT = bytes(16)
# A node as one shard knows it: ``at`` and ``up`` are its own and its parent's place in the shard's tree.
NODE = pa.schema([("shard", pa.int64()), ("at", pa.int64()), ("up", pa.int64()), ("node", pa.binary()),
                  ("depth", pa.int64()), ("members", pa.int64()), ("first", pa.int64()), ("chars", pa.int64()),
                  ("n_ends", pa.int64()), ("ends", pa.string())])


def shard_nodes(conversations: list[tuple[int, list[tuple[bytes, int]]]]) -> Iterator[tuple]:
    """The tree of a few conversations, in depth-first order, as rows of ``NODE``.

    ``conversations`` holds an id and the turns (digest, characters) of each, by
    ascending id.
    """
    shard = conversations[0][0]
    postings: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for i, (_, turns) in enumerate(conversations):
        ended[len(turns)] = ended.get(len(turns), 0) | 1 << i
        for place, (turn, _) in enumerate(turns):
            postings[place, turn] = postings.get((place, turn), 0) | 1 << i
    at = 0
    stack = [(-1, ROOT, 0, 0, (1 << len(conversations)) - 1)]
    while stack:
        up, node, depth, chars, members = stack.pop()
        ends = members & ended.get(depth, 0)
        ids, left = [], ends
        while left:
            low = left & -left
            ids.append(str(conversations[low.bit_length() - 1][0]))
            left ^= low
        first = conversations[(members & -members).bit_length() - 1][0]
        yield shard, at, up, node, depth, members.bit_count(), first, chars, len(ids), ",".join(ids) or None
        left = members ^ ends
        while left:
            turn, size = conversations[(left & -left).bit_length() - 1][1][depth]
            child = members & postings[depth, turn]
            stack.append((at, hashlib.blake2b(node + turn, digest_size=16).digest(), depth + 1, size, child))
            left &= ~child
        at += 1


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))


def _shards(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The trees of one partition's conversations, whose rows arrive by conversation and turn."""
    def tree() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(zip(*shard_nodes(shard)), NODE)], schema=NODE)

    shard, n_turns = [], 0
    for conv, rows in groupby(_rows(batches), itemgetter(0)):
        shard.append((conv, [(said, chars) for _, said, chars in rows if said is not None]))
        n_turns += len(shard[-1][1])
        if len(shard) >= most or n_turns >= SHARD_TURNS:
            yield tree()
            shard, n_turns = [], 0
    if shard:
        yield tree()


def _subtree_sums(nodes: pd.DataFrame) -> pd.DataFrame:
    """Adds up, over each node's subtree in one shard, what this shard counts; a shard has a bounded size."""
    nodes = nodes.sort_values("at")
    up, counts = nodes["up"].tolist(), nodes["counts"].tolist()
    saved = ((nodes["n_convs"] - 1) * nodes["chars"]).where(nodes["counts"], 0).tolist()
    leaves = (nodes["counts"] & nodes["leaf"]).astype("int64").tolist()
    children = [0] * len(up)
    for i in range(len(up) - 1, 0, -1):
        saved[up[i]] += saved[i]
        leaves[up[i]] += leaves[i]
        children[up[i]] += counts[i]
    parents = nodes["conv_id"].take([max(u, 0) for u in up]).array
    return pd.DataFrame({
        "node": nodes["node"].array, "conv_id": nodes["conv_id"].array, "depth": nodes["depth"].array,
        "parent_conv_id": pd.Series(parents, dtype="Int64").mask([u < 0 for u in up]),
        "n_convs": nodes["n_convs"].array, "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


def _end_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined end lists, which stream through in order."""
    def digests() -> Iterator[tuple[bytes, str]]:
        for node, lists in groupby(_rows(batches), itemgetter(0)):
            digest = hashlib.sha256(next(lists)[1].encode())
            for _, ends in lists:
                digest.update(f",{ends}".encode())
            yield node, digest.hexdigest()

    for some in batched(digests(), 4096):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some)], ["node", "ends_sha256"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None,
                shard_conversations: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    ``conv_id, depth``: the smallest conversation that starts with it, and its
    number of turns; its text is the first ``depth`` turns of ``conv_id``.
    ``parent_conv_id`` (null for the root), ``n_convs`` (conversations that start
    with it), ``n_children``, ``n_leaves`` and ``saved_tokens`` (leaves, and
    characters stored once instead of once per conversation, in its subtree with
    itself), ``ends_sha256`` (digest of the comma-joined ids, ascending, of the
    conversations that end there).

    Turns are ordered by ``turn``, nulls first, then by role, a text's first 64
    characters and its digest; null roles and texts read as empty; repeated rows
    are turns of their own. Rows without ``conv_id`` are left out.
    ``conversations`` (``conv_id``) may name conversations without turns, which
    start and end at the root. Without any conversation the result is empty.
    Texts enter as digests, so their length doesn't matter; one conversation's
    digests must fit into a task.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    named = F.concat(F.char_length(role), F.lit(":"), role, text)
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"),
        F.unhex(F.substring(F.sha2(named, 256), 1, 32)).alias("said"), F.char_length(text).cast("long").alias("chars"),
        F.substring(text, 1, 64).alias("text"))
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        rows = rows.unionByName(silent, allowMissingColumns=True)
    ordered = (rows.repartitionByRange("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text", "said").select("conv_id", "said", "chars"))
    local = ordered.mapInArrow(lambda batches: _shards(batches, shard_conversations),
                               from_arrow_schema(NODE)).checkpoint()

    whole = local.groupBy("node").agg(F.sum("members").alias("n_convs"), F.min("first").alias("conv_id"),
                                      (F.sum("members") == F.sum("n_ends")).alias("leaf"))
    known = local.drop("ends", "members", "n_ends").join(whole, "node").withColumn(
        "counts", F.col("first") == F.col("conv_id"))
    sums = known.groupBy("shard").applyInPandas(
        _subtree_sums, "node binary, conv_id long, depth long, parent_conv_id long, n_convs long,"
                       " n_children long, n_leaves long, saved_tokens long")
    merged = sums.groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")],
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    ends = (local.where("ends IS NOT NULL").repartition("node").sortWithinPartitions("node", "first")
            .select("node", "ends").mapInArrow(_end_digests, "node binary, ends_sha256 string"))
    return merged.join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
