"""Conversations as marked-up training text with a loss flag on every segment.

A template names the marks around a role and a text, which roles a model learns
to write, and which role may follow which. That last table is a finite-state
machine whose state is the last role. Each turn becomes segments on its own, so
a conversation of any length never has to fit into one row.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.sources.tables import read_table


@dataclass(frozen=True)
class Template:
    """Marks, learned roles, and the roles that may follow each role ("" is the start, "end" the end).

    Inside a role or a text, a backslash after its first character breaks
    anything that reads like a mark, and backslashes are doubled; reading takes
    both back. So no mark may hold the first character of a mark further in.
    """

    before_role: str = "<|turn|>"
    before_text: str = "<|text|>"
    after_text: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", "end")})

    def __post_init__(self) -> None:
        if any(m[:1] in ("", "\\") or first in m[1:] for m in self.marks for first in {x[:1] for x in self.marks}):
            raise ValueError("a mark must start with a character that no mark holds further in")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.before_role, self.before_text, self.after_text

    def escape(self, text: Column) -> Column:
        rest = "|".join(f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in self.marks)
        return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"({rest})", r"$1\\")

    def read_turn(self, formatted: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        role, text = formatted[len(self.before_role):-len(self.after_text)].split(self.before_text)
        return unescape(role), unescape(text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """``conv_id, place, part, text, loss, valid``: the segments of every turn, in reading order.

    ``place`` counts a conversation's turns from 1, by ``turn``, then role and
    text, nulls first; ``part`` counts the segments of a turn. ``loss`` marks
    text to learn. ``valid`` is false for turns that the template's table
    doesn't allow after the one before, or as the last one. They are formatted
    all the same. Null roles and texts read as empty, repeated rows stay turns.
    """
    rows = turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    moves = [F.lit(f"{a}\n{b}") for a, following in template.follows.items() for b in following]
    before, after = F.lag("role", 1, "").over(order), F.lead("role").over(order)
    allowed = lambda a, b: F.concat(a, F.lit("\n"), b).isin(*moves)
    placed = rows.select(
        "conv_id", F.row_number().over(order).alias("place"), "role", "text",
        (allowed(before, F.col("role")) & (after.isNotNull() | allowed(F.col("role"), F.lit("end")))).alias("valid"))
    mark = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
    head = F.concat(F.lit(template.before_role), template.escape(F.col("role")), F.lit(template.before_text))
    body = F.struct(template.escape(F.col("text")).alias("text"), F.col("role").isin(*template.learned).alias("loss"))
    segments = F.array(mark(head), body, mark(F.lit(template.after_text)))
    return placed.select("conv_id", "place", "valid", F.posexplode(segments).alias("part", "segment")).select(
        "conv_id", "place", "part", "segment.text", "segment.loss", "valid")


def conversation_digests(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Reads formatted conversations back, one row each.

    ``conv_id, n_turns, turns_sha256`` (role, newline, text, newline per turn),
    ``loss_chars, loss_sha256`` (the unescaped text under the loss flags),
    ``formatted_chars, valid``. Segments stream through in order, and only
    running digests are kept.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]
        now, turn, done = None, [], []

        def close() -> None:
            n, turns, chars, loss, formatted, valid = state
            done.append((now, n, turns.hexdigest(), chars, loss.hexdigest(), formatted, valid))

        for batch in batches:
            for conv, part, text, learn, valid in zip(*(c.to_pylist() for c in batch.columns)):
                if conv != now or now is None:
                    if now is not None:
                        close()
                    now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                turn = [text] if part == 0 else [*turn, text]
                state[4] += len(text)
                state[5] &= valid
                if learn:
                    plain = unescape(text)
                    state[2] += len(plain)
                    state[3].update(plain.encode())
                if part == 2:
                    role, said = template.read_turn("".join(turn))
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done])
                done = []
        if now is not None:
            close()
            yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done])

    ordered = segments.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
    return ordered.select("conv_id", "part", "text", "loss", "valid").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
              " formatted_chars long, valid boolean")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The formatted segments of the whole ``conversations`` table."""
    return format_conversations(read_table(spark, data_dir, "conversations"))
