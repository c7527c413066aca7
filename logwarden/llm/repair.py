"""Repair of conversations whose turns were lost, repeated, cut off or given a wrong role.

A repaired conversation has at most one system turn, at its start, and then
pairs of a user and an assistant turn. Of all ways to get there by keeping,
re-roling, deleting and inserting turns, the cheapest is taken. The way taken is
the conversation's audit: one letter per edit.

Each position of the pattern remembers its cheapest way so far. Ways share their
beginnings as linked nodes. Where two cost the same, the smaller audit wins: its
first difference is found by jumps over 2^k ancestors, which compare hashes of
whole beginnings, and is then verified edit by edit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

COST = {"Keep": 0, "Rerole": 1, "Delete": 2, "Insert": 5}
TRUNCATED_COST = 5
# Which initial of a role leads from one position of the pattern to the next; a conversation may end at START or PAIR.
START, SYSTEM, USER, PAIR = range(4)
MOVES = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": PAIR}, PAIR: {"u": USER}}
NEW_ROLES = {"u": "user", "a": "assistant"}
# Two inserts and a deletion at most make up for being at another position. So a way that costs this much more than
# the cheapest one can't win.
HOPELESS = 20
# What all ways agree on is settled and leaves memory after this many turns or characters.
SETTLE_TURNS, SETTLE_CHARS = 1024, 1 << 22
MODULUS, BASE = (1 << 61) - 1, 1_000_003
SPACE = " \t\n\v\f\r"


def check_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, role, text, fault, skipped, misplaced`` for every turn with a ``conv_id``.

    ``place`` counts a conversation's turns by ``turn`` (nulls first), then role
    and text. ``fault`` is the first that applies: blank (white space only),
    duplicate (role and text stood earlier), truncated (doesn't end with one of
    ``.!?``). ``skipped`` counts the turn numbers missing before this one, and
    ``misplaced`` says that its role may not follow the role before. Null roles
    and texts read as empty.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    initials = F.concat(F.substring(F.lag("role").over(order), 1, 1), F.substring("role", 1, 1))
    placed = rows.withColumns({
        "place": F.row_number().over(order).cast("long"),
        "skipped": F.greatest(F.coalesce(F.col("turn") - F.lag("turn").over(order) - 1, F.lit(0)), F.lit(0)).cast("long"),
        "misplaced": F.coalesce(~initials.isin("su", "ua", "au"), F.lit(False)), "said": F.sha2("text", 256)})
    # The rows of a conversation are together already: this window sorts them again, without a shuffle.
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "said").orderBy("place")) > 1
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = (F.when(last == "", "blank").when(F.col("again"), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    return placed.withColumn("again", again).select(
        "conv_id", "place", "role", "text", fault.alias("fault"), "skipped", "misplaced")


class Way:
    """The last edit of a way, linked to the edits before it. ``row`` is what the edit makes of its turn."""

    __slots__ = ("edit", "row", "depth", "hash", "up")

    def __init__(self, before: Way | None = None, edit: str = "", row: tuple = ()) -> None:
        self.edit, self.row = edit, row
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * BASE + ord(edit)) % MODULUS if before else 0
        self.up = [before] if before else []
        while before and len(before.up) >= len(self.up):
            before = before.up[len(self.up) - 1]
            self.up.append(before)

    def at_depth(self, depth: int) -> Way:
        way = self
        while way.depth > depth:
            way = way.up[(way.depth - depth).bit_length() - 1]
        return way

    def edits_after(self, first: Way | None) -> list[Way]:
        """The edits after ``first``, or all, up to this one."""
        way, edits = self, []
        while way is not first and way.up:
            edits.append(way)
            way = way.up[0]
        return edits[::-1]


def smaller(a: Way, b: Way) -> bool:
    """Whether the audit of ``a`` comes before that of ``b``."""
    x, y = (way.at_depth(min(a.depth, b.depth)) for way in (a, b))
    for k in reversed(range(len(x.up))):
        if k < len(x.up) and x.up[k].hash != y.up[k].hash:
            x, y = x.up[k], y.up[k]
    # By their hashes, the beginnings before x and y are equal. Edits are compared up to the node that both share, so
    # unequal beginnings with equal hashes are found as well.
    found = None
    while x is not y:
        if x.edit != y.edit:
            found = x.edit < y.edit
        if not x.up:
            break
        x, y = x.up[0], y.up[0]
    return a.depth < b.depth if found is None else found


class Repair:
    """The cheapest ways through one conversation, turn by turn."""

    def __init__(self) -> None:
        self.ways = {START: (0, Way())}
        self._insert()

    @staticmethod
    def _offer(ways: dict[int, tuple[int, Way]], to: int, so_far: tuple[int, Way], edit: str, extra: int,
               role: str | None, text: str | None, *rest) -> bool:
        """Takes an edit into ``ways`` if it is the cheapest way to its position."""
        cost = COST[edit] + extra
        total = so_far[0] + cost
        if to in ways and ways[to][0] < total:
            return False
        way = Way(so_far[1], edit[0], (cost, role, text, *rest))
        if to in ways and ways[to][0] == total and not smaller(way, ways[to][1]):
            return False
        ways[to] = total, way
        return True

    def _insert(self) -> None:
        todo = list(self.ways)
        while todo:
            at = todo.pop()
            for initial, to in MOVES[at].items():
                if initial in NEW_ROLES and self._offer(self.ways, to, self.ways[at], "Insert", 0, NEW_ROLES[initial],
                                                        "", None, 0, False):
                    todo.append(to)

    def add(self, role: str, text: str, fault: str | None, *rest) -> None:
        """Takes the next turn; ``rest`` is handed on with its edit."""
        after: dict[int, tuple[int, Way]] = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for at, way in self.ways.items():
            self._offer(after, at, way, "Delete", 0, None, None, fault, *rest)
            for initial, to in MOVES[at].items() if fault not in ("blank", "duplicate") else ():
                if role[:1] == initial:
                    self._offer(after, to, way, "Keep", extra, role, text, fault, *rest)
                if initial in NEW_ROLES:
                    self._offer(after, to, way, "Rerole", extra, NEW_ROLES[initial], text, fault, *rest)
        self.ways = after
        self._insert()
        least = min(cost for cost, _ in self.ways.values())
        self.ways = {at: way for at, way in self.ways.items() if way[0] < least + HOPELESS}

    def settle(self) -> list[Way]:
        """The edits that all ways have in common; they are forgotten here."""
        ends = [way for _, way in self.ways.values()]
        shared = ends[0].at_depth(min(way.depth for way in ends))
        while any(way.at_depth(shared.depth) is not shared for way in ends):
            shared = shared.up[0]
        copies: dict[int, Way] = {}
        root = Way()
        for at, (cost, way) in self.ways.items():
            copy = root
            for edit in way.edits_after(shared):
                copy = copies.setdefault(id(edit), Way(copy, edit.edit, edit.row))
            self.ways[at] = cost, copy
        return shared.edits_after(None)

    def finish(self) -> list[Way]:
        """The edits of the cheapest way that are not settled yet."""
        ends = [self.ways[at] for at in (START, PAIR) if at in self.ways]
        least = min(cost for cost, _ in ends)
        first, *others = (way for cost, way in ends if cost == least)
        return next((way for way in others if smaller(way, first)), first).edits_after(None)


EDIT = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()),
                  ("role", pa.string()), ("text", pa.string()), ("fault", pa.string()), ("skipped", pa.int64()),
                  ("misplaced", pa.bool_())])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))


def _edits(turns: Iterator[tuple], settle_turns: int = SETTLE_TURNS) -> Iterator[Way]:
    """The edits of one conversation, handed on as soon as they are settled."""
    repair, n_turns, n_chars = Repair(), 0, 0
    for _, role, text, *checks in turns:
        repair.add(role, text, *checks)
        n_turns, n_chars = n_turns + 1, n_chars + len(text)
        if n_turns >= settle_turns or n_chars >= SETTLE_CHARS:
            yield from repair.settle()
            n_turns = n_chars = 0
    yield from repair.finish()


def repair_conversations(turns: DataFrame, settle_turns: int = SETTLE_TURNS) -> DataFrame:
    """The edits that repair each conversation in ``turns`` (``conv_id, turn, role, text``), in order of ``step``.

    ``edit`` is K (keep), R (give the role user or assistant), D (delete) or I
    (insert an empty turn); ``cost`` what it costs. ``role`` and ``text`` are
    those of the repaired turn, null for a deleted one. ``fault, skipped,
    misplaced`` are what ``check_turns`` found. Blank and duplicate turns are
    always deleted. Of several cheapest repairs, the one whose letters come
    first in ASCII order is taken.

    Repeated rows are duplicates. A role that starts with neither s, u nor a is
    never kept. Conversations without turns have no edits, and an empty table
    gives an empty result. A conversation streams through one task, which holds
    only the turns on which the ways still differ, however long it is.
    """
    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits = ((conv, step, way.edit, *way.row) for conv, rows in groupby(_rows(batches), itemgetter(0))
                 for step, way in enumerate(_edits(rows, settle_turns), 1))
        for some in batched(edits, 4096):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), EDIT)], schema=EDIT)

    ordered = check_turns(turns).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.drop("place").mapInArrow(repaired, from_arrow_schema(EDIT))


def repair_digests(edits: DataFrame) -> DataFrame:
    """One row per repaired conversation.

    ``conv_id``, ``gaps`` (turn numbers missing in between), ``blank, duplicate,
    truncated, illegal`` (faulty turns, and turns with a role that may not follow
    the one before), ``cost``, ``audit`` (the edits' letters) and
    ``repaired_sha256`` (of ``role:text``, joined by newlines).
    """
    names = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def of_conversations() -> Iterator[tuple]:
            for conv, rows in groupby(_rows(batches), itemgetter(0)):
                found = dict.fromkeys(names[1:7], 0)
                audit, digest, between = [], hashlib.sha256(), ""
                for _, _, edit, cost, role, text, fault, skipped, misplaced in rows:
                    audit.append(edit)
                    found["cost"] += cost
                    found["gaps"] += skipped
                    found["illegal"] += misplaced
                    if fault:
                        found[fault] += 1
                    if role is not None:
                        digest.update(f"{between}{role}:{text}".encode())
                        between = "\n"
                yield conv, *found.values(), "".join(audit), digest.hexdigest()

        for some in batched(of_conversations(), 4096):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some)], names)

    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(
        digests, ", ".join(f"{n} {'string' if n in names[7:] else 'long'}" for n in names))
