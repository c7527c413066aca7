"""Shared beginnings and repairs of conversations against brute-force versions, on made-up turns."""

import hashlib
import itertools
import random

import pytest

from logwarden.llm import prefixes, repair

TURNS = "conv_id long, turn long, role string, text string, node string, cost int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def ordered(rows):
    """Roles and texts of each conversation, by turn (nulls first), role and text."""
    said = {}
    for conv, turn, role, text, *_ in rows:
        said.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    return {conv: [t[1:] for t in sorted(turns)] for conv, turns in said.items()}


def tree(said):
    nodes = {}
    for conv, turns in said.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        childless = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        ends = sorted(c for c in members if len(said[c]) == len(path))
        yield (min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
               sum(len(p) == len(path) + 1 for p in below), len(childless),
               sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p), sha(",".join(map(str, ends))))


@pytest.mark.parametrize("shard", [3, 2048])
def test_prefix_tree_matches_brute_force(spark, shard):
    draw = random.Random(shard)
    rows = [(conv, draw.choice([turn, turn, turn, None]), draw.choice(["user", "user", None, "ü"]),
             draw.choice(["", "a", "é🎉", None, "a" * 70]), "x", 1)
            for conv in range(-5, 60) for turn in range(draw.randint(1, 5))]
    rows += [(None, 1, "user", "a row without conversation", "x", 1), *rows[:9]]
    ids = [-9, *range(-5, 60), 77]
    said = {conv: [] for conv in ids} | {c: t for c, t in ordered(rows).items() if c is not None}
    found = prefixes.prefix_tree(spark.createDataFrame(rows, TURNS).repartition(5),
                                 spark.createDataFrame([(i,) for i in ids], "conv_id long"), shard)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(tree(said), key=str)
    assert prefixes.prefix_tree(spark.createDataFrame([], TURNS)).collect() == []


def cheapest(turns, faults):
    """Tries every row of edits, with at most one insert in one place."""
    allowed = lambda roles: roles[len(roles) > 0 and roles[0] == "s":] == "ua" * (len(roles) // 2) and roles != "s"
    best = None
    choices = [["D"] if fault in ("blank", "duplicate") else ["K", "Ru", "Ra", "D"] for fault in faults]
    gaps = ["", "u", "a"]
    for edits in itertools.product(*choices):
        for inserts in itertools.product(gaps, repeat=len(turns) + 1):
            cost, audit, out = 0, "", []
            for i in range(len(turns) + 1):
                for initial in inserts[i]:
                    cost, audit = cost + 5, audit + "I"
                    out.append(({"u": "user", "a": "assistant"}[initial], ""))
                if i < len(turns):
                    edit, (role, text) = edits[i], turns[i]
                    audit += edit[0]
                    cost += {"K": 0, "R": 1, "D": 2}[edit[0]] + 5 * (edit != "D" and faults[i] == "truncated")
                    if edit != "D":
                        out.append(({"Ru": "user", "Ra": "assistant"}.get(edit, role), text))
            if (best is None or (cost, audit) < best[:2]) and allowed("".join(role[0] for role, _ in out)):
                best = cost, audit, sha("\n".join(f"{role}:{text}" for role, text in out))
    return best


def audit(said, turn_numbers):
    for conv, turns in said.items():
        faults, seen = [], set()
        for turn in turns:
            last = turn[1].rstrip(" \t\n\v\f\r")[-1:]
            faults.append("blank" if not last else "duplicate" if turn in seen else None if last in ".!?" else "truncated")
            seen.add(turn)
        numbers = {n for n in turn_numbers[conv] if n is not None}
        pairs = [a[0][0] + b[0][0] for a, b in itertools.pairwise(turns)]
        yield (conv, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
               *map(faults.count, ("blank", "duplicate", "truncated")),
               sum(p not in ("su", "ua", "au") for p in pairs), *cheapest(turns, faults))


def damaged_rows(n, seed):
    draw = random.Random(seed)
    return [(conv, draw.choice([None, turn, turn, turn + 1, turn + 4]),
             draw.choice(["system", "user", "user", "assistant", "assistant", "tool"]),
             draw.choice(["Yes.", "No! \n", "cut off", "Why?", "and then", " \t", f"{turn}."]), "x", 1)
            for conv in range(n) for turn in range(draw.randint(1, 4))]


@pytest.mark.parametrize("settle", [1, 1024])
def test_repairs_match_brute_force(spark, settle):
    rows = damaged_rows(40, settle)
    numbers = {}
    for conv, turn, *_ in rows:
        numbers.setdefault(conv, []).append(turn)
    found = repair.repair_digests(repair.repair_conversations(spark.createDataFrame(rows, TURNS), settle))
    assert sorted(map(tuple, found.collect())) == sorted(audit(ordered(rows), numbers))
    assert repair.repair_conversations(spark.createDataFrame([], TURNS)).collect() == []


def test_ties_survive_hash_collisions(monkeypatch):
    draw = random.Random(2)
    strings = {"".join(draw.choices("DIKR", k=draw.randint(1, 40))) for _ in range(60)}
    for modulus in (repair.MODULUS, 3, 1):
        monkeypatch.setattr(repair, "MODULUS", modulus)
        ways = {}
        for text in strings:
            way = ways.setdefault("", repair.Way())
            for end in range(1, len(text) + 1):
                way = ways.setdefault(text[:end], repair.Way(way, text[end - 1], ()))
        for a, b in itertools.permutations(strings, 2):
            assert repair.smaller(ways[a], ways[b]) == (a < b)


def test_a_long_conversation_leaves_memory():
    turns = ((1, "user" if i % 2 == 0 else "assistant", f"{i}.", None, 0, False) for i in range(20_000))
    edits = repair._edits(turns)
    assert sum(way.edit == "K" and way.depth <= 2 * repair.SETTLE_TURNS for way in edits) == 20_000
