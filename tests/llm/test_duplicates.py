"""Near-duplicate groups, repeated passages and benchmark leaks against brute force, on small made-up texts."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from logwarden.llm import decontaminate, hashing, repeats, simhash
from logwarden.operators import components

SCHEMA = "doc_id long, text string, id long, component long"
WORDS = [f"w{i}" for i in range(40)]


def _docs(spark, texts):
    """Documents with two more columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, 7, 7) for i, t in enumerate(texts)], SCHEMA)


def _texts():
    draw = random.Random(5)
    base = [" ".join(draw.choices(WORDS, k=60)) for _ in range(6)]
    near = [t.replace("w1 ", "W1\n", 1) + " end" for t in base]
    return [*base, *near, base[0], base[0].upper(), None, "", " \t", "one", "x " * 500, base[1] + " " + base[2]]


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0


def _smallest_reachable(n, linked):
    group = list(range(n))
    for _ in range(n):
        for a, b in itertools.combinations(range(n), 2):
            if linked(a, b):
                group[a] = group[b] = min(group[a], group[b])
    return group


def test_hashes_equal_the_reference_algorithm():
    data, draw = bytes(range(256)) * 2, random.Random(1)
    starts = np.array([draw.randrange(300) for _ in range(400)])
    ends = starts + np.array([draw.randrange(120) for _ in starts])
    assert hashing.xxh64(np.frombuffer(data, np.uint8), starts, ends).tolist() == [
        xxhash.xxh64_intdigest(data[a:b], 42) for a, b in zip(starts, ends)]


def test_near_duplicates(spark):
    texts = _texts()
    prints = [_fingerprint(t) for t in texts]
    group = _smallest_reachable(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = simhash.near_duplicates(_docs(spark, texts)).collect()
    assert sorted(map(tuple, found)) == [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))]
    kept = simhash.one_per_group(_docs(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group)) and len(kept.columns) == 4
    assert simhash.near_duplicates(_docs(spark, texts).limit(0)).isEmpty()


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_connect_all_fingerprints_within_the_distance(spark, max_bits):
    draw = random.Random(max_bits)
    seeds = [draw.getrandbits(63) for _ in range(5)]
    prints = sorted({s ^ sum({1 << draw.randrange(63) for _ in range(draw.randrange(5))}) for s in seeds * 12})
    edges = simhash.fingerprint_links(spark.createDataFrame(list(enumerate(prints)), "id long, fp long"), max_bits)
    found = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    want = _smallest_reachable(len(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= max_bits)
    assert [found.get(i, i) for i in range(len(prints))] == want


def test_repeated_windows_are_removed(spark):
    texts = _texts()
    seen, want = set(), []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[j:j + 13]) for j in range(len(words) - 12)]
        gone = {j + k for j, w in enumerate(windows) if w in seen for k in range(13)}
        seen.update(windows)
        want.append((i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    assert sorted(map(tuple, repeats.remove_repeats(_docs(spark, texts)).collect())) == want
    assert repeats.remove_repeats(_docs(spark, texts).limit(0)).isEmpty()


def test_benchmark_leaks_survive_replaced_words(spark):
    draw = random.Random(3)
    items = [[f"q{i}x{j}" for j in range(n)] for i, n in enumerate((14, 20, 31))]
    filler = " ".join(draw.choices(WORDS, k=30))
    docs, want = [filler, None, ""], set()
    for i, item in enumerate(items):
        for period, leaks in ((5, True), (2, False)):  # a fifth of the words replaced, and half of them
            text = [w if j % period else "other" for j, w in enumerate(item, 1)]
            docs.append(f"{filler} {' '.join(text).title()}. {filler}")
            want |= {(len(docs) - 1, i)} if leaks else set()
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (0, " ".join(items[0])),
                                       (8, None), (9, "too short")], "item_id long, text string")
    found = decontaminate.benchmark_overlaps(_docs(spark, docs), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want and len(found) == len(want)
    assert decontaminate.without_benchmark(_docs(spark, docs), benchmark).count() == len(docs) - len(want)
    assert decontaminate.without_benchmark(_docs(spark, docs), benchmark.limit(0)).count() == len(docs)


def test_benchmark_leaks_in_part_shifted_or_short(spark):
    items = [" ".join(f"q{i}x{j}" for j in range(n)) for i, n in enumerate((60, 16))] + [
        "日本の首都はどこですか", "Name the capital"]
    long, short = items[0].split(), items[1].split()
    filler = " ".join(WORDS)
    docs = [" ".join([filler, *long[20:50], filler]), " ".join([filler, *short[:8], "very", *short[8:], filler]),
            "質問：日本の首都はどこですか？東京です", "name the capital!", "They name the capital of it",
            " ".join([filler, *long[20:30], filler])]  # the last two hold too little
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.benchmark_overlaps(_docs(spark, docs), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["share"]) for r in found} == {(0, 0, 0.5), (1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0)}
