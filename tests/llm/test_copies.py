"""Exact copies against a plain grouping of all texts."""

import hashlib
import random

from logwarden.llm.copies import exact_copies, text_digest, without_copies

SCHEMA = "doc_id long, text string, digest string, bits int"


def plain(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(plain(text), []).append(doc_id)
    return sorted((d, max(ids), len(ids), d == max(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for d in ids)


def test_copies_match_a_plain_grouping(spark):
    draw = random.Random(5)
    long = "Wort " * 300
    texts = [None, "", " ", "a", "A", "É", "é", "ÀB", "Àb", "àb", "İ", "i̇", "K", "k", "K", long, long + "x",
             long + "y", long.upper(), "x" * 300_000, "y" + "x" * 299_999]
    rows = [(i, draw.choice(texts), "another column", i % 3) for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = exact_copies(docs, {"text_sha256": text_digest(docs["text"])})
    assert sorted(tuple(r) for r in found.collect()) == expected(rows)
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(e[0] for e in expected(rows) if e[3])


def test_odd_ids_and_an_empty_table(spark):
    rows = [(None, "a", "", 0), (1, "A", "", 0), (1, "a", "", 0), (None, "b", "", 0), (None, "b", "", 0)]
    found = exact_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["kept"]) for r in found), key=str) == [
        (1, 1, True), (1, 1, True), (None, 1, False), (None, None, True), (None, None, True)]
    assert exact_copies(spark.createDataFrame([], SCHEMA)).collect() == []
