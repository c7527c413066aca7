"""Secrets in texts: credential patterns and strings of high entropy.

Three patterns find assignments of credentials, access keys and long hex
strings. Beyond them, a window slides over every long token and its Shannon
entropy is kept up to date from character counts: one character enters, one
leaves. Random keys have more entropy than names or words of the same
character class. Runs on DataFrame expressions only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.sources.tables import read_table

# Pattern, the group whose length counts, and that least length; in the order that breaks ties of spans.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
KINDS = [*PATTERNS, "entropy"]
WINDOW = 20
BLOCK = 64
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Character classes: pattern of the whole token, and the bits per character from which a window is a secret.
# Tokens of one kind of character alone, such as words and numbers, are in no class.
# Keys in one case stand in one piece, unlike paths and names with dashes. Random letters of both cases change their
# case far more often than names such as getElementById.
CLASSES = [
    (r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
    (r"(?=.*[0-9].*[0-9])(?=.*[a-z])(?=.*[A-Z])", 3.85),
    (r"^[^A-Z]*?(?<![a-z0-9])(?=[a-z]*[0-9][a-z]*[0-9])(?=[0-9]*[a-z])[a-z0-9]{20}[^A-Z]*$", 3.4),
    (r"^[^a-z]*?(?<![A-Z0-9])(?=[A-Z]*[0-9])(?=[0-9]*[A-Z])[A-Z0-9]{20}[^a-z]*$", 3.3),
    (r"(?=[A-Za-z0-9]{20})(?=(?:[a-z0-9]{0,6}[A-Z]){7})(?=(?:[A-Z0-9]{0,6}[a-z]){7})", 3.6),
]
# Tokens that look random but aren't secret: UUIDs, subresource-integrity digests, documentation examples.
ALLOWED = [r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$", r"^sha(256|384|512)-", r"(?i)example|placeholder|dummy"]


def _span(kind: str, start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                    end.cast("int").alias("end"))


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _before(values: Column, merge) -> Column:
    """For each of some integers the merged ones before it, 0 for the first; in blocks, so work grows with their number."""
    def running(v: Column) -> Column:
        fold = lambda start, n: F.aggregate(F.slice(v, start + 1, n), F.lit(0), merge)
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / BLOCK).cast("int")), lambda b: fold(b * BLOCK, BLOCK))
        firsts = F.aggregate(blocks, F.array(F.lit(0)),
                             lambda done, x: F.concat(done, F.array(merge(F.element_at(done, -1), x))))
        return _let(firsts, lambda f: F.transform(v, lambda _, i: merge(
            F.get(f, F.floor(i / BLOCK).cast("int")), fold(i - i % BLOCK, i % BLOCK))))

    return _let(values, running)


def _matches(text: Column, pattern: str, group: int) -> Column:
    """Start, whole match and group of every match: the lengths of what lies between give the places."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))
    size = lambda x: F.length(x["gap"]) + F.coalesce(F.length(x["all"]), F.lit(0))

    def placed(p: Column) -> Column:
        starts = _before(F.transform(p, size), lambda a, b: a + b)
        found = F.transform(F.arrays_zip(p.alias("p"), starts.alias("at")), lambda x: F.struct(
            (x["at"] + F.length(x["p"]["gap"])).alias("start"), x["p"]["all"].alias("all"), x["p"]["part"].alias("part")))
        return F.filter(found, lambda m: m["all"].isNotNull())

    return _let(parts, placed)


def _pattern_spans(text: Column, kind: str) -> Column:
    pattern, group, least = PATTERNS[kind]
    found = F.filter(_matches(text, pattern, group), lambda m: F.length(m["part"]) >= least)
    spans = F.transform(found, lambda m: _span(kind, m["start"], m["start"] + F.length(m["all"])))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def _hot_range(token: Column, least_bits: Column) -> Column:
    """First start and last end of the windows of a token that reach ``least_bits``, or nulls.

    With counts c over a window of n characters, the entropy is
    log2(n) - sum(c log2 c) / n; each step changes two counts and the sum.
    """
    weigh = lambda c: F.when(c > 1, c * F.log2(c.cast("double"))).otherwise(F.lit(0.0))
    symbols = F.transform(F.split(token, ""), lambda ch: F.instr(F.lit(SYMBOLS), ch))
    start = F.struct(F.array_repeat(F.lit(0), len(SYMBOLS) + 1).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))

    def step(state: Column, i: Column) -> Column:
        enter, leave = F.get(symbols, i), F.when(i >= WINDOW, F.get(symbols, i - WINDOW)).otherwise(F.lit(-1))
        came = F.get(state["counts"], enter)
        went = F.get(state["counts"], leave) + F.when(leave == enter, 1).otherwise(0)
        total = (state["total"] + weigh(came + 1) - weigh(came)
                 + F.when(leave >= 0, weigh(went - 1) - weigh(went)).otherwise(F.lit(0.0)))
        hot = (i >= WINDOW - 1) & (F.lit(math.log2(WINDOW)) - total / WINDOW >= least_bits)
        counts = F.transform(state["counts"], lambda c, k: c + F.when(k == enter, 1).otherwise(0)
                             - F.when(k == leave, 1).otherwise(0))
        return F.struct(counts.alias("counts"), total.alias("total"),
                        F.when(state["first"].isNull() & hot, i - (WINDOW - 1)).otherwise(state["first"]).alias("first"),
                        F.when(hot, i + 1).otherwise(state["last"]).alias("last"))

    return F.aggregate(F.sequence(F.lit(0), F.length(token) - 1), start, step,
                       lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))


def _entropy_spans(text: Column) -> Column:
    bits = lambda t: F.coalesce(*[F.when(t.rlike(p), F.lit(b)) for p, b in CLASSES])
    allowed = lambda t: F.expr("false") if not ALLOWED else t.rlike("|".join(f"(?:{p})" for p in ALLOWED))
    tokens = F.filter(_matches(text, TOKEN, 0), lambda m: bits(m["all"]).isNotNull() & ~allowed(m["all"]))
    hot = F.transform(tokens, lambda m: F.struct(m["start"].alias("at"), _hot_range(m["all"], bits(m["all"])).alias("r")))
    spans = F.transform(F.filter(hot, lambda h: h["r"]["first"].isNotNull()),
                        lambda h: _span("entropy", h["at"] + h["r"]["first"], h["at"] + h["r"]["last"]))
    return F.when(text.rlike(TOKEN), spans).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def secret_spans(text: Column) -> Column:
    """Spans ``{start, kind, end}`` by start, then kind: code points, end exclusive; kind indexes ``KINDS``.

    A null text is read as empty and has none.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.array_sort(F.concat(*[_pattern_spans(text, kind) for kind in PATTERNS], _entropy_spans(text)))


def spans_as_text(spans: Column) -> Column:
    """``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The same rows and columns, with ``mark`` for every secret in ``text``; overlapping spans get one.

    ``n_chars``, where the documents have it, follows the new text. Null texts stay null.
    """
    def masked(spans: Column) -> Column:
        ends = _before(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        pieces = F.transform(F.arrays_zip(spans.alias("span"), ends.alias("end")), lambda x: F.when(
            x["span"]["start"] >= x["end"], F.concat(F.substring(
                F.col("text"), x["end"] + 1, x["span"]["start"] - x["end"]), F.lit(mark))).otherwise(F.lit("")))
        last = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(F.array_join(pieces, ""), F.substring(F.col("text"), last + 1, F.length("text")))

    clean = _let(F.col("__spans"), masked)
    found = docs.withColumn("__spans", secret_spans(docs["text"]))
    out = found.withColumn("text", F.when(F.size("__spans") > 0, clean).otherwise(F.col("text"))).drop("__spans")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", secret_spans(docs["text"]).alias("found"))
    of_kind = lambda k: F.size(F.filter("found", lambda s: s["kind"] == k)).cast("long")
    counts = [of_kind(k).alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)]
    base = F.filter("found", lambda s: s["kind"] < len(PATTERNS))
    return found.select("doc_id", *counts, F.sha2(spans_as_text(base), 256).alias("base_sha256"),
                        spans_as_text(F.col("found")).alias("spans"))
