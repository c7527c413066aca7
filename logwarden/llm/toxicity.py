"""Toxicity scores from a classifier chain.

One linear model per category, in a fixed order. Each later model also gets the
probabilities of the earlier categories. It is trained on out-of-fold
probabilities, so it learns how far predictions can be trusted, not how well
the earlier model remembers its own training rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.linear import fit_logistic, sigmoid
from logwarden.sources.tables import read_table

# English terms that mark the narrower categories among documents labelled toxic.
CATEGORY_TERMS = {
    "insult": ("clown", "idiot", "loser", "moron", "stupid"),
    "contempt": ("disgusting", "pathetic", "scum", "trash", "worthless"),
}
WORD = re.compile(r"[^\W_]+")


def terms(text: str | None) -> set[str]:
    """Distinct lower-case words of the whole text, and the first four and five letters of longer ones."""
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:4] + "*" for w in words if len(w) > 4} | {w[:5] + "*" for w in words if len(w) > 5}


@dataclass
class ToxicityChain:
    """Weights by term and category, in chain order; the last category is the verdict.

    ``weights[term]`` has one number per category. ``links[k]`` weighs the
    probabilities of the categories before category k.
    """

    categories: list[str]
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    intercepts: list[float] = field(default_factory=list)
    links: list[np.ndarray] = field(default_factory=list)
    threshold: float = 0.5

    def probabilities(self, text: str | None) -> list[float]:
        """One probability per category; zeros if the chain was fitted without examples."""
        if not self.intercepts:
            return [0.0] * len(self.categories)
        logits = sum((self.weights[t] for t in self.weights.keys() & terms(text)), np.zeros(len(self.categories)))
        found: list[float] = []
        for logit, intercept, link in zip(logits, self.intercepts, self.links):
            found.append(float(sigmoid(logit + intercept + link @ np.array(found))))
        return found

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id, p_<category>`` for each category, and ``toxic``: one row per row of ``docs``.

        Null and empty texts are scored like texts without words.
        """
        names = [f"p_{c}" for c in self.categories]

        def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = np.array([self.probabilities(t.as_py()) for t in batch.column(1)]).reshape(-1, len(names))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *map(pa.array, found.T), pa.array(found[:, -1] >= self.threshold)],
                    ["doc_id", *names, "toxic"])

        return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            of_batches, f"doc_id long, {', '.join(f'{n} double' for n in names)}, toxic boolean")


def _telling_terms(examples: DataFrame, positive: str, max_terms: int, least_chi2: float = 15.0) -> list[str]:
    """Terms that occur in clearly more positive examples than chance gives, strongest first."""
    total, hits = examples.agg(F.count("*"), F.count_if(F.col(positive))).first()
    counts = examples.select(positive, F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("n"), F.count_if(F.col(positive)).alias("k"))
    # Pearson's statistic of the two-by-two table of term and label.
    chi2 = F.expr(f"""{total}D * pow(k * {total}D - n * {hits}D, 2)
        / (n * {hits}D * greatest({total}D - n, 1D) * greatest({total}D - {hits}D, 1D))""")
    best = (counts.where(f"k >= 3 AND k * {total}D > n * {hits}D").withColumn("chi2", chi2)
            .where(F.col("chi2") >= least_chi2).orderBy(F.desc("chi2"), "term").limit(max_terms))
    return [r["term"] for r in best.select("term").collect()]


def fit_chain(examples: DataFrame, categories: list[str], folds: int = 3, max_terms: int = 4_000) -> ToxicityChain:
    """Fits the chain on ``doc_id, text`` and one 0/1 column per category, in chain order.

    The number of examples must be bounded by the caller: the terms are counted
    and chosen in Spark, then each example comes to the driver as the list of
    its chosen terms. Rows with a null label are left out. Without any example
    the chain is empty and calls nothing toxic.
    """
    def with_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([sorted(terms(t.as_py())) for t in batch.column(0)], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([found, *batch.columns[1:]], ["terms", "fold", *categories])

    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(folds)).alias("fold")
    train = examples.dropna(subset=categories).select(
        F.col("text").cast("string"), fold, *[F.col(c).cast("int").alias(c) for c in categories]).mapInArrow(
        with_terms, f"terms array<string>, fold long, {', '.join(f'{c} int' for c in categories)}").withColumn(
        "any", F.greatest(*categories, F.lit(0)) > 0).checkpoint()
    vocabulary = _telling_terms(train, "any", max_terms)
    known = F.array(*map(F.lit, vocabulary)) if vocabulary else F.array().cast("array<string>")
    rows = train.select(F.array_intersect("terms", known).alias("terms"), "fold", *categories).collect()
    if not rows:
        return ToxicityChain(categories)
    place = {t: i for i, t in enumerate(vocabulary)}
    row = np.repeat(np.arange(len(rows)), [len(r["terms"]) for r in rows])
    col = np.array([place[t] for r in rows for t in r["terms"]], np.int64)
    value, part = np.ones(len(row)), np.array([r["fold"] for r in rows])
    chain = ToxicityChain(categories, {t: np.zeros(len(categories)) for t in vocabulary})
    columns = len(vocabulary)
    for k, category in enumerate(categories):
        y = np.array([r[category] for r in rows], float)
        w = fit_logistic(row, col, value, y, columns + k)
        for term, weight in zip(vocabulary, w):
            chain.weights[term][k] = weight
        chain.intercepts.append(float(w[-1]))
        chain.links.append(w[columns:columns + k])
        held_out = np.zeros(len(rows))
        for f in range(folds):
            inside = part != f
            use, back = inside[row], np.cumsum(inside) - 1
            v = fit_logistic(back[row[use]], col[use], value[use], y[inside], columns + k) if inside.any() else w
            held_out[~inside] = sigmoid(np.bincount(row, value * v[col], len(rows)) + v[-1])[~inside]
        row, col = np.append(row, np.arange(len(rows))), np.append(col, np.full(len(rows), columns + k))
        value = np.append(value, held_out)
    return chain


def toxicity_chain(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> ToxicityChain:
    """Fits the chain from ``labels`` (``doc_id, toxic``) on at most ``max_examples`` labelled documents.

    The examples are a seeded random choice of the labels, so their number, and
    with it the broadcast of their labels, has a fixed bound.
    """
    known = labels.select(F.col("doc_id").alias("labelled"), F.col("toxic").alias("label")).dropna()
    chosen = known.orderBy(F.xxhash64("labelled", F.lit("examples")), "labelled").limit(max_examples)
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    found = [F.coalesce((F.col("label") == 1) & F.lower("text").rlike("|".join(words)), F.lit(False)).alias(name)
             for name, words in CATEGORY_TERMS.items()]
    return fit_chain(examples.select("doc_id", "text", *found, F.col("label").alias("toxic")),
                     [*CATEGORY_TERMS, "toxic"])


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the chain doesn't call toxic, with their columns."""
    chain = toxicity_chain(docs, labels)

    @F.pandas_udf("boolean")
    def toxic(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: chain.probabilities(t)[-1] >= chain.threshold).astype(bool)

    return docs.where(~toxic(docs["text"].cast("string")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category probabilities and verdict for every row of ``documents``: ``doc_id, p_*, toxic``."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity_chain(docs, read_table(spark, data_dir, "labels")).score(docs)
