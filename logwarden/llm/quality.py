"""Document quality from a sparse ensemble of rules.

Shallow trees over text statistics are taken apart: every path from a root to a
node is a rule, a few comparisons joined by AND. A logistic model with a lasso
penalty then weighs all rules at once and drops most of them. What remains is
one Spark column expression, which scores any table without Python or a model
file, and which can be read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.tables import word_count, words
from logwarden.sources.tables import read_table

STATISTICS = ["n_words", "word_length", "distinct_share", "upper_share", "digit_share", "symbol_share", "line_words"]

# (statistic, "<=" or ">", threshold)
Comparison = tuple[str, str, float]
Rule = tuple[Comparison, ...]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``STATISTICS`` of each whole text; 0 where a text has no words or is null."""
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    counts = docs.select(
        "doc_id", F.length(text).alias("chars"), word_count(text).alias("n_words"),
        F.size(F.array_distinct(words(text))).alias("distinct"),
        *[F.regexp_count(text, F.lit(p)).alias(n) for n, p in
          (("upper", r"\p{Lu}"), ("digit", "[0-9]"), ("symbol", r"[^\p{L}\p{N}\s.,;:'\"?()-]"), ("lines", "\n"))])
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))
    return counts.select(
        "doc_id", F.col("n_words").cast("double").alias("n_words"), share("chars", "n_words").alias("word_length"),
        share("distinct", "n_words").alias("distinct_share"), share("upper", "chars").alias("upper_share"),
        share("digit", "chars").alias("digit_share"), share("symbol", "chars").alias("symbol_share"),
        (F.col("n_words") / (F.col("lines") + 1)).alias("line_words"))


def rules_of_tree(printed: str) -> list[Rule]:
    """All paths of a printed tree: ``If (feature 2 <= 0.5)`` and ``Else`` lines, indented by depth."""
    found, path = [], []
    for depth, feature, sign, threshold in re.findall(
            r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", printed, re.M):
        level = len(depth)
        path = [(d, c) for d, c in path if d < level] + [(level, (STATISTICS[int(feature)], sign, float(threshold)))]
        found.append(tuple(c for _, c in path))
    return found


def _holds(rule: Rule) -> Column:
    out = F.lit(True)
    for name, sign, threshold in rule:
        out = out & (F.col(name) <= threshold if sign == "<=" else F.col(name) > threshold)
    return out


@dataclass
class RuleEnsemble:
    """Weighed rules; with none, every document gets the same score."""

    intercept: float = 0.0
    weights: dict[Rule, float] = field(default_factory=dict)

    def score(self) -> Column:
        """Probability of label 1, as an expression over the columns of ``text_statistics``."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(_holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def fit_rules(examples: DataFrame, trees: int = 10, depth: int = 3, lasso: float = 2e-4) -> RuleEnsemble:
    """Fits the ensemble on the ``STATISTICS`` and a 0/1 column ``label``.

    Rows with a null label are left out. Without examples every score is 0.5.
    """
    rows = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(
        examples.where("label IN (0, 1)").withColumn("label", F.col("label").cast("double"))).checkpoint()
    if rows.isEmpty():
        return RuleEnsemble()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11, subsamplingRate=0.7,
                                    featureSubsetStrategy="0.6").fit(rows)
    # A path and its sibling's last comparison say the same thing twice; the lasso keeps what it needs.
    rules = sorted({rule for tree in forest.trees for rule in rules_of_tree(tree.toDebugString)})
    if not rules:  # one label only
        return RuleEnsemble(30.0 if rows.first()["label"] == 1 else -30.0)
    names = [f"r{i}" for i in range(len(rules))]
    held = VectorAssembler(inputCols=names, outputCol="held").transform(
        rows.select("label", *[_holds(rule).cast("double").alias(n) for n, rule in zip(names, rules)]))
    model = LogisticRegression(featuresCol="held", regParam=lasso, elasticNetParam=1.0, maxIter=60,
                               standardization=False).fit(held)
    return RuleEnsemble(float(model.intercept),
                        {rule: float(w) for rule, w in zip(rules, model.coefficients) if w != 0})


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_scores(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Learns from at most ``max_examples`` labelled documents, a seeded random
    choice of ``labels`` (``doc_id, quality``) that leaves the held-out fifth
    aside. Only text statistics enter a score. Empty and null texts are scored
    by their zero statistics.
    """
    stats = text_statistics(docs).checkpoint()
    known = labels.where("quality IN (0, 1)").where(~held_out(F.col("doc_id"))).select(
        F.col("doc_id").alias("labelled"), F.col("quality").alias("label"))
    chosen = known.orderBy(F.xxhash64("labelled", F.lit("examples")), "labelled").limit(max_examples)
    ensemble = fit_rules(stats.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")))
    return stats.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), ensemble.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
