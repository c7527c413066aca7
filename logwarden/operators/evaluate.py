"""Detection quality against analyst labels.

Labels are resolved to one verdict per IP: NULL verdicts are ignored, the
latest ``labelled_at`` wins, and on a tie the IP counts as an attacker when
any tied label says so. The population is every IP with a resolved verdict,
whether or not it appears in the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.metrics import ratio
from logwarden.operators.detect import blocklist, to_join
from logwarden.functions.time import floor_time
from logwarden.rules import DEFAULT_RULES


def resolve_labels(labels: DataFrame) -> DataFrame:
    """(ip, is_attacker): one resolved verdict per labelled IP.

    Each label is packed into one number, labelled_at in microseconds times
    two plus the verdict, so the latest label (and, on a tie, an attacker
    verdict) is a plain maximum that Spark aggregates by hashing.
    """
    packed = F.unix_micros("labelled_at") * F.lit(2) + F.col("is_attacker").cast("long")
    return (labels.where(F.col("is_attacker").isNotNull())
                  .groupBy("ip").agg(F.max(packed).alias("v"))
                  .select("ip", (F.pmod(F.col("v"), F.lit(2)) == F.lit(1)).alias("is_attacker")))


def _confusion(scored: DataFrame, keys=(), all_keys: DataFrame | None = None) -> DataFrame:
    """Confusion counts and ratios from (…keys, is_attacker, predicted) rows.

    ``all_keys`` lists every key that must get a row, even with no population.
    """
    att, pred = F.col("is_attacker"), F.col("predicted")
    counts = scored.groupBy(*keys).agg(
        F.count_if(att & pred).alias("tp"), F.count_if(~att & pred).alias("fp"),
        F.count_if(~att & ~pred).alias("tn"), F.count_if(att & ~pred).alias("fn"))
    if all_keys is not None:
        counts = all_keys.join(counts, list(keys), "left").select(
            *keys, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                     for c in ("tp", "fp", "tn", "fn")])
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return counts.select(
        *keys, "tp", "fp", "tn", "fn",
        ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(fp, fp + tn).alias("fpr"))


def detection_quality(logs: DataFrame, labels: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """(tp, fp, tn, fn, accuracy, recall, precision, fpr) of the blocklist."""
    truth = resolve_labels(labels)
    flagged = blocklist(logs, rules).withColumn("predicted", F.lit(True))
    scored = (truth.join(flagged, "ip", "left")
              .withColumn("predicted", F.coalesce("predicted", F.lit(False))))
    return _confusion(scored)


def peak_per_ip(logs: DataFrame, status: int, size: int = 60) -> DataFrame:
    """(ip, peak): the most ``status`` rows an IP has in one fixed window."""
    rows = logs.where((F.col("status") == F.lit(status)) & F.col("ip").isNotNull()
                      & F.col("time").isNotNull())
    per_window = rows.groupBy("ip", floor_time("time", size).alias("w")).agg(
        F.count(F.lit(1)).alias("n"))
    return per_window.groupBy("ip").agg(F.max("n").alias("peak"))


def threshold_sweep(logs: DataFrame, labels: DataFrame, status: int = 401,
                    thresholds=(5, 10, 20), size: int = 60) -> DataFrame:
    """Confusion matrix of the windowed rule (peak > t) for each threshold t.

    The peak per IP is computed once; each labelled IP is then compared with
    every threshold of the (short, fixed) list.
    """
    truth = resolve_labels(labels)
    # Only labelled clients are scored, so only their rows are windowed.
    peaks = peak_per_ip(logs.join(to_join(truth.select("ip")), "ip", "left_semi"), status, size)
    scored = (truth.join(peaks, "ip", "left")
              .withColumn("peak", F.coalesce("peak", F.lit(0)))
              .withColumn("threshold", F.explode(F.array(*[F.lit(int(t)).cast("bigint")
                                                          for t in thresholds])))
              .withColumn("predicted", F.col("peak") > F.col("threshold")))
    listed = logs.sparkSession.createDataFrame([(int(t),) for t in thresholds], "threshold bigint")
    return _confusion(scored, ["threshold"], listed)


def optimal_thresholds(logs: DataFrame, labels: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """(rule, threshold, f1, precision, recall): the all-history threshold with the best F1.

    Candidates are 0..max count among labelled IPs, but predictions only change
    at the counts that occur, so it is enough to evaluate t = 0 and every
    distinct count. Attackers and benign IPs are tallied per (rule, count);
    running sums ordered by count give tp and fp at every candidate, and the
    best candidate (smallest t on a tie) is picked per rule.
    """
    truth = resolve_labels(labels)
    statuses = sorted({r.status for r in rules})
    counts = (logs.where(F.col("ip").isNotNull() & F.col("status").isin(statuses))
                  .join(to_join(truth.select("ip")), "ip", "left_semi")
                  .groupBy("ip", "status").agg(F.count(F.lit(1)).alias("count")))
    rule_structs = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.status).alias("status"))
                             for r in rules])
    per_rule = (truth.withColumn("r", F.explode(rule_structs))
                .select("ip", "is_attacker", F.col("r.rule").alias("rule"),
                        F.col("r.status").alias("status"))
                .join(counts, ["ip", "status"], "left")
                .withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint")))
    tallies = (per_rule.groupBy("rule", "count")
               .agg(F.count_if(F.col("is_attacker")).alias("pos"),
                    F.count_if(~F.col("is_attacker")).alias("neg")))
    # t = 0 is always a candidate, for every rule, even with no labelled client.
    zero = logs.sparkSession.createDataFrame(
        [(r.name, 0, 0, 0) for r in rules], "rule string, count bigint, pos bigint, neg bigint")
    tallies = (tallies.unionByName(zero).groupBy("rule", "count")
               .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    upto = Window.partitionBy("rule").orderBy("count").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy("rule")
    running = (tallies
               .withColumn("pos_le", F.sum("pos").over(upto))
               .withColumn("neg_le", F.sum("neg").over(upto))
               .withColumn("pos_all", F.sum("pos").over(everything))
               .withColumn("neg_all", F.sum("neg").over(everything)))
    tp = F.col("pos_all") - F.col("pos_le")
    fp = F.col("neg_all") - F.col("neg_le")
    fn = F.col("pos_le")
    scored = running.select(
        "rule", F.col("count").alias("threshold"),
        F.coalesce(ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn), F.lit(0.0)).alias("f1"),
        ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall"))
    best = scored.groupBy("rule").agg(
        F.max_by(F.struct("threshold", "f1", "precision", "recall"),
                 F.struct(F.col("f1"), -F.col("threshold"))).alias("b"))
    return best.select("rule", "b.threshold", "b.f1", "b.precision", "b.recall")
