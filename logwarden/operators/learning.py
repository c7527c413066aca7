"""Learned detection over per-client behaviour profiles.

``ip_features`` builds one numeric profile per client: request counts by
status class, URL variety, activity spread and peak rate. Counts are reduced
per (ip, minute) first, with URL variety kept as mergeable HLL sketches, then
per ip, so a heavy client never reaches a reducer as raw rows.

* ``kmeans_ip_clusters`` - K-means on the standardised profile; the distance to
  the assigned centre is an anomaly signal.
* ``attacker_classifier`` - logistic regression on analyst labels; every
  labelled client is scored by a model fitted on the other folds, and a final
  model fitted on all labels is saved for scoring new clients.
* ``isolation_forest_scores`` - an isolation forest: trees are grown in
  parallel, one Spark group per tree, each from a bounded random sample of
  profiles; every client is then scored in Arrow batches with the small forest
  shipped to the tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.time import floor_minute
from logwarden.operators.detect import to_join
from logwarden.operators.evaluate import resolve_labels
from logwarden.session import scratch_dir

FEATURES = ["log_requests", "log_ok", "log_auth", "log_notfound", "log_5xx", "log_other",
            "auth_share", "notfound_share", "ok_share", "log_urls", "log_active_minutes",
            "log_peak_minute", "log_rate"]


def ip_features(logs: DataFrame) -> DataFrame:
    """(ip, <FEATURES>): one behaviour profile per non-null client."""
    status = F.col("status")
    minute = F.when(F.col("time").isNotNull(), floor_minute("time"))
    per_minute = (logs.where(F.col("ip").isNotNull())
                  .groupBy("ip", minute.alias("m"))
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(status.between(200, 299)).alias("ok"),
                       F.count_if(status == 401).alias("auth"),
                       F.count_if(status == 404).alias("notfound"),
                       F.count_if(status.between(500, 599)).alias("err"),
                       F.hll_sketch_agg("url", 12).alias("urls")))
    per_ip = (per_minute.groupBy("ip")
              .agg(F.sum("n").alias("n"), F.sum("ok").alias("ok"), F.sum("auth").alias("auth"),
                   F.sum("notfound").alias("notfound"), F.sum("err").alias("err"),
                   F.count("m").alias("minutes"),
                   F.max(F.when(F.col("m").isNotNull(), F.col("n"))).alias("peak"),
                   F.hll_sketch_estimate(F.hll_union_agg("urls")).alias("distinct_urls")))
    n = F.col("n").cast("double")
    other = F.col("n") - F.col("ok") - F.col("auth") - F.col("notfound") - F.col("err")
    return per_ip.select(
        "ip",
        F.log1p(n).alias("log_requests"), F.log1p("ok").alias("log_ok"),
        F.log1p("auth").alias("log_auth"), F.log1p("notfound").alias("log_notfound"),
        F.log1p("err").alias("log_5xx"), F.log1p(other).alias("log_other"),
        (F.col("auth") / n).alias("auth_share"), (F.col("notfound") / n).alias("notfound_share"),
        (F.col("ok") / n).alias("ok_share"), F.log1p("distinct_urls").alias("log_urls"),
        F.log1p("minutes").alias("log_active_minutes"),
        F.log1p(F.coalesce("peak", F.lit(0))).alias("log_peak_minute"),
        F.log1p(n / F.greatest(F.col("minutes"), F.lit(1))).alias("log_rate"))


def _assembled(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(features)


def kmeans_ip_clusters(logs: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """(ip, cluster, distance): each client's cluster and its distance to the centre.

    Distances are on the standardised profile; the largest ones are the
    clients least like any common behaviour (``orderBy(desc).limit(n)`` gives
    a top-n without a global sort).
    """
    # K-means passes over its input once per iteration: cut the lineage of the
    # profiles (two shuffles) once, in the cluster's checkpoint folder.
    data = _assembled(ip_features(logs).checkpoint(eager=True))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    model = Pipeline(stages=[scaler, KMeans(k=k, seed=seed, featuresCol="features",
                                            predictionCol="cluster")]).fit(data)
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(data).select("ip", "cluster",
                                          vector_to_array("features").alias("x"))
    centre = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])[F.col("cluster")]
    dist = F.sqrt(F.aggregate(F.zip_with("x", centre, lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, v: acc + v))
    return scored.select("ip", "cluster", dist.alias("distance"))


def _fold(ip_col: str, folds: int):
    return F.pmod(F.xxhash64(ip_col), F.lit(folds)).cast("int")


# Missing an attacker costs more than a false alarm: attackers weigh double in training.
ATTACKER_WEIGHT = 2.0


def _classifier() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           regParam=0.01, maxIter=100, probabilityCol="prob",
                           rawPredictionCol="rawPrediction"),
    ])


def _without_summary(model: PipelineModel, folder: str) -> PipelineModel:
    """The same classifier, stored in ``folder`` and read back, which leaves out its training summary.

    The summary holds the session, and Spark can't send that to tasks once the session has observed metrics.
    """
    *prepared, classifier = model.stages
    classifier.write().save(folder)
    return PipelineModel([*prepared, LogisticRegressionModel.load(folder)])


def attacker_classifier(logs: DataFrame, labels: DataFrame, folds: int = 5,
                        model_path: str | None = None) -> DataFrame:
    """(ip, is_attacker, score, predicted) for every labelled client seen in the log.

    Clients are split into folds by a hash of their address; each fold is
    scored by a model that never saw its labels. Features use only the log
    rows. With ``model_path`` a model fitted on all labels is saved there.
    """
    truth = resolve_labels(labels)
    # The labelled profiles are reused by every fold: cut the lineage once, in
    # the cluster's checkpoint folder, so a lost executor does not recompute them.
    # Profiles are built only for labelled clients: their rows are picked first.
    labelled_rows = logs.join(to_join(truth.select("ip")), "ip", "left_semi")
    data = (ip_features(labelled_rows).join(truth, "ip")
            .withColumn("label", F.col("is_attacker").cast("double"))
            .withColumn("weight", F.when(F.col("is_attacker"), F.lit(ATTACKER_WEIGHT))
                        .otherwise(F.lit(1.0)))
            .withColumn("fold", _fold("ip", folds))).checkpoint(eager=True)
    scored = []
    models = scratch_dir(logs.sparkSession, "attacker-folds")
    for k in range(folds):
        model = _without_summary(_classifier().fit(data.where(F.col("fold") != k)), f"{models}/{k}")
        held_out = model.transform(data.where(F.col("fold") == k))
        scored.append(held_out.select(
            "ip", "is_attacker", vector_to_array("prob")[1].alias("score")))
    if model_path:
        _classifier().fit(data).write().overwrite().save(model_path)
    out = scored[0]
    for extra in scored[1:]:
        out = out.unionByName(extra)
    return out.withColumn("predicted", F.col("score") >= F.lit(0.5))


def load_attacker_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score_clients(logs: DataFrame, model: PipelineModel) -> DataFrame:
    """(ip, score, predicted) of every client with a saved classifier."""
    scored = model.transform(ip_features(logs))
    return scored.select("ip", vector_to_array("prob")[1].alias("score")).withColumn(
        "predicted", F.col("score") >= F.lit(0.5))


def isolation_forest_scores(logs: DataFrame, trees: int = 100, sample_size: int = 256,
                            seed: int = 7) -> DataFrame:
    """(ip, score): isolation-forest anomaly score in (0, 1); higher is more isolated.

    Each tree is grown from at most ``sample_size`` profiles drawn at random;
    trees are grown in parallel (``applyInPandas`` per tree id) and the forest,
    a few thousand numbers, is shipped to the scoring tasks.
    """
    # Profiles are read three times (count, sample, score): checkpoint them once.
    features = ip_features(logs).checkpoint(eager=True)
    n = features.count()
    if n == 0:
        return features.select("ip", F.lit(0.0).alias("score"))
    psi = min(sample_size, n)
    fraction = min(1.0, 2.0 * trees * psi / n)
    sampled = (features.sample(fraction=fraction, seed=seed)
               .withColumn("tree", (F.rand(seed + 1) * trees).cast("int")))
    height_limit = int(math.ceil(math.log2(max(psi, 2))))
    dims = len(FEATURES)
    node_schema = ("tree int, node int, feature int, split double, left int, right int, "
                   "size long")

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng(seed * 1_000_003 + tree_id)
        x = pdf[FEATURES].to_numpy(dtype=float)
        if len(x) > psi:
            x = x[rng.choice(len(x), psi, replace=False)]
        nodes = []

        def build(rows, depth):
            idx = len(nodes)
            nodes.append(None)
            if depth >= height_limit or len(rows) <= 1:
                nodes[idx] = (tree_id, idx, -1, 0.0, -1, -1, len(rows))
                return idx
            lo, hi = rows.min(axis=0), rows.max(axis=0)
            usable = np.flatnonzero(hi > lo)
            if len(usable) == 0:
                nodes[idx] = (tree_id, idx, -1, 0.0, -1, -1, len(rows))
                return idx
            f = int(rng.choice(usable))
            split = float(rng.uniform(lo[f], hi[f]))
            left = build(rows[rows[:, f] < split], depth + 1)
            right = build(rows[rows[:, f] >= split], depth + 1)
            nodes[idx] = (tree_id, idx, f, split, left, right, len(rows))
            return idx

        build(x, 0)
        return pd.DataFrame(nodes, columns=["tree", "node", "feature", "split", "left",
                                            "right", "size"])

    forest = sampled.groupBy("tree").applyInPandas(grow, node_schema).collect()
    tables = {}
    for row in forest:
        tables.setdefault(row["tree"], []).append(row)
    packed = []
    for rows in tables.values():
        rows.sort(key=lambda r: r["node"])
        packed.append(np.array([[r["feature"], r["split"], r["left"], r["right"], r["size"]]
                                for r in rows], dtype=float))
    n_trees = len(packed)

    def c(m):
        m = np.asarray(m, dtype=float)
        out = np.zeros_like(m)
        big = m > 2
        out[big] = 2 * (np.log(m[big] - 1) + 0.5772156649) - 2 * (m[big] - 1) / m[big]
        out[m == 2] = 1.0
        return out

    norm = float(c(np.array([psi]))[0]) or 1.0

    def score(batches):
        for pdf in batches:
            x = pdf[FEATURES].to_numpy(dtype=float)
            total = np.zeros(len(x))
            for nodes in packed:
                pos = np.zeros(len(x), dtype=int)
                depth = np.zeros(len(x))
                active = nodes[pos, 0] >= 0
                while active.any():
                    f = nodes[pos[active], 0].astype(int)
                    go_left = x[active, f] < nodes[pos[active], 1]
                    pos[active] = np.where(go_left, nodes[pos[active], 2],
                                           nodes[pos[active], 3]).astype(int)
                    depth[active] += 1
                    active = nodes[pos, 0] >= 0
                total += depth + c(nodes[pos, 4])
            mean_path = total / max(n_trees, 1)
            yield pd.DataFrame({"ip": pdf["ip"], "score": np.power(2.0, -mean_path / norm)})

    return features.select("ip", *FEATURES).mapInPandas(score, "ip string, score double")
