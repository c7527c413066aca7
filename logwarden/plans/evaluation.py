"""Evaluation jobs: detection quality against analyst labels and threshold tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwarden.operators import evaluate
from logwarden.plans.detection import FLAGGED_CTE
from logwarden.sources.tables import read_access_log, read_rules, read_table

# One verdict per labelled IP: latest labelled_at wins, a tie is an attacker if any says so.
TRUTH_CTE = """
lab AS (SELECT * FROM ip_labels WHERE is_attacker IS NOT NULL),
latest AS (SELECT ip, max(labelled_at) AS at FROM lab GROUP BY ip),
truth AS (
  SELECT l.ip, bool_or(l.is_attacker) AS is_attacker
  FROM lab l JOIN latest t ON t.ip = l.ip AND t.at = l.labelled_at GROUP BY l.ip)"""

_RATIOS = """
       CAST((tp + tn) / nullif(tp + fp + tn + fn, 0) AS DOUBLE) AS accuracy,
       CAST(tp / nullif(tp + fn, 0) AS DOUBLE) AS recall,
       CAST(tp / nullif(tp + fp, 0) AS DOUBLE) AS precision,
       CAST(fp / nullif(fp + tn, 0) AS DOUBLE) AS fpr"""

_CONFUSION = """
count(*) FILTER (WHERE is_attacker AND predicted) AS tp,
count(*) FILTER (WHERE NOT is_attacker AND predicted) AS fp,
count(*) FILTER (WHERE NOT is_attacker AND NOT predicted) AS tn,
count(*) FILTER (WHERE is_attacker AND NOT predicted) AS fn"""

DETECTION_QUALITY_SQL = f"""
WITH {FLAGGED_CTE}, {TRUTH_CTE},
s AS (SELECT t.is_attacker, t.ip IN (SELECT ip FROM flagged) AS predicted FROM truth t),
c AS (SELECT {_CONFUSION} FROM s)
SELECT tp, fp, tn, fn, {_RATIOS} FROM c
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {TRUTH_CTE},
w AS (
  SELECT ip, epoch_us(time) // 60000000 AS m, count(*) AS n FROM access_log
  WHERE status = 401 AND ip IS NOT NULL AND time IS NOT NULL GROUP BY ALL),
pk AS (SELECT ip, max(n) AS peak FROM w GROUP BY ip),
s AS (
  SELECT th.threshold, t.is_attacker, coalesce(pk.peak, 0) > th.threshold AS predicted
  FROM truth t LEFT JOIN pk ON pk.ip = t.ip
  CROSS JOIN (VALUES (5), (10), (20)) th(threshold)),
c AS (SELECT CAST(threshold AS BIGINT) AS threshold, {_CONFUSION} FROM s GROUP BY threshold)
SELECT threshold, tp, fp, tn, fn, {_RATIOS} FROM c
"""

# Brute force over every integer threshold from 0 to the largest labelled count.
OPTIMAL_THRESHOLD_SEARCH_SQL = f"""
WITH {TRUTH_CTE},
c AS (
  SELECT l.ip, r.rule, count(*) AS n
  FROM access_log l JOIN detection_rules r ON l.status = r.status
  WHERE l.ip IS NOT NULL GROUP BY ALL),
x AS (
  SELECT t.ip, t.is_attacker, r.rule, coalesce(c.n, 0) AS n
  FROM truth t CROSS JOIN detection_rules r
  LEFT JOIN c ON c.ip = t.ip AND c.rule = r.rule),
mx AS (SELECT rule, max(n) AS m FROM x GROUP BY rule),
th AS (SELECT rule, unnest(range(0, m + 1)) AS t FROM mx),
s AS (
  SELECT th.rule, th.t,
         count(*) FILTER (WHERE x.is_attacker AND x.n > th.t) AS tp,
         count(*) FILTER (WHERE NOT x.is_attacker AND x.n > th.t) AS fp,
         count(*) FILTER (WHERE x.is_attacker AND x.n <= th.t) AS fn
  FROM th JOIN x ON x.rule = th.rule GROUP BY ALL),
f AS (
  SELECT rule, t, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1,
         tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall
  FROM s),
b AS (SELECT *, row_number() OVER (PARTITION BY rule ORDER BY f1 DESC, t) AS rn FROM f)
SELECT rule, CAST(t AS BIGINT) AS threshold, CAST(f1 AS DOUBLE) AS f1,
       CAST(precision AS DOUBLE) AS precision, CAST(recall AS DOUBLE) AS recall
FROM b WHERE rn = 1
"""


def detection_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix and ratios of the blocklist against analyst labels."""
    return evaluate.detection_quality(read_access_log(spark, data_dir),
                                      read_table(spark, data_dir, "ip_labels"),
                                      read_rules(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str, thresholds=(5, 10, 20)) -> DataFrame:
    """Error rates of the per-minute brute-force rule at several thresholds."""
    return evaluate.threshold_sweep(read_access_log(spark, data_dir),
                                    read_table(spark, data_dir, "ip_labels"),
                                    401, thresholds)


def optimal_threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule, the all-history threshold that best separates attackers from benign clients."""
    return evaluate.optimal_thresholds(read_access_log(spark, data_dir),
                                       read_table(spark, data_dir, "ip_labels"),
                                       read_rules(spark, data_dir))
