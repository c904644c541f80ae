"""Jobs over model outputs: held-out scores, tuning logs and importance lists.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnframe.operators import evaluate as E
from vulnframe.operators import importance as I
from vulnframe.operators import tuning as T
from vulnframe.operators.records import current_records
from vulnframe.sources import tables


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion_metrics(tables.model_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_auc(tables.model_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 at every possible threshold, for choosing one."""
    return E.threshold_sweep(tables.model_scores(spark, data_dir))


def error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.error_rates(tables.model_scores(spark, data_dir))


def fairness_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.fairness_gap(tables.model_scores(spark, data_dir))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.calibration_bins(tables.model_scores(spark, data_dir))


def error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    current = current_records(tables.records(spark, data_dir))
    return E.error_rows(tables.model_scores(spark, data_dir), current)


def error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.error_profile(error_rows(spark, data_dir))


def model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.model_ranking(roc_auc(spark, data_dir))


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.soft_vote(tables.model_scores(spark, data_dir))


def ensemble_vs_best(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.ensemble_vs_best(roc_auc(spark, data_dir))


def tuning_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.tuning_leaderboard(tables.tuning_trials(spark, data_dir))


def default_vs_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.default_vs_tuned(tables.tuning_trials(spark, data_dir))


def tuning_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.tuning_resume_plan(tables.tuning_trials(spark, data_dir))


def feature_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.feature_categories(tables.feature_importance(spark, data_dir))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.top_features(tables.feature_importance(spark, data_dir))


def importance_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.importance_compare(tables.feature_importance(spark, data_dir))


def importance_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.importance_category_rollup(importance_compare(spark, data_dir))


def favoured_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.favoured_features(importance_compare(spark, data_dir))


def importance_unique_top50(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.importance_unique_top50(tables.feature_importance(spark, data_dir))


def ensemble_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.ensemble_importance(tables.feature_importance(spark, data_dir))


def composite_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.composite_importance(tables.feature_importance(spark, data_dir))


def mean_importance_across_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.mean_importance_across_models(tables.feature_importance(spark, data_dir))


def importance_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.importance_fallback(tables.feature_importance(spark, data_dir), tables.model_scores(spark, data_dir))


def second_best_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature groups behind each segment's second-best model, side by side."""
    fi, held_out = tables.feature_importance(spark, data_dir), tables.model_scores(spark, data_dir)
    return I.second_best_comparison(fi, held_out, model_ranking(spark, data_dir))


def remaining_models_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.remaining_models_importance(tables.feature_importance(spark, data_dir), model_ranking(spark, data_dir))


# Reference SQL (DuckDB dialect, tables registered as views under their own
# names) that states what the queries above return; the tests compare them.

HELD_OUT_SCORES_SQL = "SELECT DISTINCT * FROM model_scores WHERE NOT isnan(score)"

CONFUSION_METRICS_SQL = f"""
WITH s AS ({HELD_OUT_SCORES_SQL}),
c AS (
  SELECT run_id, segment, model,
    count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp,
    count(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp,
    count(*) FILTER (WHERE score <= 0.5 AND label = 0) AS tn,
    count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn
  FROM s GROUP BY run_id, segment, model
),
m AS (
  SELECT *, CAST(tp + tn AS DOUBLE) / (tp + fp + tn + fn) AS accuracy,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall
  FROM c
)
SELECT run_id, segment, model, tp, fp, tn, fn, accuracy, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

ERROR_RATES_SQL = f"""
WITH c AS ({CONFUSION_METRICS_SQL})
SELECT run_id, segment, model,
  CASE WHEN fp + tn = 0 THEN 0.0 ELSE CAST(fp AS DOUBLE) / (fp + tn) END AS fpr,
  CASE WHEN fn + tp = 0 THEN 0.0 ELSE CAST(fn AS DOUBLE) / (fn + tp) END AS fnr
FROM c
"""

# Rank-sum form of the pairwise definition: tied scores share their mean rank,
# which counts each tied (positive, negative) pair as one half.
ROC_AUC_SQL = f"""
WITH s AS ({HELD_OUT_SCORES_SQL}),
r AS (
  SELECT run_id, segment, model, label,
    rank() OVER w + (count(*) OVER (PARTITION BY run_id, segment, model, score) - 1) / 2.0 AS avg_rank
  FROM s WINDOW w AS (PARTITION BY run_id, segment, model ORDER BY score)
),
g AS (
  SELECT run_id, segment, model,
    count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
    sum(avg_rank) FILTER (WHERE label = 1) AS rank_sum
  FROM r GROUP BY run_id, segment, model
)
SELECT run_id, segment, model, positives, negatives,
  CASE WHEN positives = 0 OR negatives = 0 THEN NULL
       ELSE (rank_sum - positives * (positives + 1) / 2.0) / (positives * negatives) END AS roc_auc
FROM g
"""

SOFT_VOTE_SQL = f"""
WITH s AS ({HELD_OUT_SCORES_SQL}
           AND model IN ('random_forest', 'logistic_regression', 'gradient_boosting', 'xgboost'))
SELECT run_id, cve_id, min(segment) AS segment, min(label) AS label,
  CAST(count(DISTINCT model) AS INTEGER) AS bases_used, avg(score) AS vote_score,
  CASE WHEN avg(score) > 0.5 THEN 1 ELSE 0 END AS prediction
FROM s GROUP BY run_id, cve_id
"""

CALIBRATION_BINS_SQL = f"""
WITH s AS (SELECT *, least(CAST(floor(score * 10) AS INTEGER), 9) AS bin FROM ({HELD_OUT_SCORES_SQL})),
g AS (SELECT DISTINCT run_id, segment, model FROM s),
grid AS (SELECT g.*, b.bin FROM g, range(10) b(bin))
SELECT grid.run_id, grid.segment, grid.model, CAST(grid.bin AS INTEGER) AS bin, count(s.score) AS rows,
  coalesce(avg(s.score), grid.bin / 10.0 + 0.05) AS mean_predicted, coalesce(avg(s.label), 0.0) AS fraction_positive
FROM grid LEFT JOIN s ON s.run_id = grid.run_id AND s.segment = grid.segment AND s.model = grid.model
  AND s.bin = grid.bin
GROUP BY grid.run_id, grid.segment, grid.model, grid.bin
"""

MODEL_RANKING_SQL = f"""
WITH a AS (SELECT * FROM ({ROC_AUC_SQL}) WHERE roc_auc IS NOT NULL),
r AS (
  SELECT run_id, segment, model, roc_auc,
    CAST(row_number() OVER (PARTITION BY run_id, segment ORDER BY roc_auc DESC, model) AS INTEGER) AS rank
  FROM a
)
SELECT *, CASE WHEN rank = 1 THEN 'best' WHEN rank = 2 THEN 'second' ELSE 'remaining' END AS tier FROM r
"""

FAIRNESS_GAP_SQL = f"""
WITH c AS ({CONFUSION_METRICS_SQL}),
e AS ({ERROR_RATES_SQL}),
m AS (SELECT c.*, e.fpr, e.fnr FROM c JOIN e USING (run_id, segment, model))
SELECT j.run_id, j.model, abs(j.accuracy - n.accuracy) AS accuracy_gap, abs(j.precision - n.precision) AS precision_gap,
  abs(j.recall - n.recall) AS recall_gap, abs(j.f1 - n.f1) AS f1_gap, abs(j.fpr - n.fpr) AS fpr_gap,
  abs(j.fnr - n.fnr) AS fnr_gap
FROM m j JOIN m n ON j.run_id = n.run_id AND j.model = n.model AND j.segment = 'japan' AND n.segment = 'non_japan'
"""

ENSEMBLE_VS_BEST_SQL = f"""
WITH a AS ({ROC_AUC_SQL}),
best AS (
  SELECT run_id, segment, model AS best_single, roc_auc AS best_single_auc,
    row_number() OVER (PARTITION BY run_id, segment ORDER BY roc_auc DESC, model) AS r
  FROM a WHERE roc_auc IS NOT NULL
    AND model IN ('random_forest', 'logistic_regression', 'gradient_boosting', 'xgboost', 'neural_network')
)
SELECT e.run_id, e.segment, e.model AS ensemble, e.roc_auc AS ensemble_auc, b.best_single, b.best_single_auc,
  e.roc_auc - b.best_single_auc AS delta
FROM a e LEFT JOIN best b ON b.run_id = e.run_id AND b.segment = e.segment AND b.r = 1
WHERE e.model IN ('voting', 'stacking') AND e.roc_auc IS NOT NULL
"""

TOP_FEATURES_SQL = """
WITH f AS (SELECT DISTINCT * FROM feature_importance),
r AS (
  SELECT run_id, segment, model,
    CAST(row_number() OVER (PARTITION BY run_id, segment, model ORDER BY importance DESC, feature) AS INTEGER) AS rank,
    feature, importance
  FROM f
)
SELECT * FROM r WHERE rank <= 20
"""

MEAN_IMPORTANCE_ACROSS_MODELS_SQL = """
SELECT run_id, segment, feature, CAST(count(DISTINCT model) AS INTEGER) AS models, avg(importance) AS mean_importance
FROM (SELECT DISTINCT * FROM feature_importance) GROUP BY run_id, segment, feature
"""

TUNING_LEADERBOARD_SQL = """
WITH t AS (SELECT DISTINCT * FROM tuning_trials WHERE finished_at IS NOT NULL),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY trial_id, fold ORDER BY started_at DESC) AS r FROM t
),
per_trial AS (
  SELECT run_id, segment, model, trial_id, search, params, CAST(count(*) AS INTEGER) AS folds,
    avg(roc_auc) AS mean_roc_auc, avg(f1) AS mean_f1, avg(accuracy) AS mean_accuracy,
    avg(precision) AS mean_precision, avg(recall) AS mean_recall
  FROM latest WHERE r = 1 GROUP BY run_id, segment, model, trial_id, search, params
),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY run_id, segment, model ORDER BY mean_roc_auc DESC) AS INTEGER) AS rank
  FROM per_trial
)
SELECT * FROM ranked WHERE rank <= 5
"""

FEATURE_CATEGORIES_SQL = """
WITH f AS (SELECT DISTINCT feature, lower(feature) AS l FROM feature_importance),
c AS (
  SELECT feature, CASE
    WHEN contains(l, 'cvss') THEN CASE
      WHEN contains(l, 'attack') OR contains(l, 'complexity') OR contains(l, 'privileges')
           OR contains(l, 'user_interaction') THEN 'CVSS_Exploitability'
      WHEN contains(l, 'confidentiality') OR contains(l, 'integrity') OR contains(l, 'availability') THEN 'CVSS_Impact'
      WHEN contains(l, 'severity') THEN 'CVSS_Severity'
      ELSE 'CVSS_Score' END
    WHEN contains(l, 'vendor') THEN 'Vendor'
    WHEN contains(l, 'product') THEN 'Product'
    WHEN contains(l, 'cwe') THEN 'CWE'
    WHEN contains(l, 'reference') THEN 'Reference'
    WHEN contains(l, 'year') THEN 'Temporal'
    WHEN contains(l, 'exploit') THEN 'Exploit_Indicator'
    ELSE 'Other' END AS category
  FROM f
)
SELECT feature, category, count(*) OVER (PARTITION BY category) AS category_features FROM c
"""

IMPORTANCE_COMPARE_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM feature_importance),
a AS (SELECT run_id, model, feature, importance FROM f WHERE segment = 'japan'),
b AS (SELECT run_id, model, feature, importance FROM f WHERE segment = 'non_japan'),
j AS (
  SELECT coalesce(a.run_id, b.run_id) AS run_id, coalesce(a.model, b.model) AS model,
    coalesce(a.feature, b.feature) AS feature, coalesce(a.importance, 0.0) AS japan, coalesce(b.importance, 0.0) AS non_japan
  FROM a FULL OUTER JOIN b ON a.run_id = b.run_id AND a.model = b.model AND a.feature = b.feature
),
c AS ({FEATURE_CATEGORIES_SQL})
SELECT j.run_id, j.model, j.feature, japan, non_japan, japan - non_japan AS difference,
  abs(japan - non_japan) AS abs_difference,
  CASE WHEN non_japan > 0 THEN japan / non_japan WHEN japan > 0 THEN japan / 0.0001 ELSE 1.0 END AS ratio, c.category
FROM j LEFT JOIN c ON j.feature = c.feature
"""

DEFAULT_VS_TUNED_SQL = """
WITH t AS (SELECT DISTINCT * FROM tuning_trials WHERE finished_at IS NOT NULL),
latest AS (SELECT *, row_number() OVER (PARTITION BY trial_id, fold ORDER BY started_at DESC) AS r FROM t),
m AS (
  SELECT run_id, segment, model, trial_id, search, avg(roc_auc) AS auc, avg(f1) AS f1, avg(accuracy) AS acc,
    avg(precision) AS prec, avg(recall) AS rec
  FROM latest WHERE r = 1 GROUP BY run_id, segment, model, trial_id, search
),
d AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, segment, model ORDER BY trial_id) AS k FROM m WHERE search = 'default'
),
u AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, segment, model ORDER BY auc DESC, trial_id) AS k
  FROM m WHERE search <> 'default'
)
SELECT d.run_id, d.segment, d.model, d.trial_id AS default_trial, u.trial_id AS tuned_trial,
  d.auc AS default_roc_auc, u.auc AS tuned_roc_auc, u.auc - d.auc AS delta_roc_auc, u.f1 - d.f1 AS delta_f1,
  u.acc - d.acc AS delta_accuracy, u.prec - d.prec AS delta_precision, u.rec - d.rec AS delta_recall
FROM d JOIN u ON d.run_id = u.run_id AND d.segment = u.segment AND d.model = u.model AND d.k = 1 AND u.k = 1
"""

IMPORTANCE_CATEGORY_ROLLUP_SQL = f"""
SELECT run_id, model, category, sum(japan) AS japan, sum(non_japan) AS non_japan, sum(difference) AS difference
FROM ({IMPORTANCE_COMPARE_SQL}) GROUP BY run_id, model, category
"""

FAVOURED_FEATURES_SQL = f"""
WITH c AS ({IMPORTANCE_COMPARE_SQL}),
j AS (
  SELECT run_id, model, 'japan' AS side,
    CAST(row_number() OVER (PARTITION BY run_id, model ORDER BY difference DESC, feature) AS INTEGER) AS rank,
    feature, difference
  FROM c WHERE difference > 0
),
n AS (
  SELECT run_id, model, 'non_japan' AS side,
    CAST(row_number() OVER (PARTITION BY run_id, model ORDER BY difference, feature) AS INTEGER) AS rank,
    feature, difference
  FROM c WHERE difference < 0
)
SELECT * FROM j WHERE rank <= 15 UNION ALL SELECT * FROM n WHERE rank <= 15
"""

IMPORTANCE_UNIQUE_TOP50_SQL = """
WITH f AS (SELECT DISTINCT * FROM feature_importance),
t AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, segment, model ORDER BY importance DESC, feature) AS rank FROM f
),
top AS (SELECT run_id, segment, model, feature, importance FROM t WHERE rank <= 50),
one AS (
  SELECT a.run_id, a.model, a.feature, a.segment AS only_in, a.importance
  FROM top a
  WHERE NOT EXISTS (SELECT 1 FROM top b WHERE b.run_id = a.run_id AND b.model = a.model AND b.feature = a.feature
                    AND b.segment <> a.segment)
    AND EXISTS (SELECT 1 FROM f o WHERE o.run_id = a.run_id AND o.model = a.model AND o.segment <> a.segment
                AND o.segment IN ('japan', 'non_japan'))
)
SELECT one.run_id, one.model, one.feature, one.only_in, one.importance, coalesce(o.importance, 0.0) AS other_importance
FROM one LEFT JOIN f o ON o.run_id = one.run_id AND o.model = one.model AND o.feature = one.feature
  AND o.segment <> one.only_in
WHERE one.only_in IN ('japan', 'non_japan')
"""

ENSEMBLE_IMPORTANCE_SQL = """
WITH f AS (SELECT DISTINCT * FROM feature_importance),
s AS (SELECT run_id, segment, model, sum(importance) AS total FROM f GROUP BY run_id, segment, model),
used AS (SELECT * FROM s WHERE total > 0),
n AS (SELECT run_id, segment, count(*) AS bases FROM used GROUP BY run_id, segment),
m AS (
  SELECT f.run_id, f.segment, f.feature, sum(f.importance / u.total) / any_value(n.bases) AS mean
  FROM f JOIN used u USING (run_id, segment, model) JOIN n USING (run_id, segment)
  GROUP BY f.run_id, f.segment, f.feature
)
SELECT m.run_id, m.segment, m.feature, m.mean / sum(m.mean) OVER (PARTITION BY m.run_id, m.segment) AS importance,
  CAST(n.bases AS INTEGER) AS bases
FROM m JOIN n USING (run_id, segment)
"""

COMPOSITE_IMPORTANCE_SQL = """
WITH f AS (SELECT DISTINCT * FROM feature_importance),
s AS (
  SELECT run_id, segment, model, feature,
    CASE WHEN max(importance) OVER w = min(importance) OVER w THEN 0.0
         ELSE (importance - min(importance) OVER w) / (max(importance) OVER w - min(importance) OVER w) END AS scaled
  FROM f WINDOW w AS (PARTITION BY run_id, segment, model)
),
c AS (
  SELECT run_id, segment, feature, avg(scaled) AS composite, CAST(count(DISTINCT model) AS INTEGER) AS models
  FROM s GROUP BY run_id, segment, feature
),
r AS (
  SELECT run_id, segment,
    CAST(row_number() OVER (PARTITION BY run_id, segment ORDER BY composite DESC, feature) AS INTEGER) AS rank,
    feature, composite, models
  FROM c
)
SELECT * FROM r WHERE rank <= 20
"""

IMPORTANCE_FALLBACK_SQL = """
WITH f AS (SELECT DISTINCT * FROM feature_importance),
lists AS (SELECT DISTINCT run_id, segment, model FROM f),
models AS (SELECT DISTINCT run_id, segment, model FROM model_scores),
src AS (
  SELECT m.run_id, m.segment, m.model,
    CASE WHEN EXISTS (SELECT 1 FROM lists l WHERE l.run_id = m.run_id AND l.segment = m.segment AND l.model = m.model)
           THEN m.model
         WHEN EXISTS (SELECT 1 FROM lists l WHERE l.run_id = m.run_id AND l.segment = m.segment
                      AND l.model = 'random_forest') THEN 'random_forest'
         WHEN EXISTS (SELECT 1 FROM lists l WHERE l.run_id = m.run_id AND l.segment = m.segment
                      AND l.model = 'gradient_boosting') THEN 'gradient_boosting'
         WHEN EXISTS (SELECT 1 FROM lists l WHERE l.run_id = m.run_id AND l.segment = m.segment
                      AND l.model = 'xgboost') THEN 'xgboost'
    END AS source
  FROM models m
)
SELECT s.run_id, s.segment, s.model, s.source, s.source <> s.model AS borrowed, f.feature, f.importance
FROM src s JOIN f ON f.run_id = s.run_id AND f.segment = s.segment AND f.model = s.source
"""

TUNING_RESUME_PLAN_SQL = """
SELECT trial_id, fold, any_value(run_id) AS run_id, any_value(segment) AS segment, any_value(model) AS model,
  any_value(params) AS params, count(DISTINCT started_at) AS attempts, max(started_at) AS last_started
FROM tuning_trials
GROUP BY trial_id, fold
HAVING count(finished_at) = 0
"""
