"""Held-out evaluation of scored advisories: confusion counts, exact ROC-AUC,
error rates, segment gaps, calibration, error rows, rankings and ensembles.

Input layout (``model_scores``): run_id, cve_id, segment, model, label, score.
All metrics are conditional sums inside one grouped aggregation, so they get
map-side partial aggregation and a single small shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnframe.functions.columns import MISSING_TOKENS, norm_id, safe_div, strip_ws, to_number

GROUP = ["run_id", "segment", "model"]
SINGLE_MODELS = ["random_forest", "logistic_regression", "gradient_boosting", "xgboost", "neural_network"]
ENSEMBLE_MODELS = ["voting", "stacking"]
VOTING_BASES = ["random_forest", "logistic_regression", "gradient_boosting", "xgboost"]
THRESHOLD = 0.5
# Score buckets used to split the exact AUC prefix sums into parallel tasks.
AUC_BUCKETS = 4096


def clean_scores(scores: DataFrame) -> DataFrame:
    """Exact duplicate rows once; rows with a NaN (or null) score dropped."""
    return scores.distinct().where(F.col("score").isNotNull() & ~F.isnan("score"))


def with_prediction(scores: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    return scores.withColumn("prediction", (F.col("score") > F.lit(threshold)).cast("int"))


def confusion_counts(scored: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """tp, fp, tn, fn per group from label and prediction columns."""
    y, p = F.col("label"), F.col("prediction")
    return scored.groupBy(*keys).agg(
        F.sum(((y == 1) & (p == 1)).cast("long")).alias("tp"),
        F.sum(((y == 0) & (p == 1)).cast("long")).alias("fp"),
        F.sum(((y == 0) & (p == 0)).cast("long")).alias("tn"),
        F.sum(((y == 1) & (p == 0)).cast("long")).alias("fn"),
    )


def threshold_metrics(counts: DataFrame) -> DataFrame:
    """accuracy, precision, recall, f1 (each 0 when its divisor is 0)."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    out = (
        counts.withColumn("accuracy", safe_div(tp + tn, tp + fp + tn + fn))
        .withColumn("precision", safe_div(tp, tp + fp))
        .withColumn("recall", safe_div(tp, tp + fn))
    )
    pr, rc = F.col("precision"), F.col("recall")
    return out.withColumn("f1", safe_div(2 * pr * rc, pr + rc))


def confusion_metrics(scores: DataFrame) -> DataFrame:
    counts = confusion_counts(with_prediction(clean_scores(scores)))
    return threshold_metrics(counts).select(*GROUP, "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1")


def error_rates(scores: DataFrame) -> DataFrame:
    c = confusion_counts(with_prediction(clean_scores(scores)))
    return c.select(
        *GROUP,
        safe_div(F.col("fp"), F.col("fp") + F.col("tn")).alias("fpr"),
        safe_div(F.col("fn"), F.col("fn") + F.col("tp")).alias("fnr"),
    )


def auc_from_scores(scored: DataFrame, keys: Sequence[str] = GROUP, score_col: str = "score") -> DataFrame:
    """Exact ROC-AUC (Mann-Whitney with half credit for ties) per group.

    Rows are first reduced to one row per (group, distinct score) with positive and
    negative counts. The count of negatives below each score is a prefix sum; it is
    computed in parallel by cutting the score range into buckets: bucket totals give
    each bucket's offset (a small window over at most AUC_BUCKETS rows per group),
    and a window inside each bucket gives the local prefix. No task ever holds a
    whole group, however many rows or distinct scores it has.
    """
    keys = list(keys)
    s = F.col(score_col).cast("double")
    per_score = scored.groupBy(*keys, s.alias("s")).agg(
        F.sum(F.col("label").cast("long")).alias("pos"),
        F.sum((1 - F.col("label")).cast("long")).alias("neg"),
    )
    lo_hi = per_score.groupBy(*keys).agg(F.min("s").alias("lo"), F.max("s").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(AUC_BUCKETS)
    bucketed = per_score.join(lo_hi, keys).withColumn(
        "b",
        F.when(width > 0, F.least(F.floor((F.col("s") - F.col("lo")) / width), F.lit(AUC_BUCKETS - 1))).otherwise(0),
    )
    bucket_neg = bucketed.groupBy(*keys, "b").agg(F.sum("neg").alias("bneg"))
    wb = Window.partitionBy(*keys).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_neg.withColumn("offset", F.coalesce(F.sum("bneg").over(wb), F.lit(0))).drop("bneg")
    ws = Window.partitionBy(*keys, "b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.join(offsets, keys + ["b"]).withColumn(
        "neg_below", F.col("offset") + F.coalesce(F.sum("neg").over(ws), F.lit(0))
    )
    agg = ranked.groupBy(*keys).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("u"),
    )
    return agg.select(
        *keys,
        F.col("positives").cast("bigint"),
        F.col("negatives").cast("bigint"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("u") / (F.col("positives") * F.col("negatives"))).alias("roc_auc"),
    )


def roc_auc(scores: DataFrame) -> DataFrame:
    return auc_from_scores(clean_scores(scores))


def fairness_gap(scores: DataFrame) -> DataFrame:
    """|japan - non_japan| of each threshold metric per run and model."""
    m = confusion_metrics(scores).join(error_rates(scores), GROUP)
    metrics = ["accuracy", "precision", "recall", "f1", "fpr", "fnr"]
    jp = m.where(F.col("segment") == "japan").select("run_id", "model", *[F.col(c).alias(f"j_{c}") for c in metrics])
    nj = m.where(F.col("segment") == "non_japan").select("run_id", "model", *[F.col(c).alias(f"n_{c}") for c in metrics])
    both = jp.join(nj, ["run_id", "model"])
    return both.select("run_id", "model", *[F.abs(F.col(f"j_{c}") - F.col(f"n_{c}")).alias(f"{c}_gap") for c in metrics])


def calibration_bins(scores: DataFrame, bins: int = 10) -> DataFrame:
    """Ten-bin reliability table; every bin present, empty bins at their midpoint."""
    s = clean_scores(scores).withColumn(
        "bin", F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    )
    agg = s.groupBy(*GROUP, "bin").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mp"), F.avg("label").alias("fp")
    )
    grid = agg.select(*GROUP).distinct().withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = grid.join(agg, GROUP + ["bin"], "left")
    return out.select(
        *GROUP,
        "bin",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("mp", F.col("bin") / bins + 0.5 / bins).alias("mean_predicted"),
        F.coalesce("fp", F.lit(0.0)).cast("double").alias("fraction_positive"),
    )


def error_rows(scores: DataFrame, current: DataFrame) -> DataFrame:
    """Misclassified held-out rows with vendor, year and score of the current record.

    ``current`` holds one row per normalised id (see records.current_records), so the
    join cannot multiply score rows.
    """
    s = with_prediction(clean_scores(scores)).where(F.col("prediction") != F.col("label"))
    s = s.withColumn("error_type", F.when(F.col("prediction") == 1, "false_positive").otherwise("false_negative"))
    s = s.withColumn("id", norm_id(F.col("cve_id")))
    attrs = current.select("id", "vendor", "year", "cvss_base_score")
    return s.join(attrs, "id", "left").select(
        "run_id", "segment", "model", "cve_id", "label", "score", "error_type", "vendor", "year", "cvss_base_score"
    )


def error_profile(errors: DataFrame, top: int = 5) -> DataFrame:
    keys = GROUP + ["error_type"]
    vendor = F.coalesce(F.when(~F.col("vendor").isin(MISSING_TOKENS) & (strip_ws("vendor") != ""), F.col("vendor")), F.lit("Unknown"))
    base = errors.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("errors"),
        F.avg(F.coalesce(to_number(F.col("cvss_base_score")), F.lit(0.0))).alias("mean_cvss"),
    )
    per_vendor = errors.groupBy(*keys, vendor.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*keys).orderBy(F.desc("n"), F.asc("v"))
    tops = (
        per_vendor.withColumn("r", F.row_number().over(w))
        .where(F.col("r") <= top)
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.struct("r", "v"))).alias("t"))
        .select(*keys, F.transform("t", lambda x: x["v"]).alias("top_vendors"))
    )
    return base.join(tops, keys, "left").select(*keys, F.col("errors").cast("bigint"), "mean_cvss", "top_vendors")


def model_ranking(auc: DataFrame) -> DataFrame:
    w = Window.partitionBy("run_id", "segment").orderBy(F.desc("roc_auc"), F.asc("model"))
    r = auc.where(F.col("roc_auc").isNotNull()).withColumn("rank", F.row_number().over(w))
    tier = F.when(F.col("rank") == 1, "best").when(F.col("rank") == 2, "second").otherwise("remaining")
    return r.select("run_id", "segment", "model", "roc_auc", F.col("rank").cast("int"), tier.alias("tier"))


def soft_vote(scores: DataFrame, bases: Sequence[str] = VOTING_BASES, threshold: float = THRESHOLD) -> DataFrame:
    """Mean class-1 probability of the base models per run and advisory."""
    s = clean_scores(scores.where(F.col("model").isin(list(bases))))
    v = s.groupBy("run_id", "cve_id").agg(
        F.min("segment").alias("segment"),
        F.min("label").alias("label"),
        F.count_distinct("model").cast("int").alias("bases_used"),
        F.avg("score").alias("vote_score"),
    )
    return v.withColumn("prediction", (F.col("vote_score") > threshold).cast("int"))


def ensemble_vs_best(auc: DataFrame) -> DataFrame:
    singles = auc.where(F.col("model").isin(SINGLE_MODELS) & F.col("roc_auc").isNotNull())
    w = Window.partitionBy("run_id", "segment").orderBy(F.desc("roc_auc"), F.asc("model"))
    best = (
        singles.withColumn("r", F.row_number().over(w))
        .where(F.col("r") == 1)
        .select("run_id", "segment", F.col("model").alias("best_single"), F.col("roc_auc").alias("best_single_auc"))
    )
    ens = auc.where(F.col("model").isin(ENSEMBLE_MODELS) & F.col("roc_auc").isNotNull()).select(
        "run_id", "segment", F.col("model").alias("ensemble"), F.col("roc_auc").alias("ensemble_auc")
    )
    return ens.join(best, ["run_id", "segment"], "left").select(
        "run_id", "segment", "ensemble", "ensemble_auc", "best_single", "best_single_auc",
        (F.col("ensemble_auc") - F.col("best_single_auc")).alias("delta"),
    )


def threshold_sweep(scores: DataFrame) -> DataFrame:
    """Confusion counts, precision, recall and F1 at every distinct score of a run,
    segment and model, rows at or above the score being predicted positive.

    Rows are first counted per distinct score. The counts above a score are a running sum,
    taken inside score buckets and over the totals of the buckets above, so no task holds
    the scores of a whole group."""
    s = F.col("score").cast("double") + F.lit(0.0)  # -0.0 becomes 0.0
    per_score = clean_scores(scores).groupBy(*GROUP, s.alias("threshold")).agg(
        F.sum((F.col("label") == 1).cast("long")).alias("pos"), F.sum((F.col("label") == 0).cast("long")).alias("neg")
    )
    bucketed = per_score.withColumn("bucket", F.floor(F.col("threshold") * AUC_BUCKETS))
    above = Window.partitionBy(*GROUP).orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    totals = bucketed.groupBy(*GROUP, "bucket").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    everything = Window.partitionBy(*GROUP)
    offsets = totals.select(
        *GROUP, "bucket",
        F.coalesce(F.sum("p").over(above), F.lit(0)).alias("pos_above"),
        F.coalesce(F.sum("n").over(above), F.lit(0)).alias("neg_above"),
        F.sum("p").over(everything).alias("positives"),
    )
    inside = Window.partitionBy(*GROUP, "bucket").orderBy(F.desc("threshold"))
    counts = (
        bucketed.withColumns({"p": F.sum("pos").over(inside), "n": F.sum("neg").over(inside)})
        .join(offsets, [*GROUP, "bucket"])
        .withColumns({"tp": F.col("pos_above") + F.col("p"), "fp": F.col("neg_above") + F.col("n")})
        .withColumns({"fn": F.col("positives") - F.col("tp"), "tn": F.lit(0)})
    )
    return threshold_metrics(counts).select(*GROUP, "threshold", "tp", "fp", "fn", "precision", "recall", "f1")
