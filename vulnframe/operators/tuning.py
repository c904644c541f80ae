"""Hyper-parameter search logs: leaderboards, default-vs-tuned gains and resume plans.

Input layout (``tuning_trials``): one row per (trial, fold, attempt) with the fold's
metrics, or null metrics and a null ``finished_at`` when the attempt stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["roc_auc", "f1", "accuracy", "precision", "recall"]
TRIAL_KEYS = ["run_id", "segment", "model"]


def finished_folds(trials: DataFrame) -> DataFrame:
    """Per (trial, fold) the finished attempt with the latest start (max_by is a
    plain aggregate: partial aggregation, no sort)."""
    done = trials.distinct().where(F.col("finished_at").isNotNull())
    payload = F.struct(*METRICS, "run_id", "segment", "model", "search", "params")
    return (
        done.groupBy("trial_id", "fold")
        .agg(F.max_by(payload, "started_at").alias("a"))
        .select("trial_id", "fold", "a.*")
    )


def trial_means(trials: DataFrame) -> DataFrame:
    """Per trial: folds used and the mean of every metric over them."""
    f = finished_folds(trials)
    return f.groupBy("trial_id").agg(
        F.min("run_id").alias("run_id"),
        F.min("segment").alias("segment"),
        F.min("model").alias("model"),
        F.min("search").alias("search"),
        F.min("params").alias("params"),
        F.count(F.lit(1)).cast("int").alias("folds"),
        *[F.avg(m).alias(f"mean_{m}") for m in METRICS],
    )


def tuning_leaderboard(trials: DataFrame, k: int = 5) -> DataFrame:
    means = trial_means(trials)
    w = Window.partitionBy(*TRIAL_KEYS).orderBy(F.desc("mean_roc_auc"))
    ranked = means.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(
        *TRIAL_KEYS, "trial_id", "search", "params", "folds",
        "mean_roc_auc", "mean_f1", "mean_accuracy", "mean_precision", "mean_recall", "rank",
    )


def default_vs_tuned(trials: DataFrame) -> DataFrame:
    means = trial_means(trials)
    is_default = F.col("search") == "default"
    d = (
        means.where(is_default)
        .withColumn("r", F.row_number().over(Window.partitionBy(*TRIAL_KEYS).orderBy("trial_id")))
        .where(F.col("r") == 1)
        .select(*TRIAL_KEYS, F.col("trial_id").alias("default_trial"), *[F.col(f"mean_{m}").alias(f"d_{m}") for m in METRICS])
    )
    t = (
        means.where(~is_default)
        .withColumn("r", F.row_number().over(Window.partitionBy(*TRIAL_KEYS).orderBy(F.desc("mean_roc_auc"), "trial_id")))
        .where(F.col("r") == 1)
        .select(*TRIAL_KEYS, F.col("trial_id").alias("tuned_trial"), *[F.col(f"mean_{m}").alias(f"t_{m}") for m in METRICS])
    )
    j = d.join(t, TRIAL_KEYS)
    return j.select(
        *TRIAL_KEYS, "default_trial", "tuned_trial",
        F.col("d_roc_auc").alias("default_roc_auc"), F.col("t_roc_auc").alias("tuned_roc_auc"),
        *[(F.col(f"t_{m}") - F.col(f"d_{m}")).alias(f"delta_{m}") for m in METRICS],
    )


def tuning_resume_plan(trials: DataFrame) -> DataFrame:
    """(trial, fold) pairs with no finished attempt: what a restarted search must run."""
    g = trials.groupBy("trial_id", "fold").agg(
        F.count("finished_at").alias("finished"),
        F.count_distinct("started_at").alias("attempts"),
        F.max("started_at").alias("last_started"),
        F.min("run_id").alias("run_id"),
        F.min("segment").alias("segment"),
        F.min("model").alias("model"),
        F.min("params").alias("params"),
    )
    return g.where(F.col("finished") == 0).select(
        "trial_id", "fold", "run_id", "segment", "model", "params", "attempts", "last_started"
    )
