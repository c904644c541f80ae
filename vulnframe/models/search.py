"""Resumable cross-validated searches backed by a trial log.

Every finished (parameter set, fold) is appended to a trial log in the layout of
the tuning-trials table (trial_id, run_id, segment, model, search, params,
fold, metrics, started_at, finished_at). A search first reads the log and only
fits the folds that have no finished attempt, so a stopped search resumes where
it stopped, and several jobs asking for the same search share one run of it.
Each append goes to its own new folder; nothing in the log is ever rewritten.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnframe.models import fitting
from vulnframe.models import train as T
from vulnframe.models.design import SegmentData
from vulnframe.session import list_dirs

LOG_SCHEMA = (
    "trial_id bigint, run_id bigint, segment string, model string, search string, params string, fold int, "
    "roc_auc double, f1 double, accuracy double, precision double, recall double, "
    "started_at timestamp, finished_at timestamp"
)


def stable_id(*parts: object) -> int:
    """A 63-bit id that is the same in every process for the same parts."""
    h = hashlib.sha256("\x1f".join(str(p) for p in parts).encode()).digest()
    return int.from_bytes(h[:8], "big") & 0x7FFFFFFFFFFFFFFF


class TrialLog:
    def __init__(self, spark: SparkSession, root: str, run_id: int):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = int(run_id)

    def read(self) -> DataFrame | None:
        if not any(d.startswith("append=") for d in list_dirs(self.spark, self.root)):
            return None
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/append=*").where(F.col("run_id") == self.run_id)

    def finished(self, trial_ids: Sequence[int]) -> set[tuple[int, int]]:
        """(trial, fold) pairs that already have a finished attempt (bounded by the
        size of the search: parameter sets x folds)."""
        log = self.read()
        if log is None:
            return set()
        rows = (
            log.where(F.col("finished_at").isNotNull() & F.col("trial_id").isin(list(trial_ids)))
            .select("trial_id", "fold").distinct().collect()
        )
        return {(int(r["trial_id"]), int(r["fold"])) for r in rows}

    def append(self, rows: list[tuple]) -> None:
        df = self.spark.createDataFrame(rows, LOG_SCHEMA)
        df.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/append={uuid.uuid4().hex}")


def trial_id(segment: str, model: str, search: str, params: dict) -> int:
    return stable_id(segment, model, search, T.params_json(params))


def run_search(
    data: SegmentData, model: str, search: str, param_sets: Sequence[dict], log: TrialLog, folds: int = 5, balance_fold=None
) -> DataFrame:
    """Cross-validate every parameter set; returns (set, trial_id, params, fold,
    accuracy, precision, recall, f1, roc_auc) for all sets and folds.

    The folds run side by side, and each is logged with one metrics job when it is done."""
    spark, started = data.train.sparkSession, dt.datetime.now(dt.timezone.utc)
    tids = [trial_id(data.segment, model, search, p) for p in param_sets]
    done = log.finished(tids)
    missing = {f: {s: p for s, p in enumerate(param_sets) if (tids[s], f) not in done} for f in range(folds)}
    code = fitting.coder(model, data.train, len(data.names)) if any(missing.values()) else None

    def run_fold(f: int) -> None:
        train = data.train
        if balance_fold is not None:
            held_out = train.where(F.col("fold") == f)
            train = balance_fold(train.where(F.col("fold") != f)).unionByName(held_out.select("record", "segment", "label", "vec", "synthetic", "fold"))
        pred = fitting.cross_validate(model, missing[f], train, code, [f]).where("NOT synthetic")
        rows = T.metrics(pred.persist(), ["set"]).collect()  # one row for each parameter set
        pred.unpersist()
        finished = dt.datetime.now(dt.timezone.utc)
        log.append([
            (tids[r["set"]], log.run_id, data.segment, model, search, T.params_json(param_sets[r["set"]]), f,
             r["roc_auc"], r["f1"], r["accuracy"], r["precision"], r["recall"], started, finished)
            for r in rows
        ])

    with ThreadPoolExecutor(max_workers=folds) as pool:
        list(pool.map(run_fold, [f for f in range(folds) if missing[f]]))
    sets = spark.createDataFrame(
        [(i, tids[i], T.params_json(p)) for i, p in enumerate(param_sets)], "set int, trial_id bigint, params string"
    )
    log_df = log.read()
    latest = (
        log_df.where(F.col("finished_at").isNotNull())
        .groupBy("trial_id", "fold")
        .agg(F.max_by(F.struct("accuracy", "precision", "recall", "f1", "roc_auc"), "started_at").alias("m"))
        .select("trial_id", "fold", "m.*")
    )
    return sets.join(latest, "trial_id").where(F.col("fold") < folds).select(
        "set", "trial_id", "params", "fold", "accuracy", "precision", "recall", "f1", "roc_auc"
    )


def choose(cv: DataFrame) -> tuple[int, float]:
    """Set with the highest mean ROC-AUC (ties: the first set in search order)."""
    return T.best_set(cv)


def search_space(model: str, search: str) -> list[dict]:
    if search == "grid":
        return T.GRIDS[model]
    if search == "random":
        return T.random_draws(model, T.RANDOM_BUDGET[model])
    if search == "default":
        return [T.DEFAULTS[model]]
    raise ValueError(search)


# The search each base model is tuned with.
MODEL_SEARCH = {
    "random_forest": "grid",
    "logistic_regression": "grid",
    "gradient_boosting": "grid",
    "xgboost": "random",
    "neural_network": "grid",
}


def tune(data: SegmentData, model: str, log: TrialLog) -> tuple[dict, float, DataFrame]:
    """Run (or resume) the model's search; returns the chosen parameters, their mean
    CV ROC-AUC and the full CV table."""
    search = MODEL_SEARCH[model]
    space = search_space(model, search)
    cv = run_search(data, model, search, space, log).persist()
    sid, mean = choose(cv)
    return space[sid], mean, cv
