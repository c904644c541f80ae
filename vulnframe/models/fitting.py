"""Fit, cross-validate and apply the five classifiers on packed blocks of rows.

A training table has the columns record, label, fold, synthetic and vec (array of values).
"""

from __future__ import annotations

import json
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnframe.models import blocks, descent, trees
from vulnframe.models.blocks import BLOCK_ROWS

LEARNERS = {
    "random_forest": trees.plant,
    "gradient_boosting": trees.boost,
    "xgboost": trees.boost,
    "logistic_regression": descent.regress,
    "neural_network": descent.learn,
}
#: In what parameter sets may differ that one fit serves. One call of a linear fit takes all
#: its sets, since each is quick.
SERVED = {
    "random_forest": {"n_estimators", "max_depth", "min_samples_split"},
    "gradient_boosting": {"n_estimators"},
    "xgboost": {"n_estimators"},
    "logistic_regression": {"C", "penalty"},
    "neural_network": set(),
}


def coder(model: str, train: DataFrame, n_features: int) -> trees.Bins | descent.Features:
    """How the model reads values: in bins or as they are."""
    return trees.find_bins(train, n_features) if LEARNERS[model] in (trees.plant, trees.boost) else descent.Features(n_features)


def shared_fits(model: str, param_sets: dict[int, dict]) -> list[dict[int, dict]]:
    """The parameter sets by the fit that serves them."""
    fits = defaultdict(dict)
    for s, p in param_sets.items():
        fits[json.dumps({k: v for k, v in p.items() if k not in SERVED[model]}, sort_keys=True)][s] = p
    return list(fits.values())


def _learn(model: str, fits: list[dict[int, dict]], code, job: tuple[int, int, int], rows, total, size: int = trees.PART):
    fit, fold, part = job
    own = {"part": part, "size": size} if model == "random_forest" else {}
    return LEARNERS[model](rows, code, fold, next(iter(fits[fit].values())), fits[fit], total, **own)


def _parts(model: str, sets: dict[int, dict], size: int = trees.PART) -> range:
    return range(trees.forest_parts(sets, size) if model == "random_forest" else 1)


def cross_validate(
    model: str, param_sets: dict[int, dict], train: DataFrame, code, folds: Sequence[int], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """(set, fold, record, synthetic, label, score) of each fold's rows, by models of the
    other folds, for every parameter set."""
    fits = shared_fits(model, param_sets)
    if LEARNERS[model] is trees.boost and train.count() > block_rows:
        return _cross_validate_blocks(fits, train, code, folds, block_rows)

    def work(job, records, rows, total):
        fold = job[1]
        out = np.flatnonzero(rows.fold == fold)
        own = [pa.array([records[i] for i in out], pa.string()), pa.array(rows.made[out] == 1), pa.array(rows.label[out])]
        for s, scores in _learn(model, fits, code, job, rows, total):
            if s is not None:
                keys = [pa.array(np.full(len(out), k, np.int32)) for k in (s, fold)]
                columns = [*keys, *own, pa.array(scores[out].astype(float))]
                yield pa.record_batch(columns, ["set", "fold", "record", "synthetic", "label", "score"])

    jobs = [(i, f, part) for i, sets in enumerate(fits) for f in folds for part in _parts(model, sets)]
    keys = "set int, fold int, record string, synthetic boolean, label int"
    scores = blocks.run(train, code, jobs, work, f"{keys}, score double", block_rows)
    if len(jobs) == len(fits) * len(folds):
        return scores
    return scores.groupBy("set", "fold", "record", "synthetic", "label").agg(F.sum("score").alias("score"))


def _cross_validate_blocks(fits: list[dict[int, dict]], train: DataFrame, code, folds: Sequence[int], block_rows: int) -> DataFrame:
    """The same for boosted models of more rows than one block holds."""
    scored = []
    with blocks.spread(train, code, block_rows) as data:
        for sets, fold in product(fits, folds):
            rounds = {s: int(p["n_estimators"]) for s, p in sets.items()}
            most = trees.boost_blocks(data, code, fold, next(iter(sets.values())), max(rounds.values()))
            for s, n in rounds.items():
                own = predict(replace(most, trees=most.trees[:n]), train.where(F.col("fold") == fold), ["synthetic"])
                scored.append(own.select(F.lit(s).alias("set"), F.lit(fold).alias("fold"), "record", "synthetic", "label", "score"))
    return reduce(DataFrame.unionByName, scored)


def fit(model: str, params: dict, train: DataFrame, code, block_rows: int = BLOCK_ROWS) -> trees.TreeModel | descent.WeightModel:
    """A model of all rows. Its size depends on the parameters, not on the number of rows."""

    sets = {0: params}
    if LEARNERS[model] is trees.boost and train.count() > block_rows:
        with blocks.spread(train, code, block_rows) as data:
            return trees.boost_blocks(data, code, -1, params, int(params["n_estimators"]))

    def work(job, records, rows, total):
        *_, (_, fitted) = _learn(model, [sets], code, job, rows, total, trees.SMALL_PART)
        yield pa.record_batch([pa.array([job[2]]), pa.array([pickle.dumps(fitted)], pa.binary())], ["part", "model"])

    jobs = [(0, -1, part) for part in _parts(model, sets, trees.SMALL_PART)]
    found = blocks.run(train, code, jobs, work, "part long, model binary", block_rows).dropDuplicates(["part"]).collect()
    parts = [pickle.loads(r["model"]) for r in sorted(found, key=lambda r: r["part"])]
    return parts[0] if len(parts) == 1 else replace(parts[0], trees=[t for p in parts for t in p.trees])


def predict(fitted: trees.TreeModel | descent.WeightModel, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(record, label, score) of every row, and the columns ``keep``; score is the probability of label 1."""
    rows = rows.select("record", F.col("label").cast("int"), *keep, "vec")
    names = rows.columns[:-1]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in filter(len, batches):
            yield pa.record_batch([*[b[c] for c in names], pa.array(fitted.scores(blocks.matrix(b)))], [*names, "score"])

    return rows.mapInArrow(score, rows.select(*names, F.lit(0.0).alias("score")).schema)
