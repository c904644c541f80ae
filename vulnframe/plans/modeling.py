"""Modelling jobs: sampling and splits, SMOTE, per-segment classifier searches,
ensembles, importances and end-to-end ranking.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.

The per-segment design (features, split, balanced training part, folds) is
written once per input under the shared folder and re-read by every job; the
searches share one resumable trial log. A job that needs a search another job
already ran reuses its finished folds instead of fitting them again.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnframe.models import design as D
from vulnframe.models import permutation as P
from vulnframe.models import search as Q
from vulnframe.models import train as T
from vulnframe.operators import classify as C
from vulnframe.operators import evaluate as E
from vulnframe.operators import importance as I
from vulnframe.operators import sampling as S
from vulnframe.operators.profile import rate_by_dimension
from vulnframe.operators.records import current_records
from vulnframe.plans.storage import latest_path, write_version
from vulnframe.session import fingerprint, shared_dir, work_dir
from vulnframe.sources import tables

# ---- sampling queries over classified rows ---------------------------------

def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.classify(tables.records(spark, data_dir), tables.known_exploited(spark, data_dir), keep=["cve_id", "year"])


def fixed_sample(spark: SparkSession, data_dir: str, n: int = D.SAMPLE_SIZE, seed: int = D.SEED) -> DataFrame:
    rows = _classified(spark, data_dir).where(F.col("segment") == "non_japan")
    return S.fixed_sample(rows, n, seed).select("cve_id", "id", "year", "segment", "status", "label")


def _split_input(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _classified(spark, data_dir)
    jp = c.where(F.col("segment") == "japan")
    nj = S.fixed_sample(c.where(F.col("segment") == "non_japan"), D.SAMPLE_SIZE, D.SEED)
    rows = jp.unionByName(nj)
    # A row key that tells repeated rows apart only by their content.
    keyed = rows.withColumn("_key", F.concat_ws(":", F.col("id"), F.xxhash64(*[F.col(c) for c in rows.columns]).cast("string")))
    # Written once: the ranking reads its input twice (bucket counts and rows), and
    # the classification and sample behind it should run only once.
    path = f"{work_dir(spark, 'split_input')}/rows"
    keyed.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = D.SEED) -> DataFrame:
    out = S.stratified_split(_split_input(spark, data_dir), key="_key", seed=seed)
    return out.select("cve_id", "segment", "label", "part")


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = D.SEED) -> DataFrame:
    split = S.stratified_split(_split_input(spark, data_dir), key="_key", seed=seed)
    train = split.where(F.col("part") == "train")
    return S.stratified_folds(train, key="_key", seed=seed).select("cve_id", "segment", "label", "fold")


# ---- per-segment design, written once per input ------------------------------

def _run_key(spark: SparkSession, data_dir: str) -> int:
    inputs = [tables.table_path(data_dir, t) for t in (tables.ADVISORY_RECORDS, tables.KNOWN_EXPLOITED)]
    return Q.stable_id(fingerprint(spark, *inputs), D.SAMPLE_SIZE, D.SEED)


def design_root(spark: SparkSession, data_dir: str) -> str:
    return f"{shared_dir(spark)}/vulnframe/tables/design/run={_run_key(spark, data_dir)}"


def trial_log(spark: SparkSession, data_dir: str) -> Q.TrialLog:
    return Q.TrialLog(spark, f"{shared_dir(spark)}/vulnframe/tables/trial_log", _run_key(spark, data_dir))


def load_design(spark: SparkSession, data_dir: str, segment: str, balance: bool = True) -> D.SegmentData:
    """Read the segment's design tables, building and writing them first when
    this input has none yet. Train and test are persisted; call ``release()``."""
    root = f"{design_root(spark, data_dir)}/segment={segment}/balanced={int(balance)}"
    paths = {k: latest_path(spark, f"{root}/{k}") for k in ("train", "test", "names", "smote")}
    if not all(paths.values()):
        rows = D.modelling_rows(spark, data_dir)
        sd = D.segment_data(rows, segment, balance=balance, persist=False)
        names = spark.createDataFrame([(i, n) for i, n in enumerate(sd.names)], "idx int, feature string")
        paths = {
            "train": write_version(sd.train, f"{root}/train"),
            "test": write_version(sd.test, f"{root}/test"),
            "names": write_version(names.coalesce(1), f"{root}/names"),
            "smote": write_version(sd.smote_counts.coalesce(1), f"{root}/smote"),
        }
    names = [r["feature"] for r in spark.read.parquet(paths["names"]).orderBy("idx").collect()]
    train = spark.read.parquet(paths["train"])
    parts_n = max(1, -(-train.count() * len(names) // D.PARTITION_VALUES))
    train = train.repartition(parts_n).persist(StorageLevel.MEMORY_AND_DISK)
    test = spark.read.parquet(paths["test"]).repartition(parts_n).persist(StorageLevel.MEMORY_AND_DISK)
    smote_counts = spark.read.parquet(paths["smote"])
    return D.SegmentData(segment, names, train, test, smote_counts, [train, test])


def _segments_present(spark: SparkSession, data_dir: str) -> list[str]:
    rows = _classified(spark, data_dir).groupBy("segment").agg(F.sum("label").alias("p"), F.count(F.lit(1)).alias("n"))
    ok = {r["segment"] for r in rows.collect() if r["p"] and r["n"] - r["p"] > 0}  # two classes needed
    return [s for s in D.SEGMENTS if s in ok]


def _auc(pred: DataFrame) -> float | None:
    r = T.metrics(pred.withColumn("k", F.lit(1)), ["k"]).collect()
    return r[0]["roc_auc"] if r else None


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and label: original, synthetic and total training rows. The
    balanced training rows (flagged synthetic or not) are the design's train table. A segment
    with one label has nothing to balance and no synthetic rows."""
    balanced, parts = _segments_present(spark, data_dir), []
    for seg in balanced:
        sd = load_design(spark, data_dir, seg)
        parts.append(sd.smote_counts.select("segment", "label", "original", "synthetic", "total"))
        sd.release()
    if len(balanced) < len(D.SEGMENTS):
        train = stratified_split(spark, data_dir).where((F.col("part") == "train") & ~F.col("segment").isin(balanced))
        counts = train.groupBy("segment", "label").agg(F.count(F.lit(1)).alias("original"))
        parts.append(counts.withColumns({"synthetic": F.lit(0).cast("long"), "total": F.col("original")}))
    return reduce(DataFrame.unionByName, parts)


# ---- single-model searches -----------------------------------------------

def _fit_query(spark: SparkSession, data_dir: str, model: str, extra=None) -> DataFrame:
    log = trial_log(spark, data_dir)
    rows = []
    for seg in _segments_present(spark, data_dir):
        sd = load_design(spark, data_dir, seg)
        try:
            params, cv_auc, cv = Q.tune(sd, model, log)
            fitted, pred = T.fit_and_score(model, params, sd.train, sd.test, len(sd.names))
            row = {"segment": seg, "params": T.params_json(params), "cv_roc_auc": cv_auc, "test_roc_auc": _auc(pred)}
            if extra:
                row.update(extra(fitted, cv))
            rows.append(row)
            cv.unpersist()
        finally:
            sd.release()
    return rows


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _fit_query(spark, data_dir, "random_forest")
    return spark.createDataFrame(
        [(r["segment"], r["params"], r["cv_roc_auc"], r["test_roc_auc"]) for r in rows],
        "segment string, params string, cv_roc_auc double, test_roc_auc double",
    )


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _fit_query(
        spark, data_dir, "logistic_regression",
        extra=lambda m, cv: {"nonzero": int((m.importances() != 0).sum())},
    )
    return spark.createDataFrame(
        [(r["segment"], r["params"], r["cv_roc_auc"], r["test_roc_auc"], r["nonzero"]) for r in rows],
        "segment string, params string, cv_roc_auc double, test_roc_auc double, nonzero int",
    )


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _fit_query(spark, data_dir, "gradient_boosting")
    return spark.createDataFrame(
        [(r["segment"], r["params"], r["cv_roc_auc"], r["test_roc_auc"]) for r in rows],
        "segment string, params string, cv_roc_auc double, test_roc_auc double",
    )


def fit_boosted_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _fit_query(spark, data_dir, "xgboost", extra=lambda m, cv: {"draws": cv.select("set").distinct().count()})
    return spark.createDataFrame(
        [(r["segment"], r["params"], r["draws"], r["cv_roc_auc"], r["test_roc_auc"]) for r in rows],
        "segment string, params string, draws int, cv_roc_auc double, test_roc_auc double",
    )


def fit_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _fit_query(spark, data_dir, "neural_network", extra=lambda m, cv: {"trials": cv.select("set").distinct().count()})
    return spark.createDataFrame(
        [(r["segment"], r["params"], r["trials"], r["cv_roc_auc"], r["test_roc_auc"]) for r in rows],
        "segment string, params string, trials int, cv_roc_auc double, test_roc_auc double",
    )


def tune_one_model(spark: SparkSession, data_dir: str, segment: str = "non_japan", model: str = "random_forest") -> DataFrame:
    log = trial_log(spark, data_dir)
    sd = load_design(spark, data_dir, segment)
    try:
        params, _, cv = Q.tune(sd, model, log)
        _, pred = T.fit_and_score(model, params, sd.train, sd.test, len(sd.names))
        m = T.metrics(pred.withColumn("k", F.lit(1)), ["k"])
        out = m.select(
            F.lit(segment).alias("segment"), F.lit(model).alias("model"), F.lit(T.params_json(params)).alias("params"),
            "accuracy", "precision", "recall", "f1", "roc_auc",
        )
        rows = out.collect()  # one row
        cv.unpersist()
    finally:
        sd.release()
    return spark.createDataFrame(rows, out.schema)


def cv_grid_search(
    spark: SparkSession, data_dir: str, segment: str = "non_japan", model: str = "random_forest", grid: list[dict] | None = None
) -> DataFrame:
    """Multi-metric five-fold table of every set of a grid, with each fold's
    training rows balanced inside the fold (SMOTE on the fold's training rows)."""
    grid = grid or T.GRIDS[model]
    log = trial_log(spark, data_dir)
    sd = load_design(spark, data_dir, segment, balance=False)

    def balance(rows: DataFrame) -> DataFrame:
        bal, _ = S.smote(rows.select("record", "segment", "label", "vec"), k=5, seed=D.SEED)
        return bal.withColumn("fold", F.lit(-1))

    try:
        cv = Q.run_search(sd, model, "grid_fold_balanced", grid, log, balance_fold=balance)
        rows = cv.collect()
    finally:
        sd.release()
    means = {}
    for r in rows:
        means.setdefault(r["set"], []).append(r["roc_auc"])
    best = min(means, key=lambda s: (-sum(means[s]) / len(means[s]), s))
    out = [(r["params"], r["fold"], r["accuracy"], r["precision"], r["recall"], r["f1"], r["roc_auc"], r["set"] == best) for r in rows]
    return spark.createDataFrame(
        out, "params string, fold int, accuracy double, precision double, recall double, f1 double, roc_auc double, refit boolean"
    )


def random_search_budget(
    spark: SparkSession, data_dir: str, segment: str = "non_japan", model: str = "xgboost", budget: int | None = None, seed: int = D.SEED
) -> DataFrame:
    budget = budget or T.RANDOM_BUDGET[model]
    draws = T.random_draws(model, budget, seed)
    log = trial_log(spark, data_dir)
    sd = load_design(spark, data_dir, segment)
    try:
        cv = Q.run_search(sd, model, "random", draws, log)
        means = cv.groupBy("set", "params").agg(F.avg("roc_auc").alias("mean_roc_auc")).collect()
    finally:
        sd.release()
    df = spark.createDataFrame([(r["set"], r["params"], r["mean_roc_auc"]) for r in means], "draw int, params string, mean_roc_auc double")
    return df.withColumn("rank", F.rank().over(Window.orderBy(F.desc("mean_roc_auc"))).cast("int"))


# ---- ensembles and ranking -------------------------------------------------

def _tuned(sd: D.SegmentData, log: Q.TrialLog, models) -> dict[str, dict]:
    return {m: Q.tune(sd, m, log)[0] for m in models}


def stacking_ensemble(spark: SparkSession, data_dir: str, bases: tuple[str, ...] = ("random_forest", "xgboost", "logistic_regression", "gradient_boosting")) -> DataFrame:
    log = trial_log(spark, data_dir)
    out = []
    for seg in _segments_present(spark, data_dir):
        sd = load_design(spark, data_dir, seg)
        try:
            tuned = _tuned(sd, log, bases)
            pred, weights = T.stack([(b, tuned[b]) for b in bases], sd.train, sd.test, len(sd.names))
            auc = _auc(pred)
            out += [(seg, b, w, auc) for b, w in weights]
        finally:
            sd.release()
    return spark.createDataFrame(out, "segment string, base string, weight double, test_roc_auc double")


def train_rank_models_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Tune and fit the five base models per segment, add soft voting and stacking,
    score the held-out part, and write the held-out probabilities (in the layout of
    the model-scores table) and the metrics table with ranks."""
    out_dir = out_dir or work_dir(spark, "train_rank_models")
    log = trial_log(spark, data_dir)
    run_id = log.run_id
    preds = []
    for seg in _segments_present(spark, data_dir):
        sd = load_design(spark, data_dir, seg)
        try:
            tuned = _tuned(sd, log, T.BASE_MODELS)
            base_preds = {}
            for m in T.BASE_MODELS:
                _, p = T.fit_and_score(m, tuned[m], sd.train, sd.test, len(sd.names))
                base_preds[m] = p
            voting = T.vote([base_preds[m] for m in E.VOTING_BASES])
            stack_bases = ["random_forest", "xgboost", "logistic_regression", "gradient_boosting"]
            stacked, _ = T.stack([(b, tuned[b]) for b in stack_bases], sd.train, sd.test, len(sd.names))
            allp = {**base_preds, "voting": voting, "stacking": stacked}
            seg_scores = None
            for m, p in allp.items():
                s = p.select(
                    F.lit(run_id).cast("bigint").alias("run_id"), F.split("record", ":").getItem(0).alias("cve_id"),
                    F.lit(seg).alias("segment"), F.lit(m).alias("model"), "label", "score",
                )
                seg_scores = s if seg_scores is None else seg_scores.unionByName(s)
            path = f"{out_dir}/model_scores/segment={seg}"
            seg_scores.write.parquet(path)  # materialised before the segment's cache is released
            preds.append(path)
        finally:
            sd.release()
    scores = spark.read.parquet(*preds) if preds else None
    paths = {"model_scores": f"{out_dir}/model_scores", "metrics": f"{out_dir}/metrics"}
    if scores is not None:
        scores = scores.select("run_id", "cve_id", "segment", "model", "label", "score")
        cm = E.confusion_metrics(scores)
        auc = E.roc_auc(scores)
        rank = E.model_ranking(auc).select("run_id", "segment", "model", "rank")
        n = scores.groupBy("segment", "model").agg(F.count(F.lit(1)).alias("test_rows"))
        metrics = (
            cm.join(auc.select("run_id", "segment", "model", "roc_auc"), ["run_id", "segment", "model"])
            .join(rank, ["run_id", "segment", "model"], "left").join(n, ["segment", "model"])
            .select("segment", "model", F.col("test_rows").cast("bigint"), "accuracy", "precision", "recall", "f1", "roc_auc", "rank")
        )
        metrics.coalesce(1).write.parquet(paths["metrics"])
    return paths


def train_rank_models(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = train_rank_models_job(spark, data_dir)
    return spark.read.parquet(paths["metrics"])


def default_vs_tuned_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    log = trial_log(spark, data_dir)
    out = []
    for seg in _segments_present(spark, data_dir):
        sd = load_design(spark, data_dir, seg)
        try:
            for m in T.BASE_MODELS:
                tuned = Q.tune(sd, m, log)[0]
                res = {}
                for kind, params in (("default", T.DEFAULTS[m]), ("tuned", tuned)):
                    _, p = T.fit_and_score(m, params, sd.train, sd.test, len(sd.names))
                    res[kind] = T.metrics(p.withColumn("k", F.lit(1)), ["k"]).collect()[0]
                for metric in ("accuracy", "precision", "recall", "f1", "roc_auc"):
                    d, t = res["default"][metric], res["tuned"][metric]
                    out.append((seg, m, metric, d, t, None if d is None or t is None else t - d))
        finally:
            sd.release()
    return spark.createDataFrame(out, "segment string, model string, metric string, default double, tuned double, delta double")


# ---- importances -----------------------------------------------------------

IMPORTANCE_MODELS = ["random_forest", "gradient_boosting", "logistic_regression"]


def _importance_rows(spark: SparkSession, data_dir: str, models=IMPORTANCE_MODELS) -> list[tuple]:
    rows = []
    for seg in _segments_present(spark, data_dir):
        sd = load_design(spark, data_dir, seg)
        try:
            for m in models:
                fitted = T.fit(m, T.DEFAULTS[m], sd.train, len(sd.names))
                rows += [(seg, m, f, v) for f, v in T.importances(fitted, sd.names)]
        finally:
            sd.release()
    return rows


def model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importances of the tree models and absolute coefficients of the
    logistic model, fitted with default parameters on each segment's balanced
    training part."""
    return spark.createDataFrame(_importance_rows(spark, data_dir), "segment string, model string, feature string, importance double")


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 10, model: str = "random_forest") -> DataFrame:
    """Mean drop of held-out ROC-AUC when one feature's values are permuted across
    the held-out rows, over ``repeats`` seeded permutations."""
    out = []
    for seg in _segments_present(spark, data_dir):
        sd = load_design(spark, data_dir, seg)
        try:
            fitted = T.fit(model, T.DEFAULTS[model], sd.train, len(sd.names))
            drops = P.auc_drops(fitted, sd.test, repeats)
            names = spark.createDataFrame(list(enumerate(sd.names)), "feature_number int, feature string")
            res = names.join(drops, "feature_number", "left").select(
                F.lit(seg).alias("segment"), F.lit(model).alias("model"), "feature",
                F.coalesce("auc_drop", F.lit(0.0)).alias("mean_auc_drop"),
            )
            out.append(spark.read.parquet(_written(res, "permutation_importance")))
        finally:
            sd.release()
    drops = reduce(DataFrame.unionByName, out)
    gain = F.greatest("mean_auc_drop", F.lit(0.0))
    total = F.sum(gain).over(Window.partitionBy("segment"))
    return drops.withColumn("normalized", F.when(total > 0, gain / total).otherwise(F.lit(0.0)))


def _written(df: DataFrame, job: str) -> str:
    path = f"{work_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return path


def importance_investigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: fit a random forest per segment, compare the two importance
    lists, roll them up by category, write held-out error rows and label rates by
    dimension; returns the category roll-up."""
    out_dir = work_dir(spark, "importance_investigation")
    rows, scores = [], []
    for seg in _segments_present(spark, data_dir):
        sd = load_design(spark, data_dir, seg)
        try:
            fitted, p = T.fit_and_score("random_forest", T.DEFAULTS["random_forest"], sd.train, sd.test, len(sd.names))
            rows += [(0, seg, "random_forest", f, v) for f, v in T.importances(fitted, sd.names)]
            path = f"{out_dir}/scores/segment={seg}"
            p.select(F.lit(0).cast("bigint").alias("run_id"), F.split("record", ":").getItem(0).alias("cve_id"),
                     F.lit("random_forest").alias("model"), "label", "score").write.parquet(path)
            scores.append(path)
        finally:
            sd.release()
    imp = spark.createDataFrame(rows, "run_id bigint, segment string, model string, feature string, importance double")
    compare = I.importance_compare(imp)
    compare.write.parquet(f"{out_dir}/importance_compare")
    rollup = I.importance_category_rollup(spark.read.parquet(f"{out_dir}/importance_compare"))
    rollup.coalesce(1).write.parquet(f"{out_dir}/category_rollup")
    # Error rows of the fitted forests on the held-out parts, with source attributes.
    if scores:
        s = spark.read.option("basePath", f"{out_dir}/scores").parquet(*scores)
        errs = E.error_rows(s.select("run_id", "cve_id", "segment", "model", "label", "score"), current_records(tables.records(spark, data_dir)))
        errs.write.parquet(f"{out_dir}/error_rows")
    prof = C.classify(tables.records(spark, data_dir), tables.known_exploited(spark, data_dir), keep=["cve_id", "vendor", "year", "attack_vector", "base_severity"])
    for dim in ("vendor", "year", "attack_vector", "base_severity"):
        rate_by_dimension(prof, dim).write.parquet(f"{out_dir}/rate_by_{dim}")
    return spark.read.parquet(f"{out_dir}/category_rollup").orderBy(F.desc(F.abs("difference")))
