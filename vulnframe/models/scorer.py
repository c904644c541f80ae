"""Score advisories with features and models that were fitted once and saved.

A scorer is a folder of Parquet tables: how often each vendor and product occurred, the
frequent values of every category, the usual numbers, and one boosted model for each
segment. All of it comes from the training rows, so the score of an advisory doesn't depend
on which others are scored with it. The number of features is fixed, however many vendors
and products there are.
"""

from __future__ import annotations

import pickle
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnframe.functions.columns import fill_missing, parse_utc, split_trimmed, to_number
from vulnframe.models import fitting
from vulnframe.operators.features import finite

MODEL = "gradient_boosting"
PARAMS = {"n_estimators": 100, "max_depth": 3, "learning_rate": 0.1}

COUNTED = ["vendor", "product"]
CATEGORIES = [
    *COUNTED, "base_severity", "attack_vector", "attack_complexity", "privileges_required", "user_interaction",
    "confidentiality_impact", "integrity_impact", "availability_impact", "cwe_ids",
]
PRESENT = ["has_metrics", "has_affected", "has_references"]
#: Columns of an advisory that a scorer reads. Lists are texts with parts between '|'.
READ = [*CATEGORIES, *PRESENT, "cvss_base_score", "reference_count", "reference_tags", "date_published"]
#: Values of each category that have a feature of their own.
FREQUENT = 20


def _values(category: str) -> Column:
    return split_trimmed(F.col(category)) if category == "cwe_ids" else F.array(fill_missing(F.col(category)))


def _flags(category: str, values: list[str]) -> Column:
    held = _values(category)
    return F.transform(F.array(*map(F.lit, values)), lambda v: F.array_contains(held, v).cast("double"))


def _score() -> Column:
    return to_number(F.col("cvss_base_score"))


def fit_features(train: DataFrame, path: str) -> None:
    """Learn from the columns ``READ`` of all training rows what features need; write it below ``path``."""
    for c in COUNTED:
        train.groupBy(fill_missing(F.col(c)).alias(c)).count().write.parquet(f"{path}/counts/{c}")
    held = F.array(*[F.struct(F.lit(c).alias("category"), _values(c).alias("v")) for c in CATEGORIES])
    values = train.select(F.explode(held).alias("x")).select("x.category", F.explode("x.v").alias("value"))
    place = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("count"), "value"))
    frequent = values.groupBy("category", "value").count().withColumn("place", place).where(F.col("place") <= FREQUENT)
    frequent.select("category", "place", "value").write.parquet(f"{path}/frequent")
    usual = train.agg(F.percentile_approx(_score(), 0.5).alias("score"), F.max(parse_utc("date_published")).alias("latest"))
    usual.write.parquet(f"{path}/usual")


def with_features(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with ``vec``, their features by what is saved below ``path``. Values unseen in
    training count as occurring 0 times and have no feature of their own."""
    read = rows.sparkSession.read
    usual = read.parquet(f"{path}/usual").first()
    frequent = {c: [] for c in CATEGORIES}
    for r in read.parquet(f"{path}/frequent").orderBy("category", "place").collect():  # at most FREQUENT a category
        frequent[r["category"]].append(r["value"])
    for c in COUNTED:
        counts = read.parquet(f"{path}/counts/{c}").select(F.col(c).alias(f"_{c}"), F.col("count").alias(f"_{c}_count"))
        rows = rows.join(counts, fill_missing(F.col(c)) == F.col(f"_{c}"), "left")
    exploit = F.exists(split_trimmed("reference_tags"), lambda t: F.lower(t).contains("exploit"))
    numbers = [
        F.coalesce(_score(), F.lit(usual["score"])), _score().isNotNull(), exploit, F.col("reference_count"),
        *[F.log1p(F.coalesce(f"_{c}_count", F.lit(0))) for c in COUNTED], *map(F.col, PRESENT),
        F.datediff(F.lit(usual["latest"]), parse_utc("date_published")),
    ]
    flags = [_flags(c, values) for c, values in frequent.items() if values]
    vec = F.concat(F.array(*[finite(n.cast("double")) for n in numbers]), *flags)
    return rows.withColumn("vec", vec).drop(*[f"_{c}{end}" for c in COUNTED for end in ("", "_count")])


def fit_scorer(train: DataFrame, path: str) -> None:
    """Fit and write a scorer. ``train`` has segment, label and the columns ``READ``; it is
    read several times. A segment whose rows all have one label gets that label as its score."""
    spark = train.sparkSession
    fit_features(train, path)
    with_features(train, path).select("segment", "label", "vec").write.parquet(f"{path}/train")
    rows = spark.read.parquet(f"{path}/train").withColumn("record", F.xxhash64("vec", "label").cast("string"))
    rows = rows.withColumns({"fold": F.lit(0), "synthetic": F.lit(False)})
    models = []
    for r in rows.groupBy("segment").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.max(F.size("vec")).alias("n")).collect():
        own, fitted = rows.where(F.col("segment") == r["segment"]), None
        if r["low"] < r["high"]:
            fitted = pickle.dumps(fitting.fit(MODEL, PARAMS, own, fitting.coder(MODEL, own, r["n"])))
        models.append((r["segment"], float(r["low"]), fitted))
    spark.createDataFrame(models, "segment string, label double, model binary").coalesce(1).write.parquet(f"{path}/models")


def score(rows: DataFrame, path: str) -> DataFrame:
    """(record, segment, score) of every row by the saved scorer: the probability of label 1.

    ``rows`` has record, segment and the columns ``READ``. A segment without training rows has
    no score (null)."""
    spark: SparkSession = rows.sparkSession
    models = spark.read.parquet(f"{path}/models").collect()  # one row for each segment
    known = F.col("segment").isin([m["segment"] for m in models])
    parts = [rows.where(~F.coalesce(known, F.lit(False))).select("record", "segment", F.lit(None).cast("double").alias("score"))]
    for m in models:
        own = rows.where(F.col("segment") == m["segment"])
        if m["model"] is None:
            scored = own.select("record", F.lit(m["label"]).alias("score"))
        else:
            scored = fitting.predict(pickle.loads(m["model"]), with_features(own, path).withColumn("label", F.lit(0)))
        parts.append(scored.select("record", F.lit(m["segment"]).alias("segment"), "score"))
    return reduce(DataFrame.unionByName, parts)


def ranked(scores: DataFrame, path: str) -> DataFrame:
    """``scores`` with rank: 1 for the highest score of a segment, ties by record, null last.

    Rows are dealt out in this order and written to ``path``. Each part is then ranked by
    itself, after all rows of the parts before it, so no task sorts a whole segment."""
    order = [F.desc_nulls_last("score"), F.col("record")]
    scores.repartitionByRange("segment", *order).withColumn("part", F.spark_partition_id()).write.parquet(path)
    dealt = scores.sparkSession.read.parquet(path)
    before = Window.partitionBy("segment").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("segment", "part").count().select("segment", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("segment", "part").orderBy(*order))
    return dealt.withColumn("place", place).join(starts, ["segment", "part"]).select(
        *scores.columns, (F.col("start") + F.col("place")).cast("long").alias("rank")
    )
