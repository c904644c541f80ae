"""Rank newly delivered advisories by a scorer trained on the classified snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnframe.models import scorer
from vulnframe.operators import classify as C
from vulnframe.plans.ingest import ingest_job, read_flat
from vulnframe.session import work_dir
from vulnframe.sources import tables


def train_scorer(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit a scorer on every classified advisory of the snapshot and save it at ``path``."""
    rows = C.classify(tables.records(spark, data_dir), tables.known_exploited(spark, data_dir), keep=scorer.READ)
    rows.select("segment", "label", *scorer.READ).write.parquet(f"{path}/rows")
    scorer.fit_scorer(spark.read.parquet(f"{path}/rows"), path)


def score_flat(flat: DataFrame, path: str, out_dir: str) -> DataFrame:
    """Rank the advisories of an ingested flat table by the scorer saved at ``path``; which to
    patch first comes first. Nothing is fitted here."""
    lists = {c: F.array_join(c, "|") for c in ("cwe_ids", "reference_tags")}
    rows = C.with_segment(C.keep_nonblank_ids(flat), packed_urls=False).withColumns(lists)
    scores = scorer.score(rows.select(F.col("path").alias("record"), "segment", *scorer.READ), path)
    ranks = scorer.ranked(scores, f"{out_dir}/scores").withColumnRenamed("record", "path")
    return ranks.join(flat.select("path", "cve_id"), "path").select("path", "cve_id", "segment", "score", "rank")


def score_new_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a scorer, ingest the delivered files, and rank them from the saved copy."""
    root = work_dir(spark, "score_new_advisories")
    train_scorer(spark, data_dir, f"{root}/scorer")
    flat = read_flat(spark, ingest_job(spark, data_dir, root=f"{root}/ingest")["flat"])
    return score_flat(flat, f"{root}/scorer", root)
