"""Design matrices for the classifiers: modelling rows, per-segment vocabularies,
feature vectors, the stratified train/test split and the SMOTE-balanced
training part.

Each segment is modelled separately: the Japan-related segment in full and a fixed
6,000-row sample of the rest. Features are fitted on the segment's own modelling rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnframe.operators import classify as C
from vulnframe.operators import features as X
from vulnframe.operators import sampling as S
from vulnframe.session import shared_dir
from vulnframe.sources import tables

SEGMENTS = ["japan", "non_japan"]
SAMPLE_SIZE = 6000
SEED = 42
#: What decides whether a row is in the sample: the columns of a classified advisory.
SAMPLED_BY = ["cve_id", "year", "id", "segment", "in_list", "indicators", "status", "label"]
#: Feature values in a partition of a persisted training set, 80 MB.
PARTITION_VALUES = 10_000_000


def modelling_rows(spark: SparkSession, data_dir: str, sample_size: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """Classified advisory rows, repeats kept: the Japan segment in full plus the fixed sample
    of the non-Japan segment. ``record`` tells them apart: id, hash of the row, number of the copy."""
    recs = tables.records(spark, data_dir)
    rows = C.classify(recs, tables.known_exploited(spark, data_dir), keep=recs.columns)
    jp = rows.where(F.col("segment") == "japan")
    nj = S.fixed_sample(rows.where(F.col("segment") == "non_japan"), sample_size, seed, hash_cols=SAMPLED_BY)
    row = F.concat_ws(":", "id", F.xxhash64(*recs.columns).cast("string"))
    copy = F.row_number().over(Window.partitionBy("record").orderBy("record"))
    shared_dir(spark)  # makes sure a checkpoint folder is set
    keyed = jp.unionByName(nj).withColumn("record", row)
    return keyed.withColumn("record", F.concat_ws(":", "record", copy.cast("string"))).checkpoint()


def vectors(long: DataFrame, names: list[str]) -> DataFrame:
    """Dense feature arrays (record, vec) in the order of ``names``. The feature
    index is a join against the (small) vocabulary; assembly stays in Catalyst."""
    spark = long.sparkSession
    vocab = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "feature string, idx int")
    cells = long.join(vocab, "feature").groupBy("record").agg(
        F.map_from_entries(F.collect_list(F.struct("idx", "value"))).alias("m")
    )
    size = len(names)
    dense = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.coalesce(F.col("m")[i], F.lit(0.0)))
    return cells.select("record", dense.alias("vec"))


@dataclass
class SegmentData:
    segment: str
    names: list[str]
    train: DataFrame  # record, segment, label, vec array<double>, synthetic, fold
    test: DataFrame  # record, segment, label, vec array<double>
    smote_counts: DataFrame
    cached: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()


def segment_data(
    rows: DataFrame, segment: str, seed: int = SEED, balance: bool = True, folds: int = 5, persist: bool = True
) -> SegmentData:
    """Features, split, balancing and folds of one segment. Train and test parts are
    persisted once (``release()`` frees them after the fitting)."""
    shared_dir(rows.sparkSession)  # makes sure a checkpoint folder is set
    seg_rows = rows.where(F.col("segment") == segment)
    long = X.feature_matrix_long(seg_rows, key="record").checkpoint()
    names = sorted(r["feature"] for r in long.select("feature").distinct().collect())  # vocabulary: bounded fitted state
    vec = vectors(long, names)
    labelled = seg_rows.select("record", "segment", "label").join(vec, "record")
    # Reliable checkpoints (in the shared checkpoint folder) cut the long feature
    # lineage: later stages and lost executors re-read them instead of re-deriving.
    parts = S.stratified_split(labelled, key="record", seed=seed).checkpoint()
    train = parts.where(F.col("part") == "train").drop("part")
    test = parts.where(F.col("part") == "test").drop("part")
    if balance:
        train, counts = S.smote(train, k=5, seed=seed)
        train = train.checkpoint()
    else:
        counts = train.groupBy("segment", "label").agg(F.count(F.lit(1)).alias("original"))
        train = train.withColumn("synthetic", F.lit(False))
    train = S.stratified_folds(train, key="record", k=folds, seed=seed)
    cached = []
    if persist:
        parts_n = max(1, -(-train.count() * len(names) // PARTITION_VALUES))
        train = train.repartition(parts_n).persist(StorageLevel.MEMORY_AND_DISK)
        test = test.repartition(parts_n).persist(StorageLevel.MEMORY_AND_DISK)
        cached = [train, test]
    return SegmentData(segment, names, train, test, counts, cached)

