"""Repeatable sampling, stratified splitting, stratified folds and SMOTE
oversampling.

Randomness comes from seeded 64-bit hashes of row content, never from
``rand()`` or ``randomSplit``, so results do not depend on partitioning and are
the same on any cluster. Exact ranks inside a class are computed in parallel:
rows are bucketed by their hash, bucket counts give each bucket's offset, and
only the rows of one bucket are sorted together - a class of any size (two
labels per segment are very few, very large groups) is never sorted by a
single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnframe.session import shared_dir

RANK_BUCKETS = 1024
_TWO63 = float(2**63)


def uniform(seed: int, *cols: str | Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) from the seed and row content."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(_TWO63)


def class_rank(df: DataFrame, keys: Sequence[str], u: str, tie: str, buckets: int = RANK_BUCKETS) -> DataFrame:
    """Adds ``rank`` (1..m) of every row inside its class ``keys`` ordered by ``u``
    (a number in [0, 1)) then ``tie``: bucket offsets from a small aggregate plus a
    row number inside each bucket."""
    keys = list(keys)
    b = df.withColumn("_b", F.least(F.floor(F.col(u) * buckets), F.lit(buckets - 1)).cast("int"))
    counts = b.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    local = Window.partitionBy(*keys, "_b").orderBy(u, tie)
    return (
        b.join(offsets, keys + ["_b"])
        .withColumn("rank", (F.col("_off") + F.row_number().over(local)).cast("long"))
        .drop("_b", "_off")
    )


def fixed_sample(rows: DataFrame, n: int = 6000, seed: int = 42, hash_cols: Sequence[str] | None = None) -> DataFrame:
    """Exactly min(n, rows) rows, each row equally likely, repeatable for a seed: the n
    rows with the smallest seeded hash of their content. ``class_rank`` ranks them in
    buckets, so no task sorts more than one bucket, whatever the size of the sample."""
    cols = [F.col(c) for c in hash_cols or rows.columns]
    keyed = rows.withColumns({"_u": uniform(seed, *cols), "_t": F.xxhash64(F.lit(seed + 1), *cols), "_k": F.lit(0)})
    ranked = class_rank(keyed, ["_k"], "_u", "_t")
    return ranked.where(F.col("rank") <= n).drop("_u", "_t", "_k", "rank")


def _fraction(x: float) -> Fraction:
    return Fraction(str(x)).limit_denominator(10_000)


def stratified_split(
    rows: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42, strata: Sequence[str] = ("segment", "label")
) -> DataFrame:
    """Adds ``part`` ('train'/'test'): per segment exactly ceil(f * n) test rows,
    per (segment, label) within one of f * m (largest-remainder quotas)."""
    fr = _fraction(test_fraction)
    num, den = fr.numerator, fr.denominator
    strata = list(strata)
    seg = strata[:-1]
    counts = rows.groupBy(*strata).agg(F.count(F.lit(1)).alias("m"))
    counts = (
        counts.withColumn("base", F.floor(F.col("m") * num / den).cast("long"))
        .withColumn("rem", (F.col("m") * num) % den)
        .withColumn("n_seg", F.sum("m").over(Window.partitionBy(*seg)))
        .withColumn("t_seg", F.floor((F.col("n_seg") * num + den - 1) / den).cast("long"))
        .withColumn("extra", F.col("t_seg") - F.sum("base").over(Window.partitionBy(*seg)))
        .withColumn("order", F.row_number().over(Window.partitionBy(*seg).orderBy(F.desc("rem"), strata[-1])))
        .withColumn("quota", F.col("base") + F.when((F.col("order") <= F.col("extra")) & (F.col("rem") > 0), 1).otherwise(0))
        .select(*strata, "quota")
    )  # one row per (segment, label)
    ranked = class_rank(rows.withColumn("_u", uniform(seed, key)), strata, "_u", key)
    out = ranked.join(counts, strata).withColumn("part", F.when(F.col("rank") <= F.col("quota"), "test").otherwise("train"))
    return out.drop("_u", "rank", "quota")


def stratified_folds(rows: DataFrame, key: str, k: int = 5, seed: int = 42, strata: Sequence[str] = ("segment", "label")) -> DataFrame:
    """Adds ``fold`` in 0..k-1; per stratum the fold sizes differ by at most one."""
    ranked = class_rank(rows.withColumn("_u", uniform(seed + 7919, key)), list(strata), "_u", key)
    return ranked.withColumn("fold", ((F.col("rank") - 1) % k).cast("int")).drop("_u", "rank")


# ---- SMOTE ----------------------------------------------------------------

KNN_BLOCK = 512
BLOCKS_PER_TASK = 8  # blocks of each side that one task compares
ONE_ROW = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _block(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """The records of a block and the matrix of their values."""
    return np.array(rows.field("record").to_pylist(), object), rows.field("vec").flatten().to_numpy().reshape(len(rows), -1)


def _nearest_in_block(k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, group in enumerate(batch["group"]):
                (qr, qx), (cr, cx) = (_block(batch[side][i].values) for side in ("queries", "candidates"))
                d2 = (qx * qx).sum(1)[:, None] + (cx * cx).sum(1)[None, :] - 2.0 * qx @ cx.T
                np.maximum(d2, 0.0, out=d2)
                d2[qr[:, None] == cr[None, :]] = np.inf  # a row is not its own neighbour
                near = np.argsort(d2, axis=1, kind="stable")[:, :k]  # candidates come in the order of their ids
                rows = np.repeat(np.arange(len(qr)), near.shape[1])
                dist = np.sqrt(d2[rows, near.ravel()])
                keep = np.isfinite(dist)
                columns = [[group.as_py()] * int(keep.sum()), qr[rows][keep], cr[near.ravel()][keep]]
                yield pa.record_batch([*[pa.array(c, pa.string()) for c in columns], pa.array(dist[keep])], ["group", "record", "nb", "dist"])

    return run


def nearest_neighbours(points: DataFrame, k: int = 5, group: str = "group", block: int = KNN_BLOCK) -> DataFrame:
    """Exact k nearest neighbours (Euclidean) of every point among the points of its
    group: (group, record, nb, dist, nb_rank).

    Points are packed into blocks of about ``block`` rows, and every pair of blocks is compared
    by its distance matrix. A task reads a few blocks of each side, so its memory does not
    grow with the number of points, and no copies of points are shuffled. Only each query's k
    best candidates of a block go on; they are merged to the k best per point (ties by id).
    """
    spark = points.sparkSession
    shared_dir(spark)  # makes sure a checkpoint folder is set
    counts = points.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 1
    tasks = max(min(total, 4), -(-total // BLOCKS_PER_TASK))
    p = points.join(counts, group).withColumn("_blk", F.abs(F.xxhash64("record")) % F.col("_n"))
    p = p.select(F.col(group).cast("string").alias("group"), "_blk", F.struct("record", "vec").alias("row"))
    blocks = p.repartition(tasks, "group", "_blk").groupBy("group", "_blk").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    blocks = blocks.select("group", "rows").checkpoint()  # read again for each pair of partitions
    queries, candidates = (blocks.select("group", F.col("rows").alias(side)) for side in ("queries", "candidates"))
    before = spark.conf.get(ONE_ROW)
    spark.conf.set(ONE_ROW, "1")  # a row is two whole blocks
    try:
        pairs = queries.hint("shuffle_replicate_nl").join(candidates, "group")
        found = pairs.mapInArrow(_nearest_in_block(k), "group string, record string, nb string, dist double").checkpoint()
    finally:
        spark.conf.set(ONE_ROW, before)
    w = Window.partitionBy("group", "record").orderBy("dist", "nb")
    top = found.withColumn("nb_rank", F.row_number().over(w)).where(F.col("nb_rank") <= k)
    return top.withColumnRenamed("group", group)


def smote(
    train: DataFrame, k: int = 5, seed: int = 42, group: str = "segment", label: str = "label"
) -> tuple[DataFrame, DataFrame]:
    """Balance each group by synthetic minority rows x + u * (y - x), y one of the k
    nearest minority rows of x (k lowered to m - 1 for tiny classes).

    ``train``: (record, group, label, vec array<double>). Returns the balanced rows
    with a ``synthetic`` flag, and the per (group, label) counts."""
    counts = train.groupBy(group, label).agg(F.count(F.lit(1)).alias("original"))
    w = Window.partitionBy(group)
    plan = (
        counts.withColumn("n_max", F.max("original").over(w))
        .withColumn("n_classes", F.count(F.lit(1)).over(w))
        .withColumn("is_min", F.row_number().over(w.orderBy("original", label)) == 1)
        .withColumn("synthetic", F.when(F.col("is_min") & (F.col("n_classes") > 1), F.col("n_max") - F.col("original")).otherwise(0))
    )  # one row per (group, label)
    minority = plan.where(F.col("synthetic") > 0).select(group, label, "original", F.col("synthetic").alias("n_new"))
    mrows = train.join(minority, [group, label])
    ranked = class_rank(mrows.withColumn("_u", uniform(seed, "record")), [group], "_u", "record")
    quota = (F.floor(F.col("n_new") / F.col("original")) + F.when(F.col("rank") <= F.col("n_new") % F.col("original"), 1).otherwise(0)).cast("int")
    seeds = ranked.withColumn("quota", quota).where(F.col("quota") > 0)
    copies = seeds.select(group, label, "record", "vec", "original", F.explode(F.sequence(F.lit(1), F.col("quota"))).alias("s"))
    keff = F.least(F.lit(k), F.col("original") - 1)
    copies = copies.withColumn("_keff", keff).withColumn(
        "pick", F.when(F.col("_keff") >= 1, (F.abs(F.xxhash64(F.lit(seed), "record", "s")) % F.col("_keff")) + 1)
    ).withColumn("u", uniform(seed + 1, "record", "s"))
    nbs = nearest_neighbours(mrows.select(F.col(group), "record", "vec"), k, group=group)
    vecs = mrows.select(F.col("record").alias("nb"), F.col("vec").alias("nbvec"))
    joined = copies.join(
        nbs.select(group, "record", "nb", F.col("nb_rank").alias("pick")), [group, "record", "pick"], "left"
    ).join(vecs, "nb", "left")
    synth_vec = F.when(F.col("nbvec").isNull(), F.col("vec")).otherwise(
        F.zip_with("vec", "nbvec", lambda a, b: a + F.col("u") * (b - a))
    )
    synthetic = joined.select(
        F.concat_ws("#", "record", F.col("s").cast("string")).alias("record"), group, label,
        synth_vec.alias("vec"), F.lit(True).alias("synthetic"),
    )
    original = train.select("record", group, label, "vec", F.lit(False).alias("synthetic"))
    balanced = original.unionByName(synthetic)
    summary = plan.select(
        group, label, F.col("original").cast("bigint"), F.col("synthetic").cast("bigint"),
        (F.col("original") + F.col("synthetic")).cast("bigint").alias("total"),
    )
    return balanced, summary
