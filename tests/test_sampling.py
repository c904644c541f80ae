"""Sampling, splitting and fold assignment: sizes, label balance and repeatability
checked by counting over the whole result."""

from __future__ import annotations

import math
from collections import Counter

from vulnframe.operators import sampling as S
from vulnframe.plans import advisories, modeling


def test_fixed_sample_size_and_repeatability(spark, data_dir):
    kept = advisories.classify_records(spark, data_dir).where("segment = 'non_japan'").count()
    a = modeling.fixed_sample(spark, data_dir, n=100, seed=7)
    rows = a.collect()
    assert len(rows) == min(100, kept)
    assert {r["segment"] for r in rows} <= {"non_japan"}
    b = modeling.fixed_sample(spark, data_dir, n=100, seed=7).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, b))
    # Asking for more rows than there are returns every row once.
    everything = modeling.fixed_sample(spark, data_dir, n=10**9, seed=7).collect()
    assert len(everything) == kept


def test_large_sample_takes_smallest_hashes(spark):
    rows = spark.range(5000).selectExpr("cast(id as string) as record")
    sample = S.fixed_sample(rows, 3000, seed=3, hash_cols=["record"])
    smallest = rows.withColumn("u", S.uniform(3, "record")).orderBy("u").limit(3000)
    assert sorted(r["record"] for r in sample.collect()) == sorted(r["record"] for r in smallest.collect())


def test_stratified_split_shares(spark, data_dir):
    split = modeling.stratified_split(spark, data_dir).collect()
    by_seg = Counter(r["segment"] for r in split)
    test_seg = Counter(r["segment"] for r in split if r["part"] == "test")
    for seg, n in by_seg.items():
        assert test_seg[seg] == math.ceil(0.2 * n)
    by_label = Counter((r["segment"], r["label"]) for r in split)
    test_label = Counter((r["segment"], r["label"]) for r in split if r["part"] == "test")
    for k, m in by_label.items():
        assert abs(test_label[k] - 0.2 * m) < 1
    again = modeling.stratified_split(spark, data_dir).collect()
    assert Counter(map(tuple, split)) == Counter(map(tuple, again))


def test_folds_are_balanced(spark, data_dir):
    folds = modeling.stratified_folds(spark, data_dir).collect()
    train = [r for r in modeling.stratified_split(spark, data_dir).collect() if r["part"] == "train"]
    assert len(folds) == len(train)
    sizes: dict[tuple, Counter] = {}
    for r in folds:
        assert 0 <= r["fold"] <= 4
        sizes.setdefault((r["segment"], r["label"]), Counter())[r["fold"]] += 1
    for c in sizes.values():
        counts = [c.get(f, 0) for f in range(5)]
        assert max(counts) - min(counts) <= 1


def test_nearest_neighbours_among_copies(spark):
    """Equal distances are decided by id, within blocks and between them."""
    points = [(str(i), "ab"[i % 2], [float(i % 7), float(i % 5 * 3)]) for i in range(100, 400)]
    got = S.nearest_neighbours(spark.createDataFrame(points, "record string, group string, vec array<double>"), k=3, block=40).collect()
    found = {(r["record"], r["nb_rank"]): (r["nb"], r["dist"]) for r in got}
    expected = {}
    for record, group, vec in points:
        near = sorted((math.dist(vec, v), other) for other, g, v in points if g == group and other != record)[:3]
        expected |= {(record, n): (other, d) for n, (d, other) in enumerate(near, 1)}
    assert len(got) == len(found) and found == expected
