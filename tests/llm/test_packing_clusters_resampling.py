"""Whole-document packing, exact clustering and resampling on small tables made up for the
test, against plain versions of the same work."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from vulnframe.llm import best_fit, centroids, resampling, tokens

DOCS = "doc_id long, text string, lang string, piece string, rank string, score string"
EXTRA = ("en", "x", "x", "x")  # columns that results have too


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: accents, digits, Japanese, null, empty, repeated and very long ones."""
    rng = np.random.default_rng(5)
    made = ["w%d" % i for i in range(300)] + ["Été", "東京", "a-b", "O'Neil,", "x\x00y", "\t"]
    rows = [(i, " ".join(rng.choice(made, int(rng.integers(1, 90)))), *EXTRA) for i in range(120)]
    rows += [(500, " ".join(rng.choice(made, 20_000)), *EXTRA), (501, "z" * 5000, *EXTRA)]
    rows += [(502, "", *EXTRA), (503, None, None, None, None, None), (None, "no number", *EXTRA), rows[0], rows[0]]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def fewest_bins(lengths, size):
    """By trying every order."""
    best = len(lengths)
    for order in itertools.permutations(lengths):
        bins, room = 0, 0
        for n in order:
            if n > room:
                bins, room = bins + 1, size
            room -= n
        best = min(best, bins)
    return best


def test_bounds_never_exceed_the_fewest_sequences():
    rng = np.random.default_rng(6)
    for _ in range(60):
        lengths = rng.integers(1, 13, int(rng.integers(1, 7))).tolist()
        bound = best_fit.least_sequences(np.bincount(lengths, minlength=13), 12)
        used = len(best_fit.best_fit_decreasing(lengths, 12)[2])
        assert math.ceil(sum(lengths) / 12) <= bound <= fewest_bins(lengths, 12) <= used


def test_whole_documents_come_back_from_few_sequences(docs):
    found = best_fit.pack(docs, size=100, group_ids=2000, spare=0.0).toPandas()
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        ends = sequence.length.cumsum().tolist()
        assert [0, *ends[:-1]] == sequence.offset.tolist() and ends[-1] <= 100
    encode = tokens.Encoder(tokens.read_vocabulary()).encode
    copies = Counter((r.doc_id, r.text) for r in docs.collect())
    assert (found.piece == 0).sum() == docs.count()
    for (doc_id, text), n in copies.items():
        own = found[found.doc_id.isna() if doc_id is None else found.doc_id == doc_id].sort_values("piece")
        ids = encode(text or "") + b"\2\0\0\0"
        assert own.length.sum() == n * len(ids) // 4 and (own.length[own.piece > 0] == 100).all()
        assert b"".join(own.drop_duplicates("piece").ids) == ids
    bound = best_fit.least_sequences(np.bincount(found.length, minlength=101), 100)
    assert found.sequence_id.nunique() <= bound * 1.02 + 1
    assert best_fit.pack(docs.limit(0)).count() == 0


def test_tasks_exchange_documents_to_fill_gaps(spark):
    """One task has only long documents, the other only short ones: each packing is the best
    of its own, yet together they need fewer sequences."""
    texts = [(i, "a" + " a" * (58 if i < 40 else 37), *EXTRA) for i in range(80)]
    rows = spark.createDataFrame(texts, DOCS).repartitionByRange(2, "doc_id")
    assert best_fit.pack(rows, size=100).select("sequence_id").distinct().count() == 40


def plain_clusters(points, ids, k, rounds):
    start = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())[:k]
    centres = points[start].copy()
    for _ in range(rounds):
        nearest = np.square(points[:, None] - centres).sum(axis=2).argmin(axis=1)
        for j in set(nearest.tolist()):
            centres[j] = points[nearest == j].sum(axis=0) // (nearest == j).sum()
    squares = np.square(points[:, None] - centres).sum(axis=2)
    return squares.argmin(axis=1), squares.min(axis=1), centres


@pytest.mark.parametrize("groups, spread", [(1, 1.0), (5, 0.05), (3, 0.0)])
def test_clusters_equal_a_plain_version(spark, groups, spread):
    rng = np.random.default_rng(7)
    middle = rng.normal(size=(groups, 6))
    made = middle[rng.integers(0, groups, 300)] + spread * rng.normal(size=(300, 6))
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [float("nan")] * 6), (904, [None] * 6), (905, [float("inf")] * 6)]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(made)] + [(i, v, None) for i, v in odd]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string")
    found = centroids.cluster(vectors, clusters=4, rounds=6, size=6).toPandas().sort_values("vec_id")
    cluster, distance, centres = plain_clusters(np.floor(made * 1024).astype(np.int64), range(300), 4, 6)
    assert found.vec_id.tolist() == list(range(300)) and found.cluster.tolist() == cluster.tolist()
    assert found.distance.tolist() == distance.tolist() and (found.inertia == distance.sum()).all()
    for r in found.itertuples():
        assert list(r.centroid) == centres[r.cluster].tolist() and r.cluster_inertia == distance[cluster == r.cluster].sum()


def test_few_or_no_vectors(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1e300, -1e300])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {(r.vec_id, r.distance) for r in centroids.cluster(vectors, size=2).collect()} == {(1, 0), (None, 0)}
    assert centroids.cluster(vectors.limit(0), size=2).count() == 0


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_buckets(text, buckets=10_000):
    words = WORD.findall((text or "").translate(LOWER))
    return [zlib.crc32(f.encode()) % buckets for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_crc_of_joined_strings():
    parts = [b"", b"a", b"abc", b"x" * 1000, "é東".encode()]
    for first, second in itertools.product(parts, parts):
        crcs = [np.array([zlib.crc32(p)], np.uint32) for p in (first, second)]
        assert resampling.joined_crcs(*crcs, np.array([len(second)])) == zlib.crc32(first + second)


def test_draw_equals_a_plain_version(spark, docs):
    target = spark.createDataFrame([("w1 w2 w3 W4", 1), (None, 2), ("Été w9", 3)], "text string, doc_id int")
    corpus, wanted = Counter(), Counter()
    for r in docs.collect():
        corpus.update(plain_buckets(r.text))
    for r in target.collect():
        wanted.update(plain_buckets(r.text))
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(10_000)]
    expected = []
    for r in docs.collect():
        found = plain_buckets(r.text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append((-1 if r.doc_id is None else r.doc_id, len(found), weight, score))
    able = sorted((e for e in expected if e[1] >= 39), key=lambda e: (-e[3], e[0]))
    ranks = {(*e, i + 1) for i, e in enumerate(able[: len(able) // 4])}
    got = resampling.draw(docs, target).na.fill(-1).collect()
    assert sorted((r.doc_id, r.n_features, r.weight, r.score) for r in got) == sorted(expected)
    assert {(r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in got if r["rank"] > 0} == ranks
    assert resampling.draw(docs.limit(0), target).count() == 0 and resampling.draw(docs, target.limit(0)).count() == len(got)
