"""Saved scorers and term weights, against plain Python versions."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vulnframe.models import scorer
from vulnframe.operators import text as TX
from vulnframe.plans import scoring, streams, text
from vulnframe.plans.ingest import ingest_job, read_flat
from vulnframe.sources import tables


def test_scores_do_not_depend_on_other_advisories(spark, data_dir, tmp_path):
    scoring.train_scorer(spark, data_dir, str(tmp_path / "scorer"))
    flat = read_flat(spark, ingest_job(spark, data_dir, root=str(tmp_path / "ingest"))["flat"])
    every = {r["path"]: r for r in scoring.score_flat(flat, str(tmp_path / "scorer"), str(tmp_path / "all")).collect()}
    some = flat.where(F.crc32("path") % 3 == 0)
    part = scoring.score_flat(some, str(tmp_path / "scorer"), str(tmp_path / "some")).collect()
    assert part and all(r["score"] == every[r["path"]]["score"] for r in part)

    known = {r["path"]: r for r in streams.classify_ingested_files(spark, data_dir).collect()}
    assert {p: (r["cve_id"], r["segment"]) for p, r in every.items()} == {p: (r["cve_id"], r["segment"]) for p, r in known.items()}
    for segment in {r["segment"] for r in every.values()}:
        own = sorted((r for r in every.values() if r["segment"] == segment), key=lambda r: (-r["score"], r["path"]))
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1)) and all(0 <= r["score"] <= 1 for r in own)


def test_segments_with_one_label_or_none(spark, tmp_path):
    """Advisories made up for the test: 'a' has both labels, 'b' only 1, 'c' no training rows."""
    kinds = {"reference_count": "int", **dict.fromkeys(scorer.PRESENT, "int")}
    empty = [F.lit(None).cast(kinds.get(c, "string")).alias(c) for c in scorer.READ if c not in ("vendor", "cvss_base_score")]

    def rows(made):
        return spark.createDataFrame(made, "record string, segment string, label int, vendor string, cvss_base_score string").select("*", *empty)

    train = rows([(str(i), "a", i % 2, f"v{i % 3}", "9.8" if i % 2 else "2") for i in range(40)] + [("x", "b", 1, None, None)])
    scorer.fit_scorer(train, str(tmp_path / "scorer"))
    new = rows([("1", "a", 0, "unseen", "10"), ("2", "a", 0, None, "1e999"), ("3", "a", 0, "v1", "1"), ("4", "b", 0, "v1", "abc"), ("5", "c", 0, "v1", "5"), ("6", "c", 0, None, None)])
    got = {r["record"]: (r["score"], r["rank"]) for r in scorer.ranked(scorer.score(new.drop("label"), str(tmp_path / "scorer")), str(tmp_path / "r")).collect()}
    assert got["1"][0] > 0.9 and got["3"][0] < 0.1 and got["1"][1] == 1
    assert got["4"] == (1.0, 1) and got["5"] == (None, 1) and got["6"] == (None, 2)
    none = scorer.ranked(scorer.score(new.drop("label").limit(0), str(tmp_path / "scorer")), str(tmp_path / "none"))
    assert none.count() == 0


def test_term_weights(spark, data_dir):
    records = tables.records(spark, data_dir)
    phrases = TX.technical_phrases(records).collect()
    clean = TX.strip_identifiers(records).collect()
    documents = []
    for p, c in zip(phrases, clean):
        assert p["cve_id"] == c["cve_id"]
        words = re.findall(r"(?<!\w)[a-z]+(?!\w)", c["clean_text"])
        documents.append((p["cve_id"], Counter(p["phrases"] + [w for w in words if w in TX.SHORT_TERMS or len(w) > 3 and w not in TX.PLAIN_WORDS])))
    df = Counter(t for _, terms in documents for t in terms)
    want = []
    for cve_id, terms in documents:
        raw = {t: tf * (1 + math.log((1 + len(documents)) / (1 + df[t]))) for t, tf in terms.items()}
        length = math.sqrt(sum(w * w for w in raw.values()))
        want += [(cve_id, t, terms[t], w / length) for t, w in raw.items()]
    got = sorted(map(tuple, text.tfidf_weights(spark, data_dir).collect()))
    assert len(got) == len(want) > 0
    for g, w in zip(got, sorted(want)):
        assert g[:3] == w[:3] and g[3] == pytest.approx(w[3])
