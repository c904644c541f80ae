"""Reports and terms on small rows made up for the test, with the values worked out by hand."""

from __future__ import annotations

import math

from vulnframe.operators import evaluate, ingest, profile, text


def rows(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_threshold_sweep(spark):
    data = [(1, "a", "japan", "m", 1, 0.9), (1, "b", "japan", "m", 0, 0.9), (1, "c", "japan", "m", 1, 0.2),
            (1, "c", "japan", "m", 1, 0.2), (1, "d", "japan", "m", 0, -0.0), (1, "e", "japan", "m", 0, 0.0),
            (1, "f", "japan", "m", 0, float("nan"))]
    df = spark.createDataFrame(data, "run_id long, cve_id string, segment string, model string, label int, score double")
    got = {r["threshold"]: (r["tp"], r["fp"], r["fn"]) for r in evaluate.threshold_sweep(df).collect()}
    assert got == {0.9: (1, 1, 1), 0.2: (2, 1, 0), 0.0: (2, 3, 0)}


def test_vendor_year_trend(spark):
    data = [("acme", "japan", 2024, 1), ("acme", "japan", 2024, 0), (None, "japan", 2024, 1), ("n/a", "non_japan", 2023, 0),
            ("acme", "japan", None, 1), ("Acme", "japan", 2024, 0)]
    got = rows(profile.vendor_year_trend(spark.createDataFrame(data, "vendor string, segment string, year int, label int")), "vendor", "segment")
    assert {k: r["vendor_rank"] for k, r in got.items()} == {
        ("Unknown", "japan"): 1, ("Unknown", "non_japan"): 1, ("acme", "japan"): 2, ("Acme", "japan"): 3}
    assert got["acme", "japan"]["rate"] == 0.5 and got["acme", "japan"]["contribution"] == 0.25


def test_assigner_profile(spark):
    data = [("o1", "zeta", "japan", 1), ("o1", "alpha", "non_japan", 0), ("o1", "n/a", "non_japan", 0), ("", "x", "japan", 1)]
    df = spark.createDataFrame(data, "assigner_org_id string, assigner_short_name string, segment string, label int")
    got = rows(profile.assigner_profile(df), "assigner_org_id")
    assert got["o1",]["short_name"] == "alpha" and got["o1",]["records"] == 3 and got["o1",]["japan_records"] == 1
    assert got["Unknown",]["short_name"] is None and got["Unknown",]["rate"] == 1.0


def test_list_lag_days(spark):
    current = spark.createDataFrame(
        [("A", "japan", "2024-01-01T23:00:00Z"), ("B", "japan", "2024-01-10"), ("C", "japan", "bad"), ("D", "japan", "2024-01-01")],
        "id string, segment string, date_published string")
    listed = spark.sql("select * from values ('A', date'2024-01-03'), ('B', date'2024-01-09'), ('C', date'2024-01-09') t(id, first_added)")
    (r,) = profile.list_lag_days(current, listed).collect()
    assert tuple(r) == ("japan", 3, 2, 1, -1, 0.5, 0.5, 2)


def test_terms_are_all_kept_and_numbered_in_order(spark):
    words = [f"t{i:05d}" for i in range(6000)]
    df = spark.createDataFrame([(words,), (["t00001", "zz", "zz"],), ([],)], "tokens array<string>")
    got = text.tfidf_terms(df).orderBy("term_index").collect()
    assert [r["term"] for r in got] == [*words, "zz"] and [r["term_index"] for r in got] == list(range(6001))
    assert got[1]["doc_freq"] == 2 and math.isclose(got[1]["idf"], math.log(4 / 3) + 1)


def test_tokens_leave_stop_words_and_addresses_out(spark):
    df = spark.createDataFrame([("CVE-2024-1", "The SQL injection in CVE-2024-1 lets root@x.test read it, see https://a.test/b")], "cve_id string, description string")
    assert text.english_tokens(df).first()["tokens"] == ["sql", "sql", "injection", "lets", "read", "see"]


def test_small_distinct_counts_are_exact(spark):
    df = spark.range(97).selectExpr("concat('CVE-', id) cve_id", "2024 year", "concat('v', id) vendor", "concat('p', id % 40) product")
    assert tuple(profile.approx_distinct_counts(df).first()) == (2024, 97, 40)


def test_first_revision_of_two_at_one_time_is_the_greatest_body(spark):
    body = '{"cveMetadata":{"cveId":"CVE-2024-1"},"containers":{"cna":{"metrics":[{"format":"CVSS","cvssV3_1":{"baseScore":%s}}]}}}'
    df = spark.createDataFrame([("p", body % "5.0"), ("p", body % "7.0")], "path string, body string").selectExpr(
        "path", "timestamp'2024-01-01 00:00:00' modified", "body")
    assert float(ingest.advisory_revisions(df).first()["first_score"]) == 7.0
