"""Year folders, CSV files and structured features on small inputs made up for the test."""

from __future__ import annotations

import math
from collections import Counter

from vulnframe.operators import features, ingest
from vulnframe.plans import advisories
from vulnframe.plans import ingest as jobs
from vulnframe.sources import tables
from vulnframe.sources.csv_files import read_csv, write_csv
from vulnframe.sources.year_folders import advisory_documents

DOCUMENT = '{"cveMetadata": {"cveId": "CVE-2022-1", "state": "%s"}, "containers": {"cna": {"title": "t"}}}'


def test_year_folders(spark, tmp_path):
    files = {
        "cves/2022/0xxx/a b+c%20.json": DOCUMENT % "PUBLISHED", "cves/2022/pretty.json": (DOCUMENT % "PUBLISHED").replace(" ", "\n "),
        "cves/2022/rejected.json": DOCUMENT % "REJECTED", "cves/2023/empty.json": "", "cves/2023/cut.json": '{"cveMetadata": {',
        "cves/2023/notes.txt": "x", "cves/1999/old.json": DOCUMENT % "PUBLISHED", "cves/other/x.json": DOCUMENT % "PUBLISHED",
    }
    for name, body in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(body)
    (tmp_path / "in/cves/2023/latin.json").write_bytes(b'{"a": "\xe9"}')
    out = jobs.year_folder_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    flat = spark.read.parquet(out["flat"]).collect()
    assert {r["path"] for r in flat} == {"cves/2022/0xxx/a b+c%20.json", "cves/2022/pretty.json"}
    assert {(r["cve_id"], r["title"]) for r in flat} == {("CVE-2022-1", "t")}
    unreadable = {r["path"] for r in spark.read.parquet(out["unreadable"]).collect()}
    assert unreadable == {"cves/2023/empty.json", "cves/2023/cut.json", "cves/2023/latin.json"}
    assert dict(map(tuple, spark.read.parquet(out["outcomes"]).collect())) == {"ok": 2, "filtered": 1, "error": 3}
    assert jobs.extract_year_folders(spark, str(tmp_path / "in"), "all").count() == 3
    assert jobs.extract_year_folders(spark, str(tmp_path / "in"), [1980]).count() == 0


def test_names_of_files_stay_in_the_tasks(spark, tmp_path):
    """Neither the list of files nor a table of their names is made on the driver."""
    for i in range(40):
        folder = tmp_path / f"cves/2022/{i}xxx"
        folder.mkdir(parents=True)
        (folder / f"{i}.json").write_text(DOCUMENT % "PUBLISHED")
    found = advisory_documents(spark, str(tmp_path))
    assert found.inputFiles() == []
    assert {r["path"] for r in found.collect()} == {f"cves/2022/{i}xxx/{i}.json" for i in range(40)}


def test_only_a_single_json_object_is_a_document(spark):
    bodies = {
        '{"a": 1}': True, ' {"a": 1}\n': True, '{"containers": {"cna": {"affected": [{"versions": "n/a"}]}}}': True,
        '{"a": 1} trailing': False, '{"a": 1}{"b": 2}': False, '{"a": 1}, {"b": 2}': False, "{'a': 1}": False, "[1]": False, "": False,
    }
    df = spark.createDataFrame([(b, b) for b in bodies], "path string, body string").selectExpr("path", "timestamp'2024-01-01' modified", "body")
    bad = {r["path"] for r in ingest.quarantine_bad_files(df).collect()}
    assert bad == {b for b, good in bodies.items() if not good}


def test_csv_changes_no_value(spark, tmp_path):
    texts = ['a,b', '"', '""x"', "line\nbreak", "dos\r\nbreak", "old\rbreak", "back\\slash\\", '\\"', "  outer \t", "n/a", "null", "10.0 ",
             "日本語 🎌", "#x", "x" * 10_000_000, "\n", " ", "'"]
    table = spark.createDataFrame([(t, i, t) for i, t in enumerate(texts)] + [(None, None, ""), (None, None, None)], "a string, n int, b string")
    write_csv(table, str(tmp_path / "t"))
    back = [tuple(r) for r in read_csv(spark, str(tmp_path / "t"), table.schema).collect()]
    assert Counter(back) == Counter([(t, i, t) for i, t in enumerate(texts)] + [(None, None, None)] * 2)


def test_flat_table_survives_csv(spark, data_dir):
    got = advisories.flat_table_csv(spark, data_dir)
    want = tables.records(spark, data_dir)
    assert got.columns == want.columns
    assert Counter(map(tuple, got.collect())) == Counter(tuple(None if v == "" else v for v in r) for r in want.collect())


def test_structured_features(spark):
    columns = ("cve_id string, vendor string, product string, base_severity string, year int, cvss_base_score string, "
               "reference_count int, has_metrics int, has_affected int, has_references int")
    df = spark.createDataFrame([
        ("A", "a[1]", "p", "HIGH", 2023, "9.0", 1, 1, 1, 1), ("B", "b<2>", "p", None, 2024, "1e999", 3, 1, 1, 0),
        ("C", None, "p", "HIGH", None, "abc", None, 1, 0, 0), (" ", "z", "z", "z", 2020, "1", 1, 1, 1, 1)], columns)
    rows = features.structured_features(df).collect()
    got = {(r["cve_id"], r["feature"]): r["value"] for r in rows}
    marks = {k for k in got if k[1] not in features.STRUCTURED_NUMBERS}
    assert marks == {("B", "vendor_b_2_"), ("B", "severity_Unknown"), ("B", "year_2024")} | ({("A", "vendor_a_1_"), ("B", "vendor_b_2_")})
    assert len(rows) == len(got) == len(marks) + 18 and all(math.isfinite(v) for v in got.values())
    assert math.isclose(got["A", "cvss_score"], math.sqrt(2)) and got["A", "has_metrics"] == 0
    assert not any(r["feature"].startswith("year_") for r in features.structured_features(df, year_features=False).collect())
