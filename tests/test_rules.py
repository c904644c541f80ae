"""Rule tagging on small hand-built rows, odd ones included. All ids, texts and
links below are made up for the test."""

from __future__ import annotations

from vulnframe.operators import classify as C
from vulnframe.operators import cube

REC = "cve_id string, year int, description string, description_html string, reference_urls string, cvss_base_score string"
KEV = "cve_id string, date_added string, known_ransomware_campaign_use string"


def _records(spark):
    return spark.createDataFrame(
        [
            ("CVE-2024-0001", 2024, "An exploitable overflow.", "", "", "5.0"),            # keyword by substring
            ("cve-2024-0002 ", 2024, None, None, "https://a.test/x|https://jvn.example.test/y", " 9.0 "),  # japan via 2nd URL, padded score
            ("CVE-2024-0003", 2024, "Nothing here.", "See JPCERT note", "", "n/a"),         # japan via html, junk score
            ("CVE-2024-0004", 2024, "Plain text.", "", "", "abc"),                          # not exploited
            ("   ", 2024, "exploit", "", "", "10"),                                         # blank id: dropped
            (None, None, "exploit", "", "", "10"),                                          # null id: dropped
            ("CVE-2024-0004", 2024, "Plain text.", "", "", "abc"),                          # repeated row: kept
            ("CVE-2023-0005", 2023, "In the Wild use", "", "", "8.9"),                      # keyword, case-insensitive
        ],
        REC,
    )


def _kev(spark):
    return spark.createDataFrame(
        [("\tCVE-2024-0004 ", "2024-05-01", "Known"), ("cve-2024-0004", "2023-01-02", "Unknown"), ("", "2024-01-01", "Known"),
         (None, "2024-01-01", "Unknown"), ("CVE-2099-9999", "bad", "known")],
        KEV,
    )


def test_classify_rules(spark):
    out = {
        (r["id"], i): r
        for i, r in enumerate(C.classify_records(_records(spark), _kev(spark)).orderBy("id", "year").collect())
    }
    rows = sorted(out.values(), key=lambda r: r["id"])
    assert [r["id"] for r in rows] == ["CVE-2023-0005", "CVE-2024-0001", "CVE-2024-0002", "CVE-2024-0003",
                                       "CVE-2024-0004", "CVE-2024-0004"]
    by = {r["id"]: r for r in rows}
    assert by["CVE-2024-0001"]["indicators"] == ["description_keyword"]
    assert by["CVE-2024-0001"]["status"] == "has_indicators" and by["CVE-2024-0001"]["label"] == 1
    assert by["CVE-2024-0002"]["segment"] == "japan" and by["CVE-2024-0002"]["indicators"] == ["high_cvss"]
    assert by["CVE-2024-0002"]["cve_id"] == "cve-2024-0002 "
    assert by["CVE-2024-0003"]["segment"] == "japan" and by["CVE-2024-0003"]["status"] == "not_exploited"
    assert by["CVE-2024-0004"]["in_list"] and by["CVE-2024-0004"]["status"] == "exploited_kev"
    assert by["CVE-2024-0004"]["indicators"] == []
    assert by["CVE-2023-0005"]["indicators"] == ["description_keyword"]


def test_cube_totals_and_zero_cells(spark):
    c = cube.status_cube(C.classify_records(_records(spark), _kev(spark)))
    rows = {(r["segment"], r["status"]): (r["records"], r["pct"]) for r in c.collect()}
    assert len(rows) == 9
    assert rows[("all", "total")] == (6, 100.0)
    assert rows[("japan", "exploited_kev")] == (0, 0.0)
    six = sum(v[0] for k, v in rows.items() if k[1] != "total")
    assert six == rows[("all", "total")][0]
    assert rows[("japan", "total")] == (2, 100.0)
    assert rows[("japan", "not_exploited")] == (1, 50.0)


def test_list_cleaning(spark):
    clean = {r["id"]: r for r in C.kev_list_clean(_kev(spark)).collect()}
    assert set(clean) == {"CVE-2024-0004", "CVE-2099-9999"}
    assert clean["CVE-2024-0004"]["entries"] == 2
    assert str(clean["CVE-2024-0004"]["first_added"]) == "2023-01-02"
    assert clean["CVE-2024-0004"]["ransomware"] is True
    assert clean["CVE-2099-9999"]["first_added"] is None and clean["CVE-2099-9999"]["ransomware"] is True
    unlisted = C.unlisted_kev_entries(_records(spark), _kev(spark)).collect()
    assert [(r["id"], r["entries"]) for r in unlisted] == [("CVE-2099-9999", 1)]
