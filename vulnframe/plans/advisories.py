"""Jobs over the flat advisory snapshot and the known-exploited list.

Each public function takes ``(spark, data_dir)`` - the folder holding the
Parquet tables - and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnframe.operators import classify as C
from vulnframe.operators import cube, profile
from vulnframe.operators import records as R
from vulnframe.plans.storage import read_latest, write_version
from vulnframe.session import shared_dir, work_dir
from vulnframe.sources import tables
from vulnframe.sources.csv_files import read_csv, write_csv

CLASSIFIED_COLUMNS = ["cve_id", "id", "year", "segment", "in_list", "indicators", "status", "label"]


def classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.classify_records(tables.records(spark, data_dir), tables.known_exploited(spark, data_dir))


def classification_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Classify the flat snapshot once and write every report from that one result:
    classified rows partitioned by segment, the segment-status cube, the per-year
    cube (long and wide) and the nested summary document. Returns the written paths.

    The reports read the written classified table back, which cuts the lineage so
    a lost executor re-reads Parquet instead of re-running the classification.
    """
    out = out_dir or work_dir(spark, "classification")
    paths = {
        "classified": f"{out}/classified",
        "status_cube": f"{out}/status_cube",
        "status_by_year": f"{out}/status_by_year",
        "status_by_year_wide": f"{out}/status_by_year_wide",
        "summary": f"{out}/summary",
    }
    classified(spark, data_dir).write.partitionBy("segment").parquet(paths["classified"])
    rows = spark.read.parquet(paths["classified"])
    cube.status_cube(rows).coalesce(1).write.parquet(paths["status_cube"])
    cube.status_by_year(rows).coalesce(1).write.parquet(paths["status_by_year"])
    cube.status_by_year_wide(rows).coalesce(1).write.parquet(paths["status_by_year_wide"])
    cube.status_summary_document(rows).coalesce(1).write.text(paths["summary"])
    return paths


def classify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified advisories, produced by the classification job (which also writes
    the cubes and the summary document) and read back from its output."""
    paths = classification_job(spark, data_dir)
    return spark.read.parquet(paths["classified"]).select(*CLASSIFIED_COLUMNS)


def segment_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.segment_tag(tables.records(spark, data_dir))


def fired_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.fired_rules(tables.records(spark, data_dir))


def status_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.status_cube(classified(spark, data_dir))


def status_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.status_by_year(classified(spark, data_dir))


def status_by_year_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.status_by_year_wide(classified(spark, data_dir))


def status_summary_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.status_summary_document(classified(spark, data_dir))


def segment_label_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.segment_label_rate(classified(spark, data_dir))


def kev_list_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.kev_list_clean(tables.known_exploited(spark, data_dir))


def listed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.listed_records(tables.records(spark, data_dir), tables.known_exploited(spark, data_dir))


def unlisted_kev_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.unlisted_kev_entries(tables.records(spark, data_dir), tables.known_exploited(spark, data_dir))




NORMALIZED_COLUMNS = [
    "cve_id", "year", "vendor", "product", "cwe_ids", "reference_urls", "reference_tags",
    "cvss_score", "published", "base_severity", "attack_vector",
]


def normalize_flat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.normalize_flat_records(tables.records(spark, data_dir)).select(*NORMALIZED_COLUMNS)


def current_records_job(spark: SparkSession, data_dir: str, table: str | None = None) -> str:
    """Build the current table from the snapshot and merge it into the existing
    current table at ``table`` (a new version is written; the newest one is read).
    Rerunning with the same input yields the same rows."""
    table = table or f"{shared_dir(spark)}/vulnframe/tables/current_records"
    fresh = R.current_records(tables.records(spark, data_dir))
    existing = read_latest(spark, table)
    merged = fresh if existing is None else R.merge_current(existing, fresh)
    return write_version(merged, table)


def current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per advisory id, carrying all 49 source columns. Runs the
    merge job into a fresh table of this run and reads the result back."""
    path = current_records_job(spark, data_dir, table=work_dir(spark, "current_records"))
    return spark.read.parquet(path)


def flat_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat table handed on as CSV files, and loaded again from them."""
    table, path = tables.records(spark, data_dir), f"{work_dir(spark, 'flat_csv')}/advisories"
    write_csv(table, path)
    return read_csv(spark, path, table.schema)


def vendor_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a few vendors drive the gap between the segments' positive rates."""
    recs, kev = tables.records(spark, data_dir), tables.known_exploited(spark, data_dir)
    return profile.vendor_year_trend(C.classify_with(recs, kev, ["year", "vendor"]))


def assigner_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each assigning organisation published, and how much of it is positive."""
    recs, kev = tables.records(spark, data_dir), tables.known_exploited(spark, data_dir)
    return profile.assigner_profile(C.classify_with(recs, kev, ["assigner_org_id", "assigner_short_name"]))


def list_lag_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long advisories of each segment take to reach the known-exploited list."""
    current = C.with_segment(R.current_records(tables.records(spark, data_dir)))
    return profile.list_lag_days(current, kev_list_clean(spark, data_dir))


# Reference SQL (DuckDB dialect, tables registered as views under their own
# names) that states what the queries above return; the tests compare them.

TRIM_ID_SQL = "upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

CLASSIFIED_WIDE_SQL = f"""
WITH kev AS (
  SELECT DISTINCT {TRIM_ID_SQL.format(c='cve_id')} AS id FROM known_exploited
  WHERE cve_id IS NOT NULL AND {TRIM_ID_SQL.format(c='cve_id')} <> ''
), tagged AS (
  SELECT *, {TRIM_ID_SQL.format(c='cve_id')} AS id,
    CASE WHEN coalesce(contains(lower(description), 'jvn') OR contains(lower(description), 'jvnv')
                       OR contains(lower(description), 'jvndb') OR contains(lower(description), 'jpcert'), false)
           OR coalesce(contains(lower(description_html), 'jvn') OR contains(lower(description_html), 'jvnv')
                       OR contains(lower(description_html), 'jvndb') OR contains(lower(description_html), 'jpcert'), false)
           OR coalesce(len(list_filter(string_split(reference_urls, '|'),
                 lambda u: contains(lower(u), 'jvn') OR contains(lower(u), 'jvnv')
                      OR contains(lower(u), 'jvndb') OR contains(lower(u), 'jpcert'))) > 0, false)
         THEN 'japan' ELSE 'non_japan' END AS segment,
    coalesce(contains(lower(description), 'exploit') OR contains(lower(description), 'exploited')
             OR contains(lower(description), 'active exploitation') OR contains(lower(description), 'in the wild'),
             false) AS kw,
    CASE WHEN regexp_full_match(regexp_replace(cvss_base_score, '^\\s+|\\s+$', '', 'g'),
                                '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
         THEN TRY_CAST(regexp_replace(cvss_base_score, '^\\s+|\\s+$', '', 'g') AS DOUBLE) >= 9.0
         ELSE false END AS high
  FROM advisory_records
  WHERE cve_id IS NOT NULL AND regexp_replace(cve_id, '^\\s+|\\s+$', '', 'g') <> ''
)
SELECT t.* EXCLUDE (kw, high), (k.id IS NOT NULL) AS in_list,
  list_filter([CASE WHEN t.kw THEN 'description_keyword' END, CASE WHEN t.high THEN 'high_cvss' END],
              lambda x: x IS NOT NULL) AS indicators,
  CASE WHEN k.id IS NOT NULL THEN 'exploited_kev' WHEN t.kw OR t.high THEN 'has_indicators'
       ELSE 'not_exploited' END AS status,
  CASE WHEN k.id IS NULL AND NOT t.kw AND NOT coalesce(t.high, false) THEN 0 ELSE 1 END AS label
FROM tagged t LEFT JOIN kev k ON t.id = k.id
"""

CLASSIFIED_RECORDS_SQL = f"""
SELECT cve_id, id, year, segment, in_list, indicators, status, label FROM ({CLASSIFIED_WIDE_SQL})
"""

STATUS_CUBE_SQL = f"""
WITH c AS ({CLASSIFIED_RECORDS_SQL}),
pairs AS (
  SELECT s.segment, t.status FROM (VALUES ('japan'), ('non_japan')) s(segment),
    (VALUES ('exploited_kev'), ('has_indicators'), ('not_exploited')) t(status)
),
six AS (
  SELECT p.segment, p.status, count(c.id) AS records
  FROM pairs p LEFT JOIN c ON c.segment = p.segment AND c.status = p.status
  GROUP BY p.segment, p.status
),
seg AS (SELECT segment, 'total' AS status, sum(records) AS records FROM six GROUP BY segment),
grand AS (SELECT 'all' AS segment, 'total' AS status, sum(records) AS records FROM six),
allrows AS (SELECT * FROM six UNION ALL SELECT * FROM seg UNION ALL SELECT * FROM grand)
SELECT a.segment, a.status, CAST(a.records AS BIGINT) AS records,
  CASE WHEN d.records = 0 THEN 0.0 ELSE 100.0 * a.records / d.records END AS pct
FROM allrows a JOIN (SELECT segment, records FROM seg UNION ALL SELECT segment, records FROM grand) d
  ON a.segment = d.segment
"""

SEGMENT_LABEL_RATE_SQL = f"""
WITH c AS ({CLASSIFIED_RECORDS_SQL})
SELECT segment, count(*) AS records, CAST(sum(label) AS BIGINT) AS positives,
  sum(label) / count(*) AS rate
FROM c GROUP BY segment
"""

KEV_LIST_CLEAN_SQL = f"""
SELECT {TRIM_ID_SQL.format(c='cve_id')} AS id, count(*) AS entries,
  min(CAST(try_strptime(regexp_replace(date_added, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d') AS DATE)) AS first_added,
  coalesce(bool_or(lower(known_ransomware_campaign_use) = 'known'), false) AS ransomware
FROM known_exploited
WHERE cve_id IS NOT NULL AND {TRIM_ID_SQL.format(c='cve_id')} <> ''
GROUP BY 1
"""

LISTED_RECORDS_SQL = f"""
WITH k AS ({KEV_LIST_CLEAN_SQL})
SELECT r.cve_id, {TRIM_ID_SQL.format(c='r.cve_id')} AS id, r.year, r.vendor, r.product, k.first_added
FROM advisory_records r JOIN k ON {TRIM_ID_SQL.format(c='r.cve_id')} = k.id
"""

UNLISTED_KEV_ENTRIES_SQL = f"""
WITH k AS ({KEV_LIST_CLEAN_SQL})
SELECT k.id, k.entries FROM k
WHERE k.id NOT IN (SELECT {TRIM_ID_SQL.format(c='cve_id')} FROM advisory_records WHERE cve_id IS NOT NULL)
"""

STATUS_BY_YEAR_SQL = f"""
WITH c AS (SELECT * FROM ({CLASSIFIED_RECORDS_SQL}) WHERE year IS NOT NULL),
pairs AS (
  SELECT y.year, s.segment, t.status FROM (SELECT DISTINCT year FROM c) y,
    (VALUES ('japan'), ('non_japan')) s(segment),
    (VALUES ('exploited_kev'), ('has_indicators'), ('not_exploited')) t(status)
),
six AS (
  SELECT p.year, p.segment, p.status, count(c.id) AS records
  FROM pairs p LEFT JOIN c ON c.year = p.year AND c.segment = p.segment AND c.status = p.status
  GROUP BY p.year, p.segment, p.status
)
SELECT year, segment, status, records,
  CASE WHEN sum(records) OVER (PARTITION BY year, segment) = 0 THEN 0.0
       ELSE 100.0 * records / sum(records) OVER (PARTITION BY year, segment) END AS pct
FROM six
UNION ALL
SELECT year, 'all', 'total', CAST(sum(records) AS BIGINT), 100.0 FROM six GROUP BY year
"""

STATUS_BY_YEAR_WIDE_SQL = f"""
WITH c AS (SELECT * FROM ({CLASSIFIED_RECORDS_SQL}) WHERE year IS NOT NULL),
w AS (
  SELECT year,
    count(*) FILTER (WHERE segment = 'japan' AND status = 'exploited_kev') AS japan_exploited_kev,
    count(*) FILTER (WHERE segment = 'japan' AND status = 'has_indicators') AS japan_has_indicators,
    count(*) FILTER (WHERE segment = 'japan' AND status = 'not_exploited') AS japan_not_exploited,
    count(*) FILTER (WHERE segment = 'non_japan' AND status = 'exploited_kev') AS non_japan_exploited_kev,
    count(*) FILTER (WHERE segment = 'non_japan' AND status = 'has_indicators') AS non_japan_has_indicators,
    count(*) FILTER (WHERE segment = 'non_japan' AND status = 'not_exploited') AS non_japan_not_exploited
  FROM c GROUP BY year
)
SELECT *, japan_exploited_kev + japan_has_indicators + japan_not_exploited AS japan_total,
  non_japan_exploited_kev + non_japan_has_indicators + non_japan_not_exploited AS non_japan_total,
  japan_exploited_kev + japan_has_indicators + japan_not_exploited
    + non_japan_exploited_kev + non_japan_has_indicators + non_japan_not_exploited AS total,
  100.0 * (japan_exploited_kev + japan_has_indicators + japan_not_exploited)
    / (japan_exploited_kev + japan_has_indicators + japan_not_exploited
       + non_japan_exploited_kev + non_japan_has_indicators + non_japan_not_exploited) AS japan_pct
FROM w
"""


def _segment_match_sql(c: str) -> str:
    return (f"coalesce(contains(lower({c}), 'jvn') OR contains(lower({c}), 'jvnv') "
            f"OR contains(lower({c}), 'jvndb') OR contains(lower({c}), 'jpcert'), false)")


# Rows with a non-blank identifier, the input of the per-advisory queries.
KEPT_RECORDS_SQL = """
SELECT * FROM advisory_records
WHERE cve_id IS NOT NULL AND regexp_replace(cve_id, '^\\s+|\\s+$', '', 'g') <> ''
"""

SEGMENT_TAG_SQL = f"""
WITH s AS (
  SELECT cve_id, CASE
      WHEN {_segment_match_sql('description')} THEN 'description'
      WHEN {_segment_match_sql('description_html')} THEN 'html'
      WHEN coalesce(len(list_filter(string_split(reference_urls, '|'), lambda u: {_segment_match_sql('u')})) > 0, false)
        THEN 'reference'
    END AS source
  FROM ({KEPT_RECORDS_SQL})
)
SELECT cve_id, CASE WHEN source IS NULL THEN 'non_japan' ELSE 'japan' END AS segment, source FROM s
"""

FIRED_RULES_SQL = f"""
WITH f AS (
  SELECT cve_id,
    coalesce(contains(lower(description), 'exploit') OR contains(lower(description), 'exploited')
             OR contains(lower(description), 'active exploitation') OR contains(lower(description), 'in the wild'),
             false) AS description_keyword,
    coalesce(CASE WHEN regexp_full_match(regexp_replace(cvss_base_score, '^\\s+|\\s+$', '', 'g'),
                                         '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
                  THEN TRY_CAST(regexp_replace(cvss_base_score, '^\\s+|\\s+$', '', 'g') AS DOUBLE) >= 9.0 END,
             false) AS high_cvss
  FROM ({KEPT_RECORDS_SQL})
)
SELECT cve_id, description_keyword, high_cvss,
  list_filter([CASE WHEN description_keyword THEN 'description_keyword' END, CASE WHEN high_cvss THEN 'high_cvss' END],
              lambda x: x IS NOT NULL) AS indicators,
  description_keyword OR high_cvss AS has_indicators
FROM f
"""


def _missing_null_sql(c: str) -> str:
    return f"CASE WHEN {c} IN ('', 'n/a', 'N/A', 'NA', 'None', 'null') THEN NULL ELSE {c} END"


def _packed_sql(c: str) -> str:
    parts = f"list_filter(string_split({_missing_null_sql(c)}, '|'), lambda x: x <> '')"
    return f"CASE WHEN len({parts}) > 0 THEN {parts} END"


NORMALIZE_FLAT_RECORDS_SQL = f"""
SELECT {_missing_null_sql('cve_id')} AS cve_id, year, {_missing_null_sql('vendor')} AS vendor,
  {_missing_null_sql('product')} AS product, {_packed_sql('cwe_ids')} AS cwe_ids,
  {_packed_sql('reference_urls')} AS reference_urls, {_packed_sql('reference_tags')} AS reference_tags,
  CASE WHEN regexp_full_match(regexp_replace(cvss_base_score, '^\\s+|\\s+$', '', 'g'),
                              '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
       THEN TRY_CAST(regexp_replace(cvss_base_score, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS cvss_score,
  TRY_CAST(regexp_replace(regexp_replace(date_published, '^\\s+|\\s+$', '', 'g'), '(Z|[+-]\\d{{2}}:?\\d{{2}})$', '')
           AS TIMESTAMP) AS published,
  {_missing_null_sql('base_severity')} AS base_severity, {_missing_null_sql('attack_vector')} AS attack_vector
FROM advisory_records
"""
