"""Feature-engineering and profiling jobs over the flat advisory snapshot.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnframe.functions.columns import to_number
from vulnframe.operators import classify as C
from vulnframe.operators import features as X
from vulnframe.operators import profile as P
from vulnframe.plans.advisories import CLASSIFIED_WIDE_SQL, KEPT_RECORDS_SQL
from vulnframe.session import work_dir
from vulnframe.sources import tables

PROFILE_COLUMNS = ["cve_id", "year", "vendor", "product", "attack_vector", "base_severity",
                   "assigner_short_name", "cvss_base_score"]


def classified_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified rows carrying the attributes the profiles group by."""
    return C.classify(tables.records(spark, data_dir), tables.known_exploited(spark, data_dir), keep=PROFILE_COLUMNS)


# ---- profiles -------------------------------------------------------------

def rate_by_dimension(spark: SparkSession, data_dir: str, dim: str = "vendor") -> DataFrame:
    return P.rate_by_dimension(classified_profile(spark, data_dir), dim)


def top_values(spark: SparkSession, data_dir: str, col: str = "vendor", n: int = 10) -> DataFrame:
    return P.top_values(classified_profile(spark, data_dir), col, n)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.distinct_counts(classified_profile(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_distinct_counts(tables.records(spark, data_dir))


def vendor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.vendor_coverage(classified_profile(spark, data_dir))


def diversity_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.diversity_completeness(classified_profile(spark, data_dir))


def vendor_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.vendor_product_report(classified_profile(spark, data_dir))


def score_median_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.score_median_by_year(tables.records(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = tables.records(spark, data_dir)
    tagged = C.keep_nonblank_ids(recs).select(
        F.when(C.segment_source(recs).isNotNull(), "japan").otherwise("non_japan").alias("segment"),
        to_number(F.col("cvss_base_score")).alias("score"),
    )
    return P.approx_score_quantiles(tagged)


def top_cwe_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.top_cwe_tokens(tables.records(spark, data_dir))


def contingency_by_label(spark: SparkSession, data_dir: str, col: str = "base_severity") -> DataFrame:
    return P.contingency_by_label(classified_profile(spark, data_dir), col)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.score_histogram(classified_profile(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.dataset_summary(tables.records(spark, data_dir))


# ---- features -------------------------------------------------------------

def vendor_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.popularity(tables.records(spark, data_dir), "vendor")


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.popularity(tables.records(spark, data_dir), "product")


def onehot_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.onehot_long(tables.records(spark, data_dir))


def multihot_top_cwe(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.multihot_top_cwe(tables.records(spark, data_dir))


def impute_median_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.impute_median_score(tables.records(spark, data_dir))


def standardize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.standardize_numeric(tables.records(spark, data_dir))


def ordinal_cvss_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.ordinal_cvss_scores(tables.records(spark, data_dir))


def structured_features(spark: SparkSession, data_dir: str, year_features: bool = True) -> DataFrame:
    """Model input without text features, in long form."""
    return X.structured_features(tables.records(spark, data_dir), year_features)


def days_since_published(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.days_since_published(tables.records(spark, data_dir))


def classified_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct advisory rows keyed by record, with their classification."""
    rows = X.model_rows(tables.records(spark, data_dir))
    return C.classify(rows, tables.known_exploited(spark, data_dir), keep=["record"] + tables.records(spark, data_dir).columns)


def written_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``classified_model_rows`` written once as Parquet under the shared folder and
    read back. The feature matrix reads these rows in about ten branches; reading
    a written table lets each branch prune to its own columns instead of
    re-running the scan, de-duplication and list join, and cuts the lineage."""
    path = f"{work_dir(spark, 'model_rows')}/rows"
    classified_model_rows(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def feature_matrix_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """(record, segment, label, feature, value, group) for every classified advisory."""
    rows = written_model_rows(spark, data_dir)
    long = X.feature_matrix_long(rows)
    return long.join(rows.select("record", "segment", "label"), "record").select(
        "record", "segment", "label", "feature", "value", "group"
    )


def feature_phase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.feature_phase_counts(X.feature_matrix_long(written_model_rows(spark, data_dir)))


# Reference SQL (DuckDB dialect) for the query above of the same name.
TOP_CWE_TOKENS_SQL = """
WITH parts AS (
  SELECT regexp_replace(unnest(string_split(coalesce(cwe_ids, ''), '|')), '^\\s+|\\s+$', '', 'g') AS cwe_id
  FROM advisory_records
  WHERE cve_id IS NOT NULL AND regexp_replace(cve_id, '^\\s+|\\s+$', '', 'g') <> ''
),
c AS (SELECT cwe_id, count(*) AS occurrences FROM parts WHERE cwe_id <> '' GROUP BY cwe_id)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, cwe_id) AS INTEGER) AS rank, cwe_id, occurrences
FROM c ORDER BY occurrences DESC, cwe_id LIMIT 20
"""


SCORE_MEDIAN_BY_YEAR_SQL = f"""
WITH s AS (
  SELECT year, CASE WHEN regexp_full_match(regexp_replace(cvss_base_score, '^\\s+|\\s+$', '', 'g'),
                                           '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
                    THEN TRY_CAST(regexp_replace(cvss_base_score, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS score
  FROM ({KEPT_RECORDS_SQL})
)
SELECT 'year' AS scope, year, count(score) AS scored, median(score) AS median FROM s GROUP BY year
UNION ALL
SELECT 'all', NULL, count(score), median(score) FROM s
"""

VENDOR_POPULARITY_SQL = f"""
WITH v AS (
  SELECT cve_id, CASE WHEN vendor IS NULL OR vendor IN ('', 'n/a', 'N/A', 'NA', 'None', 'null') THEN 'Unknown'
                      ELSE vendor END AS vendor_filled
  FROM ({KEPT_RECORDS_SQL})
)
SELECT cve_id, vendor_filled, count(*) OVER (PARTITION BY vendor_filled) AS vendor_popularity FROM v
"""

MISSING_SQL = "('', 'n/a', 'N/A', 'NA', 'None', 'null')"

RATE_BY_DIMENSION_SQL = f"""
WITH c AS (SELECT CASE WHEN vendor IN {MISSING_SQL} THEN NULL ELSE vendor END AS value, label FROM ({CLASSIFIED_WIDE_SQL}))
SELECT 'vendor' AS dim, value, count(*) AS total, CAST(sum(label) AS BIGINT) AS positives, sum(label) / count(*) AS rate
FROM c WHERE value IS NOT NULL GROUP BY value
"""

TOP_VALUES_SQL = f"""
WITH c AS (
  SELECT CASE WHEN vendor IS NULL OR vendor IN {MISSING_SQL} THEN 'Unknown' ELSE vendor END AS value
  FROM ({CLASSIFIED_WIDE_SQL}) WHERE label = 1
),
g AS (SELECT value, count(*) AS records FROM c GROUP BY value)
SELECT CAST(row_number() OVER (ORDER BY records DESC, value) AS INTEGER) AS rank, value, records,
  100.0 * records / (SELECT count(*) FROM c) AS pct
FROM g ORDER BY records DESC, value LIMIT 10
"""

VENDOR_COVERAGE_SQL = f"""
WITH c AS (SELECT vendor, product, label FROM ({CLASSIFIED_WIDE_SQL})),
v AS (
  SELECT 'vendor' AS col, count(DISTINCT vendor) AS "values", count(DISTINCT vendor) FILTER (WHERE label = 1) AS covered
  FROM c WHERE vendor IS NOT NULL AND vendor NOT IN {MISSING_SQL}
  UNION ALL
  SELECT 'product', count(DISTINCT product), count(DISTINCT product) FILTER (WHERE label = 1)
  FROM c WHERE product IS NOT NULL AND product NOT IN {MISSING_SQL}
)
SELECT col, "values", covered, CASE WHEN "values" = 0 THEN 0.0 ELSE 100.0 * covered / "values" END AS coverage_pct FROM v
"""

DIVERSITY_COMPLETENESS_SQL = f"""
WITH c AS (
  SELECT segment, CASE WHEN vendor IN {MISSING_SQL} THEN NULL ELSE vendor END AS vendor,
    CASE WHEN product IN {MISSING_SQL} THEN NULL ELSE product END AS product
  FROM ({CLASSIFIED_WIDE_SQL}) WHERE label = 1
)
SELECT segment, 'vendor' AS col, count(*) AS positives, 100.0 * count(DISTINCT vendor) / count(*) AS diversity,
  100.0 * count(vendor) / count(*) AS completeness_pct FROM c GROUP BY segment
UNION ALL
SELECT segment, 'product', count(*), 100.0 * count(DISTINCT product) / count(*), 100.0 * count(product) / count(*)
FROM c GROUP BY segment
"""

DISTINCT_COUNTS_SQL = f"""
WITH c AS (
  SELECT CASE WHEN vendor IN {MISSING_SQL} THEN NULL ELSE vendor END AS vendor,
    CASE WHEN product IN {MISSING_SQL} THEN NULL ELSE product END AS product, label
  FROM ({CLASSIFIED_WIDE_SQL})
)
SELECT 'vendor' AS col, 'positive' AS scope, count(DISTINCT vendor) FILTER (WHERE label = 1) AS distinct_values FROM c
UNION ALL SELECT 'vendor', 'all', count(DISTINCT vendor) FROM c
UNION ALL SELECT 'product', 'positive', count(DISTINCT product) FILTER (WHERE label = 1) FROM c
UNION ALL SELECT 'product', 'all', count(DISTINCT product) FROM c
"""

DATASET_SUMMARY_SQL = """
SELECT count(*) AS records,
  list_sort(list_distinct(list(year) FILTER (WHERE year IS NOT NULL))) AS years,
  CAST((SELECT count(*) FROM (DESCRIBE advisory_records)) AS INTEGER) AS columns
FROM advisory_records
"""

ORDINAL_CVSS_SCORES_SQL = f"""
SELECT cve_id,
  CAST((CASE confidentiality_impact WHEN 'LOW' THEN 1 WHEN 'HIGH' THEN 2 ELSE 0 END)
     + (CASE integrity_impact WHEN 'LOW' THEN 1 WHEN 'HIGH' THEN 2 ELSE 0 END)
     + (CASE availability_impact WHEN 'LOW' THEN 1 WHEN 'HIGH' THEN 2 ELSE 0 END) AS INTEGER) AS cvss_impact_score,
  0.3 * (CASE attack_vector WHEN 'NETWORK' THEN 3 WHEN 'ADJACENT_NETWORK' THEN 2 WHEN 'LOCAL' THEN 1 ELSE 0 END)
  + 0.3 * (CASE WHEN attack_complexity = 'LOW' THEN 1 ELSE 0 END)
  + 0.2 * (CASE privileges_required WHEN 'NONE' THEN 1 WHEN 'LOW' THEN 0.5 ELSE 0 END)
  + 0.2 * (CASE WHEN user_interaction = 'NONE' THEN 1 ELSE 0 END) AS cvss_exploitability_score
FROM ({KEPT_RECORDS_SQL})
"""

PRODUCT_POPULARITY_SQL = f"""
WITH v AS (
  SELECT cve_id, CASE WHEN product IS NULL OR product IN {MISSING_SQL} THEN 'Unknown' ELSE product END AS product_filled
  FROM ({KEPT_RECORDS_SQL})
)
SELECT cve_id, product_filled, count(*) OVER (PARTITION BY product_filled) AS product_popularity FROM v
"""

# Severity score text read as a number (null when it is not one).
_SCORE_SQL = """CASE WHEN regexp_full_match(regexp_replace(cvss_base_score, '^\\s+|\\s+$', '', 'g'),
                                      '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
               THEN TRY_CAST(regexp_replace(cvss_base_score, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"""

SCORE_HISTOGRAM_SQL = f"""
WITH s AS (SELECT coalesce({_SCORE_SQL}, 0.0) AS score, label FROM ({CLASSIFIED_WIDE_SQL})),
r AS (SELECT min(score) AS lo, max(score) AS hi, (max(score) - min(score)) / 20 AS w FROM s),
b AS (
  SELECT CASE WHEN r.hi = r.lo THEN 1 ELSE least(CAST(floor((s.score - r.lo) / r.w) AS INTEGER) + 1, 20) END AS bin,
    s.label, r.lo, r.w
  FROM s, r
)
SELECT bin, label, lo + (bin - 1) * w AS bin_low, lo + bin * w AS bin_high, count(*) AS records
FROM b GROUP BY bin, label, lo, w
"""

IMPUTE_MEDIAN_SCORE_SQL = f"""
WITH s AS (SELECT cve_id, year, {_SCORE_SQL} AS score FROM ({KEPT_RECORDS_SQL})),
y AS (SELECT year, median(score) AS m FROM s WHERE year IS NOT NULL GROUP BY year),  -- a null year has no year median
a AS (SELECT median(score) AS m FROM s)
SELECT s.cve_id, s.year, coalesce(s.score, y.m, a.m, 0.0) AS cvss_score,
  CASE WHEN s.score IS NULL THEN 0 ELSE 1 END AS has_cvss_score
FROM s LEFT JOIN y ON s.year = y.year, a
"""

CONTINGENCY_BY_LABEL_SQL = f"""
WITH c AS (
  SELECT CASE WHEN base_severity IS NULL OR base_severity = '' THEN 'Unknown' ELSE base_severity END AS value, label
  FROM ({CLASSIFIED_WIDE_SQL})
)
SELECT value, count(*) FILTER (WHERE label = 0) AS label_0, count(*) FILTER (WHERE label = 1) AS label_1
FROM c GROUP BY value
"""

DAYS_SINCE_PUBLISHED_SQL = f"""
WITH k AS (
  SELECT cve_id, TRY_CAST(regexp_replace(regexp_replace(date_published, '^\\s+|\\s+$', '', 'g'),
                                         '(Z|[+-]\\d{{2}}:?\\d{{2}})$', '') AS TIMESTAMP) AS p
  FROM ({KEPT_RECORDS_SQL})
),
r AS (SELECT coalesce(max(p), TIMESTAMP '2025-01-01 00:00:00') AS ref FROM k)
SELECT cve_id, CASE WHEN p IS NULL THEN 0
                    ELSE CAST(floor(date_diff('microsecond', p, r.ref) / 86400000000.0) AS BIGINT) END AS days_since_published
FROM k, r
"""

STANDARDIZE_NUMERIC_SQL = f"""
WITH s AS (
  SELECT cve_id, year, {_SCORE_SQL} AS score, reference_count,
    count(*) OVER (PARTITION BY CASE WHEN vendor IS NULL OR vendor IN {MISSING_SQL} THEN 'Unknown' ELSE vendor END)
      AS vendor_popularity,
    count(*) OVER (PARTITION BY CASE WHEN product IS NULL OR product IN {MISSING_SQL} THEN 'Unknown' ELSE product END)
      AS product_popularity
  FROM ({KEPT_RECORDS_SQL})
),
y AS (SELECT year, median(score) AS m FROM s WHERE year IS NOT NULL GROUP BY year),
a AS (SELECT median(score) AS m FROM s),
x AS (
  SELECT s.cve_id, coalesce(s.score, y.m, a.m, 0.0) AS cvss_score, CAST(s.vendor_popularity AS DOUBLE) AS v,
    CAST(s.product_popularity AS DOUBLE) AS p, CAST(s.reference_count AS DOUBLE) AS r
  FROM s LEFT JOIN y ON s.year = y.year, a
),
st AS (
  SELECT avg(cvss_score) AS mc, stddev_pop(cvss_score) AS sc, avg(v) AS mv, stddev_pop(v) AS sv,
    avg(p) AS mp, stddev_pop(p) AS sp, avg(r) AS mr, stddev_pop(r) AS sr FROM x
)
SELECT cve_id,
  CASE WHEN sc > 0 THEN (cvss_score - mc) / sc ELSE 0.0 END AS cvss_score_z,
  CASE WHEN sv > 0 THEN (v - mv) / sv ELSE 0.0 END AS vendor_popularity_z,
  CASE WHEN sp > 0 THEN (p - mp) / sp ELSE 0.0 END AS product_popularity_z,
  CASE WHEN sr > 0 THEN (r - mr) / sr ELSE 0.0 END AS reference_count_z
FROM x, st
"""


def _onehot_part(prefix: str, filled: str) -> str:
    return f"""
  SELECT cve_id, '{prefix}_' || v AS feature, 1 AS value FROM (
    SELECT cve_id, {filled} AS v FROM ({KEPT_RECORDS_SQL})
  ) WHERE v <> (SELECT min({filled}) FROM ({KEPT_RECORDS_SQL}))"""


_BLANK_UNKNOWN = "CASE WHEN {c} IS NULL OR {c} = '' THEN '{fill}' ELSE {c} END"

ONEHOT_LONG_SQL = " UNION ALL ".join(
    [
        _onehot_part("vendor", f"CASE WHEN vendor IS NULL OR vendor IN {MISSING_SQL} THEN 'Unknown' ELSE vendor END"),
        _onehot_part("product", f"CASE WHEN product IS NULL OR product IN {MISSING_SQL} THEN 'Unknown' ELSE product END"),
        _onehot_part("severity", _BLANK_UNKNOWN.format(c="base_severity", fill="Unknown")),
    ]
    + [
        _onehot_part(f"cvss_{c}", _BLANK_UNKNOWN.format(c=c, fill="UNKNOWN"))
        for c in ["attack_vector", "attack_complexity", "privileges_required", "user_interaction",
                  "confidentiality_impact", "integrity_impact", "availability_impact"]
    ]
)

MULTIHOT_TOP_CWE_SQL = f"""
WITH top AS ({TOP_CWE_TOKENS_SQL}),
r AS (
  SELECT cve_id, list_transform(string_split(coalesce(cwe_ids, ''), '|'),
                                lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS ids
  FROM ({KEPT_RECORDS_SQL})
)
SELECT r.cve_id, 'has_cwe_' || translate(top.cwe_id, '- ', '__') AS feature,
  CASE WHEN list_contains(r.ids, top.cwe_id) THEN 1 ELSE 0 END AS value
FROM r, top
"""
