"""Model features of advisories, in long form (record, feature, value).

Long form is the distributed layout of a sparse design matrix: one row per
non-zero cell, any number of categories, no wide physical columns. The vector
form for Spark ML is assembled from it by ``vulnframe.models.design``.

Fitted state (dropped first categories, top weakness ids, medians, means and
deviations) is always a small aggregate joined back; aggregate-then-join keeps
hot keys (the 'Unknown' vendor, the top vendor) out of any single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnframe.functions.columns import fill_missing, is_blank, parse_utc, split_trimmed, to_number
from vulnframe.operators.profile import exact_median, top_cwe_tokens

# One-hot columns: (source column, feature prefix, fill for missing values, missing means).
# 'tokens' = the missing-value tokens and null; 'blank' = empty text and null.
ONEHOT_SPEC = [
    ("vendor", "vendor", "Unknown", "tokens"),
    ("product", "product", "Unknown", "tokens"),
    ("base_severity", "severity", "Unknown", "blank"),
    ("attack_vector", "cvss_attack_vector", "UNKNOWN", "blank"),
    ("attack_complexity", "cvss_attack_complexity", "UNKNOWN", "blank"),
    ("privileges_required", "cvss_privileges_required", "UNKNOWN", "blank"),
    ("user_interaction", "cvss_user_interaction", "UNKNOWN", "blank"),
    ("confidentiality_impact", "cvss_confidentiality_impact", "UNKNOWN", "blank"),
    ("integrity_impact", "cvss_integrity_impact", "UNKNOWN", "blank"),
    ("availability_impact", "cvss_availability_impact", "UNKNOWN", "blank"),
]

# Ordinal maps of the severity sub-vectors.
IMPACT_LEVELS = {"NONE": 0, "LOW": 1, "HIGH": 2}
ATTACK_VECTOR_LEVELS = {"NETWORK": 3, "ADJACENT_NETWORK": 2, "LOCAL": 1, "PHYSICAL": 0}
PRIVILEGE_LEVELS = {"NONE": 1.0, "LOW": 0.5, "HIGH": 0.0}
# Reference day used when no publication date can be read.
DEFAULT_REFERENCE_TIME = "2025-01-01T00:00:00Z"


def kept(records: DataFrame) -> DataFrame:
    return records.where(~is_blank(F.col("cve_id")))


def _filled(c: str, fill: str, missing: str) -> Column:
    if missing == "tokens":
        return fill_missing(F.col(c), fill)
    return F.when(is_blank(F.col(c)), F.lit(fill)).otherwise(F.col(c))


def popularity(records: DataFrame, col: str = "vendor", key: str = "cve_id") -> DataFrame:
    """Per row: how many rows share its (filled) value of ``col``.

    The value counts are one row per distinct value; joining them back lets AQE
    broadcast them when small, so the hot 'Unknown' value never lands in one task.
    """
    rows = kept(records).select(key, fill_missing(F.col(col)).alias(f"{col}_filled"))
    counts = rows.groupBy(f"{col}_filled").agg(F.count(F.lit(1)).alias(f"{col}_popularity"))
    return rows.join(counts, f"{col}_filled").select(key, f"{col}_filled", f"{col}_popularity")


def onehot_long(records: DataFrame, key: str = "cve_id", spec: Sequence[tuple] = ONEHOT_SPEC) -> DataFrame:
    """Indicator rows (key, feature, 1) with each column's alphabetically first value dropped."""
    cells = F.array(*[F.struct(F.lit(p).alias("p"), _filled(c, fill, m).alias("v")) for c, p, fill, m in spec])
    long = kept(records).select(key, F.explode(cells).alias("x")).select(key, "x.p", "x.v")
    dropped = long.groupBy("p").agg(F.min("v").alias("first"))  # one row per column
    out = long.join(dropped, "p").where(F.col("v") != F.col("first"))
    return out.select(key, F.concat_ws("_", "p", "v").alias("feature"), F.lit(1).alias("value"))


def cwe_feature_name(c: Column) -> Column:
    return F.concat(F.lit("has_cwe_"), F.translate(c, "- ", "__"))


def multihot_top_cwe(records: DataFrame, n: int = 20, key: str = "cve_id") -> DataFrame:
    """One 0/1 row per record and top-n weakness id (exact id match)."""
    top = [r["cwe_id"] for r in top_cwe_tokens(records, n).collect()]  # n ids: bounded fitted state
    ids = F.array(*[F.lit(t) for t in top]) if top else F.array().cast("array<string>")
    rows = kept(records).select(key, split_trimmed(F.col("cwe_ids")).alias("cwes"))
    out = rows.select(key, "cwes", F.explode(ids).alias("cwe"))
    return out.select(key, cwe_feature_name(F.col("cwe")).alias("feature"), F.array_contains("cwes", F.col("cwe")).cast("int").alias("value"))


def impute_median_score(records: DataFrame, key: str = "cve_id") -> DataFrame:
    """Score filled by its year's median, else the overall median, else 0."""
    rows = kept(records).select(key, "year", to_number(F.col("cvss_base_score")).alias("score"))
    by_year = exact_median(rows.where(F.col("year").isNotNull()), ["year"], "score").select("year", F.col("median").alias("m_year"))
    overall = exact_median(rows.withColumn("_k", F.lit(0)), ["_k"], "score").select(F.col("median").alias("m_all"))
    out = rows.join(by_year, "year", "left").crossJoin(overall)  # overall is one row
    return out.select(
        key, "year",
        F.coalesce("score", "m_year", "m_all", F.lit(0.0)).alias("cvss_score"),
        F.col("score").isNotNull().cast("int").alias("has_cvss_score"),
    )


def standardize(df: DataFrame, cols: Sequence[str], key: str = "cve_id") -> DataFrame:
    """z = (x - mean) / population std over all rows; 0 where the std is 0."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])
    j = df.crossJoin(stats)  # stats is a single row
    return j.select(
        key,
        *[
            F.when(F.col(f"s_{c}") > 0, (F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}")).otherwise(F.lit(0.0)).alias(f"{c}_z")
            for c in cols
        ],
    )


def numeric_inputs(records: DataFrame, key: str = "cve_id") -> DataFrame:
    """Per kept row: imputed score, vendor/product popularity and reference count.

    Every input is a many-to-one lookup of a small aggregate (per year, per vendor,
    per product), so rows need no identity and repeated ids are kept as they are."""
    rows = kept(records).select(
        key, "year",
        to_number(F.col("cvss_base_score")).alias("score"),
        fill_missing(F.col("vendor")).alias("vendor_filled"),
        fill_missing(F.col("product")).alias("product_filled"),
        F.col("reference_count").cast("double").alias("reference_count"),
    )
    by_year = exact_median(rows.where(F.col("year").isNotNull()), ["year"], "score").select("year", F.col("median").alias("m_year"))
    overall = exact_median(rows.withColumn("_k", F.lit(0)), ["_k"], "score").select(F.col("median").alias("m_all"))
    vend = rows.groupBy("vendor_filled").agg(F.count(F.lit(1)).cast("double").alias("vendor_popularity"))
    prod = rows.groupBy("product_filled").agg(F.count(F.lit(1)).cast("double").alias("product_popularity"))
    j = rows.join(by_year, "year", "left").crossJoin(overall).join(vend, "vendor_filled").join(prod, "product_filled")
    return j.select(
        key, "year",
        F.coalesce("score", "m_year", "m_all", F.lit(0.0)).alias("cvss_score"),
        F.col("score").isNotNull().cast("int").alias("has_cvss_score"),
        "vendor_popularity", "product_popularity", "reference_count",
    )


def standardize_numeric(records: DataFrame, key: str = "cve_id") -> DataFrame:
    cols = ["cvss_score", "vendor_popularity", "product_popularity", "reference_count"]
    return standardize(numeric_inputs(records, key), cols, key)


def _level(c: str, levels: dict) -> Column:
    m = F.create_map(*[x for k, v in levels.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, F.col(c)), F.lit(0))


def ordinal_cvss_scores(records: DataFrame, key: str = "cve_id") -> DataFrame:
    impact = sum((_level(c, IMPACT_LEVELS) for c in ("confidentiality_impact", "integrity_impact", "availability_impact")), F.lit(0))
    expl = (
        0.3 * _level("attack_vector", ATTACK_VECTOR_LEVELS)
        + 0.3 * F.coalesce((F.col("attack_complexity") == "LOW").cast("int"), F.lit(0))
        + 0.2 * _level("privileges_required", PRIVILEGE_LEVELS)
        + 0.2 * F.coalesce((F.col("user_interaction") == "NONE").cast("int"), F.lit(0))
    )
    return kept(records).select(key, impact.cast("int").alias("cvss_impact_score"), expl.cast("double").alias("cvss_exploitability_score"))


def days_since_published(records: DataFrame, key: str = "cve_id") -> DataFrame:
    rows = kept(records).select(key, parse_utc(F.col("date_published")).alias("published"))
    ref = rows.agg(F.coalesce(F.max("published"), F.to_timestamp(F.lit(DEFAULT_REFERENCE_TIME))).alias("ref"))
    secs = F.unix_micros(F.col("ref")) - F.unix_micros(F.col("published"))
    days = F.when(F.col("published").isNull(), F.lit(0)).otherwise(F.floor(secs / F.lit(86400 * 1_000_000)))
    return rows.crossJoin(ref).select(key, days.cast("bigint").alias("days_since_published"))  # ref is one row


def has_exploit_reference(records: DataFrame, key: str = "cve_id") -> DataFrame:
    tags = split_trimmed(F.col("reference_tags"))
    flag = F.exists(tags, lambda t: F.lower(t).contains("exploit")).cast("int")
    return kept(records).select(key, flag.alias("has_exploit_reference"))


STRUCTURED_NUMBERS = ["cvss_score", "vendor_popularity", "reference_count", "has_metrics", "has_affected", "has_references"]


def finite(c: Column) -> Column:
    """The number, or 0 where it is null, NaN or infinite."""
    return F.when(F.abs(c) < float("inf"), c).otherwise(F.lit(0.0))


def clean_name(c: Column) -> Column:
    """A feature name without the brackets that some learners refuse."""
    return F.translate(c, "[]<>", "____")


def year_onehot(records: DataFrame, key: str = "cve_id") -> DataFrame:
    """Indicator rows (key, feature, 1) of the year, without the first year; a null year has none."""
    years = kept(records).where(F.col("year").isNotNull()).select(key, F.col("year").cast("string").alias("y"))
    first = years.agg(F.min("y").alias("first"))  # one row
    return years.crossJoin(first).where("y <> first").select(
        key, F.concat(F.lit("year_"), "y").alias("feature"), F.lit(1).alias("value")
    )


def structured_features(records: DataFrame, year_features: bool = True, key: str = "cve_id") -> DataFrame:
    """Model input without text features, as (key, feature, value): indicators of vendor,
    product, severity and year, and six standardised numbers. Every value is finite."""
    indicators = onehot_long(records, key, ONEHOT_SPEC[:3])
    if year_features:
        indicators = indicators.unionByName(year_onehot(records, key))
    plain = [F.col(c).cast("double").alias(c) for c in STRUCTURED_NUMBERS[2:]]
    rows = kept(records).select(
        key, fill_missing(F.col("vendor")).alias("vendor"), to_number(F.col("cvss_base_score")).alias("cvss_score"), *plain
    )
    popular = rows.groupBy("vendor").agg(F.count(F.lit(1)).cast("double").alias("vendor_popularity"))
    numbers = rows.join(popular, "vendor").select(key, *[finite(F.col(c)).alias(c) for c in STRUCTURED_NUMBERS])
    z = standardize(numbers, STRUCTURED_NUMBERS, key)
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"{c}_z").alias("value")) for c in STRUCTURED_NUMBERS])
    melted = z.select(key, F.explode(cells).alias("x")).select(key, "x.feature", "x.value")
    return indicators.unionByName(melted).select(
        key, clean_name(F.col("feature")).alias("feature"), F.col("value").cast("double").alias("value")
    )


# Optional feature groups beyond the base set, in the order they are switched on.
FEATURE_GROUPS = ["base", "popularity", "derived", "temporal"]


def model_rows(records: DataFrame, classified_keep: Sequence[str] = ()) -> DataFrame:
    """Distinct advisory rows with a stable record key: the normalised id plus a
    64-bit hash of the whole row (exact duplicate rows collapse into one record,
    older versions of an id stay separate records)."""
    cols = records.columns
    r = kept(records).distinct()
    key = F.concat_ws(":", F.upper(F.regexp_replace(F.col("cve_id"), r"^\s+|\s+$", "")), F.xxhash64(*[F.col(c) for c in cols]).cast("string"))
    return r.withColumn("record", key)


def feature_matrix_long(rows: DataFrame, groups: Sequence[str] = FEATURE_GROUPS, key: str = "record") -> DataFrame:
    """Every model feature of every row as (record, feature, value, group).

    base: one-hot categories, top-20 weakness flags, imputed score and its presence
    flag, vendor popularity, exploit-tagged references; popularity: product
    popularity and reference count; derived: ordinal impact and exploitability
    scores; temporal: days since publication. Numeric inputs are standardised.
    """
    parts = []

    def tag(df: DataFrame, group: str) -> DataFrame:
        return df.select(key, "feature", F.col("value").cast("double").alias("value"), F.lit(group).alias("group"))

    def melt(df: DataFrame, cols: Sequence[str], group: str) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])
        return df.select(key, F.explode(cells).alias("x")).select(key, "x.feature", "x.value", F.lit(group).alias("group"))

    z = standardize(numeric_inputs(rows, key), ["cvss_score", "vendor_popularity", "product_popularity", "reference_count"], key)
    z = z.toDF(*[c.replace("_z", "") if c != key else c for c in z.columns])
    flags = numeric_inputs(rows, key).select(key, "has_cvss_score")
    if "base" in groups:
        parts.append(tag(onehot_long(rows, key), "base"))
        parts.append(tag(multihot_top_cwe(rows, 20, key), "base"))
        parts.append(melt(z, ["cvss_score", "vendor_popularity"], "base"))
        parts.append(melt(flags, ["has_cvss_score"], "base"))
        parts.append(melt(has_exploit_reference(rows, key), ["has_exploit_reference"], "base"))
    if "popularity" in groups:
        parts.append(melt(z, ["product_popularity", "reference_count"], "popularity"))
    if "derived" in groups:
        parts.append(melt(ordinal_cvss_scores(rows, key), ["cvss_impact_score", "cvss_exploitability_score"], "derived"))
    if "temporal" in groups:
        parts.append(melt(days_since_published(rows, key), ["days_since_published"], "temporal"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_phase_counts(long: DataFrame) -> DataFrame:
    """Feature columns produced with each optional group switched on cumulatively,
    and with each group on its own next to the base set."""
    per_group = long.groupBy("group").agg(F.count_distinct("feature").alias("n"))
    sets = []
    for i in range(len(FEATURE_GROUPS)):
        sets.append(("+".join(FEATURE_GROUPS[: i + 1]), FEATURE_GROUPS[: i + 1]))
    for g in FEATURE_GROUPS[1:]:
        sets.append((f"base+{g}", ["base", g]))
    seen, rows = set(), []
    for name, gs in sets:
        if name not in seen:
            seen.add(name)
            rows.append(F.struct(F.lit(name).alias("phase_set"), F.array(*[F.lit(g) for g in gs]).alias("gs")))
    combos = per_group.sparkSession.range(1).select(F.explode(F.array(*rows)).alias("x")).select("x.phase_set", "x.gs")
    j = combos.join(per_group, F.array_contains(F.col("gs"), F.col("group")))  # a handful of rows on each side
    return j.groupBy("phase_set").agg(F.sum("n").cast("int").alias("feature_columns"),
                                      F.first(F.size("gs")).alias("groups")).orderBy("groups", "phase_set").drop("groups")
