"""Rule tagging of advisories: segment, exploitation indicators, list membership,
three-way status and the binary label.

Every rule is a column expression, so tagging is one narrow projection; the only
shuffle is the membership join against the de-duplicated list ids, which Spark
turns into a broadcast join when the list side is small (AQE checks the size at
run time, so nothing is broadcast blindly).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnframe.functions.columns import contains_any, is_blank, norm_id, parse_date, to_number

# Markers of the Japan-related segment, matched case-insensitively as substrings.
SEGMENT_KEYWORDS = ["jvn", "jvnv", "jvndb", "jpcert"]
# Exploitation phrases in the description (substring, so 'exploitable' matches 'exploit').
EXPLOIT_KEYWORDS = ["exploit", "exploited", "active exploitation", "in the wild"]
# Severity score at or above which a record counts as an indicator.
HIGH_CVSS_THRESHOLD = 9.0

SEGMENTS = ["japan", "non_japan"]
STATUSES = ["exploited_kev", "has_indicators", "not_exploited"]


def _urls_match(urls: Column, packed: bool) -> Column:
    if packed:
        # A keyword cannot span the '|' separator, so testing the packed text equals
        # testing each part.
        return contains_any(urls, SEGMENT_KEYWORDS)
    return F.coalesce(F.exists(urls, lambda u: contains_any(u, SEGMENT_KEYWORDS)), F.lit(False))


def segment_source(df: DataFrame, packed_urls: bool = True) -> Column:
    """Which field first shows the segment: description, html, reference, or null."""
    return (
        F.when(contains_any(F.col("description"), SEGMENT_KEYWORDS), F.lit("description"))
        .when(contains_any(F.col("description_html"), SEGMENT_KEYWORDS), F.lit("html"))
        .when(_urls_match(F.col("reference_urls"), packed_urls), F.lit("reference"))
    )


def with_segment(df: DataFrame, packed_urls: bool = True) -> DataFrame:
    src = segment_source(df, packed_urls)
    return df.withColumn("segment", F.when(src.isNotNull(), "japan").otherwise("non_japan"))


def keep_nonblank_ids(df: DataFrame, id_col: str = "cve_id") -> DataFrame:
    return df.where(~is_blank(F.col(id_col)))


def segment_tag(records: DataFrame) -> DataFrame:
    """Per advisory: segment and the field that showed it."""
    src = segment_source(records)
    return keep_nonblank_ids(records).select(
        "cve_id",
        F.when(src.isNotNull(), "japan").otherwise("non_japan").alias("segment"),
        src.alias("source"),
    )


def indicator_columns(score: Column) -> tuple[Column, Column]:
    keyword = contains_any(F.col("description"), EXPLOIT_KEYWORDS)
    high = F.coalesce(score >= F.lit(HIGH_CVSS_THRESHOLD), F.lit(False))
    return keyword, high


def fired_list(keyword: Column, high: Column) -> Column:
    return F.filter(
        F.array(F.when(keyword, F.lit("description_keyword")), F.when(high, F.lit("high_cvss"))),
        lambda x: x.isNotNull(),
    )


def fired_rules(records: DataFrame) -> DataFrame:
    """Per advisory: which exploitation indicator rules fire, in rule order."""
    keyword, high = indicator_columns(to_number(F.col("cvss_base_score")))
    out = keep_nonblank_ids(records).select(
        "cve_id", keyword.alias("description_keyword"), high.alias("high_cvss")
    )
    out = out.withColumn("indicators", fired_list(F.col("description_keyword"), F.col("high_cvss")))
    return out.withColumn("has_indicators", F.size("indicators") > 0)


def list_ids(kev: DataFrame) -> DataFrame:
    """Distinct normalised ids of the reference list (null and blank dropped)."""
    return (
        kev.select(norm_id(F.col("cve_id")).alias("id"))
        .where(F.col("id") != "")
        .distinct()
    )


def classify(
    rows: DataFrame,
    kev: DataFrame,
    *,
    packed_urls: bool = True,
    numeric_score: bool = False,
    keep: list[str] | None = None,
) -> DataFrame:
    """Tag rows with id, segment, in_list, indicators, status and label.

    ``packed_urls``: reference_urls is '|'-packed text (flat snapshot) or an array
    (ingested documents). ``numeric_score``: cvss_base_score is already a number.
    ``keep``: extra input columns carried through (default: cve_id and year).
    """
    keep = keep if keep is not None else ["cve_id", "year"]
    score = F.col("cvss_base_score").cast("double") if numeric_score else to_number(F.col("cvss_base_score"))
    keyword, high = indicator_columns(score)
    src = segment_source(rows, packed_urls)
    tagged = keep_nonblank_ids(rows).select(
        *keep,
        norm_id(F.col("cve_id")).alias("id"),
        F.when(src.isNotNull(), "japan").otherwise("non_japan").alias("segment"),
        fired_list(keyword, high).alias("indicators"),
    )
    hits = list_ids(kev).withColumn("_listed", F.lit(True))
    out = tagged.join(hits, "id", "left").withColumn("in_list", F.coalesce(F.col("_listed"), F.lit(False)))
    status = (
        F.when(F.col("in_list"), "exploited_kev")
        .when(F.size("indicators") > 0, "has_indicators")
        .otherwise("not_exploited")
    )
    out = out.withColumn("status", status).withColumn(
        "label", F.when(F.col("status") == "not_exploited", 0).otherwise(1)
    )
    return out.select(*keep, "id", "segment", "in_list", "indicators", "status", "label")


def classify_records(records: DataFrame, kev: DataFrame) -> DataFrame:
    """Classified flat advisories (blank ids dropped, repeats kept)."""
    return classify(records, kev)


def classify_with(records: DataFrame, kev: DataFrame, columns: list[str]) -> DataFrame:
    """Classification carrying extra source columns (vendor, product, ...)."""
    keep = ["cve_id"] + [c for c in columns if c != "cve_id"]
    return classify(records, kev, keep=keep)


def kev_list_clean(kev: DataFrame) -> DataFrame:
    """Distinct normalised list ids with entry count, first listing date and ransomware flag."""
    return (
        kev.select(
            norm_id(F.col("cve_id")).alias("id"),
            parse_date(F.col("date_added")).alias("added"),
            F.coalesce(F.lower(F.col("known_ransomware_campaign_use")) == "known", F.lit(False)).alias("rw"),
        )
        .where(F.col("id") != "")
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.min("added").alias("first_added"),
            F.max(F.col("rw").cast("int")).cast("boolean").alias("ransomware"),
        )
    )


def listed_records(records: DataFrame, kev: DataFrame) -> DataFrame:
    """Flat rows whose id is on the list, with the first listing date."""
    listed = kev_list_clean(kev).select("id", "first_added")
    recs = keep_nonblank_ids(records).select(
        "cve_id", norm_id(F.col("cve_id")).alias("id"), "year", "vendor", "product"
    )
    return recs.join(listed, "id", "inner").select("cve_id", "id", "year", "vendor", "product", "first_added")


def unlisted_kev_entries(records: DataFrame, kev: DataFrame) -> DataFrame:
    """List ids that match no flat advisory, with their entry count."""
    clean = kev_list_clean(kev)
    # Probe the (large) advisory side against the (small) list ids first, so only the
    # matched ids - at most the list size - reach the anti join.
    rec_ids = records.select(norm_id(F.col("cve_id")).alias("id")).where(F.col("id") != "")
    matched = rec_ids.join(clean.select("id"), "id", "left_semi").distinct()
    return clean.join(matched, "id", "left_anti").select("id", "entries")
