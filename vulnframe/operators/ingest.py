"""Delivered advisory files -> flat advisory table, ingest audit, quarantine and
revision history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnframe.functions.columns import is_blank, norm_id
from vulnframe.operators import extract as X
from vulnframe.sources.advisory_json import latest_per_path, parse_bodies


def good_documents(files: DataFrame) -> DataFrame:
    """Every delivery whose body is one JSON object, with its parsed ``doc``."""
    return parse_bodies(files).where("good")


def extract_with(files: DataFrame, cols: list) -> DataFrame:
    return good_documents(files).select("path", "modified", *cols)


def extract_identity(files: DataFrame) -> DataFrame:
    return extract_with(files, X.identity_columns())


def extract_descriptions(files: DataFrame) -> DataFrame:
    return extract_with(files, X.description_columns())


def extract_weaknesses(files: DataFrame) -> DataFrame:
    return extract_with(files, X.weakness_columns())


def extract_cvss(files: DataFrame) -> DataFrame:
    return extract_with(files, X.cvss_columns())


def extract_affected(files: DataFrame) -> DataFrame:
    return extract_with(files, X.affected_columns())


def extract_references(files: DataFrame) -> DataFrame:
    return extract_with(files, X.reference_columns() + [X.exploit_reference_flag()])


def extract_adp_credits(files: DataFrame) -> DataFrame:
    return extract_with(files, X.adp_credit_columns())


def outcome_column() -> F.Column:
    cve_id = F.col("doc.cveMetadata.cveId")
    return (
        F.when(~F.col("good"), "error")
        .when(is_blank(cve_id), "no_id")
        .when(F.coalesce(F.col("doc.cveMetadata.state") != "PUBLISHED", F.lit(True)), "filtered")
        .otherwise("ok")
    )


def classify_deliveries(files: DataFrame) -> DataFrame:
    """Parsed deliveries with their ingest outcome (error / no_id / filtered / ok)."""
    return parse_bodies(files).withColumn("outcome", outcome_column())


def flatten_ok(outcomes: DataFrame) -> DataFrame:
    """Flat rows of the 'ok' deliveries, in table column order."""
    return outcomes.where(F.col("outcome") == "ok").select("path", *X.flat_columns()).select(*X.FLAT_ORDER)


def ingest_advisory_files(files: DataFrame) -> DataFrame:
    """One flat row per path whose newest delivery is a published advisory."""
    return flatten_ok(classify_deliveries(latest_per_path(files)))


def ingest_audit(files: DataFrame) -> DataFrame:
    return classify_deliveries(latest_per_path(files)).groupBy("outcome").agg(F.count(F.lit(1)).alias("files"))


def quarantine_bad_files(files: DataFrame) -> DataFrame:
    """Every delivery (no de-duplication) whose body is not one JSON object."""
    return parse_bodies(files).where(~F.col("good")).select(
        "path", "modified", F.coalesce(F.length("body"), F.lit(0)).cast("int").alias("body_length")
    )


def advisory_revisions(files: DataFrame) -> DataFrame:
    """Per advisory id: deliveries, distinct bodies, first/last delivery time and the
    score of the earliest and latest delivery (of several at one time, the greatest body)."""
    d = good_documents(files).select(
        "modified", "body",
        F.col("doc.cveMetadata.cveId").alias("cve_id"),
        X.cvss_columns()[2],
    ).where(~is_blank(F.col("cve_id")))
    order = F.struct("modified", "body")
    return d.groupBy(norm_id(F.col("cve_id")).alias("id")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("body").alias("distinct_bodies"),
        F.min("modified").alias("first_modified"),
        F.max("modified").alias("last_modified"),
        F.max_by("cvss_base_score", F.struct(-F.unix_micros("modified"), F.col("body"))).alias("first_score"),
        F.max_by("cvss_base_score", order).alias("last_score"),
    )


def japanese_tokens(files: DataFrame, runs: int = 15) -> DataFrame:
    """First ``runs`` maximal runs of 2+ Hiragana/Katakana/Han characters of every
    Japanese-language description element."""
    d = good_documents(files).select(
        "path", "modified", F.posexplode(F.coalesce(F.col(f"{X.CNA}.descriptions"), F.array())).alias("element", "e")
    ).where(F.col("e.lang") == "ja")
    pattern = r"[\p{IsHiragana}\p{IsKatakana}\p{IsHan}]{2,}"
    toks = F.regexp_extract_all(F.coalesce(F.col("e.value"), F.lit("")), F.lit(pattern), 0)
    return d.select("path", "modified", F.col("element").cast("int"), F.slice(toks, 1, runs).alias("tokens"))
