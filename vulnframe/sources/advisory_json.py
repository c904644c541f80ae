"""Declared nested schema of advisory documents (record format 5.x) and parsing
of delivered JSON bodies.

Parsing is one ``from_json`` pass per body: no
schema inference, no Python. A body is *good* when it is a single JSON object;
empty, truncated or otherwise invalid bodies, and JSON whose top level is not an
object, are *bad* and go to quarantine.

Severity blocks (cvssV3_1, cvssV3_0, cvssV2_0) are read as ``map<string,string>``
so that "present and non-empty" means "has at least one key" exactly, and a
quoted score ("9.8") reads the same as a bare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"

ADVISORY_SCHEMA_DDL = f"""
cveMetadata STRUCT<cveId: STRING, state: STRING, assignerOrgId: STRING, assignerShortName: STRING,
                   dateReserved: STRING, datePublished: STRING, dateUpdated: STRING>,
containers STRUCT<
  cna: STRUCT<
    title: STRING,
    descriptions: ARRAY<STRUCT<lang: STRING, value: STRING, supportingMedia: ARRAY<STRUCT<type: STRING, value: STRING>>>>,
    problemTypes: ARRAY<STRUCT<descriptions: ARRAY<STRUCT<type: STRING, cweId: STRING, description: STRING>>>>,
    impacts: ARRAY<STRUCT<capecId: STRING, descriptions: ARRAY<STRUCT<value: STRING>>>>,
    metrics: ARRAY<STRUCT<format: STRING, cvssV3_1: MAP<STRING, STRING>, cvssV3_0: MAP<STRING, STRING>, cvssV2_0: MAP<STRING, STRING>>>,
    affected: ARRAY<STRUCT<vendor: STRING, product: STRING, packageName: STRING, collectionURL: STRING,
                           versions: ARRAY<STRUCT<version: STRING, versionType: STRING>>>>,
    references: ARRAY<STRUCT<url: STRING, tags: ARRAY<STRING>>>,
    credits: ARRAY<STRUCT<value: STRING>>,
    source: STRUCT<discovery: STRING>,
    providerMetadata: STRUCT<orgId: STRING, shortName: STRING, dateUpdated: STRING>>,
  adp: ARRAY<STRUCT<metrics: ARRAY<STRUCT<other: STRUCT<type: STRING,
        content: STRUCT<version: STRING, options: ARRAY<MAP<STRING, STRING>>>>>>>>>,
{CORRUPT} STRING
"""

PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}


def parsed_doc(body: Column) -> Column:
    return F.from_json(body, ADVISORY_SCHEMA_DDL.strip(), PARSE_OPTIONS)


def parse_bodies(files: DataFrame, body_col: str = "body") -> DataFrame:
    """Adds ``doc`` (the parsed struct) and ``good`` (body is one JSON object)."""
    body = F.col(body_col)
    # As the only element of an array, a body with anything after its object is invalid.
    alone = F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", PARSE_OPTIONS)) == 1
    good = F.coalesce(alone & body.rlike(r"^\s*\{"), F.lit(False))
    return files.withColumns({"doc": parsed_doc(body), "good": good})


def latest_per_path(files: DataFrame) -> DataFrame:
    """Per path the delivery with the latest ``modified`` (ties: greatest body).

    ``max_by`` is a plain aggregate: each task keeps one candidate per path before
    the shuffle, and a re-delivery only ever competes with the same path's rows."""
    win = F.max_by(F.struct("modified", "body"), F.struct("modified", "body"))
    return files.groupBy("path").agg(win.alias("w")).select("path", "w.modified", "w.body")
