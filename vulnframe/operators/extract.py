"""Projections of parsed advisory documents into flat columns.

Every extractor is a list of column expressions over the parsed ``doc`` struct
(higher-order ``filter``/``transform``/``flatten`` functions, no UDFs), so the
whole flattening of a document is one narrow, code-generated projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vulnframe.functions.columns import to_number

CNA = "doc.containers.cna"
META = "doc.cveMetadata"

# Fields of the chosen severity block: (output column, key in the block).
CVSS_FIELDS = [
    ("cvss_version", "version"),
    ("base_severity", "baseSeverity"),
    ("cvss_base_score", "baseScore"),
    ("vector_string", "vectorString"),
    ("attack_vector", "attackVector"),
    ("attack_complexity", "attackComplexity"),
    ("privileges_required", "privilegesRequired"),
    ("user_interaction", "userInteraction"),
    ("scope", "scope"),
    ("confidentiality_impact", "confidentialityImpact"),
    ("integrity_impact", "integrityImpact"),
    ("availability_impact", "availabilityImpact"),
]
# SSVC decision points read from enrichment containers: (output column, option key).
SSVC_KEYS = [("ssvc_exploitation", "Exploitation"), ("ssvc_automatable", "Automatable"), ("ssvc_technical_impact", "Technical Impact")]


def _arr(path: str) -> Column:
    """An array field, empty when missing."""
    return F.coalesce(F.col(path), F.array())


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def _nonempty(arr: Column) -> Column:
    return F.filter(arr, lambda x: x.isNotNull() & (x != ""))


def identity_columns() -> list[Column]:
    cve_id = F.col(f"{META}.cveId")
    year = F.when(cve_id.startswith("CVE-"), F.get(F.split(cve_id, "-"), 1).try_cast("int"))
    return [
        cve_id.alias("cve_id"),
        F.col(f"{META}.state").alias("state"),
        F.col(f"{META}.assignerOrgId").alias("assigner_org_id"),
        F.col(f"{META}.assignerShortName").alias("assigner_short_name"),
        year.alias("year"),
        F.col(f"{META}.dateReserved").alias("date_reserved"),
        F.col(f"{META}.datePublished").alias("date_published"),
        F.col(f"{META}.dateUpdated").alias("date_updated"),
    ]


def description_columns() -> list[Column]:
    en = F.get(F.filter(_arr(f"{CNA}.descriptions"), lambda d: d["lang"] == "en"), 0)
    html = F.get(F.filter(F.coalesce(en["supportingMedia"], F.array()), lambda m: m["type"] == "text/html"), 0)
    return [
        _text(en["value"]).alias("description"),
        _text(html["value"]).alias("description_html"),
        _text(F.col(f"{CNA}.title")).alias("title"),
    ]


def weakness_columns() -> list[Column]:
    entries = F.flatten(F.transform(_arr(f"{CNA}.problemTypes"), lambda p: F.coalesce(p["descriptions"], F.array())))
    cwe = F.filter(entries, lambda e: e["type"] == "CWE")
    text = F.filter(entries, lambda e: e["type"] == "text")
    impacts = _arr(f"{CNA}.impacts")
    capec_desc = F.flatten(F.transform(impacts, lambda i: F.transform(F.coalesce(i["descriptions"], F.array()), lambda d: d["value"])))
    return [
        _nonempty(F.transform(cwe, lambda e: e["cweId"])).alias("cwe_ids"),
        _nonempty(F.transform(cwe, lambda e: e["description"])).alias("cwe_descriptions"),
        _nonempty(F.transform(text, lambda e: e["description"])).alias("problem_type_text"),
        _nonempty(F.transform(impacts, lambda i: i["capecId"])).alias("capec_ids"),
        _nonempty(capec_desc).alias("capec_descriptions"),
    ]


def chosen_cvss() -> Column:
    """The first CVSS-format metric's v3.1, else v3.0, else v2.0 block with at least one key."""

    def pick(m: Column) -> Column:
        return (
            F.when(F.size(m["cvssV3_1"]) > 0, m["cvssV3_1"])
            .when(F.size(m["cvssV3_0"]) > 0, m["cvssV3_0"])
            .when(F.size(m["cvssV2_0"]) > 0, m["cvssV2_0"])
        )

    cvss = F.filter(_arr(f"{CNA}.metrics"), lambda m: m["format"] == "CVSS")
    return F.get(F.filter(F.transform(cvss, pick), lambda x: x.isNotNull()), 0)


def cvss_columns() -> list[Column]:
    block = chosen_cvss()
    out = []
    for name, key in CVSS_FIELDS:
        v = F.try_element_at(block, F.lit(key))
        out.append((to_number(v) if name == "cvss_base_score" else v).alias(name))
    return out


def affected_columns() -> list[Column]:
    first = F.get(_arr(f"{CNA}.affected"), 0)
    versions = F.coalesce(first["versions"], F.array())
    kept = F.filter(F.transform(versions, lambda v: v["version"]), lambda x: x.isNotNull() & (x != "") & (x != "n/a"))
    types = F.array_sort(F.array_distinct(_nonempty(F.transform(versions, lambda v: v["versionType"]))))
    return [
        _text(first["vendor"]).alias("vendor"),
        _text(first["product"]).alias("product"),
        _text(first["packageName"]).alias("package_name"),
        _text(first["collectionURL"]).alias("collection_url"),
        kept.alias("affected_versions"),
        types.alias("version_type"),
    ]


def reference_columns() -> list[Column]:
    refs = _arr(f"{CNA}.references")
    tags = F.array_distinct(F.filter(F.flatten(F.transform(refs, lambda r: F.coalesce(r["tags"], F.array()))), lambda t: t.isNotNull()))
    return [
        F.size(refs).cast("int").alias("reference_count"),
        _nonempty(F.transform(refs, lambda r: r["url"])).alias("reference_urls"),
        tags.alias("reference_tags"),
    ]


def exploit_reference_flag() -> Column:
    tags = F.flatten(F.transform(_arr(f"{CNA}.references"), lambda r: F.coalesce(r["tags"], F.array())))
    return F.exists(tags, lambda t: F.lower(t).contains("exploit")).cast("int").alias("has_exploit_reference")


def adp_credit_columns() -> list[Column]:
    metrics = F.flatten(F.transform(_arr("doc.containers.adp"), lambda a: F.coalesce(a["metrics"], F.array())))
    ssvc = F.filter(metrics, lambda m: m["other"]["type"] == "ssvc")
    options = F.flatten(F.transform(ssvc, lambda m: F.coalesce(m["other"]["content"]["options"], F.array())))

    def last(values: Column) -> Column:
        present = F.filter(values, lambda x: x.isNotNull())
        return _text(F.when(F.size(present) > 0, F.element_at(present, -1)))

    def option(key: str):
        return lambda o: F.try_element_at(o, F.lit(key))

    cna = CNA
    out = [last(F.transform(options, option(k))).alias(name) for name, k in SSVC_KEYS]
    out.append(last(F.transform(ssvc, lambda m: m["other"]["content"]["version"])).alias("ssvc_version"))
    out += [
        _nonempty(F.transform(_arr(f"{cna}.credits"), lambda c: c["value"])).alias("credits"),
        _text(F.col(f"{cna}.source.discovery")).alias("source_discovery"),
        _text(F.col(f"{cna}.providerMetadata.orgId")).alias("provider_org_id"),
        _text(F.col(f"{cna}.providerMetadata.shortName")).alias("provider_short_name"),
        _text(F.col(f"{cna}.providerMetadata.dateUpdated")).alias("provider_date_updated"),
        (F.size(_arr(f"{cna}.metrics")) > 0).cast("int").alias("has_metrics"),
        (F.size(_arr(f"{cna}.affected")) > 0).cast("int").alias("has_affected"),
        (F.size(_arr(f"{cna}.references")) > 0).cast("int").alias("has_references"),
    ]
    return out


# Column order of the flat advisory table built from documents.
FLAT_ORDER = [
    "path", "cve_id", "state", "assigner_org_id", "assigner_short_name", "year", "date_reserved", "date_published",
    "date_updated", "description", "description_html", "title", "cwe_ids", "cwe_descriptions", "problem_type_text",
    "capec_ids", "capec_descriptions", "cvss_version", "base_severity", "cvss_base_score", "vector_string",
    "attack_vector", "attack_complexity", "privileges_required", "user_interaction", "scope",
    "confidentiality_impact", "integrity_impact", "availability_impact", "vendor", "product", "package_name",
    "collection_url", "affected_versions", "version_type", "reference_count", "reference_urls", "reference_tags",
    "provider_org_id", "provider_short_name", "provider_date_updated", "credits", "source_discovery",
    "has_metrics", "has_affected", "has_references", "ssvc_exploitation", "ssvc_automatable",
    "ssvc_technical_impact", "ssvc_version",
]


def flat_columns() -> list[Column]:
    """Every column of the flat table except ``path`` (select FLAT_ORDER after it)."""
    return (
        identity_columns() + description_columns() + weakness_columns() + cvss_columns()
        + affected_columns() + reference_columns() + adp_credit_columns()
    )
