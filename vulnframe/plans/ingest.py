"""Ingest jobs over delivered advisory files.

Each public query function takes ``(spark, data_dir)`` and returns a DataFrame.
``ingest_job`` is the batch job: it parses every delivery once, keeps per path
the newest delivery, and writes the flat table (partitioned by year), the
quarantine and the audit counts as new versions of tables under one root.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnframe.operators import extract as X
from vulnframe.operators import ingest as G
from vulnframe.plans.storage import latest_path, write_version
from vulnframe.session import fingerprint, shared_dir, work_dir
from vulnframe.sources import tables
from vulnframe.sources.year_folders import YEARS, advisory_documents


def ingest_job(spark: SparkSession, data_dir: str, root: str | None = None, rebuild: bool = False) -> dict[str, str]:
    """Build (or reuse) the flat advisory table from the delivered files.

    When a committed flat table already exists under ``root`` it is reused unless
    ``rebuild`` is set; a rebuild writes a new version next to the old one. Without a
    ``root``, only a table of these very files is reused.
    Returns the paths of the flat table, the quarantine and the audit counts.
    """
    if root is None:
        delivered = fingerprint(spark, tables.table_path(data_dir, tables.ADVISORY_FILES))
        root = f"{shared_dir(spark)}/vulnframe/tables/ingest/{delivered}"
    names = {"flat": f"{root}/advisories", "quarantine": f"{root}/quarantine", "audit": f"{root}/audit"}
    existing = {k: latest_path(spark, v) for k, v in names.items()}
    if not rebuild and all(existing.values()):
        return existing  # reuse the table written by an earlier run

    files = tables.advisory_files(spark, data_dir)
    # One parse per delivery; the parsed rows feed all three outputs.
    parsed = G.classify_deliveries(files).select(
        "path", "modified", "body", "outcome", F.coalesce(F.length("body"), F.lit(0)).cast("int").alias("body_length"),
        F.struct(*X.flat_columns()).alias("flat"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine = parsed.where(F.col("outcome") == "error").select("path", "modified", "body_length")
        win = F.max_by(F.struct("outcome", "flat"), F.struct("modified", "body"))
        latest = parsed.groupBy("path").agg(win.alias("w")).select("path", "w.outcome", "w.flat")
        flat = latest.where(F.col("outcome") == "ok").select("path", "flat.*").select(*X.FLAT_ORDER)
        out = {
            "flat": write_version(flat, names["flat"], partition_by=["year"]),
            "quarantine": write_version(quarantine, names["quarantine"]),
        }
        audit = latest.groupBy("outcome").agg(F.count(F.lit(1)).alias("files"))
        out["audit"] = write_version(audit.coalesce(1), names["audit"])
    finally:
        parsed.unpersist()
    return out


def year_folder_job(spark: SparkSession, root: str, out_dir: str, years: Iterable[int] | str = YEARS) -> dict[str, str]:
    """Turn the JSON files in the year folders below ``root`` into tables in ``out_dir``.

    Returns their paths: ``flat``, one row per published advisory; ``unreadable``, the
    files without a readable document; ``outcomes``, how many files were kept (ok),
    filtered out (filtered, no_id) and unreadable (error), which add up to those found."""
    paths = {name: f"{out_dir}/{name}" for name in ("parsed", "flat", "unreadable", "outcomes")}
    parsed = G.classify_deliveries(advisory_documents(spark, root, years))
    # Many small files: they are read and parsed once, into few larger ones.
    parsed.select("path", "outcome", F.struct(*X.flat_columns()).alias("flat")).write.parquet(paths["parsed"])
    parsed = spark.read.parquet(paths.pop("parsed"))
    parsed.where("outcome = 'ok'").select("path", "flat.*").select(*X.FLAT_ORDER).write.parquet(paths["flat"])
    parsed.where("outcome = 'error'").select("path").write.parquet(paths["unreadable"])
    parsed.groupBy("outcome").agg(F.count(F.lit(1)).alias("files")).write.parquet(paths["outcomes"])
    return paths


def extract_year_folders(spark: SparkSession, root: str, years: Iterable[int] | str = YEARS) -> DataFrame:
    """The flat advisory table of the JSON files in the year folders below ``root``."""
    return spark.read.parquet(year_folder_job(spark, root, work_dir(spark, "year_folders"), years)["flat"])


def read_flat(spark: SparkSession, path: str) -> DataFrame:
    """Read a written flat table back in table column order (``year`` is a partition
    column on disk)."""
    return spark.read.parquet(path).select(*X.FLAT_ORDER)


def ingest_advisory_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat advisory table of the delivered files; later runs read the one written first."""
    return read_flat(spark, ingest_job(spark, data_dir)["flat"])


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.ingest_audit(tables.advisory_files(spark, data_dir))


def quarantine_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.quarantine_bad_files(tables.advisory_files(spark, data_dir))


def extract_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.extract_identity(tables.advisory_files(spark, data_dir))


def extract_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.extract_descriptions(tables.advisory_files(spark, data_dir))


def extract_weaknesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.extract_weaknesses(tables.advisory_files(spark, data_dir))


def extract_cvss(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.extract_cvss(tables.advisory_files(spark, data_dir))


def extract_affected(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.extract_affected(tables.advisory_files(spark, data_dir))


def extract_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.extract_references(tables.advisory_files(spark, data_dir))


def extract_adp_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.extract_adp_credits(tables.advisory_files(spark, data_dir))


def advisory_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.advisory_revisions(tables.advisory_files(spark, data_dir))


def japanese_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.japanese_tokens(tables.advisory_files(spark, data_dir))
