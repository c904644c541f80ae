"""Streaming jobs and the end-to-end file classification job.

Each public function takes ``(spark, data_dir)``, runs its job over the tables
in ``data_dir`` until all available input is processed, and returns the
resulting table. The streaming jobs read the table files as file streams; on a
cluster the same functions in ``vulnframe.streaming.advisories`` run against a
landing folder that keeps receiving files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnframe.functions.columns import norm_id
from vulnframe.operators import classify as C
from vulnframe.operators import cube
from vulnframe.plans.ingest import ingest_job, read_flat
from vulnframe.session import path_exists, work_dir
from vulnframe.sources import tables
from vulnframe.streaming import advisories as S

CLASSIFIED_FILE_COLUMNS = ["path", "cve_id", "year", "segment", "in_list", "indicators", "status", "label"]


def run_ingest_stream(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every delivery available under ``source`` into the table at ``root``
    (resuming from the checkpoints there) and return the current flat table."""
    S.await_all(S.start_ingest(S.file_stream(spark, source, files_per_batch), root))
    return S.read_ingested(spark, root)


def run_status_counts(
    spark: SparkSession, source: str, kev: DataFrame, root: str, files_per_batch: int | None = None
) -> DataFrame:
    S.start_status_counts(S.file_stream(spark, source, files_per_batch), kev, root).awaitTermination()
    return S.read_status_counts(spark, root)


def record_ids_table(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Distinct normalised ids of the flat snapshot, written once under ``root`` so
    that every micro-batch reads Parquet instead of re-deriving them."""
    path = f"{root}/record_ids"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        ids = tables.records(spark, data_dir).select(norm_id(F.col("cve_id")).alias("id")).where(F.col("id") != "")
        ids.distinct().write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def run_list_matches(
    spark: SparkSession, source: str, record_ids: DataFrame, root: str, files_per_batch: int | None = None
) -> DataFrame:
    S.start_list_matches(S.file_stream(spark, source, files_per_batch), record_ids, root).awaitTermination()
    return S.read_list_matches(spark, root)


def incremental_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files ingested by the streaming job into the current flat table."""
    root = work_dir(spark, "ingest_stream")
    return run_ingest_stream(spark, tables.table_path(data_dir, tables.ADVISORY_FILES), root)


def streaming_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running segment-status counts over the delivered files."""
    root = work_dir(spark, "status_stream")
    kev = tables.known_exploited(spark, data_dir)
    return run_status_counts(spark, tables.table_path(data_dir, tables.ADVISORY_FILES), kev, root)


def streaming_list_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed advisory ids of the flat snapshot, following the list as a stream."""
    root = work_dir(spark, "list_stream")
    ids = record_ids_table(spark, data_dir, root)
    return run_list_matches(spark, tables.table_path(data_dir, tables.KNOWN_EXPLOITED), ids, root)


def classify_files_job(spark: SparkSession, data_dir: str, root: str | None = None) -> dict[str, str]:
    """Ingest the delivered files (flat table, quarantine, audit), classify the
    flat rows, write them partitioned by segment and write the segment-status
    cube. Returns the written paths."""
    root = root or work_dir(spark, "classify_files")
    paths = ingest_job(spark, data_dir, root=f"{root}/ingest")
    flat = read_flat(spark, paths["flat"])
    rows = C.classify(
        flat, tables.known_exploited(spark, data_dir), packed_urls=False, numeric_score=True,
        keep=["path", "cve_id", "year"],
    )
    paths["classified"] = f"{root}/classified"
    rows.write.partitionBy("segment").parquet(paths["classified"])
    written = spark.read.parquet(paths["classified"])
    paths["status_cube"] = f"{root}/status_cube"
    cube.status_cube(written).coalesce(1).write.parquet(paths["status_cube"])
    return paths


def classify_ingested_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified rows of the ingested files, one per path."""
    paths = classify_files_job(spark, data_dir)
    return spark.read.parquet(paths["classified"]).select(*CLASSIFIED_FILE_COLUMNS)


# Reference SQL (DuckDB dialect) of the final table of streaming_list_matches.
LIST_MATCHES_SQL = """
WITH k AS (
  SELECT upper(regexp_replace(cve_id, '^\\s+|\\s+$', '', 'g')) AS id,
    CAST(try_strptime(regexp_replace(date_added, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d') AS DATE) AS added
  FROM known_exploited WHERE cve_id IS NOT NULL
)
SELECT id, min(added) AS first_added, count(*) AS entries FROM k
WHERE id <> '' AND id IN (SELECT upper(regexp_replace(cve_id, '^\\s+|\\s+$', '', 'g')) FROM advisory_records
                          WHERE cve_id IS NOT NULL)
GROUP BY id
"""
