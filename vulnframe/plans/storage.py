"""Versioned Parquet tables: every write goes to a new ``v=NNNNNN`` folder and
readers take the newest committed one (Spark writes ``_SUCCESS`` on commit).

Nothing is ever overwritten or deleted, so a rerun cannot destroy the previous
table, and a job that dies half-way leaves only an uncommitted folder that
readers ignore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnframe.session import list_dirs, path_exists


def committed_versions(spark: SparkSession, table: str) -> list[str]:
    names = [d for d in list_dirs(spark, table) if d.startswith("v=")]
    return [n for n in names if path_exists(spark, f"{table}/{n}/_SUCCESS")]


def latest_path(spark: SparkSession, table: str) -> str | None:
    v = committed_versions(spark, table)
    return f"{table}/{v[-1]}" if v else None


def read_latest(spark: SparkSession, table: str) -> DataFrame | None:
    p = latest_path(spark, table)
    return spark.read.parquet(p) if p else None


def write_version(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    spark = df.sparkSession
    names = [d for d in list_dirs(spark, table) if d.startswith("v=")]
    nxt = (int(names[-1][2:]) + 1) if names else 1
    path = f"{table}/v={nxt:06d}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path
