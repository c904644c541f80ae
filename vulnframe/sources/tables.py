"""Readers for the advisory tables stored as Parquet under one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the advisory domain.
ADVISORY_FILES = "advisory_files"
ADVISORY_RECORDS = "advisory_records"
KNOWN_EXPLOITED = "known_exploited"
MODEL_SCORES = "model_scores"
FEATURE_IMPORTANCE = "feature_importance"
TUNING_TRIALS = "tuning_trials"

TABLES = (ADVISORY_FILES, ADVISORY_RECORDS, KNOWN_EXPLOITED, MODEL_SCORES, FEATURE_IMPORTANCE, TUNING_TRIALS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table. Parquet carries its schema, so nothing is inferred; filters
    and projections applied later are pushed into the scan by Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ADVISORY_RECORDS)


def known_exploited(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, KNOWN_EXPLOITED)


def advisory_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ADVISORY_FILES)


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_SCORES)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEATURE_IMPORTANCE)


def tuning_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TUNING_TRIALS)
