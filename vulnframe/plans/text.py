"""Text jobs over advisory descriptions.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnframe.functions.columns import is_blank
from vulnframe.operators import text as TX
from vulnframe.session import work_dir
from vulnframe.sources import tables


def technical_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.technical_phrases(tables.records(spark, data_dir))


def strip_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.strip_identifiers(tables.records(spark, data_dir))


def english_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.english_tokens(tables.records(spark, data_dir))


def tfidf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary over the tokens of every advisory description."""
    return TX.tfidf_terms(TX.english_tokens(tables.records(spark, data_dir)))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every term in each advisory description."""
    records, path = tables.records(spark, data_dir), f"{work_dir(spark, 'tfidf_weights')}/counts"
    TX.term_counts(records).write.parquet(path)
    return TX.tfidf_weights(spark.read.parquet(path), records.where(~is_blank("cve_id")).count())


def term_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.term_lookup(tables.feature_importance(spark, data_dir), tfidf_terms(spark, data_dir))
