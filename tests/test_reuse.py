"""Written tables are reused for the files they came from, and for no others."""

from __future__ import annotations

import shutil
from collections import Counter

from pyspark.sql import functions as F

from vulnframe.plans import modeling
from vulnframe.plans.ingest import ingest_job
from vulnframe.session import fingerprint


def test_ingested_table_is_reused_for_the_same_files_only(spark, data_dir, tmp_path):
    first = ingest_job(spark, data_dir)
    assert ingest_job(spark, data_dir) == first
    source = f"{data_dir}/advisory_files.parquet"
    copy = spark.read.parquet(source).where(F.crc32("path") % 2 == 0)
    copy.write.parquet(str(tmp_path / "advisory_files.parquet"))
    other = ingest_job(spark, str(tmp_path))
    assert other["flat"] != first["flat"]
    assert spark.read.parquet(other["flat"]).count() < spark.read.parquet(first["flat"]).count()
    before = fingerprint(spark, str(tmp_path))
    copy.limit(1).write.mode("append").parquet(str(tmp_path / "advisory_files.parquet"))
    assert fingerprint(spark, str(tmp_path)) != before and ingest_job(spark, str(tmp_path))["flat"] != other["flat"]


def test_models_train_on_the_rows_of_the_split(spark, data_dir):
    split = modeling.stratified_split(spark, data_dir).where("part = 'train'").collect()
    want = Counter((r["segment"], r["label"]) for r in split)
    got = {(r["segment"], r["label"]): r for r in modeling.smote_oversample(spark, data_dir).collect()}
    assert {k: r["original"] for k, r in got.items()} == want
    assert all(r["total"] == r["original"] + r["synthetic"] for r in got.values())


def test_a_segment_with_one_label_has_no_synthetic_rows(spark, data_dir, tmp_path):
    """Only advisories that are neither listed nor show signs of exploitation are kept."""
    shutil.copy(f"{data_dir}/known_exploited.parquet", tmp_path)
    records = spark.read.parquet(f"{data_dir}/advisory_records.parquet")
    plain = records.withColumns({"description": F.lit("none"), "cvss_base_score": F.lit("1.0"), "cve_id": F.concat(F.lit("X-"), "cve_id")})
    plain.write.parquet(str(tmp_path / "advisory_records.parquet"))
    rows = modeling.smote_oversample(spark, str(tmp_path)).collect()
    assert rows and all(r["label"] == 0 and r["synthetic"] == 0 and r["total"] == r["original"] > 0 for r in rows)
