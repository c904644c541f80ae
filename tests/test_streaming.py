"""Streaming jobs: files are delivered in several pieces, the job is stopped and
restarted between deliveries, and the final tables must equal the batch jobs
over the whole input (nothing lost, nothing doubled)."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of
from vulnframe.plans import ingest, streams
from vulnframe.streaming import advisories as S
from vulnframe.streaming import changelog


def deliver(table_file: str, landing: str, pieces: int, first: int, last: int) -> None:
    """Write pieces first..last-1 of the table (split in row order) into the
    landing folder, each as its own file with increasing modification times."""
    t = pq.read_table(table_file)
    step = max(1, -(-t.num_rows // pieces))
    os.makedirs(landing, exist_ok=True)
    for i in range(first, last):
        part = t.slice(i * step, step)
        f = os.path.join(landing, f"part-{i:04d}.parquet")
        pq.write_table(part, f)
        os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))


def collect_rows(df):
    return rows_of([r.asDict() for r in df.collect()], df.columns)


def test_ingest_stream_with_restart_equals_batch(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "COMPACT_EVERY", 2)  # fold batches into snapshots during the run
    src = f"{data_dir}/advisory_files.parquet"
    landing, root = str(tmp_path / "landing"), str(tmp_path / "out")
    deliver(src, landing, 6, 0, 2)
    streams.run_ingest_stream(spark, landing, root, files_per_batch=1)
    deliver(src, landing, 6, 2, 6)
    # Restart on the same root: resumes from the checkpoints.
    got = streams.run_ingest_stream(spark, landing, root, files_per_batch=2)
    want = ingest.ingest_advisory_files(spark, data_dir)
    assert got.columns == want.columns
    assert collect_rows(got) == collect_rows(want)
    # Every bad delivery is quarantined exactly once.
    bad = S.read_quarantine(spark, root)
    assert bad.count() == ingest.quarantine_bad_files(spark, data_dir).count()


def test_status_counts_stream_equals_classified_files(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "COMPACT_EVERY", 2)
    src = f"{data_dir}/advisory_files.parquet"
    landing, root = str(tmp_path / "landing"), str(tmp_path / "out")
    kev = spark.read.parquet(f"{data_dir}/known_exploited.parquet")
    deliver(src, landing, 5, 0, 3)
    streams.run_status_counts(spark, landing, kev, root, files_per_batch=1)
    deliver(src, landing, 5, 3, 5)
    got = streams.run_status_counts(spark, landing, kev, root, files_per_batch=1)
    want = (
        streams.classify_ingested_files(spark, data_dir)
        .groupBy("segment", "status").agg(F.count(F.lit(1)).alias("records"))
    )
    assert collect_rows(got.select("segment", "status", "records")) == collect_rows(want)


def test_status_counts_parse_each_body_once(spark, data_dir, capsys):
    files, kev = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("advisory_files", "known_exploited"))
    counted = S.classified_deliveries(files, kev)
    assert counted.count() == files.count()  # deliveries without an advisory are kept
    counted.explain()
    assert capsys.readouterr().out.count("advisory_files.parquet") == 1


def test_list_matches_stream_equals_sql(spark, data_dir, duck, tmp_path):
    src = f"{data_dir}/known_exploited.parquet"
    landing, root = str(tmp_path / "landing"), str(tmp_path / "out")
    ids = streams.record_ids_table(spark, data_dir, root)
    deliver(src, landing, 4, 0, 1)
    streams.run_list_matches(spark, landing, ids, root, files_per_batch=1)
    deliver(src, landing, 4, 1, 4)
    got = streams.run_list_matches(spark, landing, ids, root, files_per_batch=1)
    assert_same_rows(got, duck.execute(streams.LIST_MATCHES_SQL).df())


def test_replayed_batch_is_not_doubled(spark, tmp_path):
    table = str(tmp_path / "log")
    schema = "k string, v long"
    a = spark.createDataFrame([("x", 1), ("y", 2)], schema)
    b = spark.createDataFrame([("x", 5)], schema)
    assert changelog.write_batch(a, table, 0)
    assert changelog.write_batch(b, table, 1)
    # The same batch delivered again after a restart is skipped.
    assert not changelog.write_batch(b, table, 1)
    cur = changelog.read_current(spark, table, ["k"], a.schema)
    assert sorted(map(tuple, cur.collect())) == [("x", 5), ("y", 2)]
    before = changelog.read_current(spark, table, ["k"], a.schema, before=1)
    assert sorted(map(tuple, before.collect())) == [("x", 1), ("y", 2)]
    changelog.compact(spark, table, ["k"], a.schema)
    assert changelog.write_batch(spark.createDataFrame([("y", 7)], schema), table, 2)
    cur = changelog.read_current(spark, table, ["k"], a.schema)
    assert sorted(map(tuple, cur.collect())) == [("x", 5), ("y", 7)]


def test_streams_over_a_single_table_file(spark, data_dir, duck):
    # The table itself is one Parquet file; the jobs stream it as one delivery.
    got = streams.incremental_ingest_stream(spark, data_dir)
    assert collect_rows(got) == collect_rows(ingest.ingest_advisory_files(spark, data_dir))
    assert_same_rows(streams.streaming_list_matches(spark, data_dir), duck.execute(streams.LIST_MATCHES_SQL).df())
    counts = streams.streaming_status_counts(spark, data_dir)
    want = (
        streams.classify_ingested_files(spark, data_dir)
        .groupBy("segment", "status").agg(F.count(F.lit(1)).alias("records"))
    )
    assert collect_rows(counts.select("segment", "status", "records")) == collect_rows(want)
