"""Structured Streaming jobs over delivered advisory files and the known-exploited list.

* ``start_ingest`` keeps the flat advisory table current per path while files
  are delivered: a stateful aggregation holds, per path, the newest delivery
  (latest ``modified``, ties: greatest body), and every micro-batch upserts the
  paths it changed into a change-log table. Bad bodies go to a quarantine file
  sink as they arrive.
* ``start_status_counts`` keeps running segment x status counts. A
  change-log table holds what each path's current delivery counts under, so a
  re-delivery replaces the old contribution.
* ``start_list_matches`` follows the known-exploited list and keeps, per listed
  advisory id present in the flat snapshot, the first listing date and the
  number of list rows.

All jobs keep their progress and state in checkpoints under one root folder,
so a stopped job restarted on the same root resumes without loss or double
counting. Sources are file streams (new Parquet files in a folder, in arrival
order); ``files_per_batch`` bounds each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vulnframe.functions.columns import norm_id, parse_date
from vulnframe.operators import classify as C
from vulnframe.operators import extract as X
from vulnframe.operators import ingest as G
from vulnframe.session import is_dir
from vulnframe.streaming import changelog


def file_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``source`` (a folder or one file) in arrival
    order. The schema is taken from the files' footers, never inferred from rows.
    A file stream watches a folder, so a single file is streamed as its folder
    filtered to that file's name."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if not is_dir(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
        source = folder or "."
    return reader.parquet(source)


# Every this many micro-batches the change-log table is folded into a snapshot, so
# readers of a long-running stream list and scan a bounded number of batch folders.
COMPACT_EVERY = 100


def _upsert(batch: DataFrame, table: str, batch_id: int, key: list[str]) -> None:
    changelog.write_batch(batch, table, batch_id)
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        changelog.compact(batch.sparkSession, table, key, batch.schema)


def _start(writer, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


# ---------------------------------------------------------------------------
# Incremental ingest


def parsed_deliveries(deliveries: DataFrame) -> DataFrame:
    """Every delivery parsed once: outcome, body length and the flat row."""
    return G.classify_deliveries(deliveries).select(
        "path", "modified", "body", "outcome",
        F.coalesce(F.length("body"), F.lit(0)).cast("int").alias("body_length"),
        F.struct(*X.flat_columns()).alias("flat"),
    )


def ingest_paths(root: str) -> dict[str, str]:
    return {
        "table": f"{root}/advisories",
        "quarantine": f"{root}/quarantine",
        "ck_table": f"{root}/_checkpoints/advisories",
        "ck_quarantine": f"{root}/_checkpoints/quarantine",
    }


def start_ingest(
    deliveries: DataFrame, root: str, available_now: bool = True, interval: str = "1 minute"
) -> list[StreamingQuery]:
    """Start the ingest stream over a streaming DataFrame of deliveries
    (path, modified, body). Returns the running queries (table, quarantine)."""
    p = ingest_paths(root)
    parsed = parsed_deliveries(deliveries)

    bad = parsed.where(F.col("outcome") == "error").select("path", "modified", "body_length")
    q_bad = _start(
        bad.writeStream.format("parquet").option("path", p["quarantine"]).outputMode("append"),
        p["ck_quarantine"], available_now, interval,
    )

    # The state keeps one winning delivery per path; a late, older delivery loses
    # against it and leaves the table as it is.
    win = F.max_by(F.struct("outcome", "flat"), F.struct("modified", "body"))
    latest = parsed.groupBy("path").agg(win.alias("w")).select("path", "w.outcome", "w.flat")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _upsert(batch, p["table"], batch_id, ["path"])

    q_table = _start(
        latest.writeStream.outputMode("update").foreachBatch(upsert), p["ck_table"], available_now, interval
    )
    return [q_table, q_bad]


def ingested_schema(spark: SparkSession) -> StructType:
    """Schema of the change-log rows of the ingest stream (path, outcome, flat)."""
    empty = spark.createDataFrame([], "path string, modified timestamp, body string")
    return parsed_deliveries(empty).select("path", "outcome", "flat").schema


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """The current flat table: one row per path whose winning delivery is a
    published advisory, in flat-table column order."""
    cur = changelog.read_current(spark, ingest_paths(root)["table"], ["path"], ingested_schema(spark))
    return cur.where(F.col("outcome") == "ok").select("path", "flat.*").select(*X.FLAT_ORDER)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(ingest_paths(root)["quarantine"])


# ---------------------------------------------------------------------------
# Running segment x status counts

COUNTED_SCHEMA = StructType([StructField(c, StringType()) for c in ("path", "segment", "status")])


def classified_deliveries(deliveries: DataFrame, kev: DataFrame) -> DataFrame:
    """Per delivery: path, its ordering key (modified in microseconds, body) and
    the segment/status it counts under (null when it yields no flat row)."""
    parsed = parsed_deliveries(deliveries).select(
        "path", F.unix_micros("modified").alias("modified"), "body", "outcome", "flat.*"
    )
    # A delivery without an advisory gets an id that isn't blank, so that it is kept and all
    # bodies are parsed once.
    ok = F.col("outcome") == "ok"
    keyed = parsed.withColumn("cve_id", F.when(ok, F.col("cve_id")).otherwise("-"))
    tagged = C.classify(keyed, kev, packed_urls=False, numeric_score=True, keep=["path", "modified", "body", "outcome"])
    return tagged.select("path", "modified", "body", F.when(ok, F.col("segment")).alias("segment"), F.when(ok, F.col("status")).alias("status"))


def status_paths(root: str) -> dict[str, str]:
    return {"table": f"{root}/status_counts", "ck": f"{root}/_checkpoints/status_counts"}


def start_status_counts(
    deliveries: DataFrame, kev: DataFrame, root: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Start the running counts over a streaming DataFrame of deliveries.

    The state keeps one winning delivery per path, and every micro-batch upserts what the
    paths it changed count under. A re-delivery so replaces the earlier one's contribution."""
    p = status_paths(root)
    win = F.max_by(F.struct("segment", "status"), F.struct("modified", "body"))
    latest = classified_deliveries(deliveries, kev).groupBy("path").agg(win.alias("w")).select("path", "w.segment", "w.status")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _upsert(batch, p["table"], batch_id, ["path"])

    return _start(latest.writeStream.outputMode("update").foreachBatch(upsert), p["ck"], available_now, interval)


def read_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current counts; only segment-status pairs with a positive count."""
    cur = changelog.read_current(spark, status_paths(root)["table"], ["path"], COUNTED_SCHEMA)
    return cur.where("segment IS NOT NULL").groupBy("segment", "status").agg(F.count(F.lit(1)).alias("records"))


# ---------------------------------------------------------------------------
# Known-exploited list matches

MATCH_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("first_added", StringType()),
    StructField("entries", LongType()),
])


def list_paths(root: str) -> dict[str, str]:
    return {"table": f"{root}/list_matches", "ck": f"{root}/_checkpoints/list_matches"}


def start_list_matches(
    kev_stream: DataFrame, record_ids: DataFrame, root: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Start following the list. ``record_ids`` is a static DataFrame with one
    column ``id`` (normalised advisory ids, distinct), read once per batch."""
    p = list_paths(root)
    entries = kev_stream.select(
        norm_id(F.col("cve_id")).alias("id"), parse_date(F.col("date_added")).alias("added")
    ).where(F.col("id") != "")
    # The state holds one small row per listed id; each list row is counted once.
    per_id = entries.groupBy("id").agg(
        F.min("added").cast("string").alias("first_added"), F.count(F.lit(1)).alias("entries")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _upsert(batch.join(record_ids, "id", "left_semi"), p["table"], batch_id, ["id"])

    return _start(per_id.writeStream.outputMode("update").foreachBatch(upsert), p["ck"], available_now, interval)


def read_list_matches(spark: SparkSession, root: str) -> DataFrame:
    cur = changelog.read_current(spark, list_paths(root)["table"], ["id"], MATCH_SCHEMA)
    return cur.select("id", F.col("first_added").cast("date").alias("first_added"), "entries")


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
