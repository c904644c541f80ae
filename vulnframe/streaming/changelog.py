"""An upsert table fed by the micro-batches of a streaming query.

Every micro-batch writes the rows it changed to its own folder
``batch=NNNNNNNNNNNN/attempt=<id>``. The current table is, per key, the row of
the newest batch. A batch that is replayed after a failure (the stream
restarts from its checkpoint) writes a second attempt holding the same rows;
readers take one committed attempt per batch, so nothing is doubled and
nothing has to be deleted. ``compact`` folds all batches up to one into a
snapshot so readers stop scanning old batch folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vulnframe.session import list_dirs, path_exists

BATCH = "batch"
SNAPSHOT = "snapshot"


def _committed_attempt(spark: SparkSession, folder: str) -> str | None:
    for d in list_dirs(spark, folder):
        if d.startswith("attempt=") and path_exists(spark, f"{folder}/{d}/_SUCCESS"):
            return f"{folder}/{d}"
    return None


def committed_batches(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """(batch id, folder of one committed attempt) for every committed batch."""
    out = []
    for d in list_dirs(spark, table):
        if d.startswith(f"{BATCH}="):
            p = _committed_attempt(spark, f"{table}/{d}")
            if p:
                out.append((int(d.split("=", 1)[1]), p))
    return sorted(out)


def latest_snapshot(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """(last batch folded in, folder) of the newest committed snapshot."""
    best = None
    for d in list_dirs(spark, f"{table}/{SNAPSHOT}"):
        if d.startswith("upto="):
            p = _committed_attempt(spark, f"{table}/{SNAPSHOT}/{d}")
            if p:
                n = int(d.split("=", 1)[1])
                best = (n, p) if best is None or n > best[0] else best
    return best


def write_batch(df: DataFrame, table: str, batch_id: int) -> bool:
    """Write one micro-batch's changed rows. A batch already committed by an
    earlier attempt is left as it is. Returns whether rows were written."""
    spark = df.sparkSession
    folder = f"{table}/{BATCH}={batch_id:012d}"
    if _committed_attempt(spark, folder):
        return False
    df.write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex}")
    return True


def read_current(
    spark: SparkSession, table: str, key: list[str], schema: StructType, before: int | None = None
) -> DataFrame:
    """Per key the row of the newest batch (optionally only batches < ``before``).

    One aggregation shuffled on the key: each task keeps one candidate per key
    before the shuffle, so repeated updates of a hot key do not pile up."""
    snap = latest_snapshot(spark, table)
    parts: list[DataFrame] = []
    floor = -1
    if snap and (before is None or snap[0] < before):
        floor = snap[0]
        parts.append(spark.read.schema(schema).parquet(snap[1]).withColumn("_batch", F.lit(snap[0]).cast("long")))
    for b, p in committed_batches(spark, table):
        if b > floor and (before is None or b < before):
            parts.append(spark.read.schema(schema).parquet(p).withColumn("_batch", F.lit(b).cast("long")))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    cols = [c for c in schema.fieldNames() if c not in key]
    if not cols:
        return rows.select(*key).distinct()
    win = F.max_by(F.struct(*cols), F.col("_batch"))
    return rows.groupBy(*key).agg(win.alias("_w")).select(*key, *[F.col(f"_w.{c}").alias(c) for c in cols])


def compact(spark: SparkSession, table: str, key: list[str], schema: StructType) -> str | None:
    """Fold every committed batch into a new snapshot; returns its folder."""
    batches = committed_batches(spark, table)
    if not batches:
        return None
    upto = batches[-1][0]
    current = read_current(spark, table, key, schema, before=upto + 1)
    folder = f"{table}/{SNAPSHOT}/upto={upto:012d}"
    if _committed_attempt(spark, folder):
        return _committed_attempt(spark, folder)
    path = f"{folder}/attempt={uuid.uuid4().hex}"
    current.write.mode("errorifexists").parquet(path)
    return path
