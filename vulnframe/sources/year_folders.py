"""Advisory documents delivered as JSON files in one folder per year, cves/<year>/."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnframe.session import full_path, list_dirs

YEARS = range(2021, 2026)
#: Names that a task hands on at a time, and bytes of the files that it has read.
NAMES, BYTES = 10_000, 16_000_000


def _entries(folder: str) -> Iterator[os.DirEntry]:
    """Folders and .json files in a folder. Like Spark, it leaves out names that begin with . or _."""
    with os.scandir(folder) as found:
        for e in found:
            if e.name[0] not in "._" and (e.is_dir() or e.name.endswith(".json")):
                yield e


def _below(path: str) -> Iterator[str]:
    """The file itself, or all files at any depth below a folder."""
    return chain.from_iterable(_below(e.path) for e in _entries(path)) if os.path.isdir(path) else iter([path])


def _content(file: str) -> tuple[int | None, str | None]:
    try:
        with open(file, "rb") as f:
            return os.fstat(f.fileno()).st_mtime_ns // 1000, f.read().decode() or None
    except (OSError, UnicodeDecodeError):
        return None, None


def _read_by_tasks(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """The documents in folders of a mounted disk. Tasks list them as well, so the names of the
    files never meet on the driver."""

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = []
        for e in chain.from_iterable(_entries(f) for b in batches for f in b["path"].to_pylist()):
            names.append(e.path)
            if len(names) == NAMES:
                yield pa.record_batch([pa.array(names)], ["path"])
                names = []
        yield pa.record_batch([pa.array(names, pa.string())], ["path"])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        schema = pa.schema({"path": pa.string(), "modified": pa.int64(), "body": pa.string()})
        for file in chain.from_iterable(_below(p) for b in batches for p in b["path"].to_pylist()):
            modified, body = _content(file)
            rows.append({"path": os.path.relpath(file, root), "modified": modified, "body": body})
            size += len(body or "") + len(file)
            if size > BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    found = spark.createDataFrame([(f,) for f in folders], "path string").repartition(len(folders)).mapInArrow(listed, "path string")
    files = found.repartition(8 * spark.sparkContext.defaultParallelism).mapInArrow(read, "path string, modified long, body string")
    return files.withColumn("modified", F.timestamp_micros("modified"))


def advisory_documents(spark: SparkSession, root: str, years: Iterable[int] | str = YEARS) -> DataFrame:
    """(path, modified, body) of every .json file below cves/<year> of the chosen years.

    ``years`` may be 'all'. The folder decides the year, and one that does not exist adds
    nothing. ``path`` is relative to ``root``. The body of a file that is empty, cannot be read
    or is not UTF-8 is null.
    """
    wanted = None if years == "all" else {str(y) for y in years}
    base = f"{root.rstrip('/')}/cves"
    folders = [d for d in list_dirs(spark, base) if d.isdecimal() and (wanted is None or d in wanted)]
    if not folders:
        return spark.createDataFrame([], "path string, modified timestamp, body string")
    full = full_path(spark, root).rstrip("/")
    if full.startswith("file:"):
        local = "/" + full.removeprefix("file:").lstrip("/")
        return _read_by_tasks(spark, local, [f"{local}/cves/{d}" for d in folders])
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.json")
    reader = reader.option("ignoreCorruptFiles", True).option("ignoreMissingFiles", True)
    files = reader.load([f"{base}/{d}" for d in folders])
    bodies = files.select(
        F.substring("path", len(full) + 2, 2**31 - 1).alias("path"),
        F.col("modificationTime").alias("modified"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
    )
    # Spark leaves out empty and unreadable files when it reads; its list of files has them.
    start = len(urlparse(full).path) + 1
    names = [(unquote(urlparse(f).path)[start:],) for f in files.inputFiles()]
    return spark.createDataFrame(names, "path string").join(bodies, "path", "left")
