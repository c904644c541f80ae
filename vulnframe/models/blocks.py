"""Training rows in packed blocks, and fits that run on them.

A block holds its rows sparsely: a cell for every value that isn't like 0. A table of up to
``BLOCK_ROWS`` rows is one block, and each Spark task fits other models on it. A larger one is
cut into blocks, one for each task of a barrier stage; then the tasks fit the same model
together and add up their sums (of gradients, of histograms) at every step. Boosted trees need
many sums one after the other, and a barrier takes a second for each, so ordinary jobs add up
theirs.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, BarrierTaskContext, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnframe.session import shared_dir

SEED = 42
BLOCK_ROWS = 200_000

#: Adds up an array over all blocks.
Sum = Callable[[np.ndarray], np.ndarray]


@dataclass
class Rows:
    """The rows of one block. Cells are in the order of ``at``, a feature or a bin of one."""

    label: np.ndarray
    fold: np.ndarray
    made: np.ndarray  # synthetic rows
    row: np.ndarray
    at: np.ndarray
    value: np.ndarray

    @classmethod
    def unpacked(cls, data: Sequence[bytes]) -> Rows:
        return cls(*[np.frombuffer(d, np.int32) for d in data[:-1]], np.frombuffer(data[-1]))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The feature values of a batch, a row for each of its rows."""
    return batch["vec"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def packed(train: DataFrame, coder, blocks: int) -> DataFrame:
    """One row for each block: its records and its packed rows. ``coder.cells`` tells which
    values of a matrix make cells."""

    marks = ["label", "fold", "synthetic"]

    def thin(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in filter(len, batches):
            row, at, value = coder.cells(matrix(b))
            order, ends = np.argsort(row, kind="stable"), np.cumsum(np.bincount(row, minlength=len(b)))
            offsets = pa.array(np.append(0, ends).astype(np.int32))
            cells = [pa.ListArray.from_arrays(offsets, pa.array(a[order].astype(t))) for a, t in ((at, np.int32), (value, float))]
            yield pa.record_batch([b["record"], *[b[c] for c in marks], *cells], ["record", *marks, "at", "value"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, records = [], []
        for b in filter(len, batches):
            row = len(records) + np.repeat(np.arange(len(b)), b["at"].value_lengths().to_numpy(zero_copy_only=False))
            cells = [b[c].flatten().to_numpy(zero_copy_only=False) for c in ("at", "value")]
            parts.append((*[b[c].to_numpy(zero_copy_only=False) for c in marks], row, *cells))
            records += b["record"].to_pylist()
        if records:
            label, fold, made, row, at, value = map(np.concatenate, zip(*parts))
            order = np.argsort(at, kind="stable")
            data = [a.astype(np.int32).tobytes() for a in (label, fold, made, row[order], at[order])]
            data.append(value[order].astype(float).tobytes())
            yield pa.record_batch([pa.array([records]), pa.array([data], pa.list_(pa.binary()))], ["records", "data"])

    rows = train.select("record", F.col("label").cast("int"), F.col("fold").cast("int"), "synthetic", "vec")
    # Only cells are dealt out: all values of a block are many times as much.
    rows = rows.mapInArrow(thin, "record string, label int, fold int, synthetic boolean, at array<int>, value array<double>")
    rows = rows.repartition(blocks, "record").sortWithinPartitions("record")
    return rows.mapInArrow(pack, "records array<string>, data array<binary>")


@contextmanager
def spread(train: DataFrame, coder, block_rows: int) -> Iterator[RDD]:
    """The packed rows as kept blocks, enough of them to use all cores."""
    context = train.sparkSession.sparkContext
    shared_dir(train.sparkSession)  # makes sure a checkpoint folder is set
    number = max(-(-train.count() // block_rows), context.defaultParallelism)
    data = packed(train, coder, number).select("data").rdd.map(lambda r: [bytes(d) for d in r["data"]])
    data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield data
    finally:
        data.unpersist()


def summed(part: np.ndarray) -> np.ndarray:
    """The sum of the parts of all tasks of a barrier stage."""
    sent = BarrierTaskContext.get().allGather(base64.b64encode(np.ascontiguousarray(part, float).tobytes()).decode())
    return sum(np.frombuffer(base64.b64decode(s)) for s in sent).reshape(part.shape)


def run(train: DataFrame, coder, jobs: list[tuple[int, int, int]], work: Callable, schema: str, block_rows: int) -> DataFrame:
    """``work((fit, fold, part), records, rows, sum)`` for every job, on one block or on all together."""
    blocks = -(-max(train.count(), 1) // block_rows)
    data = packed(train, coder, blocks)
    if blocks > 1:

        def together(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = [r for b in batches for r in b.to_pylist()][0]
            for job in jobs:
                yield from work(job, block["records"], Rows.unpacked(block["data"]), summed)

        return data.mapInArrow(together, schema, barrier=True)

    def apart(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                yield from work((r["fit"], r["fold"], r["part"]), r["records"], Rows.unpacked(r["data"]), lambda part: part)

    todo = train.sparkSession.sparkContext.parallelize(jobs, len(jobs)).toDF("fit int, fold int, part int")
    return todo.crossJoin(F.broadcast(data)).mapInArrow(apart, schema)  # one row of at most ``block_rows`` records
