"""Pack whole documents into as few training sequences as possible.

Only documents longer than a sequence are cut. Each task packs its own pieces by best-fit
decreasing. Dual feasible functions give a number of sequences that no packing of the same
pieces can stay below. While the tasks together use more than that, the pieces of sequences
with gaps change places between tasks and are packed again.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnframe.llm.common import stored
from vulnframe.llm.tokens import encoder, read_vocabulary

ID_BYTES = 4
#: What tasks hand on: ``room`` is what stays free in the piece's sequence, ``certified``
#: whether its group of pieces can't be packed into fewer sequences.
COLUMNS = {
    "doc_id": pa.int64(),
    "piece": pa.int32(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids": pa.binary(),
    "sequence_id": pa.int64(),
    "offset": pa.int64(),
    "room": pa.int64(),
    "certified": pa.bool_(),
}
SCHEMA = (
    "doc_id long, piece int, start long, length long, ids binary, "
    "sequence_id long, offset long, room long, certified boolean"
)


@lru_cache(maxsize=4)
def _bounding_functions(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of dual feasible functions over lengths 0 to ``size``, and each row's value of a
    full sequence. Lengths whose sum fits a sequence never have larger values in sum."""
    x = np.arange(size + 1)
    rows, full = [x], [size]
    for least in range(1, size // 2 + 1):  # lengths that leave less than ``least`` fill a sequence, shorter ones count nothing
        rows.append(np.where(x > size - least, size, np.where(x < least, 0, x)))
        full.append(size)
    for k in range(1, 33):  # lengths rounded to k-ths of a sequence
        rows.append(np.where((k + 1) * x % size == 0, k * x, (k + 1) * x // size * size))
        full.append(k * size)
    return np.array(rows, np.int64), np.array(full, np.int64)


def least_sequences(lengths: np.ndarray, size: int) -> int:
    """A number of sequences that no packing can stay below; ``lengths[n]``: pieces of length n."""
    rows, full = _bounding_functions(size)
    return int((-(-(rows * lengths).sum(axis=1) // full)).max())


def best_fit_decreasing(lengths: list[int], size: int) -> tuple[list[int], list[int], list[int]]:
    """The sequence and offset of each piece, longest first into the fullest sequence that
    has room, and what stays free in each sequence."""
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit n is set while a sequence has room n
    sequence, offset, free = [0] * len(lengths), [0] * len(lengths), []
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        n = lengths[i]
        fits = rooms >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at = size, len(free)
            free.append(size)
        sequence[i], offset[i], free[at] = at, size - room, room - n
        if room > n:
            with_room[room - n].append(at)
            rooms |= 1 << (room - n)
    return sequence, offset, free


def _packed(pieces: list[tuple], size: int, first_id: int) -> pa.RecordBatch:
    lengths = [p[3] for p in pieces]
    sequence, offset, free = best_fit_decreasing(lengths, size)
    certified = len(free) <= least_sequences(np.bincount(lengths, minlength=size + 1), size)
    own = list(zip(*pieces)) or [[]] * 5
    places = [[first_id + s for s in sequence], offset, [free[s] for s in sequence], [certified] * len(pieces)]
    return pa.record_batch([pa.array(c, t) for c, t in zip([*own, *places], COLUMNS.values())], list(COLUMNS))


def _exchange(gaps: DataFrame, size: int, group_ids: int, number: int) -> DataFrame:
    """Packs pieces again, in groups that mix those of all tasks."""

    def pack_group(key: tuple, table: pa.Table) -> pa.Table:
        rows = table.select(list(COLUMNS)[:5]).sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("ids", "ascending")])
        pieces = list(zip(*[c.to_pylist() for c in rows.columns]))
        return pa.Table.from_batches([_packed(pieces, size, number << 56 | key[0].as_py() << 32)])

    groups = math.ceil((gaps.agg(F.sum("length")).first()[0] or 0) / group_ids) or 1
    group = F.pmod(F.xxhash64(F.lit(number), "sequence_id", "offset"), F.lit(groups)).alias("group")
    mixed = gaps.select("*", group).groupBy("group").applyInArrow(pack_group, SCHEMA)
    return stored(mixed, "best_fit/exchanged")


def _sequences(pieces: DataFrame) -> int:
    return pieces.where("offset = 0").count()


def pack(
    docs: DataFrame,
    size: int = 1024,
    end_id: int = 2,
    vocabulary: str | None = None,
    group_ids: int = 4 << 20,
    exchanges: int = 3,
    spare: float = 0.001,
) -> DataFrame:
    """Pieces of documents with their place in a sequence of at most ``size`` ids.

    Columns: doc_id, piece (from 0), start (ids of the document before the piece), length, ids
    (little-endian unsigned 32-bit), sequence_id, offset. Every document ends with ``end_id``;
    a null or empty text is that id alone. A longer document has pieces of ``size`` ids after a
    first one that may be shorter. Tasks pack about ``group_ids`` ids at a time. Pieces change
    places at most ``exchanges`` times, and only while more than the share ``spare`` of all
    sequences might be saved. Repeated rows are documents of their own, a null doc_id stays
    null, other columns are ignored, and an empty table gives no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())
    end = end_id.to_bytes(ID_BYTES, "little")

    def pack_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, next_id = encoder(shared.value).encode, TaskContext.get().partitionId() << 32
        waiting, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                n = len(ids) // ID_BYTES
                cuts = [0, *range(n % size or size, n + 1, size)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    waiting.append((doc_id, piece, start, stop - start, ids[start * ID_BYTES : stop * ID_BYTES]))
                held += n
                if held >= group_ids:
                    yield _packed(waiting, size, next_id)
                    waiting, held, next_id = [], 0, next_id + len(waiting)
        yield _packed(waiting, size, next_id)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    packed = stored(texts.mapInArrow(pack_texts, SCHEMA), "best_fit/packed")
    sequences, closed, gaps = _sequences(packed), packed.where("room = 0"), packed.where("room > 0")
    for number in range(1, exchanges + 1):
        counts = {r["length"]: r["n"] for r in gaps.groupBy("length").agg(F.count("*").alias("n")).collect()}
        lengths = np.array([counts.get(n, 0) for n in range(size + 1)])  # at most one row for each length
        used = _sequences(gaps)
        if used - least_sequences(lengths, size) <= spare * sequences:
            break
        # First only tasks that may do better by themselves, then all with gaps: one may hold
        # the short documents that another lacks.
        staying, moving = (gaps.where("certified"), gaps.where("NOT certified")) if number == 1 else (None, gaps)
        exchanged = _exchange(moving, size, group_ids, number)
        if _sequences(exchanged) < _sequences(moving):
            closed, gaps = closed.unionByName(exchanged.where("room = 0")), exchanged.where("room > 0")
            gaps = gaps.unionByName(staying) if staying else gaps
        elif number > 1:
            break
    return closed.unionByName(gaps).drop("room", "certified")
