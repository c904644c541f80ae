"""Pack tokenized documents into training sequences of a fixed length.

Each task keeps a fixed number of open windows. A document's full windows leave at
once; its rest goes to the open window that it fills best. When none has room, the
fullest is topped up with the start of the rest and leaves. What is still open at the
end of all tasks is packed once more, a group of tasks at a time, so that only one
window of each group is padded.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnframe.llm.common import stored
from vulnframe.llm.tokens import encoder, read_vocabulary

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, task int, is_open boolean"
)
ARROW_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("task", pa.int32()),
        ("is_open", pa.bool_()),
    ]
)
ID_BYTES = 4
FLUSH_BYTES = 16 << 20


class Packer:
    """Places runs of token ids into windows; finished pieces gather in ``done``."""

    def __init__(self, task: int, size: int, open_windows: int, first_id: int = 0):
        self.task, self.size, self.most_open = task, size, open_windows
        self.next_id = first_id
        self.free: list[tuple[int, int]] = []  # (free ids, window), ascending
        self.pieces: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []
        self.done_bytes = 0

    def _new_window(self) -> int:
        self.next_id += 1
        self.pieces[self.next_id] = []
        return self.next_id

    def _put(self, window: int, room: int, doc: tuple, start: int, ids: bytes) -> None:
        doc_id, doc_tokens = doc
        n = len(ids) // ID_BYTES
        self.pieces[window].append((doc_id, start, n, ids, doc_tokens, window, self.size - room, self.task))
        if n == room:
            self._close(window, False)
        else:
            insort(self.free, (room - n, window))

    def _close(self, window: int, is_open: bool) -> None:
        for piece in self.pieces.pop(window):
            self.done.append((*piece, is_open))
            self.done_bytes += len(piece[3])

    def add(self, doc_id: int | None, doc_tokens: int, ids: bytes, start: int = 0) -> None:
        doc, at, left = (doc_id, doc_tokens), 0, len(ids) // ID_BYTES
        while left:
            best = bisect_left(self.free, (left, -1)) if left < self.size else len(self.free)
            if best < len(self.free):
                room, window = self.free.pop(best)
            elif left < self.size and len(self.free) >= self.most_open:
                room, window = self.free.pop(0)  # the fullest takes what it can and leaves
            else:
                room, window = self.size, self._new_window()
            n = min(room, left)
            self._put(window, room, doc, start + at, ids[at * ID_BYTES : (at + n) * ID_BYTES])
            at, left = at + n, left - n

    def finish(self) -> None:
        for _, window in self.free:
            self._close(window, True)
        self.free = []

    def flush(self) -> pa.RecordBatch:
        columns = list(zip(*self.done)) or [[] for _ in ARROW_SCHEMA]
        self.done, self.done_bytes = [], 0
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, ARROW_SCHEMA)], schema=ARROW_SCHEMA)


def pack(
    docs: DataFrame,
    size: int = 2048,
    open_windows: int = 16,
    end_id: int = 1,
    vocabulary: str | None = None,
    tasks_per_merge: int = 64,
) -> DataFrame:
    """Pieces of documents with their place in a sequence.

    Columns: doc_id, start (ids of the document before the piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset. Every document
    ends with ``end_id``; a null or empty text is that id alone. Repeated rows are
    documents of their own, a null doc_id stays null, other columns are ignored, and an
    empty table gives no pieces. ``vocabulary`` is the text of a rank file.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary or read_vocabulary())
    end = end_id.to_bytes(ID_BYTES, "little")

    def pack_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encode = TaskContext.get().partitionId(), encoder(shared.value).encode
        packer = Packer(task, size, open_windows, task << 32)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                packer.add(doc_id, len(ids) // ID_BYTES, ids)
                if packer.done_bytes > FLUSH_BYTES:
                    yield packer.flush()
        packer.finish()
        yield packer.flush()

    def pack_rests(key: tuple, table: pa.Table) -> pa.Table:
        # One open window: whatever does not fit is cut, so only the last is padded.
        packer = Packer(key[0].as_py(), size, 1, -((key[0].as_py() + 1) << 32))
        rows = table.select(["doc_id", "doc_tokens", "ids", "start"]).sort_by(
            [("doc_id", "ascending"), ("start", "ascending")]
        )
        for batch in rows.to_batches():
            for doc_id, doc_tokens, ids, start in zip(*[c.to_pylist() for c in batch.columns]):
                packer.add(doc_id, doc_tokens, ids, start)
        packer.finish()
        return pa.Table.from_batches([packer.flush()])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    packed = stored(texts.mapInArrow(pack_texts, PIECE_SCHEMA), "packing/pieces")
    group = F.floor(F.col("task") / tasks_per_merge).cast("int")
    rests = packed.where("is_open").withColumn("task", group).groupBy("task").applyInArrow(pack_rests, PIECE_SCHEMA)
    return packed.where("NOT is_open").unionByName(rests).drop("task", "is_open")
