"""Draw the documents of a corpus that read most like a target collection.

A text is a bag of words and word pairs, each hashed to a bucket. A bucket's gain is the
logarithm of how much more often the target uses it than the corpus does, a document's
weight is the mean gain of its features, and a seeded Gumbel draw of the weights picks the
documents: the higher the weight, the likelier.

Words get their hashes from an Aho-Corasick automaton. It holds distinct words between
delimiters, each with its CRC-32 and its length, and hands out these two numbers for every
word that it meets in a text. The CRC-32 of a pair follows from those of its words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnframe.llm.common import stored

#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a
#: space. Bytes of other characters stay, so UTF-8 texts are cut in the same places.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
CHUNK_BYTES = 1 << 20


def _byte_steps() -> np.ndarray:
    """What each value of the lowest byte adds to a CRC-32 when one more byte goes in."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> 1) ^ np.where(step & 1, np.uint32(0xEDB88320), np.uint32(0))
    return step


BYTE_STEPS = _byte_steps()


def _zero_byte_tables(powers: int = 32) -> np.ndarray:
    """tables[k, i, b]: what byte i of a CRC-32, if it is b, becomes after 2**k zero bytes."""
    values = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    tables = [BYTE_STEPS[values & 255] ^ (values >> 8)]
    while len(tables) < powers:
        tables.append(_through(tables[-1], tables[-1]))
    return np.stack(tables)


def _through(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][(crcs >> 8) & 255] ^ table[2][(crcs >> 16) & 255] ^ table[3][crcs >> 24]


ZERO_BYTES = _zero_byte_tables()


def joined_crcs(first: np.ndarray, second: np.ndarray, second_length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings one after the other, from the CRC-32 of each."""
    moved = first.copy()
    for k in range(int(second_length.max(initial=0)).bit_length()):
        odd = np.flatnonzero((second_length >> k) & 1)
        moved[odd] = _through(ZERO_BYTES[k], moved[odd])
    return moved ^ second


def slice_crcs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, most_steps: int = 48) -> np.ndarray:
    """CRC-32 of many slices of ``data`` at once, a byte of each in every step."""
    order = np.argsort(-lengths, kind="stable")
    at, left = starts[order], lengths[order]
    crcs = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for i in range(min(int(left.max(initial=0)), most_steps)):
        n = int(np.searchsorted(-left, -i))  # slices with more than i bytes
        crcs[:n] = BYTE_STEPS[(crcs[:n] ^ data[at[:n] + i]) & 255] ^ (crcs[:n] >> 8)
    for i in range(int(np.searchsorted(-left, -most_steps))):
        crcs[i] = zlib.crc32(data[at[i] : at[i] + left[i]]) ^ 0xFFFFFFFF
    out = np.empty_like(crcs)
    out[order] = crcs ^ np.uint32(0xFFFFFFFF)
    return out


class WordCodes:
    """CRC-32 and length of the words of a text.

    The automaton learns the words that repeat within a piece of text, up to ``most_words``,
    so that it stays small and fast. The codes of all others are computed from their bytes,
    with equal result.
    """

    def __init__(self, most_words: int = 20_000, least_repeats: int = 3):
        import ahocorasick

        self._known = ahocorasick.Automaton()
        self._most, self._least = most_words, least_repeats

    def _learn(self, text: bytes, starts: np.ndarray, codes: np.ndarray) -> None:
        _, first, n = np.unique(codes, return_index=True, return_counts=True)
        often = first[n >= self._least][: self._most - len(self._known)]
        if len(often) > len(self._known) // 4:  # a few large steps, as each builds all links anew
            for start, code in zip(starts[often].tolist(), codes[often].tolist()):
                self._known.add_word(text[start - 1 : start + (code >> 32) + 1].decode("latin-1"), code)
            self._known.make_automaton()

    def scan(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word of ``text`` ends, its CRC-32 and its length in bytes. The text is
        lower-cased, with spaces for delimiters, and has one at both ends."""
        data = np.frombuffer(text, np.uint8)
        edges = np.flatnonzero(np.diff(data == 32)) + 1
        starts, ends = edges[::2], edges[1::2]
        codes = np.full(len(ends), -1, np.int64)
        if len(self._known):
            # One character for each byte, so that the automaton's places are those of the bytes.
            found = np.fromiter(chain.from_iterable(self._known.iter(text.decode("latin-1"))), np.int64).reshape(-1, 2)
            codes[np.searchsorted(ends, found[:, 0])] = found[:, 1]
        rest = np.flatnonzero(codes < 0)
        if len(rest):
            lengths = ends[rest] - starts[rest]
            codes[rest] = lengths << 32 | slice_crcs(data, starts[rest], lengths)
            self._learn(text, starts[rest], codes[rest])
        return ends, (codes & 0xFFFFFFFF).astype(np.uint32), codes >> 32


@lru_cache(maxsize=1)
def word_codes() -> WordCodes:
    """One automaton for each Python worker, kept from task to task."""
    return WordCodes()


def text_buckets(texts: list[bytes], buckets: int) -> list[np.ndarray]:
    """The buckets of each text's words and word pairs, repeats included."""
    joined = b" ".join([b"", *texts, b""]).translate(PLAIN)
    ends, crcs, lengths = word_codes().scan(joined)
    last = np.cumsum([len(t) + 1 for t in texts])  # where the space after each text is
    n_words = np.diff(np.searchsorted(ends, last, side="right"), prepend=0)
    spaced = joined_crcs(crcs, np.uint32(zlib.crc32(b" ")), np.ones_like(lengths))
    single = (crcs % buckets).astype(np.uint32)
    pairs = (joined_crcs(spaced[:-1], crcs[1:], lengths[1:]) % buckets).astype(np.uint32)
    out, at = [], 0
    for n in n_words.tolist():
        out.append(np.concatenate([single[at : at + n], pairs[at : at + max(n - 1, 0)]]))
        at += n
    return out


def features(texts: DataFrame, key: str, buckets: int = 10_000) -> DataFrame:
    """(key, n_words, buckets) of every text; buckets are unsigned 32-bit little-endian."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, column = batch.column(0), batch.column(1).cast(pa.large_binary())
            ends = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(column), 0).to_numpy())
            first = 0
            while first < len(ends):  # about a megabyte of text at once
                before = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, before + CHUNK_BYTES)))
                found = text_buckets([t or b"" for t in column[first:last].to_pylist()], buckets)
                n_words = pa.array([(len(b) + 1) // 2 for b in found], pa.int64())
                data = pa.array([b.tobytes() for b in found], pa.binary())
                yield pa.record_batch([keys[first:last], n_words, data], ["key", "n_words", "buckets"])
                first = last

    rows = texts.select(F.col(key).cast("long").alias("key"), F.col("text").cast("string"))
    return rows.mapInArrow(scan, "key long, n_words long, buckets binary")


def bucket_counts(found: DataFrame, buckets: int) -> DataFrame:
    """(bucket, n): how often each bucket occurs. Tasks hand on one sum for each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for one in batch.column(0):
                total += np.bincount(np.frombuffer(one.as_py(), np.uint32), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return found.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """floor(1000 ln(p / q)) of each bucket: p its share in the target, q in the corpus, both
    with one occurrence added to every bucket."""
    counts = (
        corpus.select("bucket", F.col("n").alias("s"), F.lit(0).alias("t"))
        .union(target.select("bucket", F.lit(0), "n"))
        .union(corpus.sparkSession.range(buckets).select("id", F.lit(0), F.lit(0)))
        .groupBy("bucket").agg(F.sum("s").cast("double").alias("s"), F.sum("t").cast("double").alias("t"))
    )
    rows = np.array(counts.orderBy("bucket").collect())  # one row for each bucket
    s, t = rows[:, 1], rows[:, 2]
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def weigh(found: DataFrame, gains: np.ndarray) -> DataFrame:
    """(key, n_words, n_features, weight): the floored mean gain of a text's features."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [(len(b) // 4, int(gains[np.frombuffer(b, np.uint32)].sum())) for b in batch.column(2).to_pylist()]
            n = pa.array([n for n, _ in sums], pa.int64())
            weight = pa.array([total // n if n else 0 for n, total in sums], pa.int64())
            yield pa.record_batch([batch.column(0), batch.column(1), n, weight], ["key", "n_words", "n_features", "weight"])

    return found.mapInArrow(score, "key long, n_words long, n_features long, weight long")


def ranked(rows: DataFrame, *order: F.Column) -> DataFrame:
    """Adds ``rank`` (from 1) in the given order. Ranges of rows are sorted apart; the row
    counts of the ranges before it give each range its first rank."""
    place = F.monotonically_increasing_id()  # the range in the upper bits, the row below
    cut = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place), "resampling/ranges")
    part = F.shiftright("_place", 33)
    sizes = {r["part"]: r["n"] for r in cut.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    first, starts = 1, []
    for p in sorted(sizes):  # one number for each range, not for each row
        starts.append((p, first))
        first += sizes[p]
    starts = rows.sparkSession.createDataFrame(starts, "_part long, _first long")
    row = F.col("_place").bitwiseAND((1 << 33) - 1)
    return cut.join(F.broadcast(starts), part == F.col("_part"), "left").withColumn("rank", F.col("_first") + row).drop("_place", "_part", "_first")


def draw(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draws ``percent`` of the documents that have at least ``least_words`` words.

    Returns doc_id, n_words, n_features, weight, score and rank of every document; the rank
    is null where a document isn't drawn. Null and empty texts have no features and weight 0.
    A null doc_id has one draw of its own, rows equal in doc_id share theirs, and equal
    scores go by doc_id, nulls first. Other columns are ignored. An empty table gives no
    rows; an empty target makes rare features count more than frequent ones.
    """
    found = stored(features(docs, "doc_id", buckets), "resampling/features")
    wanted = bucket_counts(features(target.select(F.lit(0).alias("key"), "text"), "key", buckets), buckets)
    weighed = weigh(found, bucket_gains(bucket_counts(found, buckets), wanted, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    luck = F.floor(-1000 * F.log(-F.log((h + 0.5) / float(1 << 32))))
    scored = weighed.withColumnRenamed("key", "doc_id").withColumn("score", F.col("weight") + luck.cast("long"))
    # Documents that can't be drawn come last, so that the others have the first ranks.
    able = F.col("n_words") >= least_words
    order = ranked(scored.withColumn("_able", able), F.desc("_able"), F.desc("score"), F.asc("doc_id"))
    drawn = found.where(able).count() * percent // 100
    return order.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("_able")
