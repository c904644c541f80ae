"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Vectors are cut in two halves and each half is quantised on its own, so a few hundred
centroids make tens of thousands of cells. For a query, pairs of centroids are visited in
the order of their summed distance, which a heap yields one by one, until the cells hold
a share of all vectors; these are ranked by the exact inner product. That share is
measured on a sample, as the least that reaches the wanted recall: small for clustered
vectors, large for vectors without structure.

Equal vectors are searched once. Cells are gathered into blocks of bounded size, and each
block meets the queries that visit it in blocks of bounded size as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnframe.llm.common import extended, hashed_sample, stored


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of vectors of one length as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def centroids(x: np.ndarray, k: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """k-means; an empty cluster keeps its centroid."""
    found = x[np.random.default_rng(seed).choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        own = nearest_centroid(x, found)
        size = np.bincount(own, minlength=len(found))
        total = np.zeros_like(found)
        np.add.at(total, own, x)
        found = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], found)
    return found


def nearest_centroid(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    return np.argmin((c * c).sum(1) - 2 * x @ c.T, axis=1)


@dataclass
class MultiIndex:
    """Centroids of both halves, the number of vectors in each cell, and the share of all
    vectors that a search examines."""

    halves: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray
    share: float = 1.0

    def cells(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.halves[0].shape[1]
        return nearest_centroid(x[:, :cut], self.halves[0]), nearest_centroid(x[:, cut:], self.halves[1])

    def visits(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Cells in ascending order of summed distance (minus the inner products)."""
        cut = self.halves[0].shape[1]
        near = [-(c @ q) for c, q in zip(self.halves, (query[:cut], query[cut:]))]
        order = [np.argsort(n, kind="stable") for n in near]
        a, b = (n[o].tolist() for n, o in zip(near, order))
        rows, columns = order[0].tolist(), order[1].tolist()
        heap, reached = [(a[0] + b[0], 0, 0)], [0] * len(a)
        while heap:
            _, i, j = heappop(heap)
            yield rows[i], columns[j]
            reached[i] = j + 1
            if j + 1 < len(b) and (i == 0 or reached[i - 1] > j + 1):
                heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if i + 1 < len(a) and reached[i + 1] == j:
                heappush(heap, (a[i + 1] + b[j], i + 1, j))

    def visited(self, query: np.ndarray, least: int) -> np.ndarray:
        """The cells to examine, as a 0/1 table: they hold the share, and ``least`` vectors."""
        wanted, held = max(self.share * self.sizes.sum(), least), 0
        table = np.zeros(self.sizes.shape, bool)
        for i, j in self.visits(query):
            table[i, j] = True
            held += self.sizes[i, j]
            if held >= wanted:
                break
        return table


def fit(sample: np.ndarray, count: int, near: int, recall: float) -> MultiIndex:
    """Centroids from a sample of ``count`` vectors, and the share that finds ``recall`` of
    the ``near`` nearest of sampled queries within the sample."""
    k = int(np.clip(round(2 * count**0.25), 2, 256))
    cut = max(1, sample.shape[1] // 2)
    index = MultiIndex((centroids(sample[:, :cut], k), centroids(sample[:, cut:], k)), np.zeros((1, 1)))
    i, j = index.cells(sample)
    sizes = np.zeros((len(index.halves[0]), len(index.halves[1])), np.int64)
    np.add.at(sizes, (i, j), 1)
    needed = []
    for query in sample[:: max(1, len(sample) // 200)]:
        best = np.argsort(-(sample @ query), kind="stable")[: near + 1]
        before, held = np.zeros(sizes.shape), 0
        for cell in index.visits(query):
            held += sizes[cell]
            before[cell] = held
        needed.extend(before[i[best], j[best]] / len(sample))
    return MultiIndex(index.halves, sizes, float(np.quantile(needed, recall)))


def blocks_of_rows(row_sizes: np.ndarray, most: int) -> tuple[list[int], list[int]]:
    """For each row of cells its first block and its number of blocks. Small rows share a
    block, large rows are split, so that a block holds about ``most`` vectors at most."""
    first, number, block, held = [], [], 0, 0
    for size in row_sizes.tolist():
        if held and held + size > most:
            block, held = block + 1, 0
        parts = max(1, -(-size // most))
        first.append(block)
        number.append(parts)
        held += size
        if parts > 1:
            block, held = block + parts, 0
    return first, number


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def search(
    vectors: DataFrame, is_query: Column, near: int = 20, recall: float = 0.96, sample: int = 10_000, block: int = 20_000
) -> DataFrame:
    """For each query row the ``near`` nearest other rows: query_id, rank, vec_id, score.

    ``vectors`` has columns vec_id and embedding, all of one length; ``is_query`` picks the
    queries by them. The score is the inner product in double precision, ties go to the
    smaller vec_id. Unusable vectors take no part, neither do null ids; repeated rows count
    once. With fewer other rows than ``near``, all are returned. The centroids are fitted
    on about ``sample`` vectors, every vector is indexed.
    """
    rows = vectors.where("vec_id IS NOT NULL").where(usable(F.col("embedding"))).select("vec_id", "embedding")
    rows = rows.withColumn("is_query", is_query)
    place = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = (
        rows.withColumn("place", place)
        .where(F.col("place") <= near + 1)
        .groupBy("embedding")
        .agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
        .withColumn("rep", F.col("ids")[0])
    )
    distinct = stored(distinct, "nearest/distinct")
    queries = stored(
        rows.where("is_query").select("vec_id", "embedding").distinct().join(distinct, "embedding").select("vec_id", "rep"),
        "nearest/queries",
    )
    count = distinct.count()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if count == 0:
        return empty

    chosen = hashed_sample(distinct, F.xxhash64("rep"), sample).select("rep", "embedding").toArrow().sort_by("rep")
    index = fit(matrix(chosen["embedding"]), count, near, recall)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                i, j = index.cells(matrix(batch.column("embedding")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(i), pa.array(j)], [*batch.schema.names, "i", "j"])

    entries = stored(distinct.mapInArrow(assign, extended(distinct.schema, "i long, j long")), "nearest/entries")
    sizes = np.zeros_like(index.sizes)
    for i, j, n in entries.groupBy("i", "j").count().collect():  # at most 256 x 256 cells
        sizes[i, j] = n
    index.sizes = sizes
    first, number = blocks_of_rows(sizes.sum(1), block)
    query_blocks = -(-queries.select("rep").distinct().count() // 5000) or 1

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"block": [], "query": [], "vector": [], "cells": []}
            for rep, vector in zip(batch.column("rep").to_pylist(), matrix(batch.column("embedding")) if batch.num_rows else []):
                table = index.visited(vector, near + 1)
                cells = np.packbits(table).tobytes()
                for b in sorted({first[i] + part for i in np.flatnonzero(table.any(1)) for part in range(number[i])}):
                    for name, value in zip(out, (b, rep, vector, cells)):
                        out[name].append(value)
            types = (pa.int64(), pa.int64(), pa.list_(pa.float64()), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types)], list(out))

    asked = distinct.join(queries.select("rep").distinct(), "rep").select("rep", "embedding")
    visits = asked.mapInArrow(visit, "block long, query long, vector array<double>, cells binary")
    visits = visits.withColumn("part", F.pmod(F.xxhash64("query"), F.lit(query_blocks)))
    starts, parts = (F.array(*[F.lit(v) for v in values]) for values in (first, number))
    where = F.get(starts, F.col("i").cast("int")) + F.pmod(F.xxhash64("rep"), F.get(parts, F.col("i").cast("int")))
    held = entries.withColumn("block", where.cast("long")).withColumn(
        "part", F.explode(F.expr(f"sequence(0L, {query_blocks - 1}L)"))
    )

    def rank(visiting: pa.Table, held: pa.Table) -> pa.Table:
        names, kinds = ["query", "rep", "score"], [pa.int64(), pa.int64(), pa.float64()]
        found: list[list] = [[], [], []]
        if visiting.num_rows and held.num_rows:
            order = np.argsort(held["rep"].to_numpy())  # of equal scores the smaller id comes first
            reps, cell = held["rep"].to_numpy()[order], (held["i"].to_numpy() * sizes.shape[1] + held["j"].to_numpy())[order]
            x = matrix(held["embedding"])[order]
            for batch in visiting.to_batches(max_chunksize=256):
                scores = matrix(batch.column("vector")) @ x.T
                for query, row, cells in zip(batch.column("query").to_pylist(), scores, batch.column("cells").to_pylist()):
                    open_cells = np.unpackbits(np.frombuffer(cells, np.uint8), count=sizes.size).astype(bool)
                    at = np.flatnonzero(open_cells[cell])
                    best = at[np.argsort(-row[at], kind="stable")[: near + 1]]
                    found[0].extend([query] * len(best))
                    found[1].extend(reps[best].tolist())
                    found[2].extend(row[best].tolist())
        return pa.table([pa.array(v, k) for v, k in zip(found, kinds)], names)

    ranked = (
        visits.groupBy("block", "part")
        .cogroup(held.drop("ids").groupBy("block", "part"))
        .applyInArrow(rank, "query long, rep long, score double")
    )

    def best(df: DataFrame, key: str, tie: str, most: int) -> DataFrame:
        order = Window.partitionBy(key).orderBy(F.desc("score"), tie)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    groups = best(ranked, "query", "rep", near + 1).join(distinct.select("rep", "ids"), "rep")
    singles = best(groups.select("query", "score", F.explode("ids").alias("vec_id")), "query", "vec_id", near + 1)
    answers = queries.withColumnRenamed("vec_id", "query_id").join(singles.drop("rank"), F.col("rep") == F.col("query"))
    return best(answers.where("vec_id <> query_id"), "query_id", "vec_id", near).select("query_id", "rank", "vec_id", "score")
