"""Cluster vectors around centroids, exactly and in whole numbers.

Most distances are never computed. Each vector's distances to a few pivots are cached as
the coordinates of an apex over the simplex that the pivots span. Two vectors lie at least
as far apart as their apexes, and at most as far as one apex and the other's mirror image.
These bounds leave few centroids to compare exactly. The first pivots are the first
centroids; once the centroids have settled, the cache is renewed with them as pivots.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnframe.llm.common import stored

#: Whole-number components lie within this bound, so that sums of 64 squares fit 64 bits.
LARGEST = 1 << 27


class Simplex:
    """Apex coordinates over pivots. A pivot close to the span of those before it is left out,
    since it would blur the coordinates."""

    def __init__(self, pivots: np.ndarray, least_height: float = 0.05):
        self.pivots, self.base = pivots[:1].astype(float), np.zeros((1, 0))
        for pivot in pivots[1:].astype(float):
            apex = self.apexes(pivot[None])[0]
            if apex[-1] > least_height * np.linalg.norm(apex):
                wider = np.pad(self.base, ((0, 0), (0, 1)))
                self.pivots, self.base = np.vstack([self.pivots, pivot]), np.vstack([wider, apex])

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Coordinates in the pivots' span, then the height above it, from distances alone."""
        squares = np.stack([np.square(points - p).sum(axis=1) for p in self.pivots], axis=1)
        apexes = np.zeros(squares.shape)
        for i, pivot in enumerate(self.base[1:]):  # its last coordinate but zeros is pivot[i]
            reach = (squares[:, 0] + np.square(pivot).sum() - squares[:, i + 1]) / 2
            apexes[:, i] = (reach - (apexes[:, :i] * pivot[:i]).sum(axis=1)) / pivot[i]
        height = squares[:, 0] - np.square(apexes).sum(axis=1)
        apexes[:, -1] = np.sqrt(np.maximum(height, 0))
        return apexes


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smallest of equals) and the squared distance."""
    flat = np.square(apexes[:, None, :-1] - centroid_apexes[None, :, :-1]).sum(axis=2)
    lower = flat + np.square(apexes[:, None, -1] - centroid_apexes[None, :, -1])
    upper = flat + np.square(apexes[:, None, -1] + centroid_apexes[None, :, -1])
    blur = 1e-6 * (np.square(apexes).sum(axis=1) + np.square(centroid_apexes).sum(axis=1).max())
    near = lower <= (upper.min(axis=1) + blur)[:, None]
    cluster, least = np.zeros(len(points), np.int32), np.full(len(points), np.iinfo(np.int64).max)
    for j, centroid in enumerate(centroids):
        rows = np.flatnonzero(near[:, j])
        found = np.square(points[rows] - centroid).sum(axis=1)
        closer = found < least[rows]
        cluster[rows[closer]], least[rows[closer]] = j, found[closer]
    return cluster, least


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """(vec_id, point) of the vectors with ``size`` finite components, point = floor(scale * x)."""
    usable = (F.size("embedding") == size) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    return vectors.select("vec_id", "embedding").where(usable).select("vec_id", whole.alias("point"))


def with_apexes(points: DataFrame, pivots: Simplex) -> DataFrame:
    """``points`` with the coordinates that cache their distances to the pivots."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            apexes = pivots.apexes(_matrix(batch.column(1), len(batch)).astype(float))
            cached = pa.ListArray.from_arrays(np.arange(len(batch) + 1) * apexes.shape[1], apexes.ravel())
            yield pa.record_batch([batch.column(0), batch.column(1), cached], ["vec_id", "point", "apex"])

    return points.select("vec_id", "point").mapInArrow(add, "vec_id long, point array<int>, apex array<double>")


def cluster_sums(cached: DataFrame, pivots: Simplex, centroids: np.ndarray) -> DataFrame:
    """(cluster, place, total, n): each cluster's sum in every component and its size."""
    own = pivots.apexes(centroids.astype(float))

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in filter(len, batches):
            points = _matrix(batch.column(0), len(batch)).astype(np.int64)
            cluster, _ = nearest(points, _matrix(batch.column(1), len(batch)), centroids, own)
            np.add.at(total, cluster, points)
            n += np.bincount(cluster, minlength=len(centroids))
        cluster, place = np.indices(centroids.shape).reshape(2, -1)
        columns = [cluster, place, total.ravel(), n[cluster]]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["cluster", "place", "total", "n"])

    sums = cached.select("point", "apex").mapInArrow(add_up, "cluster long, place long, total long, n long")
    return sums.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def assign(cached: DataFrame, pivots: Simplex, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance) of every vector."""
    own = pivots.apexes(centroids.astype(float))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            points = _matrix(batch.column(1), len(batch)).astype(np.int64)
            cluster, distance = nearest(points, _matrix(batch.column(2), len(batch)), centroids, own)
            yield pa.record_batch([batch.column(0), pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return cached.mapInArrow(place, "vec_id long, cluster int, distance long")


def cluster(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3, renew_after: int = 3
) -> DataFrame:
    """The cluster of every vector of (vec_id, embedding) after ``rounds`` rounds.

    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia (distances summed
    over the cluster and over all) and centroid (its components). Vectors of another size, and
    those that are null or hold a null, NaN or infinite component, are left out. Components
    become whole numbers floor(``scale`` * x), at most 2**27 from zero. The vectors with the
    smallest SHA-256 of ``seed:vec_id`` start as centroids, fewer if there are fewer vectors;
    rows equal in vec_id go by their components. Repeated rows count each time, a null vec_id
    stays null, other columns are ignored, and an empty table gives no rows.
    """
    points = whole_vectors(vectors, size, scale)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(digest, "point").limit(clusters).collect()
    if not first:
        return points.sparkSession.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
        )
    centroids = np.array([r["point"] for r in first], np.int64)
    pivots = Simplex(centroids)
    cached = stored(with_apexes(points, pivots), "centroids/cache")
    for done in range(rounds):
        if done == renew_after:
            pivots = Simplex(centroids)
            cached = stored(with_apexes(cached, pivots), "centroids/cache")
        for r in cluster_sums(cached, pivots, centroids).where("n > 0").collect():  # one row for each component
            centroids[r["cluster"], r["place"]] = r["total"] // r["n"]
    placed = stored(assign(cached, pivots, centroids), "centroids/clusters")
    inertia = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(j, i, sum(inertia.values()), centroids[j].tolist()) for j, i in inertia.items()]
    final = placed.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(final), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")

