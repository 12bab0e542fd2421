"""Exact centroid clustering of whole-number vectors, with PCA-rotated filtering.

A rotation keeps distances and puts most of the spread into few coordinates. Of every vector
and centroid only these leading rotated coordinates and the length of the rest are compared:
the distance between the leading parts plus the squared difference of the two remaining
lengths never exceeds the true squared distance. Only centroids whose bound does not exceed
the best distance found are measured, in whole numbers, so the result equals that of comparing
every vector with every centroid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import materialize, ship_package

#: Share of the spread that the stored rotated coordinates hold. Few are enough where vectors
#: lie near a plane; where they spread evenly, most are needed to rule out any centroid.
SPREAD = 0.9
#: Greatest absolute component, so that squared distances fit 64 bits.
LARGEST = 1 << 26
_ROWS = 8192


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0), dtype)


def _moments(size: int):
    """The number of vectors of each task, their sums and the sums of all products."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            x = np.hstack([np.ones((len(batch), 1)), _matrix(batch.column(0), float).reshape(len(batch), size)])
            total += x.T @ x
        flat = total.ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["place", "value"])

    return collect


def principal_axes(vectors: DataFrame, size: int, spread: float = SPREAD) -> tuple[np.ndarray, np.ndarray]:
    """The mean of all vectors and the directions of greatest spread, as columns: as many as
    hold a share of ``spread`` of it.

    Tasks add up products; what reaches the driver is one square matrix of ``size + 1``.
    """
    parts = vectors.select("vector").mapInArrow(_moments(size), "place long, value double")
    rows = parts.groupBy("place").agg(F.sum("value").alias("value")).collect()
    total = np.zeros((size + 1) ** 2)
    for r in rows:
        total[r["place"]] = r["value"]
    total = total.reshape(size + 1, size + 1) / max(total[0], 1)
    mean = total[0, 1:]
    along, axes = np.linalg.eigh(total[1:, 1:] - np.outer(mean, mean))
    share = np.cumsum(along[::-1]) / max(along.sum(), 1e-300)
    return mean, axes[:, ::-1][:, : int(np.searchsorted(share, spread)) + 1]


def rotated(x: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leading rotated coordinates of each row, and the length of the rest."""
    centred = x - mean
    lead = centred @ axes
    return lead, np.sqrt(np.maximum((centred**2).sum(axis=1) - (lead**2).sum(axis=1), 0))


def _store(mean: np.ndarray, axes: np.ndarray):
    """Add what is compared first to every vector."""
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), float).reshape(len(batch), len(mean))
            lead, rest = rotated(x, mean, axes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(list(lead), pa.list_(pa.float64())), pa.array(rest)],
                names=["id", "vector", "lead", "rest"],
            )

    return store


def nearest_centroids(
    x: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, mean: np.ndarray, axes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each row of ``x`` (ties to the smaller number), the squared
    distance, and how many distances were measured."""
    c_lead, c_rest = rotated(centroids.astype(float), mean, axes)
    size = (lead**2).sum(axis=1)[:, None] + (c_lead**2).sum(axis=1)
    bound = size - 2 * (lead @ c_lead.T) + (rest[:, None] - c_rest) ** 2
    # What rounding can add to a bound, far above the error of its largest term.
    bound -= 1e-9 * (size + rest[:, None] ** 2 + c_rest**2) + 1e-6
    best = bound.argmin(axis=1)
    rows = np.arange(len(x))
    distance = ((x - centroids[best]) ** 2).sum(axis=1)
    open_ = bound <= distance[:, None]
    open_[rows, best] = False
    row, centroid = np.nonzero(open_)
    found = ((x[row] - centroids[centroid]) ** 2).sum(axis=1)
    # All measured pairs, the nearest first and of equally near ones the smallest number.
    row, centroid, found = np.append(rows, row), np.append(best, centroid), np.append(distance, found)
    order = np.lexsort((centroid, found, row))
    first = order[np.searchsorted(row[order], rows)]
    return centroid[first], found[first], len(row)


def _assigned(centroids: np.ndarray, mean: np.ndarray, axes: np.ndarray, batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            part = batch.slice(at, _ROWS)
            x = _matrix(part.column(1), np.int64)
            lead, rest = _matrix(part.column(2), float), part.column(3).to_numpy()
            yield part, x, *nearest_centroids(x, lead, rest, centroids, mean, axes)[:2]


def _sums(centroids: np.ndarray, mean: np.ndarray, axes: np.ndarray):
    """Of each task: the number and the sums of the vectors of every centroid."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), dtype=np.int64), np.zeros(centroids.shape, dtype=np.int64)
        for _, x, cluster, _ in _assigned(centroids, mean, axes, batches):
            count += np.bincount(cluster, minlength=len(count))
            for c in np.unique(cluster):
                total[c] += x[cluster == c].sum(axis=0)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))], names=["cluster", "n", "sums"]
        )

    return add


def _assign(centroids: np.ndarray, mean: np.ndarray, axes: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in _assigned(centroids, mean, axes, batches):
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"]
            )

    return assign


def _moved(stored: DataFrame, centroids: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Every centroid at the componentwise floor of the mean of its vectors; one without
    vectors stays. The driver receives one number per centroid and component."""
    parts = stored.mapInArrow(_sums(centroids, mean, axes), "cluster long, n long, sums array<long>")
    sums = parts.select("cluster", "n", F.posexplode("sums").alias("place", "value")).groupBy("cluster", "place").agg(
        F.sum("value").alias("value"), F.sum("n").alias("n")
    )
    moved = centroids.copy()
    for r in sums.collect():
        moved[r["cluster"], r["place"]] = r["value"] // r["n"]
    return moved


def centroid_clusters(vectors: DataFrame, size: int, starts: int = 40, rounds: int = 5, seed: int = 0) -> DataFrame:
    """Cluster ``vectors``: ``id`` and ``vector``, an array of ``size`` whole numbers.

    The centroids start as the vectors with the ``starts`` smallest SHA-256 hashes of
    ``<seed>:<id>``, in that order (of equal ids, the smaller vector first); with fewer vectors
    there are fewer. After ``rounds`` rounds all vectors are assigned to the nearest centroid,
    ties to the smaller number. Returns a row for every row that takes part: ``id``,
    ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (the sums over the
    cluster and over all), and ``centroid``. Vectors of another length, null ones, and those
    with a null component or one beyond ``LARGEST`` take no part.
    """
    ship_package(vectors.sparkSession)
    usable = F.coalesce(F.size("vector") == size, F.lit(False)) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))
    kept = vectors.select(F.col("id"), F.col("vector").cast("array<long>").alias("vector")).where(usable)
    mean, axes = principal_axes(kept, size)
    stored = materialize(kept.mapInArrow(_store(mean, axes), "id long, vector array<long>, lead array<double>, rest double"))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = stored.orderBy(rank, "vector").select("vector").limit(starts).collect()
    centroids = np.array([r["vector"] for r in first], dtype=np.int64).reshape(len(first), size)
    for _ in range(rounds if first else 0):
        centroids = _moved(stored, centroids, mean, axes)

    found = materialize(stored.mapInArrow(_assign(centroids, mean, axes), "id long, cluster int, distance long"))
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = vectors.sparkSession.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), c) for i, c in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    # One row per centroid.
    return found.join(F.broadcast(about), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
