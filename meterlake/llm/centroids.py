"""Centroid clustering of vectors with an approximation file.

Every vector is stored twice: in full, and as a few bits per dimension that name
the cell its component lies in.  For a set of centroids, one lookup table per
dimension gives the least and the greatest squared distance from each cell to
each centroid, so summing table entries gives an interval for every distance.
Where one interval lies below all others it names the nearest centroid; where
intervals overlap, the full vector is compared with the centroids in doubt only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.vectors import matrix, whole_vectors
from meterlake.session import new_work_dir

CELLS = 64  # per dimension: six bits, kept in a byte
SAMPLED = 4000  # vectors that place the borders between cells
ROWS = 1024  # vectors whose intervals are worked out at once


@dataclass
class Cells:
    """Borders of each dimension's cells: cell ``i`` holds ``edges[i] <= x < edges[i + 1]``."""

    edges: np.ndarray

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of every component, one byte each."""
        return np.stack([np.searchsorted(edges[1:-1], x, "right") for edges, x in zip(self.edges, vectors.T)], 1).astype(np.uint8)


def equal_cells(sample: np.ndarray, least: int, greatest: int) -> Cells:
    """Cells of equal width over each dimension's range in a sample; the outer two reach to the limits of all components."""
    low, high = sample.min(0)[:, None], sample.max(0)[:, None]
    inner = low + (high - low) * np.arange(1, CELLS) // CELLS
    limits = np.ones((sample.shape[1], 1), np.int64)
    return Cells(np.hstack([limits * least, inner, limits * (greatest + 1)]))


class Nearest:
    """Finds the nearest of some centroids, ties going to the smaller number."""

    def __init__(self, cells: Cells, centroids: np.ndarray) -> None:
        self.centroids = centroids
        low, high = cells.edges[:, :-1, None], cells.edges[:, 1:, None] - 1
        at = centroids.T[:, None, :]
        self.least = np.maximum(np.maximum(low - at, at - high), 0) ** 2
        self.greatest = np.maximum(np.abs(at - low), np.abs(high - at)) ** 2

    def of(self, cells: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, int]:
        """The nearest centroid of every vector, and how many vectors had to be looked at in full."""
        least, greatest = (sum(table[cells[:, d]] for d, table in enumerate(tables)) for tables in (self.least, self.greatest))
        possible = least <= greatest.min(1, keepdims=True)
        nearest = possible.argmax(1)
        unsure = np.flatnonzero(possible.sum(1) > 1)
        row, centroid = np.nonzero(possible[unsure])
        distance = np.full((len(unsure), len(self.centroids)), np.iinfo(np.int64).max)
        distance[row, centroid] = ((vectors[unsure[row]] - self.centroids[centroid]) ** 2).sum(1)
        nearest[unsure] = distance.argmin(1)
        return nearest, len(unsure)


@dataclass
class Clustering:
    """``assigned``: ``id``, ``cluster`` and the squared ``distance`` of every vector; the final ``centroids``."""

    assigned: DataFrame
    centroids: np.ndarray


def _assign(batches: Iterator[pa.RecordBatch], nearest: Nearest) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the stored vectors with their full values and nearest centroids."""
    dims = nearest.centroids.shape[1]
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            vectors = matrix(part.column("vector"), dims)
            cells = np.frombuffer(b"".join(part.column("cells").to_pylist()), np.uint8).reshape(len(vectors), dims)
            yield part, vectors, nearest.of(cells, vectors)[0]


def _store(vectors: DataFrame, cells: Cells, dims: int) -> DataFrame:
    """The vectors with their cells, written once to the shared folder."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = cells.encode(matrix(batch.column("vector"), dims))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([row.tobytes() for row in found], pa.binary())], ["id", "vector", "cells"])

    spark = vectors.sparkSession
    path = new_work_dir(spark, "vector-cells")
    vectors.mapInArrow(encode, "id long, vector array<int>, cells binary").write.parquet(path)
    return spark.read.parquet(path)


def _moved(stored: DataFrame, nearest: Nearest) -> np.ndarray:
    """The centroids after one round: every cluster's mean, rounded down; empty clusters keep theirs."""
    count, dims = nearest.centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, dims), np.int64), np.zeros(count, np.int64)
        for _, vectors, cluster in _assign(batches, nearest):
            for c in np.unique(cluster):
                sums[c] += vectors[cluster == c].sum(0)
            sizes += np.bincount(cluster, minlength=count)
        yield pa.RecordBatch.from_arrays([pa.array(range(count), pa.int32()), pa.array(sizes), pa.array(list(sums))], ["cluster", "size", "sums"])

    parts = stored.mapInArrow(add, "cluster int, size long, sums array<long>").where("size > 0")
    totals = parts.select("cluster", "size", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("size").alias("size"), F.sum("col").alias("sum"))
    moved = nearest.centroids.copy()
    for row in totals.collect():  # one number per centroid and dimension
        moved[row["cluster"], row["pos"]] = row["sum"] // row["size"]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dims: int = 64,
    clusters: int = 40,
    rounds: int = 5,
    seed: int = 2,
    scale: int = 256,
) -> Clustering:
    """Cluster vectors around centroids by rounds of assigning and averaging.

    Components become whole numbers, ``floor(scale * x)``, so every distance and
    mean is exact and the result does not depend on how rows are spread.  The
    first centroids are the vectors whose ids have the smallest hashes (SHA-256
    of ``seed:id``).  A round assigns each vector to its nearest centroid, ties
    going to the smaller number, and moves each centroid to the mean of its
    vectors, rounded down.  At the end all vectors are assigned once more.

    Null vectors, those of another length and those with a null or non-finite
    component are left out.  Repeated rows each count.  Fewer vectors than
    ``clusters`` give as many centroids as vectors, and an empty table none.
    Other columns are ignored.

    The borders between cells come from a sample of ``SAMPLED`` vectors; they
    decide how often full vectors are needed, never the result.  What reaches
    the driver is that sample and one sum per centroid and dimension.
    """
    whole = whole_vectors(vectors, id_col, vector_col, scale, dims)
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    sample = [r["vector"] for r in whole.orderBy(by_hash, "vector").limit(max(clusters, SAMPLED)).select("vector").collect()]
    if not sample:
        return Clustering(whole.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, dims), np.int64))
    sample = np.array(sample, np.int64)
    least, greatest = whole.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    cells = equal_cells(sample, least, greatest)

    stored = _store(whole, cells, dims)
    centroids = sample[:clusters]
    for _ in range(rounds):
        centroids = _moved(stored, Nearest(cells, centroids))
    nearest = Nearest(cells, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values, cluster in _assign(batches, nearest):
            distance = ((values - centroids[cluster]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    return Clustering(stored.mapInArrow(assign, "id long, cluster int, distance long"), centroids)
