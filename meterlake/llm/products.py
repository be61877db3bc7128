"""Exact search for the largest inner products, with vectors grouped by length.

Vectors are stored longest first and searched in buckets of similar length.  A
query that already has enough results needs a certain score, which for the
bucket's greatest length becomes a least cosine.  No bucket is searched whose
least cosine exceeds 1.  A high least cosine leaves a narrow range for each
coordinate of a direction, so the query's largest coordinates select the few
vectors to multiply; a low one excludes little more than short vectors, so all
vectors long enough are multiplied together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.vectors import matrix, whole_vectors
from meterlake.session import new_work_dir

BUCKET = 4096  # vectors searched together
TOGETHER = 512  # queries multiplied at once
NARROW = 0.95  # least cosine from which coordinates select better than lengths
COORDINATES = 4  # of a query that select
SLACK = 1e-9  # allowed for rounding of lengths and cosines, which only ever select
NONE = np.iinfo(np.int64).min


class Best:
    """The best scores so far of queries of one vector length; equal scores prefer smaller ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, count: int) -> None:
        self.ids, self.vectors, self.count = ids, vectors, count
        self.length = np.sqrt((vectors.astype(float) ** 2).sum(1))
        direction = vectors / np.maximum(self.length, 1)[:, None]
        self.axes = np.argsort(-np.abs(direction), axis=1)[:, :COORDINATES]
        self.angle = np.arccos(np.clip(np.take_along_axis(direction, self.axes, 1), -1, 1))
        self.score = np.full((len(ids), count), NONE)
        self.found = np.full((len(ids), count), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search one bucket."""
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order].astype(float)
        length = np.sqrt((vectors**2).sum(1))
        needed = self.score[:, -1].astype(float)  # by a query that has all its results
        reach = self.length * length.max()
        cosine = np.where(needed > 0, needed / np.maximum(reach, 1), -1) * (1 - SLACK)
        direction = (vectors / np.maximum(length, 1)[:, None]).T.copy() if (cosine >= NARROW).any() else None
        for q in np.flatnonzero((cosine >= NARROW) & (cosine <= 1)):
            near = np.flatnonzero(self._near(q, cosine[q], direction))
            if len(near):
                self._merge(np.array([q]), ids[near], vectors[near])
        wide = np.flatnonzero(cosine < NARROW)
        for start in range(0, len(wide), TOGETHER):
            some = wide[start : start + TOGETHER]
            least = np.where(needed[some] > 0, needed[some] / np.maximum(self.length[some], 1), 0).min()
            long = length >= least * (1 - SLACK)
            if long.any():
                self._merge(some, ids[long], vectors[long])

    def _near(self, q: int, cosine: float, direction: np.ndarray) -> np.ndarray:
        """Which directions can lie within the angle of a least cosine around the query, by its largest coordinates."""
        widest = np.arccos(cosine)
        near = np.ones(direction.shape[1], bool)
        for axis, angle in zip(self.axes[q], self.angle[q]):
            near &= direction[axis] <= np.cos(max(angle - widest, 0)) + SLACK
            near &= direction[axis] >= np.cos(min(angle + widest, np.pi)) - SLACK
        return near

    def _merge(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Multiply and keep each query's best; ``ids`` ascend."""
        score = (self.vectors[queries].astype(float) @ vectors.T).astype(np.int64)
        score[self.ids[queries][:, None] == ids] = NONE
        better = np.flatnonzero(score.max(1) >= np.maximum(self.score[queries, -1], NONE + 1))
        if not len(better):
            return
        queries, score = queries[better], score[better]
        # Place breaks ties, so that no number of equal vectors lengthens the list.
        key = np.where(score == NONE, NONE, score * len(ids) - np.arange(len(ids)))
        top = np.argpartition(~key, min(self.count, len(ids)) - 1, axis=1)[:, : self.count]
        score = np.hstack([self.score[queries], np.take_along_axis(score, top, 1)])
        found = np.where(score == NONE, np.iinfo(np.int64).max, np.hstack([self.found[queries], ids[top]]))
        order = np.lexsort((found, ~score))[:, : self.count]
        self.score[queries] = np.take_along_axis(score, order, 1)
        self.found[queries] = np.take_along_axis(found, order, 1)


def top_products(
    vectors: DataFrame,
    is_query: Column,
    count: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 256,
    queries_at_once: int = 50_000,
) -> DataFrame:
    """The ``count`` vectors with the largest inner products for every query row, against all rows.

    ``is_query`` is a condition on the column ``id``.  Components become whole
    numbers, ``floor(scale * x)``, so scores are exact.  Returns ``query_id``,
    ``rank`` from 1, ``id`` and ``score``, ties going to smaller ids.

    A query never finds rows of its own id, and only vectors of its own length
    are compared with it.  Null vectors and those with a null or non-finite
    component take no part.  Repeated rows are found repeatedly; repeated
    queries give one list.  With fewer rows than ``count`` all are returned.
    Vectors whose squared length reaches 2**50 stop the job.

    Queries reach the tasks in blocks of about ``queries_at_once``, each searched
    in one pass over the stored vectors, so memory does not grow with the table.
    """
    spark = vectors.sparkSession
    path, answers = (new_work_dir(spark, name) for name in ("by-length", "products"))
    squares = F.aggregate("vector", F.lit(0).cast("double"), lambda n, x: n + x.cast("double") * x)
    checked = F.when(F.col("squares") < float(1 << 50), F.col("squares")).otherwise(F.raise_error(F.lit("a vector is too long")))
    order = [F.col("dims"), F.desc("squares"), F.col("id")]
    rows = whole_vectors(vectors, id_col, vector_col, scale).withColumns({"dims": F.size("vector"), "squares": squares}).withColumn("squares", checked)
    rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("squares").write.parquet(path)
    stored = spark.read.parquet(path)

    queries = stored.where(is_query).dropDuplicates(["id"])
    blocks = -(-queries.count() // queries_at_once)
    for k in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).toArrow()
        sent = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            asked = sent.value
            lengths = asked.column("dims").to_numpy()
            best = {}
            for dims in np.unique(lengths).tolist():
                some = asked.filter(pa.array(lengths == dims)).combine_chunks()
                best[dims] = Best(some.column("id").to_numpy(), matrix(some.column("vector").combine_chunks(), dims), count)
            for batch in batches:
                lengths = batch.column("dims").to_numpy()
                for dims in np.intersect1d(lengths, list(best)).tolist():
                    same = batch.filter(pa.array(lengths == dims))
                    ids, values = same.column("id").to_numpy(), matrix(same.column("vector"), dims)
                    for start in range(0, len(ids), BUCKET):
                        best[dims].add(ids[start : start + BUCKET], values[start : start + BUCKET])
            for some in best.values():
                row, place = np.nonzero(some.score != NONE)
                columns = [some.ids[row], some.found[row, place], some.score[row, place]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])

        stored.mapInArrow(search, "query_id long, id long, score long").write.parquet(f"{answers}/block={k}")
        sent.destroy()
    found = spark.read.schema("query_id long, id long, score long").parquet(answers) if blocks else spark.createDataFrame([], "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= count)
