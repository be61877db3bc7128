"""Importance resampling: draws documents that look like a target text collection.

Words and word pairs fall into a fixed number of buckets.  How much more common
a bucket is in the target than in the corpus is its gain, and a document's weight
is the mean gain of its features, looked up in one array.  Adding Gumbel noise to
the weights and taking the highest scores draws without replacement in
proportion to importance.  The lowest drawn score is found without sorting the
corpus: random pivot keys are counted against all rows until the k-th is found.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.arrow import map_texts, rows_of
from meterlake.llm.decontamination import fold_words
from meterlake.session import new_work_dir

PIVOTS = 15  # keys counted in one pass


def feature_buckets(words: list[bytes], buckets: int) -> np.ndarray:
    """The bucket of every word and of every pair of neighbouring words, repeats included."""
    pairs = map(b" ".join, zip(words, words[1:]))
    codes = [*map(zlib.crc32, words), *map(zlib.crc32, pairs)]
    return np.array(codes, np.int64) % buckets


def bucket_counts(texts: DataFrame, text_col: str, buckets: int) -> np.ndarray:
    """How many features of a table's texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                held += np.bincount(feature_buckets(fold_words(text.as_py()), buckets), minlength=buckets)
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found])], ["bucket", "n"])

    parts = texts.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row per bucket
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more common each bucket is in the target, rounded down."""
    s, t, size = corpus.astype(float), target.astype(float), len(corpus)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def _before(key: tuple[int, int], or_equal: bool = False) -> Column:
    """Whether a row comes before a ``(score, id)`` key: higher scores first, then smaller ids."""
    same_score = F.col("score") == key[0]
    place = F.col("id") <= key[1] if or_equal else F.col("id") < key[1]
    return (F.col("score") > key[0]) | (same_score & place)


def kth_key(rows: DataFrame, k: int) -> tuple[int, int] | None:
    """The ``(score, id)`` key of the k-th row, highest score first, ties by smaller id.

    Each pass draws a few random keys among the rows still in question, counts
    the rows before and at each of them exactly, and keeps the stretch between two
    keys that holds the k-th row.  Nothing is sorted, and only keys and counts
    reach the driver.  Repeated keys count repeatedly; None if there is no such row.
    """
    if k < 1:
        return None
    open_rows, passed, turn = rows.select("score", "id"), 0, 0
    while True:
        turn += 1
        drawn = open_rows.orderBy(F.xxhash64(F.lit(turn), "id"), "id", "score").limit(PIVOTS).collect()
        keys = sorted({(r["score"], r["id"]) for r in drawn}, key=lambda key: (-key[0], key[1]))
        if not keys:
            return None
        counts = open_rows.agg(*(F.count_if(_before(key, with_equal)) for key in keys for with_equal in (False, True))).first()
        low, high = None, None
        for key, before, until in zip(keys, counts[::2], counts[1::2]):
            if passed + before < k <= passed + until:
                return key
            if k <= passed + before:
                high = key
                break
            low, ended = key, until
        if high is not None:
            open_rows = open_rows.where(_before(high))
        if low is not None:
            open_rows, passed = open_rows.where(~_before(low, or_equal=True)), passed + ended


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
    buckets: int = 10_000,
    seed: int = 7,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, preferring those like the target texts.

    Returns one row per document row: its id, ``n_words``, ``n_features`` (words
    and pairs of neighbouring words), ``weight``, ``score`` and ``rank``: 1, 2, 3
    and so on by falling score, ties by smaller id, null for documents not drawn.

    A null or empty text has no features and weight 0.  Ids are integers; a row
    without one has no score and is never drawn.  Repeated rows are drawn like
    any others, equal keys in no particular order.  An empty corpus gives an
    empty result; an empty target is like one that has every bucket equally.
    Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(documents, text_col, buckets), bucket_counts(target, target_col, buckets))

    def each():
        def work(batch: pa.RecordBatch) -> dict:
            sizes, features, weights = [], [], []
            for text in batch.column("text"):
                words = fold_words(text.as_py())
                found = feature_buckets(words, buckets)
                sizes.append(len(words))
                features.append(len(found))
                weights.append(int(gains[found].sum()) // max(len(found), 1))
            return {"id": batch.column("id"), "n_words": sizes, "n_features": features, "weight": weights}

        return work

    rows = rows_of(documents, id_col, text_col).withColumn("id", F.col("id").cast("long"))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    spark = documents.sparkSession
    path = new_work_dir(spark, "weights")
    map_texts(rows, "id long, n_words long, n_features long, weight long", each).withColumn("score", F.col("weight") + noise).write.parquet(path)
    scored = spark.read.parquet(path)

    enough = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    size = scored.where(enough).count() * percent // 100
    last = kth_key(scored.where(enough), size)
    drawn = enough & _before(last, or_equal=True) if last else F.lit(False)
    # Noise spreads the scores, so no score holds more than a small part of the rows.
    winners = scored.where(drawn)
    earlier = winners.groupBy("score").agg(F.count("*").alias("n"))
    earlier = earlier.select("score", (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("earlier"))
    ranked = winners.withColumn("place", F.row_number().over(Window.partitionBy("score").orderBy("id"))).join(earlier, "score")
    place = F.col("earlier") + F.col("place")
    ranked = ranked.select(scored.columns + [F.when(place <= size, place).alias("rank")])
    return ranked.unionByName(scored.where(~F.coalesce(drawn, F.lit(False))), allowMissingColumns=True).withColumnRenamed("id", id_col)
