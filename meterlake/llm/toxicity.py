"""Toxicity scores from a linear classifier over character n-grams.

Features are hashed n-gram frequencies scaled by naive Bayes log-count ratios:
how much more often an n-gram occurs in toxic than in other texts.  A logistic
regression over the scaled, normalised features gives the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrow import map_texts, rows_of
from meterlake.llm.ngrams import bounded_sample, folded, gram_hashes

GRAMS = (4, 5, 6)
BITS = 18


def gram_counts(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of a text, ascending, and how often each occurs."""
    data = folded(text)
    found = [(h >> np.uint64(64 - BITS)).astype(np.int32) for h in gram_hashes(data, GRAMS)] if len(data) >= min(GRAMS) else []
    return np.unique(np.concatenate([np.empty(0, np.int32), *found]), return_counts=True)


@dataclass
class ToxicityModel:
    """Log-count ratio and weight of each hashed n-gram, the intercept, and the share of toxic texts."""

    ratio: np.ndarray
    weight: np.ndarray
    intercept: float
    share: float

    def score(self, text: bytes | None) -> float:
        grams, counts = gram_counts(text)
        values = counts * self.ratio[grams]
        length = np.sqrt(values @ values)
        if not length:
            return self.share
        margin = self.intercept + values @ self.weight[grams] / length
        return float(1 / (1 + np.exp(-margin)))


def fit_weights(texts: list[bytes | None], labels: np.ndarray, weights: np.ndarray, smoothing: float, steps: int) -> ToxicityModel:
    """Ratios and weights from labelled texts in memory, by gradient descent with momentum on the weighted log loss."""
    size = 1 << BITS
    grams, values, ends = [], [], [0]
    for text in texts:
        found, counts = gram_counts(text)
        grams.append(found)
        values.append((counts / max(1, counts.sum())).astype(np.float32))
        ends.append(ends[-1] + len(found))
    gram, value = np.concatenate(grams), np.concatenate(values)
    row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(ends))
    toxic, other = (np.bincount(gram, value * (labels == k)[row], size) + smoothing for k in (1, 0))
    ratio = np.log((toxic / toxic.sum()) / (other / other.sum()))
    value *= ratio[gram]
    length = np.sqrt(np.bincount(row, value * value, len(texts)))
    value /= np.where(length > 0, length, 1)[row]

    weight, speed, intercept = np.zeros(size), np.zeros(size), 0.0
    share = weights / weights.sum()
    for _ in range(steps):
        margin = np.bincount(row, value * weight[gram], len(texts)) + intercept
        error = (1 / (1 + np.exp(-margin)) - labels) * share
        speed = 0.9 * speed + np.bincount(gram, value * error[row], size)
        weight -= 9 * speed
        intercept -= 3 * error.sum()
    return ToxicityModel(ratio, weight, float(intercept), float(share @ labels))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    texts_per_label: int = 2000,
    smoothing: float = 1e-3,
    steps: int = 150,
) -> ToxicityModel:
    """Fit the classifier on documents that ``labels`` marks 1 (toxic) or 0; other labels are ignored.

    Fits on at most about ``texts_per_label`` whole texts of each label, chosen
    by a hash of the id and weighted so that scores follow the labels' true
    shares.  That bound lets every task hold the chosen labels, so that texts are
    picked where they are read, and lets one task hold the picked texts; only
    the fitted numbers come back.  With one label only, every score is that label's; without any,
    it is one half.
    """
    known = labels.select(id_col, label_col).where(F.col(label_col).isin(0, 1))
    chosen = documents.select(id_col, text_col).join(F.broadcast(bounded_sample(known, id_col, label_col, texts_per_label)), id_col)

    def fit(batches):
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        labels = rows.column("label").to_numpy().astype(np.float64)
        if len(set(labels)) < 2:
            model = ToxicityModel(np.zeros(1 << BITS), np.zeros(1 << BITS), 0.0, labels[0])
        else:
            model = fit_weights(rows.column("text").to_pylist(), labels, rows.column("weight").to_numpy(), smoothing, steps)
        fitted = [model.ratio.astype("<f4").tobytes(), model.weight.astype("<f4").tobytes()]
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*fitted, model.intercept, model.share)], ["ratio", "weight", "intercept", "share"])

    rows = chosen.select(F.col(text_col).cast("binary").alias("text"), F.col(label_col).cast("int").alias("label"), (1 / F.col("share")).alias("weight"))
    found = rows.repartition(1).mapInArrow(fit, "ratio binary, weight binary, intercept double, share double").first()
    if found is None:
        return ToxicityModel(np.zeros(1 << BITS), np.zeros(1 << BITS), 0.0, 0.5)
    return ToxicityModel(np.frombuffer(found["ratio"], "<f4"), np.frombuffer(found["weight"], "<f4"), found["intercept"], found["share"])


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The toxicity of every text.

    Returns one row per document row: its id and ``score`` from 0 to 1, higher
    for texts that are more likely toxic.  A null text, or one too short for an
    n-gram, gets the share of toxic texts.  Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def each():
        known = shared.value

        def work(batch: pa.RecordBatch) -> dict:
            return {"id": batch.column("id"), "score": [known.score(t.as_py()) for t in batch.column("text")]}

        return work

    rows = rows_of(documents, id_col, text_col)
    return map_texts(rows, f"id {rows.schema['id'].dataType.simpleString()}, score double", each).withColumnRenamed("id", id_col)
