"""Removes passages that repeat what a document with a smaller id already says.

Every window of a fixed number of words gets a Rabin-Karp hash.  Hashes are
counted over the whole corpus with the smallest document id of each, and words
covered by a window that also starts in a smaller document are removed as
maximal intervals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrow import map_texts, rows_of

BASES = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F  # of the hash that is compared, and of the one that picks a bucket
MIX = np.uint64(0xD6E8FEB86659FD93)
BATCH_WINDOWS = 500_000  # grouped at once in a task
BUCKETS_PER_TASK = 64

REPEATED = "id long, window long"
KEPT = "id long, n_words long, removed array<struct<start:int,end:int>>, kept_text string, others {others}"


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


class WindowHashes:
    """Rolling hashes of all windows in a sequence of word hashes, modulo 2**64."""

    def __init__(self, window_words: int, base: int) -> None:
        self.window, self.base = window_words, base
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, words: np.ndarray) -> np.ndarray:
        count = len(words) - self.window + 1
        if count <= 0:
            return np.empty(0, np.uint64)
        if len(self.up) < len(words):
            size = 1 << math.ceil(math.log2(len(words)))
            self.up, self.down = (np.full(size, b, np.uint64) for b in (self.base, pow(self.base, -1, 1 << 64)))
            for powers in (self.up, self.down):
                powers[0] = 1
                np.multiply.accumulate(powers, out=powers)
        sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self.up[: len(words)], out=sums[1:])
        hashes = (sums[self.window :] - sums[:count]) * self.down[:count]
        hashes ^= hashes >> np.uint64(32)
        hashes *= MIX
        return hashes ^ (hashes >> np.uint64(32))


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.uint32)


def _pack(ids: np.ndarray) -> bytes:
    """Ascending ids as differences, stored byte plane by byte plane so that the shuffle's compression removes the zeros."""
    return np.diff(ids, prepend=np.int64(0)).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<i8").ravel())


def _windows_by_bucket(ids: list[int], hashes: list[np.ndarray], homes: list[np.ndarray], buckets: int) -> Iterator[tuple[int, bytes, bytes, bytes, bytes]]:
    """Group one batch's windows for the shuffle; ``homes`` are their buckets.

    Within the batch only the smallest document of a window needs the corpus's
    verdict; the others are known to repeat.  So a passage that very many
    documents share reaches its bucket once per batch.  What is known already is
    dealt out by document instead, evenly over the buckets.
    """
    by_id = np.argsort(ids, kind="stable")
    owner = np.repeat(np.array(ids, np.int64)[by_id], [len(hashes[i]) for i in by_id])
    values, home = (np.concatenate([x[i] for i in by_id]) for x in (hashes, homes))
    order = np.argsort(values, kind="stable")
    values, owner, home = values[order], owner[order], home[order]
    opened = np.concatenate([[True], values[1:] != values[:-1]])
    start = np.flatnonzero(opened)
    known = owner > np.repeat(owner[start], np.diff(np.append(start, len(values))))
    spread = _bucket(owner.astype(np.uint64) * MIX, buckets)
    parts = []
    for chosen, bucket in ((opened, home), (known, spread)):
        h, o, b = values[chosen], owner[chosen], bucket[chosen]
        order = np.lexsort((o, b))
        h, o, b = h[order], o[order], b[order]
        parts.append((h, o, np.searchsorted(b, np.arange(buckets + 1))))
    (h, o, cut), (kh, ko, kcut) = parts
    for k in np.flatnonzero((np.diff(cut) > 0) | (np.diff(kcut) > 0)).tolist():
        a, z, ka, kz = cut[k], cut[k + 1], kcut[k], kcut[k + 1]
        yield k, h[a:z].tobytes(), _pack(o[a:z]), kh[ka:kz].tobytes(), _pack(ko[ka:kz])


def _repeated(table: pa.Table) -> pa.Table:
    """The windows of one bucket that also start in a smaller document, with each document that has to drop them."""

    def joined(column: str) -> np.ndarray:
        return np.frombuffer(b"".join(x.as_buffer() for x in table.column(column)), "<u8")

    def unpacked(column: str) -> np.ndarray:
        return np.concatenate([_unpack(x.as_buffer()) for x in table.column(column)])

    values, owner = joined("hashes"), unpacked("owners")
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    found, holders = [joined("known_hashes")], [unpacked("known_owners")]
    if len(values):
        start = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        smallest = np.repeat(np.minimum.reduceat(owner, start), np.diff(np.append(start, len(values))))
        later = owner > smallest
        found.append(values[later])
        holders.append(owner[later])
    return pa.table({"id": np.concatenate(holders), "window": np.concatenate(found).view(np.int64)})


def covered_words(repeated: np.ndarray, window_words: int) -> list[tuple[int, int]]:
    """Maximal word intervals covered by the windows whose flag is set."""
    at = np.flatnonzero(repeated)
    if not len(at):
        return []
    gap = np.flatnonzero(np.diff(at) > window_words)
    return list(zip(at[np.append(0, gap + 1)].tolist(), (at[np.append(gap, len(at) - 1)] + window_words).tolist()))


def cut_words(text: bytes, removed: list[tuple[int, int]]) -> bytes:
    """The text without the given word intervals; the white space between kept words stays as it was."""
    data = np.frombuffer(text, np.uint8)
    word = ~((data == 32) | ((data >= 9) & (data <= 13)))
    start = np.flatnonzero(word & ~np.concatenate([[False], word[:-1]]))
    start = np.append(start, len(text))
    parts, at = [], 0
    for first, end in removed:
        parts.append(text[at : start[first]])
        at = start[end]
    return b"".join([*parts, text[at:]])


def remove_repeated_passages(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = 50,
    keep: Sequence[str] = (),
    bucket_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove every word that lies in a window which also starts in a document with a smaller id.

    Returns one row per document row: its id, ``n_words``, ``removed`` (maximal
    word intervals, end excluded) and ``kept_text``, the text without them.
    Words are separated by ASCII white space and compared unchanged.  Windows
    are judged on the input, not on what is left of it.

    Ids are integers.  Rows that share an id count as one document and never
    remove each other's words; a row without an id is kept whole and removes
    nothing.  A null text has no words and stays null; texts shorter than a
    window are kept whole.  The columns named in ``keep`` are returned too, the
    others ignored.

    Windows are equal if two independent hashes agree: one of 64 bits, and one
    that picks the bucket they meet in.  Buckets grow in number with the corpus,
    one for each ``bucket_bytes`` of text, so a task's memory does not grow and
    false matches stay rare: less than one is expected in 10**13 windows.
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = max(1, math.ceil(size / bucket_bytes))
    rows = rows_of(documents, id_col, text_col).withColumn("id", F.col("id").cast("long"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, places = (WindowHashes(window_words, base) for base in BASES)
        ids: list[int] = []
        hashes: list[np.ndarray] = []
        homes: list[np.ndarray] = []
        held = 0

        def blocks() -> pa.RecordBatch:
            out = list(_windows_by_bucket(ids, hashes, homes, buckets))
            for held_back in (ids, hashes, homes):
                held_back.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), [pa.int32(), *[pa.binary()] * 4])], ["bucket", "hashes", "owners", "known_hashes", "known_owners"]
            )

        for batch in batches:
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                words = word_hashes((text.as_py() or b"").split())
                own, first = np.unique(windows.of(words), return_index=True)
                if key is None or not len(own):
                    continue
                ids.append(key)
                hashes.append(own)
                homes.append(_bucket(places.of(words)[first], buckets))
                held += len(own)
                if held >= BATCH_WINDOWS:
                    yield blocks()
                    held = 0
        if ids:
            yield blocks()

    repeated = (
        rows.mapInArrow(hashed, "bucket int, hashes binary, owners binary, known_hashes binary, known_owners binary")
        .repartition(max(buckets // BUCKETS_PER_TASK, int(spark.conf.get("spark.sql.shuffle.partitions"))), "bucket")
        .groupBy("bucket")
        .applyInArrow(_repeated, REPEATED)
        .groupBy("id")
        .agg(F.collect_list("window").alias("windows"))
    )

    def each():
        windows = WindowHashes(window_words, BASES[0])

        def work(batch: pa.RecordBatch) -> dict:
            counts, removed, kept = [], [], []
            for text, known in zip(batch.column("text"), batch.column("windows")):
                text = text.as_py()
                parts = (text or b"").split()
                spans: list[tuple[int, int]] = []
                if known.is_valid:
                    spans = covered_words(np.isin(windows.of(word_hashes(parts)), known.values.to_numpy().view(np.uint64)), window_words)
                counts.append(len(parts))
                removed.append([{"start": a, "end": b} for a, b in spans])
                kept.append(cut_words(text, spans) if spans else text)
            return {"id": batch.column("id"), "others": batch.column("others"), "n_words": counts, "removed": removed, "kept_text": pa.array(kept, pa.binary())}

        return work

    texts = documents.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"), F.struct(F.lit(0).alias("_"), *keep).alias("others")
    )
    schema = KEPT.format(others=texts.schema["others"].dataType.simpleString())
    found = map_texts(texts.join(repeated, "id", "left"), schema, each)
    return found.select(F.col("id").alias(id_col), "n_words", "removed", "kept_text", *(F.col("others")[c].alias(c) for c in keep))
