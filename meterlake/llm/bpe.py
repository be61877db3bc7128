"""Byte-level BPE encoding and decoding with a public vocabulary.

A text is split into pre-tokens.  A minimal perfect hash over the vocabulary
finds pre-tokens that are a token as they stand.  The rest are merged pair by
pair, lowest rank first, with a heap over linked bytes.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from meterlake.llm.arrow import map_texts, rows_of

#: Split pattern that belongs to the vocabulary files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CACHED_PIECES = 300_000  # pre-tokens whose ids a task remembers, and as many earlier ones
STEP, MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1
PER_BUCKET = 4  # mean number of tokens that share a displacement


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line), in order of rank."""
    with open(path, "rb") as lines:
        pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in (line.split() for line in lines if line.strip()))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [token for _, token in pairs]


class PerfectHash:
    """Minimal perfect hash over distinct byte strings: as many slots as keys, one key in each.

    Keys are dealt into small buckets by one hash.  Starting with the fullest,
    each bucket gets the first displacement that sends its keys to free slots.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.size = len(keys)
        self.shift = np.zeros(self.size // PER_BUCKET + 1, np.int64)
        hashes = [xxhash.xxh3_128_intdigest(k) for k in keys]
        buckets: list[list[int]] = [[] for _ in self.shift]
        for i, h in enumerate(hashes):
            buckets[h % len(buckets)].append(i)
        self.key = [0] * self.size
        free = bytearray(b"\1") * self.size
        for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            for d in range(1 << 30):
                slots = {self._slot(hashes[i], d) for i in buckets[b]}
                if len(slots) == len(buckets[b]) and all(free[s] for s in slots):
                    break
            self.shift[b] = d
            for i in buckets[b]:
                slot = self._slot(hashes[i], d)
                self.key[slot], free[slot] = i, 0
        self.shift = self.shift.tolist()

    def _slot(self, h: int, d: int) -> int:
        return (((h >> 64) ^ d * STEP) * STEP & MASK) * self.size >> 64

    def find(self, key: bytes) -> int:
        """The number of the one stored key that can equal this one."""
        h = xxhash.xxh3_128_intdigest(key)
        return self.key[self._slot(h, self.shift[h % len(self.shift)])]


class Vocabulary:
    """Tokens by id, ids of whole pre-tokens, and the ranks of byte pairs while a pre-token is merged."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.hash = PerfectHash(tokens)
        self.ranks = {token: rank for rank, token in enumerate(tokens)}

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k != "encoder"}

    @cached_property
    def encoder(self) -> "Encoder":
        """One encoder for all tasks that a worker process runs with this vocabulary."""
        return Encoder(self)

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one pre-token: its own if it is a token, else those of its merged bytes."""
        whole = self.hash.find(piece)
        return (whole,) if self.tokens[whole] == piece else self._merge(piece)

    def _merge(self, piece: bytes) -> tuple[int, ...]:
        """Join neighbouring parts, lowest rank first and leftmost among equals, until no pair is a token."""
        size, rank = len(piece), self.ranks.get
        end, before = list(range(1, size + 1)), list(range(-1, size - 1))
        # The rank of each part joined with the next one; a heap entry that differs from it is out of date.
        pair = [rank(piece[i : i + 2], -1) for i in range(size - 1)] + [-1]
        heap = [r << 32 | i for i, r in enumerate(pair) if r >= 0]
        heapq.heapify(heap)
        while heap:
            entry = heapq.heappop(heap)
            left = entry & 0xFFFFFFFF
            if pair[left] != entry >> 32:
                continue
            middle = end[left]
            stop = end[left] = end[middle]
            pair[middle] = pair[left] = -1
            if stop < size:
                before[stop] = left
                r = pair[left] = rank(piece[left : end[stop]], -1)
                if r >= 0:
                    heapq.heappush(heap, r << 32 | left)
            first = before[left]
            if first >= 0:
                r = pair[first] = rank(piece[first:stop], -1)
                if r >= 0:
                    heapq.heappush(heap, r << 32 | first)
        out, at = [], 0
        while at < size:
            out.append(self.ranks[piece[at : end[at]]])
            at = end[at]
        return tuple(out)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class Encoder(dict):
    """Ids of pre-tokens, worked out once per distinct pre-token and kept as 32-bit numbers in bytes.

    When the memory is full, it becomes the earlier one, from which pre-tokens
    that occur again are taken over; the rest is forgotten with it.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary = vocabulary
        self.earlier: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.earlier = dict(self)
            self.clear()
        ids = self.earlier.get(piece)
        if ids is None:
            ids = array("i", self.vocabulary.encode(piece.encode())).tobytes()
        self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.split(text))), np.int32)


def encode_texts(documents: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """Token ids of every text.

    Returns one row per document row: its id and ``token_ids``.  Special tokens
    are ordinary text.  A null or empty text has no tokens; bytes that are not
    UTF-8 are encoded as the replacement character.  Other columns are ignored.
    ``decode`` adds ``decoded``, the bytes that the ids stand for, worked out in
    the same pass (:func:`decode_ids` does so for stored ids).
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def each():
        encoder = shared.value.encoder

        def work(batch: pa.RecordBatch) -> dict:
            ids = [encoder.encode((t.as_py() or b"").decode(errors="replace")) for t in batch.column("text")]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            out = {"id": batch.column("id"), "token_ids": pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))}
            return out | ({"decoded": [shared.value.decode(x.tolist()) for x in ids]} if decode else {})

        return work

    rows = rows_of(documents, id_col, text_col)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, token_ids array<int>" + ", decoded binary" * decode
    return map_texts(rows, schema, each).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for (none for null or no ids)."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def run(batches):
        tokens = shared.value
        for batch in batches:
            ids = batch.column(ids_col)
            ends, flat = ids.offsets.tolist(), ids.values.to_numpy()
            texts = [b"".join(map(tokens.__getitem__, flat[a:z].tolist())) for a, z in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", BinaryType())]))
