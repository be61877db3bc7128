"""Finds passages of benchmark items in documents with a Wu-Manber search.

Every item is cut into windows of consecutive words.  The windows are compiled
into shift tables: the last bytes under the search position say how far it may
move without missing a window.  Where it may not move, the hash of those bytes
names the few windows that can end there, and a direct comparison decides.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrow import map_texts, rows_of
from meterlake.session import shared_dir

#: Bytes that belong to words: digits, lower-case letters and everything beyond ASCII.
WORD_BYTES = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
FOLD = bytes(b if b in WORD_BYTES else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

BLOCK = 8  # bytes that are looked up at a time
LANE = 256  # positions that one search pointer covers
CHUNK = 4 << 20  # bytes of text searched at once

HITS = "id {id}, n_words long, spans array<struct<start:int,end:int>>, items array<string>"


def fold_words(text: bytes | None) -> list[bytes]:
    """The words of a text, with A-Z in lower case; no text has no words."""
    return (text or b"").translate(FOLD).split()


def _blocks(buffer: np.ndarray) -> np.ndarray:
    """The eight bytes that start at each position, as one number (the buffer ends in eight spare bytes)."""
    return np.ndarray((len(buffer) - BLOCK + 1,), "<u8", buffer, strides=(1,))


@dataclass
class Shifts:
    """Shift table and suffix buckets of windows whose lengths lie within a factor of two."""

    least: int
    width: int
    bits: int
    shift: np.ndarray
    suffix: np.ndarray
    window: np.ndarray

    def hash(self, values: np.ndarray) -> np.ndarray:
        mask = np.uint64((1 << (8 * self.width)) - 1)
        return ((values & mask) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)


@dataclass
class Windows:
    """One block of benchmark windows: their text, where each lies in it, and the items that hold it."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    words: np.ndarray
    items: list[list[str]]
    classes: list[Shifts]


def compile_windows(items: list[tuple[str, bytes]], window_words: int) -> Windows:
    """Shift tables for the windows of ``(item id, text)`` pairs; equal windows are kept once."""
    seen: dict[bytes, int] = {}
    holders: list[set[str]] = []
    text, start, length, count = bytearray(), [], [], []
    for item, body in items:
        words = fold_words(body)
        for i in range(max(1, len(words) - window_words + 1) if words else 0):
            part = words[i : i + window_words]
            window = b" " + b" ".join(part) + b" "
            at = seen.setdefault(window, len(seen))
            if at == len(holders):
                holders.append(set())
                start.append(len(text))
                length.append(len(window))
                count.append(len(part))
                text += window
            holders[at].add(item)
    buffer = np.frombuffer(bytes(text) + bytes(BLOCK), np.uint8)
    out = Windows(buffer, np.array(start, np.int64), np.array(length, np.int64), np.array(count, np.int64), [sorted(h) for h in holders], [])
    size_class = np.log2(np.maximum(out.length, 1)).astype(int)
    values = _blocks(buffer)
    for k in np.unique(size_class):
        ids = np.flatnonzero(size_class == k)
        least = int(out.length[ids].min())
        width = min(BLOCK, least)
        bits = int(min(24, max(12, np.ceil(np.log2(len(ids) * least)) + 2)))
        table = Shifts(least, width, bits, np.full(1 << bits, least - width + 1, np.int32), None, None)
        for j in range(least - width + 1):  # later blocks allow smaller shifts and overwrite larger ones
            table.shift[table.hash(values[out.start[ids] + j])] = least - width - j
        suffix = table.hash(values[out.start[ids] + least - width])
        order = np.argsort(suffix, kind="stable")
        table.suffix, table.window = suffix[order], ids[order]
        out.classes.append(table)
    return out


def find_windows(text: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of a window in a folded text: its position and the window's number.

    Many pointers walk through the text together, each over its own stretch, so
    that one table lookup serves them all.  ``text`` ends in eight spare bytes.
    """
    values, size = _blocks(text), len(text) - BLOCK
    found_at, found = [], []
    raw, patterns = text.tobytes(), windows.text.tobytes()
    heads = _blocks(windows.text)
    for table in windows.classes:
        last = size - table.least
        at = np.arange(0, last + 1, LANE)
        end = np.minimum(at + LANE, last + 1)
        stops = []
        while len(at):
            code = table.hash(values[at + table.least - table.width])
            shift = table.shift[code]
            stop = shift == 0
            if stop.any():
                stops.append((at[stop], code[stop]))
            at = at + np.maximum(shift, 1)
            going = at < end
            at, end = at[going], end[going]
        if not stops:
            continue
        at, code = (np.concatenate(x) for x in zip(*stops))
        low, high = (np.searchsorted(table.suffix, code, side) for side in ("left", "right"))
        each = high - low
        spot = np.repeat(at, each)
        which = table.window[np.repeat(low - np.cumsum(each) + each, each) + np.arange(each.sum())]
        mask = np.uint64((1 << (8 * table.width)) - 1)
        same = ((values[spot] ^ heads[windows.start[which]]) & mask) == 0
        for p, w in zip(spot[same].tolist(), which[same].tolist()):
            s, n = int(windows.start[w]), int(windows.length[w])
            if raw[p : p + n] == patterns[s : s + n]:
                found_at.append(p)
                found.append(w)
    return np.array(found_at, np.int64), np.array(found, np.int64)


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal ranges covered by any of the given ``(start, end)`` ranges."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _search(documents: list[bytes], windows: Windows) -> list[tuple[list[tuple[int, int]], set[str]]]:
    """Hit word ranges and item ids of each document, given as folded words with a space before and after each."""
    buffer = np.frombuffer(b"\n".join(documents) + bytes(BLOCK), np.uint8)
    at, which = find_windows(buffer, windows)
    out: list[tuple[list[tuple[int, int]], set[str]]] = [([], set()) for _ in documents]
    if len(at):
        first = np.cumsum([0, *(len(d) + 1 for d in documents)])[:-1]
        spaces = np.flatnonzero(buffer == 32)
        doc = np.searchsorted(first, at, "right") - 1
        word = np.searchsorted(spaces, at) - np.searchsorted(spaces, first[doc])
        for d, s, w in zip(doc.tolist(), word.tolist(), which.tolist()):
            out[d][0].append((s, s + int(windows.words[w])))
            out[d][1].update(windows.items[w])
    return out


def compiled_blocks(items: DataFrame, window_words: int, block_bytes: int) -> list[Broadcast[Windows]]:
    """Shift tables of all ``(item, text)`` rows, in blocks of about ``block_bytes`` of text.

    Tasks compile the blocks side by side.  The driver then hands them on one at
    a time and keeps none.
    """
    spark = items.sparkSession
    shared_dir(spark)
    items = items.dropna().distinct().checkpoint()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(size // block_bytes + 1)))

    def compiled(block: pa.Table) -> pa.Table:
        windows = compile_windows(list(zip(block["item"].to_pylist(), block["text"].to_pylist())), window_words)
        return pa.table({"windows": pa.array([pickle.dumps(windows)], pa.binary())})

    ready = blocks.groupBy("block").applyInArrow(compiled, "windows binary").checkpoint()
    return [spark.sparkContext.broadcast(pickle.loads(row.windows)) for row in ready.toLocalIterator()]


def _in_turn(blocks: list[Broadcast[Windows]]) -> Iterator[Windows]:
    """Every block; of several, a worker holds one at a time and loads it again from its disk when needed."""
    for block in blocks:
        yield block.value
        if len(blocks) > 1 and hasattr(block, "_path"):
            del block._value


def _chunks(documents: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Successive documents of about ``CHUNK`` bytes together, with the position of the first."""
    first = held = 0
    for i, document in enumerate(documents):
        held += len(document)
        if held > CHUNK or i == len(documents) - 1:
            yield first, documents[first : i + 1]
            first, held = i + 1, 0


def find_passages(
    documents: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = 10,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Where documents repeat a window of consecutive words of a benchmark item.

    Returns one row per document row: its id, ``n_words``, ``spans`` (maximal
    ranges of word positions inside occurrences, end excluded) and ``items``
    (ids, as strings in string order, of the items with occurring windows).

    An item shorter than ``window_words`` is one window; an item without words
    or without an id has none.  A null or empty document has no words and no
    hits.  Repeated document rows give repeated result rows, repeated items
    count once, and an empty item table gives no hits.  Other columns of either
    table are ignored.

    Items are compiled in blocks of about ``block_bytes`` of text (a larger item
    makes its block larger).  One pass over the documents searches each batch of
    them for one block after the other, so documents are never shuffled and any
    number of items is searched in full.
    """
    chosen = items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text"))
    blocks = compiled_blocks(chosen, window_words, block_bytes)

    def each():
        def work(batch: pa.RecordBatch) -> dict:
            texts, counts = [], []
            for text in batch.column("text"):
                words = fold_words(text.as_py())
                texts.append(b" " + b" ".join(words) + b" ")
                counts.append(len(words))
            ranges: list[list[tuple[int, int]]] = [[] for _ in texts]
            found: list[set[str]] = [set() for _ in texts]
            for windows in _in_turn(blocks):
                for first, chunk in _chunks(texts):
                    for i, (spans, ids) in enumerate(_search(chunk, windows), first):
                        ranges[i] += spans
                        found[i] |= ids
            spans = [[{"start": a, "end": b} for a, b in merge_spans(r)] for r in ranges]
            return {"id": batch.column("id"), "n_words": counts, "spans": spans, "items": list(map(sorted, found))}

        return work

    rows = rows_of(documents, id_col, text_col)
    return map_texts(rows, HITS.format(id=rows.schema["id"].dataType.simpleString()), each).withColumnRenamed("id", id_col)
