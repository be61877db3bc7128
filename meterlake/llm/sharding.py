"""Shards of nearly equal size that keep equal texts together.

Groups of equal texts are put in a fixed order and cut into contiguous shards.
A binary search finds the smallest capacity for which filling one shard after
the other needs no more shards than there are.  All rows are handled by
DataFrame expressions; the search itself sees summaries of bounded size.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.session import shared_dir

CELLS = 20_000  # summary rows that the search sees at once
BINS = 4096  # parallel parts of the running sum over groups
ROWS_PER_PART = 5000  # rows numbered together within a shard


@dataclass
class Boundaries:
    """Where groups end along the running sum: the first and last end within each summary cell."""

    first: list[int]
    last: list[int]

    def before(self, limit: int) -> tuple[int, int]:
        """Bounds of the last group end up to ``limit``: one that surely exists, and the highest possible."""
        i = bisect_right(self.first, limit) - 1
        if i < 0:
            return 0, 0
        return (self.last[i], self.last[i]) if self.last[i] <= limit else (self.first[i], limit)

    def cuts(self, capacity: int, total: int, shards: int, surely: bool) -> list[int] | None:
        """Shard ends when each shard takes all it can hold; None if groups are left over."""
        ends = [0]
        while ends[-1] < total and len(ends) <= shards:
            ends.append(self.before(ends[-1] + capacity)[0 if surely else 1])
        return ends[1:] if ends[-1] >= total else None

    def capacity(self, low: int, high: int, total: int, shards: int, surely: bool) -> int:
        """The smallest capacity between the limits for which no group is left over."""
        while low < high:
            middle = (low + high) // 2
            if self.cuts(middle, total, shards, surely) is None:
                low = middle + 1
            else:
                high = middle
        return low


def smallest_capacity(groups: DataFrame, total: int, largest: int, shards: int) -> list[int]:
    """Shard ends along the running sum ``end`` of group sizes that make the fullest shard as small as possible.

    The first summary covers the whole sum with cells of equal width.  It bounds
    the capacity from both sides.  If the bounds differ, each cut can only move
    within a short stretch, and the next summary covers these stretches with
    finer cells, until both bounds meet.
    """
    low, high = max(largest, -(-total // shards)), total
    stretches = [(0, total)]
    while True:
        width = max(1, sum(b - a for a, b in stretches) // CELLS)
        inside = F.lit(False)
        for a, b in stretches:
            inside = inside | F.col("end").between(a, b)
        cells = groups.where(inside).groupBy(F.floor(F.col("end") / width).alias("cell")).agg(F.min("end").alias("first"), F.max("end").alias("last"))
        found = sorted((r["first"], r["last"]) for r in cells.collect())
        ends = Boundaries([f for f, _ in found], [x for _, x in found])
        low, high = (ends.capacity(low, high, total, shards, surely) for surely in (False, True))
        upper, lower = ends.cuts(high, total, shards, False), ends.cuts(low, total, shards, True)
        if low == high:
            return ends.cuts(high, total, shards, True)
        lower = lower or _partial(ends, low, shards)
        lower += [total] * (len(upper) - len(lower))
        stretches = [(a, max(a, b)) for a, b in zip(lower, upper)]


def _partial(ends: Boundaries, capacity: int, shards: int) -> list[int]:
    """Sure shard ends for a capacity that may leave groups over."""
    out = [0]
    for _ in range(shards):
        out.append(ends.before(out[-1] + capacity)[0])
    return out[1:]


def shard_by_size(documents: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", row_bytes: int = 8) -> DataFrame:
    """Deal documents into shards 0 to ``shards - 1`` of nearly equal size, equal texts together.

    A document's size is its text's length in UTF-8 bytes plus ``row_bytes``.
    Groups of equal texts are ordered by a hash of the text, which also mixes
    the corpus over the shards.  Returns one row per document row: its id,
    ``size``, ``text_crc32``, ``shard`` and ``slot``, which numbers a shard's rows from 0
    without gaps.  A null text counts as an empty one.  Repeated rows are kept.
    The fullest shard is as small as this order allows; with few or very uneven
    groups, some shards may stay empty.
    """
    shared_dir(documents.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + row_bytes).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    ).checkpoint()

    groups = rows.groupBy("key").agg(F.sum("size").alias("bytes")).withColumn("bin", F.shiftright("key", 64 - (BINS.bit_length() - 1)))
    sums = groups.groupBy("bin").agg(F.sum("bytes").alias("bin_bytes"))
    starts = sums.select("bin", (F.sum("bin_bytes").over(Window.orderBy("bin")) - F.col("bin_bytes")).alias("start"))
    within = F.sum("bytes").over(Window.partitionBy("bin").orderBy("key"))
    placed = groups.join(starts, "bin").select("key", "bytes", (F.col("start") + within).alias("end")).checkpoint()
    total, largest = placed.agg(F.max("end"), F.max("bytes")).first()
    cuts = smallest_capacity(placed, total, largest, shards) if total else [0]

    shard = F.size(F.filter(F.array(*(F.lit(c).cast("long") for c in cuts)), lambda c: c < F.col("end")))
    dealt = rows.join(placed.select("key", shard.alias("shard")), "key")

    # Rows of a shard are numbered in parts of bounded size, chosen by a hash of the id.
    parts = max(1, rows.count() // (shards * ROWS_PER_PART))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(parts)))
    sizes = dealt.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    offsets = sizes.select("shard", "part", (F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - F.col("rows")).alias("offset"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32"))
    return (
        dealt.withColumn("number", number)
        .join(offsets, ["shard", "part"])
        .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).alias("slot"))
    )
