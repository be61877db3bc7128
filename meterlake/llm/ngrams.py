"""Hashed character n-grams of folded texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII bytes that are not letters become spaces; letters beyond ASCII stay.
LETTERS = bytes(b if b >= 0x80 or 97 <= b <= 122 else 32 for b in range(256))


def folded(text: bytes | None) -> np.ndarray:
    """The bytes of a text's words in lower case, with one space before, between and after them."""
    words = (text or b"").decode(errors="replace").lower().encode().translate(LETTERS).split()
    return np.frombuffer(b" " + b" ".join(words) + b" " if words else b"", np.uint8)


def gram_hashes(data: np.ndarray, lengths: Iterable[int]) -> Iterator[np.ndarray]:
    """64-bit hashes of all byte sequences of each length, shortest length first."""
    value, size = data.astype(np.uint64), 1
    for n in sorted(lengths):
        while size < n:
            value = value[:-1] * np.uint64(257) + data[size:]
            size += 1
        mixed = (value + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        yield mixed ^ (mixed >> np.uint64(32))


def bounded_sample(rows: DataFrame, id_col: str, group_col: str, per_group: int) -> DataFrame:
    """About ``per_group`` rows of each group, chosen by a hash of the id; smaller groups are kept whole.

    Adds ``share``, the part of the row's group that was kept.
    """
    shares = rows.groupBy(group_col).agg(F.least(F.lit(1.0), F.lit(float(per_group)) / F.count("*")).alias("share")).collect()
    share: Column = F.lit(None).cast("double")
    for r in shares:
        share = F.when(F.col(group_col).eqNullSafe(F.lit(r[0])), F.lit(r["share"])).otherwise(share)
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1 << 30)) / float(1 << 30)
    return rows.withColumn("share", share).where(place < F.col("share"))
