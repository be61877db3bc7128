"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints that differ in at most ``d`` bits have a value between them
that differs from each in at most ``d / 2`` bits.  So every distinct
fingerprint sends itself and all values within half the distance to a shuffle,
and linked fingerprints meet at a common value: no pair is missed and no group
of copies is ever paired with itself.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.arrow import map_texts, rows_of
from meterlake.llm.components import connected_components
from meterlake.session import shared_dir

HASH_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.array([digest(x, seed) for x in map(b" ".join, parts)], "<u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        votes += np.unpackbits(hashes[i : i + 4096].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row per document row: its id and ``fingerprint``, as a signed 64-bit number.

    Words are separated by ASCII white space and compared with A-Z in lower
    case.  A text of fewer words than a shingle is one shingle; a null text or
    one without words has fingerprint 0.
    """
    rows = rows_of(documents, id_col, text_col)

    def each():
        def work(batch: pa.RecordBatch) -> dict:
            values = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            return {"id": batch.column("id"), "fingerprint": pa.array(np.array(values, np.uint64).view(np.int64))}

        return work

    kind = rows.schema["id"].dataType.simpleString()
    return map_texts(rows, f"id {kind}, fingerprint long", each).withColumnRenamed("id", id_col)


def ball(radius: int) -> list[int]:
    """Every 64-bit mask, as a signed number, with at most ``radius`` bits set."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Groups of documents whose fingerprints are linked by at most ``max_distance`` differing bits.

    Returns one row per document row: its id, ``fingerprint`` and
    ``component_id``, the smallest id that can be reached over links, its own
    included.  Texts without words share fingerprint 0 and are linked like any
    others.  Ids must not be null; repeated rows give repeated result rows.

    ``max_distance`` must be even: half of it is the radius that both sides of
    a link search.  All fingerprints that meet at a value lie within
    ``max_distance`` of each other, so linking each to the one with the smallest
    id keeps the group whole with one link per member.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be an even number of bits")
    shared_dir(documents.sparkSession)
    marks = fingerprints(documents, id_col, text_col, shingle_words).withColumnRenamed(id_col, "id").checkpoint()
    distinct = marks.groupBy("fingerprint").agg(F.min("id").alias("first_id"))

    masks = F.array(*(F.lit(m).cast("long") for m in ball(max_distance // 2)))
    meeting = distinct.select("fingerprint", "first_id", F.explode(masks).alias("mask")).select(
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"), "fingerprint", "first_id"
    )
    order = Window.partitionBy("value").orderBy("first_id")
    links = (
        meeting.select(
            "fingerprint",
            F.col("first_id").alias("a"),
            F.first("fingerprint").over(order).alias("other"),
            F.first("first_id").over(order).alias("b"),
        )
        .where("a > b")
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_distance)
        .select("a", "b")
        .distinct()
    )
    groups = connected_components(links)
    named = distinct.join(groups, distinct["first_id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return marks.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
