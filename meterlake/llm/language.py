"""Language identification with bit-sliced Bloom filters of character n-grams.

One table of slots serves all languages: each slot holds a bit per language.
The slots of an n-gram, combined bit by bit, name every language that contains
it.  A text's n-grams are counted per language, the counts are corrected for
each filter's false positives, and the largest share decides.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.arrow import limit_batches, map_texts, rows_of
from meterlake.llm.ngrams import bounded_sample, folded, gram_hashes

UNDETERMINED = "und"
GRAM = 4
HASHES = 2


@dataclass
class LanguageFilters:
    """Slots with one bit per language, and each language's false positive rate."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray

    def _masks(self, hashes: np.ndarray) -> np.ndarray:
        bits = int(len(self.slots)).bit_length() - 1
        mask = np.uint8(255)
        for k in range(HASHES):
            mask = mask & self.slots[(hashes >> np.uint64(k * bits)) & np.uint64(len(self.slots) - 1)]
        return mask

    def shares(self, data: np.ndarray) -> np.ndarray:
        """The part of a folded text's n-grams that each language contains, without expected false positives."""
        if len(data) < GRAM:
            return np.zeros(len(self.languages))
        (hashes,) = gram_hashes(data, [GRAM])
        counts = np.unpackbits(self._masks(hashes), axis=1, bitorder="little", count=len(self.languages)).sum(0, dtype=np.int64)
        return np.clip((counts / len(hashes) - self.false_rate) / (1 - self.false_rate), 0, 1)


def build_filters(grams: dict[str, np.ndarray]) -> LanguageFilters:
    """Filters from the n-gram hashes of each language, with about 16 slots for each hash of the largest one."""
    languages = sorted(grams)
    size = 1 << int(np.ceil(np.log2(max([1, *map(len, grams.values())]) * 16)))
    out = LanguageFilters(languages, np.zeros((size, (len(languages) + 7) // 8), np.uint8), np.zeros(len(languages)))
    for i, name in enumerate(languages):
        for k in range(HASHES):
            at = (grams[name] >> np.uint64(k * (size.bit_length() - 1))) & np.uint64(size - 1)
            out.slots[np.unique(at), i // 8] |= np.uint8(1 << i % 8)
    filled = np.unpackbits(out.slots, axis=1, bitorder="little", count=len(languages)).mean(0) if languages else out.false_rate
    out.false_rate = filled**HASHES
    return out


def learn_filters(
    examples: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 4000,
    grams_per_language: int = 20_000,
    stray_share: float = 0.2,
) -> LanguageFilters:
    """Learn which n-grams each language contains from texts of known language.

    Fits on at most about ``texts_per_language`` whole texts of each language,
    chosen by a hash of the id.  A language contains its ``grams_per_language``
    n-grams that occur in most of those texts, unless they are strays from
    another: less than ``stray_share`` times as common as where they are most
    common.  Rows without a language are ignored.
    """
    limit_batches(examples)
    chosen = bounded_sample(examples.where(F.col(lang_col).isNotNull()), id_col, lang_col, texts_per_language)

    def count(batches):
        for batch in batches:
            found = defaultdict(list)
            for name, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                data = folded(text.as_py())
                if len(data) >= GRAM:
                    found[name].append(np.unique(*gram_hashes(data, [GRAM])))
            for name, parts in found.items():
                grams, texts = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams)), pa.array(grams.view(np.int64)), pa.array(texts)], ["lang", "gram", "texts"])

    most = Window.partitionBy("lang").orderBy(F.desc("texts"), "gram")
    commonness = F.col("texts") / F.max("texts").over(Window.partitionBy("lang"))
    rows = (
        chosen.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("binary").alias("text"))
        .mapInArrow(count, "lang string, gram long, texts long")
        .groupBy("lang", "gram")
        .agg(F.sum("texts").alias("texts"))
        .withColumn("common", commonness)
        .withColumn("most_common", F.max("common").over(Window.partitionBy("gram")))
        .where(F.col("common") >= stray_share * F.col("most_common"))
        .withColumn("place", F.row_number().over(most))
        .where(F.col("place") <= grams_per_language)
        .select("lang", "gram")
        .toArrow()
    )
    names = rows.column("lang").to_numpy()
    grams = rows.column("gram").to_numpy().view(np.uint64)
    return build_filters({name: grams[names == name] for name in set(names)})


def identify_languages(documents: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text.

    Returns one row per document row: its id, ``lang_pred``, ``score``, the part
    of the text's n-grams that the language contains (0 to 1), and ``n_grams``, their number.  Equal
    shares go to the first language in string order.  A null text or one
    without a letter is ``und`` with score 0, as is every text if no language
    was learned.  Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    def each():
        known = shared.value

        def work(batch: pa.RecordBatch) -> dict:
            names, scores, sizes = [], [], []
            for text in batch.column("text"):
                text = text.as_py()
                data = folded(text)
                sizes.append(max(0, len(data) - GRAM + 1))
                if not known.languages or not any(map(str.isalpha, (text or b"").decode(errors="ignore"))):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                shares = known.shares(data)
                best = int(np.argmax(shares))
                names.append(known.languages[best])
                scores.append(float(shares[best]))
            return {"id": batch.column("id"), "lang_pred": names, "score": scores, "n_grams": sizes}

        return work

    rows = rows_of(documents, id_col, text_col)
    return map_texts(rows, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double, n_grams long", each).withColumnRenamed("id", id_col)
