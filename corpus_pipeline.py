"""Prepares the documents table for training a language model, one stage after the other.

Every stage is a function of ``(spark, docs, tables_dir)``.  All but the last
return the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import bpe, decontamination, language, passages, simhash
from meterlake.llm.queries import default_vocabulary, held_out, table
from meterlake.session import new_work_dir, shared_dir

BROADCAST_IDS = 1_000_000  # ids that every task may hold: 8 MB
ALLOWANCE = 4  # standard deviations that a document may score below those of known language


def _without(spark: SparkSession, docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ids are not in ``dropped``; few ids go to every task, many are joined by shuffle."""
    shared_dir(spark)
    dropped = dropped.select("doc_id").distinct().checkpoint()
    return docs.join(F.broadcast(dropped) if dropped.count() <= BROADCAST_IDS else dropped, "doc_id", "left_anti").select(docs.columns)


def usual_scores(labelled: DataFrame) -> DataFrame:
    """The ``usual`` score of each ``lang_pred`` and its ``variance``, from documents whose label is the language found.

    One more document with score 0 is assumed for each language, so that few
    labels allow much and many allow little.
    """
    size, sums, squares = F.count("*") + 1, F.sum("score"), F.sum(F.col("score") ** 2)
    usual = sums / size
    return labelled.where("lang = lang_pred").groupBy("lang_pred").agg(usual.alias("usual"), (squares / size - usual**2).alias("variance"))


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages that the labelled documents are in.

    A text is in none of them if its best language contains clearly less of it
    than of labelled documents.  What is clear depends on how much these differ,
    which is measured on documents held out from learning, and on the text's
    length, as a few n-grams say little.  Null and empty texts have no letters.
    """
    tried = language.identify_languages(docs.where(held_out()), language.learn_filters(docs.where(~held_out())))
    usual = usual_scores(tried.join(docs.select("doc_id", "lang"), "doc_id"))
    judged = language.identify_languages(docs, language.learn_filters(docs)).join(F.broadcast(usual), "lang_pred", "left")
    by_chance = F.col("usual") * (1 - F.col("usual")) * language.GRAM / F.greatest("n_grams", F.lit(1))  # n-grams overlap
    foreign = F.col("score") < F.col("usual") - ALLOWANCE * F.sqrt(F.greatest("variance", F.lit(0.0)) + by_chance)
    return _without(spark, docs, judged.where((F.col("lang_pred") == language.UNDETERMINED) | foreign))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_distance=2)
    return _without(spark, docs, groups.where("doc_id > component_id"))


def new_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words that a document with a smaller id has; documents that lose all their words go."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    held = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("held"))  # their names may be any
    found = passages.remove_repeated_passages(held, window_words=50, keep=["held"])
    lost = F.aggregate("removed", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    text = F.col("kept_text").cast("string").alias("text")
    kept = found.where((F.size("removed") == 0) | (lost < F.col("n_words")))
    columns = {c: F.col("held")[c].alias(c) for c in others} | {"doc_id": F.col("doc_id"), "text": text}
    if "n_chars" in others:
        columns["n_chars"] = F.when(F.size("removed") > 0, F.length(text).cast("long")).otherwise(columns["n_chars"]).alias("n_chars")
    return kept.select(*(columns[c] for c in docs.columns))


def decontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item."""
    found = decontamination.find_passages(docs, table(spark, tables_dir, "benchmark"), window_words=10)
    return _without(spark, docs, found.where(F.size("spans") > 0))


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    decoded = bpe.encode_texts(docs, default_vocabulary(), decode=True)
    return decoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each_group),
    ("repeated passages", new_passages),
    ("benchmark passages", decontaminated),
    ("tokens", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared folder and read again."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
