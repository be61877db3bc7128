"""The corpus operators applied to a folder of tables.

Each query takes a session and the folder holding ``documents.parquet``,
``benchmark.parquet``, ``labels.parquet``, ``pages.parquet`` and
``embeddings.parquet``, and runs over the whole tables.
"""

from __future__ import annotations

import hashlib
import os
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import bpe, centroids, decontamination, language, passages, products, quality, resampling, sharding, simhash, toxicity, warc
from meterlake.session import new_work_dir, shared_dir

#: Rank file below the tokenizer folder.
RANKS = "byte_bpe_multi_50k.tiktoken"
SHARDS = 24


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def held_out(id_col: str = "doc_id") -> Column:
    """One row in four, which no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


@cache
def vocabulary(path: str) -> bpe.Vocabulary:
    return bpe.Vocabulary(bpe.read_ranks(path))


def default_vocabulary() -> bpe.Vocabulary:
    """The vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain passages of benchmark items, how many of their words, and of which items."""
    found = decontamination.find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that are not held out."""
    documents = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(documents, labels)
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by fingerprints that differ in at most two bits."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    documents = table(spark, tables_dir, "documents")
    filters = language.learn_filters(documents.where(~held_out()))
    return language.identify_languages(documents, filters).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that a document with a smaller id has."""
    found = passages.remove_repeated_passages(table(spark, tables_dir, "documents"), window_words=50)
    kept = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select(
        "doc_id",
        "n_words",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.sha2(kept.cast("binary"), 256).alias("kept_sha256"),
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them."""
    decoded = bpe.encode_texts(table(spark, tables_dir, "documents"), default_vocabulary(), decode=True)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every page in web archives, repeated payloads as revisits, and report what reading them back gives."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    revisits = warc.find_revisits(pages, "page_id", "html", least_bytes=1000).withColumnRenamed("id", "page_id")
    name = "urn:page:"
    responses = pages.join(revisits, "page_id", "left").select(
        F.concat(F.lit(name), "page_id").alias("record_id"),
        F.col("url").alias("uri"),
        F.col("html").alias("payload"),
        F.concat(F.lit(name), "refers_to").alias("refers_to"),
    )
    shared_dir(spark)
    folder = new_work_dir(spark, "warc")
    warc.write_archive(responses, folder)

    read = warc.read_archive(spark, folder).select(
        F.substring_index("record_id", ":", -1).cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        F.substring_index("refers_to", ":", -1).cast("long").alias("refers_to"),
    ).checkpoint()
    full = read.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    repeated = read.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(full, "refers_to", "left")
    return read.where("record_type = 'response'").unionByName(repeated)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per document, and which documents the base rules and the risk-controlled rules keep."""
    shared_dir(spark)
    measured = quality.text_measures(table(spark, tables_dir, "documents"), keep=("lang",)).checkpoint()
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    ordering = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    cutoffs = quality.controlled_cutoffs(measured.where(~failed).join(labels, "doc_id"), "lang", "good", ordering=ordering)
    return quality.apply_cutoffs(measured, cutoffs, "lang").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.size("rejected_by") == 0)).alias("kept"),
        "rejected_by",
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into 24 shards of nearly equal bytes, equal texts together."""
    return sharding.shard_by_size(table(spark, tables_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, its distance, and each cluster's inertia and final centroid."""
    found = centroids.cluster_vectors(table(spark, tables_dir, "embeddings"))
    path = new_work_dir(spark, "clusters")
    found.assigned.write.parquet(path)
    assigned = spark.read.schema(found.assigned.schema).parquet(path)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    sums = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    rows = [(c, inertia, sum(sums.values()), digests[c]) for c, inertia in sums.items()]
    totals = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(totals), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def nearest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the largest inner products for every fiftieth one."""
    found = products.top_products(table(spark, tables_dir, "embeddings"), F.col("id") % 50 == 0, count=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark texts."""
    drawn = resampling.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), percent=25, least_words=20)
    return drawn.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))
