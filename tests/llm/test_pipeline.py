"""Every stage of the corpus pipeline on small made-up documents, whose further columns clash with operators' names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "n_words int, text string, removed string, doc_id long, kept_text string, n_chars long, lang string, id string, others string"


def prose(rng, words):
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(words))


def docs(spark, texts):
    rows = [(7, t, "r", i, "k", None if t is None else len(t), "xx", "i", None) for i, t in texts]
    return spark.createDataFrame(rows, COLUMNS)


def texts_after(stage, spark, texts, folder=""):
    given = docs(spark, texts)
    found = stage(spark, given, folder)
    assert found.columns == given.columns
    rows = found.collect()
    assert all((r.n_words, r.removed, r.kept_text, r.id, r.others) == (7, "r", "k", "i", None) for r in rows)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    return sorted((r.doc_id, r.text) for r in rows)


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(1)
    text, other = prose(rng, 200), prose(rng, 200)
    given = [(1, text), (2, other), (3, text), (4, text), (5, None), (6, "")]
    assert texts_after(corpus_pipeline.one_of_each_group, spark, given) == [(1, text), (2, other), (5, None)]
    assert texts_after(corpus_pipeline.one_of_each_group, spark, []) == []


def test_later_copies_of_a_passage_go(spark):
    rng = random.Random(2)
    shared, own = prose(rng, 60), prose(rng, 30)
    given = [(1, f"{own} {shared}"), (2, f"été\n{shared} {own}"), (3, shared), (4, None), (5, "short"), (6, "short")]
    kept = [(1, f"{own} {shared}"), (2, f"été\n{own}"), (4, None), (5, "short"), (6, "short")]
    assert texts_after(corpus_pipeline.new_passages, spark, given) == kept
    assert texts_after(corpus_pipeline.new_passages, spark, []) == []


def test_documents_with_benchmark_passages_go(spark, tmp_path):
    rng = random.Random(3)
    item, clean = prose(rng, 12), prose(rng, 40)
    spark.createDataFrame([("a", item), (None, clean), ("b", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    given = [(1, clean), (2, f"{clean} {item.upper()} {clean}"), (3, None), (4, " ".join(item.split()[:9]))]
    assert texts_after(corpus_pipeline.decontaminated, spark, given, str(tmp_path)) == sorted(x for x in given if x[0] != 2)


def test_short_and_long_texts_in_an_unknown_language_go(spark):
    rng = random.Random(4)
    words = {lang: ["".join(rng.choice(letters) for _ in range(rng.randint(3, 9))) for _ in range(300)] for lang, letters in
             {"aa": "abcdefgh", "bb": "ijklmnop", None: "qrstuvwxyz"}.items()}
    known = [(k, lang, " ".join(rng.choice(words[lang]) for _ in range(rng.choice([3, 10, 80])))) for k in range(1600) for lang in [("aa", "bb")[k % 2]]]
    foreign = [(k, None, " ".join(rng.choice(words[None]) for _ in range(n))) for k, n in ((5000, 3), (5001, 10), (5002, 200))]
    rows = known + foreign + [(6000, None, None), (6001, "aa", "12 34"), (6002, "aa", "")]
    found = corpus_pipeline.known_languages(spark, spark.createDataFrame(rows, "doc_id long, lang string, text string"), "")
    kept = {r.doc_id for r in found.collect()}
    assert not [k for k in kept if k >= 5000] and len(kept) >= 0.99 * len(known)


@pytest.mark.parametrize("tables", ["odd"])
def test_whole_pipeline(spark, tables):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "n_tokens", "token_ids", "text"]
    assert 0 < out.count() < spark.read.parquet(f"{folder}/documents.parquet").count()
