"""Row-wise corpus operators against plain versions of the same rules, on made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import pytest
import tiktoken

import corpus_pipeline
from meterlake.llm import bpe, decontamination, language, passages, toxicity
from meterlake.llm.queries import RANKS, default_vocabulary

DOCS = "doc_id long, text string, words string, id string, n_words string"
WORDS = "the of and Übung café naïve 42 x1 a I straße 東京 end".split()


def documents(spark, texts):
    """Documents with further columns whose names clash with those that operators use."""
    return spark.createDataFrame([(i, t, "w", "x", "n") for i, t in texts], DOCS)


def random_texts(seed, n=60, longest=120):
    rng = random.Random(seed)
    out = [(i, " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", ".\n"]) for _ in range(rng.randint(0, longest)))) for i in range(n)]
    return [*out, (900, None), (901, ""), (902, " \t\n"), (903, out[5][1]), (904, "Word " * 30_000), (904, "same id")]


def folded_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_passages_of_items_are_found_as_by_comparing_all_windows(spark):
    texts = random_texts(1)
    rng = random.Random(2)
    items = [(k, " ".join(texts[rng.randrange(60)][1].split()[s : s + 14]).upper()) for k, s in enumerate(range(0, 60, 4))]
    items += [(50, "x1"), (51, "café, 42"), (52, None), (53, "--"), (54, items[3][1]), (None, "the of"), (3, items[3][1])]
    windows = defaultdict(set)
    for key, text in items:
        words = folded_words(text)
        for i in range(max(1, len(words) - 9) if words and key is not None else 0):
            windows[tuple(words[i : i + 10])].add(str(key))
    want = []
    for key, text in texts:
        words, hit, found = folded_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= owners
        want.append((key, len(words), len(hit), sorted(found)))
    table = spark.createDataFrame(items, "item_id long, text string")
    for block in (8 << 20, 100):  # all items at once, and one block after the other
        found = decontamination.find_passages(documents(spark, texts), table, block_bytes=block).collect()
        got = [(r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) for r in found]
        assert sorted(got) == sorted(want)
    assert any(w[2] for w in want)


def test_no_items_and_no_documents(spark):
    empty = spark.createDataFrame([], "item_id long, text string")
    (row,) = decontamination.find_passages(documents(spark, [(1, "some text")]), empty).collect()
    assert (row.n_words, row.spans, row["items"]) == (2, [], [])
    assert decontamination.find_passages(documents(spark, []), empty).count() == 0


def test_tokens_equal_those_of_the_public_encoder(spark):
    texts = random_texts(3) + [(950, "I'll   pay 1234567 €!\r\n\n  don't stop\x1c\x85 <|endoftext|> 🙂🙂 ́"), (951, "q" * 3000)]
    ranks = {t: i for i, t in enumerate(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS)))}
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    known = default_vocabulary()
    decoded = bpe.decode_ids(bpe.encode_texts(documents(spark, texts), known), known)
    got = sorted((r.doc_id, r.token_ids, bytes(r.decoded)) for r in decoded.collect())
    assert got == sorted((i, public.encode_ordinary(t or ""), (t or "").encode()) for i, t in texts)
    at_once = bpe.encode_texts(documents(spark, texts), known, decode=True).collect()
    assert sorted((r.doc_id, r.token_ids, bytes(r.decoded)) for r in at_once) == got


def test_perfect_hash_has_one_key_per_slot():
    keys = [b"%d" % i for i in range(1000)]
    found = bpe.PerfectHash(keys)
    assert [found.find(k) for k in keys] == list(range(1000))
    assert sorted(found.key) == list(range(1000))


def test_repeated_passages_go_from_later_documents_only(spark):
    texts = [t for t in random_texts(4, longest=60) if t[0] != 904]
    shared = texts[7][1].split()[:12]
    texts += [(k, " ".join(["own", str(k), *shared, "tail", *shared])) for k in range(1000, 1030)] + [(1000, " ".join(shared)), (None, " ".join(shared))]
    size = 8
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in texts]
    first = {}
    for (key, _), found in zip(texts, words):
        for i in range(len(found) - size + 1):
            if key is not None:
                window = tuple(found[i : i + size])
                first[window] = min(key, first.get(window, key))
    want = []
    for (key, _), found in zip(texts, words):
        cut = set()
        for i in range(len(found) - size + 1):
            if key is not None and first[tuple(found[i : i + size])] < key:
                cut.update(range(i, i + size))
        want.append((str(key), len(found), len(cut), [w for i, w in enumerate(found) if i not in cut]))
    for bucket in (8 << 20, 500):
        rows = passages.remove_repeated_passages(documents(spark, texts), window_words=size, keep=["words"], bucket_bytes=bucket).collect()
        got = [(str(r.doc_id), r.n_words, sum(x.end - x.start for x in r.removed), (r.kept_text or "").split()) for r in rows]
        assert sorted(got) == sorted(want)
        assert {r.words for r in rows} == {"w"}
    assert passages.remove_repeated_passages(documents(spark, [])).count() == 0


def test_cutting_words_keeps_the_space_between_the_others():
    text = b"  one two\n\nthree  four "
    assert passages.cut_words(text, [(1, 2)]) == b"  one three  four "
    assert passages.cut_words(text, [(0, 1), (3, 4)]) == b"  two\n\nthree  "
    assert passages.cut_words(text, [(0, 4)]) == b"  "


def sentences(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    own = {"en": "the house which stands there".split(), "fr": "la maison où était élève".split(), "de": "das Haus steht über während".split()}
    train = [(k * 10 + j, sentences(rng, words, 30), lang) for j, (lang, words) in enumerate(own.items()) for k in range(30)] + [(999, None, None), (998, "x", None)]
    filters = language.learn_filters(spark.createDataFrame(train, "doc_id long, text string, lang string"))
    test = [(lang, sentences(rng, words, 5)) for lang, words in own.items() for _ in range(10)] + [("und", None), ("und", ""), ("und", "12 + 3!")]
    found = language.identify_languages(documents(spark, list(enumerate(t for _, t in test))), filters).collect()
    assert {r.doc_id: r.lang_pred for r in found} == dict(enumerate(lang for lang, _ in test))
    assert all(0 <= r.score <= 1 for r in found)
    nothing = language.learn_filters(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert language.identify_languages(documents(spark, [(1, "text")]), nothing).first().lang_pred == "und"


def test_texts_in_unlearned_languages_are_dropped(spark):
    """The unlabelled texts are half in a language of which no labelled text exists, though it shares words with others."""
    rng = random.Random(7)
    own = {"en": "the house which stands there".split(), "fr": "la maison où était élève".split()}
    dutch = "the huis welke stands daar naast onze school".split()
    stray = lambda: " ".join("".join(rng.choices("bcdfghjk", k=5)) for _ in range(rng.randrange(4)))
    rows = [(1000 * j + k, sentences(rng, words, 60) + " " + stray(), lang if k < 600 else None) for j, (lang, words) in enumerate(own.items()) for k in range(700)]
    rows += [(5000 + k, sentences(rng, dutch, 60), None) for k in range(100)]
    kept = {r.doc_id for r in corpus_pipeline.known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").collect()}
    assert not [k for k in kept if k >= 5000]
    assert len(kept) >= 0.97 * 1400


def test_toxicity_of_held_out_texts(spark):
    """The insults are made up."""
    rng = random.Random(6)
    plain, rude = "people walk home after work and talk".split(), ["grumblewort", "snotfaced"]
    label = lambda k: int(k % 4 == 0)
    text = lambda k: sentences(rng, plain + rude * label(k), 40)
    labelled = [(k, text(k), label(k)) for k in range(400)] + [(500, "x", None), (501, None, 0)]
    rows = spark.createDataFrame(labelled, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(rows.drop("toxic"), rows.drop("text"))
    found = toxicity.score_toxicity(documents(spark, [(k, text(k)) for k in range(80)] + [(81, None), (82, "")]), model).collect()
    assert all((r.score >= 0.3) == bool(label(r.doc_id)) for r in found if r.doc_id < 80)
    assert all(0 <= r.score < 0.3 for r in found if r.doc_id > 80)


def test_short_words_have_the_grams_that_fit():
    assert [int(toxicity.gram_counts(t)[1].sum()) for t in (None, b"a", b"ab", b"abc", b"abcd")] == [0, 0, 1, 3, 6]


@pytest.mark.parametrize("labels,score", [([], 0.5), ([1, 1], 1.0), ([0], 0.0)])
def test_toxicity_without_two_labels(spark, labels, score):
    rows = spark.createDataFrame([(k, "text of some length", v) for k, v in enumerate(labels)], "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(documents(spark, [(1, "any text")]), toxicity.fit_toxicity(rows.drop("toxic"), rows.drop("text"))).first()
    assert found.score == pytest.approx(score)
