"""Corpus operators that compare or place documents, against plain versions on made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib

import pytest
import xxhash
from pyspark.sql import functions as F

from meterlake.llm import quality, queries, quotes, sharding, simhash, warc
from meterlake.llm.components import connected_components
from meterlake.session import new_work_dir, shared_dir

DOCS = "doc_id long, text string, size string, component_id string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "s", "c") for i, t in texts], DOCS)


def smallest_reachable(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_components_of_chains_stars_and_loops(spark):
    shared_dir(spark)
    links = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (5, 5), (200, 201)]
    random.Random(1).shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = smallest_reachable({n for link in links for n in link}, links)
    assert found == {n: c for n, c in want.items() if n != c}


def plain_fingerprint(text):
    words = (text or "").lower().split()
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("distance", [0, 2, 4])
def test_near_duplicates_equal_those_of_all_pairs(spark, distance):
    rng = random.Random(2)
    base = [" ".join(f"w{rng.randrange(500)}" for _ in range(80)) for _ in range(6)]
    texts = []
    for k in range(120):
        words = base[k % 6].split()
        if k % 3:
            words[rng.randrange(80)] = "Changed"
        texts.append((k * 3 + 7, " ".join(words)))
    texts += [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "One two"), (5, "One two")]
    marks = [(i, plain_fingerprint(t)) for i, t in texts]
    links = [(a[0], b[0]) for a, b in itertools.combinations(marks, 2) if (a[1] ^ b[1]).bit_count() <= distance]
    group = smallest_reachable({i for i, _ in marks}, links)
    found = simhash.near_duplicates(documents(spark, texts), max_distance=distance).collect()
    assert sorted((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found) == sorted((i, m, group[i]) for i, m in marks)
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_odd_distances_are_refused(spark):
    with pytest.raises(ValueError):
        simhash.near_duplicates(documents(spark, []), max_distance=3)


def fullest(sizes, shards):
    """The smallest possible size of the fullest shard over all ways to cut the row of groups."""
    best = {0: 0}
    sums = list(itertools.accumulate(sizes, initial=0))
    for _ in range(shards):
        best = {j: min(max(c, sums[j] - sums[i]) for i, c in best.items() if i <= j) for j in range(len(sums))}
    return best[len(sizes)]


@pytest.mark.parametrize("seed,shards", [(1, 5), (2, 24), (3, 3), (4, 1)])
def test_shards_are_as_even_as_the_order_allows(spark, monkeypatch, seed, shards):
    rng = random.Random(seed)
    monkeypatch.setattr(sharding, "CELLS", 10)  # many summaries, one finer than the other
    monkeypatch.setattr(sharding, "ROWS_PER_PART", 3)
    texts = [(k, "é" * rng.randrange(60) + str(rng.randrange(150))) for k in range(200)] + [(k, "copy" * 40) for k in range(300, 300 + 30 * seed)]
    texts += [(901, None), (902, ""), (903, None), (903, None)]
    rows = sharding.shard_by_size(documents(spark, texts), shards).collect()
    assert sorted(r.doc_id for r in rows) == sorted(i for i, _ in texts)
    by_id = dict(texts)
    data = {i: (t or "").encode() for i, t in by_id.items()}
    assert all(r["size"] == len(data[r.doc_id]) + 8 and r.text_crc32 == zlib.crc32(data[r.doc_id]) for r in rows)
    shard_of, sizes = {}, {}
    for r in rows:
        assert shard_of.setdefault(data[r.doc_id], r.shard) == r.shard
        sizes[r.shard] = sizes.get(r.shard, 0) + r["size"]
    for shard in sizes:
        assert 0 <= shard < shards
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    keys = {r.text: r.key for r in documents(spark, texts).select(F.coalesce("text", F.lit("")).alias("text"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("key")).collect()}
    groups = {}
    for _, t in texts:
        groups[keys[t or ""]] = groups.get(keys[t or ""], 0) + len((t or "").encode()) + 8
    assert max(sizes.values()) == fullest([groups[k] for k in sorted(groups)], shards)


def test_no_documents_have_no_shards(spark):
    assert sharding.shard_by_size(documents(spark, []), 4).count() == 0


def test_archives_return_what_was_written(spark):
    """Payloads with record and chunk marks of their own must not confuse the reader."""
    long = b"\x00\xff WARC/1.1\r\n\r\n0\r\n\r\n" * 500
    rows = [("urn:a", "http://a.example/", b"short", None), ("urn:b", None, long, None), ("urn:c", "http://c.example/x\r\ny", None, None), ("urn:d", "u", None, "urn:b"), ("urn:e", "u", long[:4096], None)]
    shared_dir(spark)
    folder = new_work_dir(spark, "warc-test")
    warc.write_archive(spark.createDataFrame(rows, "record_id string, uri string, payload binary, refers_to string"), folder, segment_bytes=1000, records_per_file=4)
    found = {r.record_id: r for r in warc.read_archive(spark, folder).collect()}
    assert {k: bytes(r.payload) for k, r in found.items()} == {"urn:a": b"short", "urn:b": long, "urn:c": b"", "urn:d": b"", "urn:e": long[:4096]}
    assert (found["urn:d"].record_type, found["urn:d"].refers_to, found["urn:b"].record_type) == ("revisit", "urn:b", "response")
    assert found["urn:c"].uri == "http://c.example/x y"


def test_broken_records_have_no_payload(spark):
    """Segments that are missing, and one that is stored twice."""
    whole = list(warc.records_of("urn:x", "u", b"abcd" * 100, None, "sha1:X", warc.NO_DATE, 200))
    assert len(whole) == 3
    shared_dir(spark)
    for records, payload in [(whole, b"abcd" * 100), (whole[::-1] + whole[1:2], b"abcd" * 100), (whole[:2], None), (whole[::2], None)]:
        folder = new_work_dir(spark, "warc-test")
        spark.createDataFrame([(r.decode(),) for r in records], "value string").write.option("lineSep", "\r\n").text(folder)
        (row,) = warc.read_archive(spark, folder).collect()
        assert (row.payload and bytes(row.payload)) == payload


def test_only_long_payloads_are_revisits(spark):
    pages = [(1, "a" * 1000), (2, "a" * 1000), (5, "a" * 1000), (3, "b" * 999), (4, "b" * 999), (6, None), (7, None)]
    found = warc.find_revisits(spark.createDataFrame(pages, "id long, html string"), "id", "html")
    assert sorted(tuple(r) for r in found.collect()) == [(1, 5), (2, 5)]


def test_revisits_carry_the_digest_of_the_repeated_payload(spark, tmp_path, monkeypatch):
    page = "<p>again</p>" * 100
    spark.createDataFrame([(1, "u", page), (2, "v", page)], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    folders = []
    write = warc.write_archive
    monkeypatch.setattr(warc, "write_archive", lambda responses, path: (folders.append(path), write(responses, path)))
    assert sorted(r.record_type for r in queries.archived_pages(spark, str(tmp_path)).collect()) == ["response", "revisit"]
    lines = [r.value.strip() for r in spark.read.text(folders[0]).collect()]
    assert [line for line in lines if line.startswith("WARC-Payload-Digest")] == [f"WARC-Payload-Digest: {warc.digest_label(page.encode())}"] * 2


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_measures_of_texts(spark):
    rng = random.Random(3)
    texts = [(k, "".join(rng.choice(["a", "b", "É", " ", " ", "\n", "#", "<", "\t", "a b c ", " "]) for _ in range(rng.randrange(200)))) for k in range(60)]
    texts += [(100, None), (101, ""), (102, " \n "), (103, "x y"), (104, "x y z"), (105, "w " * 5000)]
    found = quality.text_measures(documents(spark, texts)).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found}
    assert {k: v for k, v in got.items() if k != 105} == {k: plain_measures(t) for k, t in texts if k != 105}
    assert got[105] == (5000, 5000, 0, 0, 5000)


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (0, 600), (3, 600), (17, 2000), (90, 10_000), (5, 20), (400, 50_000)]
    rate = 0.01
    found = spark.createDataFrame(cases, "k long, n long").withColumn("p", quality.binomial_tail(F.col("k"), F.col("n"), rate)).collect()
    for r in found:
        exact = sum(math.comb(r.n, i) * rate**i * (1 - rate) ** (r.n - i) for i in range(r.k + 1)) if r.n <= 2000 else None
        if r.k >= r.n * rate:
            assert r.p == 1
        elif exact:
            assert r.p == pytest.approx(exact, rel=1e-9)
        else:
            assert 0 < r.p < 1


def test_cutoffs_spare_good_documents(spark):
    """2,000 good documents have values 0 to 0.19; one stratum is too small for any proof."""
    rules = {"value": 0.01}
    rows = [("big", k % 20 / 100 + 0.001, 1) for k in range(2000)] + [("big", 0.9, 0)] * 50 + [("small", 0.001, 1)] * 20 + [(None, 0.001, 1)] * 2000
    labelled = spark.createDataFrame(rows, "stratum string, value double, good int")
    cutoffs = quality.controlled_cutoffs(labelled.withColumnRenamed("stratum", "lang"), "lang", "good", rules=rules)
    found = {r.stratum: r.cutoff for r in cutoffs.collect()}
    assert found == {"big": pytest.approx(0.20), None: pytest.approx(0.01)}
    docs = spark.createDataFrame([(1, "big", 0.5), (2, "big", 0.1), (3, "small", 0.9), (4, None, 0.5), (5, "new", 0.9)], "doc_id long, lang string, value double")
    judged = quality.apply_cutoffs(docs, cutoffs, "lang", rules).collect()
    assert {r.doc_id: r.rejected_by for r in judged} == {1: ["value"], 2: [], 3: [], 4: ["value"], 5: []}


def test_rules_share_one_allowance_in_small_strata(spark):
    """300 good documents are too few to prove a fifth of the allowance for each of five rules."""
    rules = dict.fromkeys("abcde", 0.01)
    rows = [(s, *[0.001] * 5, 1) for s in ("big",) * 2000 + ("small",) * 300]
    rows += [(s, *[0.9 if r == k % 5 else 0.001 for r in range(5)], 0) for s in ("big", "small") for k in range(50)]
    labelled = spark.createDataFrame(rows, "lang string, a double, b double, c double, d double, e double, good int")
    judged = quality.apply_cutoffs(labelled, quality.controlled_cutoffs(labelled, "lang", "good", rules=rules), "lang", rules)
    rejected = judged.where(F.size("rejected_by") > 0).groupBy("lang", "good").count().collect()
    assert sorted(tuple(r) for r in rejected) == [("big", 0, 50), ("small", 0, 50)]


def quoted(text, opening="On Friday Ann wrote:"):
    return f"\n\n{opening}\n" + "\n".join(f"> {line}" if not line.startswith(">") else f">{line}" for line in text.split("\n"))


def test_replies_join_the_messages_they_quote(spark):
    """A made-up exchange with nested quotes, a changed layout, a common greeting and a lost original."""
    one = "Shall we meet?\nAt noon."
    two = "Yes." + quoted(one)
    three = "Good.   Where?" + quoted(two)
    other = "Is it raining?"
    yes = "YES." + quoted(other)
    rows = [(1, one), (2, two), (3, three), (4, other), (5, yes), (6, "Here." + quoted(three)), (7, "Indeed" + quoted(yes)), (8, "Hm" + quoted("lost")), (9, None), (10, ""), (11, one)]
    found = {r.message_id: (r.parent_id, r.conversation_id, r.own_text) for r in quotes.link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {
        1: (None, 1, one),
        2: (1, 1, "Yes."),
        3: (2, 1, "Good.   Where?"),
        4: (None, 4, other),
        5: (4, 4, "YES."),
        6: (3, 1, "Here."),
        7: (5, 4, "Indeed"),
        8: (None, 8, "Hm"),
        9: (None, 9, ""),
        10: (None, 10, ""),
        11: (None, 11, one),
    }


def test_replies_between_quotes_find_their_originals(spark):
    """A made-up exchange: answers between paragraphs, a quote of such an answer, and two originals in one reply."""
    one = "Where do we meet?\n\nWho brings bread?\n\nWho brings tea?"
    between = "> Who brings bread?\nI do.\n\n> Who brings tea?\nNobody yet."
    full = "Then I will." + quoted(between)
    other = "Is the hall free?"
    both = "> Is the hall free?\nYes.\n> Where do we meet?\nThere."
    rows = [(1, one), (2, between), (3, full), (4, other), (5, "Ask Ann." + quoted(other)), (6, both), (7, "Alone")]
    found = {r.message_id: (r.parent_id, r.conversation_id) for r in quotes.link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {1: (None, 1), 2: (1, 1), 3: (2, 1), 4: (None, 1), 5: (4, 1), 6: (4, 1), 7: (None, 7)}


def test_replies_to_missing_messages_join_deeper_quotes(spark):
    """A made-up exchange of which one or two messages in a row are lost or blank."""
    one = "Shall we meet?"
    lost = "Yes." + quoted(one)
    lost_too = "Good. Where?" + quoted(lost)
    last = "By the oak." + quoted(lost_too)
    rows = [(1, one), (2, " "), (3, "Fine, when?" + quoted(lost)), (5, last), (6, "See you." + quoted(last))]
    found = {r.message_id: (r.parent_id, r.conversation_id) for r in quotes.link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {1: (None, 1), 2: (None, 2), 3: (1, 1), 5: (1, 1), 6: (5, 1)}


def test_payload_digest_is_that_of_the_standard():
    assert warc.digest_label(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert hashlib.sha1(b"").hexdigest().startswith("da39a3ee")
