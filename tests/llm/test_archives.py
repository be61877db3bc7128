"""Archives as others write them: compressed in any way, with damage and further record types."""

from __future__ import annotations

import gzip
import random
import time

import pytest

from meterlake.llm import warc
from meterlake.session import new_work_dir


def record(name, body=b"x", kind="response", length=None):
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\nContent-Length: {len(body) if length is None else length}\r\n\r\n"
    return head.encode() + body + b"\r\n\r\n"


def names(data):
    return [r["record_id"] for r in warc.parse_records(data)]


@pytest.mark.parametrize("piece", [7, 1 << 18])
def test_any_compression_gives_the_same_records(monkeypatch, piece):
    monkeypatch.setattr(warc, "PIECE", piece)
    bodies = [b"", b"WARC/1.0 in a text\r\n\r\n", bytes(range(256)) * 20]
    records = [record(str(k), body) for k, body in enumerate(bodies)]
    for data in (b"".join(records), gzip.compress(b"".join(records)), b"".join(map(gzip.compress, records))):
        assert [r["block"] for r in warc.parse_records(data)] == bodies
    assert names(b"") == names(gzip.compress(b"")) == names(b"no archive") == []


def test_a_broken_record_costs_only_itself():
    """Deliberately corrupted records, made up for this test."""
    good = [record("a"), record("b", b"y" * 5000), record("c")]
    for bad in (record("bad", length="many"), record("bad", length=-1), record("bad", length=10**9), b"WARC/1.0\r\nno end"):
        assert names(b"".join([good[0], bad + b"\r\n\r\n", *good[1:]])) == ["a", "b", "c"]
        assert names(b"".join(map(gzip.compress, [good[0], bad, *good[1:]]))) == ["a", "b", "c"]
    packed = [gzip.compress(r) for r in (good[0], record("bad", random.Random(1).randbytes(9000)), *good[1:])]
    packed[1] = packed[1][:4000] + b"\0" * 50 + packed[1][4050:]
    assert names(b"".join(packed)) == ["a", "b", "c"]
    packed[1] = packed[1][:3000]
    assert names(b"".join(packed)) == ["a", "b", "c"]


def test_time_grows_with_the_size():
    body = random.Random(2).randbytes(3000)
    def seconds(n):
        data, start = gzip.compress(record("r", body)) * n, time.process_time()
        assert len(names(data)) == n
        return time.process_time() - start
    seconds(500)
    assert seconds(16_000) < 20 * seconds(2000)


def test_only_responses_and_revisits_are_read(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\n\r\nhello"
    kinds = ["warcinfo", "response", "request", "revisit", "metadata"]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip.compress(record(kind, http, kind)) for kind in kinds))
    (tmp_path / "b.warc").write_bytes(record("plain", http))
    new_work_dir(spark, "archives")
    found = {(r.record_id, r.record_type, bytes(r.payload)) for r in warc.read_archive(spark, str(tmp_path)).collect()}
    assert found == {("response", "response", b"hello"), ("revisit", "revisit", b"hello"), ("plain", "response", b"hello")}
