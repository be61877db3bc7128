"""Web archives (WARC) written and read by Spark, with records split into segments.

A long record is stored as a first segment and continuation records that name
its identifier.  Reading groups the continuations by that identifier, puts them
in order, checks the total length and then decodes the HTTP body's chunked
transfer framing.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1"
NO_DATE = "1970-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_BYTES = 4096  # of the transfer framing
GZIP = b"\x1f\x8b\x08"
PIECE = 1 << 18  # bytes of a file that are uncompressed at once
TOGETHER = 256  # records handed on at once
KINDS = ["response", "revisit"]

RECORD = "record_id string, record_type string, uri string, refers_to string, segment int, total_length long, block binary"


def digest_label(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """A body in chunked transfer framing."""
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a body in chunked transfer framing; None if the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        try:
            size = int(body[at:line].split(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            return None
        at = line + 2
        if size < 0 or at + size > len(body):
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[at : at + size])
        if body[at + size : at + size + 2] != b"\r\n":
            return None
        at += size + 2


def http_payload(block: bytes | None) -> bytes | None:
    """The payload of an HTTP response, without header and transfer framing."""
    if block is None:
        return None
    head, gap, body = block.partition(b"\r\n\r\n")
    if not gap:
        return None
    framed = any(h.lower().replace(b" ", b"") == b"transfer-encoding:chunked" for h in head.split(b"\r\n"))
    return unchunked(body) if framed else body


def _record(headers: dict[str, str | int | None], block: bytes) -> bytes:
    """One record up to the last line break, which the text writer adds."""
    lines = [f"{k}: {' '.join(str(v).split())}" for k, v in headers.items() if v is not None]
    return b"\r\n".join([VERSION, *(x.encode() for x in lines), b"Content-Length: %d" % len(block), b"", block, b""])


def records_of(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, digest: str, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records that store one response, or one revisit of an earlier response."""
    shared = {"WARC-Record-ID": f"<{record_id}>", "WARC-Target-URI": uri, "WARC-Date": date, "WARC-Payload-Digest": digest, "Content-Type": "application/http; msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        yield _record({"WARC-Type": "revisit", **shared, "WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": SAME_PAYLOAD}, head + b"\r\n")
        return
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    yield _record({"WARC-Type": "response", **shared, "WARC-Segment-Number": 1 if len(parts) > 1 else None}, parts[0])
    for n, part in enumerate(parts[1:], 2):
        yield _record(
            {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{record_id}:{n}>",
                "WARC-Date": date,
                "WARC-Segment-Origin-ID": f"<{record_id}>",
                "WARC-Segment-Number": n,
                "WARC-Segment-Total-Length": len(block) if n == len(parts) else None,
            },
            part,
        )


def write_archive(responses: DataFrame, path: str, date: str = NO_DATE, segment_bytes: int = 16_384, records_per_file: int = 2000) -> None:
    """Write responses as gzipped WARC files into a new folder.

    ``responses`` has ``record_id`` (a URI), ``uri``, ``payload`` (null is
    empty) and ``refers_to``: the record whose payload this one repeats, or
    null.  A revisit needs its payload too, but stores only the digest of it.  No record holds more
    than ``segment_bytes``, so the size of a file is bounded too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for key, uri, payload, refers in zip(*(batch.column(c).to_pylist() for c in ("record_id", "uri", "payload", "refers_to"))):
                payload = payload or b""
                records.extend(records_of(key, uri, payload, refers, digest_label(payload), date, segment_bytes))
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])

    rows = responses.select("record_id", "uri", F.col("payload").cast("binary").alias("payload"), "refers_to").mapInArrow(run, "value binary")
    # The text writer copies bytes as they are and ends each row with the line break that ends a record.
    rows.select(F.col("value").cast("string")).write.options(compression="gzip", lineSep="\r\n", maxRecordsPerFile=records_per_file).text(path)


def inflated(data: bytes) -> Iterator[bytes | None]:
    """The uncompressed text of a file piece by piece; None ends a compressed part, sound or not.

    After a broken part, reading goes on with the next one that can be found.
    """
    at = 0 if data.startswith(GZIP) else -1
    if at < 0:
        yield from (data[i : i + PIECE] for i in range(0, len(data), PIECE))
    while at >= 0:
        start, unzip = at, zlib.decompressobj(31)
        try:
            while at < len(data) and not unzip.eof:
                given = data[at : at + PIECE]
                yield unzip.decompress(given)
                at += len(given) - len(unzip.unused_data)
        except zlib.error:
            pass
        yield None
        # A part that never ends may have taken the ones behind it for its own bytes.
        at = data.find(GZIP, at if unzip.eof else start + 1)
    yield None


def _parsed(head: bytes) -> tuple[dict, int] | None:
    """The fields of a record's header and the length of its block; None if a number in it is none."""
    lines = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    fields = {k.strip().lower().decode(errors="replace"): v.strip().decode(errors="replace") for k, _, v in lines}
    try:
        segment, total, size = (int(fields[k]) if k in fields else None for k in ("warc-segment-number", "warc-segment-total-length", "content-length"))
    except ValueError:
        return None
    if size is None or size < 0:
        return None
    record = {
        "record_id": (fields.get("warc-segment-origin-id") or fields.get("warc-record-id", "")).strip("<>"),
        "record_type": fields.get("warc-type"),
        "uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "segment": segment,
        "total_length": total,
    }
    return record, size


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one WARC file, gzipped as a whole or record by record, or not at all.

    A record that is cut off, badly compressed or without a sound length is
    left out, and the next one is read.
    """
    held = bytearray()
    for piece in inflated(data):
        held += piece or b""
        at = held.find(b"WARC/")
        while at >= 0:
            end = held.find(b"\r\n\r\n", at)
            found = _parsed(bytes(held[at:end])) if end >= 0 else None
            start = end + 4
            if end < 0 or (found and start + found[1] > len(held)):
                if piece is not None:
                    break  # the rest is still to come
                start = at + 5 if end < 0 else start
            elif found:
                record, size = found
                yield record | {"block": bytes(held[start : start + size])}
                start += size
            at = held.find(b"WARC/", start)
        if piece is None:
            held.clear()
        elif at >= 0:
            del held[:at]
        else:
            del held[:-4]  # a record may begin in its last bytes


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The responses and revisits in a folder of WARC files.

    Returns ``record_id``, ``record_type``, ``uri``, ``refers_to`` and
    ``payload``, one row per record; the segments of a record are one row.  The
    payload is null if a segment is missing, the total length is wrong or the
    transfer framing is broken.  A segment that is stored twice counts once.
    Records of other types are left out, and so are those whose header or
    compression is broken.  Only records that were split are shuffled.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("content"):
                for rows in batched(parse_records(data.as_py()), TOGETHER):
                    yield pa.RecordBatch.from_pylist(list(rows), SCHEMA)

    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)
    whole = records.where(F.col("segment").isNull() & F.col("record_type").isin(KINDS))
    joined = (
        records.where(F.col("segment").isNotNull())
        .groupBy("record_id")
        .agg(
            *(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("record_type", "uri", "refers_to")),
            F.max("segment").alias("segment"),
            F.max("total_length").alias("total_length"),
            F.array_sort(F.collect_set(F.struct("segment", F.col("block").cast("string").alias("block")))).alias("parts"),
        )
        .withColumn("block", F.array_join("parts.block", "").cast("binary"))
        .withColumn("sound", (F.size("parts") == F.col("segment")) & (F.octet_length("block") == F.col("total_length")))
        .withColumn("block", F.when(F.col("sound"), F.col("block")))
        .where(F.coalesce(F.col("record_type").isin(KINDS), F.lit(True)))  # unknown without the first segment
    )
    columns = ["record_id", "record_type", "uri", "refers_to", "block"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = pa.array([http_payload(b.as_py()) for b in batch.column("block")], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], payloads], [*columns[:-1], "payload"])

    return whole.select(columns).unionByName(joined.select(columns)).mapInArrow(
        decode, "record_id string, record_type string, uri string, refers_to string, payload binary"
    )


SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("uri", pa.string()),
        ("refers_to", pa.string()),
        ("segment", pa.int32()),
        ("total_length", pa.int64()),
        ("block", pa.binary()),
    ]
)


def find_revisits(pages: DataFrame, id_col: str, payload_col: str, least_bytes: int = 1000) -> DataFrame:
    """Which pages repeat another page's payload: ``id`` and ``refers_to``, the largest id with the same payload.

    Payloads under ``least_bytes`` are never revisits.  Pages that repeat
    nothing have no row.
    """
    payload = F.col(payload_col).cast("binary")
    long = pages.where(F.octet_length(payload) >= least_bytes).select(F.col(id_col).alias("id"), F.sha2(payload, 256).alias("digest"))
    last = long.groupBy("digest").agg(F.max("id").alias("refers_to"))
    return long.join(last, "digest").where("id < refers_to").select("id", "refers_to")
