"""Web archives: write WARC records, read them back, and reassemble segmented ones.

A long record is written as a first segment and continuation records. The reader
groups continuations by the identifier of their first segment, orders them by
number, checks that none is missing and that their length is the declared total,
and then takes the body out of its chunked transfer framing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 32 << 10       # of a record's block
CHUNK_BYTES = 8 << 10          # of a body's transfer chunks
FILE_RECORDS = 2000
HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
RECORD_END = "\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(body: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The body in chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(part := body[i:i + size]), part) for i in range(0, len(body), size)]
    return b"".join(parts) + b"0\r\n\r\n"


def dechunked(framed: bytes) -> bytes:
    """The body inside chunked framing; chunk extensions and trailers are skipped."""
    at, out = 0, []
    while True:
        line_end = framed.index(b"\r\n", at)
        size = int(framed[at:line_end].split(b";")[0], 16)
        if size == 0:
            return b"".join(out)
        body = framed[line_end + 2:line_end + 2 + size]
        if len(body) < size or framed[line_end + 2 + size:line_end + 4 + size] != b"\r\n":
            raise ValueError("a chunk is cut short")
        out.append(body)
        at = line_end + 4 + size


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    """A record without the two line ends that close it."""
    lines = [f"{name}: {str(value).replace(chr(13), '%0D').replace(chr(10), '%0A')}" for name, value in fields if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def records_of(record_id: str, kind: str, uri: str | None, refers_to: str | None, payload: bytes, date: str,
               segment: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """A response, or a revisit (which has no body), in as many records as its length needs."""
    block = HEAD + chunked(payload) if kind == "response" else HEAD
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date), ("WARC-Target-URI", uri),
              ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"), ("Content-Type", "application/http; msgtype=response")]
    if kind == "revisit":
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", f"<{refers_to}>")]
    if len(block) <= segment:
        yield _record(fields, block)
        return
    yield _record([*fields, ("WARC-Segment-Number", 1)], block[:segment])
    starts = range(segment, len(block), segment)
    for number, at in enumerate(starts, 2):
        last = at + segment >= len(block)
        yield _record([("WARC-Type", "continuation"), ("WARC-Record-ID", f"<{record_id}:{number}>"), ("WARC-Date", date),
                       ("WARC-Target-URI", uri), ("WARC-Segment-Origin-ID", f"<{record_id}>"), ("WARC-Segment-Number", number),
                       ("WARC-Segment-Total-Length", len(block) if last else None)], block[at:at + segment])


def write_archives(pages: DataFrame, path: str, date: str, segment: int = SEGMENT_BYTES, compression: str = "none") -> None:
    """Write rows of (record_id, type, uri, refers_to, payload) as WARC files under ``path``.

    Spark's text writer commits the files, each record being a line that ends with
    the two line ends the format asks for. Record ids must be unique. A null
    payload is empty, a null uri is left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 256):
                rows = [r for x in b.slice(at, 256).to_pylist() for r in records_of(
                    x["record_id"], x["type"], x["uri"], x["refers_to"], x["payload"] or b"", date, segment)]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["record"])

    (pages.select("record_id", "type", "uri", "refers_to", F.col("payload").cast("binary")).mapInArrow(run, "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", RECORD_END).option("maxRecordsPerFile", FILE_RECORDS)
     .option("compression", compression).text(path))


def _parsed(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields (names in lower case) and block of each record of a file."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        head_end = data.index(b"\r\n\r\n", at)
        lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        end = head_end + 4 + int(fields["content-length"])
        yield fields, data[head_end + 4:end]
        at = end + 4


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored record or segment of the files under ``path``, gzipped or not."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["origin", "number", "total", "type", "uri", "refers_to", "digest", "block"]
        types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 4, pa.binary()]
        bare = lambda value: value and value.strip("<>")
        for b in batches:
            for file in b.column(0):
                data, rows = file.as_py(), []
                for f, block in _parsed(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    number, total = f.get("warc-segment-number"), f.get("warc-segment-total-length")
                    rows.append((bare(f.get("warc-segment-origin-id") or f["warc-record-id"]), number and int(number), total and int(total),
                                 f["warc-type"], f.get("warc-target-uri"), bare(f.get("warc-refers-to")), f.get("warc-payload-digest"), block))
                for at in range(0, len(rows), 256):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[at:at + 256]), types)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        run, "origin string, number bigint, total bigint, type string, uri string, refers_to string, digest string, block binary")


def reassembled(records: DataFrame) -> DataFrame:
    """Whole records: (record_id, type, uri, refers_to, digest, payload, error).

    Only segmented records are shuffled. A record whose segments are missing,
    repeated or of another total length than declared, or whose body isn't framed
    as it says or has another digest than stated, has no payload but an error.
    """
    single = records.where("number is null").select(
        "origin", "type", "uri", "refers_to", "digest", F.array(F.struct(F.lit(1).cast("bigint").alias("number"), "block")).alias("parts"),
        F.lit(None).cast("bigint").alias("total"))
    first = lambda c: F.max(F.when(F.col("number") == 1, F.col(c))).alias(c)
    joined = (records.where("number is not null").groupBy("origin")
              .agg(*[first(c) for c in ("type", "uri", "refers_to", "digest")],
                   F.array_sort(F.collect_list(F.struct("number", "block"))).alias("parts"), F.coalesce(F.max("total"), F.lit(-1)).alias("total")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [_payload(r["type"], r["parts"], r["total"], r["digest"]) for r in b.select(["type", "parts", "total", "digest"]).to_pylist()]
            payloads, errors = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([*b.columns[:5], pa.array(payloads, pa.binary()), pa.array(errors, pa.string())],
                                             ["record_id", "type", "uri", "refers_to", "digest", "payload", "error"])

    return single.unionByName(joined).mapInArrow(
        run, "record_id string, type string, uri string, refers_to string, digest string, payload binary, error string")


def _payload(kind: str | None, parts: list[dict], total: int | None, digest: str | None) -> tuple[bytes | None, str | None]:
    """The body of a record's joined segments, or what is wrong with them."""
    if [p["number"] for p in parts] != list(range(1, len(parts) + 1)):
        return None, "segments are missing or repeated"
    block = b"".join(p["block"] for p in parts)
    if total is not None and total != len(block):
        return None, f"{len(block)} bytes instead of {total}"
    if kind != "response":
        return None, None
    head, _, body = block.partition(b"\r\n\r\n")
    try:
        payload = dechunked(body) if b"transfer-encoding: chunked" in head.lower() else body
    except ValueError as e:
        return None, f"transfer framing: {e}"
    if digest and digest.startswith("sha1:") and digest[5:] != payload_digest(payload):
        return None, "the payload has another digest"
    return payload, None
