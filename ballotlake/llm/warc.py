"""Web archives (WARC 1.1) written from payloads, and read back with segmented records put together again.

The writer stores HTTP responses as servers send them, in chunks. A record longer than a segment continues in further
records, so one record never exceeds SEGMENT_BYTES and a file never much more than FILE_RECORDS segments. Payloads that
occur again become revisit records. The reader groups continuation records by the record that they belong to, orders
them by segment number, checks the total length and decodes the chunks.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.llm.tables import corpus_table, shared_path, small, stored
from ballotlake.session import ship_package

SEGMENT_BYTES, CHUNK_BYTES, FILE_RECORDS = 65_536, 8_192, 2_000
#: Payloads from this length on are stored once.
REVISIT_BYTES = 1_000
READ_BYTES = 8_000_000


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = []
    for at in range(0, len(payload), CHUNK_BYTES):
        part = payload[at : at + CHUNK_BYTES]
        parts.append(b"%x\r\n%b\r\n" % (len(part), part))
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body, or None if its framing is broken or cut off."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            length = int(body[at:end].split(b";")[0], 16) if end > 0 else -1
        except ValueError:
            length = -1
        if length < 0 or end + 2 + length > len(body):
            return None
        if length == 0:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + length])
        at = end + 4 + length


def record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [b"WARC/1.1"] + [f"{k}: {v}".encode() for k, v in fields.items() if v is not None]
    return b"\r\n".join([*lines, b"Content-Length: %d" % len(block), b"", block])


def _records(date: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for name, uri, refers_to, digest, payload in zip(*(batch.column(i) for i in range(5)), strict=True):
                payload, own = payload.as_py(), {"WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}"}
                head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                if refers_to.is_valid:
                    kind = {"WARC-Type": "revisit", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": refers_to}
                    out.append(record(kind | own, head + b"Content-Length: %d\r\n\r\n" % len(payload)))
                else:
                    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
                    count = -(-len(block) // SEGMENT_BYTES)
                    for number in range(1, count + 1):
                        fields = {"WARC-Type": "response"} | own if number == 1 else {
                            "WARC-Type": "continuation", "WARC-Record-ID": f"{name}".replace(">", f":{number}>"), "WARC-Date": date, "WARC-Segment-Origin-ID": name}
                        if count > 1:
                            fields["WARC-Segment-Number"] = number
                        if count > 1 and number == count:
                            fields["WARC-Segment-Total-Length"] = len(block)
                        out.append(record(fields, block[(number - 1) * SEGMENT_BYTES : number * SEGMENT_BYTES]))
                size += len(payload)
                if size > READ_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])
                    out, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    return encode


def write_archives(captures: DataFrame, path: str) -> None:
    """Write captures (record_id, uri, refers_to, digest, payload) as compressed WARC files to a new folder.

    `refers_to` names the record that holds the same payload, for revisits; it is null for all others.
    """
    ship_package(captures.sparkSession)
    encoded = captures.select("record_id", "uri", "refers_to", "digest", "payload").mapInArrow(_records(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")), "value binary")
    lines = encoded.select(F.col("value").cast("string"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a WARC file, compressed or not."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields.get("content-length", 0)))


CAPTURE = "record_id string, record_type string, uri string, refers_to string, payload_bytes long, payload_digest string, intact boolean, payload binary"
SEGMENT = "origin string, number int, total long, header map<string,string>, block binary"


def capture(fields: dict[str, str], block: bytes, whole: bool = True) -> tuple:
    """One row of CAPTURE from a complete record; `intact` says whether lengths, framing and digest are right."""
    head, _, body = block.partition(b"\r\n\r\n")
    http = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("latin-1").split("\r\n")[1:])}
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    kind = fields.get("warc-type")
    if kind == "revisit":
        length, digest, payload = int(http.get("content-length", 0)), stated, None
    else:
        payload = unchunked(body) if http.get("transfer-encoding") == "chunked" else body
        whole &= payload is not None
        payload = payload or b""
        length, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-refers-to"), length, digest, whole and stated in ("", digest), payload


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


_CAPTURE = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()), ("payload", pa.binary())])
_SEGMENT = pa.schema([("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("header", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])


def _read(segmented: bool):
    """Either the complete records of archive files, as captures, or the segments of the others."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _SEGMENT if segmented else _CAPTURE
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for fields, block in parse_records(content.as_py()):
                    if ("warc-segment-number" in fields) != segmented or fields.get("warc-type") not in ("response", "revisit", "continuation"):
                        continue
                    if segmented:
                        total = fields.get("warc-segment-total-length")
                        origin = fields.get("warc-segment-origin-id", fields.get("warc-record-id"))
                        rows.append((origin, int(fields["warc-segment-number"]), int(total) if total else None, list(fields.items()), block))
                    else:
                        rows.append(capture(fields, block, len(block) == int(fields.get("content-length", 0))))
                    size += len(block)
                    if size > READ_BYTES:
                        yield _batch(rows, schema)
                        rows, size = [], 0
                yield _batch(rows, schema)

    return read


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for total, segments in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            parts = {s["number"].as_py(): s for s in segments}
            block = b"".join(parts[n]["block"].as_py() for n in sorted(parts))
            first = dict(parts[min(parts)]["header"].as_py())
            yield _batch([capture(first, block, sorted(parts) == list(range(1, len(parts) + 1)) and len(block) == total)], _CAPTURE)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row of CAPTURE for each response and revisit record in the WARC files below a path.

    Segments may lie in any file and order; a repeated segment counts once. Missing segments, wrong lengths, broken
    chunks and wrong digests give a row that is not `intact`. Revisits have no payload, but its length and digest.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    segments = files.mapInArrow(_read(segmented=True), SEGMENT)
    whole = segments.groupBy("origin").agg(F.max("total").alias("total"), F.collect_list(F.struct("number", "header", "block")).alias("segments"))
    return files.mapInArrow(_read(segmented=False), CAPTURE).unionAll(whole.select("total", "segments").mapInArrow(_joined, CAPTURE))


def archive_pages(pages: DataFrame, path: str) -> None:
    """Write pages (page_id, url, html) to archives; among equal payloads of 1000 bytes or more the largest page_id is stored.

    A null html is an empty payload; rows equal in page_id, url and html share one record id.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    named = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    name = F.format_string("<urn:page:%s:%s>", F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.hex(F.xxhash64("url", "digest")))
    named = named.withColumn("record_id", name)
    long = named.filter(F.octet_length("payload") >= REVISIT_BYTES)
    repeated = long.groupBy("digest").agg(F.max(F.struct("page_id", "record_id")).alias("last"), F.count("*").alias("n")).filter("n > 1")
    captures = named.join(small(stored(repeated.select("digest", F.col("last.record_id").alias("kept")), "repeated-payloads")), "digest", "left")
    refers_to = F.when(F.col("kept") != F.col("record_id"), F.col("kept"))
    uri = F.regexp_replace("url", r"[\s\p{Cntrl}]", "%20")
    write_archives(captures.withColumns({"uri": uri, "refers_to": refers_to}), path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and return what each record says of its page (equal rows once)."""
    path = shared_path(spark, "archives")
    archive_pages(corpus_table(spark, folder, "pages"), path)

    def page(column: str):
        return F.regexp_extract(column, r"^<urn:page:(-?\d+):", 1).try_cast("long")

    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "intact", "record_id"
    ).dropDuplicates(["record_id"]).drop("record_id")
