"""Web pages written as WARC archives and read back, long records in segments.

A payload travels in chunked transfer framing. Records whose block is longer
than a segment continue in further records; reading groups those by the
identifier of their origin, orders them by segment number, checks the total
length and takes the framing off. Pages whose payload another page has already
brought become revisit records, which refer to it.

Archives are written by Spark's text writer, whose line separator is the end
of a record, and read as binary files: both work on any store that Spark knows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
CHUNK = 16384
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def chunked(payload: bytes) -> bytes:
    """A payload in chunked transfer framing."""
    parts = [payload[i:i + CHUNK] for i in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The payload of a chunked body; an incomplete body is an error."""
    parts, at = [], 0
    while True:
        line = framed.index(b"\r\n", at)
        size = int(framed[at:line].split(b";")[0], 16)
        at = line + 2 + size + 2
        if framed[at - 2:at] != b"\r\n":
            raise ValueError("a chunk is incomplete")
        if not size:
            return b"".join(parts)
        parts.append(framed[line + 2:at - 2])


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, identifier: str, block: bytes, **fields: object) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{identifier}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    lines += [f"{k.replace('_', '-')}: {v}" for k, v in fields.items() if v is not None]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block


def page_records(page_id: int | None, url: str | None, html: bytes | None, first: int | None,
                 segment: int) -> Iterator[bytes]:
    """The records of one page: a revisit of page ``first``, or a response in segments."""
    payload = html or b""
    sha = digest(payload)
    identifier = f"urn:page:{'' if page_id is None else page_id}:{sha}"
    fields = {"WARC_Target_URI": None if url is None else " ".join(url.split()), "WARC_Payload_Digest": f"sha1:{sha}"}
    if first is not None:
        block = HTTP + b"Content-Length: %d\r\n\r\n" % len(payload)
        yield _record("revisit", identifier, block, WARC_Refers_To=f"<urn:page:{first}:{sha}>",
                      WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", **fields)
        return
    block = HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    count = -(-len(block) // segment)
    yield _record("response", identifier, block[:segment], WARC_Segment_Number=1 if count > 1 else None, **fields)
    for n in range(1, count):
        yield _record("continuation", f"{identifier}:{n + 1}", block[n * segment:(n + 1) * segment],
                      WARC_Segment_Origin_ID=f"<{identifier}>", WARC_Segment_Number=n + 1,
                      WARC_Segment_Total_Length=len(block) if n + 1 == count else None)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, segment: int = 65536,
                   records_per_file: int = 10_000) -> None:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) into WARC files under ``path``.

    Of rows with equal payloads of ``least_bytes`` or more, the one with the
    smallest ``page_id`` is a response and the others revisit it; rows that
    repeat that id are responses too. A null ``html`` is an empty payload. Rows
    without an id are responses if no row with an id has their payload.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("binary"))
    key = [F.sha1(F.coalesce("html", F.lit(b""))).alias("sha"), F.coalesce(F.octet_length("html"), F.lit(0)).alias("size")]
    heads = rows.select("page_id", *key).where(F.col("size") >= least_bytes)
    firsts = heads.groupBy("sha", "size").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = heads.join(firsts, ["sha", "size"]).where("not page_id <=> first").select(
        F.col("page_id").alias("p"), F.col("sha").alias("s"), "first").distinct()
    known = rows.withColumn("sha", key[0])
    known = known.join(revisits, F.col("page_id").eqNullSafe(F.col("p")) & (F.col("sha") == F.col("s")), "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                columns = (c.to_pylist() for c in batch.slice(at, 256).columns)
                records = [r for row in zip(*columns) for r in page_records(*row, segment)]
                yield pa.record_batch([pa.array(records, pa.binary())], names=["record"])

    records = known.select("page_id", "url", "html", "first").mapInArrow(write, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", END).option(
        "compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower case) and block of every record of an archive."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a record: {version[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) != size:
            raise ValueError("a record is cut off")
        yield fields, block


PARTS = "origin string, number int, total long, uri string, digest string, refers_to string, type string, block binary"


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), pa.int32(), pa.int64(), *[pa.string()] * 4, pa.binary()]
    names = [f.split()[0] for f in PARTS.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    for batch in batches:
        for content in batch[0]:
            rows, held = [], 0
            archive = gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))
            for fields, block in parse_records(io.BufferedReader(archive, 1 << 20)):
                kind, number = fields["warc-type"], fields.get("warc-segment-number")
                origin = fields["warc-segment-origin-id" if kind == "continuation" else "warc-record-id"]
                total = fields.get("warc-segment-total-length")
                rows.append((origin.strip("<>"), number and int(number), total and int(total),
                             fields.get("warc-target-uri"), fields.get("warc-payload-digest"),
                             fields.get("warc-refers-to"), None if kind == "continuation" else kind, block))
                held += len(block)
                if held > 4_000_000:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)


def payload_of(segments: list[bytes], total: int | None) -> bytes:
    """The payload that a record's ordered segments carry, checked against the stated total length."""
    block = b"".join(segments)
    if total is not None and len(block) != total:
        raise ValueError(f"segments hold {len(block)} of {total} bytes")
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _payloads(rows: pa.Array) -> pa.Array:
    found = []
    for row in rows:
        row = row.as_py()
        numbered = {s["number"]: s["block"] for s in row["segments"]}
        if len(numbered) > 1 and (row["total"] is None or sorted(numbered) != list(range(1, len(numbered) + 1))):
            raise ValueError("a segment is missing")
        found.append(payload_of([numbered[n] for n in sorted(numbered, key=lambda n: n or 0)], row["total"]))
    return pa.StructArray.from_arrays([pa.array(found, pa.binary()), pa.array(map(digest, found), pa.string())],
                                      names=["payload", "digest"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every page record of the WARC files under ``path``, segments joined.

    Returns ``page_id``, ``url``, ``record_type`` (response or revisit),
    ``refers_to`` (the page that a revisit repeats), ``payload_bytes`` and
    ``payload_digest`` of the full payload, and the ``payload`` itself, null
    for a revisit. A missing segment, a wrong total length or a cut-off chunk
    fails the read.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    parts = files.mapInArrow(_parse, PARTS)
    columns = ["origin", "total", "uri", "digest", "refers_to", "type"]
    whole = parts.where("number is null").select(*columns, F.array(F.struct("number", "block")).alias("segments"))
    split = parts.where("number is not null").groupBy("origin").agg(
        *[F.max(c).alias(c) for c in columns[1:]], F.collect_list(F.struct("number", "block")).alias("segments"),
        F.count(F.when(F.col("number") == 1, 1)).cast("int").alias("copies"))
    split = split.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    records = whole.union(split.select(*columns, "segments"))
    revisit = F.col("type") == "revisit"
    head = F.col("segments")[0]["block"].cast("string")
    read = F.arrow_udf(_payloads, "payload binary, digest string")
    records = records.withColumn("read", read(F.struct("segments", "total")))
    page = F.regexp_extract("origin", r"^urn:page:(\d*|-\d+):", 1)
    return records.select(
        F.nullif(page, F.lit("")).cast("long").alias("page_id"), F.col("uri").alias("url"),
        F.col("type").alias("record_type"),
        F.regexp_extract("refers_to", r"^<urn:page:(-?\d+):", 1).cast("long").alias("refers_to"),
        F.when(revisit, F.regexp_extract(head, r"(?i)content-length: (\d+)", 1).cast("long")).otherwise(
            F.octet_length("read.payload")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("digest", ":", -1)).otherwise(F.col("read.digest")).alias("payload_digest"),
        F.when(~revisit, F.col("read.payload")).alias("payload"))
