"""Web archives: writing pages as WARC files and putting their segments together again.

Long responses are split into a first record and continuation records, which
name the first one as their origin and carry a segment number; the last one
states the total length. Reading groups the segments by origin, orders them,
checks the length and removes the chunked transfer framing.
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm.texts import read_table
from paymart.session import checkpoint_dir

REVISIT_BYTES = 1000  # smaller payloads are stored again each time
SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
ARCHIVE_BYTES = 64 << 20
GZIP_LEVEL = 6
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_DATE = "2024-01-01T00:00:00Z"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunked(payload: bytes) -> bytes:
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2


def record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [b"WARC/1.1"]
    lines += [f"{name}: {' '.join(str(value).split())}".encode() for name, value in fields.items() if value is not None]
    return b"\r\n".join([*lines, b"Content-Length: %d" % len(block), b"", block, b"", b""])


def page_records(page: int | None, url: str | None, payload: bytes, digest: str, original: int | None, original_url: str | None) -> Iterator[bytes]:
    """The records of one page: a revisit of ``original``, or a response in one or more segments.

    A revisit names the original's address and date, as the profile for equal
    payloads asks; the page numbers are fields of this library.
    """
    name = f"<urn:uuid:{uuid.uuid4()}>"
    common = {"WARC-Target-URI": url, "WARC-Date": _DATE, "WARC-Page-ID": page}
    if original is not None:
        refers = {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To-Target-URI": original_url, "WARC-Refers-To-Date": _DATE, "WARC-Refers-To-Page": original}
        yield record({"WARC-Type": "revisit", "WARC-Record-ID": name, **common, "WARC-Payload-Digest": f"sha1:{digest}", **refers}, b"")
        return
    block = _HTTP + chunked(payload)
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    first = {"WARC-Type": "response", "WARC-Record-ID": name, **common, "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    yield record(first | ({"WARC-Segment-Number": 1} if len(parts) > 1 else {}), parts[0])
    for number, part in enumerate(parts[1:], 2):
        total = len(block) if number == len(parts) else None
        own = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number}
        yield record(own | {"WARC-Segment-Total-Length": total}, part)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write page_id, url and html as compressed WARC files in ``folder``; returns their paths (``path``).

    Each record is a gzip member of its own, so a reader can start at any record.
    Of pages with equal payloads of at least ``REVISIT_BYTES``, the one with the
    largest page_id is stored and the others refer to it. A null html is an
    empty payload. Pages without an id are always stored. Files of failed
    attempts are not in the result.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = pages.where(F.length("payload") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("original"), F.max_by("url", "page_id").alias("original_url"))
    pages = pages.join(large, "digest", "left").withColumn("original", F.when(F.col("page_id") < F.col("original"), F.col("original")))

    def write(batches):
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, path = None, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    path = posixpath.join(base, f"{uuid.uuid4()}.warc.gz")
                    out = store.open_output_stream(path, compression=None)
                for part in page_records(*row):
                    out.write(gzip.compress(part, GZIP_LEVEL))
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return pages.select("page_id", "url", "payload", "digest", "original", "original_url").mapInArrow(write, "path string").checkpoint()


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record of an uncompressed WARC stream."""
    rest = b""
    while True:
        while b"\r\n\r\n" not in rest:
            more = stream.read(1 << 16)
            if not more:
                if rest.strip():
                    raise ValueError("the archive ends inside a record")
                return
            rest += more
        head, _, rest = rest.partition(b"\r\n\r\n")
        lines = head.decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"not a WARC record: {lines[0][:40]!r}")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        need = int(fields["content-length"]) + 4
        if len(rest) < need:
            rest += stream.read(need - len(rest))
        if len(rest) < need:
            raise ValueError("the archive ends inside a record")
        yield fields, rest[: need - 4]
        rest = rest[need:]


def _payload(block: bytes) -> bytes:
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """page_id, record_type, refers_to, digest and payload of each response and revisit in the archives.

    A response whose segments do not add up to the stated length fails the job.
    Revisits have no payload of their own. Only segments are shuffled; each
    archive is read once for them and once for the records that are complete.
    """

    def read(batches, segmented):
        store, _ = fs.FileSystem.from_uri(folder)
        names = ("origin", "number", "total", "page_id", "kind", "refers_to", "digest", "block")
        kinds = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary())

        def made(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=list(names))

        def number(text):
            return None if text is None else int(text)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                with store.open_input_stream(path) as stream:
                    for f, block in read_records(stream):
                        if ("warc-segment-number" in f) != segmented:
                            continue
                        origin = f.get("warc-segment-origin-id", f["warc-record-id"])
                        kind = f["warc-type"] if f["warc-type"] != "continuation" else None
                        digest = f.get("warc-payload-digest", "").removeprefix("sha1:") or None
                        rows.append((origin, int(f.get("warc-segment-number", 1)), number(f.get("warc-segment-total-length")), number(f.get("warc-page-id")), kind, number(f.get("warc-refers-to-page")), digest, block))
                        size += len(block)
                        if size > 4 << 20:
                            yield made(rows)
                            rows, size = [], 0
                if rows:
                    yield made(rows)

    schema = "origin string, number int, total long, page_id long, kind string, refers_to long, digest string, block binary"
    archives = archives.repartition("path")
    complete = archives.mapInArrow(lambda batches: read(batches, False), schema)
    segments = archives.mapInArrow(lambda batches: read(batches, True), schema)
    fields, part = ("page_id", "kind", "refers_to", "digest", "total"), F.struct("number", "block")
    whole = complete.select(*fields, F.array(part).alias("parts")).union(
        segments.groupBy("origin")
        .agg(*[F.max(c).alias(c) for c in fields], F.sort_array(F.collect_list(part)).alias("parts"))
        .select(*fields, "parts")
    )

    def join(batches):
        for batch in batches:
            rows = []
            for page, kind, refers, digest, total, parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                block = b"".join(p["block"] for p in parts)
                if [p["number"] for p in parts] != list(range(1, len(parts) + 1)) or total not in (None, len(block)) or (len(parts) > 1 and total is None):
                    raise ValueError(f"page {page}: its {len(parts)} segments are not the whole record")
                payload = _payload(block) if kind == "response" else None
                if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"page {page}: the payload does not match its digest")
                rows.append((page, kind, refers, digest, payload))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary())
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["page_id", "record_type", "refers_to", "digest", "payload"])

    return whole.mapInArrow(join, "page_id long, record_type string, refers_to long, digest string, payload binary")


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each page's record holds after all pages were archived and read back.

    The archives stay in a new folder of the shared checkpoint directory.
    """
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4()}"
    found = read_archives(write_archives(read_table(spark, data_dir, "pages"), folder), folder)
    found = found.select("page_id", F.length("payload").cast("long").alias("own"), "digest", "record_type", "refers_to").checkpoint()
    stored = found.where("record_type = 'response'").groupBy("digest").agg(F.max("own").alias("stored"))
    return found.join(stored, "digest", "left").select(
        "page_id", F.coalesce("own", "stored").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )
