"""WARC archives with an index for random access.

Tasks write compressed records to archive files in a shared folder and return an index
row for each: archive, offset, length, URL and payload digest. Readers select rows of
that index, sort them by archive and offset and fetch neighbouring records in one read.

An archive is named by the attempt that wrote it, and only the index tells which
archives count, so a task that is repeated after a lost executor does no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.operators.materialize import Scratch, materialize

#: A new archive is begun after this many bytes.
ARCHIVE_BYTES = 1 << 30
#: Records at most this far apart are fetched in one read, up to READ_BYTES in all.
READ_GAP, READ_BYTES = 1 << 16, 1 << 23
#: Bytes of records that a task reads, if there are enough for all cores.
TASK_BYTES = 1 << 27
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = (
    "page_id long, url string, payload_digest string, record_type string, archive string, offset long, length long"
)
RECORDS = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "payload binary"
)


def _record(page_id: int | None, url: str | None, html: str, digest: str, original: int | None, date: str) -> bytes:
    """One record; with ``original``, a revisit of that page, which leaves out the payload."""
    payload = html.encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if original is not None else http + payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:  # white space and control characters would break the header
        fields.append("WARC-Target-URI: " + re.sub(r"[\s\x00-\x1f]", lambda c: quote(c[0]), url))
    if original is not None:
        fields += [f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return gzip.compress("\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _parse(record: bytes) -> tuple:
    header, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload), digest) != (size, payload_digest(payload)):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    page, original = (re.search(r"-?\d+", fields.get(f, "")) for f in ("WARC-Record-ID", "WARC-Refers-To"))
    kept = payload if kind == "response" else None
    ids = [found and int(found[0]) for found in (page, original)]
    return ids[0], fields.get("WARC-Target-URI"), size, digest, kind, ids[1], kept


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, revisit_from_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` below ``folder``; return the index.

    Reads ``page_id``, ``url`` and ``html``; a null html is an empty payload, a null url
    leaves the field out, and white space in a url is percent-encoded in the record. Of
    equal payloads of at least ``revisit_from_bytes`` bytes the page with the largest
    page_id is stored, the others become revisits of it; repeated rows of that page are
    all stored. ``folder`` must be shared by all executors. The
    index is written before this returns, so every record is written once.

    Only pages with duplicates are looked up while writing. Their table is small, as a
    rule, and then no html is shuffled.
    """
    spark = pages.sparkSession
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, out = "", None
        try:
            for batch in batches:
                index = []
                for row in batch.to_pylist():
                    if out is None or out.tell() >= ARCHIVE_BYTES:
                        if out:
                            out.close()
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                    record = _record(row["page_id"], row["url"], row["html"], digest, row["original"], date)
                    kind = "response" if row["original"] is None else "revisit"
                    index.append((row["page_id"], row["url"], digest, kind, name, out.tell(), len(record)))
                    out.write(record)
                yield _batch(index, INDEX)
        finally:
            if out:
                out.close()

    with Scratch(spark) as scratch:
        repeated = scratch.keep(
            rows.where(F.octet_length("html") >= revisit_from_bytes)
            .groupBy("sha1")
            .agg(F.max("page_id").alias("latest"), F.count("*").alias("pages"))
            .where("pages > 1")
            .select("sha1", "latest")
        )
        original = F.when(~F.col("page_id").eqNullSafe(F.col("latest")), F.col("latest"))
        dealt = rows.join(repeated, "sha1", "left").select("page_id", "url", "html", "sha1", original.alias("original"))
        return materialize(dealt.mapInArrow(write, INDEX))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    columns = [field.split() for field in schema.split(", ")]
    values = zip(*rows, strict=True) if rows else [()] * len(columns)
    arrays = [pa.array(v, kinds[kind]) for v, (_, kind) in zip(values, columns, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in columns])


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` point at, in columns ``RECORDS``.

    Select rows of the index first to read only those. ``payload`` is null for revisits;
    their size and digest are those of the page they refer to. A stored payload is
    checked against its digest.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            spans: list[tuple[str, int, int, list[tuple[int, int]]]] = []
            for row in batch.to_pylist():
                name, start, end = row["archive"], row["offset"], row["offset"] + row["length"]
                last, begin, until, inside = spans[-1] if spans else ("", 0, 0, [])
                if last == name and start - until <= READ_GAP and end - begin <= READ_BYTES:
                    spans[-1] = (name, begin, end, [*inside, (start, end)])
                else:
                    spans.append((name, start, end, [(start, end)]))
            for name, begin, end, inside in spans:
                with store.open_input_file(f"{root}/{name}") as archive:
                    data = archive.read_at(end - begin, begin)
                yield _batch([_parse(data[a - begin : b - begin]) for a, b in inside], RECORDS)

    places = index.select("archive", "offset", "length")
    size = places.agg(F.sum("length")).first()[0] or 0
    tasks = max(math.ceil(size / TASK_BYTES), index.sparkSession.sparkContext.defaultParallelism)
    places = places.repartitionByRange(tasks, "archive", "offset")
    return places.sortWithinPartitions("archive", "offset").mapInArrow(fetch, RECORDS)
