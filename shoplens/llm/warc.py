"""Web archives: writing pages as WARC records, and reading them back from their segments.

Large records are split into continuation records, which may lie anywhere in
the archives.  The reader groups them by the identifier of the first segment,
puts them in order, checks the total length, and takes the page out of the
chunks in which the server sent it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import shared_files
from shoplens.session import scratch_path

_CHUNK = 8192
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_STATUS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """``payload`` in HTTP's chunked transfer framing."""
    parts = [payload[i : i + _CHUNK] for i in range(0, len(payload), _CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload within chunked transfer framing; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        if body[line + 2 + size : line + 4 + size] != b"\r\n":
            raise ValueError("a chunk does not end where its length says")
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One compressed record; headers without a value are left out."""
    lines = [f"{k}: {v}" for k, v in {**headers, "Content-Length": len(block)}.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines]).encode() + b"\r\n\r\n"
    return gzip.compress(head + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of a compressed archive, one at a time."""
    with gzip.GzipFile(fileobj=file) as lines:
        while version := lines.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"a record begins with {version[:20]!r}")
            headers = {}
            while (line := lines.readline().decode().rstrip("\r\n")) != "":
                name, _, value = line.partition(":")
                headers[name.lower()] = value.strip()
            block = lines.read(int(headers["content-length"]))
            if len(block) != int(headers["content-length"]) or lines.read(4) != b"\r\n\r\n":
                raise ValueError("a record is cut off")
            yield headers, block


def _page_records(row: dict, unique: str, date: str, segment: int) -> Iterator[bytes]:
    payload = (row["html"] or "").encode()
    name = f"urn:page:{row['page_id']}"
    uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row["url"]) if row["url"] else None
    digest = payload_digest(payload)
    shared = {"WARC-Date": date, "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}"}
    shared["Content-Type"] = "application/http;msgtype=response"
    if row["refers_to"] is not None:
        own = {"WARC-Type": "revisit", "WARC-Record-ID": f"<{name}:{unique}>", "WARC-Profile": _PROFILE}
        own["WARC-Refers-To"] = f"<urn:page:{row['refers_to']}>"
        yield record(own | shared, _STATUS + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = _STATUS + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    first = {"WARC-Type": "response", "WARC-Record-ID": f"<{name}:{unique}>"}
    if len(block) <= segment:
        yield record(first | shared, block)
        return
    yield record(first | shared | {"WARC-Segment-Number": 1}, block[:segment])
    for n, at in enumerate(range(segment, len(block), segment), 2):
        own = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{unique}:{n}>", "WARC-Date": date}
        own |= {"WARC-Segment-Origin-ID": f"<{name}:{unique}>", "WARC-Segment-Number": n}
        if at + segment >= len(block):
            own["WARC-Segment-Total-Length"] = len(block)
        yield record(own, block[at : at + segment])


def write_archives(
    pages: DataFrame, folder: str, *, date: str = "2024-01-01T00:00:00Z", least_revisit: int = 0, segment: int = 65536
) -> DataFrame:
    """Write one record per page to compressed archives under ``folder``; returns their paths.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  Null html is an empty payload, a null url is left out.  Of pages
    with equal payloads of ``least_revisit`` bytes or more, the one with the
    largest id is stored and the others refer to it; repeated rows of that page
    are stored each.  Rows without a page id cannot be told apart and are
    refused.  Blocks over ``segment`` bytes are split.  An empty table gives no
    archives.
    """
    shared_files.make_folder(folder)
    html = F.coalesce("html", F.lit(""))
    found = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(html).alias("digest"))
    large = F.octet_length(html) >= least_revisit
    stored = found.where(large).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
    other = F.when(F.col("stored") != F.col("page_id"), F.col("stored"))
    # Only payloads that occur again need the lookup.
    marked = found.join(stored.where("n > 1"), "digest", "left").select("page_id", "url", "html", other.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n = TaskContext.get().partitionId(), 0
        path, first = f"{folder}/pages-{part:06d}.warc.gz", next(batches, None)
        if first is None:
            return
        with shared_files.new_file(path) as out:
            while first is not None:
                for k in range(first.num_rows):
                    row = {name: first.column(name)[k].as_py() for name in first.schema.names}
                    if row["page_id"] is None:
                        raise ValueError("pages without an id cannot be archived")
                    for data in _page_records(row, f"{part}-{n}", date, segment):
                        out.write(data)
                    n += 1
                first = next(batches, None)
        yield pa.RecordBatch.from_pydict({"path": [path]})

    paths = marked.mapInArrow(write, "path string").collect()  # one row per task
    return pages.sparkSession.createDataFrame(sorted(paths), "path string")


# Records that hold a page or refer to one.
PAGE_TYPES = ("response", "resource", "revisit")
SEGMENT = "record string, number int, total long, type string, uri string, digest string, refers_to string, block binary"


def read_segments(archives: DataFrame) -> DataFrame:
    """Every record as a row; continuation records carry the identifier of their first segment."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in SEGMENT.split(", ")]
        kinds = [pa.string(), pa.int32(), pa.int64(), *[pa.string()] * 4, pa.binary()]
        schema = pa.schema(list(zip(names, kinds, strict=True)))
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                with shared_files.open_file(path) as file:
                    for head, block in records(file):
                        number, total = head.get("warc-segment-number"), head.get("warc-segment-total-length")
                        rows.append({
                            "record": head.get("warc-segment-origin-id", head["warc-record-id"]),
                            "number": int(number) if number else None,
                            "total": int(total) if total else None,
                            "type": head["warc-type"],
                            "uri": head.get("warc-target-uri"),
                            "digest": head.get("warc-payload-digest"),
                            "refers_to": head.get("warc-refers-to"),
                            "block": block,
                        })
                        size += len(block)
                        if size > 4_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.repartition(max(1, archives.count()), "path").mapInArrow(read, SEGMENT)


def read_pages(archives: DataFrame) -> DataFrame:
    """Pages of the archives: record, page_id, uri, type, digest, n_bytes, refers_to and ``payload``.

    Archives of any writer can be read.  ``page_id`` and ``refers_to`` are null
    if ``record``, the record's own identifier, is not one that
    ``write_archives`` gives.  Records that hold no page, such as requests, are
    skipped, and revisits have no payload.  Fails if a segment is missing, or
    if a payload differs from a SHA-1 digest that its record states.
    """
    segments = read_segments(archives).where(F.col("type").isin(*PAGE_TYPES, "continuation"))
    about = ["type", "uri", "digest", "refers_to"]
    whole = segments.where("number is null").select("record", *about, F.array("block").alias("blocks"), F.lit(None).cast("long").alias("total"))
    parts = segments.where("number is not null").groupBy("record").agg(
        *[F.max(F.when(F.col("number") == 1, F.col(c))).alias(c) for c in about],
        F.transform(F.sort_array(F.collect_list(F.struct("number", "block"))), lambda s: s.block).alias("blocks"),
        F.coalesce(F.max("total"), F.lit(-1)).alias("total"),
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record", "page_id", "uri", "type", "digest", "n_bytes", "refers_to", "payload"]
        kinds = [pa.string(), pa.int64(), *[pa.string()] * 3, pa.int64(), pa.int64(), pa.binary()]
        schema = pa.schema(list(zip(names, kinds, strict=True)))

        def page(name: str | None) -> int | None:
            own = re.match(r"<urn:page:(-?\d+)[:>]", name or "")
            return int(own[1]) if own else None

        for batch in batches:
            for begin in range(0, batch.num_rows, 200):
                rows = []
                for row in batch.slice(begin, 200).to_pylist():
                    block = b"".join(row["blocks"])
                    if row["total"] not in (None, len(block)):
                        raise ValueError(f"{row['record']}: segments have {len(block)} bytes of {row['total']}")
                    head, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                    digest = (row["digest"] or "").removeprefix("sha1:") or None
                    if re.search(rb"(?im)^transfer-encoding:.*chunked", head):
                        payload = unchunked(payload)
                    if row["type"] == "revisit":
                        payload, stated = None, re.search(rb"(?im)^content-length: *(\d+)", head)
                        size = int(stated[1]) if stated else None
                    elif digest and ":" not in digest and payload_digest(payload) != digest.upper():
                        raise ValueError(f"{row['record']}: the payload differs from its digest")
                    else:
                        size = len(payload)
                    rows.append({
                        "record": row["record"], "page_id": page(row["record"]), "uri": row["uri"], "type": row["type"], "digest": digest,
                        "n_bytes": size, "refers_to": page(row["refers_to"]), "payload": payload,
                    })
                yield pa.RecordBatch.from_pylist(rows, schema)

    fields = "record string, page_id long, uri string, type string, digest string, n_bytes long, refers_to long, payload binary"
    return whole.unionByName(parts.select(whole.columns)).mapInArrow(decode, fields)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and say how each page is stored."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archives = write_archives(pages, scratch_path(spark, "archives"))
    return read_pages(archives).select(
        "page_id",
        F.col("n_bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        "refers_to",
    )
