"""Web archives: write pages as WARC, and rewrite single-stream archives for random access.

Crawlers often compress a whole archive as one gzip stream, which can only be
read from its start. The normaliser inflates such a stream once, writes every
record as a gzip member of its own, and leaves a sidecar index with each
record's offset. On the way it turns repeated payloads into revisit records.

Archives live in a folder that all executors share, given as a path or URI that
``pyarrow.fs`` can open. Each attempt of a task writes files of its own name, and
only files that a finished task reports are read, so lost executors do no harm.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.session import cut_lineage, read_table, work_dir

ARCHIVE_BYTES = 64 << 20  # uncompressed size at which the next archive begins
LEVEL = 4
PAGE_ID = "<urn:page:{}>"


def _open(folder: str, name: str = "") -> tuple[fs.FileSystem, str]:
    system, path = fs.FileSystem.from_uri(folder)
    return system, f"{path.rstrip('/')}/{name}" if name else path


def record_bytes(headers: dict[str, str], http: bytes, payload: bytes = b"") -> bytes:
    """One WARC record; ``http`` is the response head with its blank line."""
    lines = [f"{name}: {value}" for name, value in headers.items()]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(http) + len(payload)}", "", ""])
    return b"".join([head.encode(), http, payload, b"\r\n\r\n"])


def page_record(page_id: int | None, url: str | None, payload: bytes) -> tuple[bytes, str]:
    """A response record for a page, and the payload's SHA-256."""
    digest = hashlib.sha256(payload).hexdigest()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": PAGE_ID.format(page_id) if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if url is not None:
        headers["WARC-Target-URI"] = "".join(url.split())
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return record_bytes(headers, http.encode(), payload), digest


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an uncompressed stream, one at a time."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers: dict[str, str] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip()] = value.strip()
        block = stream.read(int(headers.pop("Content-Length")))
        yield headers, block


def normalise_archive(source: BinaryIO, target: BinaryIO, revisits: dict[int, int]) -> list[str]:
    """Copy an archive record by record, each as its own gzip member; returns the index lines.

    ``revisits`` maps a record's number in the archive to the page that holds the
    same payload; such a record keeps its HTTP head but not the payload. An index
    line has a record's offset, length and id.
    """
    index, offset = [], 0
    with gzip.GzipFile(fileobj=source) as stream:
        for number, (headers, block) in enumerate(read_records(stream)):
            if number in revisits:
                headers["WARC-Type"] = "revisit"
                headers["WARC-Refers-To"] = PAGE_ID.format(revisits[number])
                headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                block = block[: block.index(b"\r\n\r\n") + 4]
            member = gzip.compress(record_bytes(headers, block), LEVEL, mtime=0)
            target.write(member)
            index.append(f"{offset} {len(member)} {headers['WARC-Record-ID']}\n")
            offset += len(member)
    return index


def _page_of(uri: str | None) -> int | None:
    return int(uri[10:-1]) if uri and uri.startswith("<urn:page:") else None


def read_page(member: bytes) -> tuple[int | None, int, str, str, int | None]:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of one stored member."""
    data = gzip.decompress(member)
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if headers["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    page, original = _page_of(headers["WARC-Record-ID"]), _page_of(headers.get("WARC-Refers-To"))
    return page, size, digest, headers["WARC-Type"], original


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html`` as single-stream archives; one row per record written.

    A null html is an empty payload. Returns ``archive, number, page_id, digest,
    size``, stored, so that nothing is written twice.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        rows: list[dict] = []
        raw = packed = None
        size = 0

        def close() -> pa.RecordBatch:
            packed.close()
            raw.close()
            return pa.RecordBatch.from_pylist(rows, SCHEMA)

        for batch in batches:
            for page_id, url, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if packed is None:
                    name, size, rows = f"{uuid.uuid4().hex}.warc.gz", 0, []
                    raw = system.open_output_stream(f"{root}/{name}", compression=None)
                    packed = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=LEVEL, mtime=0)
                payload = (html or "").encode()
                record, digest = page_record(page_id, url, payload)
                packed.write(record)
                rows.append(
                    {"archive": name, "number": len(rows), "page_id": page_id, "digest": digest, "size": len(payload)}
                )
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    yield close()
                    packed = None
        if packed is not None:
            yield close()

    SCHEMA = pa.schema(
        [("archive", pa.string()), ("number", pa.int64()), ("page_id", pa.int64()), ("digest", pa.string()), ("size", pa.int64())]
    )
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return cut_lineage(
        rows.mapInArrow(write, "archive string, number long, page_id long, digest string, size long")
    )


def normalise_archives(records: DataFrame, source: str, target: str, least_bytes: int = 100) -> DataFrame:
    """Rewrite the archives listed in ``records`` (of ``write_archives``) for random access.

    Of the records with equal payloads of at least ``least_bytes``, the one with
    the smallest page id stays a response and the others revisit it; records
    without a page id stay responses. Each archive ``X.warc.gz`` gets an index
    ``X.warc.gz.idx`` beside it. Returns ``archive, records``, stored.
    """
    large = records.where((F.col("size") >= least_bytes) & F.col("page_id").isNotNull())
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = large.join(firsts.where("n > 1"), "digest").where(F.col("page_id") != F.col("first"))
    listed = repeated.groupBy(F.col("archive").alias("a")).agg(F.collect_list(F.struct("number", "first")).alias("again"))
    archives = records.select("archive").distinct()
    work = archives.join(listed, F.col("archive") == F.col("a"), "left").select("archive", "again")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = _open(source, row["archive"])
                name = f"{uuid.uuid4().hex}.warc.gz"
                out, new = _open(target, name)
                out.create_dir(_open(target)[1], recursive=True)
                revisits = {x["number"]: x["first"] for x in row["again"] or []}
                with system.open_input_stream(path, compression=None) as old, out.open_output_stream(new, compression=None) as stream:
                    index = normalise_archive(old, stream, revisits)
                with out.open_output_stream(f"{new}.idx") as stream:
                    stream.write("".join(index).encode())
                yield pa.RecordBatch.from_pydict({"archive": [name], "records": [len(index)]})

    tasks = work.repartition(max(1, archives.count()), "archive")  # an archive is a large piece of work in a small row
    return cut_lineage(tasks.mapInArrow(rewrite, "archive string, records long"))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of normalised archives, each read at the offset its index gives."""
    schema = pa.schema(
        [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                system, path = _open(folder, name)
                with system.open_input_stream(f"{path}.idx") as stream:
                    places = [line.split(b" ")[:2] for line in stream.read().splitlines()]
                with system.open_input_file(path) as stored:
                    rows = [read_page(stored.read_at(int(size), int(offset))) for offset, size in places]
                columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
                )

    kinds = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return archives.select("archive").mapInArrow(read, kinds)


def run_web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all pages as WARC, normalise the archives, and read every record back."""
    folder = work_dir(spark, "web-archives")
    records = write_archives(read_table(spark, data_dir, "pages"), f"{folder}/streams")
    return read_archives(normalise_archives(records, f"{folder}/streams", f"{folder}/records"), f"{folder}/records")
