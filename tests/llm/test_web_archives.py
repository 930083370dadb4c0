"""Pages written to web archives, normalised, and read back."""

from __future__ import annotations

import gzip
import hashlib
import io
import os

from refinery.llm.web_archives import normalise_archive, page_record, read_archives, write_archives, normalise_archives

SCHEMA = "page_id long, url string, html string, digest string, archive int"


def test_round_trip(spark, scratch_dir):
    page = "<p>ß " + "word " * 40 + "</p>"
    rows = [
        (5, "http://a.example/1", page, "x", 1),
        (3, "http://a.example/2 \r\nX: y", page, None, None),
        (9, None, page, None, None),
        (4, "http://b.example/", "short", None, None),
        (6, "http://b.example/", "short", None, None),
        (7, "http://b.example/", None, None, None),
        (8, "http://b.example/", "", None, None),
        (10, "http://b.example/", "a\r\n\r\nWARC/1.1\r\n\r\n" * 50_000, None, None),
        (None, "http://b.example/", page, None, None),
    ]
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    records = write_archives(pages, f"{scratch_dir}/streams")
    stored = normalise_archives(records, f"{scratch_dir}/streams", f"{scratch_dir}/records")
    found = read_archives(stored, f"{scratch_dir}/records").collect()
    want = set()
    for page_id, _, html, *_ in rows:
        payload = (html or "").encode()
        again = page_id in (5, 9)
        digest = hashlib.sha256(payload).hexdigest()
        want.add((page_id, len(payload), digest, "revisit" if again else "response", 3 if again else None))
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == want
    assert len(os.listdir(f"{scratch_dir}/records")) >= 2


def test_index_points_at_members():
    records = [page_record(i, f"http://a.example/{i}", b"x" * i * 50)[0] for i in range(5)]
    target = io.BytesIO()
    index = normalise_archive(io.BytesIO(gzip.compress(b"".join(records))), target, {})
    data = target.getvalue()
    assert gzip.decompress(data).count(b"WARC/1.1") == 5
    for number, line in enumerate(index):
        offset, size, name = line.split()
        member = gzip.decompress(data[int(offset) : int(offset) + int(size)])
        assert name.encode() in member
        assert member.endswith(b"x" * number * 50 + b"\r\n\r\n")


def test_empty_table(spark, scratch_dir):
    records = write_archives(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/streams")
    stored = normalise_archives(records, f"{scratch_dir}/streams", f"{scratch_dir}/records")
    assert read_archives(stored, f"{scratch_dir}/records").collect() == []
