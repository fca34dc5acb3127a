"""Archives read back record by record."""

from __future__ import annotations

import hashlib
import io
import os

import pytest
import zstandard

from creditlens.llm import warc


def test_archives_round_trip(spark, scratch_dir):
    page = "<html>" + "text of a page, " * 100
    rows = [(1, "http://a/1", page), (2, "http://a/2 x\r\ny", page), (7, None, page), (3, "http://b", "small"), (4, "http://b", "small"), (5, "", None),
            (6, "http://ü", "é" * 499 + "ab"), (8, "http://c", "é" * 499 + "ab"), (9, "http://d", "é" * 499 + "a"), (10, "http://e", "é" * 499 + "a"), (None, "u", page),
            (1, "http://a/1", page), (11, "http://f", "\r\n\r\nWARC/1.1\r\n\x00")]
    folder = warc.new_folder(f"file://{scratch_dir}")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    files = warc.write_archives(pages, folder, "2025-01-01T00:00:00Z")
    assert files and all(os.path.getsize(f) for f in files)
    got = sorted((r.record_id.split(":")[2], r.record_type, r.refers_to and r.refers_to.split(":")[2], r.payload_bytes, r.payload_digest,
                  None if r.payload is None else bytes(r.payload)) for r in warc.read_archives(spark, folder, files).collect())
    want = []
    for i, _, html in rows:
        data = (html or "").encode()
        equal = [j for j, _, h in rows if (h or "").encode() == data and j is not None]
        revisit = len(data) >= 1000 and max(equal) != i
        want.append(("" if i is None else str(i), "revisit" if revisit else "response", str(max(equal)) if revisit else None, len(data), hashlib.sha1(data).hexdigest(),
                     None if revisit else data))
    assert got == sorted(want)


def test_records_are_frames_of_their_own(spark, scratch_dir):
    folder = warc.new_folder(f"file://{scratch_dir}")
    pages = spark.createDataFrame([(i, f"http://site/{i}", f"<p>page {i}</p>" * 50) for i in range(300)], "page_id long, url string, html string").coalesce(1)
    file, = warc.write_archives(pages, folder, "2025-01-01T00:00:00Z")
    with open(file, "rb") as f:
        data = f.read()
    size = int.from_bytes(data[4:8], "little")
    assert int.from_bytes(data[:4], "little") == warc.DICTIONARY_FRAME
    reader, rest, records = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size])), data[8 + size:], 0
    while rest:
        one = reader.decompressobj()
        assert one.decompress(rest).startswith(b"WARC/1.1\r\n")
        rest, records = one.unused_data, records + 1
    assert records == 300


def test_empty_table_and_foreign_file(spark, scratch_dir):
    folder = warc.new_folder(f"file://{scratch_dir}")
    files = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder, "2025-01-01T00:00:00Z")
    assert files == [] and warc.read_archives(spark, folder, files).count() == 0
    with pytest.raises(ValueError):
        list(warc.parse_archive(io.BytesIO(b"not an archive")))
