"""Web archives (WARC 1.1) compressed record by record with a Zstandard dictionary of their own.

Each task writes one ``.warc.zst`` file.  It builds a dictionary from the first records, puts it in a skippable frame at
the start of the file, and compresses every record to a frame of its own, so a reader can start at any record.  Files
appear under their final name when they are complete, so a repeated task replaces its own file.
"""

from __future__ import annotations

import base64
import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators.lineage import cut_lineage

# A skippable frame with this number holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES, SAMPLE_BYTES = 32 << 10, 2 << 20
_LEVEL = 3

_RECORD = ("record_id string, record_type string, uri string, refers_to string, payload_digest string, payload_bytes bigint, "
           "payload binary")


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def _record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response, or a revisit that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    header = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in uri or "about:blank"),
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()}
    if refers_to:
        header |= {"WARC-Refers-To": f"<{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    header |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in header.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the samples' end itself where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _compressed(records: Iterator[bytes]) -> Iterator[bytes]:
    """Frames of an archive: the dictionary, then one for each record."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not first:
        return
    dictionary = _dictionary(first)
    data = dictionary.as_bytes()
    yield struct.pack("<II", DICTIONARY_FRAME, len(data)) + data
    compressor = zstandard.ZstdCompressor(level=_LEVEL, dict_data=dictionary)
    for record in first:
        yield compressor.compress(record)
    for record in records:
        yield compressor.compress(record)


def _writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _file_system(folder)
        task, count = TaskContext.get(), 0

        def records() -> Iterator[bytes]:
            nonlocal count
            for batch in batches:
                for row in range(batch.num_rows):
                    count += 1
                    r = [batch.column(c)[row].as_py() for c in ("record_id", "uri", "payload", "payload_digest", "refers_to")]
                    yield _record(r[0], r[1], r[2].encode(), r[3], r[4], date)

        frames = _compressed(records())
        start = next(frames, None)
        if start is None:
            return
        name = f"{path}/{task.partitionId():05d}.warc.zst"
        part = f"{name}.{task.taskAttemptId()}"
        with store.open_output_stream(part, compression=None) as out:
            out.write(start)
            for frame in frames:
                out.write(frame)
        store.move(part, name)
        yield pa.RecordBatch.from_pydict({"file": [name], "records": pa.array([count], pa.int64())})

    return write


def write_archives(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 1000) -> list[str]:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in ``folder``, which all tasks can reach; returns the files.

    ``date`` is the capture time written to the records.  Of equal payloads of at least ``min_revisit_bytes`` bytes,
    that of the largest ``page_id`` is stored and the others refer to it; repeated rows of that page are all stored.  A
    null ``html`` is an empty payload, a null ``url`` becomes ``about:blank``, a null ``page_id`` comes before all others.
    """
    record_id = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), F.col("payload_digest"))
    records = (pages.select("page_id", F.col("url").alias("uri"), F.coalesce("html", F.lit("")).alias("payload"))
               .withColumn("payload_digest", F.sha1("payload")))
    # Written before the join, so that Spark can split the join of a payload that very many pages share.
    stored = cut_lineage(records.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("payload_digest")
                         .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).where("n > 1 and stored_id is not null"))
    # Texts don't take part in the join on digests, of which one may have very many pages.
    revisits = (records.select("page_id", "payload_digest").join(stored, "payload_digest").where(~F.col("page_id").eqNullSafe(F.col("stored_id")))
                .select(F.col("page_id").alias("revisit_id"), F.col("payload_digest").alias("revisit_digest"), "stored_id").distinct())
    rows = records.join(revisits, F.col("page_id").eqNullSafe(F.col("revisit_id")) & (F.col("payload_digest") == F.col("revisit_digest")), "left")
    store, path = _file_system(folder)
    store.create_dir(path, recursive=True)
    written = rows.select(record_id(F.col("page_id")).alias("record_id"), "uri", "payload", "payload_digest",
                          F.when(F.col("stored_id").isNotNull(), record_id(F.col("stored_id"))).alias("refers_to"))
    return [r["file"] for r in written.mapInArrow(_writer(folder, date), "file string, records bigint").collect()]  # a row per task


def parse_archive(source: io.RawIOBase) -> Iterator[dict]:
    """Records of an archive, in order."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't start with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(source.read(size))
    plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True), 1 << 20)

    def headers(first: bytes) -> dict[str, str]:
        if not plain.readline().startswith(first):
            return {}
        lines = iter(lambda: plain.readline().decode().rstrip("\r\n"), "")
        return dict(line.split(": ", 1) for line in lines)

    while warc := headers(b"WARC/"):
        length = int(warc["Content-Length"])
        http = headers(b"HTTP/")
        size = int(http["Content-Length"])
        revisit = warc["WARC-Type"] == "revisit"
        yield {"record_id": warc["WARC-Record-ID"].strip("<>"), "record_type": warc["WARC-Type"], "uri": warc["WARC-Target-URI"],
               "refers_to": warc["WARC-Refers-To"].strip("<>") if revisit else None,
               "payload_digest": base64.b32decode(warc["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
               "payload_bytes": size, "payload": None if revisit else plain.read(size)}
        if length < size and not revisit or plain.read(4) != b"\r\n\r\n":
            raise ValueError("a record is damaged")


def _reader(folder: str):
    schema = pa.schema([(n, t) for n, t in zip(
        ("record_id", "record_type", "uri", "refers_to", "payload_digest", "payload_bytes", "payload"),
        (*[pa.string()] * 5, pa.int64(), pa.binary()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _file_system(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_stream(name, compression=None) as source:
                    rows, size = [], 0
                    for record in parse_archive(source):
                        rows.append(record)
                        size += record["payload_bytes"]
                        if size >= 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    return read


def read_archives(spark: SparkSession, folder: str, files: list[str]) -> DataFrame:
    """Records of archives as rows; ``payload`` is null for revisits.  No files give no rows."""
    return spark.createDataFrame([(f,) for f in files], "file string").mapInArrow(_reader(folder), _RECORD)


def new_folder(parent: str) -> str:
    """A folder name below ``parent`` that no other run uses."""
    return f"{parent.rstrip('/')}/archives-{uuid.uuid4()}"
