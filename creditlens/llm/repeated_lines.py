"""Remove lines that repeat across documents.

Lines are compared by key: stripped of white space at both ends, A-Z lower-cased, hashed to 128 bits.  Tasks send only
keys to the count, never texts; each document then meets the list of its own lines to drop.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.lineage import cut_lineage

_SPACE = b" \t\n\v\f\r"


def _key(line: bytes, min_length: int) -> bytes | None:
    """Key of a line, or None for one of fewer than ``min_length`` characters."""
    line = line.strip(_SPACE)
    if len(line) < min_length or len(line) < 4 * min_length and len(line.decode()) < min_length:
        return None
    return xxhash.xxh3_128_digest(line.lower())


def _texts(batch: pa.RecordBatch) -> pa.Array:
    return pc.fill_null(batch.column("text"), "").cast(pa.binary())


def _keys_of(min_length: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list({k for line in text.as_py().split(b"\n") if (k := _key(line, min_length))})
                     for text in _texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.binary()))], ["doc_id", "keys"])

    return keys


def _drop(min_length: int):
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, dropped = [], [], []
            for text, keys in zip(_texts(batch), batch.column("repeated_keys")):
                lines = text.as_py().split(b"\n")
                gone = set(keys.as_py() or ())
                kept = [x for x in lines if _key(x, min_length) not in gone] if gone else lines
                texts.append(b"\n".join(kept))
                total.append(len(lines))
                dropped.append(len(lines) - len(kept))
            out = {n: batch.column(n) for n in batch.schema.names if n != "repeated_keys"}
            out["text"] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_pydict(out | {"n_lines": pa.array(total, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())})

    return drop


def drop_repeated_lines(documents: DataFrame, min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """``documents`` without the lines that at least ``min_documents`` documents share.

    A line of at least ``min_length`` characters stays only in the document with the largest ``doc_id`` of those that
    hold it.  Rows with the same ``doc_id`` are one document.  Returns every input row with its columns, the shortened
    ``text``, and ``n_lines`` and ``n_dropped`` (columns of these names are replaced).  A null or empty text is one
    empty line and becomes an empty text.  A null ``doc_id`` counts as a document that comes before all others.
    """
    documents = documents.drop("n_lines", "n_dropped", "repeated_keys")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    keys = (documents.select("doc_id", "text").mapInArrow(_keys_of(min_length), f"doc_id {id_type}, keys array<binary>")
            .select("doc_id", F.explode("keys").alias("key")))
    # Null ids count too, so pairs are made distinct first and then counted as rows.
    # They are written before the join, so that Spark can split the join of a line that very many documents hold.
    repeated = cut_lineage(keys.groupBy("key", "doc_id").agg(F.lit(1).alias("one")).groupBy("key")
                           .agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= min_documents))
    goes = (keys.join(repeated, "key").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy(F.col("doc_id").alias("line_doc_id")).agg(F.collect_set("key").alias("repeated_keys")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return (documents.join(goes, documents["doc_id"].eqNullSafe(goes["line_doc_id"]), "left").drop("line_doc_id")
            .mapInArrow(_drop(min_length), f"{schema}, n_lines bigint, n_dropped bigint"))
