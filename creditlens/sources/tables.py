"""Access to the credit-risk snapshot tables.

Every table is a series of full snapshots told apart by a text key column (``key_partition`` or ``partition_key``).
Filtering on that column with a literal lets Spark prune partitions of partitioned tables and push the predicate
into the Parquet row-group filter of flat files, so a one-day read touches only that day's data.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Snapshot-key column of each table.
TABLE_KEYS = {
    "cpty_ref": "key_partition",
    "watchlist": "key_partition",
    "mdc_status": "key_partition",
    "risk_event": "key_partition",
    "arrears_stock": "partition_key",
    "exposure": "partition_key",
    "fin_statement": "key_partition",
    "rating_note": "key_partition",
    "ref_param": "key_partition",
    "indicator_alert": "partition_key",
    "waiver_case": "key_partition",
    "audit_log": "key_partition",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet`` (a file or a directory)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


def key_col(df: DataFrame) -> str:
    """Name of the snapshot-key column of a frame."""
    for c in ("key_partition", "partition_key"):
        if c in df.columns:
            return c
    raise ValueError(f"no snapshot key column in {df.columns}")


def snapshot(df: DataFrame, key: str | Column, key_column: str | None = None) -> DataFrame:
    """Rows of one snapshot: equality on the key column (prunes partitions when ``key`` is a literal)."""
    k = key_column or key_col(df)
    return df.where(F.col(k) == (key if isinstance(key, Column) else F.lit(key)))


def snapshots(df: DataFrame, keys: Iterable[str], key_column: str | None = None) -> DataFrame:
    """Rows of several snapshots in one scan (``IN`` list on the key column)."""
    k = key_column or key_col(df)
    return df.where(F.col(k).isin(list(keys)))
