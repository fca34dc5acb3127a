"""Choosing the right snapshot of a flat table.

The keys come back as Python strings (or few rows), so that the scans that follow prune on literals.  Keys are text
``yyyyMMdd`` + a 4-character suffix and compare as text.  Partitioned tables list their keys without a scan:
see ``creditlens.loads.tables.stored_keys``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_key_below(df: DataFrame, key_col: str, asof: str) -> str | None:
    """Largest key strictly below ``asof``."""
    return df.where(F.col(key_col) < asof).agg(F.max(key_col)).first()[0]


def latest_key_at_or_below(df: DataFrame, key_col: str, asof: str) -> str | None:
    """Largest key at or below ``asof``; None when there is none."""
    return df.where(F.col(key_col) <= asof).agg(F.max(key_col)).first()[0]


def last_n_keys(df: DataFrame, key_col: str, asof: str, n: int) -> DataFrame:
    """The ``n`` largest distinct keys at or below ``asof`` (a reload window)."""
    return (df.where(F.col(key_col) <= asof).select(key_col).distinct()
            .orderBy(F.col(key_col).desc()).limit(n))
