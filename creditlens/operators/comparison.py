"""Comparing the content of two tables, whatever the order of their rows.

Rows are dealt into buckets by a hash of their id, and each bucket gets a checksum that doesn't depend on the order of its
rows.  Only rows of buckets whose checksums differ are then joined, so tables that are nearly equal cost two scans and a
small join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

BUCKETS = 4096


def _hash(df: DataFrame, columns: list[str]) -> Column:
    """A hash of the values that also tells where nulls are, within lists too."""
    nested = [c for c in columns if isinstance(df.schema[c].dataType, (ArrayType, StructType))]
    values = [F.to_json(F.col(c), {"ignoreNullFields": "false"}) if c in nested else F.col(c) for c in columns]
    return F.xxhash64(*values, *[F.col(c).isNull() for c in columns])


def _bucket(df: DataFrame, ids: list[str], buckets: int) -> Column:
    return F.pmod(_hash(df, ids), F.lit(buckets))


def checksums(df: DataFrame, ids: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Rows and checksum of each ``bucket``; equal rows count as often as they occur."""
    row = _hash(df, df.columns)
    # The halves of the hashes are summed apart, so that sums stay within 64 bits.
    return df.groupBy(_bucket(df, ids, buckets).alias("bucket")).agg(
        F.count("*").alias("n"), F.sum(F.shiftrightunsigned(row, 32)).alias("high"), F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"))


def differing_buckets(a: DataFrame, b: DataFrame, ids: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Buckets whose rows aren't the same in both tables; none means that the tables hold equal rows equally often."""
    sums = lambda df, side: checksums(df.select(*sorted(a.columns)), ids, buckets).select("bucket", F.struct("n", "high", "low").alias(side))
    return sums(a, "a").join(sums(b, "b"), "bucket", "full_outer").where(~F.col("a").eqNullSafe(F.col("b"))).select("bucket")


def changes(before: DataFrame, after: DataFrame, ids: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Records that differ: ``ids``, ``change`` ('new', 'gone' or 'changed') and ``changed_columns`` in alphabetical order.

    ``ids`` identify a record (null equals null); repeated rows count once.  Both tables have the same columns.
    """
    # At most one row per bucket, so it can go to every task.
    some = F.broadcast(differing_buckets(before.distinct(), after.distinct(), ids, buckets))

    def side(df: DataFrame, name: str) -> DataFrame:
        rows = df.withColumn("bucket", _bucket(df, ids, buckets)).join(some, "bucket", "left_semi").drop("bucket").distinct()
        return rows.select(F.struct(*df.columns).alias(name))

    same_id = F.lit(True)
    for c in ids:
        same_id &= F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}"))
    both = side(before, "before").join(side(after, "after"), same_id, "full_outer")
    names = F.array_compact(F.array(*[F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), c) for c in sorted(set(before.columns) - set(ids))]))
    change = F.when(F.col("before").isNull(), "new").when(F.col("after").isNull(), "gone").otherwise("changed")
    found = both.select(*[F.coalesce(f"after.{c}", f"before.{c}").alias(c) for c in ids], change.alias("change"), names.alias("names"))
    return found.where("change != 'changed' or size(names) > 0").select(
        *ids, "change", F.when(F.col("change") == "changed", F.col("names")).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
