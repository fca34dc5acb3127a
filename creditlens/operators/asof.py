"""As-of joins: for many days at once, the latest snapshot known by then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest(asked: DataFrame, known: DataFrame, by: str, day: str, value: str) -> DataFrame:
    """``asked`` with ``value`` and ``{value}_day`` of the latest row of ``known`` on or before its ``day``.

    Both frames hold ``by`` (rows only match within it) and ``day``; ``known`` has one row for each of these and ``value``.
    The frames are merged and sorted once, however many days are asked for, and each row takes the last value before it.
    Rows without an earlier value, or with a null day, get nulls.
    """
    found = F.struct(F.col(value).alias("value"), F.col(day).alias("day"))
    rows = asked.select(by, day, F.struct("*").alias("asked")).unionByName(
        known.where(F.col(day).isNotNull()).select(by, day, found.alias("known")), allowMissingColumns=True)
    before = Window.partitionBy(by).orderBy(day, F.col("known").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    latest = rows.withColumn("latest", F.last("known", ignorenulls=True).over(before)).where("asked is not null")
    return latest.select("asked.*", F.col("latest.value").alias(value), F.col("latest.day").alias(f"{value}_day"))
