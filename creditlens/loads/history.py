"""A history of validity periods, built from full snapshots one load at a time.

The history table is partitioned by the end of the periods.  Periods that still hold are in the partition ``open``, the
only one that a load reads and replaces; periods that end with a snapshot go to a partition named after it and are never
touched again.  So a load costs as much as the current state, however long the history is.

A load writes its closed periods first, then the open ones, then marks the snapshot as loaded.  A load that failed in
between can be run again: before the open periods were replaced it closes the same ones once more, and afterwards it
finds nothing to change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.loads.tables import ensure_table, new_stage, overwrite_partitions, stored_keys, write_counted

OPEN = "open"


def loaded_snapshots(spark: SparkSession, table: str) -> list[str]:
    """Keys of the snapshots that the history holds, ascending."""
    marks = f"{table}_snapshots"
    return stored_keys(spark, marks) if spark.catalog.tableExists(marks) else []


def merge_snapshot(snapshot: DataFrame, key: str, id_col: str, watched: list[str], table: str, warehouse: str) -> int | None:
    """Merge the full snapshot ``key`` into the history ``table`` and return the number of periods that now hold.

    A period goes on while the row of an ``id_col`` has the same ``watched`` values (null equals null).  It ends with the
    snapshot in which they differ or the row is missing.  Snapshots must come in ascending order; one that is already
    loaded changes nothing and returns None.  Of rows with the same id, any one counts.
    """
    spark, location = snapshot.sparkSession, f"{warehouse.rstrip('/')}/{table}"
    new = snapshot.select(id_col, *watched).dropDuplicates([id_col])
    empty = new.select(id_col, F.lit("").alias("from_key"), *watched, F.lit("").alias("to_key"))
    ensure_table(spark, table, empty.schema, ["to_key"], location)
    ensure_table(spark, f"{table}_snapshots", spark.createDataFrame([], "periods bigint, snapshot_key string").schema, ["snapshot_key"], f"{location}_snapshots")
    loaded = loaded_snapshots(spark, table)
    if key in loaded:
        return None
    if loaded and key < loaded[-1]:
        raise ValueError(f"snapshot {key} comes before {loaded[-1]}, which is already loaded")
    before = spark.table(table).where(F.col("to_key") == OPEN).select(F.struct("*").alias("old"))
    both = before.join(new.select(F.struct("*").alias("new")), F.col(f"old.{id_col}") == F.col(f"new.{id_col}"), "full_outer")
    unchanged = F.lit(True)
    for c in watched:
        unchanged &= F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    unchanged &= F.col("old").isNotNull() & F.col("new").isNotNull()

    def period(side: str, start, end):
        values = [F.col(f"{side}.{c}").alias(c) for c in (id_col, *watched)]
        return F.when(F.col(side).isNotNull(), F.struct(values[0], start.alias("from_key"), *values[1:], end.alias("to_key")))

    old_start = F.col("old.from_key")
    periods = F.when(unchanged, F.array(period("old", old_start, F.lit(OPEN)))).otherwise(
        F.array(period("old", old_start, F.lit(key)), period("new", F.lit(key), F.lit(OPEN))))
    result = both.select(F.explode(periods).alias("p")).where("p is not null").select("p.*")
    with new_stage(spark, f"{warehouse.rstrip('/')}/_staging") as stage:
        write_counted(result, stage)
        staged = spark.read.schema(empty.schema).parquet(stage)
        overwrite_partitions(staged.where(F.col("to_key") == key), table)
        n = overwrite_partitions(staged.where(F.col("to_key") == OPEN), table, [OPEN])
    overwrite_partitions(spark.createDataFrame([(n, key)], "periods bigint, snapshot_key string"), f"{table}_snapshots")
    return n


def history(spark: SparkSession, table: str) -> DataFrame:
    """All periods; ``to_key`` is null for those that still hold."""
    return spark.table(table).withColumn("to_key", F.nullif("to_key", F.lit(OPEN)))
