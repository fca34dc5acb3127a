"""The write path: result tables partitioned by snapshot key, partition overwrite, staged loads, CSV export.

A result table is a catalog table over Parquet files at a given location, partitioned by its text snapshot key.
A job replaces only the partitions it computed (dynamic partition overwrite, set as an option of the table, so that
writes at the same time don't disturb each other), so reruns are idempotent and other snapshots stay as they were.  A job that reads its own target (carried-forward state) first materialises its
result in a staging folder, cutting the plan's dependency on the target before the target is overwritten.
Row counts come from an ``Observation`` on the staging write, never from re-running the query.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as an object of it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def ensure_table(spark: SparkSession, name: str, schema: StructType, partition_cols: Sequence[str],
                 location: str) -> bool:
    """Create the partitioned Parquet table ``name`` at ``location`` if it does not exist; True if created.

    Partitions that an earlier session left at the location belong to the table.
    """
    if spark.catalog.tableExists(name):
        return False
    parts = ", ".join(f"`{c}`" for c in partition_cols)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet "
              f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({parts}) LOCATION '{location}'")
    fs, folder = hadoop_path(spark, location)
    if fs.exists(folder):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return True


def stored_keys(spark: SparkSession, table: str) -> list[str]:
    """Snapshot keys of a partitioned table, ascending, from the catalog's partition list: no data file is opened."""
    values = (r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect())
    return sorted(unquote(v) for v in values if v != "__HIVE_DEFAULT_PARTITION__")


def latest_stored_key(spark: SparkSession, table: str, below: str) -> str | None:
    """Largest key of a partitioned table strictly below ``below``, or None (also without the table)."""
    if not spark.catalog.tableExists(table):
        return None
    return max((k for k in stored_keys(spark, table) if k < below), default=None)


def _empty_partition(spark: SparkSession, table: str, key: str) -> None:
    """Replace the rows stored under ``key`` by none (a static overwrite also removes what an empty result leaves)."""
    *fields, key_field = spark.table(table).schema.fields
    if key in stored_keys(spark, table):
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
        partition = f"PARTITION (`{key_field.name}` = '{key}')"
        spark.sql(f"INSERT OVERWRITE TABLE {table} {partition} SELECT {nulls} WHERE false")
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partition}")


def overwrite_by_key(df: DataFrame, table: str, keys: Sequence[str] = ()) -> tuple[int, dict[str, int]]:
    """Replace the partitions of ``table`` present in ``df`` and those of ``keys``; every other one stays untouched.

    A key without rows in ``df`` ends up without rows in the table.  Columns are matched by name and put in the
    table's order (the insert is positional; the partition column comes last).  Returns the number of rows written
    in all and under each of ``keys``, observed during the write.
    """
    spark = df.sparkSession
    cols = spark.table(table).columns
    obs = Observation("loaded")
    counts = [F.count_if(F.col(cols[-1]) == k).alias(f"key_{i}") for i, k in enumerate(keys)]
    df.select(*cols).observe(obs, F.count(F.lit(1)).alias("rows"), *counts).write.insertInto(table, overwrite=True)
    by_key = {k: int(obs.get[f"key_{i}"]) for i, k in enumerate(keys)}
    for k in (k for k, n in by_key.items() if not n):
        _empty_partition(spark, table, k)
    return int(obs.get["rows"]), by_key


def overwrite_partitions(df: DataFrame, table: str, keys: Sequence[str] = ()) -> int:
    """``overwrite_by_key`` that returns the number of all rows written."""
    return overwrite_by_key(df, table, keys)[0]


def _delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this module created (staging)."""
    fs, folder = hadoop_path(spark, path)
    fs.delete(folder, True)


@contextmanager
def new_stage(spark: SparkSession, staging_root: str) -> Iterator[str]:
    """Name of a new folder below ``staging_root``, removed afterwards."""
    stage = f"{staging_root.rstrip('/')}/stage-{uuid.uuid4().hex}"
    try:
        yield stage
    finally:
        _delete(spark, stage)


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet to ``path`` and return its row count, observed during the write."""
    obs = Observation("staged")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def staged_overwrite(df: DataFrame, table: str, staging_root: str, keys: Sequence[str] = ()) -> int:
    """Materialise ``df`` in a fresh staging folder, load the target's partitions from it, drop the stage.

    Needed when ``df`` reads ``table`` itself.  Returns the number of staged rows.
    """
    with new_stage(df.sparkSession, staging_root) as stage:
        n = write_counted(df, stage)
        overwrite_partitions(df.sparkSession.read.schema(df.schema).parquet(stage), table, keys)
    return n


def routed_overwrite(df: DataFrame, accepted: Column, targets: tuple[str, str], columns: tuple[list, list],
                     staging_root: str, key: str) -> tuple[int, int]:
    """Compute ``df`` once and store its rows under ``key`` in two tables: those with ``accepted`` in the first, all
    others in the second, each with its own list of ``columns``.  Returns how many rows went to each."""
    routed = df.withColumn("is_accepted", F.coalesce(accepted, F.lit(False)))
    with new_stage(df.sparkSession, staging_root) as stage:
        routed.write.partitionBy("is_accepted").parquet(stage)
        # The schema is given, as a result without rows leaves no file to read it from.
        staged = df.sparkSession.read.schema(routed.schema).parquet(stage)
        written = [overwrite_partitions(staged.where(F.col("is_accepted") == first).select(*own), table, [key])
                   for first, table, own in zip((True, False), targets, columns)]
    return written[0], written[1]


def write_bucketed(df: DataFrame, name: str, location: str, column: str, buckets: int) -> DataFrame:
    """Store ``df`` as the table ``name``, dealt into ``buckets`` by ``column`` and sorted by it, in place of what the table
    held.  Tables with the same number of buckets are joined on that column without moving their rows."""
    (df.repartition(buckets, column).write.mode("overwrite").option("path", location)
     .bucketBy(buckets, column).sortBy(column).saveAsTable(name))
    return df.sparkSession.table(name)


def loaded_counts(spark: SparkSession, table: str, key_col: str, keys: Iterable[str]) -> dict[str, int]:
    """Rows now stored under each key (partition-pruned reads)."""
    keys = list(keys)
    got = {r[0]: r[1] for r in spark.table(table).where(F.col(key_col).isin(keys))
           .groupBy(key_col).count().collect()}
    return {k: int(got.get(k, 0)) for k in keys}


def align_to_schema(src: DataFrame, target_schema: StructType) -> DataFrame:
    """Source columns by name in the target's order; target columns the source lacks become typed nulls."""
    have = set(src.columns)
    return src.select(*[F.col(f.name).cast(f.dataType) if f.name in have else
                        F.lit(None).cast(f.dataType).alias(f.name) for f in target_schema.fields])


# Texts come back from a file as they were: with white space, quotes and line breaks, and empty ones apart from nulls.
_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_CSV = {"header": True, "sep": ";", "escape": '"', "nullValue": r"\N", "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": _MICROSECONDS, "timestampFormat": _MICROSECONDS + "XXX"}


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as one ';'-separated text file with one header line, replacing an earlier export.

    Nulls are written as ``\\N``, so a text of just these two characters comes back as null.

    The rows are computed in parallel; only the final write goes through a single task, which is what a single
    output file requires.  Returns the path of the written file.
    """
    spark = df.sparkSession
    fs, p = hadoop_path(spark, path)
    if fs.exists(p):
        # Only an earlier export is replaced: refuse a folder holding anything an export does not write.
        names = [s.getPath().getName() for s in fs.listStatus(p)]
        foreign = [n for n in names if not (n.startswith("part-") or n.startswith("_") or n.startswith("."))]
        if foreign:
            raise FileExistsError(f"{path} holds files that are not a CSV export: {foreign[:5]}")
    df.repartition(1).write.mode("overwrite").options(**_CSV, compression="none").csv(path)
    parts = [s.getPath().toString() for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part file in {path}, found {len(parts)}")
    return parts[0]


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by ``export_csv`` back with its schema."""
    return spark.read.schema(schema).options(**_CSV, multiLine=True).csv(path)


def add_missing_columns(spark: SparkSession, table: str, src_schema: StructType) -> list[str]:
    """Add to ``table`` the source columns it lacks (``ALTER TABLE ADD COLUMNS``); returns their names."""
    have = set(spark.table(table).columns)
    new = [f for f in src_schema.fields if f.name not in have]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_ddl(StructType(new))})")
    return [f.name for f in new]
