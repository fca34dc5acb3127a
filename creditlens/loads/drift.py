"""Loading a source whose columns drift away from its target table.

``load_with_schema_drift`` adds the source's new columns to the target, fills the target columns the source no
longer has with typed nulls, replaces the partitions the source holds, checks the loaded row counts and records
every step in the audit trail.  ``reconcile_load`` is the count check on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.loads.audit import AuditEvent, AuditTrail, reconcile_event
from creditlens.loads.tables import (add_missing_columns, align_to_schema, ensure_table, loaded_counts,
                                     overwrite_by_key)

RECONCILE_SCHEMA = "key_partition string, computed_rows bigint, loaded_rows bigint, event string"


def reconcile_load(spark: SparkSession, table: str, key_col: str, expected: dict[str, int],
                   audit: AuditTrail | None = None) -> DataFrame:
    """Compare the computed row count of each key with the rows found stored under it; one row per key with the
    'Consistency Control OK' / 'KO' event, also appended to the audit trail when one is given."""
    loaded = loaded_counts(spark, table, key_col, list(expected))
    rows = [(k, int(expected[k]), loaded[k], reconcile_event(expected[k], loaded[k])) for k in expected]
    if audit is not None:
        audit.append(*[AuditEvent(ev, table, k, lines=n) for k, _, n, ev in rows])
    return spark.createDataFrame(rows, RECONCILE_SCHEMA)


def load_with_schema_drift(spark: SparkSession, source: DataFrame, table: str, key_col: str, location: str,
                           audit: AuditTrail, keys: Sequence[str] | None = None) -> DataFrame:
    """Load ``source`` into ``table`` (created on first use), adapting the table to new source columns and
    filling dropped ones with nulls; returns the stored rows of the loaded keys."""
    keys = list(keys) if keys is not None else sorted(r[0] for r in source.select(key_col).distinct().collect())
    tag = ",".join(keys)
    if ensure_table(spark, table, source.schema, [key_col], location):
        audit.append(AuditEvent("1st_creation_of_pre_partitionned_table", table, tag))
    added = add_missing_columns(spark, table, source.schema)
    audit.append(AuditEvent("comparing_schema_addCols" if added else "comparing_schema_noColsAdded", table, tag))
    target = spark.table(table).schema
    dropped = [f.name for f in target.fields if f.name not in source.columns]
    audit.append(AuditEvent("Columns_Deleted" if dropped else "comparing_schema_No_Column_Deleted", table, tag))
    aligned = align_to_schema(source, target)
    written, expected = overwrite_by_key(aligned, table, keys)
    audit.append(AuditEvent("insert_new_partition", table, tag, lines=written))
    reconcile_load(spark, table, key_col, expected, audit)
    return spark.table(table).where(F.col(key_col).isin(keys))
