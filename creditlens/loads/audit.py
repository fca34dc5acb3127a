"""The audit trail of batch loads.

Every job appends rows to an audit table: one per event (job start and finish, partition insert, count check,
...).  A row carries a per-table increasing id, a class flag ('I' information, 'E' error, 'S' status), a treatment
code, the event name, the target table, creation and load times, the loaded row count as text, seconds spent,
rejected rows, the job name, the snapshot key and the day key.

Audit rows are a handful per run; they are built on the driver and appended in one small write.  Each warehouse has an
audit table of its own.  Jobs that run at the same time reserve blocks of ids, so no id is given twice, and each job
writes to partitions of its own (``id_block``, its first id), so their writes don't meet either.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import threading
from collections.abc import Iterable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from creditlens.loads.tables import ensure_table, hadoop_path, overwrite_partitions

AUDIT_SCHEMA = StructType([
    StructField("cod_log", LongType(), False),
    StructField("flg_log", StringType()),
    StructField("cod_treatment", StringType()),
    StructField("vls_message", StringType()),
    StructField("cod_file", StringType()),
    StructField("dtt_creation", TimestampNTZType()),
    StructField("dtt_chargement", TimestampNTZType()),
    StructField("int_lines", StringType()),
    StructField("int_sec", IntegerType()),
    StructField("int_reject_line", IntegerType()),
    StructField("cod_job", StringType()),
    StructField("key_partition", StringType()),
    StructField("time_key", StringType()),
    StructField("id_block", LongType()),
])

# Event catalogue: event name -> (class flag, treatment code).  T = table load, C = creation / schema,
# DP = partition drop, DT = table drop.
EVENTS: dict[str, tuple[str, str]] = {
    "insert_partition": ("I", "T"),
    "Consistency Control OK": ("I", "T"),
    "Partitions Loaded": ("I", "T"),
    "insert_partition_error": ("E", "T"),
    "Consistency Control KO": ("E", "T"),
    "start": ("S", "T"),
    "finish": ("S", "T"),
    "start_job": ("S", "T"),
    "finish_job": ("S", "T"),
    "feed_tab_with_partition": ("I", "C"),
    "add_partition_to_file": ("I", "C"),
    "target_table_creation_ok": ("I", "C"),
    "comparing_schema_addCols": ("I", "C"),
    "comparing_schema_DeleteCols": ("I", "C"),
    "comparing_schema_No_Column_Deleted": ("I", "C"),
    "Columns_Deleted": ("I", "C"),
    "insert_new_partition": ("I", "C"),
    "1st_creation_of_pre_partitionned_table": ("I", "C"),
    "1st_creation_of_non_pre_partitionned_table": ("I", "C"),
    "insert_to_working": ("I", "C"),
    "create_tab_with_partition_error": ("E", "C"),
    "create_tab_with_partition_ko": ("E", "C"),
    "error_while_writing_audit_row": ("E", "C"),
    "add_partition_if_not_exists_ko": ("E", "C"),
    "comparing_schema_noColsAdded": ("E", "C"),
    "comparing_schema_addCols_ko": ("E", "C"),
    "comparing_schema_DeleteCols_ko": ("E", "C"),
    "insert_new_partition_ko": ("E", "C"),
    "partition_exists_dropped": ("I", "DP"),
    "drop_partition_ko": ("E", "DP"),
    "drop_table_ok": ("I", "DT"),
    "drop_working_table": ("I", "DT"),
    "drop_business_table": ("E", "DT"),
    "drop_table_ko__not_found": ("E", "DT"),
}


@dataclass
class AuditEvent:
    """One event of a run; ``lines`` is the loaded row count (kept as text in the table)."""

    event: str
    table: str
    key: str
    lines: int | None = None
    seconds: int | None = None
    rejects: int | None = None
    at: _dt.datetime | None = None


# Ids that a job reserves at once.
ID_BLOCK = 100
_CLAIMING = threading.Lock()


def claim_ids(spark: SparkSession, folder: str, above: int = -1) -> range:
    """Reserve the next free block of ids larger than ``above``.

    A block belongs to whoever creates its file in ``folder``: the file system lets only one writer create it.  Local file
    systems don't promise that, but only the threads of one driver share those, and they claim one after another.
    """
    fs, claims = hadoop_path(spark, folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    with _CLAIMING:
        fs.mkdirs(claims)
        names = [f.getPath().getName() for f in fs.listStatus(claims)]
        taken = [int(n) for n in names if n.isdigit()]
        block = max([*taken, above // ID_BLOCK]) + 1
        while True:
            try:
                fs.create(path(f"{folder}/{block}"), False).close()
                return range(block * ID_BLOCK, (block + 1) * ID_BLOCK)
            except Py4JJavaError as e:
                if not fs.exists(path(f"{folder}/{block}")):
                    raise e
                block += 1


def audit_table(warehouse: str) -> str:
    """Catalog name of a warehouse's audit table."""
    return f"audit_trail_{hashlib.sha1(warehouse.rstrip('/').encode()).hexdigest()[:12]}"


class AuditTrail:
    """Appends the events of one job to the audit table of a warehouse."""

    def __init__(self, spark: SparkSession, warehouse: str, job: str, above: int = -1):
        """Ids are larger than ``above``."""
        self.spark, self.table, self.job, self.above = spark, audit_table(warehouse), job, above
        self._folder = f"{warehouse.rstrip('/')}/audit_trail"
        ensure_table(spark, self.table, AUDIT_SCHEMA, ["time_key", "id_block"], self._folder)
        self.started = _dt.datetime.now()
        self._ids: list[int] = []
        self._rows: list[tuple] = []

    def next_ids(self, n: int) -> list[int]:
        """``n`` ids that no other job gets, ascending."""
        while len(self._ids) < n:
            self._ids += claim_ids(self.spark, f"{self._folder}_ids", self.above)
        ids, self._ids = self._ids[:n], self._ids[n:]
        return ids

    def rows(self, events: Iterable[AuditEvent]) -> list[tuple]:
        out, events = [], list(events)
        for i, e in zip(self.next_ids(len(events)), events):
            if e.event not in EVENTS:
                raise ValueError(f"unknown audit event {e.event!r}")
            flag, treatment = EVENTS[e.event]
            now = e.at or _dt.datetime.now()
            secs = e.seconds if e.seconds is not None else int((now - self.started).total_seconds())
            out.append((i, flag, treatment, e.event, e.table, now, now,
                        None if e.lines is None else str(e.lines), secs, e.rejects, self.job, e.key,
                        now.strftime("%Y%m%d"), self._rows[0][0] if self._rows else out[0][0] if out else i))
        return out

    def append(self, *events: AuditEvent) -> list[int]:
        """Append the events and return their ids.  The job's partitions are written anew with all its events."""
        rows = self.rows(events)
        self._rows += rows
        overwrite_partitions(self.spark.createDataFrame(self._rows, AUDIT_SCHEMA).coalesce(1), self.table)
        return [r[0] for r in rows]


def reconcile_event(expected: int, loaded: int) -> str:
    """Consistency check of staged against loaded rows: the audit event to record (the job goes on either way)."""
    return "Consistency Control OK" if expected == loaded else "Consistency Control KO"
