"""Reports over the load audit log of several applications.

* ``audit_recent`` -- the rows of the last seven days (text compare on the day key), application first;
* ``audit_next_ids`` -- next free log id per application;
* ``audit_unfinished_runs`` -- runs with a start row and no finish row;
* ``audit_load_summary`` -- loaded and rejected rows and seconds per application, table and snapshot;
* ``job_run_calendar`` -- snapshot keys used by the runs of each day.

``union_sources`` builds one tagged audit frame from the per-application tables when they are stored apart.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.calendar import (MONTH_END, date_key, month_end_back, prev_business_day, roll_back_weekend,
                                           since_key, to_date, week_friday)

# Days of audit history an export covers.
RECENT_DAYS = 7

# Column order of audit rows: the application, then the 13 fields of an audit record.
AUDIT_COLUMNS = ["app", "cod_log", "flg_log", "cod_treatment", "vls_message", "cod_file", "dtt_creation",
                 "dtt_chargement", "int_lines", "int_sec", "int_reject_line", "cod_job", "key_partition", "time_key"]

# Application name added to the default list of ``audit_next_ids`` to show the empty case.
NEW_APP = "NEWAPP"


def union_sources(tables: Mapping[str, DataFrame], renames: Mapping[str, Mapping[str, str]] | None = None
                  ) -> DataFrame:
    """Per-application audit tables as one frame with an ``app`` column first (columns aligned by name)."""
    renames = renames or {}
    frames = []
    for app, df in tables.items():
        for old, new in renames.get(app, {}).items():
            df = df.withColumnRenamed(old, new)
        frames.append(df.select(F.lit(app).alias("app"), *df.columns))
    return reduce(lambda a, b: a.unionByName(b), frames)


def audit_recent(audit_log: DataFrame, run_date: str | _dt.date = "2025-12-31", days: int = RECENT_DAYS
                 ) -> DataFrame:
    """Rows whose day key, as text, is on or after the run date minus ``days``; all columns, app first."""
    lower = since_key(F.lit(to_date(run_date)), days)
    cols = AUDIT_COLUMNS + [c for c in audit_log.columns if c not in AUDIT_COLUMNS]
    return audit_log.where(F.col("time_key") >= lower).select(*cols)


def audit_next_ids(audit_log: DataFrame, apps: Iterable[str] | None = None) -> DataFrame:
    """Next free ``cod_log`` per application: largest id + 1, or 0 when it has no rows."""
    spark = audit_log.sparkSession
    if apps is None:
        listed = (audit_log.select("app")
                  .unionByName(spark.createDataFrame([(NEW_APP,)], "app string")).distinct())
    else:
        listed = spark.createDataFrame([(a,) for a in dict.fromkeys(apps)], "app string")
    last = audit_log.groupBy(F.col("app").alias("l_app")).agg(F.max("cod_log").alias("m"))
    return (listed.join(last, listed["app"] == last["l_app"], "left")
            .select("app", F.coalesce(F.col("m") + 1, F.lit(0).cast("bigint")).alias("next_cod_log")))


def audit_unfinished_runs(audit_log: DataFrame) -> DataFrame:
    """Runs (app, job, key) with a 'start_job' row and no 'finish_job' row; first start and error count."""
    msg = F.col("vls_message")
    g = audit_log.groupBy("app", "cod_job", "key_partition").agg(
        F.min(F.when(msg == "start_job", F.col("dtt_creation"))).alias("started"),
        F.count_if(msg == "start_job").alias("n_start"),
        F.count_if(msg == "finish_job").alias("n_finish"),
        F.count_if(F.col("flg_log") == "E").alias("n_errors"))
    return (g.where((F.col("n_start") > 0) & (F.col("n_finish") == 0))
            .select("app", "cod_job", "key_partition", "started", "n_errors"))


def whole_number(c) -> F.Column:
    """Text read as a whole number (optional sign, digits only); null otherwise."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(r"^[+-]?[0-9]+\z"), col.try_cast("bigint"))


def audit_load_summary(audit_log: DataFrame) -> DataFrame:
    """Per (app, target table, key) over 'insert_partition' rows: loads, lines, rejects, seconds, last load."""
    return (audit_log.where(F.col("vls_message") == "insert_partition")
            .groupBy("app", "cod_file", "key_partition")
            .agg(F.count(F.lit(1)).alias("n_loads"),
                 F.sum(whole_number("int_lines")).alias("lines"),
                 F.sum(F.col("int_reject_line").cast("bigint")).alias("rejects"),
                 F.sum(F.col("int_sec").cast("bigint")).alias("seconds"),
                 F.max("dtt_chargement").alias("last_load")))


# Independent statements in plain SQL (default run date), used by the tests as oracles.
AUDIT_RECENT_SQL = f"SELECT {', '.join(AUDIT_COLUMNS)} FROM audit_log WHERE time_key >= '20251224'"

AUDIT_NEXT_IDS_SQL = """
WITH a AS (SELECT DISTINCT app FROM audit_log UNION SELECT 'NEWAPP')
SELECT a.app, coalesce(max(l.cod_log) + 1, 0) AS next_cod_log
FROM a LEFT JOIN audit_log l ON l.app = a.app GROUP BY a.app
"""

AUDIT_UNFINISHED_RUNS_SQL = """
SELECT app, cod_job, key_partition, min(dtt_creation) FILTER (WHERE vls_message = 'start_job') AS started,
       count(*) FILTER (WHERE flg_log = 'E') AS n_errors
FROM audit_log GROUP BY app, cod_job, key_partition
HAVING count(*) FILTER (WHERE vls_message = 'start_job') > 0
   AND count(*) FILTER (WHERE vls_message = 'finish_job') = 0
"""

AUDIT_LOAD_SUMMARY_SQL = """
SELECT app, cod_file, key_partition, count(*) AS n_loads,
       sum(CASE WHEN regexp_full_match(int_lines, '[+-]?[0-9]+') THEN TRY_CAST(int_lines AS BIGINT) END) AS lines,
       sum(int_reject_line) AS rejects, sum(int_sec) AS seconds, max(dtt_chargement) AS last_load
FROM audit_log WHERE vls_message = 'insert_partition' GROUP BY app, cod_file, key_partition
"""


def job_run_calendar(audit_log: DataFrame) -> DataFrame:
    """Snapshot keys that a run uses, for each day on which jobs ran.  Time keys that are no date give no row."""
    day = F.when(F.col("time_key").rlike("^[0-9]{8}$"), F.try_to_timestamp("time_key", F.lit("yyyyMMdd")).cast("date"))
    days = audit_log.select(day.alias("run_date")).where("run_date is not null").distinct()
    composite = lambda n: date_key(roll_back_weekend(month_end_back("run_date", n)), MONTH_END)
    return days.select("run_date", date_key("run_date").alias("run_key"),
                       date_key(prev_business_day("run_date")).alias("previous_day_key"),
                       date_key(week_friday("run_date")).alias("week_friday_key"),
                       composite(1).alias("composite_key"), composite(2).alias("previous_composite_key"))


JOB_RUN_CALENDAR_SQL = """
WITH days AS (SELECT DISTINCT try_strptime(time_key, '%Y%m%d')::DATE AS d FROM audit_log
              WHERE regexp_full_match(time_key, '[0-9]{8}')),
ends AS (SELECT d, date_trunc('month', d)::DATE - 1 AS e1, (date_trunc('month', d) - INTERVAL 1 MONTH)::DATE - 1 AS e2
         FROM days WHERE d IS NOT NULL)
SELECT d, strftime(d, '%Y%m%d') || '0000',
       strftime(d - CASE isodow(d) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END::INT, '%Y%m%d') || '0000',
       strftime(d - CASE WHEN isodow(d) <= 4 THEN isodow(d) + 2 ELSE 0 END::INT, '%Y%m%d') || '0000',
       strftime(e1 - greatest(isodow(e1) - 5, 0)::INT, '%Y%m%d') || '0001',
       strftime(e2 - greatest(isodow(e2) - 5, 0)::INT, '%Y%m%d') || '0001'
FROM ends
"""
