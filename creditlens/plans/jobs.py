"""Whole batch jobs: compute one plan for a run, store it in its result table, check and audit the load.

Every job follows the same protocol (``load``):

1. an audit row ``start_job``;
2. the result table is created, partitioned by its snapshot key, if it does not exist yet;
3. the result replaces the partitions of the run's keys, even by nothing, and no others -- through a staging folder when the plan reads the job's own
   target (carried-forward state) or when the job asks for a stage;
4. the staged (or written) row count is compared with the rows found in the loaded partitions, and the outcome
   recorded as 'Consistency Control OK' / 'KO' (the job does not stop on KO);
5. audit rows for each loaded partition and ``finish_job``.

Result tables live under a ``warehouse`` folder; the staging folder is a sibling of the tables.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.calendar import DAILY, MONTH_END, composite_key, month_end_keys, run_key, to_date
from creditlens.loads.audit import AuditEvent, AuditTrail, reconcile_event
from creditlens.loads.history import history, merge_snapshot
from creditlens.loads.tables import (ensure_table, export_csv, latest_stored_key, loaded_counts,
                                     overwrite_partitions, read_csv_export, routed_overwrite, staged_overwrite, stored_keys,
                                     write_bucketed)
from creditlens.operators.comparison import changes, differing_buckets
from creditlens.operators.snapshots import last_n_keys, latest_key_at_or_below, latest_key_below
from creditlens.plans import arrears, audit_reports, credit_file, filings, groups, indicators, procedures, ratings, waivers, watch
from creditlens.sources.tables import key_col, snapshot

def _path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def load(spark: SparkSession, result: DataFrame, *, warehouse: str, table: str, key_col: str, job: str,
         keys: Sequence[str], staged: bool) -> DataFrame:
    """Store ``result`` (rows of the snapshot ``keys`` only) with the audited load protocol; return the stored
    rows of those keys."""
    audit = AuditTrail(spark, warehouse, job)
    audit.append(AuditEvent("start_job", table, ",".join(keys)))
    if ensure_table(spark, table, result.schema, [key_col], _path(warehouse, table)):
        audit.append(AuditEvent("target_table_creation_ok", table, ",".join(keys)))
    if staged:
        expected = staged_overwrite(result, table, _path(warehouse, "_staging"), keys)
    else:
        expected = overwrite_partitions(result, table, keys)
    counts = loaded_counts(spark, table, key_col, keys)
    loaded = sum(counts.values())
    events = [AuditEvent("insert_partition", table, k, lines=n) for k, n in counts.items()]
    events.append(AuditEvent(reconcile_event(expected, loaded), table, ",".join(keys), lines=loaded))
    events.append(AuditEvent("finish_job", table, ",".join(keys)))
    audit.append(*events)
    return spark.table(table).where(F.col(key_col).isin(list(keys)))


def bref_triggers_job(spark: SparkSession, fin_statement: DataFrame, warehouse: str,
                      run_key: str = "202512300000", table: str = "bref_triggers") -> DataFrame:
    """Missing-financial-communication triggers of one run; activation dates carried from the job's own latest
    earlier result (first run: none)."""
    flags = filings.trigger_flags(fin_statement, run_key)
    result = flags
    prev_key = latest_stored_key(spark, table, run_key)
    if prev_key is not None:
        previous = spark.table(table).where(F.col("key_partition") == prev_key)
        result = filings.trigger_activation(flags, previous, run_key)
    return load(spark, result, warehouse=warehouse, table=table, key_col="key_partition", job="bref_triggers",
                keys=[run_key], staged=True)


def arrears_detail_job(spark: SparkSession, arrears_stock: DataFrame, watchlist: DataFrame, cpty_ref: DataFrame,
                       warehouse: str, run_key: str = "202512310000", n: int = 2,
                       table: str = "arrears_detail") -> DataFrame:
    """Worst arrears and default flags recomputed for the ``n`` latest arrears snapshots up to the run key."""
    keys = arrears.reload_keys(arrears_stock, run_key, n)
    parts = [arrears.arrears_flags(arrears_stock, watchlist, cpty_ref, k) for k in keys]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return load(spark, result, warehouse=warehouse, table=table, key_col="partition_key", job="arrears_detail",
                keys=keys, staged=False)


def dc_waiver_job(spark: SparkSession, waiver_case: DataFrame, warehouse: str, run_key: str = "202512310000",
                  table: str = "dc_waiver") -> DataFrame:
    """Latest waived LT7 dossier per counterparty, stored under the run key."""
    result = waivers.waiver_latest(waiver_case, run_key).withColumn("key_partition", F.lit(run_key))
    return load(spark, result, warehouse=warehouse, table=table, key_col="key_partition", job="dc_waiver",
                keys=[run_key], staged=False)


def bankruptcy_monthly_job(spark: SparkSession, cpty_ref: DataFrame, watchlist: DataFrame, exposure: DataFrame,
                           warehouse: str, run_date: str | _dt.date = "2025-12-31",
                           table: str = "raf_bankruptcy") -> DataFrame:
    """Group default representatives and doubtful flags of the month before the run, stored under the month's
    base key with the month-end suffix."""
    base_key, _ = month_end_keys(run_date)
    key = base_key[:8] + MONTH_END
    result = groups.group_representative(cpty_ref, watchlist, exposure, run_date).withColumn(
        "key_partition", F.lit(key))
    return load(spark, result, warehouse=warehouse, table=table, key_col="key_partition", job="bankruptcy_monthly",
                keys=[key], staged=True)


COMPOSITE_TABLE = "indicator_composite"


def composite_monthly_job(spark: SparkSession, indicator_alert: DataFrame, warehouse: str, month: str = "202512",
                          previous_key: str | None = None, table: str = COMPOSITE_TABLE) -> DataFrame:
    """Month composite of indicators with breach days and carry-over, stored under the month-end key.

    The previous composite, by default that of the month before, is read from the target table itself, and the result
    keeps the target's column order.
    """
    if previous_key is None:
        first_day = _dt.date(int(month[:4]), int(month[4:6]), 1)
        previous_key = composite_key(f"{first_day - _dt.timedelta(days=1):%Y%m}")
    key = composite_key(month)
    target = spark.table(table) if spark.catalog.tableExists(table) else None
    result = indicators.indicator_carry(indicator_alert, month, previous_key, previous=target).withColumn(
        "partition_key", F.lit(key))
    if target is not None:
        result = result.select(*target.columns)
    return load(spark, result, warehouse=warehouse, table=table, key_col="partition_key", job="composite_monthly",
                keys=[key], staged=True)


def rating_downgrade_job(spark: SparkSession, rating_note: DataFrame, ref_param: DataFrame, cpty_ref: DataFrame,
                         warehouse: str, run_key: str = "202512310000", table: str = "rating_downgrade"
                         ) -> DataFrame:
    """Rating changes of one run (three snapshots resolved from the run key), stored under the run key."""
    result = ratings.rating_change(rating_note, ref_param, cpty_ref, run_key)
    return load(spark, result, warehouse=warehouse, table=table, key_col="key_partition", job="rating_downgrade",
                keys=[run_key], staged=False)


def audit_export_job(spark: SparkSession, audit_log: DataFrame, export_path: str,
                     run_date: str | _dt.date = "2025-12-31") -> DataFrame:
    """Last seven days of audit rows of all applications exported as one ';' CSV file; returns the rows read
    back from the file."""
    recent = audit_reports.audit_recent(audit_log, to_date(run_date))
    export_csv(recent, export_path)
    return read_csv_export(spark, export_path, recent.schema)


HISTORY_COLUMNS = ["cod_tiers_r4", "cd_raf_tete", "cd_prtf_rsk", "cd_ufo_comm", "coufid"]


def reference_history_job(spark: SparkSession, cpty_ref: DataFrame, warehouse: str, table: str = "reference_history") -> DataFrame:
    """All counterparty snapshots that the history lacks, merged into it one after another; returns the whole history,
    one row per counterparty and unchanged period."""
    keys = sorted(r[0] for r in cpty_ref.select("key_partition").distinct().collect())
    audit = AuditTrail(spark, warehouse, "reference_history")
    audit.append(AuditEvent("start_job", table, ",".join(keys)))
    counts = {k: merge_snapshot(snapshot(cpty_ref, k), k, "cd_raf", HISTORY_COLUMNS, table, warehouse) for k in keys}
    audit.append(*[AuditEvent("insert_partition", table, k, lines=n) for k, n in counts.items() if n is not None],
                 AuditEvent("finish_job", table, ",".join(keys)))
    return history(spark, table).select("cd_raf", "from_key", "to_key", *HISTORY_COLUMNS)


def global_event_job(spark: SparkSession, risk_event: DataFrame, cpty_ref: DataFrame, warehouse: str, run_key: str = "202512310000",
                     table: str = "global_event", rejects: str | None = None) -> DataFrame:
    """The day's credit events with their counterparty's code.

    An event without a code takes that of its counterparty in the latest reference snapshot.  Events that still have none
    go to the table ``rejects`` (by default named after ``table``) with all their columns.
    """
    rejects = rejects or f"{table}_rejects"
    audit = AuditTrail(spark, warehouse, "global_event")
    audit.append(AuditEvent("start_job", table, run_key))
    events = snapshot(risk_event, run_key).dropDuplicates(["id"])
    reference_key = latest_key_at_or_below(cpty_ref, "key_partition", run_key)
    codes = (cpty_ref.where(F.col("key_partition") == F.lit(reference_key)).groupBy(F.col("cod_tiers_r4").alias("reference_id"))
             .agg(F.min("cd_raf").alias("code")))
    # Only events without a code of their own take part in the join, so a very active counterparty is no burden to it.
    missing = events.where("cod_raf is null").join(codes, F.col("cod_tiers_r4") == F.col("reference_id"), "left").drop("reference_id")
    coded = events.where("cod_raf is not null").withColumn("code", F.col("cod_raf")).unionByName(missing)
    litigation = F.when(F.col("top_litigation") == "1", True).when(F.col("top_litigation") == "0", False)
    stored = ["id", "cod_tiers_r4", F.col("code").alias("cod_raf"), F.col("cod_type_event").alias("event_type_cod"),
              F.col("date_event").alias("event_date"), F.col("cod_statut").alias("status_cod"), litigation.alias("litigation_flag"),
              F.col("top_technical").alias("technical_flag"), "source_bank"]
    as_read = [c for c in risk_event.columns if c != "key_partition"]
    for name, columns in ((table, stored), (rejects, as_read)):
        ensure_table(spark, name, coded.select(*columns, "key_partition").schema, ["key_partition"], _path(warehouse, name))
    n, rejected = routed_overwrite(coded, F.col("code").isNotNull(), (table, rejects),
                                   ([*stored, "key_partition"], [*as_read, "key_partition"]), _path(warehouse, "_staging"), run_key)
    loaded = loaded_counts(spark, table, "key_partition", [run_key])[run_key]
    audit.append(AuditEvent("insert_partition", table, run_key, lines=n, rejects=rejected),
                 AuditEvent("insert_partition", rejects, run_key, lines=rejected),
                 AuditEvent(reconcile_event(n, loaded), table, run_key, lines=loaded), AuditEvent("finish_job", table, run_key))
    return spark.table(table).where(F.col("key_partition") == run_key)


def credit_file_job(spark: SparkSession, tables: dict[str, DataFrame], warehouse: str, run_key: str = "202512310000",
                    table: str = "credit_file", buckets: int = 16) -> DataFrame:
    """What all reports say about each counterparty of the day, in one row.

    The counterparties and the result of each report are stored in buckets of their code first, so that joining them all
    moves no row.  ``buckets`` should grow with the number of counterparties, to some million in each.
    """
    store = lambda df, name: write_bucketed(df, f"{table}_{name}", _path(warehouse, f"{table}_parts/{name}"), "cod_raf", buckets)
    codes = store(credit_file.counterparties(tables["cpty_ref"], run_key), "codes")
    found = {c: store(credit_file.by_code(part, codes, c), c) for c, part in credit_file.parts(tables, run_key).items()}
    result = credit_file.combined(codes, found).withColumn("key_partition", F.lit(run_key))
    return load(spark, result, warehouse=warehouse, table=table, key_col="key_partition", job="credit_file", keys=[run_key], staged=False)


# What identifies a record in the tables of the change feed.
RECORD_IDS = {"cpty_ref": ["cd_raf"], "watchlist": ["id"], "mdc_status": ["id"], "risk_event": ["id"], "fin_statement": ["num_fiche"],
              "indicator_alert": ["alert_id"], "waiver_case": ["di_ndema", "c_id"]}


def snapshot_delta_job(spark: SparkSession, tables: dict[str, DataFrame], warehouse: str, scheduled: str = "251231",
                       table: str = "snapshot_delta") -> DataFrame:
    """Records of each table that are new, gone or changed in the latest daily snapshot up to the day ``scheduled``
    (``yyMMdd``), compared with the one before it; ``tables`` are some of those in ``RECORD_IDS``."""
    run = spark.range(1).select(run_key(F.lit(scheduled))).first()[0]
    result = spark.createDataFrame([], "run_key string, table_name string, record_id string, change string, key_before string, "
                                       "key_after string, changed_columns array<string>")
    for name, df in tables.items():
        ids, key = RECORD_IDS[name], key_col(df)
        daily = df.where(F.col(key).endswith(DAILY))
        after, before = [*[r[0] for r in last_n_keys(daily, key, run, 2).collect()], None, None][:2]
        if after is None:
            continue
        rows = lambda k: (df.where(F.col(key) == k) if k else df.limit(0)).drop(key)
        record = F.array_join(F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ids]), "/")
        result = result.unionByName(changes(rows(before), rows(after), ids).select(
            F.lit(run).alias("run_key"), F.lit(name).alias("table_name"), record.alias("record_id"), "change",
            F.lit(before).cast("string").alias("key_before"), F.lit(after).alias("key_after"), "changed_columns"))
    columns = result.columns
    return load(spark, result, warehouse=warehouse, table=table, key_col="run_key", job="snapshot_delta", keys=[run], staged=False).select(*columns)


def breach_month_to_date_job(spark: SparkSession, indicator_alert: DataFrame, warehouse: str, table: str = "breach_month_to_date") -> DataFrame:
    """Breaches of each counterparty in the month so far, for every day on which it has indicators.

    Days are added one by one.  Each stored day holds the totals of all counterparties of its month, so the next day reads
    its own snapshot and those totals only; days already stored are skipped.
    """
    days = sorted(r[0] for r in indicator_alert.select("partition_key").distinct().where(F.col("partition_key").endswith(DAILY)).collect())
    audit = AuditTrail(spark, warehouse, "breach_month_to_date")
    stored = stored_keys(spark, table) if spark.catalog.tableExists(table) else []
    new = [d for d in days if d not in stored]
    if new and stored and new[0] < stored[-1]:
        raise ValueError(f"{new[0]} comes before {stored[-1]}, which is already counted")
    audit.append(AuditEvent("start_job", table, ",".join(new)))
    events = []
    for day in new:
        today = indicators.breaches_of_day(snapshot(indicator_alert, day))
        before = spark.table(table).where(F.col("partition_key") == stored[-1]) if stored and stored[-1][:6] == day[:6] else None
        totals = indicators.add_breaches(before, today).withColumn("partition_key", F.lit(day))
        ensure_table(spark, table, totals.schema, ["partition_key"], _path(warehouse, table))
        events.append(AuditEvent("insert_partition", table, day, lines=overwrite_partitions(totals, table, [day])))
        stored.append(day)
    audit.append(*events, AuditEvent("finish_job", table, ",".join(new)))
    return (spark.table(table).where("n_in_breach is not null")
            .select("cod_raf", "partition_key", "n_in_breach", F.size("breached").cast("long").alias("n_breached_month"), "n_breach_days_month"))


def warehouse_load_job(spark: SparkSession, tables: dict[str, DataFrame], warehouse: str, above: int = -1, suffix: str = "",
                       at_once: int = 4) -> DataFrame:
    """First load: every table stored in the warehouse, partitioned by its snapshot key, ``at_once`` tables side by side.
    Checksums over all values tell whether the stored rows are those of the source.

    Returns one row per table and snapshot key: the stored rows and the id of the audit row that records them.  Ids are
    larger than ``above`` and never given twice.  Catalog names get a ``suffix``.  A key that the source no longer has
    goes from the warehouse too.
    """
    def load_one(name: str) -> list[tuple]:
        df, table, audit = tables[name], name + suffix, AuditTrail(spark, warehouse, "warehouse_load", above)
        key = key_col(df)
        if ensure_table(spark, table, df.select(*[c for c in df.columns if c != key], key).schema, [key], _path(warehouse, name)):
            audit.append(AuditEvent("target_table_creation_ok", table, ""))
        written = overwrite_partitions(df, table, stored_keys(spark, table))
        counts = {r[0]: r[1] for r in spark.table(table).groupBy(key).count().orderBy(key).collect()}
        same = differing_buckets(df, spark.table(table), [key]).isEmpty() and written == sum(counts.values())
        ids = audit.append(*[AuditEvent("insert_partition", table, k, lines=n) for k, n in counts.items()],
                           AuditEvent(f"Consistency Control {'OK' if same else 'KO'}", table, ",".join(counts)))
        return [(name, k, n, i) for (k, n), i in zip(counts.items(), ids)]

    with ThreadPoolExecutor(at_once) as pool:
        rows = [r for found in pool.map(load_one, tables) for r in found]
    return spark.createDataFrame(rows, "table_name string, snapshot_key string, n_rows bigint, cod_log bigint")


# Independent statements in plain SQL of what the jobs store with their default parameters (oracles for tests).
BREF_TRIGGERS_JOB_SQL = filings.TRIGGER_ACTIVATION_SQL

ARREARS_DETAIL_JOB_SQL = (f"SELECT * FROM ({arrears.ARREARS_FLAGS_SQL})\nUNION ALL\nSELECT * FROM ("
                          + arrears.ARREARS_FLAGS_SQL.replace("'202512310000'", "'202512300000'") + ")")

DC_WAIVER_JOB_SQL = f"SELECT *, '202512310000' AS key_partition FROM ({waivers.WAIVER_LATEST_SQL})"

BANKRUPTCY_MONTHLY_JOB_SQL = groups.GROUP_REPRESENTATIVE_SQL.replace(
    "DATE '2025-11-28' AS reporting_date", "DATE '2025-11-28' AS reporting_date, '202511280001' AS key_partition")

AUDIT_EXPORT_JOB_SQL = audit_reports.AUDIT_RECENT_SQL

REFERENCE_HISTORY_JOB_SQL = """
WITH k AS (SELECT key_partition AS k, row_number() OVER (ORDER BY key_partition) AS n FROM (SELECT DISTINCT key_partition FROM cpty_ref)),
r AS (SELECT DISTINCT cd_raf, cod_tiers_r4, cd_raf_tete, cd_prtf_rsk, cd_ufo_comm, coufid, n FROM cpty_ref JOIN k ON k = key_partition),
g AS (SELECT *, n - row_number() OVER (PARTITION BY cd_raf, cod_tiers_r4, cd_raf_tete, cd_prtf_rsk, cd_ufo_comm, coufid ORDER BY n) AS run FROM r),
p AS (SELECT cd_raf, min(n) AS a, max(n) AS b, cod_tiers_r4, cd_raf_tete, cd_prtf_rsk, cd_ufo_comm, coufid FROM g
      GROUP BY cd_raf, cod_tiers_r4, cd_raf_tete, cd_prtf_rsk, cd_ufo_comm, coufid, run)
SELECT cd_raf, f.k AS from_key, t.k AS to_key, cod_tiers_r4, cd_raf_tete, cd_prtf_rsk, cd_ufo_comm, coufid
FROM p JOIN k f ON f.n = a LEFT JOIN k t ON t.n = b + 1
"""

_DELTA_TABLES = {"cpty_ref": "key_partition", "watchlist": "key_partition", "mdc_status": "key_partition", "risk_event": "key_partition",
                 "fin_statement": "key_partition", "indicator_alert": "partition_key", "waiver_case": "key_partition"}

SNAPSHOT_DELTA_NEW_AND_GONE_SQL = " UNION ALL ".join(f"""
SELECT '{t}', coalesce(a.r, b.r), CASE WHEN b.r IS NULL THEN 'new' ELSE 'gone' END
FROM (SELECT DISTINCT {"di_ndema || '/' || coalesce(c_id::VARCHAR, '')" if t == "waiver_case" else RECORD_IDS[t][0] + "::VARCHAR"} AS r FROM {t}
      WHERE {k} = (SELECT max({k}) FROM {t} WHERE {k} LIKE '%0000')) a
FULL JOIN (SELECT DISTINCT {"di_ndema || '/' || coalesce(c_id::VARCHAR, '')" if t == "waiver_case" else RECORD_IDS[t][0] + "::VARCHAR"} AS r FROM {t}
      WHERE {k} = (SELECT DISTINCT {k} FROM {t} WHERE {k} LIKE '%0000' ORDER BY 1 DESC LIMIT 1 OFFSET 1)) b ON a.r = b.r
WHERE a.r IS NULL OR b.r IS NULL""" for t, k in _DELTA_TABLES.items())

BREACH_MONTH_TO_DATE_JOB_SQL = """
WITH d AS (SELECT DISTINCT cod_raf, partition_key AS k FROM indicator_alert WHERE partition_key LIKE '%0000'),
b AS (SELECT DISTINCT cod_raf, partition_key AS k, code_indicator AS c FROM indicator_alert WHERE partition_key LIKE '%0000' AND is_overage = 1)
SELECT d.cod_raf, d.k, count(DISTINCT b.c) FILTER (b.k = d.k), count(DISTINCT b.c), count(DISTINCT b.k)
FROM d LEFT JOIN b ON b.cod_raf = d.cod_raf AND b.k <= d.k AND b.k[:6] = d.k[:6] GROUP BY 1, 2
"""

GLOBAL_EVENT_JOB_SQL = """
WITH c AS (SELECT cod_tiers_r4, min(cd_raf) AS code FROM cpty_ref
           WHERE key_partition = (SELECT max(key_partition) FROM cpty_ref WHERE key_partition <= '202512310000') GROUP BY 1)
SELECT DISTINCT id, e.cod_tiers_r4, coalesce(cod_raf, code), cod_type_event, date_event, cod_statut,
       CASE top_litigation WHEN '1' THEN true WHEN '0' THEN false END, top_technical, source_bank, key_partition
FROM risk_event e LEFT JOIN c ON c.cod_tiers_r4 = e.cod_tiers_r4
WHERE key_partition = '202512310000' AND coalesce(cod_raf, code) IS NOT NULL
"""


GLOBAL_WATCH_EXTRA = ["phasys_type", "mgmt_entity", "phasys_type_date", "dsc_entity_structure_type",
                      "dsc_entity_structure_code", "dsc_entity_structure_label"]


def global_watch_job(spark: SparkSession, watchlist: DataFrame, mdc_status: DataFrame, risk_event: DataFrame,
                     exposure: DataFrame, cpty_ref: DataFrame, ref_param: DataFrame, warehouse: str,
                     run_key: str = "202512310000", label_key: str | None = None,
                     table: str = "global_watch") -> DataFrame:
    """The day's combined watch row per counterparty with its procedure type, managing structure and the date
    since which the type holds (carried from the job's own latest earlier partition)."""
    view = watch.watch_view(watchlist, mdc_status, risk_event, cpty_ref, run_key, to_date(run_key))
    label_key = label_key or latest_key_below(ref_param, "key_partition", run_key) or run_key
    ms = procedures.management_structure(risk_event, cpty_ref, ref_param, exposure, run_key, label_key).drop(
        "cod_raf").withColumnRenamed("cod_tiers_r4", "m_id")
    cur = view.join(ms, view["cod_tiers_r4"] == ms["m_id"], "left").drop("m_id")
    prev_key = latest_stored_key(spark, table, run_key)
    if prev_key is not None:
        prev = (spark.table(table).where(F.col("key_partition") == prev_key)
                .select("cod_tiers_r4", "phasys_type", "phasys_type_date").dropDuplicates(["cod_tiers_r4"]))
    else:
        prev = spark.createDataFrame([], "cod_tiers_r4 bigint, phasys_type string, phasys_type_date date")
    # The earlier partition holds one row per counterparty, so dating each current row is a single left join.
    result = (procedures.procedure_since(cur, prev, run_key)
              .withColumn("mgmt_entity", F.lit(None).cast("string"))
              .select(*watch.VIEW_COLUMNS, *GLOBAL_WATCH_EXTRA, F.lit(run_key).alias("key_partition")))
    return load(spark, result, warehouse=warehouse, table=table, key_col="key_partition", job="global_watch",
                keys=[run_key], staged=True)
