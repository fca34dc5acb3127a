"""Whole jobs: stored rows equal their SQL statement, reruns change nothing, other partitions stay untouched,
and every run leaves its audit rows."""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from creditlens.loads.audit import ID_BLOCK, AuditEvent, AuditTrail, audit_table
from creditlens.loads.tables import ensure_table, overwrite_partitions, staged_overwrite
from creditlens.plans import jobs
from creditlens.sources.tables import read_table
from oracle import assert_same_rows, spark_rows


@pytest.fixture()
def warehouse(scratch_dir):
    return os.path.join(scratch_dir, f"wh-{uuid.uuid4().hex[:8]}")


def _name(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_bref_triggers_job_carries_forward_and_is_stable(spark, sf_small, warehouse):
    fs = read_table(spark, sf_small, "fin_statement")
    table = _name("bref")
    first = jobs.bref_triggers_job(spark, fs, warehouse, "202512290000", table)
    first_rows = sorted(spark_rows(first), key=repr)
    out = jobs.bref_triggers_job(spark, fs, warehouse, "202512300000", table)
    assert_same_rows(out.distinct(), sf_small, jobs.BREF_TRIGGERS_JOB_SQL)
    again = jobs.bref_triggers_job(spark, fs, warehouse, "202512300000", table)
    assert sorted(spark_rows(again), key=repr) == sorted(spark_rows(out), key=repr)
    kept = spark.table(table).where(F.col("key_partition") == "202512290000")
    assert sorted(spark_rows(kept), key=repr) == first_rows


def test_arrears_detail_job_replaces_only_its_partitions(spark, sf_small, warehouse):
    a, w, c = (read_table(spark, sf_small, t) for t in ("arrears_stock", "watchlist", "cpty_ref"))
    table = _name("arrears")
    # A stored partition outside the reload window must survive the job.
    older = jobs.arrears_detail_job(spark, a, w, c, warehouse, run_key="202512260000", n=1, table=table)
    n_older = older.count()
    out = jobs.arrears_detail_job(spark, a, w, c, warehouse, table=table)
    assert_same_rows(out, sf_small, jobs.ARREARS_DETAIL_JOB_SQL)
    out2 = jobs.arrears_detail_job(spark, a, w, c, warehouse, table=table)
    assert out2.count() == out.count()
    assert spark.table(table).where(F.col("partition_key") == "202512260000").count() == n_older


def test_dc_waiver_and_bankruptcy_jobs(spark, sf_small, warehouse):
    t1, t2 = _name("waiver"), _name("bankruptcy")
    out = jobs.dc_waiver_job(spark, read_table(spark, sf_small, "waiver_case"), warehouse, table=t1)
    assert_same_rows(out, sf_small, jobs.DC_WAIVER_JOB_SQL)
    out = jobs.bankruptcy_monthly_job(spark, *(read_table(spark, sf_small, t)
                                               for t in ("cpty_ref", "watchlist", "exposure")), warehouse, table=t2)
    assert_same_rows(out, sf_small, jobs.BANKRUPTCY_MONTHLY_JOB_SQL)
    audit = spark.table(audit_table(warehouse))
    msgs = {r[0] for r in audit.where(F.col("cod_file") == t2).select("vls_message").collect()}
    assert {"start_job", "insert_partition", "Consistency Control OK", "finish_job"} <= msgs
    ids = [r[0] for r in audit.select("cod_log").collect()]
    assert len(ids) == len(set(ids))


def test_audit_export_job_writes_one_file_with_one_header(spark, sf_small, scratch_dir):
    path = os.path.join(scratch_dir, f"export-{uuid.uuid4().hex[:8]}")
    out = jobs.audit_export_job(spark, read_table(spark, sf_small, "audit_log"), path)
    assert_same_rows(out, sf_small, jobs.AUDIT_EXPORT_JOB_SQL)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    lines = open(os.path.join(path, parts[0]), encoding="utf-8").read().splitlines()
    assert lines[0].split(";")[0] == "app"
    assert sum(1 for ln in lines if ln.startswith("app;")) == 1
    n = out.count()
    again = jobs.audit_export_job(spark, read_table(spark, sf_small, "audit_log"), path)
    assert again.count() == n
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1


def test_staged_overwrite_of_a_table_read_by_its_own_plan(spark, scratch_dir):
    wh = os.path.join(scratch_dir, f"own-{uuid.uuid4().hex[:8]}")
    table = _name("own")
    df = spark.createDataFrame([(1, "a", "k1"), (2, "b", "k2")], "v int, s string, k string")
    ensure_table(spark, table, df.schema, ["k"], f"{wh}/{table}")
    overwrite_partitions(df, table)
    # The new k2 rows are computed from the stored k1 rows of the same table.
    derived = spark.table(table).where("k = 'k1'").select((F.col("v") + 10).alias("v"), "s", F.lit("k2").alias("k"))
    n = staged_overwrite(derived, table, f"{wh}/_staging")
    assert n == 1
    rows = sorted((r.v, r.s, r.k) for r in spark.table(table).collect())
    assert rows == [(1, "a", "k1"), (11, "a", "k2")]
    assert not os.path.exists(f"{wh}/_staging") or not os.listdir(f"{wh}/_staging")


def test_audit_trails_of_a_warehouse_never_share_ids(spark, warehouse):
    def run(i: int) -> list[int]:
        trail = AuditTrail(spark, warehouse, f"job{i}", above=250)
        return trail.append(AuditEvent("start_job", "t", "k")) + trail.append(AuditEvent("insert_partition", "t", "k", lines=i), AuditEvent("finish_job", "t", "k"))

    with ThreadPoolExecutor(4) as pool:
        ids = list(pool.map(run, range(6)))
    assert len(set(sum(ids, []))) == 18 and min(map(min, ids)) > 250
    assert all(i[0] % ID_BLOCK == 0 and i == list(range(i[0], i[0] + 3)) for i in ids)
    rows = sorted(tuple(r) for r in spark.table(audit_table(warehouse)).select("cod_log", "flg_log", "vls_message", "int_lines", "cod_job").collect())
    assert rows == sorted(r for n, (a, b, c) in enumerate(ids) for r in (
        (a, "S", "start_job", None, f"job{n}"), (b, "I", "insert_partition", str(n), f"job{n}"), (c, "S", "finish_job", None, f"job{n}")))
    assert audit_table(warehouse) != audit_table(f"{warehouse}/other")
    with pytest.raises(ValueError):
        AuditTrail(spark, warehouse, "job").append(AuditEvent("no_such_event", "t", "k"))
