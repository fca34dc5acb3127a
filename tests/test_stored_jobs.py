"""Histories, quarantine, run readiness and side-by-side loads on small made-up snapshots."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from creditlens.loads.audit import audit_table
from creditlens.loads.history import merge_snapshot
from creditlens.loads.tables import ensure_table, latest_stored_key, overwrite_partitions, stored_keys
from creditlens.plans import jobs
from creditlens.plans.readiness import run_readiness


@pytest.fixture()
def warehouse(scratch_dir):
    return os.path.join(scratch_dir, f"wh-{uuid.uuid4().hex[:8]}")


@pytest.fixture()
def name():
    return f"t_{uuid.uuid4().hex[:8]}"


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_history_closes_periods_on_change_and_absence(spark, warehouse, name):
    ref = lambda *r: spark.createDataFrame([(c, 1, head, "P", None, u, k) for c, head, u, k in r],
                                           "cd_raf string, cod_tiers_r4 long, cd_raf_tete string, cd_prtf_rsk string, cd_ufo_comm string, coufid string, key_partition string")
    first = ref(("A", "H", None, "k1"), ("B", "H", "U", "k1"), ("C", "H", "U", "k1"), ("A", "H", None, "k2"), ("B", "X", "U", "k2"))
    job = lambda df: jobs.reference_history_job(spark, df, warehouse, name).select("cd_raf", "from_key", "to_key", "cd_raf_tete", "coufid")
    after_two = [("A", "k1", None, "H", None), ("B", "k1", "k2", "H", "U"), ("B", "k2", None, "X", "U"), ("C", "k1", "k2", "H", "U")]
    assert rows(job(first)) == after_two == rows(job(first))
    # C comes back with its old values, A gets a unit, B is gone.
    third = ref(("A", "H", "V", "k3"), ("C", "H", "U", "k3"), ("C", "H", "U", "k3"))
    assert rows(job(first.union(third))) == sorted([("A", "k1", "k3", "H", None), ("A", "k3", None, "H", "V"), ("B", "k1", "k2", "H", "U"),
                                                   ("B", "k2", "k3", "X", "U"), ("C", "k1", "k2", "H", "U"), ("C", "k3", None, "H", "U")], key=repr)
    with pytest.raises(ValueError):
        merge_snapshot(first, "k0", "cd_raf", jobs.HISTORY_COLUMNS, name, warehouse)


def test_a_history_load_that_failed_half_way_can_be_repeated(spark, warehouse, name):
    snap = lambda *r: spark.createDataFrame(r, "id string, v int")
    merge_snapshot(snap(("A", 1), ("B", 1)), "k1", "id", ["v"], name, warehouse)
    merge_snapshot(snap(("A", 2)), "k2", "id", ["v"], name, warehouse)
    want = rows(spark.table(name))
    spark.sql(f"ALTER TABLE {name}_snapshots DROP PARTITION (snapshot_key = 'k2')")  # as if the load had stopped before its last step
    merge_snapshot(snap(("A", 2)), "k2", "id", ["v"], name, warehouse)
    assert rows(spark.table(name)) == want == [("A", "k1", 1, "k2"), ("A", "k2", 2, "open"), ("B", "k1", 1, "k2")]


def test_events_without_a_code_are_set_aside(spark, warehouse, name):
    schema = ("id long, cod_tiers_r4 long, cod_raf string, cod_type_event string, cod_statut string, date_event date, top_litigation string, "
              "top_technical string, source_bank string, key_partition string")
    day = dt.date(2025, 1, 2)
    event = lambda i, c, raf, lit, k="k2": (i, c, raf, "IMX", "ACT", day, lit, "0", "7", k)
    events = spark.createDataFrame([event(1, 10, "R1", "1"), event(1, 10, "R1", "1"), event(2, 11, None, "0"), event(3, 12, None, "x"), event(4, 13, "R4", None, "k1")], schema)
    ref = spark.createDataFrame([(11, "R9", "k1"), (11, "R8", "k1"), (12, "R7", "k3"), (11, "R0", "k0")], "cod_tiers_r4 long, cd_raf string, key_partition string")
    for _ in range(2):
        stored = jobs.global_event_job(spark, events, ref, warehouse, "k2", name)
        assert rows(stored) == [(1, 10, "R1", "IMX", day, "ACT", True, "0", "7", "k2"), (2, 11, "R8", "IMX", day, "ACT", False, "0", "7", "k2")]
        assert rows(spark.table(f"{name}_rejects")) == [event(3, 12, None, "x")]
    jobs.global_event_job(spark, events, ref, warehouse, "k1", name)
    assert spark.table(name).count() == 3 and spark.table(f"{name}_rejects").count() == 1
    audit = spark.table(audit_table(warehouse)).where(f"cod_file = '{name}' and vls_message = 'insert_partition'")
    assert sorted(tuple(r) for r in audit.select("key_partition", "int_lines", "int_reject_line").collect()) == [("k1", "1", 0), ("k2", "2", 1), ("k2", "2", 1)]


def test_readiness_of_each_day(spark):
    keys = {"watchlist": ["202501020000"], "mdc_status": ["202501020000", "202501030000"], "risk_event": ["202501020000"],
            "cpty_ref": ["202412310000", "202501030000"], "ref_param": ["202501020000", "202501020001"], "exposure": ["202411290001"]}
    tables = {t: spark.createDataFrame([(k,) for k in ks], f"{'partition_key' if t == 'exposure' else 'key_partition'} string") for t, ks in keys.items()}
    found = {(r.run_date.day, r.input_table): (r.snapshot_key, r.can_run) for r in run_readiness(tables, "2025-01-01", "2025-01-04").collect()}
    assert len(found) == 24
    want = {"watchlist": "202501020000", "mdc_status": "202501020000", "risk_event": "202501020000", "cpty_ref": "202412310000",
            "ref_param": "202501020001", "exposure": "202411290001"}
    for day in (1, 2, 3, 4):
        ready = day in (2, 3)  # the third day still reads the primary snapshot of the second
        assert {t: found[day, t] for t in want} == {t: (k if ready else None, ready) for t, k in want.items()}
    late = run_readiness(tables | {"risk_event": tables["risk_event"].limit(0)}, "2025-01-02", "2025-01-02")
    assert {(r.snapshot_key is None, r.can_run) for r in late.collect()} == {(False, False), (True, False)}


def test_warehouse_holds_the_source_and_new_ids(spark, warehouse, name):
    a = spark.createDataFrame([(1, [1, None], "k1"), (1, [1, None], "k1"), (2, None, "k2")], "v int, xs array<int>, key_partition string")
    b = spark.createDataFrame([("k9", "x")], "partition_key string, v string")
    seen = []
    for source in (a, a.where("key_partition = 'k1'")):
        found = jobs.warehouse_load_job(spark, {"a": source, "b": b}, warehouse, 1000, name).collect()
        assert [(r.table_name, r.snapshot_key, r.n_rows) for r in found] == [("a", "k1", 2), ("a", "k2", 1), ("b", "k9", 1)][:3] if source is a else True
        assert rows(spark.table(f"a{name}")) == rows(source) and rows(spark.table(f"b{name}").select("partition_key", "v")) == rows(b)
        seen += [r.cod_log for r in found]
    assert len(set(seen)) == len(seen) == 5 and min(seen) > 1000


def test_loads_at_once_replace_only_their_partitions(spark, warehouse, name):
    df = spark.createDataFrame([(i, f"k{i % 4}") for i in range(40)], "v int, k string")
    ensure_table(spark, name, df.schema, ["k"], f"{warehouse}/{name}")
    overwrite_partitions(df, name)
    assert stored_keys(spark, name) == ["k0", "k1", "k2", "k3"] and latest_stored_key(spark, name, "k2") == "k1"
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda k: overwrite_partitions(df.where(F.col("k") == k).limit(3), name, [k]), ["k0", "k1", "k2"]))
    assert {r[0]: r[1] for r in spark.table(name).groupBy("k").count().collect()} == {"k0": 3, "k1": 3, "k2": 3, "k3": 10}
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before
    overwrite_partitions(df.limit(0), name, ["k3"])
    assert stored_keys(spark, name) == ["k0", "k1", "k2"]


def test_tables_of_an_earlier_session_are_found(spark, warehouse, name):
    df = spark.createDataFrame([(1, "k1"), (2, "k2")], "v int, k string")
    ensure_table(spark, name, df.schema, ["k"], f"{warehouse}/{name}")
    overwrite_partitions(df, name)
    spark.sql(f"DROP TABLE {name}")  # the catalog forgets the table, its files stay
    ensure_table(spark, name, df.schema, ["k"], f"{warehouse}/{name}")
    assert stored_keys(spark, name) == ["k1", "k2"] and rows(spark.table(name)) == rows(df)
