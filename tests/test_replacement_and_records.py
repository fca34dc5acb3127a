"""Reruns replace what they stored before, exports are lossless, streams read folders, and watch rows take each field
from the right status record."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from creditlens import runs
from creditlens.loads.audit import AuditTrail, audit_table
from creditlens.loads.drift import reconcile_load
from creditlens.loads.tables import export_csv, read_csv_export
from creditlens.plans import jobs, watch
from creditlens.sources.tables import read_table


@pytest.mark.parametrize("staged", [False, True])
def test_a_rerun_without_rows_leaves_none(spark, scratch_dir, staged):
    name = f"rerun_{uuid.uuid4().hex[:8]}"
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id int, key_partition string")
    load = lambda df, keys: jobs.load(spark, df, warehouse=f"{scratch_dir}/{name}", table=name, key_col="key_partition", job="j", keys=keys, staged=staged)
    assert load(rows, ["a", "b"]).count() == 3
    assert load(rows.where("id > 5"), ["a"]).count() == 0
    assert [tuple(r) for r in spark.table(name).collect()] == [(3, "b")]
    events = [r.vls_message for r in spark.table(audit_table(f"{scratch_dir}/{name}")).where(f"cod_file = '{name}'").collect()]
    assert events.count("Consistency Control OK") == 2 and "Consistency Control KO" not in events


def test_missing_rows_are_recorded(spark, scratch_dir):
    name = f"short_{uuid.uuid4().hex[:8]}"
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id int, key_partition string")
    jobs.load(spark, rows, warehouse=f"{scratch_dir}/{name}", table=name, key_col="key_partition", job="j", keys=["a", "b"], staged=False)
    audit = AuditTrail(spark, f"{scratch_dir}/{name}", "count_check")
    found = reconcile_load(spark, name, "key_partition", {"a": 3, "b": 1, "c": 1}, audit)
    assert [tuple(r) for r in found.collect()] == [
        ("a", 3, 2, "Consistency Control KO"), ("b", 1, 1, "Consistency Control OK"), ("c", 1, 0, "Consistency Control KO")]
    events = spark.table(audit_table(f"{scratch_dir}/{name}")).where("cod_job = 'count_check'")
    assert sorted(r.vls_message for r in events.collect()) == ["Consistency Control KO"] * 2 + ["Consistency Control OK"]


def test_csv_export_is_lossless(spark, scratch_dir):
    at = dt.datetime(2025, 12, 31, 1, 2, 3, 456789)
    rows = [(1, " pad ", at), (2, "", None), (3, None, at), (4, 'a "quoted"; text\\', at), (5, "two\nlines\r\nand a half", at), (6, '\\"', at), (7, "\t", at)]
    df = spark.createDataFrame(rows, "id int, text string, at timestamp_ntz")
    path = os.path.join(scratch_dir, f"export-{uuid.uuid4().hex}")
    export_csv(df, path)
    assert sorted(tuple(r) for r in read_csv_export(spark, path, df.schema).collect()) == rows


def test_stream_reads_a_folder_and_its_new_rows(spark, sf_tiny, scratch_dir):
    events, root = read_table(spark, sf_tiny, "risk_event"), os.path.join(scratch_dir, f"events-{uuid.uuid4().hex}")
    first, last = sorted(r[0] for r in events.select("key_partition").distinct().collect())
    ids = lambda df: sorted(r.id for r in df.collect())
    for key in (first, last):
        events.where(f"key_partition = '{key}'").repartition(3).write.mode("append").parquet(f"{root}/risk_event.parquet")
        stored = spark.read.parquet(f"{root}/risk_event.parquet")
        assert ids(runs.event_state_stream(spark, root)) == ids(stored.select("id").distinct())
    assert ids(runs.event_state_stream(spark, sf_tiny)) == ids(events.select("id").distinct())
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        runs.event_state_stream(spark, f"{root}/missing")


def test_watch_rows_take_each_field_from_the_right_record(spark, sf_tiny):
    key = "202512310000"
    tables = {t: read_table(spark, sf_tiny, t).limit(0) for t in ("watchlist", "mdc_status", "risk_event", "cpty_ref")}

    def rows(table, *records):
        names = tables[table].columns
        return spark.createDataFrame([tuple((r | {"key_partition": key}).get(c) for c in names) for r in records], tables[table].schema)

    def status(id_, counterparty, bank, amount, day):
        return {"id": id_, "cod_tiers_r4": counterparty, "bank_code": bank, "status": f"S{id_}", "status_update_date": dt.date(2025, 1, day),
                "last_update_date": dt.datetime(2025, 1, day), "top_forb": str(int(id_ % 2 == 0)), "entity_total_arrears_amount": amount,
                "consolidated_total_arrears_amount": 3 * amount, "consolidated_total_commitment": 10 * amount, "commitment_date": dt.date(2024, 1, day),
                "significant_arrears_step": f"step{id_}"}

    watched = rows("watchlist", {"id": 1, "cod_tiers_r4": 7, "wl_level": 1, "mdc_bank_code": "1"})
    records = rows("mdc_status", status(10, 7, "1", 1.0, 5), status(11, 7, "2", 100.0, 4), status(20, 8, "1", 2.0, 9), status(21, 8, "2", 200.0, 8))
    view = watch.watch_view(watched, records, tables["risk_event"], tables["cpty_ref"], key)
    got = {r.cod_tiers_r4: (r.flag_forbearance, r.consolidated_total_arrears_amount, r.consolidated_total_commitment, r.commitment_date.day,
                            r.imx_total_amount, r.dax_total_amount, r.significant_arrears_type) for r in view.collect()}
    assert got == {7: ("N", 300.0, 1000.0, 4, 1.0, 2.0, "step10"), 8: ("N", 600.0, 2000.0, 8, 2.0, 4.0, "step20")}
