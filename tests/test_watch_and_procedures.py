"""The combined watch view and the procedure rules: properties that follow from their definitions, and small
made-up event histories with the expected procedure written by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from creditlens import runs
from creditlens.plans import procedures


def test_watch_view_covers_watched_and_status_only_counterparties(spark, sf_small):
    view = runs.watch_view(spark, sf_small)
    cur = runs.watch_current_previous(spark, sf_small).select("cod_tiers_r4")
    only = runs.status_only(spark, sf_small).select("cod_tiers_r4")
    ids = {r[0] for r in view.select("cod_tiers_r4").distinct().collect()}
    assert ids == {r[0] for r in cur.union(only).collect()}
    assert view.count() == view.distinct().count()
    flags = [c for c in view.columns if c.endswith("_flag")]
    for c in flags:
        assert view.where(~F.col(c).isin("Y", "N")).count() == 0, c
    p30 = {r[0] for r in runs.past_due_30(spark, sf_small).collect()}
    got30 = {r[0] for r in view.where(F.col("non_default_30D_past_due_flag") == "Y").select("cod_tiers_r4").collect()}
    assert got30 == p30


def _events(spark, rows):
    return spark.createDataFrame(
        [(i + 1, cpty, raf, code, st, d, "k") for i, (cpty, raf, code, st, d) in enumerate(rows)],
        "id bigint, cod_tiers_r4 bigint, cod_raf string, cod_type_event string, cod_statut string, date_event date, "
        "key_partition string")


def test_procedure_rules_by_hand(spark):
    d = dt.date
    # Made-up event histories, one counterparty per rule.
    ev = _events(spark, [
        (1, "R1", "LJ", "ACT", d(2025, 1, 1)),                                    # active liquidation -> LIQ
        (2, "R2", "DM01", "ACT", d(2024, 1, 1)), (2, "R2", "DT", "ACT", d(2025, 1, 1)),   # DM01 older -> LIQ
        (3, "R3", "DM01", "ACT", d(2025, 6, 1)), (3, "R3", "DT", "ACT", d(2025, 1, 1)),   # DM01 newer -> AMI
        (4, "R4", "IMX", "ACT", d(2025, 1, 1)),                                   # arrears only -> none
        (5, "R5", "LJ", "CLO", d(2025, 1, 1)), (5, "R5", "SA", "ACT", None),      # closed LJ, active SA -> AMI
        (6, "R6", "LJ", "ACT", d(2025, 1, 1)),                                    # no exposure row -> absent
    ])
    cpty = spark.createDataFrame([(i, f"R{i}", "k") for i in range(1, 7)],
                                 "cod_tiers_r4 bigint, cd_raf string, key_partition string")
    expo = spark.createDataFrame(
        [("CptyReport", "000", f"R{i}", "GLOBAL", "0D", 10.0, "e") for i in range(1, 6)],
        "flexible_key_name string, attribute_value_1 string, attribute_value_2 string, attribute_value_3 string, "
        "attribute_value_4 string, net_mnt double, partition_key string")
    got = {r[1]: r[2] for r in procedures.procedure_type(ev, expo, cpty, "k", "e").collect()}
    assert got == {"R1": "LIQ", "R2": "LIQ", "R3": "AMI", "R4": None, "R5": "AMI"}


def test_procedure_since_keeps_the_date_of_an_unchanged_type(spark):
    cur = spark.createDataFrame([(1, "A", "LIQ"), (2, "B", "AMI"), (3, "C", None), (4, "D", None)],
                                "cod_tiers_r4 bigint, cod_raf string, phasys_type string")
    prev = spark.createDataFrame([(1, "LIQ", dt.date(2025, 1, 1)), (2, "LIQ", dt.date(2025, 1, 1)),
                                  (3, None, dt.date(2025, 2, 1))],
                                 "cod_tiers_r4 bigint, phasys_type string, phasys_type_date date")
    got = {r[0]: r[3] for r in procedures.procedure_since(cur, prev, "202512310000").collect()}
    assert got == {1: dt.date(2025, 1, 1), 2: dt.date(2025, 12, 31), 3: dt.date(2025, 2, 1), 4: None}


def test_management_structure_values(spark, sf_small):
    ms = runs.management_structure(spark, sf_small)
    bad = ms.where((F.col("phasys_type").isNull() & F.col("dsc_entity_structure_type").isNotNull())
                   | ((F.col("phasys_type") == "AMI") & (F.col("dsc_entity_structure_type") != "AMI"))
                   | ((F.col("phasys_type") == "LIQ") & ~F.col("dsc_entity_structure_type").isin("CTX", "AMI")))
    assert bad.count() == 0
    assert ms.count() == runs.procedure_type(spark, sf_small).count()


def test_management_structure_and_entity_by_hand(spark):
    d = dt.date
    # Made-up event histories and unit codes, one counterparty per rule.
    ev = _events(spark, [
        (1, "R1", "LJ", "ACT", d(2025, 1, 1)), (2, "R2", "LJ", "ACT", d(2025, 1, 1)), (3, "R3", "LJ", "ACT", d(2025, 1, 1)),
        (4, "R4", "SA", "ACT", d(2025, 1, 1)), (5, "R5", "DN", "ACT", d(2025, 1, 1)),
        (6, "R6", "DT", "ACT", d(2025, 1, 1)), (6, "R6", "DM01", "ACT", d(2025, 6, 1)),
        (7, "R7", "IMX", "ACT", d(2025, 1, 1))])
    units = {1: "0019", 2: "0035", 3: "0001"}
    # The principal slot holds U1; only R6's relation model lacks that unit.
    cpty = spark.createDataFrame(
        [(i, f"R{i}", units.get(i, "0002"), ["X", "PIV"], ["U9", "U1"], ["U9"] if i == 6 else ["U1"], "M1", "k") for i in range(1, 8)],
        "cod_tiers_r4 bigint, cd_raf string, cd_ufo_comm string, ctrres array<string>, cosgst array<string>, model_ctrres array<string>, "
        "coufid string, key_partition string")
    labels = spark.createDataFrame([("UFO_LABEL", "M1", "Managing unit", "p"), ("OTHER", "M1", "Another", "p")],
                                   "cod_param string, cod_val string, cod_val_2 string, key_partition string")
    expo = spark.createDataFrame(
        [("CptyReport", "000", f"R{i}", "GLOBAL", "0D", 10.0, "e") for i in range(1, 8)],
        "flexible_key_name string, attribute_value_1 string, attribute_value_2 string, attribute_value_3 string, "
        "attribute_value_4 string, net_mnt double, partition_key string")
    tables = (ev, cpty, labels, expo, "k", "p", "e")
    assert {r[1]: tuple(r)[2:] for r in procedures.management_structure(*tables).collect()} == {
        "R1": ("LIQ", "CTX", "M1", "Managing unit"), "R2": ("LIQ", "CTX", "LRG", "Legal Restructuring Group"),
        "R3": ("LIQ", "AMI", "CIB", "BUSINESS"), "R4": ("AMI", "AMI", "M1", "Managing unit"),
        "R5": ("AMI", "AMI", "CIB", "BUSINESS"), "R6": ("AMI", "AMI", None, None), "R7": (None, None, None, None)}
    assert {r[1]: r[3] for r in procedures.management_entity_v1(*tables).collect()} == {
        "R1": "DRAS", "R2": "LRG", "R3": "CIB_Business", "R4": "DRAS_ Restructuring", "R5": "CIB_Business",
        "R6": "DRAS_ Restructuring", "R7": "CIB_Business"}
