"""Column functions and generic operators on small frames built here, with odd rows (nulls, ties, repeats)."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from creditlens.functions import calendar as cal
from creditlens.functions import rules
from creditlens.operators import snapshots as snap
from creditlens.operators.latest import asc, desc, keep_max, latest_by_id, top_one, top_ranked
from creditlens.sources import tables as source_tables

D = dt.date


def _one(spark, expr, schema="d date", row=(None,)):
    return spark.createDataFrame([row], schema).select(expr.alias("x")).first()[0]


@pytest.mark.parametrize("day,prev", [(D(2025, 12, 29), D(2025, 12, 26)),   # Monday -> Friday
                                      (D(2025, 12, 30), D(2025, 12, 29)),   # Tuesday
                                      (D(2025, 12, 28), D(2025, 12, 26)),   # Sunday -> Friday
                                      (D(2025, 12, 27), D(2025, 12, 26))])  # Saturday
def test_prev_business_day(spark, day, prev):
    assert _one(spark, cal.prev_business_day("d"), row=(day,)) == prev


def test_calendar_helpers(spark):
    assert _one(spark, cal.roll_back_weekend("d"), row=(D(2025, 11, 30),)) == D(2025, 11, 28)
    assert _one(spark, cal.roll_back_weekend("d"), row=(D(2025, 11, 29),)) == D(2025, 11, 28)
    assert _one(spark, cal.roll_back_weekend("d"), row=(D(2025, 11, 27),)) == D(2025, 11, 27)
    assert _one(spark, cal.week_friday("d"), row=(D(2025, 12, 31),)) == D(2025, 12, 26)
    assert _one(spark, cal.week_friday("d"), row=(D(2025, 12, 27),)) == D(2025, 12, 27)
    assert _one(spark, cal.month_end_back("d", 2), row=(D(2025, 12, 31),)) == D(2025, 10, 31)
    assert _one(spark, cal.last_work_day("d"), row=(D(2025, 8, 5),)) == D(2025, 8, 29)
    assert _one(spark, cal.year_ago_key("k"), "k string", ("202402290000",)) == "202302280000"
    assert _one(spark, cal.year_ago_key("k"), "k string", ("202512310000",)) == "202412310000"
    assert _one(spark, cal.run_key("s"), "s string", ("251231",)) == "202512310000"
    assert _one(spark, cal.key_to_date("k"), "k string", ("202512310001",)) == D(2025, 12, 31)
    assert _one(spark, cal.since_key(F.lit(D(2025, 12, 31)), 7)) == "20251224"
    assert cal.month_end_keys("2025-12-31") == ("202511280000", "202511280001")
    assert cal.composite_key("202512") == "202512310001"


def test_rule_expressions(spark):
    df = spark.createDataFrame([("1",), ("0.0",), ("true",), ("FALSE",), ("N",), (None,), (" 1",), ("yes",), ("1d",), ("0f",), ("NaN",), ("1.0e0",)],
                               "v string")
    got = [r[0] for r in df.select(rules.yn_flag("v")).collect()]
    assert got == ["Y", "N", "Y", "N", None, None, None, None, None, None, None, "Y"]
    b = spark.createDataFrame([(7,), (8,), (10,), (11,), (None,)], "r int").select(
        rules.band("r", [7, 10], [1, 2, 3])).collect()
    assert [r[0] for r in b] == [1, 2, 2, 3, None]
    s = spark.createDataFrame([(["SEC", "PIV", "PIV"], ["U1", "U2", "U3"], "U9", ["U9"])],
                              "r array<string>, v array<string>, c string, m array<string>")
    row = s.select(rules.slot_pick("r", "v", "PIV"), rules.slot_pick("r", "v", "AUX"), rules.in_any("c", "m")).first()
    assert tuple(row) == ("U2", None, True)
    short = spark.createDataFrame([(["PIV"], [])], "r array<string>, v array<string>")
    assert short.select(rules.slot_pick("r", "v", "PIV")).first()[0] is None


def test_top_ranked_ties_nulls_and_methods(spark):
    # Made-up rows: ties at the top, nulls in the first key, a repeated row.
    rows = [("a", 3, 1), ("a", 3, 1), ("a", 3, 2), ("a", None, 9), ("b", None, 1), ("b", None, 2), ("c", 1, None)]
    df = spark.createDataFrame(rows, "k string, x int, y int")
    order = [desc("x"), asc("y", nulls_first=True)]
    for method in ("aggregate", "window"):
        got = sorted(tuple(r) for r in top_ranked(df, ["k"], order, method=method).collect())
        assert got == [("a", 3, 1), ("a", 3, 1), ("b", None, 1), ("c", 1, None)], method
    one = sorted(tuple(r) for r in top_one(df, ["k"], [desc("x"), desc("y")]).collect())
    assert one == [("a", 3, 2), ("b", None, 2), ("c", 1, None)]
    assert sorted(tuple(r) for r in keep_max(df, ["k"], "x").collect()) == [
        ("a", 3, 1), ("a", 3, 1), ("a", 3, 2), ("c", 1, None)]
    ids = spark.createDataFrame([(1, 10, None), (1, 11, "x"), (2, 5, None)], "k int, id int, e string")
    assert sorted(tuple(r) for r in latest_by_id(ids, ["k"], "id", F.col("e").isNull()).collect()) == [
        (1, 10, None), (2, 5, None)]


def test_snapshot_resolvers(spark):
    keys = ["202512290000", "202512300000", "202512310000", "202511280001"]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "kp string, v int")
    assert snap.latest_key_below(df, "kp", "202512300000") == "202512290000"
    assert [r[0] for r in snap.last_n_keys(df, "kp", "202512300000", 2).collect()] == ["202512300000",
                                                                                      "202512290000"]


def test_snapshot_read_pushes_the_key_filter_and_prunes_columns(spark, sf_small):
    df = source_tables.snapshot(source_tables.read_table(spark, sf_small, "fin_statement"), "202512300000").select(
        "cod_raf", "num_fiche")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    plan = buf.getvalue()
    assert "EqualTo(key_partition,202512300000)" in plan
    read_schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert read_schema == "struct<cod_raf:string,num_fiche:bigint,key_partition:string>"
