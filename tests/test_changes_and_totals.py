"""Content comparison, the change feed, month-to-date breaches and the trigger stream on small made-up snapshots."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from creditlens import runs
from creditlens.operators.comparison import changes, differing_buckets
from creditlens.plans import jobs
from creditlens.sources.tables import read_table
from oracle import assert_same_rows, duck_rows


@pytest.fixture()
def warehouse(scratch_dir):
    return os.path.join(scratch_dir, f"wh-{uuid.uuid4().hex[:8]}")


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_one_changed_value_is_reported_with_its_key(spark):
    schema = "id long, a string, b double, xs array<string>"
    before = spark.createDataFrame([(i, f"v{i}", i / 7, ["x", None]) for i in range(500)] + [(None, "n", None, None)], schema)
    shuffled = before.repartition(7).select("xs", "id", "b", "a")
    assert differing_buckets(before, shuffled, ["id"]).isEmpty()
    assert not differing_buckets(before, before.union(before.where("id = 3")), ["id"]).isEmpty()  # one row more often
    after = spark.createDataFrame([(i, "other" if i == 77 else f"v{i}", i / 7, [None, "x"] if i == 78 else ["x", None]) for i in range(500)] + [(None, None, 1.0, None)], schema)
    assert rows(changes(before, after, ["id"])) == sorted([(77, "changed", ["a"]), (78, "changed", ["xs"]), (None, "changed", ["a", "b"])], key=repr)


def test_change_feed(spark, warehouse, sf_tiny):
    cases = lambda *r: spark.createDataFrame(r, "di_ndema long, c_id long, v string, key_partition string")
    table = cases((1, 5, "a", "202512300000"), (1, 6, "a", "202512300000"), (2, None, "a", "202512300000"), (1, 5, "b", "202512310000"), (1, 5, "b", "202512310000"),
                  (2, None, "a", "202512310000"), (3, None, "a", "202512310000"), (9, 9, "z", "202512310001"), (9, 9, "z", "202601010000"))
    run = lambda day: rows(jobs.snapshot_delta_job(spark, {"waiver_case": table}, warehouse, day, f"d_{name}").select("record_id", "change", "key_before", "changed_columns"))
    name = uuid.uuid4().hex[:8]
    k = "202512300000"
    assert run("251231") == [("1/5", "changed", k, ["v"]), ("1/6", "gone", k, []), ("3/", "new", k, [])] == run("251231")
    assert run("251230") == [("1/5", "new", None, []), ("1/6", "new", None, []), ("2/", "new", None, [])]
    found = runs.snapshot_delta_job(spark, sf_tiny).where("change != 'changed'").select("table_name", "record_id", "change")
    assert rows(found) == sorted(duck_rows(sf_tiny, jobs.SNAPSHOT_DELTA_NEW_AND_GONE_SQL), key=repr)


def test_breaches_add_up_over_the_month(spark, warehouse):
    name = f"b_{uuid.uuid4().hex[:8]}"
    table = lambda *r: spark.createDataFrame(r, "cod_raf string, code_indicator string, is_overage double, partition_key string")
    first = [("A", "i", 1.0, "202511280000"), ("A", "i", 1.0, "202512010000"), ("A", "i", 1.0, "202512010000"), ("A", "j", None, "202512010000"), ("B", "i", 0.0, "202512010000")]
    later = [("B", "i", 1.0, "202512020000"), ("A", "j", 1.0, "202512030000"), ("A", "k", 0.0, "202512030000"), ("A", "z", 1.0, "202512030001")]
    job = lambda r: rows(jobs.breach_month_to_date_job(spark, table(*r), warehouse, name))
    want = [("A", "202511280000", 1, 1, 1), ("A", "202512010000", 1, 1, 1), ("B", "202512010000", 0, 0, 0)]
    assert job(first) == sorted(want, key=repr) == job(first)
    # Stored days aren't read again: the new snapshots alone give the same totals.
    want += [("B", "202512020000", 1, 1, 1), ("A", "202512030000", 1, 2, 2)]
    assert job(later) == sorted(want, key=repr)
    with pytest.raises(ValueError):
        job([("A", "i", 1.0, "202510010000")])


def test_breaches_match_sql(spark, sf_tiny, odd_dir):
    for folder in (sf_tiny, odd_dir):
        assert_same_rows(runs.breach_month_to_date_job(spark, folder), folder, jobs.BREACH_MONTH_TO_DATE_JOB_SQL)
