"""The event-state stream: the result equals the latest row per event id whatever the arrival order, and a
restart from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from creditlens import runs
from creditlens.sources.tables import read_table
from creditlens.streaming.event_state import EVENT_STATE_SQL as LATEST_SQL
from creditlens.streaming.event_state import STATE_COLUMNS, event_state
from oracle import assert_same_rows, spark_rows


def test_stream_over_the_table(spark, sf_small):
    assert_same_rows(runs.event_state_stream(spark, sf_small), sf_small, LATEST_SQL)


def test_arrival_order_and_restart(spark, sf_small, scratch_dir):
    ev = read_table(spark, sf_small, "risk_event")
    keys = sorted(r[0] for r in ev.select("key_partition").distinct().collect())
    src = os.path.join(scratch_dir, f"arrivals-{uuid.uuid4().hex[:8]}")
    work = os.path.join(scratch_dir, f"state-{uuid.uuid4().hex[:8]}")
    os.makedirs(src)
    # The later snapshot arrives first; the earlier one only after a stop and restart.
    for i, k in enumerate(reversed(keys)):
        part = ev.where(F.col("key_partition") == k)
        tmp = os.path.join(scratch_dir, f"stage-{uuid.uuid4().hex[:8]}")
        part.coalesce(1).write.parquet(tmp)
        f = [x for x in os.listdir(tmp) if x.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, f), os.path.join(src, f"arrival-{i}.parquet"))
        out = event_state(spark, src, ev.schema, work, max_files_per_trigger=1)
    assert_same_rows(out, sf_small, LATEST_SQL)
    before = sorted(spark_rows(out), key=repr)
    again = event_state(spark, src, ev.schema, work)
    assert sorted(spark_rows(again), key=repr) == before
    assert again.columns == STATE_COLUMNS
