"""Which snapshots a run would read on each day, and whether it could run."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.calendar import key_to_date
from creditlens.operators.asof import with_latest
from creditlens.sources.tables import key_col

# How a run chooses the snapshot of an input: the primary input's of the run day or the day before, secondary inputs' of
# exactly that day, and as-of inputs' latest one by that day.
PRIMARY, SECONDARY, AS_OF = "P", "S", "A"
WATCH_INPUTS = {"watchlist": PRIMARY, "mdc_status": SECONDARY, "risk_event": SECONDARY, "cpty_ref": AS_OF, "ref_param": AS_OF,
                "exposure": AS_OF}


def run_readiness(tables: dict[str, DataFrame], first: str | _dt.date = "2025-11-28", last: str | _dt.date = "2026-01-05",
                  kinds: dict[str, str] = WATCH_INPUTS) -> DataFrame:
    """Per day from ``first`` to ``last`` and input table: the snapshot key a run of that day reads (null if none), and
    ``can_run``, true if all inputs have one.  ``kinds`` names one primary input; without its snapshot there is none."""
    keys = None
    for name in kinds:
        key = key_col(tables[name])
        own = tables[name].groupBy(key_to_date(key).alias("day")).agg(F.max(key).alias("snapshot_key")).withColumn("input_table", F.lit(name))
        keys = own if keys is None else keys.unionByName(own)
    primary = next(t for t, kind in kinds.items() if kind == PRIMARY)
    spark = tables[primary].sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("run_date"))
    runs = with_latest(days.select("run_date", F.col("run_date").alias("day"), F.lit(primary).alias("input_table")), keys, "input_table", "day", "snapshot_key")
    runs = runs.select("run_date", F.when(F.datediff("run_date", "snapshot_key_day") <= 1, F.col("snapshot_key_day")).alias("day"))
    inputs = F.array(*[F.struct(F.lit(t).alias("input_table"), F.lit(kind).alias("kind")) for t, kind in kinds.items()])
    asked = runs.select("run_date", "day", F.inline(inputs))
    found = with_latest(asked, keys, "input_table", "day", "snapshot_key")
    key = F.when((F.col("kind") == AS_OF) | (F.col("snapshot_key_day") == F.col("day")), F.col("snapshot_key"))
    all_inputs = Window.partitionBy("run_date")
    return (found.withColumn("snapshot_key", key)
            .select("run_date", "input_table", "kind", "snapshot_key", (F.count("snapshot_key").over(all_inputs) == len(kinds)).alias("can_run")))


RUN_READINESS_SQL = """
WITH k AS (
  SELECT 'watchlist' AS t, 'P' AS kind, key_partition AS k FROM watchlist UNION SELECT 'mdc_status', 'S', key_partition FROM mdc_status
  UNION SELECT 'risk_event', 'S', key_partition FROM risk_event UNION SELECT 'cpty_ref', 'A', key_partition FROM cpty_ref
  UNION SELECT 'ref_param', 'A', key_partition FROM ref_param UNION SELECT 'exposure', 'A', partition_key FROM exposure),
s AS (SELECT t, kind, k, strptime(k[:8], '%Y%m%d')::DATE AS d FROM k),
r AS (SELECT x::DATE AS run_date, (SELECT max(d) FROM s WHERE t = 'watchlist' AND d IN (x::DATE, x::DATE - 1)) AS p
      FROM generate_series(DATE '2025-11-28', DATE '2026-01-05', INTERVAL 1 DAY) g(x)),
f AS (SELECT run_date, i.t, i.kind, (SELECT max(k) FROM s WHERE s.t = i.t AND (d = p OR i.kind = 'A' AND d < p)) AS k
      FROM r, (SELECT DISTINCT t, kind FROM s) i)
SELECT *, count(k) OVER (PARTITION BY run_date) = 6 FROM f
"""
