"""Credit events: per-counterparty event summaries, snapshot-to-snapshot changes and approximate counts.

Every summary is one ``groupBy`` with conditional aggregates (``max(when ...)``, ``count_if``, ``min(struct)``),
so the event table is scanned once and a very active counterparty costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.rules import plain_number, yn
from creditlens.sources.tables import snapshot, snapshots

# Event codes opening a safeguard / receivership procedure (exact case).
SAFEGUARD_CODES = ["SA", "S2", "SG", "RJ", "PC1"]

# Bank numbers of the group's own banks.
OWN_BANKS = [30007, 11470, 18919]

# Relative standard error target of the distinct-count sketch: 2^14 registers, about 0.8 %.
SKETCH_LG_K = 14


def event_first_active(risk_event: DataFrame, key: str = "202512310000",
                       codes: Sequence[str] = tuple(SAFEGUARD_CODES)) -> DataFrame:
    """First (lowest id) active event among ``codes`` per counterparty."""
    e = snapshot(risk_event, key).where((F.col("cod_statut") == "ACT") & F.col("cod_type_event").isin(*codes))
    first = e.groupBy("cod_tiers_r4").agg(F.min(F.struct("id", "cod_type_event", "date_event")).alias("f"))
    return first.select("cod_tiers_r4", F.col("f.id").alias("first_id"),
                        F.col("f.cod_type_event").alias("first_code"), F.col("f.date_event").alias("first_date"))


def event_last_dates(risk_event: DataFrame, key: str = "202512310000") -> DataFrame:
    """Last DM01 date, last DT/DN date, active LJ presence, and 'liquidation by dates' per counterparty."""
    code = F.col("cod_type_event")
    e = snapshot(risk_event, key)
    g = e.groupBy("cod_tiers_r4").agg(
        F.max(F.when(code == "DM01", F.col("date_event"))).alias("last_dm01"),
        F.max(F.when(code.isin("DT", "DN"), F.col("date_event"))).alias("last_dtdn"),
        F.coalesce(F.bool_or((code == "LJ") & (F.col("cod_statut") == "ACT")), F.lit(False)).alias("has_active_lj"))
    return g.withColumn("liq_by_dates", F.coalesce(F.col("last_dm01") < F.col("last_dtdn"), F.lit(False)))


def event_snapshot_changes(risk_event: DataFrame, before_key: str = "202512300000",
                           after_key: str = "202512310000") -> DataFrame:
    """Events new at ``after_key``, gone since ``before_key``, or with a changed status (null-safe compare)."""
    k = F.col("key_partition")
    side = F.struct(F.col("cod_statut").alias("statut"), "date_event")
    g = (snapshots(risk_event, [before_key, after_key]).groupBy("id")
         .agg(F.max(F.when(k == before_key, side)).alias("a"), F.max(F.when(k == after_key, side)).alias("b")))
    change = (F.when(F.col("a").isNull(), "new").when(F.col("b").isNull(), "gone")
              .when(~F.col("a.statut").eqNullSafe(F.col("b.statut")), "status"))
    return (g.withColumn("change", change).where(F.col("change").isNotNull())
            .select("id", "change", F.col("a.statut").alias("statut_before"), F.col("b.statut").alias("statut_after"),
                    F.when(F.col("b").isNotNull(), F.col("b.date_event")).otherwise(F.col("a.date_event"))
                    .alias("date_event")))


def event_flags(risk_event: DataFrame, key: str = "202512310000", own_banks: Sequence[int] = tuple(OWN_BANKS)
                ) -> DataFrame:
    """Active significant-arrears, past-due and forbearance flags per counterparty code, own vs other banks."""
    e = snapshot(risk_event, key).where(F.col("cod_raf").isNotNull())
    active = F.col("cod_statut") == "ACT"
    code = F.col("cod_type_event")
    bank = plain_number("source_bank")
    own = bank.isin(*[float(b) for b in own_banks])
    other = bank.isNotNull() & ~own
    past_due = code.isin("IMX", "DAX")
    forb = code == "F"

    def any_(cond):
        return F.coalesce(F.bool_or(active & cond), F.lit(False))

    g = e.groupBy("cod_raf").agg(
        any_(code.startswith("AR")).alias("a"), any_(past_due & own).alias("b"), any_(past_due & other).alias("c"),
        any_(forb & own).alias("d"), any_(forb & other).alias("e"))
    return g.select("cod_raf", yn(F.col("a")).alias("significant_arrears_flag"),
                    yn(F.col("b")).alias("ntx_sub_past_due_flag"), yn(F.col("c")).alias("other_sub_past_due_flag"),
                    yn(F.col("d")).alias("ntx_sub_forbearance_flag"), yn(F.col("e")).alias("other_forbearance_flag"))


def event_counterparties_approx(risk_event: DataFrame, key: str = "202512310000", lg_k: int = SKETCH_LG_K
                                ) -> DataFrame:
    """Approximate distinct counterparties per event type with a mergeable HLL sketch.

    The sketch keeps exact hash lists for small groups, so small counts come out exact; large ones within about
    four standard errors of 0.8 % at the default size.  Partial sketches merge on the reduce side, so the cost per
    group does not depend on how many rows it holds.
    """
    e = snapshot(risk_event, key)
    return (e.groupBy("cod_type_event")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("cod_tiers_r4", lg_k)).alias("n_cpty")))


# Independent statements in plain SQL (default keys), used by the tests as oracles.
EVENT_FIRST_ACTIVE_SQL = """
WITH e AS (SELECT DISTINCT id, cod_tiers_r4, cod_type_event, date_event FROM risk_event
           WHERE key_partition = '202512310000' AND cod_statut = 'ACT'
             AND cod_type_event IN ('SA', 'S2', 'SG', 'RJ', 'PC1'))
SELECT cod_tiers_r4, id AS first_id, cod_type_event AS first_code, date_event AS first_date FROM e
QUALIFY row_number() OVER (PARTITION BY cod_tiers_r4 ORDER BY id) = 1
"""

EVENT_LAST_DATES_SQL = """
WITH g AS (
  SELECT cod_tiers_r4,
         max(CASE WHEN cod_type_event = 'DM01' THEN date_event END) AS last_dm01,
         max(CASE WHEN cod_type_event IN ('DT', 'DN') THEN date_event END) AS last_dtdn,
         coalesce(bool_or(cod_type_event = 'LJ' AND cod_statut = 'ACT'), false) AS has_active_lj
  FROM risk_event WHERE key_partition = '202512310000' GROUP BY cod_tiers_r4)
SELECT *, coalesce(last_dm01 < last_dtdn, false) AS liq_by_dates FROM g
"""

EVENT_SNAPSHOT_CHANGES_SQL = """
WITH a AS (SELECT DISTINCT id, cod_statut, date_event FROM risk_event WHERE key_partition = '202512300000'),
b AS (SELECT DISTINCT id, cod_statut, date_event FROM risk_event WHERE key_partition = '202512310000')
SELECT coalesce(a.id, b.id) AS id,
       CASE WHEN a.id IS NULL THEN 'new' WHEN b.id IS NULL THEN 'gone' ELSE 'status' END AS change,
       a.cod_statut AS statut_before, b.cod_statut AS statut_after,
       CASE WHEN b.id IS NOT NULL THEN b.date_event ELSE a.date_event END AS date_event
FROM a FULL OUTER JOIN b ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL OR a.cod_statut IS DISTINCT FROM b.cod_statut
"""

EVENT_FLAGS_SQL = """
WITH e AS (SELECT *, TRY_CAST(source_bank AS DOUBLE) AS bank, cod_statut = 'ACT' AS act FROM risk_event
           WHERE key_partition = '202512310000' AND cod_raf IS NOT NULL),
g AS (
  SELECT cod_raf,
         bool_or(act AND starts_with(cod_type_event, 'AR')) AS a,
         bool_or(act AND cod_type_event IN ('IMX', 'DAX') AND bank IN (30007, 11470, 18919)) AS b,
         bool_or(act AND cod_type_event IN ('IMX', 'DAX') AND bank NOT IN (30007, 11470, 18919)) AS c,
         bool_or(act AND cod_type_event = 'F' AND bank IN (30007, 11470, 18919)) AS d,
         bool_or(act AND cod_type_event = 'F' AND bank NOT IN (30007, 11470, 18919)) AS e
  FROM e GROUP BY cod_raf)
SELECT cod_raf,
       CASE WHEN a THEN 'Y' ELSE 'N' END AS significant_arrears_flag,
       CASE WHEN b THEN 'Y' ELSE 'N' END AS ntx_sub_past_due_flag,
       CASE WHEN c THEN 'Y' ELSE 'N' END AS other_sub_past_due_flag,
       CASE WHEN d THEN 'Y' ELSE 'N' END AS ntx_sub_forbearance_flag,
       CASE WHEN e THEN 'Y' ELSE 'N' END AS other_forbearance_flag
FROM g
"""
