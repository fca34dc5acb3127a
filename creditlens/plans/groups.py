"""Groups of counterparties in default: doubtful flag and default representative of each group.

The base is the month's daily counterparty snapshot ``B`` (last weekday of the month before the run).  Every
counterparty carries its group head (``cd_raf_tete``), its current watch level and its default entry date.
Per group:

* ``flg_ctp_douteux`` -- 1 when the highest watch level of the group is 3, else 0;
* the default representative -- the only level-3 member when there is one; when several members are at level 3,
  the one with the highest exposure, then the earliest default date, then the highest code.  If the group's
  earliest level-3 default falls before a cut date, exposure is read on the month-end snapshot ``E``; otherwise
  on the month-end snapshot of that earliest default date.

All group statistics come out of one aggregation per group (partial aggregation on the map side, so a group
holding a large share of the rows costs one partial row per task), and the representative is picked with an
aggregation as well, never with a window over a whole group.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.calendar import key_to_date, month_end_keys
from creditlens.operators.latest import asc, desc, top_one
from creditlens.operators.lineage import cut_lineage
from creditlens.plans.watch import watch_rows
from creditlens.sources.tables import snapshot

# Exposure rows that carry a counterparty's global amount.
GLOBAL_EXPOSURE = {"flexible_key_name": "CptyReport", "attribute_value_1": "000", "attribute_value_3": "GLOBAL",
                   "attribute_value_4": "0D"}

# Default dates before this day weigh exposure on the month-end snapshot of the run.
DEFAULT_CUT = _dt.date(2020, 12, 31)

REPRESENTATIVE_COLUMNS = ["cod_raf", "id_group", "cod_raf_default", "wl_level", "dt_default", "flg_ctp_douteux",
                          "reporting_date"]


def exposure_global(exposure: DataFrame) -> DataFrame:
    """Global exposure amount per counterparty and month-end key; distinct (code, key, amount) rows."""
    cond = F.lit(True)
    for c, v in GLOBAL_EXPOSURE.items():
        cond = cond & (F.col(c) == v)
    return (exposure.where(cond)
            .select(F.col("attribute_value_2").alias("cod_raf"), "partition_key",
                    F.col("net_mnt").alias("mt_expo_global"))
            .distinct())


def group_members(cpty_ref: DataFrame, watchlist: DataFrame, base_key: str = "202511280000") -> DataFrame:
    """Counterparties of the base snapshot with group head, current watch level and default entry date."""
    cur = watch_rows(watchlist, base_key).select(
        F.col("cod_tiers_r4").alias("w_id"), F.col("cur.wl_level").alias("wl_level"),
        F.col("cur.mdc_default_entry_date").alias("dt_default"))
    c = snapshot(cpty_ref, base_key)
    return (c.join(cur, c["cod_tiers_r4"] == cur["w_id"], "left")
            .select(F.col("cd_raf").alias("cod_raf"), F.col("cd_raf_tete").alias("id_group"), "wl_level",
                    "dt_default", F.lit(base_key).alias("key_partition")))


def group_stats(members: DataFrame) -> DataFrame:
    """One row per non-null group: size, level-3 count, highest level, earliest level-3 default, and the level-3
    member (code, date) -- meaningful when it is the only one."""
    lv3 = F.col("wl_level") == 3
    return (members.where(F.col("id_group").isNotNull())
            .groupBy("id_group")
            .agg(F.count(F.lit(1)).alias("n_members"),
                 F.count_if(lv3).alias("n_level3"),
                 F.max("wl_level").alias("max_level"),
                 F.min(F.when(lv3, F.col("dt_default"))).alias("min_default"),
                 F.max(F.when(lv3, F.struct("cod_raf", "dt_default"))).alias("one3")))


def with_group_stats(members: DataFrame, stats: DataFrame) -> DataFrame:
    """Members with their group's statistics and doubtful flag (one join on the group key)."""
    s = stats.withColumnRenamed("id_group", "g_id")
    return (members.join(s, members["id_group"] == s["g_id"], "left").drop("g_id")
            .withColumn("flg_ctp_douteux",
                        F.when(F.col("id_group").isNotNull(), F.when(F.col("max_level") == 3, 1).otherwise(0))))


def group_doubtful(cpty_ref: DataFrame, watchlist: DataFrame, base_key: str = "202511280000") -> DataFrame:
    """Every member flagged 1 when its group's highest watch level is 3, else 0; null without a group."""
    m = group_members(cpty_ref, watchlist, base_key)
    return with_group_stats(m, group_stats(m)).select("cod_raf", "id_group", "wl_level", "flg_ctp_douteux")


def group_sizes(cpty_ref: DataFrame, watchlist: DataFrame, base_key: str = "202511280000") -> DataFrame:
    """Groups by size class ('single' / 'many') with the number of level-3 members."""
    s = group_stats(group_members(cpty_ref, watchlist, base_key))
    return s.select("id_group", "n_members", "n_level3",
                    F.when(F.col("n_members") == 1, "single").otherwise("many").alias("size_class"))


def _candidates(d: DataFrame, cut: _dt.date, before: bool) -> DataFrame:
    """Level-3 members of groups with several level-3 members, on the requested side of the cut date."""
    side = (F.col("min_default") < F.lit(cut)) if before else (
        F.col("min_default").isNull() | (F.col("min_default") >= F.lit(cut)))
    return d.where((F.col("n_members") > 1) & (F.col("n_level3") > 1) & side & (F.col("wl_level") == 3))


def _pick(candidates: DataFrame) -> DataFrame:
    """One representative per group: exposure desc, default date asc (null first), code desc."""
    c = candidates.select("id_group", F.coalesce("expo", F.lit(0.0)).alias("expo"), "dt_default", "cod_raf")
    best = top_one(c, ["id_group"], [desc("expo"), asc("dt_default", nulls_first=True), desc("cod_raf")])
    return best.select("id_group", F.col("cod_raf").alias("cod_raf_default"), "dt_default")


def _rep_before(d: DataFrame, expo: DataFrame, expo_key: str, cut: _dt.date) -> DataFrame:
    cand = _candidates(d, cut, before=True)
    e = (expo.where(F.col("partition_key") == expo_key).groupBy("cod_raf")
         .agg(F.max("mt_expo_global").alias("expo")).withColumnRenamed("cod_raf", "e_raf"))
    return _pick(cand.join(e, cand["cod_raf"] == e["e_raf"], "left"))


def _rep_after(d: DataFrame, expo: DataFrame, cut: _dt.date) -> DataFrame:
    cand = _candidates(d, cut, before=False).withColumn("day", F.date_format("min_default", "yyyyMMdd"))
    # Only the month-end snapshots of the groups' earliest default days are read.
    days = cand.select("day").where(F.col("day").isNotNull()).distinct()
    e = (expo.withColumn("e_day", F.substring("partition_key", 1, 8))
         .join(days, F.col("e_day") == days["day"], "left_semi")
         .groupBy(F.col("cod_raf").alias("e_raf"), "e_day")
         .agg(F.max("mt_expo_global").alias("expo")))
    j = cand.join(e, (cand["cod_raf"] == e["e_raf"]) & (cand["day"] == e["e_day"]), "left")
    return _pick(j)


def _members_and_stats(cpty_ref: DataFrame, watchlist: DataFrame, base_key: str) -> DataFrame:
    m = group_members(cpty_ref, watchlist, base_key)
    return with_group_stats(m, group_stats(m))


def group_rep_before(cpty_ref: DataFrame, watchlist: DataFrame, exposure: DataFrame,
                     base_key: str = "202511280000", expo_key: str = "202511280001",
                     cut: _dt.date = DEFAULT_CUT) -> DataFrame:
    """Representative of groups with several level-3 members whose earliest default is before ``cut``."""
    return _rep_before(_members_and_stats(cpty_ref, watchlist, base_key), exposure_global(exposure), expo_key, cut)


def group_rep_after(cpty_ref: DataFrame, watchlist: DataFrame, exposure: DataFrame,
                    base_key: str = "202511280000", cut: _dt.date = DEFAULT_CUT) -> DataFrame:
    """Representative of groups with several level-3 members whose earliest default is on/after ``cut`` or
    unknown; exposure read on the month-end snapshot of that earliest default day."""
    return _rep_after(_members_and_stats(cpty_ref, watchlist, base_key), exposure_global(exposure), cut)


def group_representative(cpty_ref: DataFrame, watchlist: DataFrame, exposure: DataFrame,
                         run_date: str | _dt.date = "2025-12-31", cut: _dt.date = DEFAULT_CUT) -> DataFrame:
    """Per counterparty of the month's base snapshot: group, own watch level, the group's representative and its
    default date, and the doubtful flag.

    The members are joined with their group statistics once; the single-level-3 representative comes out of the
    statistics aggregation itself, and only the level-3 members of groups with several of them are ranked.
    """
    base_key, expo_key = month_end_keys(run_date)
    m = group_members(cpty_ref, watchlist, base_key)
    # Members with their group statistics feed four branches: materialise them once (one row per counterparty)
    # instead of re-reading the snapshots for each branch.
    d = cut_lineage(with_group_stats(m, group_stats(m)))
    expo = exposure_global(exposure)
    one = d.where((F.col("n_level3") == 1) & (F.col("wl_level") == 3)).select(
        "id_group", F.col("cod_raf").alias("cod_raf_default"), "dt_default")
    reps = (one.unionByName(_rep_before(d, expo, expo_key, cut)).unionByName(_rep_after(d, expo, cut))
            .select(F.col("id_group").alias("r_group"), "cod_raf_default", F.col("dt_default").alias("r_date")))
    return (d.join(reps, d["id_group"] == reps["r_group"], "left")
            .select("cod_raf", "id_group", "cod_raf_default", "wl_level", F.col("r_date").alias("dt_default"),
                    "flg_ctp_douteux", key_to_date(F.lit(base_key)).alias("reporting_date")))


# Independent statements in plain SQL (default keys and dates), used by the tests as oracles.
_MEMBERS_SQL = """
WITH w AS (SELECT DISTINCT * FROM watchlist WHERE key_partition = '202511280000'),
cur AS (SELECT * FROM w WHERE date_end_wl IS NULL
        QUALIFY row_number() OVER (PARTITION BY cod_tiers_r4 ORDER BY id DESC) = 1),
mem AS (SELECT c.cd_raf AS cod_raf, c.cd_raf_tete AS id_group, cur.wl_level,
               cur.mdc_default_entry_date AS dt_default, c.key_partition
        FROM cpty_ref c LEFT JOIN cur ON c.cod_tiers_r4 = cur.cod_tiers_r4
        WHERE c.key_partition = '202511280000'),
g AS (SELECT id_group, count(*) AS n, count(*) FILTER (WHERE wl_level = 3) AS n3,
             min(dt_default) FILTER (WHERE wl_level = 3) AS m, max(wl_level) AS mx
      FROM mem WHERE id_group IS NOT NULL GROUP BY id_group),
ex AS (SELECT DISTINCT attribute_value_2 AS cod_raf, partition_key, net_mnt AS mt_expo_global FROM exposure
       WHERE flexible_key_name = 'CptyReport' AND attribute_value_1 = '000' AND attribute_value_3 = 'GLOBAL'
         AND attribute_value_4 = '0D'),
before AS (
  SELECT m.id_group, m.cod_raf AS cod_raf_default, m.dt_default FROM mem m JOIN g ON m.id_group = g.id_group
  LEFT JOIN (SELECT cod_raf, max(mt_expo_global) AS expo FROM ex WHERE partition_key = '202511280001'
             GROUP BY cod_raf) e ON e.cod_raf = m.cod_raf
  WHERE g.n > 1 AND g.n3 > 1 AND g.m < DATE '2020-12-31' AND m.wl_level = 3
  QUALIFY row_number() OVER (PARTITION BY m.id_group
                             ORDER BY coalesce(e.expo, 0) DESC, m.dt_default ASC NULLS FIRST, m.cod_raf DESC) = 1),
after AS (
  SELECT m.id_group, m.cod_raf AS cod_raf_default, m.dt_default FROM mem m JOIN g ON m.id_group = g.id_group
  LEFT JOIN (SELECT cod_raf, substr(partition_key, 1, 8) AS day, max(mt_expo_global) AS expo FROM ex
             GROUP BY cod_raf, day) e ON e.cod_raf = m.cod_raf AND e.day = strftime(g.m, '%Y%m%d')
  WHERE g.n > 1 AND g.n3 > 1 AND (g.m IS NULL OR g.m >= DATE '2020-12-31') AND m.wl_level = 3
  QUALIFY row_number() OVER (PARTITION BY m.id_group
                             ORDER BY coalesce(e.expo, 0) DESC, m.dt_default ASC NULLS FIRST, m.cod_raf DESC) = 1),
one AS (SELECT m.id_group, m.cod_raf AS cod_raf_default, m.dt_default FROM mem m JOIN g ON m.id_group = g.id_group
        WHERE g.n3 = 1 AND m.wl_level = 3),
reps AS (SELECT * FROM one UNION ALL SELECT * FROM before UNION ALL SELECT * FROM after)
"""

EXPOSURE_GLOBAL_SQL = """
SELECT DISTINCT attribute_value_2 AS cod_raf, partition_key, net_mnt AS mt_expo_global FROM exposure
WHERE flexible_key_name = 'CptyReport' AND attribute_value_1 = '000' AND attribute_value_3 = 'GLOBAL'
  AND attribute_value_4 = '0D'
"""

GROUP_MEMBERS_SQL = _MEMBERS_SQL + "SELECT * FROM mem"

GROUP_DOUBTFUL_SQL = _MEMBERS_SQL + """
SELECT m.cod_raf, m.id_group, m.wl_level,
       CASE WHEN m.id_group IS NULL THEN NULL WHEN g.mx = 3 THEN 1 ELSE 0 END AS flg_ctp_douteux
FROM mem m LEFT JOIN g ON m.id_group = g.id_group
"""

GROUP_SIZES_SQL = _MEMBERS_SQL + """
SELECT id_group, n AS n_members, n3 AS n_level3, CASE WHEN n = 1 THEN 'single' ELSE 'many' END AS size_class FROM g
"""

GROUP_REP_BEFORE_SQL = _MEMBERS_SQL + "SELECT * FROM before"

GROUP_REP_AFTER_SQL = _MEMBERS_SQL + "SELECT * FROM after"

GROUP_REPRESENTATIVE_SQL = _MEMBERS_SQL + """
SELECT m.cod_raf, m.id_group, r.cod_raf_default, m.wl_level, r.dt_default,
       CASE WHEN m.id_group IS NULL THEN NULL WHEN g.mx = 3 THEN 1 ELSE 0 END AS flg_ctp_douteux,
       DATE '2025-11-28' AS reporting_date
FROM mem m LEFT JOIN g ON m.id_group = g.id_group LEFT JOIN reps r ON m.id_group = r.id_group
"""


def group_exposure_monthly(cpty_ref: DataFrame, exposure: DataFrame, base_key: str = "202511280000") -> DataFrame:
    """Exposure of each group on every month-end snapshot, beside the snapshot before and as a share of all groups'."""
    members = (snapshot(cpty_ref, base_key).where("cd_raf_tete is not null")
               .select(F.col("cd_raf").alias("cod_raf"), F.col("cd_raf_tete").alias("id_group")).distinct())
    amounts = (exposure_global(exposure).where("mt_expo_global is not null")
               .groupBy("cod_raf", "partition_key").agg(F.max("mt_expo_global").cast("double").alias("amount")))
    totals = (amounts.join(members, "cod_raf").groupBy("id_group", "partition_key")
              .agg(F.count("*").alias("n_exposed"), F.sum("amount").alias("total")))
    # One row per month-end snapshot, so the window over all of them stays small.
    keys = exposure.select("partition_key").distinct().select(
        "partition_key", F.lag("partition_key").over(Window.orderBy("partition_key")).alias("key_before"))
    book = totals.groupBy("partition_key").agg(F.sum("total").alias("book"))
    own = Window.partitionBy("id_group").orderBy("partition_key")
    return (totals.join(keys, "partition_key").join(book, "partition_key")
            .select("id_group", "partition_key", "n_exposed", "total",
                    F.when(F.lag("partition_key").over(own) == F.col("key_before"), F.lag("total").over(own)).alias("previous_total"),
                    F.try_divide("total", "book").alias("share")))


GROUP_EXPOSURE_MONTHLY_SQL = f"""
WITH a AS (SELECT cod_raf, partition_key AS k, max(mt_expo_global)::DOUBLE AS m FROM ({EXPOSURE_GLOBAL_SQL})
           WHERE mt_expo_global IS NOT NULL GROUP BY ALL),
t AS (SELECT g, k, count(*) AS n, sum(m) AS total
      FROM a JOIN (SELECT DISTINCT cd_raf, cd_raf_tete AS g FROM cpty_ref WHERE key_partition = '202511280000') ON cod_raf = cd_raf
      WHERE g IS NOT NULL GROUP BY ALL)
SELECT g, k, n, total,
       (SELECT sum(b.total) FROM t b WHERE b.g = t.g
        AND b.k = (SELECT max(e.partition_key) FROM exposure e WHERE e.partition_key < t.k)),
       total / nullif(sum(total) OVER (PARTITION BY k), 0)
FROM t
"""
