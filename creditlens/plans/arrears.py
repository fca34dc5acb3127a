"""Arrears: worst unpaid arrears per counterparty and the payment-default flags.

The worst rows are the ones ranked first by days overdue (desc), group days overdue (desc), start of arrears
(asc, nulls first) and amount (desc), ties kept.  The watch level of the counterparty comes from the current
watch row of the same snapshot, reached through the counterparty reference (code -> internal id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.calendar import date_key
from creditlens.functions.rules import yn
from creditlens.operators.latest import asc, desc, top_ranked
from creditlens.operators.snapshots import latest_key_at_or_below
from creditlens.plans.watch import watch_rows
from creditlens.sources.tables import snapshot

WORST_COLUMNS = ["cod_raf", "mnt_nbj_retard_paiement", "mnt_nbj_impaye_tiers", "cod_nature_impaye", "cod_niv_wl",
                 "date_impaye_le_plus_ancien", "mnt_impaye_le_plus_ancien", "partition_key"]
FLAG_COLUMNS = ["cod_raf", "mnt_nbj_retard_paiement", "mnt_nbj_impaye_tiers", "cod_nature_impaye", "cod_niv_wl",
                "flg_is_defaut_paiement_sup_90j", "flg_is_defaut_paiement_sup_30j", "flg_is_def_pmnt_90j_wl012",
                "date_impaye_le_plus_ancien", "mnt_impaye_le_plus_ancien", "partition_key"]

# Arrears qualifications left out of the worst-arrears ranking: technical and litigation arrears.
EXCLUDED_QUALIFICATIONS = ["TECH", "LITIGE"]


def watch_level_by_code(cpty_ref: DataFrame, watchlist: DataFrame, key: str) -> DataFrame:
    """Current watch level per counterparty code on one snapshot (code -> internal id -> open watch row)."""
    levels = watch_rows(watchlist, key).select("cod_tiers_r4", F.col("cur.wl_level").alias("cod_niv_wl"))
    codes = snapshot(cpty_ref, key).select(F.col("cd_raf").alias("cod_raf"), "cod_tiers_r4")
    return codes.join(levels, "cod_tiers_r4").select("cod_raf", "cod_niv_wl")


def arrears_worst(arrears_stock: DataFrame, watchlist: DataFrame, cpty_ref: DataFrame,
                  key: str = "202512310000") -> DataFrame:
    """Worst arrears rows per counterparty on one snapshot; ties stay."""
    a = snapshot(arrears_stock, key).where(
        F.col("qualifimpaye").isNotNull() & ~F.col("qualifimpaye").isin(*EXCLUDED_QUALIFICATIONS))
    lv = watch_level_by_code(cpty_ref, watchlist, key)
    rows = (a.join(lv, a["idtierloctxt"] == lv["cod_raf"], "left")
            .select(F.col("idtierloctxt").alias("cod_raf"),
                    F.coalesce("nbjourimp", F.lit(0.0)).alias("mnt_nbj_retard_paiement"),
                    F.coalesce("nbjourimptiers", F.lit(0.0)).alias("mnt_nbj_impaye_tiers"),
                    F.col("qualifimpaye").alias("cod_nature_impaye"),
                    "cod_niv_wl",
                    F.col("dtdebevt").alias("date_impaye_le_plus_ancien"),
                    F.col("mtarriere").alias("mnt_impaye_le_plus_ancien"),
                    "partition_key")
            .distinct())
    order = [desc("mnt_nbj_retard_paiement"), desc("mnt_nbj_impaye_tiers"),
             asc("date_impaye_le_plus_ancien", nulls_first=True), desc("mnt_impaye_le_plus_ancien")]
    return top_ranked(rows, ["cod_raf"], order).select(*WORST_COLUMNS)


def add_arrears_flags(worst: DataFrame) -> DataFrame:
    """Default flags: group days > 90 and > 30; own days > 90 outside watch level 3 (strict bounds)."""
    return worst.select(
        *WORST_COLUMNS[:5],
        yn(F.col("mnt_nbj_impaye_tiers") > 90).alias("flg_is_defaut_paiement_sup_90j"),
        yn(F.col("mnt_nbj_impaye_tiers") > 30).alias("flg_is_defaut_paiement_sup_30j"),
        yn((F.col("mnt_nbj_retard_paiement") > 90)
           & (F.col("cod_niv_wl").isNull() | (F.col("cod_niv_wl") != 3))).alias("flg_is_def_pmnt_90j_wl012"),
        *WORST_COLUMNS[5:],
    )


def arrears_flags(arrears_stock: DataFrame, watchlist: DataFrame, cpty_ref: DataFrame,
                  key: str = "202512310000") -> DataFrame:
    """Worst arrears rows with their payment-default flags."""
    return add_arrears_flags(arrears_worst(arrears_stock, watchlist, cpty_ref, key))


# Independent statement of arrears_flags (default key) in plain SQL, used by the tests as an oracle.
ARREARS_FLAGS_SQL = """
WITH w AS (SELECT DISTINCT * FROM watchlist WHERE key_partition = '202512310000'),
cur AS (
  SELECT DISTINCT w.cod_tiers_r4, w.wl_level FROM w
  JOIN (SELECT cod_tiers_r4, max(id) AS mid FROM w WHERE date_end_wl IS NULL GROUP BY cod_tiers_r4) m
    ON w.cod_tiers_r4 = m.cod_tiers_r4 AND w.id = m.mid AND w.date_end_wl IS NULL),
lv AS (
  SELECT DISTINCT c.cd_raf, cur.wl_level FROM cpty_ref c JOIN cur ON c.cod_tiers_r4 = cur.cod_tiers_r4
  WHERE c.key_partition = '202512310000'),
r AS (
  SELECT DISTINCT a.idtierloctxt AS cod_raf,
         coalesce(a.nbjourimp, 0) AS mnt_nbj_retard_paiement,
         coalesce(a.nbjourimptiers, 0) AS mnt_nbj_impaye_tiers,
         a.qualifimpaye AS cod_nature_impaye, lv.wl_level AS cod_niv_wl,
         a.dtdebevt AS date_impaye_le_plus_ancien, a.mtarriere AS mnt_impaye_le_plus_ancien, a.partition_key
  FROM arrears_stock a LEFT JOIN lv ON a.idtierloctxt = lv.cd_raf
  WHERE a.partition_key = '202512310000' AND a.qualifimpaye IS NOT NULL
    AND a.qualifimpaye NOT IN ('TECH', 'LITIGE')),
k AS (
  SELECT *, rank() OVER (PARTITION BY cod_raf ORDER BY mnt_nbj_retard_paiement DESC NULLS LAST,
      mnt_nbj_impaye_tiers DESC NULLS LAST, date_impaye_le_plus_ancien ASC NULLS FIRST,
      mnt_impaye_le_plus_ancien DESC NULLS LAST) AS rk
  FROM r)
SELECT cod_raf, mnt_nbj_retard_paiement, mnt_nbj_impaye_tiers, cod_nature_impaye, cod_niv_wl,
       CASE WHEN mnt_nbj_impaye_tiers > 90 THEN 'Y' ELSE 'N' END AS flg_is_defaut_paiement_sup_90j,
       CASE WHEN mnt_nbj_impaye_tiers > 30 THEN 'Y' ELSE 'N' END AS flg_is_defaut_paiement_sup_30j,
       CASE WHEN mnt_nbj_retard_paiement > 90 AND (cod_niv_wl IS NULL OR cod_niv_wl <> 3) THEN 'Y' ELSE 'N' END
         AS flg_is_def_pmnt_90j_wl012,
       date_impaye_le_plus_ancien, mnt_impaye_le_plus_ancien, partition_key
FROM k WHERE rk = 1
"""


def arrears_reload_keys(arrears_stock: DataFrame, run_key: str = "202512310000", n: int = 2) -> DataFrame:
    """The ``n`` largest distinct snapshot keys at or below ``run_key`` (text order): the reload window."""
    keys = arrears_stock.where(F.col("partition_key") <= run_key).select("partition_key").distinct()
    return keys.orderBy(F.col("partition_key").desc()).limit(n)


def reload_keys(arrears_stock: DataFrame, run_key: str, n: int = 2) -> list[str]:
    """The reload window as literal keys (at most ``n`` short strings), so each load can prune on its key."""
    return sorted(r[0] for r in arrears_reload_keys(arrears_stock, run_key, n).collect())


def arrears_snapshot_dates(arrears_stock: DataFrame) -> DataFrame:
    """Daily keys (``yyyyMMdd0000``) of the distinct calendar days of the arrears start timestamps."""
    return (arrears_stock.where(F.col("dtdebevt").isNotNull())
            .select(date_key(F.to_date("dtdebevt")).alias("date_key")).distinct())


# Rank accuracy of the approximate percentiles: the relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def arrears_days_quantiles(arrears_stock: DataFrame) -> DataFrame:
    """Per snapshot: count of known days overdue and approximate median and 90th percentile (mergeable
    sketches, rank error 1 / QUANTILE_ACCURACY of the count)."""
    q = F.percentile_approx("nbjourimp", [0.5, 0.9], QUANTILE_ACCURACY)
    return (arrears_stock.groupBy("partition_key")
            .agg(F.count("nbjourimp").alias("n"), q.alias("q"))
            .select("partition_key", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


ARREARS_WORST_SQL = ARREARS_FLAGS_SQL.replace(
    """       CASE WHEN mnt_nbj_impaye_tiers > 90 THEN 'Y' ELSE 'N' END AS flg_is_defaut_paiement_sup_90j,
       CASE WHEN mnt_nbj_impaye_tiers > 30 THEN 'Y' ELSE 'N' END AS flg_is_defaut_paiement_sup_30j,
       CASE WHEN mnt_nbj_retard_paiement > 90 AND (cod_niv_wl IS NULL OR cod_niv_wl <> 3) THEN 'Y' ELSE 'N' END
         AS flg_is_def_pmnt_90j_wl012,
""", "")

ARREARS_RELOAD_KEYS_SQL = """
SELECT DISTINCT partition_key FROM arrears_stock WHERE partition_key <= '202512310000'
ORDER BY partition_key DESC LIMIT 2
"""

ARREARS_SNAPSHOT_DATES_SQL = """
SELECT DISTINCT strftime(CAST(dtdebevt AS DATE), '%Y%m%d') || '0000' AS date_key FROM arrears_stock
WHERE dtdebevt IS NOT NULL
"""


def arrears_over_threshold(arrears_stock: DataFrame, ref_param: DataFrame, key: str = "202512310000") -> DataFrame:
    """Counterparties in arrears, and whether days overdue and amount both exceed the thresholds in force.

    Without two usable thresholds in the parameter table, ``over_threshold`` is null.
    """
    number = F.when(F.trim("cod_val_2").rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), F.trim("cod_val_2").cast("double"))
    limit = lambda name: F.min(F.when(F.col("cod_val") == name, number))
    newest = latest_key_at_or_below(ref_param, "key_partition", key)
    days, amount = (snapshot(ref_param, newest).where("cod_param = 'SEUIL_IMPAYE'").agg(limit("DAYS"), limit("AMOUNT")).first()
                    if newest else (None, None))
    over = F.coalesce((F.col("days_overdue") > F.lit(days)) & (F.col("amount") > F.lit(amount)), F.lit(False))
    known = days is not None and amount is not None
    return (snapshot(arrears_stock, key)
            .where(F.col("qualifimpaye").isNotNull() & ~F.col("qualifimpaye").isin(*EXCLUDED_QUALIFICATIONS)).distinct()
            .groupBy(F.col("idtierloctxt").alias("cod_raf"))
            .agg(F.max("nbjourimp").cast("double").alias("days_overdue"), F.sum("mtarriere").cast("double").alias("amount"))
            .withColumn("over_threshold", F.when(over, "Y").otherwise("N") if known else F.lit(None).cast("string")))


ARREARS_OVER_THRESHOLD_SQL = """
WITH p AS (SELECT min(try_cast(cod_val_2 AS DOUBLE)) FILTER (cod_val = 'DAYS') AS days,
                  min(try_cast(cod_val_2 AS DOUBLE)) FILTER (cod_val = 'AMOUNT') AS amount
           FROM ref_param WHERE cod_param = 'SEUIL_IMPAYE'
           AND key_partition = (SELECT max(key_partition) FROM ref_param WHERE key_partition <= '202512310000')),
a AS (SELECT idtierloctxt AS c, max(nbjourimp)::DOUBLE AS d, sum(mtarriere)::DOUBLE AS m
      FROM (SELECT DISTINCT * FROM arrears_stock WHERE partition_key = '202512310000'
            AND qualifimpaye NOT IN ('TECH', 'LITIGE')) GROUP BY 1)
SELECT c, d, m, CASE WHEN days IS NULL OR amount IS NULL THEN NULL WHEN d > days AND m > amount THEN 'Y' ELSE 'N' END
FROM a, p
"""
