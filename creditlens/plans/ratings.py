"""External ratings: top note per counterparty, agency and type; scale ranks, stage bands and rating changes.

``rating_change`` compares three snapshots -- the run key J, the latest earlier key J-1 and the key a year back
(M-12, moved off weekends) -- in one scan of the rating table (``IN`` on the three keys).  Top notes of every
key come out of one ranking over (counterparty, agency, type, key); the three sides are then lined up with one
aggregation per (counterparty, agency, type) instead of three self joins.  Ranks come from the agency scale in
the parameter table: J and J-1 notes use the scale stored under J-1's key, M-12 notes the scale under its own key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.calendar import year_ago_key
from creditlens.functions.rules import allowed_pairs, band, delta_text
from creditlens.operators.latest import desc, top_ranked
from creditlens.sources.tables import snapshot, snapshots

# Agency and rating-type pairs taken into account, compared exactly as written.
ALLOWED_PAIRS = [("SP", "DLT"), ("SP", "CTP"), ("MO", "DLT"), ("MO", "CTP"), ("FI", "LTR"), ("FI", "LTS"), ("FI", "IR")]

# Rank bands of the stage: rank <= 7 -> 1, 8..10 -> 2, above 10 -> 3.
STAGE_EDGES = [7, 10]

LATEST_COLUMNS = ["cod_tiers_r4", "cod_agence", "cod_type_note", "cod_note", "dat_notation", "num_notation",
                  "cod_outlook", "dat_outlook", "key_partition"]
TRIPLE = ["cod_tiers_r4", "cod_emetteur", "cod_typ_not_int"]


def _allowed(notes: DataFrame) -> DataFrame:
    return notes.where(allowed_pairs("cod_emetteur", "cod_typ_not_int", ALLOWED_PAIRS))


def _top_notes(notes: DataFrame) -> DataFrame:
    """Top-ranked notes per (counterparty, agency, type, key): note desc as text, then notation number desc."""
    return top_ranked(_allowed(notes), TRIPLE + ["key_partition"], [desc("cod_val_noti"), desc("num_notation")])


def rating_latest(rating_note: DataFrame, key: str = "202512310000") -> DataFrame:
    """Top rating per counterparty, agency and type on one snapshot; tied rows stay."""
    return _top_notes(snapshot(rating_note, key)).select(
        "cod_tiers_r4", F.col("cod_emetteur").alias("cod_agence"), F.col("cod_typ_not_int").alias("cod_type_note"),
        F.col("cod_val_noti").alias("cod_note"), F.col("dat_deb_nota").alias("dat_notation"), "num_notation",
        "cod_outlook", "dat_outlook", "key_partition")


def rating_snapshot_keys(rating_note: DataFrame, run_key: str = "202512310000") -> DataFrame:
    """One row: the run key, the latest earlier rating key (null if none), the key twelve months back."""
    return (rating_note.where(F.col("key_partition") < run_key).agg(F.max("key_partition").alias("key_prev"))
            .select(F.lit(run_key).alias("key_j"), "key_prev", year_ago_key(F.lit(run_key)).alias("key_m12")))


def resolve_rating_keys(rating_note: DataFrame, run_key: str) -> tuple[str, str | None, str]:
    """The three keys as literals, so the rating scan can prune on them (a one-row result)."""
    r = rating_snapshot_keys(rating_note, run_key).first()
    return r["key_j"], r["key_prev"], r["key_m12"]


def rank_value(c) -> F.Column:
    """Scale rank text read as a whole number; null for 'n/a', null or any other text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(col).try_cast("int"))


def rating_scale(ref_param: DataFrame, scale_key: str) -> DataFrame:
    """Agency scale (agency, note, rank) stored under ``scale_key``; distinct rows."""
    return (snapshot(ref_param, scale_key).where(F.col("cod_param") == "NOTE_RANG_SQR")
            .select(F.col("cod_val").alias("s_agence"), F.col("cod_val_2").alias("s_note"),
                    rank_value("cod_val_3").alias("rank"))
            .distinct())


def rating_rank_stage(rating_note: DataFrame, ref_param: DataFrame, key: str = "202512310000",
                      scale_key: str = "202512300000") -> DataFrame:
    """Latest ratings with the scale rank of their note and the stage band of that rank."""
    base = rating_latest(rating_note, key)
    scale = rating_scale(ref_param, scale_key)
    j = base.join(scale, (base["cod_agence"] == scale["s_agence"]) & (base["cod_note"] == scale["s_note"]), "left")
    return j.select(*LATEST_COLUMNS, "rank", band("rank", STAGE_EDGES, [1, 2, 3]).alias("stage"))


CHANGE_COLUMNS = ["cod_raf", "cod_tiers_r4", "cod_agence", "cod_type_note", "cod_note_j", "cod_note_j1",
                  "cod_note_m12", "cod_rang_j", "cod_rang_j1", "cod_rang_m12", "cod_stage_j1", "cod_stage_m12",
                  "mnt_var_note_j1", "mnt_var_note_m12", "cod_outlook", "dat_outlook", "dat_notation_j",
                  "dat_notation_j1", "dat_notation_m12", "key_partition"]


def rating_change(rating_note: DataFrame, ref_param: DataFrame, cpty_ref: DataFrame,
                  run_key: str = "202512310000", key_prev: str | None = None, key_m12: str | None = None
                  ) -> DataFrame:
    """Per counterparty, agency and type seen on any of the three snapshots: today's, previous and year-ago
    top notes, their scale ranks, the stage bands of the previous and year-ago ranks, and the rank differences
    (as text).  Tied top notes give one row per combination; rows are distinct."""
    if key_prev is None or key_m12 is None:
        _, p, m = resolve_rating_keys(rating_note, run_key)
        key_prev = key_prev if key_prev is not None else p
        key_m12 = key_m12 if key_m12 is not None else m
    keys = [k for k in (run_key, key_prev, key_m12) if k is not None]
    top = _top_notes(snapshots(rating_note, keys))
    side = F.struct(F.col("cod_val_noti").alias("note"), F.col("dat_deb_nota").alias("dat"),
                    "cod_outlook", "dat_outlook")
    lined = (top.groupBy(*TRIPLE)
             .agg(F.collect_list(F.when(F.col("key_partition") == run_key, side)).alias("j"),
                  F.collect_list(F.when(F.col("key_partition") == F.lit(key_prev), side)).alias("j1"),
                  F.collect_list(F.when(F.col("key_partition") == F.lit(key_m12), side)).alias("m12"))
             .withColumn("j", F.explode_outer("j"))
             .withColumn("j1", F.explode_outer("j1"))
             .withColumn("m12", F.explode_outer("m12")))
    s_prev = rating_scale(ref_param, key_prev) if key_prev is not None else None
    s_m12 = rating_scale(ref_param, key_m12)

    def ranked(df: DataFrame, scale: DataFrame | None, note: str, out: str) -> DataFrame:
        if scale is None:
            return df.withColumn(out, F.lit(None).cast("int"))
        sc = scale.select(F.col("s_agence").alias(f"{out}_a"), F.col("s_note").alias(f"{out}_n"),
                          F.col("rank").alias(out))
        j = df.join(sc, (df["cod_emetteur"] == sc[f"{out}_a"]) & (F.col(note) == sc[f"{out}_n"]), "left")
        return j.drop(f"{out}_a", f"{out}_n")

    r = ranked(lined, s_prev, "j.note", "cod_rang_j")
    r = ranked(r, s_prev, "j1.note", "cod_rang_j1")
    r = ranked(r, s_m12, "m12.note", "cod_rang_m12")
    codes = (snapshot(cpty_ref, run_key).select(F.col("cd_raf").alias("cod_raf"), F.col("cod_tiers_r4").alias("c_id"))
             .distinct())
    r = r.join(codes, r["cod_tiers_r4"] == codes["c_id"], "left")
    def stage(c):
        return band(c, STAGE_EDGES, ["1", "2", "3"])

    return (r.where(F.col("cod_tiers_r4").isNotNull())
            .select("cod_raf", "cod_tiers_r4", F.col("cod_emetteur").alias("cod_agence"),
                    F.col("cod_typ_not_int").alias("cod_type_note"),
                    F.col("j.note").alias("cod_note_j"), F.col("j1.note").alias("cod_note_j1"),
                    F.col("m12.note").alias("cod_note_m12"), "cod_rang_j", "cod_rang_j1", "cod_rang_m12",
                    stage("cod_rang_j1").alias("cod_stage_j1"), stage("cod_rang_m12").alias("cod_stage_m12"),
                    delta_text("cod_rang_j", "cod_rang_j1").alias("mnt_var_note_j1"),
                    delta_text("cod_rang_j", "cod_rang_m12").alias("mnt_var_note_m12"),
                    F.col("j.cod_outlook").alias("cod_outlook"), F.col("j.dat_outlook").alias("dat_outlook"),
                    F.col("j.dat").alias("dat_notation_j"), F.col("j1.dat").alias("dat_notation_j1"),
                    F.col("m12.dat").alias("dat_notation_m12"), F.lit(run_key).alias("key_partition"))
            .distinct())


# Independent statements in plain SQL (default keys), used by the tests as oracles.
RATING_LATEST_SQL = """
SELECT cod_tiers_r4, cod_emetteur AS cod_agence, cod_typ_not_int AS cod_type_note, cod_val_noti AS cod_note,
       dat_deb_nota AS dat_notation, num_notation, cod_outlook, dat_outlook, key_partition
FROM rating_note
WHERE key_partition = '202512310000'
  AND ((cod_emetteur = 'SP' AND cod_typ_not_int IN ('DLT', 'CTP'))
       OR (cod_emetteur = 'MO' AND cod_typ_not_int IN ('DLT', 'CTP'))
       OR (cod_emetteur = 'FI' AND cod_typ_not_int IN ('LTR', 'LTS', 'IR')))
QUALIFY rank() OVER (PARTITION BY cod_tiers_r4, cod_emetteur, cod_typ_not_int
                     ORDER BY cod_val_noti DESC NULLS LAST, num_notation DESC) = 1
"""

RATING_SNAPSHOT_KEYS_SQL = """
WITH x AS (SELECT CAST(DATE '2025-12-31' - INTERVAL 12 MONTH AS DATE) AS d)
SELECT '202512310000' AS key_j,
       (SELECT max(key_partition) FROM rating_note WHERE key_partition < '202512310000') AS key_prev,
       strftime(d - CAST(CASE isodow(d) WHEN 6 THEN 1 WHEN 7 THEN 2 ELSE 0 END AS INTEGER), '%Y%m%d') || '0000'
         AS key_m12
FROM x
"""

RATING_RANK_STAGE_SQL = """
WITH b AS (""" + RATING_LATEST_SQL + """),
s AS (SELECT DISTINCT cod_val, cod_val_2,
             CASE WHEN regexp_full_match(cod_val_3, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim(cod_val_3) AS INTEGER)
             END AS rank
      FROM ref_param WHERE key_partition = '202512300000' AND cod_param = 'NOTE_RANG_SQR')
SELECT b.*, s.rank,
       CASE WHEN s.rank IS NULL THEN NULL WHEN s.rank <= 7 THEN 1 WHEN s.rank <= 10 THEN 2 ELSE 3 END AS stage
FROM b LEFT JOIN s ON s.cod_val = b.cod_agence AND s.cod_val_2 = b.cod_note
"""


def rating_stage_migration(rating_note: DataFrame, ref_param: DataFrame, cpty_ref: DataFrame, run_key: str = "202512310000") -> DataFrame:
    """Counterparties by the rating stage they had a year ago and have now, per agency and rating type, and their share of
    those that had the same stage.  A missing rating or rank is the stage 'none'; one with tied ratings counts in each."""
    stage = lambda c: F.coalesce(c, F.lit("none"))
    moves = (rating_change(rating_note, ref_param, cpty_ref, run_key)
             .groupBy("cod_agence", "cod_type_note", stage(F.col("cod_stage_m12")).alias("stage_before"),
                      stage(band("cod_rang_j", STAGE_EDGES, ["1", "2", "3"])).alias("stage_now"))
             .agg(F.countDistinct("cod_tiers_r4").alias("n")))
    before = Window.partitionBy("cod_agence", "cod_type_note", "stage_before")
    return moves.withColumn("share", F.col("n") / F.sum("n").over(before))
