"""Watch-list and default-status views of one daily snapshot.

* ``watch_current_previous`` -- per counterparty, its open watch row with the largest id and its latest closed row.
* ``watch_status_discrepancy`` / ``pp_flag_normalise`` -- flags derived from the current row.
* ``status_latest`` -- latest default-status record by status date, update time, bank code.
* ``status_only`` -- counterparties with a status record but no open watch row.
* ``past_due`` -- non-defaulted counterparties pointing to a recent active past-due event.
* ``watch_view`` -- the combined daily watch row of every counterparty (see the function).
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.calendar import to_date, within_days
from creditlens.functions.rules import discrepancy, yn, yn_flag
from creditlens.operators.latest import desc, top_ranked
from creditlens.plans.events import event_flags
from creditlens.sources.tables import snapshot

WATCH_ROW = ["id", "wl_level", "date_start_wl", "mdc_status", "mdc_status_update_date", "event_id",
             "mdc_default_entry_date", "mdc_top_pp", "mdc_date_end_pp", "mdc_status_origin", "mdc_forcing_comment",
             "mdc_bank_code", "event_code"]


def watch_rows(watchlist: DataFrame, key: str) -> DataFrame:
    """Per counterparty of the snapshot: ``cur`` = open row with the largest id, ``prev`` = closed row with the
    largest id (structs, null when absent).  One aggregation; exact repeated rows collapse naturally."""
    w = snapshot(watchlist, key)
    row = F.struct(*[F.col(c) for c in WATCH_ROW])
    return (w.groupBy("cod_tiers_r4")
            .agg(F.max(F.when(F.col("date_end_wl").isNull(), row)).alias("cur"),
                 F.max(F.when(F.col("date_end_wl").isNotNull(), row)).alias("prev"))
            .where(F.col("cur").isNotNull()))


def watch_current_previous(watchlist: DataFrame, key: str = "202512310000") -> DataFrame:
    """Current open watch row and latest closed row per counterparty that has an open row."""
    return watch_rows(watchlist, key).select(
        "cod_tiers_r4",
        F.col("cur.id").alias("current_id"),
        F.col("cur.wl_level").alias("current_wl_level"),
        F.col("cur.date_start_wl").alias("current_wl_level_date"),
        F.col("prev.wl_level").alias("previous_wl_level"),
        F.col("prev.date_start_wl").alias("previous_wl_level_date"),
        F.col("cur.mdc_status").alias("default_status"),
        F.col("cur.mdc_status_update_date").alias("default_status_date"),
        F.col("cur.event_id").alias("default_event_id"),
        F.col("cur.mdc_default_entry_date").alias("defaut_event_start_date"),
    )


def watch_status_discrepancy(watchlist: DataFrame, key: str = "202512310000") -> DataFrame:
    """Current watch level against the default status: 'Y' when they disagree."""
    cur = watch_current_previous(watchlist, key)
    return cur.select("cod_tiers_r4", "current_wl_level", "default_status",
                      discrepancy("current_wl_level", "default_status").alias("mdc_wl_discrepancy_flag"))


def pp_flag_normalise(watchlist: DataFrame, key: str = "202512310000") -> DataFrame:
    """Probation-period flag of the current watch row normalised to Y / N / null."""
    return watch_rows(watchlist, key).select(
        "cod_tiers_r4", F.col("cur.mdc_top_pp").alias("mdc_top_pp"), yn_flag("cur.mdc_top_pp").alias("flag_pp"))


STATUS_LATEST_COLUMNS = ["cod_tiers_r4", "id", "bank_code", "status", "status_update_date", "last_update_date",
                         "origin", "top_pp", "default_entry_date", "entity_total_arrears_amount",
                         "consolidated_total_arrears_amount"]


def status_latest(mdc_status: DataFrame, key: str = "202512310000") -> DataFrame:
    """Latest status rows per counterparty: max status date, then max update time, then max bank code.

    Each maximum is taken over the rows kept by the previous step and ignores nulls, so rows with a null in a
    compared field are never kept, and a counterparty whose kept rows are all null there drops out; rows tied on
    all three stay.  The counterparty's rows share one window partition (one shuffle)."""
    return _status_latest_rows(snapshot(mdc_status, key)).select(*STATUS_LATEST_COLUMNS)


def status_only(mdc_status: DataFrame, watchlist: DataFrame, key: str = "202512310000") -> DataFrame:
    """Counterparties with a status record and no open watch row on the snapshot; values of the largest id."""
    s = snapshot(mdc_status, key)
    latest = (s.groupBy("cod_tiers_r4")
              .agg(F.max(F.struct("id", "bank_code", "status", "status_update_date",
                                  "consolidated_total_commitment")).alias("r")))
    open_rows = snapshot(watchlist, key).where(F.col("date_end_wl").isNull()).select("cod_tiers_r4")
    return (latest.join(open_rows, "cod_tiers_r4", "left_anti")
            .select("cod_tiers_r4", "r.id", "r.bank_code", "r.status", "r.status_update_date",
                    "r.consolidated_total_commitment"))


def qualifying_past_due(risk_event: DataFrame, key: str, run_date: str | _dt.date, days: int) -> DataFrame:
    """Active, non-litigation, non-technical IMX/DAX events dated within ``days`` of the run date."""
    e = snapshot(risk_event, key)
    return (e.where((F.col("top_litigation") == "0") & (F.col("top_technical") == "0")
                    & F.col("cod_type_event").isin("IMX", "DAX") & (F.col("cod_statut") == "ACT")
                    & within_days("date_event", to_date(run_date), days))
            .select(F.col("id").alias("event_id")).distinct())


def past_due(watchlist: DataFrame, risk_event: DataFrame, key: str = "202512310000",
             run_date: str | _dt.date = "2025-12-31", days: int = 30) -> DataFrame:
    """Counterparties whose 'ND' watch row points to a qualifying past-due event."""
    w = snapshot(watchlist, key).where(F.col("mdc_status") == "ND").select("cod_tiers_r4", "event_id")
    ev = qualifying_past_due(risk_event, key, run_date, days)
    return w.join(ev, "event_id", "left_semi").select("cod_tiers_r4").distinct()


# Independent statements in plain SQL (default keys and dates), used by the tests as oracles.
_CURRENT_SQL = """
WITH w AS (SELECT DISTINCT * FROM watchlist WHERE key_partition = '{key}'),
cur AS (SELECT * FROM w WHERE date_end_wl IS NULL
        QUALIFY row_number() OVER (PARTITION BY cod_tiers_r4 ORDER BY id DESC) = 1),
prev AS (SELECT * FROM w WHERE date_end_wl IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY cod_tiers_r4 ORDER BY id DESC) = 1),
cp AS (
  SELECT c.cod_tiers_r4, c.id AS current_id, c.wl_level AS current_wl_level,
         c.date_start_wl AS current_wl_level_date, p.wl_level AS previous_wl_level,
         p.date_start_wl AS previous_wl_level_date, c.mdc_status AS default_status,
         c.mdc_status_update_date AS default_status_date, c.event_id AS default_event_id,
         c.mdc_default_entry_date AS defaut_event_start_date, c.mdc_top_pp
  FROM cur c LEFT JOIN prev p ON c.cod_tiers_r4 = p.cod_tiers_r4)
"""

WATCH_CURRENT_PREVIOUS_SQL = _CURRENT_SQL.format(key="202512310000") + """
SELECT cod_tiers_r4, current_id, current_wl_level, current_wl_level_date, previous_wl_level, previous_wl_level_date,
       default_status, default_status_date, default_event_id, defaut_event_start_date FROM cp
"""

WATCH_STATUS_DISCREPANCY_SQL = _CURRENT_SQL.format(key="202512310000") + """
SELECT cod_tiers_r4, current_wl_level, default_status,
       CASE WHEN (current_wl_level = 3 AND default_status = 'ND')
                 OR (current_wl_level IS NOT NULL AND current_wl_level <> 3 AND default_status = 'D')
            THEN 'Y' ELSE 'N' END AS mdc_wl_discrepancy_flag
FROM cp
"""

PP_FLAG_NORMALISE_SQL = _CURRENT_SQL.format(key="202512310000") + """
SELECT cod_tiers_r4, mdc_top_pp,
       CASE WHEN TRY_CAST(mdc_top_pp AS DOUBLE) = 1 OR lower(mdc_top_pp) = 'true' THEN 'Y'
            WHEN TRY_CAST(mdc_top_pp AS DOUBLE) = 0 OR lower(mdc_top_pp) = 'false' THEN 'N' END AS flag_pp
FROM cp
"""

STATUS_LATEST_SQL = """
WITH s AS (SELECT * FROM mdc_status WHERE key_partition = '202512310000'),
m1 AS (SELECT * FROM s WHERE status_update_date =
         (SELECT max(status_update_date) FROM s x WHERE x.cod_tiers_r4 = s.cod_tiers_r4)),
m2 AS (SELECT * FROM m1 WHERE last_update_date =
         (SELECT max(last_update_date) FROM m1 x WHERE x.cod_tiers_r4 = m1.cod_tiers_r4)),
m3 AS (SELECT * FROM m2 WHERE bank_code =
         (SELECT max(bank_code) FROM m2 x WHERE x.cod_tiers_r4 = m2.cod_tiers_r4))
SELECT cod_tiers_r4, id, bank_code, status, status_update_date, last_update_date, origin, top_pp,
       default_entry_date, entity_total_arrears_amount, consolidated_total_arrears_amount FROM m3
"""

STATUS_ONLY_SQL = """
WITH s AS (SELECT * FROM mdc_status WHERE key_partition = '202512310000'
           QUALIFY row_number() OVER (PARTITION BY cod_tiers_r4 ORDER BY id DESC) = 1)
SELECT cod_tiers_r4, id, bank_code, status, status_update_date, consolidated_total_commitment FROM s
WHERE cod_tiers_r4 NOT IN (SELECT cod_tiers_r4 FROM watchlist
                           WHERE key_partition = '202512310000' AND date_end_wl IS NULL)
"""

_PAST_DUE_SQL = """
SELECT DISTINCT w.cod_tiers_r4 FROM watchlist w
WHERE w.key_partition = '202512310000' AND w.mdc_status = 'ND'
  AND w.event_id IN (SELECT id FROM risk_event
                     WHERE key_partition = '202512310000' AND top_litigation = '0' AND top_technical = '0'
                       AND cod_type_event IN ('IMX', 'DAX') AND cod_statut = 'ACT'
                       AND date_event >= DATE '{since}')
"""
PAST_DUE_30_SQL = _PAST_DUE_SQL.format(since="2025-12-01")
PAST_DUE_60_SQL = _PAST_DUE_SQL.format(since="2025-11-01")


def past_due_flags(watchlist: DataFrame, risk_event: DataFrame, key: str, run_date: str | _dt.date,
                   windows: tuple[int, ...] = (30, 60)) -> DataFrame:
    """Per non-defaulted counterparty pointing to a qualifying past-due event: one boolean per window
    (``within_<n>``), all from one scan of each table (events filtered to the widest window)."""
    d = to_date(run_date)
    e = snapshot(risk_event, key)
    ev = (e.where((F.col("top_litigation") == "0") & (F.col("top_technical") == "0")
                  & F.col("cod_type_event").isin("IMX", "DAX") & (F.col("cod_statut") == "ACT")
                  & within_days("date_event", d, max(windows)))
          .groupBy(F.col("id").alias("event_id")).agg(F.max("date_event").alias("ev_date")))
    w = snapshot(watchlist, key).where(F.col("mdc_status") == "ND").select("cod_tiers_r4", "event_id")
    j = w.join(ev, "event_id")
    return j.groupBy("cod_tiers_r4").agg(
        *[F.bool_or(within_days("ev_date", d, n)).alias(f"within_{n}") for n in windows])


VIEW_COLUMNS = ["cod_tiers_r4", "cod_raf", "current_wl_level", "current_wl_level_date", "previous_wl_level",
                "previous_wl_level_date", "default_status", "default_status_date", "default_status_origin_cd",
                "forcing_comment", "flag_pp", "date_of_end_of_pp", "default_event_id", "default_code_event",
                "defaut_event_start_date", "flag_forbearance", "consolidated_total_arrears_amount",
                "consolidated_total_commitment", "imx_total_amount", "dax_total_amount", "commitment_date",
                "mdc_wl_discrepancy_flag", "significant_arrears_flag", "significant_arrears_type",
                "ntx_sub_past_due_flag", "other_sub_past_due_flag", "ntx_sub_forbearance_flag",
                "other_forbearance_flag", "non_default_30D_past_due_flag", "non_default_60D_past_due_flag"]

_STATUS_FIELDS = ["id", "bank_code", "status", "status_update_date", "last_update_date", "origin", "forcing_comment",
                  "top_pp", "date_end_pp", "default_entry_date", "top_forb", "entity_total_arrears_amount",
                  "consolidated_total_arrears_amount", "consolidated_total_commitment", "commitment_date",
                  "top_significant_arrears", "significant_arrears_step"]
# The latest status record of a counterparty has the greatest of these, compared in this order.
_STATUS_ORDER = ["status_update_date", "last_update_date", "bank_code"]


def watch_view(watchlist: DataFrame, mdc_status: DataFrame, risk_event: DataFrame, cpty_ref: DataFrame,
               key: str = "202512310000", run_date: str | _dt.date = "2025-12-31") -> DataFrame:
    """One watch row per counterparty of the snapshot.

    Counterparties with an open watch row: their current and previous watch rows; forbearance, consolidated
    amounts, commitment and its date from their status record with the largest id; own and other arrears amounts and
    the significant-arrears fields from their status record of the same bank code; event flags of their code;
    past-due flags (30 and 60 days, non-defaulted).  United with the counterparties that have a status record but no
    open watch row: forbearance, consolidated amounts, commitment and its date again come from the record with the
    largest id, all else from their latest status records (status date, update time, bank).
    Distinct rows.
    """
    s = snapshot(mdc_status, key)
    record = F.struct(*_STATUS_FIELDS)
    # One record per counterparty and bank, so that a counterparty with very many records stays small in the joins below.
    by_bank = s.groupBy("cod_tiers_r4", "bank_code").agg(
        F.max(record).alias("record"), F.max(F.struct(*_STATUS_ORDER)).alias("latest"))
    known = (watch_rows(watchlist, key).join(by_bank, "cod_tiers_r4", "full").groupBy("cod_tiers_r4")
             .agg(F.max("cur").alias("cur"), F.max("prev").alias("prev"), F.max("record").alias("last"),
                  F.max(F.when(F.col("bank_code") == F.col("cur.mdc_bank_code"), F.col("record"))).alias("of_bank"),
                  F.max(F.when(F.col("cur").isNull(), F.col("latest"))).alias("latest")))
    # The latest status records of those without an open watch row.  One without any (nulls in the compared fields) keeps
    # its record with the largest id.
    latest = s.select(F.col("cod_tiers_r4").alias("l_id"), record.alias("found"))
    codes = (snapshot(cpty_ref, key).select(F.col("cod_tiers_r4").alias("k_id"), F.col("cd_raf").alias("cod_raf"))
             .dropDuplicates(["k_id"]))
    flags = event_flags(risk_event, key).withColumnRenamed("cod_raf", "f_raf")
    pd = past_due_flags(watchlist, risk_event, key, run_date).withColumnRenamed("cod_tiers_r4", "pd_id")
    watched = F.col("cur").isNotNull()
    rows = (known.join(latest, (F.col("cod_tiers_r4") == F.col("l_id"))
                       & reduce(and_, [F.col(f"latest.{c}") == F.col(f"found.{c}") for c in _STATUS_ORDER]), "left")
            .join(codes, F.col("cod_tiers_r4") == F.col("k_id"), "left")
            .join(flags, F.col("cod_raf") == F.col("f_raf"), "left")
            .join(pd, F.col("cod_tiers_r4") == F.col("pd_id"), "left")
            .withColumn("status", F.when(watched, F.col("of_bank")).otherwise(F.coalesce("found", "last"))))

    def either(watch_field, status_field):
        return F.when(watched, F.col(f"cur.{watch_field}")).otherwise(F.col(f"status.{status_field}"))

    columns = {
        "cod_tiers_r4": F.col("cod_tiers_r4"), "cod_raf": F.col("cod_raf"),
        "current_wl_level": F.col("cur.wl_level"), "current_wl_level_date": F.col("cur.date_start_wl"),
        "previous_wl_level": F.col("prev.wl_level"), "previous_wl_level_date": F.col("prev.date_start_wl"),
        "default_status": either("mdc_status", "status"),
        "default_status_date": either("mdc_status_update_date", "status_update_date"),
        "default_status_origin_cd": either("mdc_status_origin", "origin"),
        "forcing_comment": either("mdc_forcing_comment", "forcing_comment"),
        "flag_pp": yn_flag(either("mdc_top_pp", "top_pp")),
        "date_of_end_of_pp": either("mdc_date_end_pp", "date_end_pp"),
        "default_event_id": F.col("cur.event_id"), "default_code_event": F.col("cur.event_code"),
        "defaut_event_start_date": either("mdc_default_entry_date", "default_entry_date"),
        "flag_forbearance": yn_flag("last.top_forb"),
        "consolidated_total_arrears_amount": F.col("last.consolidated_total_arrears_amount"),
        "consolidated_total_commitment": F.col("last.consolidated_total_commitment"),
        "imx_total_amount": F.col("status.entity_total_arrears_amount"),
        "dax_total_amount": F.col("status.consolidated_total_arrears_amount") - F.col("status.entity_total_arrears_amount"),
        "commitment_date": F.col("last.commitment_date"),
        "mdc_wl_discrepancy_flag": discrepancy("cur.wl_level", "cur.mdc_status"),
        "significant_arrears_flag": yn(F.lower("status.top_significant_arrears") == "true"),
        "significant_arrears_type": F.col("status.significant_arrears_step"),
        **{c: F.coalesce(c, F.lit("N")) for c in ("ntx_sub_past_due_flag", "other_sub_past_due_flag",
                                                 "ntx_sub_forbearance_flag", "other_forbearance_flag")},
        "non_default_30D_past_due_flag": yn(watched & F.col("within_30")),
        "non_default_60D_past_due_flag": yn(watched & F.col("within_60")),
    }
    return rows.select(*[columns[c].alias(c) for c in VIEW_COLUMNS]).distinct()


def _status_latest_rows(s: DataFrame) -> DataFrame:
    """All fields of the latest status rows: nested maxima of status date, update time and bank code.

    Nested maxima equal the lexicographic maximum with nulls lowest, kept only when none of its three fields is
    null (a null at a level means no row passes that level).  The maximum comes from an aggregation and a semi
    join on the best values, so a counterparty with many records is never gathered into one task.
    """
    return top_ranked(s, ["cod_tiers_r4"], [desc(c) for c in _STATUS_ORDER]).dropna(subset=_STATUS_ORDER)


def watch_default_curve(watchlist: DataFrame, key: str = "202512310000") -> DataFrame:
    """Share of stays on watch levels 0 to 2 not yet in default, by days since the stay began (Kaplan-Meier estimate).

    A stay defaults when the counterparty next enters level 3; one that hasn't is followed up to the snapshot's day.
    """
    end = F.lit(to_date(key))
    rows = snapshot(watchlist, key).dropDuplicates(["id"]).where(F.col("date_start_wl") <= end)
    later = Window.partitionBy("cod_tiers_r4").orderBy(F.unix_date("date_start_wl")).rangeBetween(1, Window.unboundedFollowing)
    stays = rows.withColumn("default_day", F.min(F.when(F.col("wl_level") == 3, F.col("date_start_wl"))).over(later)).where("wl_level in (0, 1, 2)")
    ends = (stays.groupBy("wl_level", F.datediff(F.coalesce("default_day", end), "date_start_wl").alias("days"))
            .agg(F.count("*").alias("n"), F.count("default_day").alias("n_defaults")))
    # One row per level and number of days is left, so windows over a level stay small.
    level = Window.partitionBy("wl_level")
    at_risk = ends.withColumn("n_at_risk", F.sum("n").over(level.orderBy(F.desc("days")))).where("n_defaults > 0")
    share = F.product(1 - F.col("n_defaults") / F.col("n_at_risk")).over(level.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("wl_level", "days", "n_at_risk", "n_defaults", share.alias("share_not_defaulted"))


WATCH_DEFAULT_CURVE_SQL = """
WITH w AS (SELECT DISTINCT id, cod_tiers_r4 AS c, wl_level AS l, date_start_wl AS s FROM watchlist
           WHERE key_partition = '202512310000' AND date_start_wl <= DATE '2025-12-31'),
t AS (SELECT l, s, (SELECT min(d.s) FROM w d WHERE d.c = w.c AND d.l = 3 AND d.s > w.s) AS e FROM w WHERE l IN (0, 1, 2)),
u AS (SELECT l, coalesce(e, DATE '2025-12-31') - s AS n, e IS NOT NULL AS hit FROM t),
d AS (SELECT l, n, count(*) AS hits, (SELECT count(*) FROM u x WHERE x.l = u.l AND x.n >= u.n) AS risk FROM u WHERE hit GROUP BY l, n)
SELECT l, n, risk, hits, product(1 - hits / risk) OVER (PARTITION BY l ORDER BY n) FROM d
"""
