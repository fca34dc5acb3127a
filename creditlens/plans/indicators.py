"""Monthly composite of daily early-warning indicators.

From the daily indicator snapshots of a month (keys ``yyyyMMdd0000``; month-end composites end in ``0001`` and are
left out) the composite keeps, per counterparty and indicator:

* for a listed code that breached during the month, its breach rows of the last breach day;
* for a listed code that never breached, its rows on the month's last daily snapshot ``L`` (table-wide maximum);
* for any other code, its rows on ``L``.

``indicator_days`` adds the number of breach days; ``indicator_carry`` carries the family code's breach over from
the previous composite while the family's child indicators still show zero.

The per-(counterparty, indicator) month statistics come from one aggregation joined back on the pair; the last
daily key is resolved once as a literal so later scans can prune on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Indicator codes whose composite row comes from their last breach day (exact case).
LISTED_CODES = ["FamDegNotExt", "NumCdsDegBrut", "NumCdsDegCont", "famDegNoteInt", "CovLevRatio"]

# The external-rating family code: no breach-day count, breach carried over from the previous composite.
FAMILY_CODE = "FamDegNotExt"

INDICATOR_COLUMNS = ["alert_id", "alert_state", "alert_start", "alert_end", "is_currently_in_alert", "cod_raf",
                     "code_parent", "code_indicator", "is_overage", "overage_start", "overage_end", "weight",
                     "is_visible", "indicator_value", "date_last_financial_state", "partition_key"]


def daily_rows(indicator_alert: DataFrame, month: str) -> DataFrame:
    """Rows of the daily snapshots of ``month`` (``yyyyMM``); composites are left out."""
    k = F.col("partition_key")
    return indicator_alert.where(k.startswith(month) & k.endswith("0"))


def month_daily_keys(indicator_alert: DataFrame, month: str = "202512") -> DataFrame:
    """Distinct daily keys of the month with ``is_last`` marking the largest one."""
    last = last_daily_key(indicator_alert, month)
    keys = daily_rows(indicator_alert, month).select("partition_key").distinct()
    return keys.withColumn("is_last", F.col("partition_key") == F.lit(last))


def last_daily_key(indicator_alert: DataFrame, month: str) -> str | None:
    """The month's last daily key as a literal (one-row aggregate)."""
    return daily_rows(indicator_alert, month).agg(F.max("partition_key")).first()[0]


def _with_month_stats(indicator_alert: DataFrame, month: str) -> DataFrame:
    """Daily rows with the month statistics of their (counterparty, indicator).

    The statistics are one aggregation (partial on the map side) joined back on the pair, so a pair holding a
    large share of the rows is never gathered into one task; adaptive execution splits a skewed join partition.
    """
    d = daily_rows(indicator_alert, month)
    stats = (d.groupBy(F.col("cod_raf").alias("s_raf"), F.col("code_indicator").alias("s_code"))
             .agg(F.max("is_overage").alias("max_overage"),
                  F.max(F.when(F.col("is_overage") == 1, F.col("partition_key"))).alias("last_breach_key"),
                  F.sum("is_overage").alias("nb_is_overage_start")))
    return (d.join(stats, (d["cod_raf"] == stats["s_raf"]) & (d["code_indicator"] == stats["s_code"]))
            .drop("s_raf", "s_code"))


def indicator_last_breach(indicator_alert: DataFrame, month: str = "202512") -> DataFrame:
    """Month maximum of the breach flag and last breach key per (counterparty, indicator)."""
    return (daily_rows(indicator_alert, month).groupBy("cod_raf", "code_indicator")
            .agg(F.max("is_overage").alias("max_overage"),
                 F.max(F.when(F.col("is_overage") == 1, F.col("partition_key"))).alias("last_breach_key")))


def _month_rows(indicator_alert: DataFrame, month: str, codes: Sequence[str]) -> DataFrame:
    last = last_daily_key(indicator_alert, month)
    s = _with_month_stats(indicator_alert, month)
    listed = F.col("code_indicator").isin(*codes)
    on_last = F.col("partition_key") == F.lit(last)
    keep = ((listed & (F.col("max_overage") == 1) & (F.col("is_overage") == 1)
             & (F.col("partition_key") == F.col("last_breach_key")))
            | (listed & (F.col("max_overage") == 0) & on_last)
            | (~listed & on_last))
    return s.where(keep)


def indicator_month(indicator_alert: DataFrame, month: str = "202512",
                    codes: Sequence[str] = tuple(LISTED_CODES)) -> DataFrame:
    """Month composite rows, every indicator column, ``partition_key`` = the daily key the row came from."""
    return _month_rows(indicator_alert, month, codes).select(*INDICATOR_COLUMNS)


def _days(df: DataFrame) -> DataFrame:
    return df.withColumn("nb_is_overage_start",
                         F.when(F.col("code_indicator") != FAMILY_CODE, F.col("nb_is_overage_start")))


def indicator_days(indicator_alert: DataFrame, month: str = "202512",
                   codes: Sequence[str] = tuple(LISTED_CODES)) -> DataFrame:
    """Breach-day count of each composite row's indicator (null for the family code)."""
    return _days(_month_rows(indicator_alert, month, codes)).select(
        "cod_raf", "code_indicator", "partition_key", "nb_is_overage_start")


def indicator_child_min(indicator_alert: DataFrame, month: str = "202512") -> DataFrame:
    """Smallest child value (as text) under the family code over the month and whether it is zero."""
    d = daily_rows(indicator_alert, month).where(
        (F.col("code_parent") == FAMILY_CODE) & ~F.upper("code_indicator").contains("M12")
        & F.col("indicator_value").isNotNull() & ~F.col("indicator_value").isin("True", "False"))
    return (d.groupBy("cod_raf").agg(F.min("indicator_value").alias("indicator_value_min"))
            .withColumn("is_zero",
                        F.coalesce(F.col("indicator_value_min").try_cast("double") == 0, F.lit(False))))


def indicator_carry(indicator_alert: DataFrame, month: str = "202512", previous_key: str = "202511280001",
                    codes: Sequence[str] = tuple(LISTED_CODES), previous: DataFrame | None = None) -> DataFrame:
    """Composite rows with breach days; the family code's breach carried from the previous composite.

    ``previous`` holds the previous composite's rows (default: ``indicator_alert`` at ``previous_key``).
    """
    prev_src = previous if previous is not None else indicator_alert
    prev = (prev_src.where((F.col("partition_key") == previous_key) & (F.col("code_indicator") == FAMILY_CODE))
            .select(F.col("cod_raf").alias("p_raf"), F.col("code_indicator").alias("p_code"),
                    F.col("is_overage").alias("p_overage"), F.col("overage_start").alias("p_start")))
    child = indicator_child_min(indicator_alert, month).select(F.col("cod_raf").alias("c_raf"), "is_zero")
    rows = _days(_month_rows(indicator_alert, month, codes))
    fam = F.col("code_indicator") == FAMILY_CODE
    j = (rows.join(prev, fam & (rows["cod_raf"] == prev["p_raf"]) & (rows["code_indicator"] == prev["p_code"]),
                   "left")
         .join(child, fam & (F.col("cod_raf") == child["c_raf"]), "left"))
    now = F.col("is_overage")
    carried = (now == 0) & (F.col("p_overage") == 1) & F.coalesce(F.col("is_zero"), F.lit(False))
    result = F.when(now == 1, F.lit(1.0)).when(carried, F.lit(1.0)).when(now == 0, F.lit(0.0))
    return (j.withColumns({
        "is_overage": F.when(fam, result).otherwise(now),
        "overage_start": F.when(fam & carried, F.col("p_start")).otherwise(F.col("overage_start")),
    }).select(*INDICATOR_COLUMNS, "nb_is_overage_start"))


# Independent statements in plain SQL (default month, codes and keys), used by the tests as oracles.
_INDICATOR_SQL = """
WITH d AS (SELECT * FROM indicator_alert
           WHERE starts_with(partition_key, '202512') AND ends_with(partition_key, '0')),
s AS (SELECT cod_raf, code_indicator, max(is_overage) AS mo,
             max(CASE WHEN is_overage = 1 THEN partition_key END) AS lb, sum(is_overage) AS nb
      FROM d GROUP BY cod_raf, code_indicator),
lk AS (SELECT max(partition_key) AS l FROM d),
mon AS (
  SELECT d.*, CASE WHEN d.code_indicator <> 'FamDegNotExt' THEN s.nb END AS nb_is_overage_start
  FROM d JOIN s ON d.cod_raf = s.cod_raf AND d.code_indicator = s.code_indicator CROSS JOIN lk
  WHERE (d.code_indicator IN ('FamDegNotExt', 'NumCdsDegBrut', 'NumCdsDegCont', 'famDegNoteInt', 'CovLevRatio')
         AND ((s.mo = 1 AND d.is_overage = 1 AND d.partition_key = s.lb) OR (s.mo = 0 AND d.partition_key = lk.l)))
     OR (d.code_indicator NOT IN ('FamDegNotExt', 'NumCdsDegBrut', 'NumCdsDegCont', 'famDegNoteInt', 'CovLevRatio')
         AND d.partition_key = lk.l)),
cm AS (SELECT cod_raf, min(indicator_value) AS indicator_value_min,
              coalesce(TRY_CAST(min(indicator_value) AS DOUBLE) = 0, false) AS is_zero
       FROM d WHERE code_parent = 'FamDegNotExt' AND upper(code_indicator) NOT LIKE '%M12%'
         AND indicator_value IS NOT NULL AND indicator_value NOT IN ('True', 'False')
       GROUP BY cod_raf)
"""

_COLS = ("alert_id, alert_state, alert_start, alert_end, is_currently_in_alert, cod_raf, code_parent, "
         "code_indicator, is_overage, overage_start, overage_end, weight, is_visible, indicator_value, "
         "date_last_financial_state, partition_key")

MONTH_DAILY_KEYS_SQL = """
WITH k AS (SELECT DISTINCT partition_key FROM indicator_alert
           WHERE starts_with(partition_key, '202512') AND ends_with(partition_key, '0'))
SELECT partition_key, partition_key = (SELECT max(partition_key) FROM k) AS is_last FROM k
"""

INDICATOR_LAST_BREACH_SQL = _INDICATOR_SQL + """
SELECT cod_raf, code_indicator, mo AS max_overage, lb AS last_breach_key FROM s
"""

INDICATOR_MONTH_SQL = _INDICATOR_SQL + f"SELECT {_COLS} FROM mon"

INDICATOR_DAYS_SQL = _INDICATOR_SQL + "SELECT cod_raf, code_indicator, partition_key, nb_is_overage_start FROM mon"

INDICATOR_CHILD_MIN_SQL = _INDICATOR_SQL + "SELECT * FROM cm"

INDICATOR_CARRY_SQL = _INDICATOR_SQL + """,
p AS (SELECT cod_raf, code_indicator, is_overage AS po, overage_start AS ps FROM indicator_alert
      WHERE partition_key = '202511280001' AND code_indicator = 'FamDegNotExt'),
j AS (
  SELECT mon.*, p.po, p.ps, coalesce(cm.is_zero, false) AS z
  FROM mon LEFT JOIN p ON mon.code_indicator = 'FamDegNotExt' AND p.cod_raf = mon.cod_raf
                        AND p.code_indicator = mon.code_indicator
  LEFT JOIN cm ON mon.code_indicator = 'FamDegNotExt' AND cm.cod_raf = mon.cod_raf)
SELECT alert_id, alert_state, alert_start, alert_end, is_currently_in_alert, cod_raf, code_parent, code_indicator,
       CASE WHEN code_indicator <> 'FamDegNotExt' THEN is_overage
            WHEN is_overage = 1 THEN 1.0 WHEN is_overage = 0 AND po = 1 AND z THEN 1.0
            WHEN is_overage = 0 THEN 0.0 END AS is_overage,
       CASE WHEN code_indicator = 'FamDegNotExt' AND is_overage = 0 AND po = 1 AND z THEN ps
            ELSE overage_start END AS overage_start,
       overage_end, weight, is_visible, indicator_value, date_last_financial_state, partition_key,
       nb_is_overage_start
FROM j
"""


def indicator_breach_episodes(indicator_alert: DataFrame) -> DataFrame:
    """Unbroken runs of daily snapshots on which a counterparty's indicator was in breach.

    Dates without any snapshot don't end a run.  ``is_open`` tells whether it reaches the newest daily snapshot.
    """
    daily = daily_rows(indicator_alert, "")
    # One row per day of history, so the window over all of them stays small.
    days = daily.select("partition_key").distinct().select(
        "partition_key", F.row_number().over(Window.orderBy("partition_key")).alias("day"),
        F.lead("partition_key").over(Window.orderBy("partition_key")).isNull().alias("newest"))
    pair = ["cod_raf", "code_indicator"]
    breaches = daily.where("is_overage = 1").select(*pair, "partition_key").distinct().join(days, "partition_key")
    run = F.col("day") - F.row_number().over(Window.partitionBy(*pair).orderBy("day"))
    return (breaches.withColumn("run", run).groupBy(*pair, "run")
            .agg(F.min("partition_key").alias("first_key"), F.max("partition_key").alias("last_key"),
                 F.count("*").alias("n_days"), F.max("newest").alias("is_open")).drop("run"))


INDICATOR_BREACH_EPISODES_SQL = """
WITH days AS (SELECT partition_key AS k, lag(partition_key) OVER (ORDER BY partition_key) AS before
              FROM (SELECT DISTINCT partition_key FROM indicator_alert WHERE partition_key LIKE '%0')),
hits AS (SELECT DISTINCT cod_raf, code_indicator, k, before FROM indicator_alert JOIN days ON partition_key = k
         WHERE is_overage = 1),
marked AS (SELECT *, (lag(k) OVER w IS DISTINCT FROM before OR before IS NULL)::INT AS starts FROM hits
           WINDOW w AS (PARTITION BY cod_raf, code_indicator ORDER BY k)),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY cod_raf, code_indicator ORDER BY k) AS run FROM marked)
SELECT cod_raf, code_indicator, min(k), max(k), count(*), max(k) = (SELECT max(k) FROM days)
FROM runs GROUP BY cod_raf, code_indicator, run
"""


def breaches_of_day(indicator_alert: DataFrame) -> DataFrame:
    """Per counterparty of one snapshot, the set of its indicators in breach."""
    return indicator_alert.groupBy("cod_raf").agg(F.collect_set(F.when(F.col("is_overage") == 1, F.col("code_indicator"))).alias("today"))


def add_breaches(before: DataFrame | None, day: DataFrame) -> DataFrame:
    """Month totals with one more day: the set of indicators ``breached`` so far, ``n_breach_days_month``, and
    ``n_in_breach`` of the day, null for counterparties without indicators that day."""
    if before is None:
        rows = day.withColumns({"breached": F.array().cast("array<string>"), "n_breach_days_month": F.lit(0).cast("long")})
    else:
        rows = before.select("cod_raf", "breached", "n_breach_days_month").join(day, "cod_raf", "full_outer")
    none = F.array().cast("array<string>")
    return rows.select("cod_raf", F.when(F.col("today").isNotNull(), F.size("today").cast("long")).alias("n_in_breach"),
                       F.array_union(F.coalesce("breached", none), F.coalesce("today", none)).alias("breached"),
                       (F.coalesce("n_breach_days_month", F.lit(0)) + F.when(F.size(F.coalesce("today", none)) > 0, 1).otherwise(0)).alias("n_breach_days_month"))
