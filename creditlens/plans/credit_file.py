"""The credit file: what all reports say about each counterparty, in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.snapshots import latest_key_at_or_below, latest_key_below
from creditlens.plans import arrears, filings, groups, procedures, ratings, waivers, watch
from creditlens.sources.tables import snapshot

CODES = ["cod_raf", "cod_tiers_r4"]
# Columns of the file, and what stands in for a counterparty without a value.
VALUES = {"wl_level": None, "default_status": None, "missing_accounts": None, "notch_change": None, "phasys_type": None, "group_doubtful": None,
          "exposure_amount": None, "arrears_90d": "N", "has_waiver": "N", "n_breaches": 0}


def counterparties(cpty_ref: DataFrame, key: str) -> DataFrame:
    """Both codes of each counterparty of a snapshot."""
    return snapshot(cpty_ref, key).select(F.col("cd_raf").alias("cod_raf"), "cod_tiers_r4").dropDuplicates(["cod_raf"])


def parts(t: dict[str, DataFrame], key: str) -> dict[str, DataFrame]:
    """One frame per column of the file: the codes that its report carries, and the column."""
    filing_key = latest_key_at_or_below(t["fin_statement"], "key_partition", key) or key
    exposure_key = latest_key_below(t["exposure"], "partition_key", key)
    changes = ratings.rating_change(t["rating_note"], t["ref_param"], t["cpty_ref"], key)
    late = arrears.arrears_flags(t["arrears_stock"], t["watchlist"], t["cpty_ref"], key).where("flg_is_defaut_paiement_sup_90j = 'Y'")
    return {
        "wl_level": watch.watch_current_previous(t["watchlist"], key).select("cod_tiers_r4", F.col("current_wl_level").alias("wl_level")),
        "default_status": snapshot(t["mdc_status"], key).groupBy("cod_tiers_r4").agg(F.max_by("status", "id").alias("default_status")),
        # 'O' comes after 'N'.
        "missing_accounts": filings.trigger_flags(t["fin_statement"], filing_key).groupBy("cod_raf").agg(F.max("flg_ca_raf").alias("missing_accounts")),
        "notch_change": changes.groupBy(*CODES).agg(F.max(F.col("cod_rang_j") - F.col("cod_rang_m12")).alias("notch_change")),
        "phasys_type": procedures.procedure_type(t["risk_event"], t["exposure"], t["cpty_ref"], key).select(*CODES, "phasys_type"),
        "group_doubtful": groups.group_doubtful(t["cpty_ref"], t["watchlist"], key).select("cod_raf", F.col("flg_ctp_douteux").alias("group_doubtful")),
        "exposure_amount": (groups.exposure_global(t["exposure"]).where(F.col("partition_key") == F.lit(exposure_key))
                            .groupBy("cod_raf").agg(F.max("mt_expo_global").alias("exposure_amount"))),
        "arrears_90d": late.select("cod_raf", F.lit("Y").alias("arrears_90d")),
        "has_waiver": waivers.waiver_latest(t["waiver_case"], key).select(F.col("tci_craf").alias("cod_raf"), F.lit("Y").alias("has_waiver")),
        "n_breaches": snapshot(t["indicator_alert"], key).groupBy("cod_raf").agg(F.count_if(F.col("is_overage") == 1).alias("n_breaches")),
    }


def by_code(part: DataFrame, codes: DataFrame, column: str) -> DataFrame:
    """One row per ``cod_raf``: the value of the counterparty that has all codes which the part carries."""
    on = [c for c in CODES if c in part.columns]
    matched = part if on == ["cod_raf"] else part.join(codes, on)
    return matched.select("cod_raf", column).where("cod_raf is not null").dropDuplicates(["cod_raf"])


def combined(codes: DataFrame, found: dict[str, DataFrame]) -> DataFrame:
    """The file: every counterparty with its value from each part."""
    for part in found.values():
        codes = codes.join(part, "cod_raf", "left")
    return codes.select(*CODES, *[F.col(c) if v is None else F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in VALUES.items()])
