"""Restructuring waivers: each counterparty's latest waived dossier with an LT7 concession.

* ``waiver_latest`` -- non-abandoned dossiers with a concession of type LT7 and both dates present; rows ranked
  first by decision date then concession date, ties kept.
* ``waiver_latest_one`` -- missing dates allowed (they sort last); exactly one dossier per counterparty, the
  highest dossier number breaking ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.latest import desc, top_one, top_ranked
from creditlens.sources.tables import snapshot

COLUMNS = ["di_ndema", "di_ldoss", "tci_craf", "dt_val_dc", "dat_val_conc", "lib_nouvelle_conc"]


def _waived(waiver_case: DataFrame, key: str) -> DataFrame:
    return snapshot(waiver_case, key).where(
        F.col("di_statu").isNotNull() & (F.upper("di_statu") != "ABA") & F.col("c_id").isNotNull()
        & (F.upper("cty_id") == "LT7"))


def _project(df: DataFrame) -> DataFrame:
    return df.select("di_ndema", "di_ldoss", "tci_craf", F.col("ag_dec_dcrea").alias("dt_val_dc"),
                     F.col("vdate").alias("dat_val_conc"), F.col("dc_nconc").alias("lib_nouvelle_conc"))


def waiver_latest(waiver_case: DataFrame, key: str = "202512310000") -> DataFrame:
    """Latest decided waived dossiers per counterparty (ties and repeated rows kept)."""
    w = _waived(waiver_case, key).where(F.col("ag_dec_dcrea").isNotNull() & F.col("vdate").isNotNull())
    return _project(top_ranked(w, ["tci_craf"], [desc("ag_dec_dcrea"), desc("vdate")]))


def waiver_latest_one(waiver_case: DataFrame, key: str = "202512310000") -> DataFrame:
    """One waived dossier per counterparty: decision date, then concession date (nulls last), then number."""
    w = _project(_waived(waiver_case, key))
    return top_one(w, ["tci_craf"], [desc("dt_val_dc"), desc("dat_val_conc"), desc("di_ndema")])


# Independent statements in plain SQL (default key), used by the tests as oracles.
WAIVER_LATEST_SQL = """
SELECT di_ndema, di_ldoss, tci_craf, ag_dec_dcrea AS dt_val_dc, vdate AS dat_val_conc, dc_nconc AS lib_nouvelle_conc
FROM waiver_case
WHERE key_partition = '202512310000' AND di_statu IS NOT NULL AND upper(di_statu) <> 'ABA' AND c_id IS NOT NULL
  AND upper(cty_id) = 'LT7' AND ag_dec_dcrea IS NOT NULL AND vdate IS NOT NULL
QUALIFY rank() OVER (PARTITION BY tci_craf ORDER BY ag_dec_dcrea DESC, vdate DESC) = 1
"""

# The sort values of the one row kept per counterparty (the row itself may be any of equally ranked rows).
WAIVER_LATEST_ONE_KEYS_SQL = """
SELECT tci_craf, ag_dec_dcrea AS dt_val_dc, vdate AS dat_val_conc, di_ndema
FROM waiver_case
WHERE key_partition = '202512310000' AND upper(di_statu) <> 'ABA' AND c_id IS NOT NULL AND upper(cty_id) = 'LT7'
QUALIFY row_number() OVER (PARTITION BY tci_craf
                           ORDER BY ag_dec_dcrea DESC NULLS LAST, vdate DESC NULLS LAST, di_ndema DESC) = 1
"""
