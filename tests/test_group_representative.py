"""Default representatives of made-up groups, with the expected member written by hand."""

from __future__ import annotations

import datetime as dt

from creditlens.plans import groups
from creditlens.plans.watch import WATCH_ROW

BASE, MONTH_END = "202511280000", "202511280001"


def _watch_row(member: int, level: int, default: dt.date | None) -> dict:
    row = dict.fromkeys([*WATCH_ROW, "date_end_wl"])
    return row | {"id": member, "cod_tiers_r4": member, "wl_level": level, "mdc_default_entry_date": default, "key_partition": BASE}


def test_highest_month_end_exposure_represents_the_group(spark):
    # Group G: three members in default since before the cut.  R3 has the highest exposure, R2 only on another month end.
    members = [(1, "R1", "G"), (2, "R2", "G"), (3, "R3", "G"), (4, "R4", "H"), (5, "R5", None)]
    cpty = spark.createDataFrame([(*m, BASE) for m in members], "cod_tiers_r4 long, cd_raf string, cd_raf_tete string, key_partition string")
    old = dt.date(2019, 5, 1)
    types = {"id": "long", "cod_tiers_r4": "long", "wl_level": "int", "mdc_default_entry_date": "date"}
    rows = [_watch_row(i, 3, old if i < 3 else dt.date(2019, 6, 1)) for i in (1, 2, 3, 4)]
    watch = spark.createDataFrame([tuple(r.values()) for r in rows], ", ".join(f"{c} {types.get(c, 'string')}" for c in rows[0]))
    amounts = [("R1", 10.0, MONTH_END), ("R2", 20.0, MONTH_END), ("R2", 99.0, "202510310001"), ("R3", 30.0, MONTH_END)]
    exposure = spark.createDataFrame([("CptyReport", "000", c, "GLOBAL", "0D", m, k) for c, m, k in amounts],
                                     "flexible_key_name string, attribute_value_1 string, attribute_value_2 string, attribute_value_3 string, "
                                     "attribute_value_4 string, net_mnt double, partition_key string")
    assert [tuple(r) for r in groups.group_rep_before(cpty, watch, exposure).collect()] == [("G", "R3", dt.date(2019, 6, 1))]
    found = {r.cod_raf: (r.cod_raf_default, r.dt_default) for r in groups.group_representative(cpty, watch, exposure).collect()}
    assert found == {r: ("R3", dt.date(2019, 6, 1)) for r in ("R1", "R2", "R3")} | {"R4": ("R4", dt.date(2019, 6, 1)), "R5": (None, None)}
