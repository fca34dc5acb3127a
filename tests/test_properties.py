"""Properties that follow from the definitions: disjoint and covering rule branches, stable carry-forward,
groups split between representative branches, and uniqueness of one-row-per-key reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from creditlens import runs
from creditlens.sources.tables import read_table


def _ids(df, col="cod_raf"):
    return {r[0] for r in df.select(col).distinct().collect()}


def test_trigger_rules_are_disjoint_and_cover_the_latest_filings(spark, sf_small, odd_dir):
    for root in (sf_small, odd_dir):
        r1, r2, r3 = (_ids(getattr(runs, f"trigger_rule{i}")(spark, root)) for i in (1, 2, 3))
        assert not (r1 & r2) and not (r1 & r3) and not (r2 & r3)
        assert r1 | r2 | r3 == _ids(runs.filing_latest(spark, root))


def test_representative_branches_split_the_groups(spark, sf_small, odd_dir):
    for root in (sf_small, odd_dir):
        sizes = runs.group_sizes(spark, root)
        several = _ids(sizes.where(F.col("n_level3") > 1), "id_group")
        before = _ids(runs.group_rep_before(spark, root), "id_group")
        after = _ids(runs.group_rep_after(spark, root), "id_group")
        assert not (before & after)
        assert before | after == several
        rep = runs.group_representative(spark, root)
        with_rep = _ids(rep.where(F.col("cod_raf_default").isNotNull()), "id_group")
        assert with_rep == _ids(sizes.where(F.col("n_level3") >= 1), "id_group")


def test_one_row_per_key(spark, sf_small, odd_dir):
    checks = {"waiver_latest_one": ["tci_craf"], "watch_current_previous": ["cod_tiers_r4"],
              "group_members": ["cod_raf"], "event_first_active": ["cod_tiers_r4"], "event_flags": ["cod_raf"],
              "slot_unit_pick": ["cd_raf"], "status_only": ["cod_tiers_r4"], "indicator_child_min": ["cod_raf"],
              "group_ultimate_head": ["cd_raf"], "audit_next_ids": ["app"], "event_state_stream": ["id"]}
    for root in (sf_small, odd_dir):
        for name, key in checks.items():
            df = getattr(runs, name)(spark, root)
            assert df.count() == df.select(*key).distinct().count(), (root, name)
