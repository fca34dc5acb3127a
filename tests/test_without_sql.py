"""Reports whose result cannot be written as one exact SQL statement: checked against a brute-force computation
of the same rule, against exact counts within the promised tolerance, or by their defining properties."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from pyspark.sql import functions as F

from creditlens import runs
from creditlens.functions.calendar import key_to_date
from creditlens.plans import counterparties, waivers
from creditlens.sources.tables import read_table
from oracle import duck_rows, spark_rows


def _walk(heads: dict, code: str):
    """The rule itself, one code at a time: follow valid links until a top or a repeat."""
    seen, cur, depth = {code}, code, 0
    while True:
        nxt = heads.get(cur)
        if nxt is None or nxt == cur or nxt not in heads:
            return cur, depth
        depth += 1
        if nxt in seen:
            return None, depth
        seen.add(nxt)
        cur = nxt


def _check_heads(spark, df_rows, pairs):
    heads = {}
    for code, head in pairs:
        heads.setdefault(code, head)
    want = {c: _walk(heads, c) for c in heads}
    got = {r[0]: (r[1], r[2]) for r in df_rows}
    assert got == want


def test_group_ultimate_head_matches_the_walk(spark, sf_small):
    pairs = duck_rows(sf_small, "SELECT cd_raf, cd_raf_tete FROM cpty_ref WHERE key_partition = '202512310000'")
    _check_heads(spark, spark_rows(runs.group_ultimate_head(spark, sf_small)), pairs)


def test_group_ultimate_head_chains_loops_and_missing_heads(spark):
    # Made-up links: a chain of three, a two-code loop with a tail, a self head, a null head, a missing head.
    rows = [("A", "B"), ("B", "C"), ("C", "C"), ("X", "Y"), ("Y", "X"), ("T", "X"), ("N", None), ("M", "ZZ"),
            ("L1", "L2"), ("L2", "L3"), ("L3", "L4"), ("L4", "L5"), ("L5", "L6"), ("L6", None),
            ("C1", "C2"), ("C2", "C3"), ("C3", "C4"), ("C4", "C5"), ("C5", "C1"),
            ("U1", "U2"), ("U2", "U3"), ("U3", "C3")]
    df = spark.createDataFrame([(a, b, "k") for a, b in rows], "cd_raf string, cd_raf_tete string, key_partition string")
    out = spark_rows(counterparties.group_ultimate_head(df, "k"))
    _check_heads(spark, out, rows)
    got = {r[0]: (r[1], r[2]) for r in out}
    assert got["A"] == ("C", 2) and got["X"] == (None, 2) and got["T"] == (None, 3) and got["L1"] == ("L6", 5)
    assert got["C1"] == (None, 5) and got["U1"] == (None, 8)


def test_waiver_latest_one_keeps_one_best_row(spark, sf_small, odd_dir):
    for root in (sf_small, odd_dir):
        got = spark_rows(runs.waiver_latest_one(spark, root).select("tci_craf", "dt_val_dc", "dat_val_conc", "di_ndema"))
        want = duck_rows(root, waivers.WAIVER_LATEST_ONE_KEYS_SQL)
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_event_counterparties_approx_within_tolerance(spark, sf_small):
    exact = dict(duck_rows(sf_small, """
        SELECT cod_type_event, count(DISTINCT cod_tiers_r4) FROM risk_event
        WHERE key_partition = '202512310000' GROUP BY cod_type_event"""))
    got = dict(spark_rows(runs.event_counterparties_approx(spark, sf_small)))
    assert set(got) == set(exact)
    for code, n in exact.items():
        if n < 100:
            assert got[code] == n, code
        else:
            assert abs(got[code] - n) <= 0.05 * n, code


def test_arrears_days_quantiles_rank_within_one_percent(spark, sf_small, odd_dir):
    for root in (sf_small, odd_dir):
        values = {}
        for k, v in duck_rows(root, "SELECT partition_key, nbjourimp FROM arrears_stock"):
            values.setdefault(k, [])
            if v is not None:
                values[k].append(v)
        got = {r[0]: r[1:] for r in spark_rows(runs.arrears_days_quantiles(spark, root))}
        assert set(got) == set(values)
        for k, vals in values.items():
            n, p50, p90 = got[k]
            assert n == len(vals)
            if not vals:
                assert p50 is None and p90 is None
                continue
            vals.sort()
            for q, p in ((0.5, p50), (0.9, p90)):
                lo = sum(1 for v in vals if v < p)
                hi = sum(1 for v in vals if v <= p)
                target = q * len(vals)
                tol = 0.01 * len(vals) + 1
                assert lo - tol <= target <= hi + tol, (k, q)


def test_rating_change_lines_up_the_three_snapshots(spark, sf_small):
    df = runs.rating_change(spark, sf_small)
    assert df.where(F.col("cod_tiers_r4").isNull()).count() == 0
    assert df.count() == df.distinct().count()
    # Every today's note is a top note of rating_latest for the same counterparty, agency and type.
    latest = runs.rating_latest(spark, sf_small).select("cod_tiers_r4", "cod_agence", "cod_type_note",
                                                        F.col("cod_note").alias("cod_note_j"))
    j = df.where(F.col("cod_note_j").isNotNull()).join(
        latest, ["cod_tiers_r4", "cod_agence", "cod_type_note", "cod_note_j"], "left_anti")
    assert j.count() == 0
    bad = df.where(F.col("cod_rang_j").isNotNull() & F.col("cod_rang_j1").isNotNull()
                   & (F.col("mnt_var_note_j1") != (F.col("cod_rang_j") - F.col("cod_rang_j1")).cast("string")))
    assert bad.count() == 0
    assert all(not isinstance(r[0], float) or not math.isnan(r[0]) for r in df.select("cod_rang_j").collect())


def test_default_status_model_beats_chance_on_held_out_counterparties(spark, sf_small):
    scored = runs.default_status_model(spark, sf_small)
    held = [(r[0], r[1]) for r in scored.where(~F.col("in_training")).select("label", "p_default").collect()]
    pos = [p for y, p in held if y == 1.0]
    neg = [p for y, p in held if y == 0.0]
    assert pos and neg
    # Area under the ROC curve by pair counting.
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    auc = wins / (len(pos) * len(neg))
    assert auc > 0.6, auc
    assert scored.count() == scored.select("cod_tiers_r4").distinct().count()


def test_trigger_flags_v1_properties(spark, sf_small):
    v1 = runs.trigger_flags_v1(spark, sf_small)
    assert v1.count() == v1.distinct().count()
    assert v1.where(F.col("flg_ca_raf").isNull()).count() == 0
    assert v1.where((F.col("flg_ca_raf") == "O") != F.col("dat_trigger_activation").isNotNull()).count() == 0
    # Rows come only from counterparties of the latest filings (ranks can leave a counterparty without a row).
    latest = runs.filing_latest(spark, sf_small).select("cod_raf").distinct()
    assert v1.join(latest, "cod_raf", "left_anti").count() == 0


def test_load_reconcile_records_ok(spark, sf_small):
    rows = runs.load_reconcile(spark, sf_small).collect()
    assert len(rows) == 1
    assert rows[0]["event"] == "Consistency Control OK"
    assert rows[0]["computed_rows"] == rows[0]["loaded_rows"] == runs.trigger_flags(spark, sf_small).count()


def test_rating_stage_migration_counts_counterparties(spark, sf_small):
    stage = lambda rank: "none" if rank is None else "1" if rank <= 7 else "2" if rank <= 10 else "3"
    moves, totals = defaultdict(set), Counter()
    for r in runs.rating_change(spark, sf_small).collect():
        moves[r.cod_agence, r.cod_type_note, r.cod_stage_m12 or "none", stage(r.cod_rang_j)].add(r.cod_tiers_r4)
    for k, members in moves.items():
        totals[k[:3]] += len(members)
    found = {tuple(r)[:4]: (r.n, round(r.share, 9)) for r in runs.rating_stage_migration(spark, sf_small).collect()}
    assert found == {k: (len(m), round(len(m) / totals[k[:3]], 9)) for k, m in moves.items()}
