"""Counterparty reference: role-slot units and group-head chains.

* ``slot_unit_pick`` -- the unit held in a counterparty's first principal ('PIV') role slot, its label from the
  unit-label parameter list, and whether its managing unit appears in its relation model.
* ``group_ultimate_head`` -- the top of each group-head chain, found by pointer doubling: every round joins the
  pointers that aren't at a top yet with all pointers, so a chain of length ``d`` needs ``log2(d)`` rounds, not ``d``.
  Chains that run into a loop are resolved by doubling as well.  Lineage is cut after every round with a
  reliable checkpoint.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.rules import in_any, slot_pick, yn
from creditlens.operators.lineage import cut_lineage
from creditlens.sources.tables import snapshot

# Role of the principal slot, compared exactly.
PRINCIPAL_ROLE = "PIV"


def unit_labels(ref_param: DataFrame, label_key: str) -> DataFrame:
    """Unit code -> smallest label, from the 'UFO_LABEL' parameter list at ``label_key``."""
    return (snapshot(ref_param, label_key).where(F.col("cod_param") == "UFO_LABEL")
            .groupBy(F.col("cod_val").alias("l_unit")).agg(F.min("cod_val_2").alias("unit_label")))


def slot_unit_pick(cpty_ref: DataFrame, ref_param: DataFrame, key: str = "202512310000",
                   label_key: str = "202512300000") -> DataFrame:
    """Per counterparty row: principal-slot unit, its label, and 'Y'/'N' for managing unit in the model."""
    c = snapshot(cpty_ref, key).select(
        "cd_raf", slot_pick("ctrres", "cosgst", PRINCIPAL_ROLE).alias("piv_unit"),
        yn(in_any("coufid", "model_ctrres")).alias("unit_in_model"))
    labels = unit_labels(ref_param, label_key)
    return (c.join(labels, c["piv_unit"] == labels["l_unit"], "left")
            .select("cd_raf", "piv_unit", "unit_label", "unit_in_model"))


def group_ultimate_head(cpty_ref: DataFrame, key: str = "202512310000") -> DataFrame:
    """Per code at ``key``: the last code reached by following head links, and the number of links followed.

    A link is followed only to a different code that exists at ``key``.  A walk that meets a code twice has no
    top (null head); its depth is the number of links followed until the repeat.
    """
    nodes = (snapshot(cpty_ref, key).select("cd_raf", "cd_raf_tete").dropDuplicates(["cd_raf"]))
    ids = nodes.select(F.col("cd_raf").alias("t_raf"))
    # One step: the next code, when the link is valid.
    step = (nodes.join(ids, nodes["cd_raf_tete"] == ids["t_raf"], "left")
            .select("cd_raf", F.when(F.col("t_raf").isNotNull() & (F.col("cd_raf_tete") != F.col("cd_raf")),
                                     F.col("t_raf")).alias("nxt")))
    step = cut_lineage(step)
    # Jump table: position after up to 2^r links, links taken, and whether the position is a chain top.
    top_flag = step.select(F.col("cd_raf").alias("p"), F.col("nxt").isNull().alias("p_top"))
    jump = (step.select("cd_raf", F.coalesce("nxt", "cd_raf").alias("pos"),
                        F.when(F.col("nxt").isNull(), 0).otherwise(1).alias("depth"))
            .join(top_flag, F.col("pos") == F.col("p")).select("cd_raf", "pos", "depth",
                                                              F.col("p_top").alias("done")))
    jump = cut_lineage(jump)
    # Only codes without a top yet are joined and written again.  Each round doubles the length of the chains it ends; a
    # longer chain holds a chain of every smaller length, so a round that ends none leaves only walks into loops.
    finished, walking = jump.where("done"), jump.where("not done")
    left, before = walking.count(), None
    while left and left != before:
        known = finished.unionByName(walking).select(*[F.col(c).alias(f"j_{c}") for c in jump.columns])
        moved = cut_lineage(walking.join(known, F.col("pos") == F.col("j_cd_raf"))
                            .select("cd_raf", F.col("j_pos").alias("pos"), (F.col("depth") + F.col("j_depth")).alias("depth"),
                                    F.col("j_done").alias("done")))
        finished, walking = finished.unionByName(moved.where("done")), moved.where("not done")
        left, before = walking.count(), left
    finished = finished.select("cd_raf", F.col("pos").alias("ultimate_head"), F.col("depth").cast("int").alias("depth"))
    looping = walking.select("cd_raf")
    return finished.unionByName(_loop_depths(looping, step))


def _loop_depths(looping: DataFrame, step: DataFrame) -> DataFrame:
    """Walks that never reach a top run into a loop; their depth is the tail length plus the loop length.

    All three parts use pointer doubling over the looping codes only, so the rounds grow with the logarithm of
    their number: (1) after enough doublings every pointer sits on a loop, so the pointers' targets are the loop
    codes; (2) the smallest code seen while doubling along a loop labels the loop, and the loop length is the
    count of codes with that label; (3) the tail length of the other codes is found like the chain depth, with
    loop codes as the stopping points.
    """
    n = looping.count()
    if n == 0:
        return looping.select("cd_raf", F.lit(None).cast("string").alias("ultimate_head"),
                              F.lit(None).cast("int").alias("depth"))
    rounds = max(1, math.ceil(math.log2(n)) + 1)
    nxt = (step.join(looping, "cd_raf", "left_semi")
           .select("cd_raf", F.col("nxt").alias("pos")))
    nxt = cut_lineage(nxt)

    def double(frame: DataFrame, carry: list[str], combine) -> DataFrame:
        other = frame.select(F.col("cd_raf").alias("o_raf"), F.col("pos").alias("o_pos"),
                             *[F.col(c).alias(f"o_{c}") for c in carry])
        j = frame.join(other, frame["pos"] == other["o_raf"])
        return cut_lineage(j.select("cd_raf", F.col("o_pos").alias("pos"), *combine()))

    # (1) loop codes: the targets of pointers that have moved at least n links.
    far = nxt
    for _ in range(rounds):
        far = double(far, [], lambda: [])
    on_loop = far.select(F.col("pos").alias("cd_raf")).distinct()
    on_loop = cut_lineage(on_loop)
    # (2) loop label (smallest code on the loop) and loop length.
    lab = (nxt.join(on_loop, "cd_raf", "left_semi")
           .select("cd_raf", "pos", F.least("cd_raf", "pos").alias("lab")))
    for _ in range(rounds):
        lab = double(lab, ["lab"], lambda: [F.least(F.col("lab"), F.col("o_lab")).alias("lab")])
    length = lab.groupBy("lab").agg(F.count(F.lit(1)).alias("loop_len"))
    loop_len = (lab.join(length, "lab").select(F.col("cd_raf").alias("l_raf"), "loop_len"))
    loop_len = cut_lineage(loop_len)
    # (3) tail: links until the first loop code.
    is_loop = on_loop.select(F.col("cd_raf").alias("p"), F.lit(True).alias("p_loop"))
    tail = (nxt.join(is_loop, nxt["cd_raf"] == is_loop["p"], "left")
            .select("cd_raf", F.when(F.col("p_loop"), F.col("cd_raf")).otherwise(F.col("pos")).alias("pos"),
                    F.when(F.col("p_loop"), 0).otherwise(1).alias("t")))
    tail = tail.join(is_loop, tail["pos"] == is_loop["p"], "left").select(
        "cd_raf", "pos", "t", F.coalesce("p_loop", F.lit(False)).alias("done"))
    tail = cut_lineage(tail)
    for _ in range(rounds):
        if tail.where(~F.col("done")).limit(1).count() == 0:
            break
        tail = double(tail, ["t", "done"], lambda: [
            F.when(F.col("done"), F.col("t")).otherwise(F.col("t") + F.col("o_t")).alias("t"),
            (F.col("done") | F.col("o_done")).alias("done")])
    return (tail.join(loop_len, tail["pos"] == loop_len["l_raf"])
            .select("cd_raf", F.lit(None).cast("string").alias("ultimate_head"),
                    (F.col("t") + F.col("loop_len")).cast("int").alias("depth")))


# Independent statement in plain SQL (default keys), used by the tests as an oracle.
SLOT_UNIT_PICK_SQL = """
WITH c AS (SELECT cd_raf, coufid, model_ctrres, cosgst[list_position(ctrres, 'PIV')] AS piv_unit
           FROM cpty_ref WHERE key_partition = '202512310000'),
l AS (SELECT cod_val, min(cod_val_2) AS unit_label FROM ref_param
      WHERE key_partition = '202512300000' AND cod_param = 'UFO_LABEL' GROUP BY cod_val)
SELECT c.cd_raf, c.piv_unit, l.unit_label,
       CASE WHEN c.coufid IS NOT NULL AND list_contains(c.model_ctrres, c.coufid) THEN 'Y' ELSE 'N' END
         AS unit_in_model
FROM c LEFT JOIN l ON l.cod_val = c.piv_unit
"""
