"""Cutting long lineages in iterative plans.

Iterative plans (a join per round) checkpoint their state each round so that neither the plan nor a recovery after
a lost executor has to replay every earlier round.  Checkpoints go to the folder the cluster names in
``spark.checkpoint.dir``; only a local-mode session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative plans")
        d = tempfile.mkdtemp(prefix="creditlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", d)
    sc.setCheckpointDir(d)
    return d


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` (written to the checkpoint folder, survives executor loss)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
