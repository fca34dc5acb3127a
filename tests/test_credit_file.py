"""The credit file against the reports it brings together, and the plan of its joins."""

from __future__ import annotations

import contextlib
import io
import os
import uuid

from creditlens import runs
from creditlens.loads.tables import write_bucketed
from creditlens.plans import credit_file
from creditlens.sources.tables import read_table

KEY = "202512310000"


def test_bucketed_parts_are_joined_where_they_are(spark, scratch_dir):
    name = f"b_{uuid.uuid4().hex[:8]}"
    frames = {"codes": ["cod_raf string, cod_tiers_r4 long", ("A", 1)], **{c: [f"cod_raf string, {c} int", ("A", 1)] for c in credit_file.VALUES}}
    stored = {c: write_bucketed(spark.createDataFrame([row], schema), f"{name}_{c}", f"{scratch_dir}/{name}/{c}", "cod_raf", 4) for c, (schema, row) in frames.items()}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # small tables would be broadcast
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            credit_file.combined(stored.pop("codes"), stored).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert out.getvalue().count("SortMergeJoin") == len(credit_file.VALUES) and "Exchange" not in out.getvalue()
