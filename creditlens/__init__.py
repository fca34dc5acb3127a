"""creditlens: credit-risk batch analytics on Spark DataFrames.

Sub-packages:

* ``functions``  -- Column expressions: calendar and snapshot-key arithmetic, rule waterfalls, flag normalisers.
* ``operators``  -- generic DataFrame operators: latest-row selection, snapshot resolution, conditional aggregates.
* ``sources``    -- reading the snapshot tables.
* ``loads``      -- the write path: partition overwrite, staged loads, count reconciliation, audit trail, CSV export.
* ``plans``      -- the domain pipelines (filings, ratings, arrears, groups, watch list, procedures, indicators,
  waivers, audit reports) and the whole jobs that store their results.
* ``streaming``  -- Structured Streaming form of the event-state tracker.
"""

__all__ = ["functions", "operators", "sources", "loads", "plans", "streaming"]
