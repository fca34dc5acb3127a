"""Latest known state of every credit event while event snapshots arrive as a stream.

Snapshot files of the event table land in a folder in any order.  A Structured Streaming aggregation keeps, per
event id, the row with the largest snapshot key seen so far (``max`` of a struct led by the key, held in the
state store).  In update mode only the ids changed by a micro-batch are emitted; each micro-batch writes them to
its own folder named after the batch id, overwriting it on replay, so a restart from the checkpoint neither loses
nor repeats results.  ``latest_event_state`` resolves the emitted changes into one row per id (the same ``max``),
so the answer does not depend on the order in which files arrived or on how they were grouped into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

STATE_COLUMNS = ["id", "cod_tiers_r4", "cod_type_event", "cod_statut", "date_event", "key_partition"]


def _latest(df: DataFrame) -> DataFrame:
    payload = [c for c in STATE_COLUMNS if c not in ("id", "key_partition")]
    best = F.max(F.struct("key_partition", *payload)).alias("s")
    return (df.groupBy("id").agg(best)
            .select("id", *[F.col(f"s.{c}").alias(c) for c in payload], F.col("s.key_partition").alias("key_partition")))


def start_event_state(spark: SparkSession, source_dir: str, schema: StructType, sink_dir: str, checkpoint: str,
                      file_glob: str | None = None, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Start the stream from the files under ``source_dir`` (optionally only those matching ``file_glob``).

    With ``available_now`` the query processes what has arrived, in as many micro-batches as needed, and stops.
    Returns the ``StreamingQuery``.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source_dir).select(*STATE_COLUMNS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir.rstrip('/')}/batch={batch_id}")

    writer = (_latest(events).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_event_state(spark: SparkSession, sink_dir: str, schema: StructType) -> DataFrame:
    """One row per event id from everything the stream has emitted so far."""
    state_schema = StructType([schema[c] for c in STATE_COLUMNS])
    try:
        emitted = spark.read.schema(state_schema).parquet(sink_dir)
    except AnalysisException:
        # Nothing has been emitted yet: no batch folder exists.
        emitted = spark.createDataFrame([], state_schema)
    return _latest(emitted).select(*STATE_COLUMNS)


def event_state(spark: SparkSession, source_dir: str, schema: StructType, work_dir: str,
                file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the stream over what has arrived, then return the latest state of every event."""
    sink, checkpoint = f"{work_dir.rstrip('/')}/emitted", f"{work_dir.rstrip('/')}/checkpoint"
    q = start_event_state(spark, source_dir, schema, sink, checkpoint, file_glob, max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"event state stream failed: {q.exception()}")
    return latest_event_state(spark, sink, schema)


# Independent statement in plain SQL of the final state, used by the tests as an oracle.
EVENT_STATE_SQL = """
SELECT DISTINCT id, cod_tiers_r4, cod_type_event, cod_statut, date_event, key_partition FROM risk_event
QUALIFY key_partition = max(key_partition) OVER (PARTITION BY id)
"""
