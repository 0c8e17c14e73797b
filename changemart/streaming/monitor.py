"""A live ingest monitor: change records per topic, operation and hour of arrival.

Each micro-batch counts its change records that no earlier batch has seen, per
topic, operation and UTC hour of the record time, and stores those counts as
increments.  The monitor's result sums the increments, so late records still
land in their own hour, and a position delivered twice counts once.  Every
batch commits its increments together with the positions counted, so a batch
that comes again, after a restart or from a new checkpoint, adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changemart.operators.envelope import is_change, parse_records
from changemart.sources.store import Commit, Store
from changemart.streaming import offsets

MONITOR_PIPELINE = "change_counts"

#: Table of the positions that the monitor has counted.
COUNTED = "counted_offsets"


def count_batch(store: Store, batch: DataFrame, pipeline: str = MONITOR_PIPELINE) -> None:
    """Add one micro-batch's new change positions to the hourly counts."""
    counted = offsets.handled(store, COUNTED)
    new = offsets.unhandled(batch, counted).persist()
    try:
        if new.isEmpty():
            return
        changes = parse_records(new).where(F.col("parsed") & is_change(F.col("op"))).dropDuplicates(offsets.POSITION)
        increments = changes.groupBy(
            "topic", F.col("op").alias("operation"), F.date_trunc("hour", "timestamp").alias("window_start"),
        ).agg(
            F.count(F.lit(1)).alias("changes"),
            F.min("timestamp").alias("first_offset_time"),
            F.max("timestamp").alias("last_offset_time"),
        )
        batch_id = store.next_batch_id()
        store.commit(Commit(
            batch_id=batch_id, pipeline_name=pipeline,
            appended={"change_count_increments": store.stage("change_count_increments", increments, batch_id)},
            replaced={COUNTED: store.stage(COUNTED, offsets.merged(counted, new), batch_id)}))
    finally:
        new.unpersist()


def change_counts(store: Store) -> DataFrame:
    """The monitor's result: changes and first/last record time per topic, operation and hour."""
    schema = ("topic string, operation string, window_start timestamp, changes bigint, "
              "first_offset_time timestamp, last_offset_time timestamp")
    if not store.has_table("change_count_increments"):
        return store.spark.createDataFrame([], schema)
    return store.table("change_count_increments").groupBy("topic", "operation", "window_start").agg(
        F.sum("changes").cast("bigint").alias("changes"),
        F.min("first_offset_time").alias("first_offset_time"),
        F.max("last_offset_time").alias("last_offset_time"),
    )


def monitor_stream(raw: DataFrame, store: Store, checkpoint: str, trigger: dict | None = None,
                   pipeline: str = MONITOR_PIPELINE) -> StreamingQuery:
    """Start the monitor over a stream of raw change records."""
    def process(batch: DataFrame, epoch_id: int) -> None:
        count_batch(store, batch, pipeline)

    return (
        raw.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .start()
    )
