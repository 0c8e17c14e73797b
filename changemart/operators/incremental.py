"""Selecting the work of one incremental batch, and committing it.

The loader's progress is a watermark: the last processed ``event_id`` per
pipeline.  Pending events are those above it that are not yet processed.  Key
sets are computed as distinct unions of both row images, so a delete or a key
change still reaches the rows it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemart.functions.images import parse_image
from changemart.operators.ordered import sequence
from changemart.specs import CUSTOMERS, ORDER_DETAILS, ORDERS, PRODUCTS, SUPPORTED_TABLE_NAMES


class MissingWatermark(RuntimeError):
    """The pipeline has no watermark row."""


def watermark_value(watermarks: DataFrame, pipeline: str) -> int:
    """The pipeline's watermark as a number; fails when it has no row."""
    rows = watermarks.where(F.col("pipeline_name") == F.lit(pipeline)).select("last_event_id").collect()
    if not rows:
        raise MissingWatermark(f"no watermark row for pipeline {pipeline!r}")
    return int(rows[0][0])


def pending_events(log: DataFrame, watermark: int) -> DataFrame:
    """Unprocessed events above the watermark."""
    return log.where((F.col("event_id") > F.lit(watermark)) & ~F.col("processed"))


def batch_upper_bound(log: DataFrame, watermark: int, limit: int | None) -> int | None:
    """The largest id among the ``limit`` smallest pending ids (None when none).

    Only the id column is sorted (an ordered limit keeps ``limit`` ids per task),
    so payloads are never shuffled to find the bound.
    """
    pending = pending_events(log.select("event_id", "processed"), watermark).select("event_id")
    if limit is not None:
        pending = pending.orderBy("event_id").limit(int(limit))
    row = pending.agg(F.max("event_id")).collect()[0][0]
    return None if row is None else int(row)


def pending_batch(log: DataFrame, watermark: int, limit: int | None = 1000) -> DataFrame:
    """The first ``limit`` pending events in log order (all when ``limit`` is None)."""
    pending = pending_events(log, watermark)
    if limit is not None:
        high = batch_upper_bound(log, watermark, limit)
        if high is None:
            return pending.where(F.lit(False)).select(
                "event_id", "source_table", "operation", "source_timestamp", "before_data", "after_data")
        pending = pending.where(F.col("event_id") <= F.lit(high))
    return pending.select(
        "event_id", "source_table", "operation", "source_timestamp", "before_data", "after_data")


def unsupported_tables(batch: DataFrame) -> DataFrame:
    """Source tables in the batch the loader does not handle, with event counts."""
    return batch.where(
        F.col("source_table").isNull() | ~F.col("source_table").isin(*SUPPORTED_TABLE_NAMES)
    ).groupBy("source_table").agg(F.count(F.lit(1)).alias("events"))


def _both_images(batch: DataFrame, table: str, field: str) -> DataFrame:
    events = batch.where(F.col("source_table") == F.lit(table))
    return events.select(F.explode(F.array(
        parse_image("before_data")[field], parse_image("after_data")[field],
    )).alias("value")).where(F.col("value").isNotNull())


def affected_orders(batch: DataFrame) -> DataFrame:
    """Orders whose header or any line the batch touches, from both images."""
    ids = _both_images(batch, ORDERS.name, "OrderID").unionByName(
        _both_images(batch, ORDER_DETAILS.name, "OrderID"))
    return ids.select(F.col("value").try_cast("bigint").alias("order_id")).where(
        F.col("order_id").isNotNull()).distinct()


def changed_dimension_keys(batch: DataFrame) -> DataFrame:
    """Customers and products whose dimension rows the batch must upsert or tombstone."""
    customers = _both_images(batch, CUSTOMERS.name, "CustomerID").select(
        F.lit("customer").alias("entity"), F.col("value").alias("natural_key"))
    products = _both_images(batch, PRODUCTS.name, "ProductID").select(
        F.lit("product").alias("entity"),
        F.col("value").try_cast("bigint").cast("string").alias("natural_key"),
    ).where(F.col("natural_key").isNotNull())
    return customers.unionByName(products).distinct()


def plan_batches(log: DataFrame, watermark: int, batch_size: int) -> DataFrame:
    """Split every pending event into consecutive batches of ``batch_size`` ids.

    Positions are numbered with a range-partitioned sequence, so no single task
    orders the whole backlog.  One row per batch: number, low (exclusive) and
    high bounds and size.
    """
    pending = pending_events(log.select("event_id", "processed"), watermark).select("event_id")
    numbered = sequence(pending, [], "event_id", name="position")
    batches = numbered.groupBy(
        ((F.col("position") - 1) / F.lit(batch_size)).cast("bigint").alias("b")
    ).agg(F.max("event_id").alias("high_event_id"), F.count(F.lit(1)).alias("events"))
    from pyspark.sql import Window

    w = Window.orderBy("b")
    return batches.select(
        (F.col("b") + 1).cast("int").alias("batch_number"),
        F.coalesce(F.lag("high_event_id").over(w), F.lit(watermark)).cast("bigint").alias("low_event_id"),
        "high_event_id", "events",
    )
