"""Reports over the raw change stream and the staged change log of a folder.

Each function takes ``(spark, tables_dir)`` and reads ``cdc_messages``,
``change_log`` and ``load_watermarks`` from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changemart.operators import changelog, envelope, history, incremental, products, state
from changemart.sources.tables import Tables
from changemart.specs import DEFAULT_PIPELINE


def decode_change_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat change events of every change record on the stream, copies kept."""
    return envelope.decode_envelopes(Tables(spark, tables_dir)("cdc_messages"))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str, pipeline: str = "change_ingest",
                            work_dir: str | None = None) -> DataFrame:
    """Records that are not usable change events, with position, reason and raw text.

    The records are also appended, with the pipeline name and a creation time, to
    the ``pipeline_errors`` table of a store (a fresh one under the shared folder by
    default); the rows written are returned, read back.
    """
    from changemart.plans.jobs import open_store
    from changemart.plans.loading import utc_now
    from changemart.sources.store import Commit

    store = open_store(spark, tables_dir, work_dir, "quarantine")
    bad = envelope.quarantine_events(Tables(spark, tables_dir)("cdc_messages"))
    rows = bad.select(
        F.lit(pipeline).alias("pipeline_name"), "kafka_topic", "kafka_partition", "kafka_offset",
        "error_type", F.col("error_type").alias("error_message"), "raw_event",
        F.lit(utc_now()).cast("timestamp").alias("created_at"),
    )
    batch_id = store.next_batch_id()
    version = store.stage("pipeline_errors", rows, batch_id)
    store.commit(Commit(batch_id=batch_id, appended={"pipeline_errors": version}))
    return store.version("pipeline_errors", version).select(
        "kafka_topic", "kafka_partition", "kafka_offset", "error_type", "raw_event")


def log_offset_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range held and positions missing per topic partition of the log."""
    return changelog.log_offset_coverage(Tables(spark, tables_dir)("change_log"))


def reconcile_ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: change positions on the stream against those in the log."""
    t = Tables(spark, tables_dir)
    return changelog.reconcile_ingest_counts(t("cdc_messages"), t("change_log"))


def customers_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current Customers table rebuilt from the whole log."""
    return state.customers_current(Tables(spark, tables_dir)("change_log"))


def products_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current Products table rebuilt from the whole log."""
    return state.products_current(Tables(spark, tables_dir)("change_log"))


def orders_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current Orders table rebuilt from the whole log."""
    return state.orders_current(Tables(spark, tables_dir)("change_log"))


def order_details_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current Order Details table rebuilt from the whole log."""
    return state.order_details_current(Tables(spark, tables_dir)("change_log"))


def orders_at_watermark(spark: SparkSession, tables_dir: str, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """Current Orders as the loader last saw it: events at or below its watermark."""
    t = Tables(spark, tables_dir)
    mark = changelog.pipeline_watermark(t("load_watermarks"), pipeline)
    return changelog.orders_current_at(t("change_log"), mark)


def customer_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged customer change with old and new values, numbered per customer."""
    return changelog.customer_change_history(Tables(spark, tables_dir)("change_log"))


def out_of_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose source time runs backwards against the row's previous event."""
    return changelog.out_of_order_changes(Tables(spark, tables_dir)("change_log"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many events arrived after a newer one of their row, per table and day."""
    return changelog.late_arrival_report(Tables(spark, tables_dir)("change_log"))


def product_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's validity periods rebuilt from the log."""
    return history.product_version_history(Tables(spark, tables_dir)("change_log"))


def list_price_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price of each newly entered order line beside the list price at that moment."""
    return products.list_price_audit(Tables(spark, tables_dir)("change_log"))


def daily_stock_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock levels of each product at the end of every day, and the lowest stock of the day."""
    return products.daily_stock_levels(Tables(spark, tables_dir)("change_log"))


def source_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of each source table's row images, to detect a changed source schema."""
    return history.source_field_report(Tables(spark, tables_dir)("change_log"))


def most_changed_keys(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most frequently changed source rows per table."""
    return changelog.most_changed_keys(Tables(spark, tables_dir)("change_log"), k)


def pending_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unprocessed backlog per source table and operation."""
    return changelog.pending_summary(Tables(spark, tables_dir)("change_log"))


def loader_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watermark, log end and pending events of each loader."""
    t = Tables(spark, tables_dir)
    return changelog.loader_status(t("change_log"), t("load_watermarks"))


def loader_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each loader trails the log, in events and ingest time."""
    t = Tables(spark, tables_dir)
    return changelog.loader_lag(t("change_log"), t("load_watermarks"))


def stranded_events(spark: SparkSession, tables_dir: str, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """Events the watermark passed that were never processed."""
    t = Tables(spark, tables_dir)
    return changelog.stranded_events(t("change_log"), changelog.pipeline_watermark(t("load_watermarks"), pipeline))


def ingest_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate capture-to-log delay percentiles per source table."""
    return changelog.ingest_latency_percentiles(Tables(spark, tables_dir)("change_log"))


def _watermark(t: Tables, pipeline: str) -> int:
    return incremental.watermark_value(t("load_watermarks"), pipeline)


def pending_batch(spark: SparkSession, tables_dir: str, limit: int | None = 1000,
                  pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """The next batch of the incremental loader: first pending events above its watermark."""
    t = Tables(spark, tables_dir)
    return incremental.pending_batch(t("change_log"), _watermark(t, pipeline), limit)


def unsupported_source_tables(spark: SparkSession, tables_dir: str,
                              pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """Source tables among pending events that the loader cannot apply."""
    t = Tables(spark, tables_dir)
    return incremental.unsupported_tables(incremental.pending_events(t("change_log"), _watermark(t, pipeline)))


def affected_orders(spark: SparkSession, tables_dir: str, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """Orders whose facts the pending events require to be rebuilt."""
    t = Tables(spark, tables_dir)
    return incremental.affected_orders(incremental.pending_events(t("change_log"), _watermark(t, pipeline)))


def changed_dimension_keys(spark: SparkSession, tables_dir: str,
                           pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """Customers and products the pending events require to be upserted or tombstoned."""
    t = Tables(spark, tables_dir)
    return incremental.changed_dimension_keys(
        incremental.pending_events(t("change_log"), _watermark(t, pipeline)))
