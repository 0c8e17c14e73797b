"""Reports over the versioned warehouse tables of a folder.

Each function takes ``(spark, tables_dir)`` and reads the ``dim_*`` and
``fact_orders`` tables of that folder as stored, resolving versions itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changemart.operators import analytics, changelog, facts, quality, reconcile, state
from changemart.operators.state import active_rows, latest_versions
from changemart.sources.tables import Tables
from changemart.specs import DEFAULT_PIPELINE, DIM_CUSTOMER, DIM_PRODUCTS, FACT_ORDERS, WAREHOUSE_TABLES


def latest_customer_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest stored version per customer key, tombstones included."""
    return latest_versions(Tables(spark, tables_dir)("dim_customer"), DIM_CUSTOMER)


def active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer members whose newest version is live."""
    return active_rows(Tables(spark, tables_dir)("dim_customer"), DIM_CUSTOMER)


def active_open_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product members whose newest version is live and open."""
    return active_rows(Tables(spark, tables_dir)("dim_products"), DIM_PRODUCTS, open_only=True)


def active_order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live order lines: the newest version per order and product key, not deleted."""
    return active_rows(Tables(spark, tables_dir)("fact_orders"), FACT_ORDERS)


def _warehouse(spark: SparkSession, tables_dir: str, names=WAREHOUSE_TABLES) -> dict[str, DataFrame]:
    t = Tables(spark, tables_dir)
    return {name: t(name) for name in names}


def validate_initial_load(spark: SparkSession, tables_dir: str, enforce: bool = False) -> DataFrame:
    """Row counts, duplicate fact keys and unresolved references over raw stored rows.

    With ``enforce`` the report is checked and ``ValidationFailed`` raised on any
    violation; the full-refresh job does that after writing the report.
    """
    report = quality.validate_initial_load(_warehouse(spark, tables_dir))
    return quality.enforce(report) if enforce else report


def validate_incremental_warehouse(spark: SparkSession, tables_dir: str, enforce: bool = False) -> DataFrame:
    """Duplicate active keys, dangling references and liveness of latest versions."""
    names = ("fact_orders", "dim_customer", "dim_products", "dim_employees", "dim_shippers", "dim_geography")
    report = quality.validate_incremental_warehouse(_warehouse(spark, tables_dir, names))
    return quality.enforce(report) if enforce else report


def warehouse_row_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored, active and deleted rows per warehouse table."""
    return quality.warehouse_row_health(_warehouse(spark, tables_dir))


def duplicate_geographies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live geography members that are one address up to case and outer white space."""
    return quality.duplicate_geographies(Tables(spark, tables_dir)("dim_geography"))


def facts_on_deleted_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live facts that point at a deleted customer or product."""
    t = Tables(spark, tables_dir)
    return quality.facts_on_deleted_members(t("fact_orders"), t("dim_customer"), t("dim_products"))


def moved_fact_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose stored versions fall in more than one order month."""
    return quality.moved_fact_months(Tables(spark, tables_dir)("fact_orders"))


def delivery_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, late orders, days to ship and freight per shipper and order month."""
    t = Tables(spark, tables_dir)
    return analytics.delivery_performance(t("fact_orders"), t("dim_shippers"))


def region_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and units per sales region, through the territories that employees cover."""
    t = Tables(spark, tables_dir)
    return analytics.region_sales(
        active_rows(t("fact_orders"), FACT_ORDERS), t("fact_employee_territories"), t("dim_territories"))


def reconcile_warehouse_with_source(spark: SparkSession, tables_dir: str,
                                    pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """Order lines on which the warehouse and the source state it last loaded disagree."""
    t = Tables(spark, tables_dir)
    loaded = changelog.at_watermark(t("change_log"), changelog.pipeline_watermark(t("load_watermarks"), pipeline))
    source = facts.current_order_lines(state.orders_current(loaded), state.order_details_current(loaded))
    stored = reconcile.with_source_ids(active_rows(t("fact_orders"), FACT_ORDERS), t, (DIM_PRODUCTS, DIM_CUSTOMER))
    return reconcile.disagreements(source, stored)
