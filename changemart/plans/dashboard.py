"""Dashboard reports over a warehouse folder.

Every report reads ``fact_orders``, ``dim_geography``, ``dim_products`` and
``dim_customer`` from ``tables_dir`` and takes the dashboard's three optional
filters: order ``year``, ship-to ``country`` and product ``category``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changemart.operators import analytics, customers
from changemart.plans.jobs import live_facts
from changemart.session import prepare
from changemart.sources.store import Store
from changemart.sources.tables import Tables


def sales_lines(spark: SparkSession, tables_dir: str, year: int | None = None,
                country: str | None = None, category: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Live order lines with net value, month, country and category."""
    store = Store(prepare(spark), tables_dir, work_dir) if work_dir else None
    t = store.table if store else Tables(spark, tables_dir)
    return analytics.sales_lines(
        live_facts(store) if store else t("fact_orders"), t("dim_geography"), t("dim_products"), t("dim_customer"),
        year=year, country=country, category=category, live=store is not None,
    )


def net_revenue(spark, tables_dir, year=None, country=None, category=None, work_dir=None) -> DataFrame:
    """Net Revenue panel."""
    return analytics.net_revenue(sales_lines(spark, tables_dir, year, country, category, work_dir))


def distinct_orders(spark, tables_dir, year=None, country=None, category=None, work_dir=None) -> DataFrame:
    """Distinct Orders panel."""
    return analytics.distinct_orders(sales_lines(spark, tables_dir, year, country, category, work_dir))


def average_order_value(spark, tables_dir, year=None, country=None, category=None, work_dir=None) -> DataFrame:
    """Average Order Value panel."""
    return analytics.average_order_value(sales_lines(spark, tables_dir, year, country, category, work_dir))


def units_sold(spark, tables_dir, year=None, country=None, category=None, work_dir=None) -> DataFrame:
    """Units Sold panel."""
    return analytics.units_sold(sales_lines(spark, tables_dir, year, country, category, work_dir))


def average_discount(spark, tables_dir, year=None, country=None, category=None, work_dir=None) -> DataFrame:
    """Average Discount panel."""
    return analytics.average_discount(sales_lines(spark, tables_dir, year, country, category, work_dir))


def monthly_revenue(spark, tables_dir, year=None, country=None, category=None, work_dir=None) -> DataFrame:
    """Monthly Revenue Trend panel."""
    return analytics.monthly_revenue(sales_lines(spark, tables_dir, year, country, category, work_dir))


def monthly_order_volume(spark, tables_dir, year=None, country=None, category=None, work_dir=None) -> DataFrame:
    """Monthly Order Volume panel."""
    return analytics.monthly_order_volume(sales_lines(spark, tables_dir, year, country, category, work_dir))


def top_markets(spark, tables_dir, year=None, country=None, category=None, work_dir=None,
                k: int = analytics.DEFAULT_TOP_K) -> DataFrame:
    """Top Markets by Revenue panel."""
    return analytics.top_markets(sales_lines(spark, tables_dir, year, country, category, work_dir), k)


def category_mix(spark, tables_dir, year=None, country=None, category=None, work_dir=None) -> DataFrame:
    """Revenue Mix by Category panel."""
    return analytics.category_mix(sales_lines(spark, tables_dir, year, country, category, work_dir))


def top_products(spark, tables_dir, year=None, country=None, category=None, work_dir=None,
                 k: int = analytics.DEFAULT_TOP_K) -> DataFrame:
    """Top Products panel."""
    return analytics.top_products(sales_lines(spark, tables_dir, year, country, category, work_dir), k)


def top_customers(spark, tables_dir, year=None, country=None, category=None, work_dir=None,
                  k: int = analytics.DEFAULT_TOP_K) -> DataFrame:
    """Top Customers panel."""
    return analytics.top_customers(sales_lines(spark, tables_dir, year, country, category, work_dir), k)


def recent_orders(spark, tables_dir, year=None, country=None, category=None, work_dir=None,
                  k: int = analytics.DEFAULT_TOP_K) -> DataFrame:
    """Recent Orders panel."""
    return analytics.recent_orders(sales_lines(spark, tables_dir, year, country, category, work_dir), k)


def customer_product_kpis(spark, tables_dir, year=None, country=None, category=None, work_dir=None) -> DataFrame:
    """Customer and product KPIs."""
    return analytics.customer_product_kpis(sales_lines(spark, tables_dir, year, country, category, work_dir))


def approx_customer_product_kpis(spark, tables_dir, year=None, country=None, category=None, work_dir=None) -> DataFrame:
    """Approximate customer and product KPIs for very large fact tables."""
    return analytics.approx_customer_product_kpis(sales_lines(spark, tables_dir, year, country, category, work_dir))


def dashboard_kpis(spark, tables_dir, year=None, country=None, category=None, work_dir=None) -> DataFrame:
    """All stat panels in one pass."""
    return analytics.dashboard_kpis(sales_lines(spark, tables_dir, year, country, category, work_dir))


def customer_retention(spark, tables_dir, year=None, country=None, category=None, work_dir=None) -> DataFrame:
    """How many customers of each first month buy again in later months, and for how much."""
    return customers.retention(sales_lines(spark, tables_dir, year, country, category, work_dir))


def products_bought_together(spark, tables_dir, year=None, country=None, category=None, work_dir=None) -> DataFrame:
    """Pairs of products in the same orders, against what chance would give."""
    return customers.bought_together(sales_lines(spark, tables_dir, year, country, category, work_dir))
