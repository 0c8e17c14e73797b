"""The sales dashboard: its row source and every panel.

``sales_lines`` resolves the live order lines once; each panel is one
aggregation over it.  Dimension joins are left joins on surrogate keys and are
not hinted: Spark broadcasts a dimension only when its measured size is under
the broadcast threshold and shuffles otherwise.  Top-k panels use an ordered
limit (``TakeOrderedAndProject``), which keeps k rows per partition, and number
the k survivors afterwards.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changemart.functions.money import NET_TYPE, net_value, rounded_discount
from changemart.operators.state import active_rows, latest_versions, top_one
from changemart.specs import DIM_CUSTOMER, DIM_GEOGRAPHY, DIM_PRODUCTS, DIM_SHIPPERS, FACT_ORDERS

DEFAULT_TOP_K = 10

# Relative-error parameter of the approximate distinct counts (2^16 buckets).
SKETCH_LG_K = 16


def sales_lines(
    facts: DataFrame,
    geography: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    year: int | None = None,
    country: str | None = None,
    category: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Live order lines with net value, order month, ship-to country and category.

    Facts are resolved to their latest version across all months before any
    filter.  Each optional filter matches exactly; a NULL value never matches.

    With a filter, only lines that have some stored version passing it can
    qualify (their latest version must pass it), so those lines are picked first
    and only their versions are ranked; the year becomes an order-date range
    that reaches the Parquet scan.  With ``live``, ``facts`` holds live lines only and no
    version is ranked.
    """
    geo = latest_versions(geography, DIM_GEOGRAPHY).select(
        "geography_key", F.col("country").alias("ship_country"))
    prod = latest_versions(products, DIM_PRODUCTS).select(
        "product_key", F.col("product_alternate_key").alias("product_id"), "category_name")
    cust = latest_versions(customers, DIM_CUSTOMER).select(
        "customer_key", F.col("customer_alternate_key").alias("customer_id"))
    if not live and (year is not None or country is not None or category is not None):
        facts = facts.join(_candidate_lines(facts, geo, prod, year, country, category),
                           ["order_id", "product_key"], "left_semi")
    lines = (
        (facts if live else active_rows(facts, FACT_ORDERS)).select(
            "order_id", "product_key", "customer_key", "geography_key", "order_date",
            "unit_price", "quantity", "discount",
        )
        .join(geo, "geography_key", "left")
        .join(prod, "product_key", "left")
        .join(cust, "customer_key", "left")
    )
    lines = lines.select(
        "order_id", "product_key", "product_id", "customer_key", "customer_id", "order_date",
        F.year("order_date").alias("order_year"),
        F.trunc(F.to_date("order_date"), "month").alias("order_month"),
        "ship_country", "category_name", "unit_price", "quantity", "discount",
        net_value(F.col("unit_price"), F.col("quantity"), F.col("discount")).alias("net"),
    )
    if year is not None:
        lines = lines.where(_in_year(year))
    if country is not None:
        lines = lines.where(F.col("ship_country") == F.lit(country))
    if category is not None:
        lines = lines.where(F.col("category_name") == F.lit(category))
    return lines


def _in_year(year: int) -> Column:
    """A range of order dates, which the Parquet scan can skip by."""
    start, end = (datetime(int(y), 1, 1, tzinfo=timezone.utc) for y in (year, int(year) + 1))
    return (F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end))


def _candidate_lines(facts: DataFrame, geo: DataFrame, prod: DataFrame, year: int | None,
                     country: str | None, category: str | None) -> DataFrame:
    """Keys of lines with at least one stored version that passes every filter."""
    rows = facts.select("order_id", "product_key", "geography_key", "order_date")
    if year is not None:
        rows = rows.where(_in_year(year))
    if country is not None:
        keys = geo.where(F.col("ship_country") == F.lit(country)).select("geography_key")
        rows = rows.join(keys, "geography_key", "left_semi")
    if category is not None:
        keys = prod.where(F.col("category_name") == F.lit(category)).select("product_key")
        rows = rows.join(keys, "product_key", "left_semi")
    return rows.select("order_id", "product_key").distinct()


def _net_sum() -> Column:
    return F.sum("net").cast(NET_TYPE)


def net_revenue(sales: DataFrame) -> DataFrame:
    """Total net value; NULL when no line is kept."""
    return sales.agg(_net_sum().alias("net_revenue"))


def order_bitmaps(sales: DataFrame, *by: str) -> DataFrame:
    """The orders of each group as exact bitmaps, which tasks build before the shuffle.

    One row per group and block of order ids, ``_orders`` with a bit for each id.  Bitmaps of
    several groups are merged by ``bitmap_or_agg``.
    """
    order = F.col("order_id")
    return sales.groupBy(*by, F.bitmap_bucket_number(order).alias("_block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(order)).alias("_orders"), _net_sum().alias("_net"))


def _orders_in(bitmaps: Column) -> Column:
    return F.coalesce(F.sum(F.bitmap_count(bitmaps)), F.lit(0)).cast("bigint")


def distinct_orders(sales: DataFrame) -> DataFrame:
    """Number of different orders with a kept line."""
    return order_bitmaps(sales).agg(_orders_in(F.col("_orders")).alias("orders"))


def average_order_value(sales: DataFrame) -> DataFrame:
    """Net revenue divided by distinct orders, as a double; NULL when empty."""
    return order_bitmaps(sales).agg(
        F.try_divide(F.sum("_net").cast("double"), _orders_in(F.col("_orders")).cast("double")).alias("average_order_value"))


def units_sold(sales: DataFrame) -> DataFrame:
    """Sum of quantity; NULL when empty."""
    return sales.agg(F.sum("quantity").cast("bigint").alias("units"))


def average_discount(sales: DataFrame) -> DataFrame:
    """Unweighted mean of the rounded discount per line, as a double."""
    return sales.agg(F.avg(rounded_discount(F.col("discount"))).cast("double").alias("average_discount"))


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Net value per order month; NULL dates form one NULL month."""
    return sales.groupBy("order_month").agg(_net_sum().alias("net_revenue"))


def monthly_order_volume(sales: DataFrame) -> DataFrame:
    """Distinct orders per order month."""
    return order_bitmaps(sales, "order_month").groupBy("order_month").agg(_orders_in(F.col("_orders")).alias("orders"))


def _ranked(grouped: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """The first ``k`` rows under ``order``, numbered 1..k (only k rows are ranked)."""
    top = grouped.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *columns)


def top_markets(sales: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k ship-to countries with the highest net value, as stored (NULL is a group)."""
    grouped = sales.groupBy("ship_country").agg(_net_sum().alias("net_revenue"))
    order = [F.col("net_revenue").desc_nulls_last(), F.col("ship_country").asc_nulls_last()]
    return _ranked(grouped, order, k, ["ship_country", "net_revenue"])


def category_mix(sales: DataFrame) -> DataFrame:
    """Net value per category and its share of the total (NULL shares if the total is 0)."""
    grouped = sales.groupBy("category_name").agg(_net_sum().alias("net_revenue"))
    total = F.sum("net_revenue").over(Window.partitionBy(F.lit(0)))
    share = F.when(total == 0, F.lit(None).cast("double")).otherwise(
        F.col("net_revenue").cast("double") / total.cast("double"))
    return grouped.select("category_name", "net_revenue", share.alias("share"))


def top_products(sales: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k source products with the highest net value, with units sold."""
    grouped = sales.groupBy("product_id").agg(
        _net_sum().alias("net_revenue"), F.sum("quantity").cast("bigint").alias("units"))
    order = [F.col("net_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()]
    return _ranked(grouped, order, k, ["product_id", "net_revenue", "units"])


def top_customers(sales: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k source customers with the highest net value, with their order counts."""
    grouped = sales.groupBy("customer_id").agg(
        _net_sum().alias("net_revenue"), F.count_distinct("order_id").cast("bigint").alias("orders"))
    order = [F.col("net_revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    return _ranked(grouped, order, k, ["customer_id", "net_revenue", "orders"])


def recent_orders(sales: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k newest orders, one row each; header fields from the lowest product key."""
    per_order = sales.groupBy("order_id").agg(
        F.min_by(F.struct("order_date", "customer_id", "ship_country"), "product_key").alias("h"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        _net_sum().alias("net_revenue"),
    ).select("order_id", "h.order_date", "h.customer_id", "h.ship_country", "lines", "units", "net_revenue")
    order = [F.col("order_date").desc_nulls_last(), F.col("order_id").asc()]
    return _ranked(per_order, order, k, [
        "order_id", "order_date", "customer_id", "ship_country", "lines", "units", "net_revenue"])


def customer_product_kpis(sales: DataFrame) -> DataFrame:
    """Distinct non-NULL buyers and products sold."""
    return sales.agg(
        F.count_distinct("customer_id").cast("bigint").alias("buyers"),
        F.count_distinct("product_id").cast("bigint").alias("products_sold"),
    )


def approx_customer_product_kpis(sales: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct buyers and products from mergeable HLL sketches.

    Sketches combine map-side, so no distinct values are shuffled.  With 2^16
    buckets the standard error is about 0.4%; small sets are held as exact
    coupon lists, so low counts come out exact.
    """
    return sales.agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)), F.lit(0))
        .cast("bigint").alias("buyers"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_k)), F.lit(0))
        .cast("bigint").alias("products_sold"),
    )


def dashboard_kpis(sales: DataFrame) -> DataFrame:
    """Every headline figure in one aggregation over the kept lines."""
    figures = sales.agg(
        _net_sum().alias("net_revenue"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.avg(rounded_discount(F.col("discount"))).cast("double").alias("average_discount"),
        F.count_distinct("customer_id").cast("bigint").alias("buyers"),
        F.count_distinct("product_id").cast("bigint").alias("products_sold"),
    )
    return figures.select(
        "net_revenue", "orders",
        F.try_divide(F.col("net_revenue").cast("double"), F.col("orders").cast("double"))
        .alias("average_order_value"),
        "units", "average_discount", "buyers", "products_sold",
    )


def delivery_performance(facts: DataFrame, shippers: DataFrame) -> DataFrame:
    """Orders, late orders, days to ship and freight per shipper and order month.

    Shipping fields repeat on every line of an order; the line with the smallest
    product key speaks for it, so each order and its freight count once.
    """
    header = F.struct("shipper_key", "order_date", "required_date", "shipped_date", "freight")
    orders = active_rows(facts, FACT_ORDERS).groupBy("order_id").agg(
        F.min_by(header, "product_key").alias("o")).select("o.*")
    micros = F.unix_micros("shipped_date") - F.unix_micros("order_date")
    months = orders.groupBy(
        "shipper_key", F.trunc(F.to_date("order_date"), "month").alias("order_month")
    ).agg(
        F.count(F.lit(1)).alias("orders"), F.count("shipped_date").alias("shipped_orders"),
        F.count_if(F.col("shipped_date") > F.col("required_date")).alias("late_orders"),
        (F.avg(micros) / F.lit(86_400_000_000.0)).alias("mean_days_to_ship"),
        F.sum("freight").cast("decimal(38,4)").alias("freight"),
    )
    names = latest_versions(shippers, DIM_SHIPPERS).select("shipper_key", F.col("company_name").alias("shipper_name"))
    return months.join(names, "shipper_key", "left").select(
        "shipper_key", "order_month", "shipper_name", "orders", "shipped_orders", "late_orders",
        "mean_days_to_ship", "freight")


def region_sales(lines: DataFrame, assignments: DataFrame, territories: DataFrame) -> DataFrame:
    """Employees, orders, units and net value per sales region.

    ``lines`` are live order lines.  A line counts once, and in full, in each region that
    its employee covers by live ``assignments``, so regions may add up to more than the
    total.  Lines of employees without a region form the region NULL.
    """
    names = top_one(territories, ["territory_key"], ["updated_at DESC NULLS LAST", "region_description ASC NULLS LAST"])
    covered = top_one(assignments, ["employee_key", "territory_key"], ["updated_at DESC NULLS LAST", "is_deleted DESC"]).where("is_deleted = 0")
    regions = covered.join(names, "territory_key").where("region_description IS NOT NULL").select(
        "employee_key", F.col("region_description").alias("region")).distinct()
    net = net_value(F.col("unit_price"), F.col("quantity"), F.col("discount")).alias("net")
    sold = lines.select("order_id", "employee_key", "quantity", net).join(regions, "employee_key", "left")
    return sold.groupBy("region").agg(
        F.count_distinct("employee_key").alias("employees"), F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"), _net_sum().alias("net_revenue"))
