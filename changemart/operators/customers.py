"""What customers do over many orders: who comes back, and what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changemart.functions.money import NET_TYPE
from changemart.session import kept


def retention(sales: DataFrame) -> DataFrame:
    """Customers and net value per first-order month and months since then.

    Lines without a customer or an order date are skipped.  Lines are summed per customer
    and month first, so each customer has one row per month when first months are looked up.
    """
    months = sales.where("customer_id IS NOT NULL AND order_date IS NOT NULL").groupBy("customer_id", "order_month").agg(
        F.sum("net").cast(NET_TYPE).alias("_net"))
    cohorts = months.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_id")))
    since = F.months_between("order_month", "cohort_month").cast("int").alias("months_since")
    returned = cohorts.groupBy("cohort_month", since).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_net").cast(NET_TYPE).alias("net_revenue"))
    # Every customer buys in the first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return returned.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "customers",
        (F.col("customers") / F.col("cohort_size")).alias("share"), "net_revenue")


def bought_together(sales: DataFrame) -> DataFrame:
    """Orders that hold both of two products, for every pair that some order holds.

    ``lift`` compares them with what chance would give: 1 if the products are bought
    independently.  The products of an order are gathered once; each task counts the pairs
    of its orders before the shuffle, which carries one row per task and pair.
    """
    baskets = kept(sales.where("product_id IS NOT NULL").groupBy("order_id").agg(
        F.array_sort(F.collect_set("product_id")).alias("products")).select("products"))
    # A list is cut once per product, so no task holds all pairs of a large order.
    items = baskets.select("products", F.posexplode("products").alias("_at", "product_a"))
    pairs = items.select("product_a", F.explode(F.expr("slice(products, _at + 2, size(products))")).alias("product_b"))
    sold = items.groupBy("product_a").agg(F.count(F.lit(1)).alias("orders_a"))
    chance = F.col("orders_a").cast("double") * F.col("orders_b") / F.lit(baskets.count())
    return (
        pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
        .join(sold, "product_a")
        .join(sold.toDF("product_b", "orders_b"), "product_b")
        .select("product_a", "product_b", "orders", "orders_a", "orders_b", (F.col("orders") / chance).alias("lift"))
    )
