import pytest

from changemart.plans import dashboard
from changemart.plans.sql import load

PANELS = [
    "sales_lines", "net_revenue", "distinct_orders", "average_order_value", "units_sold",
    "average_discount", "monthly_revenue", "monthly_order_volume", "top_markets",
    "category_mix", "top_products", "top_customers", "recent_orders",
    "customer_product_kpis", "dashboard_kpis", "customer_retention", "products_bought_together",
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approximate_kpis_stay_within_two_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = dashboard.customer_product_kpis(spark, path).collect()[0]
    approx = dashboard.approx_customer_product_kpis(spark, path).collect()[0]
    for name in ("buyers", "products_sold"):
        if exact[name] < 100:
            assert approx[name] == exact[name]
        else:
            assert abs(approx[name] - exact[name]) <= 0.02 * exact[name]


def test_approximate_kpis_are_exact_for_small_sets(spark):
    from changemart.operators import analytics

    # Made-up lines: 99 buyers and 3 products, with repeats.
    rows = [(f"C{i % 99:03d}", i % 3) for i in range(500)]
    sales = spark.createDataFrame(rows, "customer_id string, product_id bigint")
    got = analytics.approx_customer_product_kpis(sales).collect()[0]
    assert (got.buyers, got.products_sold) == (99, 3)
    empty = analytics.approx_customer_product_kpis(sales.where("false")).collect()[0]
    assert (empty.buyers, empty.products_sold) == (0, 0)


FILTERS = [
    {"year": 2024}, {"year": 2025, "country": "Germany"}, {"category": "Beverages"},
    {"country": "Germany", "category": "Seafood"}, {"year": 1990},
]


def _filtered_sql(filters):
    conditions = []
    if "year" in filters:
        conditions.append(f"order_year = {filters['year']}")
    if "country" in filters:
        conditions.append(f"ship_country = '{filters['country']}'")
    if "category" in filters:
        conditions.append(f"category_name = '{filters['category']}'")
    return f"SELECT * FROM ({load('sales_lines')}) WHERE " + " AND ".join(conditions)
