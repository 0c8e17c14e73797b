"""Order fact maintenance: current lines, reference resolution, desired rows, retractions.

A fact row is one line of an order at the grain ``(order_id, product_key)``; the
header's fields repeat on every line.  A batch rebuilds the facts of every order
it touches: it computes the desired rows of those orders, appends them, and
tombstones stored live lines that are no longer desired.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemart.functions.calendar import date_key
from changemart.functions.keys import generated_key
from changemart.operators.dimensions import resolve_geography
from changemart.operators.state import active_rows
from changemart.specs import FACT_ORDER_COLUMNS, FACT_ORDERS

SHIP_TO_PARTS = ["ship_country", "ship_region", "ship_city", "ship_postal_code", "ship_address"]


def current_order_lines(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Current headers joined to their current lines; unmatched rows on either side drop out."""
    header = orders.select(
        "order_id", "customer_id", "employee_id", "ship_via", "order_date", "required_date",
        "shipped_date", "freight", "ship_name", "ship_address", "ship_city", "ship_region",
        "ship_postal_code", "ship_country", F.col("source_timestamp").alias("order_source_timestamp"),
    )
    line = details.select(
        "order_id", "product_id", "unit_price", "quantity", "discount",
        F.col("source_timestamp").alias("detail_source_timestamp"),
    )
    joined = header.join(line, "order_id", "inner")
    return joined.select(
        "order_id", "product_id", "customer_id", "employee_id", "ship_via", "order_date",
        "required_date", "shipped_date", "freight", "ship_name", "ship_address", "ship_city",
        "ship_region", "ship_postal_code", "ship_country", "unit_price", "quantity", "discount",
        "order_source_timestamp", "detail_source_timestamp",
    )


def _reference_table(prefix: str, id_type: str, current: DataFrame | None, stored: DataFrame,
                     lookup: DataFrame) -> DataFrame:
    """One row per natural id: whether it is current, whether any stored row has it, its key.

    ``current`` has ``id``; ``stored`` has ``id``; ``lookup`` has ``id, key``.  The three
    sources are unioned and grouped once, so each line joins one table per entity.
    """
    parts = [
        stored.select(F.col("id").cast(id_type).alias("id"), F.lit(False).alias("cur"), F.lit(True).alias("dim"),
                      F.lit(None).cast("bigint").alias("key")),
        lookup.select(F.col("id").cast(id_type).alias("id"), F.lit(False).alias("cur"), F.lit(True).alias("dim"),
                      F.col("key").cast("bigint").alias("key")),
    ]
    if current is not None:
        parts.append(current.select(F.col("id").cast(id_type).alias("id"), F.lit(True).alias("cur"),
                                    F.lit(False).alias("dim"), F.lit(None).cast("bigint").alias("key")))
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    return table.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max("cur").alias(f"{prefix}_current"), F.max("dim").alias(f"{prefix}_stored"),
        F.max("key").alias(f"{prefix}_key"),
    ).withColumnRenamed("id", f"{prefix}_id")


def resolve_references(lines: DataFrame, refs: dict[str, DataFrame]) -> DataFrame:
    """Add each line's dimension keys and whether each reference resolves.

    ``refs`` holds: ``products`` and ``customers`` (current state), ``product_lookup``
    and ``customer_lookup`` (stored members per natural id), ``product_ids`` and
    ``customer_ids`` (every stored natural id), ``employees`` and ``shippers``
    (``natural_key, key`` lookups) and ``employee_ids`` and ``shipper_ids`` (the
    stored tables).  A product or customer resolves through any stored row or the
    current state; an employee or shipper through any stored row, or when NULL.
    """
    products = _reference_table(
        "_p", "bigint", refs["products"].select(F.col("product_id").alias("id")),
        refs["product_ids"].select(F.col("product_alternate_key").alias("id")),
        refs["product_lookup"].select(F.col("product_alternate_key").alias("id"), F.col("product_key").alias("key")))
    customers = _reference_table(
        "_c", "string", refs["customers"].select(F.col("customer_id").alias("id")),
        refs["customer_ids"].select(F.col("customer_alternate_key").alias("id")),
        refs["customer_lookup"].select(F.col("customer_alternate_key").alias("id"),
                                       F.col("customer_key").alias("key")))
    employees = _reference_table(
        "_e", "bigint", None, refs["employee_ids"].select(F.col("employee_alternate_key").alias("id")),
        refs["employees"].select(F.col("natural_key").alias("id"), "key"))
    shippers = _reference_table(
        "_s", "bigint", None, refs["shipper_ids"].select(F.col("shipper_alternate_key").alias("id")),
        refs["shippers"].select(F.col("natural_key").alias("id"), "key"))

    out = (
        lines
        .join(products, F.col("product_id").cast("bigint") == F.col("_p_id"), "left")
        .join(customers, F.col("customer_id") == F.col("_c_id"), "left")
        .join(employees, F.col("employee_id").cast("bigint") == F.col("_e_id"), "left")
        .join(shippers, F.col("ship_via").cast("bigint") == F.col("_s_id"), "left")
    )
    product_key = F.coalesce(
        F.col("_p_key"),
        F.when(F.col("_p_current"), generated_key("product", "CAST(CAST(product_id AS BIGINT) AS STRING)")),
    )
    customer_key = F.coalesce(
        F.col("_c_key"),
        F.when(F.col("_c_current"), generated_key("customer", "customer_id")),
    )
    return out.select(
        *lines.columns,
        product_key.alias("product_key"), customer_key.alias("customer_key"),
        F.col("_e_key").alias("employee_key"), F.col("_s_key").alias("shipper_key"),
        F.coalesce(F.col("_p_current") | F.col("_p_stored"), F.lit(False)).alias("product_ok"),
        (F.col("customer_id").isNotNull()
         & F.coalesce(F.col("_c_current") | F.col("_c_stored"), F.lit(False))).alias("customer_ok"),
        (F.col("employee_id").isNull() | F.coalesce(F.col("_e_stored"), F.lit(False))).alias("employee_ok"),
        (F.col("ship_via").isNull() | F.coalesce(F.col("_s_stored"), F.lit(False))).alias("shipper_ok"),
    )


def unresolved_references(resolved: DataFrame) -> DataFrame:
    """One row per line and failed reference, with the missing id as text."""
    checks = [
        ("product", "product_ok", F.col("product_id").cast("string")),
        ("customer", "customer_ok", F.col("customer_id")),
        ("employee", "employee_ok", F.col("employee_id").cast("string")),
        ("shipper", "shipper_ok", F.col("ship_via").cast("string")),
    ]
    failures = F.array(*[
        F.when(~F.col(flag), F.struct(F.lit(name).alias("reference"), value.alias("missing_value")))
        for name, flag, value in checks
    ])
    return resolved.select(
        "order_id", "product_id", F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("f")
    ).select("order_id", "product_id", "f.reference", "f.missing_value")


def desired_facts(resolved: DataFrame, dim_geography: DataFrame, run_at: datetime) -> DataFrame:
    """The fact row each fully resolved line should have."""
    ok = resolved.where(F.col("product_ok") & F.col("customer_ok") & F.col("employee_ok") & F.col("shipper_ok"))
    geo = resolve_geography(ok, SHIP_TO_PARTS, dim_geography)
    run = F.lit(run_at).cast("timestamp")
    return geo.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("product_key").cast("bigint"),
        F.col("geography_key").cast("bigint"),
        F.col("customer_key").cast("bigint"),
        F.col("employee_key").cast("bigint"),
        F.col("shipper_key").cast("bigint"),
        date_key(F.col("order_date")).alias("order_date_key"),
        date_key(F.col("required_date")).alias("required_date_key"),
        date_key(F.col("shipped_date")).alias("shipped_date_key"),
        F.col("freight").cast("decimal(19,4)"),
        "ship_name",
        F.col("unit_price").cast("decimal(19,4)"),
        F.col("quantity").cast("int"),
        F.col("discount").cast("float"),
        "order_date", "shipped_date", "required_date",
        F.coalesce(F.greatest("order_source_timestamp", "detail_source_timestamp"), run).alias("updated_at"),
        F.lit(0).cast("tinyint").alias("is_deleted"),
    )


def retract_facts(stored: DataFrame, orders: DataFrame, desired: DataFrame, run_at: datetime) -> DataFrame:
    """Tombstones for stored live lines of the given orders that are no longer desired."""
    live = active_rows(stored.join(orders.select("order_id").distinct(), "order_id", "left_semi"), FACT_ORDERS)
    gone = live.join(desired.select("order_id", "product_key"), ["order_id", "product_key"], "left_anti")
    run = F.lit(run_at).cast("timestamp")
    return gone.select(*[
        run.alias(c) if c == "updated_at" else
        F.lit(1).cast("tinyint").alias(c) if c == "is_deleted" else F.col(c)
        for c in FACT_ORDER_COLUMNS
    ])


def fact_changes(desired: DataFrame, retracted: DataFrame, orders: DataFrame) -> DataFrame:
    """Desired rows of the given orders plus the tombstones of their vanished lines."""
    wanted = desired.join(orders.select("order_id").distinct(), "order_id", "left_semi")
    return wanted.select(*FACT_ORDER_COLUMNS).unionByName(retracted.select(*FACT_ORDER_COLUMNS))
