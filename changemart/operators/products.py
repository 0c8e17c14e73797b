"""Prices and stock levels of products at past moments, by the source's own times.

The warehouse keeps only the newest price and levels.  The change log has all of them;
events that arrived late take their true place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemart.operators.ordered import latest_known, previous
from changemart.operators.state import table_events, top_one, typed_fields_sql
from changemart.session import kept
from changemart.specs import ORDER_DETAILS, PRODUCTS

# Microseconds of source time of one product that one task orders at most.
HOUR = 3600 * 1_000_000

LEVELS = ("units_in_stock", "units_on_order", "reorder_level")


def product_moments(log: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``product_id``, ``_at`` (source time in microseconds), ``_gone`` and ``columns`` after each change.

    Of changes at the same time the last logged one counts.  Events without a
    source time or a product id are skipped.
    """
    typed = {f.column: sql for f, sql in zip(PRODUCTS.fields, typed_fields_sql("_after", PRODUCTS))}
    events = table_events(log, PRODUCTS).selectExpr(
        "event_id", "try_cast(_k0 AS INT) AS product_id", "unix_micros(source_timestamp) AS _at",
        "NOT coalesce(_live, true) AS _gone", *[typed[c] for c in columns])
    return top_one(events.where("product_id IS NOT NULL AND _at IS NOT NULL"), ["product_id", "_at"], ["event_id DESC"]).drop("event_id")


def list_price_audit(log: DataFrame) -> DataFrame:
    """Each newly entered order line with the product's list price at its source time.

    ``undercharged`` is what the line would have brought at list price, before discounts,
    less what it was entered at.  Lines whose product had no list price then, or was
    deleted, and lines without a product or a source time have NULLs.
    """
    lines = table_events(log, ORDER_DETAILS).where("operation = 'c' AND _live").selectExpr(
        "event_id", "unix_micros(source_timestamp) AS _at", *typed_fields_sql("_after", ORDER_DETAILS))
    prices = product_moments(log, ("unit_price",)).select(
        "product_id", "_at", F.struct(F.when(~F.col("_gone"), F.col("unit_price")).alias("price")).alias("_price"))
    asked = lines.drop("discount").unionByName(prices, allowMissingColumns=True)
    priced = latest_known(asked, ["product_id"], "_at", "_price", "_known", width=HOUR).where("event_id IS NOT NULL")
    return priced.selectExpr(
        "event_id", "order_id", "product_id", "unit_price", "_known.price AS list_price",
        "CAST((_known.price - unit_price) * CAST(quantity AS DECIMAL(5,0)) AS DECIMAL(38,4)) AS undercharged")


def daily_stock_levels(log: DataFrame) -> DataFrame:
    """Stock levels per product at the end of each UTC day, and the day's lowest stock.

    Levels hold until the product's next change and are carried over days without one, up
    to the day of the last change of any product.  Days that end with the product deleted
    have no row.
    """
    moments = kept(product_moments(log, LEVELS))
    last = moments.agg(F.max("_at")).first()[0]
    # Backwards in time, the change before is the one that ends these levels.
    periods = previous(moments.withColumn("_back", -F.col("_at")), ["product_id"], "_back", ["_at"], prefix="_next", width=HOUR)
    day = "CAST(timestamp_micros({}) AS DATE)".format
    days = periods.where("NOT _gone").selectExpr(
        "product_id", *LEVELS, f"{day('_next_at')} AS _ends",
        f"explode(sequence({day('_at')}, coalesce({day('_next_at - 1')}, {day(f'{last or 0}L')}))) AS day")
    closing = F.when(F.expr("_ends IS NULL OR day < _ends"), F.struct(*LEVELS))
    return days.groupBy("product_id", "day").agg(
        F.max(closing).alias("_closing"), F.min("units_in_stock").alias("lowest_units_in_stock")
    ).where("_closing IS NOT NULL").select("product_id", "day", "_closing.*", "lowest_units_in_stock")
