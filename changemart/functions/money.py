"""Exact money arithmetic for order lines.

The discount is stored as a float; it is rounded to four decimals and carried as
a decimal so that ``18 * 7 * (1 - 0.1)`` is exactly ``113.4``.  Freight repeats
on every line of an order and is never part of a line's value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NET_TYPE = "decimal(38,8)"


def rounded_discount(discount: Column) -> Column:
    """The discount rounded to four decimals, as ``decimal(5,4)``."""
    return F.round(discount.try_cast("decimal(12,8)"), 4).try_cast("decimal(5,4)")


def net_value(unit_price: Column, quantity: Column, discount: Column) -> Column:
    """``unit_price * quantity * (1 - rounded discount)`` as ``decimal(38,8)``."""
    gross = (unit_price * quantity.cast("decimal(10,0)")).try_cast("decimal(28,4)")
    return (gross * (F.lit(1).cast("decimal(1,0)") - rounded_discount(discount))).cast(NET_TYPE)
