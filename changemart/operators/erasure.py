"""Take the personal data of customers out of logged row images and warehouse rows.

Ids, countries, dates and amounts stay, so orders and figures remain usable.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemart.functions.images import with_parsed
from changemart.operators.state import table_events, top_one
from changemart.specs import CUSTOMERS, ORDERS

#: Fields of Customers and Orders images that tell who or where a customer is.
PERSONAL_FIELDS = (
    "CompanyName", "ContactName", "ContactTitle", "Address", "City", "Region", "PostalCode", "Phone", "Fax",
    "ShipName", "ShipAddress", "ShipCity", "ShipRegion", "ShipPostalCode",
)

_FIELD_LIST = ", ".join(f"'{name}'" for name in PERSONAL_FIELDS)


def customers_to_erase(log: DataFrame, asked: Iterable[str]) -> DataFrame:
    """``customer_id`` of those who ``asked`` for it and of all whose last event is a delete."""
    latest = top_one(table_events(log, CUSTOMERS).select("event_id", "operation", F.col("_k0").alias("customer_id")),
                     ["customer_id"], ["event_id DESC"])
    wanted = log.sparkSession.createDataFrame([(name,) for name in asked], "customer_id string")
    return latest.where("operation = 'd'").select("customer_id").union(wanted).where("customer_id <> ''").distinct()


def erased_images(log: DataFrame, customers: DataFrame) -> DataFrame:
    """``event_id`` with the new text of each image that changes: ``_before`` and ``_after``.

    An image changes if it belongs to one of ``customers`` and has a personal field that is
    not null.  Text that could not be parsed, kept as ``{"raw": text}``, goes if it
    contains one of their ids.  Images that stay as they are have NULL.
    """
    images = log.where(F.col("source_table").isin(CUSTOMERS.name, ORDERS.name)).select(
        "event_id", F.posexplode(F.array("before_data", "after_data")).alias("_side", "_text")).where("_text IS NOT NULL")
    parsed = with_parsed(images, _fields=F.from_json("_text", "map<string, variant>")).select("event_id", "_side", "_fields")
    text = "try_variant_get(_fields['{}'], '$', 'string')".format
    known = parsed.where(f"exists(map_entries(_fields), e -> e.key IN ({_FIELD_LIST}) AND NOT coalesce(is_variant_null(e.value), true))")
    own = known.withColumn("customer_id", F.expr(text("CustomerID"))).join(customers, "customer_id", "left_semi").select(
        "event_id", "_side",
        F.expr(f"to_json(transform_values(_fields, (k, v) -> if(k IN ({_FIELD_LIST}), parse_json('null'), v)))").alias("_new"))

    # An id is found inside a text by looking up the text's pieces of the ids' lengths, which are few.
    raw = parsed.where("map_keys(_fields) = array('raw')").select("event_id", "_side", F.expr(text("raw")).alias("_raw"))
    sizes = F.array(*[F.lit(row[0]) for row in customers.select(F.length("customer_id")).distinct().collect()]).cast("array<int>")
    pieces = raw.select("event_id", "_side", "_raw", F.explode(sizes).alias("_size")).where("length(_raw) >= _size").selectExpr(
        "event_id", "_side", "explode(transform(sequence(1, length(_raw) - _size + 1), i -> substring(_raw, i, _size))) AS customer_id")
    unparsed = pieces.join(customers, "customer_id", "left_semi").select("event_id", "_side", F.lit('{"raw":null}').alias("_new"))
    return own.union(unparsed).groupBy("event_id").agg(
        F.max(F.when(F.col("_side") == 0, F.col("_new"))).alias("_before"),
        F.max(F.when(F.col("_side") == 1, F.col("_new"))).alias("_after"))


def with_images(events: DataFrame, images: DataFrame, how: str = "left") -> DataFrame:
    """``events`` with the images that ``erased_images`` gave for them."""
    new = {"before_data": F.coalesce("_before", "before_data"), "after_data": F.coalesce("_after", "after_data")}
    return events.join(images, "event_id", how).select(*[new[c].alias(c) if c in new else c for c in events.columns])


def marked(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with ``_erased``: whether ``keys``, one column of different values, has theirs."""
    key = keys.columns[0]
    return rows.join(keys.withColumn("_erased", F.lit(True)), key, "left").select(
        *rows.columns, F.coalesce("_erased", F.lit(False)).alias("_erased"))


def places_of_erased_only(users: list[DataFrame]) -> DataFrame:
    """``geography_key`` of the places that only erased rows of ``users`` refer to."""
    uses = None
    for rows in users:
        part = rows.where("geography_key IS NOT NULL").groupBy("geography_key").agg(F.bool_and("_erased").alias("_erased"))
        uses = part if uses is None else uses.union(part)
    return uses.groupBy("geography_key").agg(F.bool_and("_erased").alias("_erased")).where("_erased").select("geography_key")
