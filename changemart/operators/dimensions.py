"""Dimension maintenance: lookups, surrogate keys, geography, member changes, calendar.

Dimensions are type 1: an upsert overwrites a member's attributes and keeps its
surrogate key and start date; a delete appends a tombstone copy of the stored
member.  Every step is a join between the current source state and the latest
stored versions, so one batch is a handful of shuffles whatever its size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemart.functions.calendar import calendar_row
from changemart.functions.keys import GENERATED_KEY_BASE, IDENTITY_PARTS, generated_key, geography_key, identity
from changemart.operators.state import active_rows, latest_versions, top_one
from changemart.specs import (
    CATEGORY_NAMES, CUSTOMER_COLUMNS, DIM_CUSTOMER, DIM_GEOGRAPHY, DIM_PRODUCTS,
    PRODUCT_COLUMNS, VersionedTable,
)


# ----------------------------------------------------------------- lookups
def customer_lookup(dim_customer: DataFrame) -> DataFrame:
    """Per customer id, the stored member a change applies to.

    Over the latest version per surrogate key (tombstones included): newest
    ``updated_at``, then the open version, then the larger key.
    """
    latest = latest_versions(dim_customer, DIM_CUSTOMER).where(F.col("customer_alternate_key").isNotNull())
    return top_one(latest, ["customer_alternate_key"], [
        "updated_at DESC NULLS LAST", "(end_date IS NULL) DESC", "customer_key DESC"])


def product_lookup(dim_products: DataFrame) -> DataFrame:
    """Per product id, the stored member: open version first, then newest, then larger key."""
    latest = latest_versions(dim_products, DIM_PRODUCTS).where(F.col("product_alternate_key").isNotNull())
    return top_one(latest, ["product_alternate_key"], [
        "(end_date IS NULL) DESC", "updated_at DESC NULLS LAST", "product_key DESC"])


def natural_key_lookup(dim: DataFrame, spec: VersionedTable) -> DataFrame:
    """Per natural key of a seed dimension: ``(natural_key, key)`` of its newest latest version."""
    key = spec.key[0]
    latest = latest_versions(dim, spec).where(F.col(spec.natural_key).isNotNull())
    order = ["updated_at DESC NULLS LAST"]
    if spec.has_end_date:
        order.append("(end_date IS NULL) DESC")
    order.append(f"{key} DESC")
    return top_one(latest, [spec.natural_key], order).select(
        F.col(spec.natural_key).alias("natural_key"), F.col(key).alias("key"))


# ---------------------------------------------------------- surrogate keys
def assign_surrogate_keys(customers: DataFrame, products: DataFrame,
                          customers_lookup: DataFrame, products_lookup: DataFrame) -> DataFrame:
    """A warehouse key for every current customer and product id.

    The stored member's key is reused; otherwise the key is generated from the
    entity and natural key, so reruns give the same keys.
    """
    cust = (
        customers.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("natural_key")).distinct()
        .join(customers_lookup.select(F.col("customer_alternate_key").alias("natural_key"),
                                      F.col("customer_key").alias("_found")), "natural_key", "left")
        .select(F.lit("customer").alias("entity"), "natural_key", "_found")
    )
    prod = (
        products.where(F.col("product_id").isNotNull()).select(F.col("product_id").cast("bigint").alias("_id")).distinct()
        .join(products_lookup.select(F.col("product_alternate_key").alias("_id"),
                                     F.col("product_key").alias("_found")), "_id", "left")
        .select(F.lit("product").alias("entity"), F.col("_id").cast("string").alias("natural_key"), "_found")
    )
    both = cust.unionByName(prod)
    generated = F.when(F.col("entity") == "customer", generated_key("customer", "natural_key")).otherwise(
        generated_key("product", "natural_key"))
    return both.select(
        "entity", "natural_key",
        F.coalesce(F.col("_found"), generated).alias("surrogate_key"),
        F.col("_found").isNull().alias("is_new"),
    )


class KeyCollision(RuntimeError):
    """One generated key stands for two members."""


def key_collisions(added: DataFrame, stored: DataFrame, key: str, natural: Column) -> DataFrame:
    """``key``, ``one``, ``other``: generated keys given to a member now that stand for another one.

    Only stored rows with the new rows' keys are looked at.
    """
    member = [F.col(key).alias("key"), natural.cast("string").alias("member")]
    made = added.where(F.col(key) >= GENERATED_KEY_BASE).select(*member).distinct()
    known = stored.select(*member).join(made.select("key").distinct(), "key", "left_semi").distinct()
    given = made.join(known, ["key", "member"], "left_anti")
    both = given.union(known.join(given.select("key").distinct(), "key", "left_semi"))
    return both.groupBy("key").agg(F.min("member").alias("one"), F.max("member").alias("other")).where("one <> other")


# --------------------------------------------------------------- geography
def active_identities(dim_geography: DataFrame) -> DataFrame:
    """Per address identity, the lowest key among active members (the one lookups use)."""
    live = active_rows(dim_geography, DIM_GEOGRAPHY)
    return live.groupBy(identity(list(IDENTITY_PARTS)).alias("identity")).agg(
        F.min("geography_key").alias("_known_key"))


def resolve_geography(rows: DataFrame, parts: list[str], dim_geography: DataFrame,
                      key_name: str = "geography_key") -> DataFrame:
    """Add the geography key of each row's address (parts in identity order).

    Matches an active member regardless of case and outer white space; otherwise
    the generated key of the identity.  Adds ``identity`` and ``is_new`` too.
    """
    with_id = rows.withColumn("identity", identity(parts))
    known = active_identities(dim_geography)
    joined = with_id.join(known, "identity", "left")
    return joined.withColumn(key_name, F.coalesce(F.col("_known_key"), geography_key("identity"))) \
        .withColumn("is_new", F.col("_known_key").isNull()).drop("_known_key")


def customer_geography_keys(customers: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """The geography key of every current customer's address."""
    rows = customers.where(F.col("customer_id").isNotNull())
    resolved = resolve_geography(rows, list(IDENTITY_PARTS), dim_geography)
    return resolved.select("customer_id", "geography_key", "is_new")


def new_geography_members(candidates: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Geography members the candidates need and the warehouse lacks.

    ``candidates`` has the five address parts, ``updated_at`` and ``_priority``, an
    orderable value: per identity the candidate with the lowest priority gives the
    spelling and time.  The choice is an aggregation, so a very common address
    costs one row per task before the shuffle.
    """
    resolved = resolve_geography(candidates, list(IDENTITY_PARTS), dim_geography)
    fresh = resolved.where(F.col("is_new"))
    first = fresh.groupBy("identity", "geography_key").agg(
        F.min_by(F.struct(*IDENTITY_PARTS, "updated_at"), F.col("_priority")).alias("m"))
    return first.select(
        "geography_key", *[F.col(f"m.{p}").alias(p) for p in IDENTITY_PARTS],
        F.col("m.updated_at").alias("updated_at"), F.lit(0).cast("tinyint").alias("is_deleted"),
    )


def customer_address_candidates(customers: DataFrame) -> DataFrame:
    """Customer addresses as geography candidates, first spelling by smallest id."""
    return customers.select(
        *IDENTITY_PARTS, F.col("source_timestamp").alias("updated_at"),
        F.struct(F.lit(0).alias("source"), F.col("customer_id").isNull().alias("no_id"),
                 F.col("customer_id").alias("id"), F.lit(None).cast("bigint").alias("order_id"),
                 F.lit(None).cast("bigint").alias("product_id")).alias("_priority"),
    )


def ship_to_candidates(lines: DataFrame) -> DataFrame:
    """Ship-to addresses of order lines as candidates, after every customer address."""
    return lines.select(
        F.col("ship_country").alias("country"), F.col("ship_region").alias("region"),
        F.col("ship_city").alias("city"), F.col("ship_postal_code").alias("postal_code"),
        F.col("ship_address").alias("address"),
        F.greatest("order_source_timestamp", "detail_source_timestamp").alias("updated_at"),
        F.struct(F.lit(1).alias("source"), F.lit(False).alias("no_id"), F.lit(None).cast("string").alias("id"),
                 F.col("order_id").cast("bigint").alias("order_id"),
                 F.col("product_id").cast("bigint").alias("product_id")).alias("_priority"),
    )


# --------------------------------------------------------- member changes
def customer_changes(changed_ids: DataFrame, customers: DataFrame, lookup: DataFrame,
                     dim_geography: DataFrame, run_at: datetime) -> DataFrame:
    """Customer versions for the changed ids: upserts for live ids, tombstones for gone ones.

    ``changed_ids`` has ``natural_key``; ``customers`` is their current state.
    """
    ids = changed_ids.select(F.col("natural_key").alias("customer_alternate_key")).distinct()
    state = customers.withColumnRenamed("customer_id", "customer_alternate_key")
    found = lookup.select(*[F.col(c).alias(f"_s_{c}") for c in CUSTOMER_COLUMNS])
    live = ids.join(state, "customer_alternate_key", "inner").join(
        found, F.col("customer_alternate_key") == F.col("_s_customer_alternate_key"), "left")
    live = resolve_geography(live, list(IDENTITY_PARTS), dim_geography)
    run = F.lit(run_at).cast("timestamp")
    upserts = live.select(
        F.coalesce(F.col("_s_customer_key"), generated_key("customer", "customer_alternate_key"))
        .alias("customer_key"),
        "customer_alternate_key", "geography_key", "company_name", "contact_name", "contact_title",
        "phone", "fax",
        F.coalesce(F.col("_s_start_date"), F.col("source_timestamp")).alias("start_date"),
        F.lit(None).cast("timestamp").alias("end_date"),
        F.coalesce(F.col("source_timestamp"), run).alias("updated_at"),
        F.lit(0).cast("tinyint").alias("is_deleted"),
    )
    gone = ids.join(state.select("customer_alternate_key"), "customer_alternate_key", "left_anti")
    tombstones = gone.join(lookup, "customer_alternate_key", "inner").select(*[
        run.alias(c) if c in ("end_date", "updated_at") else
        F.lit(1).cast("tinyint").alias(c) if c == "is_deleted" else F.col(c)
        for c in CUSTOMER_COLUMNS
    ])
    return upserts.unionByName(tombstones)


def category_names(spark) -> DataFrame:
    """The eight category names by id, a fixed-size table."""
    return spark.createDataFrame(sorted(CATEGORY_NAMES.items()), "category_id int, _category string")


def unknown_suppliers(products: DataFrame, suppliers_lookup: DataFrame) -> DataFrame:
    """Current products whose non-NULL supplier id has no supplier member."""
    return products.where(F.col("supplier_id").isNotNull()).join(
        suppliers_lookup, F.col("supplier_id").cast("bigint") == F.col("natural_key"), "left_anti")


def product_changes(changed_ids: DataFrame, products: DataFrame, lookup: DataFrame,
                    suppliers_lookup: DataFrame, run_at: datetime) -> DataFrame:
    """Product versions for the changed ids, with supplier keys and category names resolved."""
    ids = changed_ids.select(F.col("natural_key").try_cast("bigint").alias("product_alternate_key")).distinct()
    state = products.withColumn("product_alternate_key", F.col("product_id").cast("bigint"))
    found = lookup.select(*[F.col(c).alias(f"_s_{c}") for c in PRODUCT_COLUMNS])
    cats = F.broadcast(category_names(products.sparkSession))
    live = (
        ids.join(state, "product_alternate_key", "inner")
        .join(found, F.col("product_alternate_key") == F.col("_s_product_alternate_key"), "left")
        .join(suppliers_lookup.select(F.col("natural_key").alias("_sup_id"), F.col("key").alias("_sup_key")),
              F.col("supplier_id").cast("bigint") == F.col("_sup_id"), "left")
        .join(cats, "category_id", "left")
    )
    run = F.lit(run_at).cast("timestamp")
    upserts = live.select(
        F.coalesce(F.col("_s_product_key"), generated_key("product", "CAST(product_alternate_key AS STRING)"))
        .alias("product_key"),
        "product_alternate_key",
        F.col("_sup_key").alias("supplier_key"),
        "product_name",
        F.coalesce(F.col("_category"), F.col("_s_category_name")).alias("category_name"),
        "quantity_per_unit", "unit_price", "units_in_stock", "units_on_order", "reorder_level",
        F.when(F.col("discontinued"), 1).when(~F.col("discontinued"), 0).cast("tinyint").alias("discontinued"),
        F.coalesce(F.col("_s_start_date"), F.col("source_timestamp")).alias("start_date"),
        F.lit(None).cast("timestamp").alias("end_date"),
        F.coalesce(F.col("source_timestamp"), run).alias("updated_at"),
        F.lit(0).cast("tinyint").alias("is_deleted"),
    )
    gone = ids.join(state.select("product_alternate_key"), "product_alternate_key", "left_anti")
    tombstones = gone.join(lookup, "product_alternate_key", "inner").select(*[
        run.alias(c) if c in ("end_date", "updated_at") else
        F.lit(1).cast("tinyint").alias(c) if c == "is_deleted" else F.col(c)
        for c in PRODUCT_COLUMNS
    ])
    return upserts.unionByName(tombstones)


# ----------------------------------------------------------------- calendar
def extend_calendar(lines: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Calendar rows for every order, required and shipped day the date dimension lacks."""
    days = lines.select(F.explode(F.array(
        F.to_date("order_date"), F.to_date("required_date"), F.to_date("shipped_date"),
    )).alias("day")).where(F.col("day").isNotNull()).distinct()
    rows = days.select(*calendar_row(F.col("day")))
    return rows.join(dim_date.select("date_key"), "date_key", "left_anti")
