"""Correct the order lines on which the warehouse and its source disagree.

Stranded or lost events leave facts that no later load touches.  The repair compares
the warehouse with the source state it last loaded and rewrites only the lines that
differ.  The change log and the loader's watermark stay as they are.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changemart.operators import dimensions, facts, reconcile, state
from changemart.operators.incremental import watermark_value
from changemart.operators.state import active_rows, newer_than_stored
from changemart.plans.loading import LoadInputs, open_store, utc_now
from changemart.session import kept
from changemart.sources.store import Commit, Store
from changemart.specs import DEFAULT_PIPELINE, DIM_CUSTOMER, DIM_GEOGRAPHY, DIM_PRODUCTS, FACT_ORDERS

PAIR = ("order_id", "product_id")


def _same_pair(rows: DataFrame, pairs: DataFrame, how: str) -> DataFrame:
    """Join on order and source product, where a missing product id is a value like any other."""
    pairs = pairs.select(*[F.col(c).cast("bigint").alias(f"_{c}") for c in PAIR], *[c for c in pairs.columns if c not in PAIR])
    on = [F.col(c).cast("bigint").eqNullSafe(F.col(f"_{c}")) for c in PAIR]
    return rows.join(pairs, on[0] & on[1], how).drop(*[f"_{c}" for c in PAIR])


def _live(store: Store) -> DataFrame:
    return reconcile.with_source_ids(active_rows(store.table("fact_orders"), FACT_ORDERS), store.table, (DIM_PRODUCTS, DIM_CUSTOMER))


def repair(store: Store, pipeline: str = DEFAULT_PIPELINE, run_at: datetime | None = None) -> DataFrame:
    """Repair every line that differs; one row per line with its ``outcome``.

    A line whose customer, product, employee or shipper is unknown is ``held``: its facts
    stay as they are.  Otherwise the source line's values are ``written`` as one fact, or
    all facts of a line that the source lacks are ``retracted``.  The members and days that
    written facts need are added in the same commit.  A second repair finds held lines only.
    """
    run_at = run_at or utc_now()
    log = store.change_log()
    loaded = log.where(F.col("event_id") <= F.lit(watermark_value(store.watermarks(), pipeline)))
    source = facts.current_order_lines(state.orders_current(loaded), state.order_details_current(loaded))
    live = _live(store)
    pairs = kept(reconcile.disagreements(source, live).select(*PAIR, "status"))

    inputs = LoadInputs(store.table, run_at=run_at, log=log, watermarks=store.watermarks())
    resolved = kept(inputs.resolved(kept(_same_pair(source, pairs, "left_semi")), scoped=True))
    known = F.col("product_ok") & F.col("customer_ok") & F.col("employee_ok") & F.col("shipper_ok")
    lines, held = resolved.where(known), resolved.where(~known).select(*PAIR, F.lit(True).alias("held"))
    outcomes = _same_pair(pairs, held, "left").select(
        *PAIR, "status", F.when(F.col("held"), "held").when(F.col("status") == "surplus", "retracted").otherwise("written").alias("outcome"))
    outcomes = kept(outcomes)
    if not outcomes.where("outcome <> 'held'").isEmpty():
        _write(store, inputs, lines, _same_pair(live, outcomes.where("outcome <> 'held'"), "left_semi"), run_at)
    counts = _live(store).groupBy(*[F.col(c).cast("bigint").alias(c) for c in PAIR]).agg(F.count(F.lit(1)).alias("facts"))
    return _same_pair(outcomes, counts, "left").select(
        *PAIR, "status", "outcome", F.coalesce("facts", F.lit(0)).cast("bigint").alias("active_facts"))


def _write(store: Store, inputs: LoadInputs, lines: DataFrame, stored: DataFrame, run_at: datetime) -> None:
    """Append the facts of ``lines``, tombstones for the other ``stored`` ones, and new members and days."""
    batch_id, geography = store.next_batch_id(), store.table("dim_geography")
    desired = kept(facts.desired_facts(lines, geography, run_at))
    run = F.lit(run_at).cast("timestamp")
    gone = stored.join(desired, ["order_id", "product_key"], "left_anti").select(*FACT_ORDERS.columns).withColumns(
        {"updated_at": run, "is_deleted": F.lit(1).cast("tinyint")})

    # Members that only the source knows so far.
    customer_ids = lines.select(F.col("customer_id").alias("natural_key")).distinct().join(
        inputs.customer_lookup, F.col("natural_key") == F.col("customer_alternate_key"), "left_anti")
    product_ids = lines.select(F.col("product_id").cast("string").alias("natural_key")).distinct().join(
        inputs.product_lookup, F.col("natural_key") == F.col("product_alternate_key").cast("string"), "left_anti")
    customers = inputs.customers.join(customer_ids, F.col("customer_id") == F.col("natural_key"), "left_semi")
    addresses = dimensions.customer_address_candidates(customers).unionByName(dimensions.ship_to_candidates(lines))
    added = {
        "dim_geography": (DIM_GEOGRAPHY, dimensions.new_geography_members(addresses, geography)),
        "dim_customer": (DIM_CUSTOMER, dimensions.customer_changes(customer_ids, customers, inputs.customer_lookup, geography, run_at)),
        "dim_products": (DIM_PRODUCTS, dimensions.product_changes(
            product_ids, inputs.products, inputs.product_lookup, inputs.supplier_lookup, run_at)),
        "fact_orders": (FACT_ORDERS, desired.unionByName(gone)),
    }
    staged = {name: store.stage(name, newer_than_stored(rows, store.table(name), spec), batch_id) for name, (spec, rows) in added.items()}
    staged["dim_date"] = store.stage("dim_date", dimensions.extend_calendar(lines, store.table("dim_date")), batch_id)
    store.commit(Commit(batch_id=batch_id, appended=staged, committed_at=run_at))


def repair_warehouse(spark: SparkSession, tables_dir: str, pipeline: str = DEFAULT_PIPELINE,
                     run_at: datetime | None = None, work_dir: str | None = None) -> DataFrame:
    """Correct every order line on which warehouse and source disagree; what became of each."""
    return repair(open_store(spark, tables_dir, work_dir, "repair"), pipeline, run_at)
