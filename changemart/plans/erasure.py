"""The job that erases customers' personal data from the change log and the warehouse."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changemart.operators import erasure
from changemart.operators.state import active_rows, surviving_events
from changemart.plans.jobs import LIVE_FACTS, STATE_SNAPSHOT, live_base
from changemart.plans.loading import open_store
from changemart.session import kept
from changemart.sources.store import Commit, Store
from changemart.specs import FACT_ORDERS

#: Columns to blank in all versions of a table's erased rows.
PERSONAL_COLUMNS = {
    "dim_customer": ("company_name", "contact_name", "contact_title", "phone", "fax"),
    "fact_orders": ("ship_name",),
    "dim_geography": ("city", "region", "postal_code", "address"),
}


def erase(store: Store, customers: Iterable[str]) -> DataFrame:
    """Erase ``customers`` and all who were deleted at the source; returns the changed log events.

    One commit replaces the change log and each warehouse table that held their data, and what
    is stored for faster reads.  If another run replaces one of these meanwhile, this
    one fails and is run again.  A second run finds nothing and commits nothing.

    Readers see none of the erased values afterwards.  The folders of earlier versions and the
    delivered tables still hold them until whoever keeps those folders removes them.
    """
    batch_id = store.next_batch_id()
    log = store.change_log()
    ids = kept(erasure.customers_to_erase(log, customers))
    images = kept(erasure.erased_images(log, ids))
    replaced = {}
    if not images.isEmpty():
        replaced["change_log"] = store.stage("change_log", erasure.with_images(log, images), batch_id, like=log)
        if store.is_replaced(STATE_SNAPSHOT):
            events = erasure.with_images(store.table(STATE_SNAPSHOT), images)
            replaced[STATE_SNAPSHOT] = store.stage_by_key(
                STATE_SNAPSHOT, surviving_events(events, key="_key0"), "_key0", batch_id, rows=events.count())

    members = erasure.marked(store.table("dim_customer"), ids.withColumnRenamed("customer_id", "customer_alternate_key"))
    facts = erasure.marked(store.table("fact_orders"), kept(members.where("_erased").select("customer_key").distinct()))
    others = [store.table(name).withColumn("_erased", F.lit(False)) for name in ("dim_suppliers", "dim_employees")]
    places = erasure.marked(store.table("dim_geography"), kept(erasure.places_of_erased_only([members, facts, *others])))
    for name, rows in {"dim_customer": members, "fact_orders": facts, "dim_geography": places}.items():
        columns = PERSONAL_COLUMNS[name]
        if not rows.where(F.col("_erased") & F.coalesce(*columns).isNotNull()).isEmpty():
            blank = {c: F.when(~F.col("_erased"), F.col(c)) for c in columns}
            replaced[name] = store.stage(name, rows.withColumns(blank).drop("_erased"), batch_id, like=store.table(name))
    if "fact_orders" in replaced and store.is_replaced(LIVE_FACTS):
        replaced |= live_base(store, active_rows(store.version("fact_orders", replaced["fact_orders"]), FACT_ORDERS), batch_id)
    if replaced:
        store.commit(Commit(batch_id=batch_id, replaced=replaced))
    return erasure.with_images(log, images, "inner").select("event_id", "source_table", "before_data", "after_data")


def erase_customer_data(spark: SparkSession, tables_dir: str, customers: Iterable[str] = ("QXHUB",),
                        work_dir: str | None = None) -> DataFrame:
    """Erase the personal data of ``customers`` and of all deleted ones, keeping orders and figures."""
    return erase(open_store(spark, tables_dir, work_dir, "erasure"), customers)
