"""Warehouse jobs that write: watermarks, incremental loads, refresh, compaction, exports.

Every job works on a ``Store``: the folder of tables it is given is the seed and
its output goes to a work folder (by default a fresh folder under the cluster's
shared ``spark.checkpoint.dir``).  A job stages all its writes first and makes
them visible with one ledger commit, so a failure at any point leaves the
warehouse as it was and a rerun starts again from the stored watermark.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changemart.functions.keys import IDENTITY_PARTS, identity
from changemart.operators import dimensions, facts, incremental, quality
from changemart.operators.state import active_rows, latest_versions, newer_than_stored, surviving_events
from changemart.plans.loading import LoadInputs, UnresolvedReferences, open_store, utc_now
from changemart.session import kept
from changemart.sources import sinks
from changemart.sources.store import Commit, Store, union_all
from changemart.specs import (
    DEFAULT_BATCH_SIZE, DEFAULT_PIPELINE, DIM_CUSTOMER, DIM_GEOGRAPHY, DIM_PRODUCTS, FACT_ORDERS,
    TERRITORY_TABLES, VERSIONED_TABLES, WAREHOUSE_TABLES,
)

log = logging.getLogger(__name__)

#: Table of the events that current state rests on, and the pipeline that keeps it.
STATE_SNAPSHOT = "state_snapshot"

#: The pipeline whose watermark tells what the serving store has received.
EXPORT_PIPELINE = "warehouse_export"

#: Tables of the live order lines and of the orders whose lines a later batch has written anew.
LIVE_FACTS, LIVE_ORDERS = "live_facts", "live_orders"


class UnsupportedTables(RuntimeError):
    """Pending events come from tables the loader does not handle."""


# -------------------------------------------------------------- watermarks
def bootstrap(store: Store, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """Start a pipeline's watermark at the log's end unless it already has one.

    A new watermark marks every unprocessed event at or below it processed, in
    the same commit.  Running it twice gives the same watermark.
    """
    spark = store.spark
    existing = store.watermarks().where(F.col("pipeline_name") == F.lit(pipeline)).select("last_event_id").collect()
    if existing:
        return spark.createDataFrame([(pipeline, int(existing[0][0]), False)],
                                     "pipeline_name string, last_event_id bigint, created boolean")
    log_df = store.change_log()
    end = int(log_df.agg(F.coalesce(F.max("event_id"), F.lit(0))).collect()[0][0])
    batch_id = store.next_batch_id()
    at = utc_now()
    marks = store.stage_marks(
        log_df.where((F.col("event_id") <= F.lit(end)) & ~F.col("processed")).select("event_id"), at, batch_id)
    store.commit(Commit(batch_id=batch_id, pipeline_name=pipeline, previous_event_id=None,
                        last_event_id=end, marks=marks, committed_at=at))
    return spark.createDataFrame([(pipeline, end, True)],
                                 "pipeline_name string, last_event_id bigint, created boolean")


@dataclass
class Advance:
    pipeline_name: str
    previous_event_id: int
    last_event_id: int
    marked: int
    batch_id: int | None


def advance(store: Store, pipeline: str = DEFAULT_PIPELINE, high: int | None = None,
            staged: dict[str, str] | None = None, replaced: dict[str, str] | None = None, batch_id: int | None = None,
            at: datetime | None = None, batch_size: int = DEFAULT_BATCH_SIZE) -> Advance:
    """Commit a batch: mark events in ``(W, high]`` processed and move the watermark to ``high``.

    ``staged`` and ``replaced`` versions written by the batch are published by the same commit, so
    flags, watermark and warehouse rows appear together or not at all.
    """
    log_df = store.change_log()
    w = incremental.watermark_value(store.watermarks(), pipeline)
    if high is None:
        high = incremental.batch_upper_bound(log_df, w, batch_size)
        high = w if high is None else high
    batch_id = batch_id or store.next_batch_id()
    at = at or utc_now()
    to_mark = log_df.where(
        (F.col("event_id") > F.lit(w)) & (F.col("event_id") <= F.lit(high)) & ~F.col("processed")
    ).select("event_id")
    marks = store.stage_marks(to_mark, at, batch_id)
    marked = store.written[marks]["rows"]
    store.commit(Commit(batch_id=batch_id, pipeline_name=pipeline, previous_event_id=w, last_event_id=high,
                        appended=dict(staged or {}), replaced=dict(replaced or {}), marks=marks, committed_at=at))
    return Advance(pipeline, w, high, marked, batch_id)


def advance_frame(spark: SparkSession, result: Advance) -> DataFrame:
    return spark.createDataFrame(
        [(result.pipeline_name, result.previous_event_id, result.last_event_id, result.marked)],
        "pipeline_name string, previous_event_id bigint, last_event_id bigint, marked bigint")


# -------------------------------------------------------- incremental load
LOAD_SUMMARY = (
    "batch_id bigint, low_event_id bigint, high_event_id bigint, events bigint, "
    "customers bigint, products bigint, geographies bigint, dates bigint, facts bigint, marked bigint, "
    "held_orders bigint"
)


def _count(df: DataFrame) -> int:
    return int(df.count())


def held_orders(store: Store) -> DataFrame | None:
    """Orders (``order_id``) that the last batch held back, None when there are none."""
    if not store.is_replaced("held_orders"):
        return None
    held = store.table("held_orders")
    return None if held.isEmpty() else held


def load_batch(store: Store, pipeline: str = DEFAULT_PIPELINE, limit: int | None = None,
               high: int | None = None, run_at: datetime | None = None,
               on_missing: str = "raise", validate: bool = True, everything: bool = False,
               unsupported: str = "raise") -> dict | None:
    """Apply one batch of pending events to the warehouse and commit it.

    The batch is every pending event (or the ``limit`` smallest, or those up to
    ``high``).  Order: checks, geography, calendar, customers, products, facts;
    the staged result is validated and only then committed with the watermark.
    New versions are stored with a time after every earlier version of their key,
    so the log's order decides even when source times run backwards.
    Returns a summary, or None when nothing is pending.

    Events of tables the loader does not handle abort the batch; a rebuild passes
    ``unsupported="skip"`` to replay the supported tables only (the others
    cannot change the warehouse).

    A line whose product, customer, employee or shipper cannot be resolved aborts
    the batch (``on_missing="raise"``).  With ``on_missing="report"`` the orders
    holding such lines are held back: their stored facts stay as they are, the
    rest of the batch is applied, and ``held_orders`` counts them
    (``unresolved_fact_references`` lists the lines).  The commit records them, and
    every later batch tries them again, with or without new events.  In that mode a product
    whose supplier is unknown is stored without a supplier key instead of
    aborting the batch.
    """
    run_at = run_at or utc_now()
    log_df = store.change_log()
    marks = store.watermarks()
    low = None if everything else incremental.watermark_value(marks, pipeline)
    held_before = held_orders(store)
    only_held = False
    if not everything and high is None:
        high = incremental.batch_upper_bound(log_df, low, limit)
        if high is None:
            if held_before is None:
                return None
            high, only_held = low, True
    inputs = LoadInputs(store.table, run_at=run_at, pipeline=pipeline, log=log_df, watermarks=marks,
                        low=low, high=high, everything=everything, keep_scope=True, held=held_before,
                        state_events=lambda keys: state_events(store, keys))
    bad = incremental.unsupported_tables(inputs.pending).collect()
    if bad and unsupported == "raise":
        raise UnsupportedTables(", ".join(f"{r['source_table']!r}: {r['events']}" for r in bad))

    resolved = kept(inputs.resolved(inputs.batch_lines, scoped=True))
    batch_id = store.next_batch_id()
    unresolved = facts.unresolved_references(resolved)
    if on_missing == "raise":
        missing = unresolved.limit(20).collect()
        if missing:
            raise UnresolvedReferences("; ".join(
                f"order {r['order_id']} product {r['product_id']}: {r['reference']}={r['missing_value']}"
                for r in missing))
    replaced = {"held_orders": store.stage(
        "held_orders", unresolved.select(F.col("order_id").cast("bigint").alias("order_id")).distinct(), batch_id)}
    held = store.version("held_orders", replaced["held_orders"])
    still_held = store.written[replaced["held_orders"]]["rows"]
    if only_held and still_held == _count(inputs.affected):
        return None
    orders = inputs.affected.join(held, "order_id", "left_anti")
    held_ids = held.select(F.col("order_id").alias("_held_order"))
    lines = resolved.join(held_ids, F.col("order_id").cast("bigint") == F.col("_held_order"), "left_anti")
    geography = store.table("dim_geography")
    customers = inputs.customer_changes()
    products = inputs.product_changes(check_suppliers=on_missing == "raise")
    candidates = dimensions.customer_address_candidates(inputs.changed_customers).unionByName(
        dimensions.ship_to_candidates(lines.where(
            F.col("product_ok") & F.col("customer_ok") & F.col("employee_ok") & F.col("shipper_ok"))))
    new_geo = dimensions.new_geography_members(candidates, geography)
    new_dates = dimensions.extend_calendar(lines, store.table("dim_date"))
    # The batch's desired facts feed both the new versions and the retractions.
    desired = kept(facts.desired_facts(lines, geography, run_at))
    touched = kept(store.table("fact_orders").join(orders, "order_id", "left_semi"))
    retracted = facts.retract_facts(touched, orders, desired, run_at)
    fact_rows = facts.fact_changes(desired, retracted, orders)

    staged: dict[str, str] = {}
    for name, df in (
        ("dim_geography", newer_than_stored(new_geo, geography, DIM_GEOGRAPHY)),
        ("dim_date", new_dates),
        ("dim_customer", newer_than_stored(customers, store.table("dim_customer"), DIM_CUSTOMER)),
        ("dim_products", newer_than_stored(products, store.table("dim_products"), DIM_PRODUCTS)),
        ("fact_orders", newer_than_stored(fact_rows, touched, FACT_ORDERS)),
    ):
        staged[name] = store.stage(name, df, batch_id)
    counts = {name: store.written[version]["rows"] for name, version in staged.items()}
    _check_keys(store, staged)
    staged |= stage_live_facts(store, staged["fact_orders"], orders, batch_id)

    if validate:
        names = ("fact_orders", "dim_customer", "dim_products", "dim_employees", "dim_shippers", "dim_geography")
        read = store.reader(staged)
        scope = {"orders": orders, "customers": inputs.changed_ids("customer"),
                 "products": inputs.changed_ids("product")}
        quality.enforce(quality.validate_incremental_warehouse({n: read(n) for n in names}, scope))

    if everything:
        store.commit(Commit(batch_id=batch_id, appended=staged, replaced=replaced, committed_at=run_at))
        marked = 0
        high_id = None
    else:
        result = advance(store, pipeline, high=high, staged=staged, replaced=replaced, batch_id=batch_id, at=run_at)
        marked = result.marked
        high_id = result.last_event_id
    events = marked if not everything else _count(inputs.pending.select("event_id"))
    return {
        "batch_id": batch_id, "low_event_id": low, "high_event_id": high_id, "events": events,
        "customers": counts["dim_customer"], "products": counts["dim_products"],
        "geographies": counts["dim_geography"], "dates": counts["dim_date"],
        "facts": counts["fact_orders"], "marked": marked, "held_orders": still_held,
    }


def _check_keys(store: Store, staged: dict[str, str]) -> None:
    """Fail if a key generated for a new member already stands for another one."""
    natural = {"dim_customer": ("customer_key", F.col("customer_alternate_key")),
               "dim_products": ("product_key", F.col("product_alternate_key")),
               "dim_geography": ("geography_key", identity(list(IDENTITY_PARTS)))}
    found = union_all([
        dimensions.key_collisions(store.version(name, staged[name]), store.table(name), key, member).withColumn("table", F.lit(name))
        for name, (key, member) in natural.items()]).limit(5).collect()
    if found:
        raise dimensions.KeyCollision("; ".join(f"{r['table']} {r['key']}: {r['one']!r}, {r['other']!r}" for r in found))


# ------------------------------------------------------------- live order lines
def live_base(store: Store, live: DataFrame, batch_id: int) -> dict[str, str]:
    """Stage the live order lines anew; the replaced tables by name."""
    rows = live.withColumn("_batch", F.lit(0).cast("bigint"))
    none = rows.select("order_id", "_batch").where(F.lit(False))
    return {LIVE_FACTS: store.stage(LIVE_FACTS, rows, batch_id, like=rows), LIVE_ORDERS: store.stage(LIVE_ORDERS, none, batch_id, like=none)}


def stage_live_facts(store: Store, version: str, orders: DataFrame, batch_id: int) -> dict[str, str]:
    """Stage a batch's live lines for the orders it touched, if live lines are kept; the versions by table."""
    if not store.is_replaced(LIVE_FACTS):
        return {}
    label = F.lit(batch_id).cast("bigint").alias("_batch")
    lines = store.version("fact_orders", version).where("is_deleted = 0").select("*", label)
    return {LIVE_FACTS: store.stage(LIVE_FACTS, lines, batch_id), LIVE_ORDERS: store.stage(LIVE_ORDERS, orders.select("order_id", label), batch_id)}


def live_facts(store: Store) -> DataFrame:
    """The live order lines of the warehouse.

    A compaction stores them, and every load adds all lines of the orders it touched.
    The last batch that touched an order has its lines, so no versions are ranked.  Where
    they are not kept, or facts were written without them, the fact versions are ranked.
    """
    since = store.commits_since(LIVE_FACTS)
    if since is None or any("fact_orders" in {**c.appended, **c.replaced} and LIVE_FACTS not in c.appended for c in since):
        return active_rows(store.table("fact_orders"), FACT_ORDERS)
    lines = store.table(LIVE_FACTS)
    if since:
        newest = store.table(LIVE_ORDERS).groupBy("order_id").agg(F.max("_batch").alias("_newest"))
        lines = lines.join(newest, "order_id", "left").where("_newest IS NULL OR _batch = _newest")
    return lines.select(*FACT_ORDERS.columns)


def summary_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = [c.split()[0] for c in LOAD_SUMMARY.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], LOAD_SUMMARY)


def drain(store: Store, pipeline: str = DEFAULT_PIPELINE, batch_size: int = DEFAULT_BATCH_SIZE,
          run_at: datetime | None = None, on_missing: str = "raise") -> list[dict]:
    """Apply the backlog in batches of ``batch_size`` ids, committing after each.

    The batch bounds are planned once in a distributed pass over the pending ids;
    each batch is then loaded and committed before the next starts, so a stop
    resumes from the stored watermark.
    """
    w = incremental.watermark_value(store.watermarks(), pipeline)
    plan = incremental.plan_batches(store.change_log(), w, batch_size).orderBy("batch_number").collect()
    done = []
    for b in plan:
        summary = load_batch(store, pipeline, high=int(b["high_event_id"]), run_at=run_at, on_missing=on_missing)
        if summary is None:
            continue
        done.append({
            "batch_number": int(b["batch_number"]), "low_event_id": int(b["low_event_id"]),
            "high_event_id": int(summary["high_event_id"]), "events": int(b["events"]),
            "marked": int(summary["marked"]),
        })
    return done


# ------------------------------------------------------------- maintenance
def conform(df: DataFrame, like: DataFrame, run_at: datetime) -> DataFrame:
    """Cast a snapshot to a table's schema; missing ``updated_at``/``is_deleted`` get defaults."""
    cols = []
    for f in like.schema.fields:
        if f.name in df.columns:
            c = F.col(f.name)
            if f.name == "updated_at":
                c = F.coalesce(c, F.lit(run_at).cast("timestamp"))
            elif f.name == "is_deleted":
                c = F.coalesce(c, F.lit(0))
            cols.append(c.cast(f.dataType).alias(f.name))
        elif f.name == "updated_at":
            cols.append(F.lit(run_at).cast(f.dataType).alias(f.name))
        elif f.name == "is_deleted":
            cols.append(F.lit(0).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def refresh(store: Store, snapshots: Mapping[str, DataFrame] | None = None,
            columns: Mapping[str, Mapping[str, str]] | None = None, covers_event_id: int | None = None,
            pipeline: str = DEFAULT_PIPELINE, run_at: datetime | None = None, validate: bool = False) -> DataFrame:
    """Replace warehouse tables with conformed snapshots, checking row counts.

    ``snapshots`` gives a DataFrame per table to replace, such as a database read over
    JDBC; by default every table is taken from the seed warehouse.  ``columns`` names,
    per table, the SQL expression over the snapshot for each warehouse column that is
    called otherwise there.  ``covers_event_id`` is the last logged event that the
    snapshots include: events up to it count as processed and the loader goes on after it.

    Each table is written as a new base version while the old one stays visible;
    one commit switches all of them.  With ``validate`` the new warehouse must
    pass ``validate_initial_load`` before the commit.  Returns ``table_name,
    source_rows, written_rows, matches``.
    """
    run_at = run_at or utc_now()
    if snapshots is None:
        snapshots = {name: store.seed(name) for name in WAREHOUSE_TABLES}
    unknown = set(snapshots) - {*WAREHOUSE_TABLES, *TERRITORY_TABLES}
    if unknown:
        raise ValueError(f"not warehouse tables: {sorted(unknown)}")
    batch_id = store.next_batch_id()
    replaced: dict[str, str] = {}
    report = []
    for name, snapshot in snapshots.items():
        renamed = snapshot.withColumns({c: F.expr(sql) for c, sql in (columns or {}).get(name, {}).items()})
        replaced[name] = store.stage(name, conform(renamed, store.seed(name), run_at), batch_id, like=store.seed(name))
        # The write counts the rows it gets from the source; the stored ones are read back.
        expected, written = store.written[replaced[name]]["rows"], _count(store.version(name, replaced[name]))
        report.append((name, expected, written, expected == written))
    mismatched = [r for r in report if not r[3]]
    if mismatched:
        raise RuntimeError(f"row counts differ after refresh: {mismatched}")
    if validate:
        quality.enforce(quality.validate_initial_load({
            name: store.version(name, replaced[name]) if name in replaced else store.table(name)
            for name in WAREHOUSE_TABLES}))
    if covers_event_id is None:
        store.commit(Commit(batch_id=batch_id, replaced=replaced, committed_at=run_at))
    else:
        covered = store.change_log().where((F.col("event_id") <= F.lit(covers_event_id)) & ~F.col("processed"))
        store.commit(Commit(
            batch_id=batch_id, pipeline_name=pipeline, last_event_id=covers_event_id, replaced=replaced,
            marks=store.stage_marks(covered.select("event_id"), run_at, batch_id), committed_at=run_at))
    return store.spark.createDataFrame(
        report, "table_name string, source_rows bigint, written_rows bigint, matches boolean")


def refresh_territory_tables(store: Store, snapshots: Mapping[str, DataFrame] | None = None, run_at: datetime | None = None) -> DataFrame:
    """Replace the sales territories and who covers them; returns their checks.

    ``snapshots`` gives both tables, by default those of the seed warehouse.  Every row counts
    as live from ``run_at`` on.  The refresh fails if a stored count differs from its
    snapshot's; other violations are only reported (``quality.enforce`` raises on them).
    """
    snapshots = snapshots or {name: store.seed(name) for name in TERRITORY_TABLES}
    refresh(store, {name: rows.drop("updated_at", "is_deleted") for name, rows in snapshots.items()}, run_at=run_at)
    return quality.validate_territories(*map(store.table, TERRITORY_TABLES), store.table("dim_employees"))


def compact(store: Store) -> dict[str, str]:
    """Rewrite each versioned table to its newest version per key, tombstones kept.

    The live order lines are stored beside them, for reports.  All tables switch to their compacted versions in one commit.  Returns the
    written version of each table.
    """
    batch_id = store.next_batch_id()
    replaced = {}
    for spec in VERSIONED_TABLES:
        current = store.table(spec.name)
        replaced[spec.name] = store.stage(spec.name, latest_versions(current, spec), batch_id, like=current)
    live = live_base(store, store.version(FACT_ORDERS.name, replaced[FACT_ORDERS.name]).where("is_deleted = 0"), batch_id)
    store.commit(Commit(batch_id=batch_id, replaced=replaced | live))
    return replaced


def compact_log(store: Store) -> str:
    """Fold committed processed marks into a new base of the change log.

    Readers of the log then scan it alone instead of joining every mark ever
    committed.  The rows and their flags stay exactly as readers saw them.
    Returns the written version.
    """
    batch_id = store.next_batch_id()
    current = store.change_log()
    version = store.stage("change_log", current, batch_id, like=current)
    store.commit(Commit(batch_id=batch_id, replaced={"change_log": version}))
    return version


def state_events(store: Store, keys: DataFrame | None = None) -> DataFrame:
    """The events to rebuild current state from: the stored snapshot and all newer ones.

    Without a snapshot that is the whole change log.  ``keys`` (the first field of row keys, as
    text) limits the snapshot to the folders that can hold their rows.
    """
    log_df = store.change_log()
    if not store.is_replaced(STATE_SNAPSHOT):
        return log_df
    covered = incremental.watermark_value(store.watermarks(), STATE_SNAPSHOT)
    snapshot = store.table(STATE_SNAPSHOT) if keys is None else store.rows_of_keys(STATE_SNAPSHOT, keys)
    return snapshot.unionByName(log_df.where(F.col("event_id") > F.lit(covered)))


def compact_history(store: Store) -> str:
    """Store the events that current state rests on, so rebuilds stop growing with the log.

    Only events newer than the last snapshot are folded into it.  They are laid out by row
    key, so that a load reads only what its batch touches.  One commit publishes the new
    snapshot with the highest event id it covers; the change log itself stays whole.
    Returns the written version.
    """
    batch_id = store.next_batch_id()
    end = int(store.change_log().agg(F.coalesce(F.max("event_id"), F.lit(0))).collect()[0][0])
    events = state_events(store).where(F.col("event_id") <= F.lit(end))
    version = store.stage_by_key(STATE_SNAPSHOT, surviving_events(events, key="_key0"), "_key0", batch_id, rows=events.count())
    store.commit(Commit(batch_id=batch_id, pipeline_name=STATE_SNAPSHOT, last_event_id=end,
                        replaced={STATE_SNAPSHOT: version}))
    return version


def export_changes(store: Store, out_dir: str, pipeline: str = EXPORT_PIPELINE, loader: str = DEFAULT_PIPELINE) -> DataFrame:
    """Deliver the order lines that the loader has changed since the last delivery.

    ``out_dir`` gets one JSON object per line of a touched order: ``change`` is ``upsert``, with
    the whole row as JSON text in ``line``, or ``delete``.  A receiver that applies them
    holds what a full export would give.  The export's watermark moves to the loader's after
    the files are complete, so a failed delivery is made again, into another folder, from
    the same events.  Returns the delivered rows, read back.
    """
    marks = store.watermarks()
    low, high = (incremental.watermark_value(marks, name) for name in (pipeline, loader))
    events = store.table("change_log").where((F.col("event_id") > F.lit(low)) & (F.col("event_id") <= F.lit(high)))
    facts = store.table(FACT_ORDERS.name).join(kept(incremental.affected_orders(events)), "order_id", "left_semi")
    latest = latest_versions(facts, FACT_ORDERS)
    live = F.col("is_deleted") == 0
    changes = latest.select(
        F.col("order_id").cast("bigint").alias("order_id"), F.col("product_key").cast("bigint").alias("product_key"),
        F.when(live, "upsert").otherwise("delete").alias("change"), F.when(live, sinks.json_line(latest)).alias("line"))
    changes.write.mode("errorifexists").json(out_dir)
    if high > low:
        store.commit(Commit(store.next_batch_id(), pipeline_name=pipeline, previous_event_id=low, last_event_id=high))
    return store.spark.read.schema(changes.schema).json(out_dir)


# ---------------------------------------------------------- (spark, dir) API
def bootstrap_watermark(spark: SparkSession, tables_dir: str, pipeline: str = DEFAULT_PIPELINE,
                        work_dir: str | None = None) -> DataFrame:
    """Start a loader's watermark at the log's end if it has none."""
    return bootstrap(open_store(spark, tables_dir, work_dir, "bootstrap"), pipeline)


def advance_watermark(spark: SparkSession, tables_dir: str, pipeline: str = DEFAULT_PIPELINE,
                      high: int | None = None, work_dir: str | None = None) -> DataFrame:
    """Commit the next batch's bounds: mark its events processed and move the watermark."""
    result = advance(open_store(spark, tables_dir, work_dir, "advance"), pipeline, high=high)
    return advance_frame(spark, result)


def incremental_warehouse_load(spark: SparkSession, tables_dir: str, pipeline: str = DEFAULT_PIPELINE,
                               limit: int | None = None, run_at: datetime | None = None,
                               on_missing: str = "raise", work_dir: str | None = None) -> DataFrame:
    """Apply one batch of pending events to the warehouse and commit the watermark.

    Returns one summary row (none when nothing was pending).
    """
    store = open_store(spark, tables_dir, work_dir, "incremental")
    summary = load_batch(store, pipeline, limit=limit, run_at=run_at, on_missing=on_missing)
    return summary_frame(spark, [summary] if summary else [])


def drain_change_backlog(spark: SparkSession, tables_dir: str, pipeline: str = DEFAULT_PIPELINE,
                         batch_size: int = DEFAULT_BATCH_SIZE, run_at: datetime | None = None,
                         on_missing: str = "raise", work_dir: str | None = None) -> DataFrame:
    """Apply the backlog in batches until none remains; one row per committed batch."""
    store = open_store(spark, tables_dir, work_dir, "drain")
    rows = drain(store, pipeline, batch_size, run_at, on_missing)
    return spark.createDataFrame(
        [(r["batch_number"], r["low_event_id"], r["high_event_id"], r["events"], r["marked"]) for r in rows],
        "batch_number int, low_event_id bigint, high_event_id bigint, events bigint, marked bigint")


def full_warehouse_refresh(spark: SparkSession, tables_dir: str, run_at: datetime | None = None,
                           work_dir: str | None = None, validate: bool = False) -> DataFrame:
    """Replace every warehouse table with a conformed snapshot of the seed warehouse.

    ``validate`` checks the new tables (row counts, duplicate fact keys, unresolved
    references) before switching to them and fails on any violation.
    """
    return refresh(open_store(spark, tables_dir, work_dir, "refresh"), run_at=run_at, validate=validate)


def refresh_territories(spark: SparkSession, tables_dir: str, run_at: datetime | None = None,
                        work_dir: str | None = None, enforce: bool = False) -> DataFrame:
    """Refresh the sales territories from the seed warehouse and report on the stored rows.

    With ``enforce`` the run fails after the refresh when a check is violated.
    """
    report = refresh_territory_tables(open_store(spark, tables_dir, work_dir, "territories"), run_at=run_at)
    return quality.enforce(report) if enforce else report


def compact_warehouse(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Compact every versioned table; returns the compacted order facts as written."""
    store = open_store(spark, tables_dir, work_dir, "compact")
    versions = compact(store)
    return store.version("fact_orders", versions["fact_orders"])


def compact_change_log(spark: SparkSession, tables_dir: str, pipeline: str = DEFAULT_PIPELINE,
                       work_dir: str | None = None) -> DataFrame:
    """Commit the loader's next batch bounds, then fold all processed marks into the log.

    Returns the compacted log as written; its flags equal those read before.
    """
    store = open_store(spark, tables_dir, work_dir, "compact-log")
    advance(store, pipeline)
    return store.version("change_log", compact_log(store))


def compact_change_history(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Reduce the change log to the events that current state rests on; returns them as stored."""
    store = open_store(spark, tables_dir, work_dir, "compact-history")
    return store.version(STATE_SNAPSHOT, compact_history(store))


def rebuild_warehouse_from_log(spark: SparkSession, tables_dir: str, run_at: datetime | None = None,
                               work_dir: str | None = None, on_missing: str = "report") -> DataFrame:
    """Replay the whole change log into new warehouse versions.

    Stored members keep their keys; every source row's current state becomes a
    new version and deleted rows become tombstones.  Orders with lines that
    cannot be resolved are held back and reported by
    ``unresolved_fact_references``; events of other tables are skipped.
    """
    store = open_store(spark, tables_dir, work_dir, "rebuild")
    summary = load_batch(store, run_at=run_at, on_missing=on_missing, validate=False, everything=True,
                         unsupported="skip")
    return summary_frame(spark, [summary] if summary else [])


def write_monthly_fact_partitions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lay out every stored fact version in folders by order month; returns them read back."""
    store = open_store(spark, tables_dir, None, "monthly-facts")
    target = out_dir or f"{store.work_dir}/fact_orders_by_month"
    sinks.write_monthly(store.table("fact_orders"), target)
    return spark.read.parquet(target)


def export_active_facts_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the active order facts as JSON lines; returns them read back."""
    store = open_store(spark, tables_dir, None, "export")
    target = out_dir or f"{store.work_dir}/active_facts_json"
    live = active_rows(store.table("fact_orders"), FACT_ORDERS)
    sinks.write_json_lines(live, target)
    return sinks.read_json_lines(spark, target)


def export_warehouse_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             work_dir: str | None = None) -> DataFrame:
    """Deliver the order lines changed since the last delivery, deletions included."""
    store = open_store(spark, tables_dir, work_dir, "export-changes")
    return export_changes(store, out_dir or f"{store.work_dir}/deliveries/{store.new_version(store.next_batch_id())}")
