"""The steps of an incremental warehouse load, each runnable on its own.

``LoadInputs`` gathers what a batch needs from any table source (a plain folder
or a ``Store``): the change log, the pending events above the loader's
watermark, the current source state and the stored dimension lookups.  Scoped
state (only changed customers, products and affected orders) is ranked after a
semi join on the changed keys, so a batch never ranks the whole log for keys it
does not touch.

The ``(spark, tables_dir)`` functions below run one step over a folder.  Steps that
change the warehouse append their rows to a store in one commit and return them as
stored; given the ``work_dir`` of an earlier run they continue from its state.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changemart.operators import dimensions, facts, incremental, state
from changemart.session import fresh_work_dir, kept, prepare
from changemart.sources.store import Commit, Store
from changemart.sources.tables import Tables
from changemart.specs import DEFAULT_PIPELINE, DIM_EMPLOYEES, DIM_SHIPPERS


def utc_now() -> datetime:
    """The current UTC time at millisecond precision."""
    now = datetime.now(timezone.utc)
    return now.replace(microsecond=now.microsecond // 1000 * 1000)


class UnknownSupplier(RuntimeError):
    """A current product names a supplier the warehouse does not hold."""


class UnresolvedReferences(RuntimeError):
    """Order lines reference members that cannot be resolved."""


class LoadInputs:
    """Inputs of one batch, read lazily from ``read(name)``.

    ``log`` and ``watermarks`` default to ``read("change_log")`` and
    ``read("load_watermarks")``.  ``high`` bounds the batch (events at or below it),
    ``everything`` treats the whole log as pending (a rebuild).  ``held`` are orders
    (``order_id``) that earlier batches held back and this one tries again.  With
    ``keep_scope`` the batch's small key sets (changed ids, affected orders) are
    computed once, since every step of a load reuses them.
    ``state_events`` gives the events to rebuild current state from, for some row keys
    (``_k0``, the first field) or for all when called with None; by default the log.
    """

    def __init__(self, read: Callable[[str], DataFrame], run_at: datetime | None = None,
                 pipeline: str = DEFAULT_PIPELINE, log: DataFrame | None = None,
                 watermarks: DataFrame | None = None, low: int | None = None,
                 high: int | None = None, everything: bool = False, keep_scope: bool = False,
                 held: DataFrame | None = None,
                 state_events: Callable[[DataFrame | None], DataFrame] | None = None):
        self.events_of = state_events or (lambda keys: self.log)
        self.read = read
        self.held = held
        self.keep_scope = keep_scope
        self.run_at = run_at or utc_now()
        self.pipeline = pipeline
        self._log = log
        self._watermarks = watermarks
        self._low = low
        self.high = high
        self.everything = everything

    @cached_property
    def log(self) -> DataFrame:
        return self._log if self._log is not None else self.read("change_log")

    @cached_property
    def state_events(self) -> DataFrame:
        return self.events_of(None)

    @cached_property
    def watermarks(self) -> DataFrame:
        return self._watermarks if self._watermarks is not None else self.read("load_watermarks")

    @cached_property
    def low(self) -> int:
        if self._low is not None:
            return self._low
        if self.everything:
            return -(2**63)
        return incremental.watermark_value(self.watermarks, self.pipeline)

    @cached_property
    def pending(self) -> DataFrame:
        if self.everything:
            return self.log
        events = incremental.pending_events(self.log, self.low)
        if self.high is not None:
            events = events.where(F.col("event_id") <= F.lit(self.high))
        return events

    # ---------------------------------------------------------------- scope
    def _kept(self, df: DataFrame) -> DataFrame:
        return kept(df) if self.keep_scope else df

    @cached_property
    def changed(self) -> DataFrame:
        return self._kept(incremental.changed_dimension_keys(self.pending))

    def changed_ids(self, entity: str) -> DataFrame:
        return self.changed.where(F.col("entity") == entity).select("natural_key")

    @cached_property
    def affected(self) -> DataFrame:
        orders = incremental.affected_orders(self.pending)
        return self._kept(orders if self.held is None else orders.union(self.held.select("order_id")).distinct())

    # ---------------------------------------------------------------- state
    @cached_property
    def customers(self) -> DataFrame:
        return state.customers_current(self.state_events)

    @cached_property
    def products(self) -> DataFrame:
        return state.products_current(self.state_events)

    @cached_property
    def lines(self) -> DataFrame:
        return facts.current_order_lines(state.orders_current(self.state_events), state.order_details_current(self.state_events))

    @cached_property
    def changed_customers(self) -> DataFrame:
        keys = self.changed_ids("customer").select(F.col("natural_key").alias("_k0"))
        return self._kept(state.customers_current(self.events_of(keys), keys))

    @cached_property
    def changed_products(self) -> DataFrame:
        keys = self.changed_ids("product").select(F.col("natural_key").alias("_k0"))
        return self._kept(state.products_current(self.events_of(keys), keys))

    @cached_property
    def affected_lines(self) -> DataFrame:
        keys = self.affected.select(F.col("order_id").cast("string").alias("_k0"))
        events = self.events_of(keys)
        return facts.current_order_lines(state.orders_current(events, keys), state.order_details_current(events, keys))

    # -------------------------------------------------------------- lookups
    @cached_property
    def customer_lookup(self) -> DataFrame:
        return dimensions.customer_lookup(self.read("dim_customer"))

    @cached_property
    def product_lookup(self) -> DataFrame:
        return dimensions.product_lookup(self.read("dim_products"))

    @cached_property
    def supplier_lookup(self) -> DataFrame:
        from changemart.specs import DIM_SUPPLIERS

        return dimensions.natural_key_lookup(self.read("dim_suppliers"), DIM_SUPPLIERS)

    def references(self, products: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
        return {
            "products": products,
            "customers": customers,
            "product_lookup": self.product_lookup,
            "customer_lookup": self.customer_lookup,
            "product_ids": self.read("dim_products"),
            "customer_ids": self.read("dim_customer"),
            "employees": dimensions.natural_key_lookup(self.read("dim_employees"), DIM_EMPLOYEES),
            "shippers": dimensions.natural_key_lookup(self.read("dim_shippers"), DIM_SHIPPERS),
            "employee_ids": self.read("dim_employees"),
            "shipper_ids": self.read("dim_shippers"),
        }

    def resolved(self, lines: DataFrame, scoped: bool = False) -> DataFrame:
        """Lines with dimension keys and resolution flags.

        Resolution needs to know which product and customer ids exist now.  With
        ``scoped`` (a batch's few lines) the current state is
        ranked only for the ids of those lines; otherwise for every id.
        """
        if scoped:
            pids = lines.select(F.col("product_id").cast("string").alias("_k0")).distinct()
            cids = lines.select(F.col("customer_id").alias("_k0")).distinct()
            products = state.products_current(self.events_of(pids), pids)
            customers = state.customers_current(self.events_of(cids), cids)
        else:
            products, customers = self.products, self.customers
        return facts.resolve_references(lines, self.references(products, customers))

    @cached_property
    def batch_lines(self) -> DataFrame:
        """The affected orders' current lines; every later step reuses them."""
        return self._kept(self.affected_lines)

    # ------------------------------------------------------------- results
    def customer_changes(self) -> DataFrame:
        return dimensions.customer_changes(
            self.changed_ids("customer"), self.changed_customers, self.customer_lookup,
            self.read("dim_geography"), self.run_at)

    def product_changes(self, check_suppliers: bool = True) -> DataFrame:
        if check_suppliers:
            bad = dimensions.unknown_suppliers(self.changed_products, self.supplier_lookup).limit(5).collect()
            if bad:
                raise UnknownSupplier(
                    "unknown supplier ids: " + ", ".join(f"{r['product_id']}->{r['supplier_id']}" for r in bad))
        return dimensions.product_changes(
            self.changed_ids("product"), self.changed_products, self.product_lookup,
            self.supplier_lookup, self.run_at)

    def desired(self, lines: DataFrame, scoped: bool = False) -> DataFrame:
        return facts.desired_facts(self.resolved(lines, scoped), self.read("dim_geography"), self.run_at)

    def retracted(self, desired: DataFrame | None = None) -> DataFrame:
        if desired is None:
            desired = self.desired(self.batch_lines, scoped=True)
        return facts.retract_facts(self.read("fact_orders"), self.affected, desired, self.run_at)

    def fact_changes(self) -> DataFrame:
        desired = self.desired(self.batch_lines, scoped=True)
        return facts.fact_changes(desired, self.retracted(desired), self.affected)


def open_store(spark: SparkSession, tables_dir: str, work_dir: str | None, label: str) -> Store:
    """A store over ``tables_dir`` writing to ``work_dir`` (a fresh shared folder by default)."""
    prepare(spark)
    return Store(spark, tables_dir, work_dir or fresh_work_dir(spark, label))


def _append(spark: SparkSession, tables_dir: str, work_dir: str | None, run_at: datetime | None,
            build: Callable[[LoadInputs], dict[str, DataFrame]]) -> DataFrame:
    """Append the rows ``build`` gives per table in one commit; returns the first table's as stored."""
    store = open_store(spark, tables_dir, work_dir, "load-step")
    inputs = LoadInputs(store.table, run_at=run_at, log=store.change_log(), watermarks=store.watermarks(),
                        keep_scope=True)
    batch_id = store.next_batch_id()
    staged = {name: store.stage(name, rows, batch_id) for name, rows in build(inputs).items()}
    store.commit(Commit(batch_id=batch_id, appended=staged))
    return store.version(*next(iter(staged.items())))


def _inputs(spark: SparkSession, tables_dir: str, run_at: datetime | None = None) -> LoadInputs:
    return LoadInputs(Tables(spark, tables_dir), run_at=run_at)


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A warehouse key for every current customer and product."""
    i = _inputs(spark, tables_dir)
    return dimensions.assign_surrogate_keys(i.customers, i.products, i.customer_lookup, i.product_lookup)


def customer_geography_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The geography member of every current customer's address."""
    i = _inputs(spark, tables_dir)
    return dimensions.customer_geography_keys(i.customers, i.read("dim_geography"))


def new_geography_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geography members current customers need and the warehouse lacks."""
    i = _inputs(spark, tables_dir)
    candidates = dimensions.customer_address_candidates(i.customers)
    return dimensions.new_geography_members(candidates, i.read("dim_geography"))


def customer_dimension_changes(spark: SparkSession, tables_dir: str, run_at: datetime | None = None,
                               work_dir: str | None = None) -> DataFrame:
    """Append the customer versions that apply the pending events, and the addresses they need."""
    return _append(spark, tables_dir, work_dir, run_at, lambda i: {
        "dim_customer": i.customer_changes(),
        "dim_geography": dimensions.new_geography_members(
            dimensions.customer_address_candidates(i.changed_customers), i.read("dim_geography")),
    })


def product_dimension_changes(spark: SparkSession, tables_dir: str, run_at: datetime | None = None,
                              work_dir: str | None = None) -> DataFrame:
    """Append the product versions that apply the pending events."""
    return _append(spark, tables_dir, work_dir, run_at, lambda i: {"dim_products": i.product_changes()})


def extend_calendar(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append the calendar days of current order lines that the date dimension lacks."""
    return _append(spark, tables_dir, work_dir, None, lambda i: {
        "dim_date": dimensions.extend_calendar(i.lines, i.read("dim_date"))})


def current_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current order headers joined to their current lines."""
    return _inputs(spark, tables_dir).lines


def unresolved_fact_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current order lines whose product, customer, employee or shipper cannot be resolved."""
    i = _inputs(spark, tables_dir)
    return facts.unresolved_references(i.resolved(i.lines))


def desired_order_facts(spark: SparkSession, tables_dir: str, run_at: datetime | None = None) -> DataFrame:
    """The fact row each current order line should have."""
    i = _inputs(spark, tables_dir, run_at)
    return i.desired(i.lines)


def retract_order_facts(spark: SparkSession, tables_dir: str, run_at: datetime | None = None,
                        work_dir: str | None = None) -> DataFrame:
    """Append tombstones for stored live facts of touched orders whose line is gone."""
    return _append(spark, tables_dir, work_dir, run_at, lambda i: {"fact_orders": i.retracted()})


def order_fact_changes(spark: SparkSession, tables_dir: str, run_at: datetime | None = None,
                       work_dir: str | None = None) -> DataFrame:
    """Append the fact versions of the pending events: desired lines and tombstones of vanished ones."""
    return _append(spark, tables_dir, work_dir, run_at, lambda i: {"fact_orders": i.fact_changes()})
