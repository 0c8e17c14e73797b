"""Loads over a log that grows between batches; the added events are made up for the tests."""

import json
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from changemart.operators.state import active_rows
from changemart.plans import jobs, loading
from changemart.sources.store import Commit
from changemart.specs import DIM_CUSTOMER, FACT_ORDERS
from tests.oracle import data_dir

UNKNOWN_EMPLOYEE = 987654


@pytest.fixture
def store(spark):
    return jobs.open_store(spark, data_dir("sf0.001"), tempfile.mkdtemp(prefix="store-"), "test")


def append(store, name, rows, log=False):
    batch = store.next_batch_id()
    version = store.stage(name, rows, batch)
    store.commit(Commit(batch, log_append=version) if log else Commit(batch, appended={name: version}))


def newest(store, table):
    """The last event of a table that left its row in place."""
    return store.change_log().where(
        (F.col("source_table") == table) & F.col("after_data").isNotNull() & (F.col("operation") != "d")
    ).orderBy(F.desc("event_id")).first()


def log_events(store, events):
    """Append (event, operation, before, after) to the log, keeping each event's old source time."""
    end = store.change_log().agg(F.max("event_id")).first()[0]
    rows = [
        {**event.asDict(), "event_id": end + n, "operation": op, "before_data": before, "after_data": after,
         "processed": False, "processed_at": None}
        for n, (event, op, before, after) in enumerate(events, 1)
    ]
    append(store, "change_log", store.spark.createDataFrame(rows, store.table("change_log").schema), log=True)


def test_rows_created_again_after_a_delete_come_back(store):
    jobs.load_batch(store)
    line, customer = newest(store, "Order Details"), newest(store, "Customers")
    order = int(json.loads(line.after_data)["OrderID"])
    customer_id = json.loads(customer.after_data)["CustomerID"]

    def live():
        facts = active_rows(store.table("fact_orders").where(F.col("order_id") == order), FACT_ORDERS)
        members = active_rows(store.table("dim_customer"), DIM_CUSTOMER).where(
            F.col("customer_alternate_key") == customer_id)
        return sorted((r.product_key, r.quantity) for r in facts.collect()), members.count()

    before = live()
    assert before[0] and before[1] == 1
    log_events(store, [(e, "d", e.after_data, None) for e in (line, customer)])
    jobs.load_batch(store)
    gone = live()
    assert len(gone[0]) == len(before[0]) - 1 and gone[1] == 0
    log_events(store, [(e, "c", None, e.after_data) for e in (line, customer)])
    jobs.load_batch(store)
    assert live() == before
    assert jobs.load_batch(store) is None


def test_held_order_is_loaded_once_its_employee_exists(store):
    jobs.load_batch(store)
    line = newest(store, "Order Details")
    order = int(json.loads(line.after_data)["OrderID"])
    header = store.change_log().where(
        (F.col("source_table") == "Orders") & (F.get_json_object("after_data", "$.OrderID") == str(order))
    ).orderBy(F.desc("event_id")).first()
    changed = json.dumps({**json.loads(header.after_data), "EmployeeID": UNKNOWN_EMPLOYEE})
    log_events(store, [(header, "u", header.after_data, changed)])
    assert jobs.load_batch(store, on_missing="report")["held_orders"] == 1
    assert jobs.load_batch(store, on_missing="report") is None

    employee = store.table("dim_employees").limit(1).withColumns({
        "employee_key": F.lit(UNKNOWN_EMPLOYEE), "employee_alternate_key": F.lit(UNKNOWN_EMPLOYEE),
        "is_deleted": F.lit(0)})
    append(store, "dim_employees", employee)
    assert jobs.load_batch(store, on_missing="report")["held_orders"] == 0
    facts = active_rows(store.table("fact_orders").where(F.col("order_id") == order), FACT_ORDERS)
    assert {r.employee_key for r in facts.collect()} == {UNKNOWN_EMPLOYEE}
    assert jobs.load_batch(store, on_missing="report") is None


def test_steps_append_their_rows_and_reruns_change_no_active_row(spark, store):
    run_at = datetime(2025, 6, 1, tzinfo=timezone.utc)
    folder = store.seed_dir

    def active(name, spec):
        fresh = jobs.open_store(spark, folder, store.work_dir, "test")
        return sorted(map(repr, active_rows(fresh.table(name), spec).collect()))

    assert loading.extend_calendar(spark, folder, store.work_dir).count() > 0
    assert loading.extend_calendar(spark, folder, store.work_dir).count() == 0
    store = jobs.open_store(spark, folder, store.work_dir, "test")
    customer = newest(store, "Customers")
    log_events(store, [(customer, "u", customer.after_data, customer.after_data)])
    for step, name, spec in ((loading.customer_dimension_changes, "dim_customer", DIM_CUSTOMER),
                             (loading.order_fact_changes, "fact_orders", FACT_ORDERS)):
        stored = store.table(name).count()
        added = step(spark, folder, run_at, store.work_dir)
        once = active(name, spec)
        assert added.count() > 0
        assert jobs.open_store(spark, folder, store.work_dir, "test").table(name).count() == stored + added.count()
        step(spark, folder, run_at, store.work_dir)
        assert active(name, spec) == once
