"""What loads keep for their readers: live order lines, and state laid out by row key.  Added events are made up."""

import json

import pytest
from pyspark.sql import functions as F

from changemart.functions.keys import GENERATED_KEY_BASE
from changemart.operators import dimensions, state
from changemart.operators.state import active_rows
from changemart.plans import dashboard, jobs
from changemart.sources import store as storage
from changemart.specs import FACT_ORDERS
from tests.test_convergence import log_events, newest, store  # noqa: F401


def rows(df):
    return sorted(map(repr, df.collect()))


def test_live_lines_follow_the_loads_without_ranking(spark, store, monkeypatch):  # noqa: F811
    monkeypatch.setattr(storage, "ROWS_PER_BUCKET", 50)
    jobs.compact(store)
    jobs.compact_history(store)
    line, header = newest(store, "Order Details"), newest(store, "Orders")
    image = json.loads(header.after_data)
    # A line is deleted, and an order moves to another month.
    moved = json.dumps({**image, "OrderDate": (image["OrderDate"] or 0) - 40 * 86_400_000})
    log_events(store, [(line, "d", line.after_data, None), (header, "u", header.after_data, moved)])

    keys = spark.createDataFrame([(str(image["OrderID"]),)], "_k0 string")
    events = jobs.state_events(store, keys)
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_bucket" in plan or "PartitionFilters: [_bucket" in plan
    assert rows(state.orders_current(events, keys)) == rows(state.orders_current(store.change_log(), keys))
    assert events.count() < jobs.state_events(store).count()

    assert jobs.load_batch(store, on_missing="report")["facts"] > 0
    live = jobs.live_facts(store)
    assert rows(live) == rows(active_rows(store.table("fact_orders"), FACT_ORDERS).select(*FACT_ORDERS.columns))
    assert "Window" not in live._jdf.queryExecution().optimizedPlan().toString()
    assert rows(state.order_details_current(jobs.state_events(store))) == rows(state.order_details_current(store.change_log()))

    year = live.select(F.year("order_date")).first()[0]
    kept = dashboard.monthly_revenue(spark, store.seed_dir, year=year, work_dir=store.work_dir)
    version = store.stage("fact_orders", store.table("fact_orders").limit(0), store.next_batch_id())
    store.commit(storage.Commit(store.next_batch_id(), appended={"fact_orders": version}))
    # Facts written without their live lines: readers rank the versions again.
    assert "Window" in jobs.live_facts(store)._jdf.queryExecution().optimizedPlan().toString()
    assert rows(kept) == rows(dashboard.monthly_revenue(spark, store.seed_dir, year=year, work_dir=store.work_dir)) != []


def test_generated_key_of_another_member_is_found(spark):
    schema = "customer_key long, customer_alternate_key string"
    stored = spark.createDataFrame([(GENERATED_KEY_BASE + 1, "A"), (GENERATED_KEY_BASE + 2, "B"), (3, "C")], schema)
    added = spark.createDataFrame([(GENERATED_KEY_BASE + 1, "A"), (GENERATED_KEY_BASE + 2, "X"), (3, "Y")], schema)
    found = dimensions.key_collisions(added, stored, "customer_key", F.col("customer_alternate_key")).collect()
    assert [tuple(row) for row in found] == [(GENERATED_KEY_BASE + 2, "B", "X")]


def test_collision_fails_the_load_before_it_commits(store, monkeypatch):  # noqa: F811
    monkeypatch.setattr(dimensions, "key_collisions", lambda added, *_: added.sparkSession.createDataFrame(
        [(1, "A", "B")], "key long, one string, other string"))
    with pytest.raises(dimensions.KeyCollision):
        jobs.load_batch(store)
    assert store.commits() == []
