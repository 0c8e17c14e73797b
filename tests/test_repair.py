"""Repairs follow the source and settle after one run."""

import tempfile
from datetime import datetime, timezone

from changemart.operators.state import active_rows
from changemart.plans import repair
from changemart.plans.sql import load
from changemart.sources.store import Commit, Store
from changemart.specs import FACT_ORDERS
from tests.oracle import data_dir


def facts_of(store):
    return {(r.order_id, r.product_key): r for r in active_rows(store.table("fact_orders"), FACT_ORDERS).collect()}


def test_lines_made_to_differ_are_mended(spark):
    store = Store(spark, data_dir("sf0.001"), tempfile.mkdtemp(prefix="repair-"))
    before = facts_of(store)
    changed, missing, surplus = list(before.values())[:3]
    late = {"updated_at": datetime(2030, 1, 1, tzinfo=timezone.utc)}
    wrong = [{**changed.asDict(), **late, "quantity": changed.quantity + 1}, {**missing.asDict(), **late, "is_deleted": 1},
             {**surplus.asDict(), **late, "order_id": 10**9}]
    version = store.stage("fact_orders", spark.createDataFrame(wrong, store.table("fact_orders").schema), 1)
    store.commit(Commit(1, appended={"fact_orders": version}))
    done = {r.status: r for r in repair.repair(store).collect()}
    assert {status: (r.order_id, r.outcome, r.active_facts) for status, r in done.items()} == {
        "changed": (changed.order_id, "written", 1), "missing": (missing.order_id, "written", 1), "surplus": (10**9, "retracted", 0)}
    after = facts_of(store)
    assert after.keys() == before.keys()
    for key, row in after.items():
        touched = key in [(r.order_id, r.product_key) for r in (changed, missing)]
        assert row == before[key] if not touched else (row.quantity, row.unit_price) == (before[key].quantity, before[key].unit_price)
    assert repair.repair(store).collect() == [] and len(store.commits()) == 2
