"""Erased customers, against plain Python over the log.  Added events are made up."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from changemart.operators.erasure import PERSONAL_FIELDS
from changemart.plans import erasure, jobs
from changemart.sources.store import Store
from tests.test_convergence import log_events, newest, store  # noqa: F401


def parsed(text):
    try:
        value = json.loads(text or "null")
    except ValueError:
        value = None
    return value if isinstance(value, dict) else {}


def expected(events, asked):
    """The changed events by id, and the erased customers."""
    last = {}
    for e in sorted((e for e in events if e.source_table == "Customers"), key=lambda e: e.event_id):
        last[parsed(e.after_data).get("CustomerID") or parsed(e.before_data).get("CustomerID")] = e.operation
    ids = {i for i in {*asked, *(i for i, operation in last.items() if operation == "d")} if i}

    def image(text):
        fields = parsed(text)
        if list(fields) == ["raw"]:
            return {"raw": None if any(i in fields["raw"] for i in ids) else fields["raw"]}
        return {k: None if k in PERSONAL_FIELDS and fields["CustomerID"] in ids else v for k, v in fields.items()}

    changed = {}
    for e in events:
        if e.source_table in ("Customers", "Orders"):
            old = parsed(e.before_data), parsed(e.after_data)
            new = image(e.before_data), image(e.after_data)
            if old != new:
                changed[e.event_id] = new
    return changed, ids


def found(rows):
    return {r.event_id: (parsed(r.before_data), parsed(r.after_data)) for r in rows}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_erased_images_match_plain_python(spark, request, folder):
    path = request.getfixturevalue(folder)
    changed, _ = expected(Store(spark, path, tempfile.mkdtemp(prefix="erase-")).change_log().collect(), ["QXHUB"])
    assert found(erasure.erase_customer_data(spark, path).collect()) == changed != {}


def test_warehouse_keeps_figures_but_no_names(spark, store):  # noqa: F811
    jobs.load_batch(store, on_missing="report")
    jobs.compact(store)
    jobs.compact_history(store)
    gone, order = newest(store, "Customers"), newest(store, "Orders")
    asked = parsed(order.after_data)["CustomerID"]
    cut = lambda name: json.dumps({"raw": '{"CustomerID": "' + name + '", "Compa'})
    log_events(store, [(gone, "d", gone.after_data, None), (order, "r", None, cut(asked)), (order, "r", None, cut("none of them"))])
    before = {name: store.table(name).collect() for name in erasure.PERSONAL_COLUMNS}
    events = store.change_log().collect()
    changed, ids = expected(events, [asked])
    assert {asked, parsed(gone.after_data)["CustomerID"]} <= ids

    assert found(erasure.erase(store, [asked]).collect()) == changed
    after = found(store.change_log().collect())
    assert after == {e.event_id: changed.get(e.event_id, (parsed(e.before_data), parsed(e.after_data))) for e in events}

    keys = {r.customer_key for r in before["dim_customer"] if r.customer_alternate_key in ids}
    members = {r for r in before["dim_customer"] if r.customer_key in keys}
    facts = [r for r in before["fact_orders"] if r.customer_key in keys]
    elsewhere = {r.geography_key for r in [*before["dim_customer"], *before["fact_orders"]] if r.customer_key not in keys} | {
        r.geography_key for name in ("dim_suppliers", "dim_employees") for r in store.table(name).collect()}
    places = {r.geography_key for r in [*members, *facts]} - elsewhere
    erased = {"dim_customer": ("customer_key", keys), "fact_orders": ("customer_key", keys), "dim_geography": ("geography_key", places)}
    assert facts and places
    for name, columns in erasure.PERSONAL_COLUMNS.items():
        key, values = erased[name]
        want = [{**r.asDict(), **(dict.fromkeys(columns) if r[key] in values else {})} for r in before[name]]
        assert sorted(map(repr, want)) == sorted(repr(r.asDict()) for r in store.table(name).collect())
    for rows in (jobs.live_facts(store), store.table(jobs.LIVE_FACTS)):
        assert rows.where(F.col("customer_key").isin(*keys) & F.col("ship_name").isNotNull()).isEmpty()
    assert not any(name in (r.after_data or "") for r in store.table(jobs.STATE_SNAPSHOT).collect()
                   for name in {m.company_name for m in members if m.company_name})

    commits = len(store.commits())
    assert erasure.erase(store, [asked]).collect() == [] and len(store.commits()) == commits
