"""Order facts and retractions, all columns, against plain Python over the same tables."""

import hashlib
import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from changemart.plans import loading
from tests.oracle import data_dir, normalized

RUN_AT = datetime(2025, 6, 1, tzinfo=timezone.utc)
EPOCH = datetime(1970, 1, 1)
NEVER = datetime(1, 1, 1)
SHIP_TO = ("ShipCountry", "ShipRegion", "ShipCity", "ShipPostalCode", "ShipAddress")
PARTS = ("country", "region", "city", "postal_code", "address")


def identity(values):
    return "|".join((value or "").strip().casefold().replace("|", "\\|") for value in values)


def generated(namespace, value):
    return int(hashlib.sha256(f"{namespace}:{value}".encode()).hexdigest()[:15], 16) + 2**62


class Plain:
    """The tables of a folder as Python rows, with the rules of a load spelled out."""

    def __init__(self, spark, folder):
        self.read = lambda name: [row.asDict() for row in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
        self.log = sorted(self.read("change_log"), key=lambda e: e["event_id"])
        self.mark = next(r["last_event_id"] for r in self.read("load_watermarks") if r["pipeline_name"] == "warehouse_incremental")
        self.orders, self.lines = self.current("Orders", "OrderID"), self.current("Order Details", "OrderID", "ProductID")
        self.products = self.keys("dim_products", "product_key", "product_alternate_key", open_first=True)
        self.customers = self.keys("dim_customer", "customer_key", "customer_alternate_key")
        self.employees = self.keys("dim_employees", "employee_key", "employee_alternate_key")
        self.shippers = self.keys("dim_shippers", "shipper_key", "shipper_alternate_key")
        self.addresses = {}
        for row in self.latest("dim_geography", "geography_key"):
            if not row["is_deleted"]:
                found = identity(row[part] for part in PARTS)
                self.addresses[found] = min(row["geography_key"], self.addresses.get(found, 2**63))

    def current(self, table, *key):
        """Per row key the last event's image and source time, without deleted rows."""
        state = {}
        for event in self.log:
            if event["source_table"] == table:
                before, after = (json.loads(event[c] or "null") for c in ("before_data", "after_data"))
                named = tuple((after or {}).get(k, (before or {}).get(k)) for k in key)
                state[tuple(str(k) for k in named)] = (after if event["operation"] != "d" else None, event["source_timestamp"])
        return {key: found for key, found in state.items() if found[0]}

    def latest(self, name, *key, open_first=False):
        newest = {}
        for row in self.read(name):
            is_open = row.get("end_date") is None
            rank = (row["updated_at"], *((is_open, row["is_deleted"]) if open_first else (row["is_deleted"], is_open)))
            at = tuple(row[k] for k in key)
            if at not in newest or rank > newest[at][0]:
                newest[at] = rank, row
        return [row for _, row in newest.values()]

    def keys(self, name, key, natural, open_first=False):
        found = {}
        for row in self.latest(name, key, open_first=open_first):
            is_open = row.get("end_date") is None
            rank = (*((is_open, row["updated_at"]) if open_first else (row["updated_at"], is_open)), row[key])
            found[row[natural]] = max(found.get(row[natural], (rank, row[key])), (rank, row[key]))
        return {natural: key for natural, (_, key) in found.items()}

    def desired(self):
        """The fact of each current line whose references are all known, by order and product key."""
        current = {name: self.current(*names) for name, names in (("customer", ("Customers", "CustomerID")), ("product", ("Products", "ProductID")))}
        facts = {}
        for (order, product), (line, line_time) in self.lines.items():
            if (order,) not in self.orders:
                continue
            header, time = self.orders[(order,)]
            customer, employee, shipper = header["CustomerID"], header["EmployeeID"], header["ShipVia"]
            product_key = self.products.get(int(product)) or ((product,) in current["product"] and generated("product", product))
            customer_key = self.customers.get(customer) or ((str(customer),) in current["customer"] and generated("customer", customer))
            if not (product_key and customer_key and customer and employee in {None, *self.employees} and shipper in {None, *self.shippers}):
                continue
            address = identity(header[part] for part in SHIP_TO)
            dates = [None if header[c] is None else EPOCH + timedelta(milliseconds=header[c]) for c in ("OrderDate", "RequiredDate", "ShippedDate")]
            facts[int(order), product_key] = (
                int(order), product_key, self.addresses.get(address, generated("geography", address)), customer_key,
                self.employees.get(employee), self.shippers.get(shipper), *[d and int(d.strftime("%Y%m%d")) for d in dates],
                None if header["Freight"] is None else Decimal(header["Freight"]), header["ShipName"], Decimal(line["UnitPrice"]), line["Quantity"],
                line["Discount"], dates[0], dates[2], dates[1],
                RUN_AT.replace(tzinfo=None) if not (time or line_time) else max(time or NEVER, line_time or NEVER), 0)
        return facts

    def touched(self):
        """Orders named in any image of the pending events."""
        pending = [e for e in self.log if e["event_id"] > self.mark and not e["processed"] and e["source_table"] in ("Orders", "Order Details")]
        images = [json.loads(e[c]) for e in pending for c in ("before_data", "after_data") if e[c]]
        return {int(image["OrderID"]) for image in images if image.get("OrderID") is not None}


@pytest.fixture(scope="module")
def plain(spark):
    return Plain(spark, data_dir("sf0.01"))


def test_every_column_of_the_desired_facts(spark, plain):
    found = loading.desired_order_facts(spark, data_dir("sf0.01"), run_at=RUN_AT)
    assert normalized(map(tuple, found.collect())) == normalized(plain.desired().values()) != []


def test_changes_are_the_touched_orders_facts_and_their_retractions(spark, plain):
    desired, touched = plain.desired(), plain.touched()
    stored = plain.latest("fact_orders", "order_id", "product_key")
    gone = [
        tuple(RUN_AT.replace(tzinfo=None) if c == "updated_at" else 1 if c == "is_deleted" else value for c, value in row.items())
        for row in stored if not row["is_deleted"] and row["order_id"] in touched and (row["order_id"], row["product_key"]) not in desired]
    found = loading.retract_order_facts(spark, data_dir("sf0.01"), run_at=RUN_AT)
    assert normalized(map(tuple, found.collect())) == normalized(gone) != []
    changes = loading.order_fact_changes(spark, data_dir("sf0.01"), run_at=RUN_AT)
    wanted = [row for row in desired.values() if row[0] in touched]
    assert normalized(map(tuple, changes.collect())) == normalized([*wanted, *gone])
