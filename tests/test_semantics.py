"""Edge cases of decoding, state, keys, identities, money and the calendar on small made-up rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from changemart.functions import keys, money
from changemart.functions.calendar import calendar_row
from changemart.operators import state

RAW = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
T0 = dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc)


def _record(offset, value, key=b'{"CustomerID": "TST01"}'):
    body = None if value is None else (value if isinstance(value, bytes) else json.dumps(value).encode())
    return ("erp.storefront.dbo.Customers", 0, offset, T0, key, body)


def _envelope(op, before=None, after=None, snapshot="false", wrap=False):
    env = {"before": before, "after": after, "op": op,
           "source": {"db": "shop", "schema": "dbo", "table": "Customers", "ts_ms": 1704067200000,
                      "change_lsn": "01", "commit_lsn": "02"}}
    if snapshot is not None:
        env["source"]["snapshot"] = snapshot
    return {"schema": {}, "payload": env} if wrap else env


def _log(spark, rows):
    schema = ("event_id bigint, source_table string, operation string, source_timestamp timestamp, "
              "before_data string, after_data string")
    return spark.createDataFrame(rows, schema)


def test_current_state_edge_cases(spark):
    c = "Customers"

    def img(cid, city="X"):
        return json.dumps({"CustomerID": cid, "City": city})

    rows = [
        (1, c, "c", T0, None, img("A", "one")),
        (2, c, "d", T0, img("A"), None),                 # deleted ...
        (3, c, "c", T0, None, img("A", "again")),        # ... then re-created
        (4, c, "c", T0, None, img("B")),
        (5, c, "d", T0, img("B"), None),                 # stays deleted
        (6, c, "t", T0, None, None),                     # a truncate changes nothing
        (7, c, "c", T0, None, img("K1")),
        (8, c, "u", T0, img("K1"), img("K2")),           # key change: old key stays live
        (9, c, "u", T0, img(" A "), img(" A ", "spaced")),  # other text, other key
    ]
    got = {r.customer_id: (r.source_event_id, r.city) for r in state.customers_current(_log(spark, rows)).collect()}
    assert got == {"A": (3, "again"), "K1": (7, "X"), "K2": (8, "X"), " A ": (9, "spaced")}


def test_products_read_quoted_numbers_as_numbers(spark):
    p = "Products"
    after = json.dumps({"ProductID": "12", "UnitPrice": "18.5000", "UnitsInStock": "7", "Discontinued": True})
    got = state.products_current(_log(spark, [(1, p, "r", T0, None, after)])).collect()[0]
    assert (got.product_id, str(got.unit_price), got.units_in_stock, got.discontinued) == (12, "18.5000", 7, True)


def test_generated_keys_are_stable(spark):
    row = spark.range(1).select(keys.generated_key("customer", "'QXHUB'").alias("k")).collect()[0]
    assert row.k == 5392401670733839718


def test_identity_folds_case_and_outer_space(spark):
    # Made-up address spellings of one place, and one with a bar inside a part.
    df = spark.createDataFrame([
        ("Germany", None, "Berlin", "12209", "Straße 1"),
        (" GERMANY\t", "", "berlin", "12209", "STRASSE 1 "),
        ("Germany", None, "Berlin", "12209", "a|b"),
    ], "country string, region string, city string, postal_code string, address string")
    ids = [r[0] for r in df.select(keys.identity(list(keys.IDENTITY_PARTS))).collect()]
    assert ids[0] == ids[1] == "germany||berlin|12209|strasse 1"
    assert ids[2] == "germany||berlin|12209|a\\|b"


def test_net_value_is_exact(spark):
    df = spark.createDataFrame([("18.0000", 7, 0.1)], "p string, q int, d float")
    got = df.select(money.net_value(F.col("p").cast("decimal(19,4)"), F.col("q"), F.col("d"))).collect()[0][0]
    assert str(got) == "113.40000000"


def test_calendar_row(spark):
    row = spark.createDataFrame([(dt.date(1998, 5, 1),)], "d date").select(*calendar_row(F.col("d"))).collect()[0]
    assert (row.date_key, row.calendar_season, row.season_name, row.day_of_week, row.day_of_week_name,
            row.month_name) == (19980501, 2, "Spring", 5, "Friday", "May")
