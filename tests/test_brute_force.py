"""Reports without reference SQL, checked against plain Python over the same tables."""

import hashlib
import json
import math

import pandas as pd
import pytest

from changemart.plans import changelog, loading

PARTS = ("country", "region", "city", "postal_code", "address")
SOURCE = {"country": "Country", "region": "Region", "city": "City", "postal_code": "PostalCode", "address": "Address"}


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def _image(text):
    if text is None or (isinstance(text, float) and math.isnan(text)):
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def customers_current(folder):
    log = pd.read_parquet(f"{folder}/change_log.parquet")
    log = log[log["source_table"] == "Customers"].sort_values("event_id")
    latest = {}
    for row in log.itertuples():
        after, before = _image(row.after_data), _image(row.before_data)
        key = _text((after or {}).get("CustomerID"))
        if key is None:
            key = _text((before or {}).get("CustomerID"))
        latest[key] = (row, after)
    out = []
    for key, (row, after) in latest.items():
        if row.after_data is None or row.operation is None or row.operation == "d":
            continue
        after = after or {}
        out.append({"customer_id": _text(after.get("CustomerID")), "ts": row.source_timestamp,
                    **{p: _text(after.get(SOURCE[p])) for p in PARTS}})
    return out


def identity(values):
    return "|".join(("" if values[p] is None else values[p]).strip().casefold().replace("|", "\\|") for p in PARTS)


def generated(namespace, text):
    return int(hashlib.sha256(f"{namespace}:{text}".encode()).hexdigest()[:15], 16) + (1 << 62)


def active_identities(folder):
    geo = pd.read_parquet(f"{folder}/dim_geography.parquet")
    # Versions tied on updated_at: tombstone first, then the columns in order.
    order = ["geography_key", "updated_at", "is_deleted", *PARTS]
    geo = geo.sort_values(order, ascending=[True, False, False, True, True, True, True, True], na_position="first")
    latest = geo.drop_duplicates("geography_key")
    known = {}
    for row in latest[latest["is_deleted"] == 0].itertuples():
        values = {p: getattr(row, p) for p in PARTS}
        values = {p: (None if v is None or (isinstance(v, float) and math.isnan(v)) else v) for p, v in values.items()}
        i = identity(values)
        known[i] = min(known.get(i, row.geography_key), row.geography_key)
    return known


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_customer_geography_keys(spark, request, folder):
    path = request.getfixturevalue(folder)
    known = active_identities(path)
    expected = set()
    for c in customers_current(path):
        if c["customer_id"] is None:
            continue
        i = identity(c)
        expected.add((c["customer_id"], known.get(i, generated("geography", i)), i not in known))
    got = set(tuple(r) for r in loading.customer_geography_keys(spark, path).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_new_geography_members(spark, request, folder):
    path = request.getfixturevalue(folder)
    known = active_identities(path)
    first = {}
    for c in customers_current(path):
        i = identity(c)
        if i in known:
            continue
        rank = (c["customer_id"] is None, c["customer_id"] or "")
        if i not in first or rank < first[i][0]:
            first[i] = (rank, c)
    expected = {
        (generated("geography", i), *[c[p] for p in PARTS], pd.Timestamp(c["ts"]).tz_convert(None).to_pydatetime(), 0)
        for i, (_, c) in first.items()
    }
    got = set(tuple(r) for r in loading.new_geography_members(spark, path).collect())
    assert got == expected


def test_latency_percentiles_are_within_one_percent_of_rank(spark, small_dir):
    log = pd.read_parquet(f"{small_dir}/change_log.parquet")
    log = log[log["source_timestamp"].notna()]
    got = {r.source_table: r for r in changelog.ingest_latency_percentiles(spark, small_dir).collect()}
    for table, group in log.groupby("source_table"):
        lat = sorted(((group["ingested_at"] - group["source_timestamp"]).dt.total_seconds()).tolist())
        n = len(lat)
        row = got[table]
        assert row.events == n and row.max_seconds == pytest.approx(lat[-1])
        for q, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(lat) if v == pytest.approx(value)]
            assert any(abs(r - target) <= 0.01 * n for r in ranks), (table, q)
