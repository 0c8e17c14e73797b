import pandas as pd
import pytest

from changemart.plans import warehouse
from changemart.plans.sql import load

REPORTS = [
    "latest_customer_versions", "active_customers", "active_open_products", "active_order_facts",
    "warehouse_row_health", "validate_initial_load", "validate_incremental_warehouse",
    "facts_on_deleted_members", "moved_fact_months", "delivery_performance", "reconcile_warehouse_with_source",
    "region_sales",
]


def _python_identity(row):
    parts = []
    for p in ("country", "region", "city", "postal_code", "address"):
        v = row[p]
        v = "" if v is None or (isinstance(v, float) and pd.isna(v)) else v
        parts.append(v.strip().casefold().replace("|", "\\|"))
    return "|".join(parts)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_duplicate_geographies_match_python_case_folding(spark, request, folder):
    path = request.getfixturevalue(folder)
    geo = pd.read_parquet(f"{path}/dim_geography.parquet")
    # Versions tied on updated_at are settled by tombstone first, then by the columns in order.
    order = ["geography_key", "updated_at", "is_deleted", "country", "region", "city", "postal_code", "address"]
    geo = geo.sort_values(order, ascending=[True, False, False, True, True, True, True, True], na_position="first")
    latest = geo.drop_duplicates("geography_key")
    active = latest[latest["is_deleted"] == 0].copy()
    active["identity"] = active.apply(_python_identity, axis=1)
    grouped = active.groupby("identity").agg(members=("geography_key", "size"), kept_key=("geography_key", "min"))
    expected = sorted((i, int(r.members), int(r.kept_key)) for i, r in grouped.iterrows() if r.members >= 2)
    got = sorted(tuple(r) for r in warehouse.duplicate_geographies(spark, path).collect())
    assert got == expected
