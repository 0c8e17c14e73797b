"""Latest row per key: current source state and warehouse version reads.

Both are top-1 rankings.  ``row_number() == 1`` over a window partitioned by the
key lets Spark insert a partial ``WindowGroupLimit`` before the shuffle, so a key
holding a large share of all rows sends only one row per map partition across
the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemart.functions.images import IMAGE_MAP, with_parsed
from changemart.specs import (
    CUSTOMERS, ORDER_DETAILS, ORDERS, PRODUCTS, SOURCE_TABLES, SUPPORTED_TABLE_NAMES, SourceTable,
    VersionedTable,
)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def top_one(df: DataFrame, keys: list[str] | tuple[str, ...], order: list[str]) -> DataFrame:
    """The first row per key under ``order``, SQL sort items such as ``"updated_at DESC"``.

    The ranking is written as one SQL window expression, which keeps plan
    construction to a single call however long the ordering is.
    """
    rank = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(_q(k) for k in keys)} ORDER BY {', '.join(order)})")
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def table_events(log: DataFrame, spec: SourceTable) -> DataFrame:
    """Events of one source table with the parsed after image, ``_live`` and keys ``_k0.._kn``.

    ``_live`` tells whether the event leaves a row, so that the image texts need not
    be kept beside what was parsed from them.
    """
    keys = [
        f"coalesce(_after[{_lit(k)}], _before[{_lit(k)}]) AS _k{i}" for i, k in enumerate(spec.key)
    ]
    events = log.where(f"source_table = {_lit(spec.name)}").select(
        "event_id", "operation", "source_timestamp", "before_data", "after_data")
    return with_parsed(
        events,
        _after=F.expr(f"from_json(after_data, '{IMAGE_MAP}')"),
        _before=F.expr(f"from_json(before_data, '{IMAGE_MAP}')"),
    ).selectExpr(
        "event_id", "operation", "source_timestamp", "_after",
        "after_data IS NOT NULL AND operation <> 'd' AS _live", *keys)


def with_row_keys(log: DataFrame) -> DataFrame:
    """Events of the captured tables with ``_key``: the row key's fields as a list of texts.

    One scan serves all tables.  A field comes from the after image, else from the
    before image, and is NULL in the list when neither has it.
    """
    cases = " ".join(
        f"WHEN {_lit(spec.name)} THEN array("
        + ", ".join(f"coalesce(_after[{_lit(k)}], _before[{_lit(k)}])" for k in spec.key) + ")"
        for spec in SOURCE_TABLES
    )
    return with_parsed(
        log.where(F.col("source_table").isin(*SUPPORTED_TABLE_NAMES)),
        _after=F.expr(f"from_json(after_data, '{IMAGE_MAP}')"),
        _before=F.expr(f"from_json(before_data, '{IMAGE_MAP}')"),
    ).selectExpr(*[_q(c) for c in log.columns], f"CASE source_table {cases} END AS _key")


def surviving_events(log: DataFrame, key: str | None = None) -> DataFrame:
    """The events that current state rests on: each row key's latest, unless it is a delete.

    Rebuilding any captured table from these gives the same rows as from the whole
    log, also after newer events are added.  ``key`` names a column to add with the first
    field of the row key, which an order and its lines share.
    """
    latest = top_one(with_row_keys(log), ["source_table", "_key"], ["event_id DESC"])
    added = [F.get("_key", F.lit(0)).alias(key)] if key else []
    return latest.where("after_data IS NOT NULL AND operation <> 'd'").select(*log.columns, *added)


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# SQL conversion of an image field's text, by field kind.
_KIND_SQL = {
    "text": "{x}",
    "int": "try_cast({x} AS INT)",
    "short": "try_cast({x} AS SMALLINT)",
    "float": "try_cast({x} AS FLOAT)",
    "decimal": "try_cast({x} AS DECIMAL(19,4))",
    "boolean": "try_cast({x} AS BOOLEAN)",
    "epoch_ms": "timestamp_millis(try_cast({x} AS BIGINT))",
}


def typed_fields_sql(image: str, spec: SourceTable) -> list[str]:
    """SQL expressions for every typed column of an image."""
    return [
        _KIND_SQL[f.kind].format(x=f"{image}[{_lit(f.source)}]") + f" AS {_q(f.column)}" for f in spec.fields
    ]


def key_names(spec: SourceTable) -> list[str]:
    return [f"_k{i}" for i in range(len(spec.key))]


def current_state(log: DataFrame, spec: SourceTable, keys: DataFrame | None = None) -> DataFrame:
    """Rebuild a source table's current rows from its change events.

    Per business key (after image, else before image; NULL keys group together)
    the event with the highest ``event_id`` wins, and only then deletes and rows
    without an after image are dropped.  A truncate without images has no key
    and changes nothing; an update that changes the key leaves the old key live.

    ``keys``, when given, holds key texts ``_k0..`` of interest (all key parts or
    a leading subset, such as the order id of order lines); it is applied before
    ranking, which is exact because ranking is per key.
    """
    events = table_events(log, spec)
    names = key_names(spec)
    if keys is not None:
        on = [n for n in names if n in keys.columns]
        events = events.join(keys.select(*on).distinct(), on, "left_semi")
    latest = top_one(events, names, ["event_id DESC"])
    return latest.where("_live").selectExpr(
        "event_id AS source_event_id", "operation AS source_operation", "source_timestamp",
        *typed_fields_sql("_after", spec),
    )


def customers_current(log: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Current Customers rows, texts as stored."""
    return current_state(log, CUSTOMERS, keys)


def products_current(log: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Current Products rows with typed columns."""
    return current_state(log, PRODUCTS, keys)


def orders_current(log: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Current Orders rows; dates from epoch milliseconds as UTC instants."""
    return current_state(log, ORDERS, keys)


def order_details_current(log: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Current Order Details rows keyed by (OrderID, ProductID)."""
    return current_state(log, ORDER_DETAILS, keys)


def version_order(spec: VersionedTable) -> list[str]:
    """Newest ``updated_at`` first; ties to a tombstone, or to the open version first."""
    order = ["updated_at DESC NULLS LAST"]
    if spec.open_first:
        order += ["(end_date IS NULL) DESC", "is_deleted DESC"]
    else:
        order += ["is_deleted DESC"]
        if spec.has_end_date:
            order += ["(end_date IS NULL) DESC"]
    # Rows still tied may differ; settle them the same way on every run.
    skip = set(spec.key) | {"updated_at", "is_deleted", "end_date"}
    order += [f"{_q(c)} ASC NULLS FIRST" for c in spec.columns if c not in skip]
    return order


def latest_versions(df: DataFrame, spec: VersionedTable) -> DataFrame:
    """The newest stored version per table key, tombstones included."""
    return top_one(df, spec.key, version_order(spec))


def newer_than_stored(df: DataFrame, stored: DataFrame, spec: VersionedTable) -> DataFrame:
    """New versions ``df`` with each ``updated_at`` after every stored version of its key.

    Versions carry source times, but tombstones the time of their load.  A row
    re-created after a delete, or changed by a late event, would otherwise lose to
    the version already stored.
    """
    newest = stored.groupBy(*spec.key).agg(F.max("updated_at").alias("_newest"))
    after = F.greatest("updated_at", F.expr("_newest + INTERVAL '0.000001' SECOND"))
    return df.join(newest, list(spec.key), "left").select(
        *[after.alias(c) if c == "updated_at" else F.col(c) for c in df.columns])


def active_rows(df: DataFrame, spec: VersionedTable, open_only: bool = False) -> DataFrame:
    """Latest versions that are not tombstones; ``open_only`` also needs no end date."""
    live = latest_versions(df, spec).where("is_deleted = 0")
    if open_only:
        live = live.where("end_date IS NULL")
    return live
