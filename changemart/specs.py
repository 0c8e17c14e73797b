"""Table specifications shared by every operator.

A source table spec names the table as the change records spell it, its business
key fields and how each image field maps to a typed, snake_case column.  A
warehouse spec names the table's version key and the tie-break rule used when two
stored versions share an ``updated_at``.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Field:
    """One row-image field: its source name, target column and Spark type.

    ``kind`` selects the conversion: ``text`` keeps the JSON text, ``int``,
    ``short``, ``float``, ``decimal`` and ``boolean`` cast it, and ``epoch_ms``
    turns epoch milliseconds into a UTC timestamp.
    """

    source: str
    column: str
    kind: str = "text"


@dataclass(frozen=True)
class SourceTable:
    """A captured source table."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    topic_suffix: str = ""


CUSTOMERS = SourceTable(
    name="Customers",
    key=("CustomerID",),
    fields=(
        Field("CustomerID", "customer_id"),
        Field("CompanyName", "company_name"),
        Field("ContactName", "contact_name"),
        Field("ContactTitle", "contact_title"),
        Field("Address", "address"),
        Field("City", "city"),
        Field("Region", "region"),
        Field("PostalCode", "postal_code"),
        Field("Country", "country"),
        Field("Phone", "phone"),
        Field("Fax", "fax"),
    ),
    topic_suffix="Customers",
)

PRODUCTS = SourceTable(
    name="Products",
    key=("ProductID",),
    fields=(
        Field("ProductID", "product_id", "int"),
        Field("ProductName", "product_name"),
        Field("SupplierID", "supplier_id", "int"),
        Field("CategoryID", "category_id", "int"),
        Field("QuantityPerUnit", "quantity_per_unit"),
        Field("UnitPrice", "unit_price", "decimal"),
        Field("UnitsInStock", "units_in_stock", "short"),
        Field("UnitsOnOrder", "units_on_order", "short"),
        Field("ReorderLevel", "reorder_level", "short"),
        Field("Discontinued", "discontinued", "boolean"),
    ),
    topic_suffix="Products",
)

ORDERS = SourceTable(
    name="Orders",
    key=("OrderID",),
    fields=(
        Field("OrderID", "order_id", "int"),
        Field("CustomerID", "customer_id"),
        Field("EmployeeID", "employee_id", "int"),
        Field("OrderDate", "order_date", "epoch_ms"),
        Field("RequiredDate", "required_date", "epoch_ms"),
        Field("ShippedDate", "shipped_date", "epoch_ms"),
        Field("ShipVia", "ship_via", "int"),
        Field("Freight", "freight", "decimal"),
        Field("ShipName", "ship_name"),
        Field("ShipAddress", "ship_address"),
        Field("ShipCity", "ship_city"),
        Field("ShipRegion", "ship_region"),
        Field("ShipPostalCode", "ship_postal_code"),
        Field("ShipCountry", "ship_country"),
    ),
    topic_suffix="Orders",
)

ORDER_DETAILS = SourceTable(
    name="Order Details",
    key=("OrderID", "ProductID"),
    fields=(
        Field("OrderID", "order_id", "int"),
        Field("ProductID", "product_id", "int"),
        Field("UnitPrice", "unit_price", "decimal"),
        Field("Quantity", "quantity", "short"),
        Field("Discount", "discount", "float"),
    ),
    topic_suffix="Order_Details",
)

SOURCE_TABLES: tuple[SourceTable, ...] = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_DETAILS)
SUPPORTED_TABLE_NAMES: tuple[str, ...] = tuple(t.name for t in SOURCE_TABLES)

# Operations a change record may carry: snapshot read, create, update, delete, truncate.
CHANGE_OPERATIONS: tuple[str, ...] = ("r", "c", "u", "d", "t")

# Snapshot flag values (lower-cased) that mark a record as part of a snapshot.
SNAPSHOT_FLAGS: tuple[str, ...] = ("true", "last")

# Product category names by source CategoryID; other ids keep the stored name.
CATEGORY_NAMES: dict[int, str] = {
    1: "Beverages",
    2: "Condiments",
    3: "Confections",
    4: "Dairy Products",
    5: "Grains/Cereals",
    6: "Meat/Poultry",
    7: "Produce",
    8: "Seafood",
}

# Season names by calendar quarter 1-4.
SEASON_NAMES: tuple[str, ...] = ("Winter", "Spring", "Summer", "Autumn")


@dataclass(frozen=True)
class VersionedTable:
    """A warehouse table kept as appended row versions.

    ``key`` identifies a member; the newest ``updated_at`` wins.  ``open_first``
    breaks ``updated_at`` ties in favour of the version without an end date
    before a tombstone (products); otherwise a tombstone wins ties first.
    """

    name: str
    key: tuple[str, ...]
    open_first: bool = False
    has_end_date: bool = False
    natural_key: str | None = None
    columns: tuple[str, ...] = field(default=())


FACT_ORDER_COLUMNS: tuple[str, ...] = (
    "order_id", "product_key", "geography_key", "customer_key", "employee_key",
    "shipper_key", "order_date_key", "required_date_key", "shipped_date_key",
    "freight", "ship_name", "unit_price", "quantity", "discount", "order_date",
    "shipped_date", "required_date", "updated_at", "is_deleted",
)

CUSTOMER_COLUMNS: tuple[str, ...] = (
    "customer_key", "customer_alternate_key", "geography_key", "company_name",
    "contact_name", "contact_title", "phone", "fax", "start_date", "end_date",
    "updated_at", "is_deleted",
)

PRODUCT_COLUMNS: tuple[str, ...] = (
    "product_key", "product_alternate_key", "supplier_key", "product_name",
    "category_name", "quantity_per_unit", "unit_price", "units_in_stock",
    "units_on_order", "reorder_level", "discontinued", "start_date", "end_date",
    "updated_at", "is_deleted",
)

GEOGRAPHY_COLUMNS: tuple[str, ...] = (
    "geography_key", "country", "region", "city", "postal_code", "address",
    "updated_at", "is_deleted",
)

DATE_COLUMNS: tuple[str, ...] = (
    "date_key", "full_date", "calendar_year", "calendar_season", "season_name",
    "month_number", "month_name", "day_number", "day_of_week", "day_of_week_name",
)

FACT_ORDERS = VersionedTable("fact_orders", ("order_id", "product_key"), columns=FACT_ORDER_COLUMNS)
DIM_CUSTOMER = VersionedTable(
    "dim_customer", ("customer_key",), has_end_date=True,
    natural_key="customer_alternate_key", columns=CUSTOMER_COLUMNS,
)
DIM_PRODUCTS = VersionedTable(
    "dim_products", ("product_key",), open_first=True, has_end_date=True,
    natural_key="product_alternate_key", columns=PRODUCT_COLUMNS,
)
DIM_GEOGRAPHY = VersionedTable("dim_geography", ("geography_key",), columns=GEOGRAPHY_COLUMNS)
DIM_SUPPLIERS = VersionedTable(
    "dim_suppliers", ("supplier_key",), has_end_date=True, natural_key="supplier_alternate_key",
)
DIM_EMPLOYEES = VersionedTable(
    "dim_employees", ("employee_key",), has_end_date=True, natural_key="employee_alternate_key",
)
DIM_SHIPPERS = VersionedTable("dim_shippers", ("shipper_key",), natural_key="shipper_alternate_key")

VERSIONED_TABLES: tuple[VersionedTable, ...] = (
    DIM_GEOGRAPHY, DIM_CUSTOMER, DIM_PRODUCTS, DIM_SUPPLIERS, DIM_EMPLOYEES,
    DIM_SHIPPERS, FACT_ORDERS,
)
VERSIONED_BY_NAME: dict[str, VersionedTable] = {t.name: t for t in VERSIONED_TABLES}

# Every warehouse table; dim_date is unversioned.
WAREHOUSE_TABLES: tuple[str, ...] = (
    "dim_geography", "dim_customer", "dim_products", "dim_suppliers",
    "dim_employees", "dim_shippers", "dim_date", "fact_orders",
)

# Sales territories and who covers them, refreshed on their own.
TERRITORY_TABLES: tuple[str, ...] = ("dim_territories", "fact_employee_territories")

DEFAULT_PIPELINE = "warehouse_incremental"
DEFAULT_BATCH_SIZE = 1000

# Stored schemas of the tables the jobs read.  Declaring them spares every
# reader a schema inference over file footers.
TABLE_SCHEMAS: dict[str, str] = {
    "cdc_messages": "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary",
    "change_log": (
        "event_id bigint, kafka_topic string, kafka_partition int, kafka_offset bigint, "
        "kafka_timestamp timestamp, event_key string, before_data string, after_data string, "
        "operation string, source_database string, source_schema string, source_table string, "
        "source_change_lsn string, source_commit_lsn string, source_timestamp timestamp, "
        "is_snapshot boolean, processed boolean, processed_at timestamp, ingested_at timestamp"
    ),
    "load_watermarks": (
        "pipeline_name string, last_event_id bigint, initialized_at timestamp, updated_at timestamp"
    ),
    "dim_geography": (
        "geography_key bigint, country string, region string, city string, postal_code string, "
        "address string, updated_at timestamp, is_deleted tinyint"
    ),
    "dim_customer": (
        "customer_key bigint, customer_alternate_key string, geography_key bigint, company_name string, "
        "contact_name string, contact_title string, phone string, fax string, start_date timestamp, "
        "end_date timestamp, updated_at timestamp, is_deleted tinyint"
    ),
    "dim_products": (
        "product_key bigint, product_alternate_key bigint, supplier_key bigint, product_name string, "
        "category_name string, quantity_per_unit string, unit_price decimal(19,4), units_in_stock smallint, "
        "units_on_order smallint, reorder_level smallint, discontinued tinyint, start_date timestamp, "
        "end_date timestamp, updated_at timestamp, is_deleted tinyint"
    ),
    "dim_suppliers": (
        "supplier_key bigint, supplier_alternate_key bigint, geography_key bigint, company_name string, "
        "contact_name string, contact_title string, phone string, fax string, home_page string, "
        "start_date timestamp, end_date timestamp, updated_at timestamp, is_deleted tinyint"
    ),
    "dim_employees": (
        "employee_key bigint, parent_employee_key bigint, employee_alternate_key bigint, reports_to bigint, "
        "geography_key bigint, first_name string, last_name string, title string, title_of_courtesy string, "
        "birth_date timestamp, hire_date timestamp, home_phone string, extension string, notes string, "
        "photo_path string, start_date timestamp, end_date timestamp, updated_at timestamp, is_deleted tinyint"
    ),
    "dim_shippers": (
        "shipper_key bigint, shipper_alternate_key bigint, company_name string, phone string, "
        "updated_at timestamp, is_deleted tinyint"
    ),
    "dim_date": (
        "date_key int, full_date date, calendar_year int, calendar_season int, season_name string, "
        "month_number int, month_name string, day_number int, day_of_week int, day_of_week_name string"
    ),
    "dim_territories": (
        "territory_key bigint, territory_alternate_key string, region_description string, "
        "territory_description string, start_date timestamp, end_date timestamp, updated_at timestamp, is_deleted tinyint"
    ),
    "fact_employee_territories": "employee_key bigint, territory_key bigint, updated_at timestamp, is_deleted tinyint",
    "fact_orders": (
        "order_id bigint, product_key bigint, geography_key bigint, customer_key bigint, employee_key bigint, "
        "shipper_key bigint, order_date_key int, required_date_key int, shipped_date_key int, "
        "freight decimal(19,4), ship_name string, unit_price decimal(19,4), quantity int, discount float, "
        "order_date timestamp, shipped_date timestamp, required_date timestamp, updated_at timestamp, "
        "is_deleted tinyint"
    ),
}
# Tables that a folder of delivered tables may hold; all others are made by jobs.
DELIVERED_TABLES: frozenset[str] = frozenset(TABLE_SCHEMAS)

TABLE_SCHEMAS |= {
    "state_snapshot": TABLE_SCHEMAS["change_log"],
    "live_facts": f"{TABLE_SCHEMAS['fact_orders']}, _batch bigint",
    "live_orders": "order_id bigint, _batch bigint",
    "held_orders": "order_id bigint",
}
