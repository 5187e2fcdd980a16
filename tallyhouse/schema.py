"""Schemas for the order files and warehouse tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

# Order fields in column order, as (warehouse column name, CSV header, SQL type).
# Dates are stored as strings because senders use several formats.
_ORDER_FIELDS = (
    ("uuid", "uuid", "bigint"),
    ("country", "Country", "varchar(100)"),
    ("item_type", "ItemType", "varchar(50)"),
    ("sales_channel", "SalesChannel", "varchar(20)"),
    ("order_priority", "OrderPriority", "varchar(5)"),
    ("order_date", "OrderDate", "varchar(20)"),
    ("region", "Region", "varchar(100)"),
    ("ship_date", "ShipDate", "varchar(20)"),
    ("units_sold", "UnitsSold", "int"),
    ("unit_price", "UnitPrice", "decimal(10,2)"),
    ("unit_cost", "UnitCost", "decimal(10,2)"),
    ("total_revenue", "TotalRevenue", "decimal(15,2)"),
    ("total_cost", "TotalCost", "decimal(15,2)"),
    ("total_profit", "TotalProfit", "decimal(15,2)"),
)


def text_width(sql_type: str) -> int | None:
    """Return ``n`` for ``varchar(n)``, or None for any other type."""
    match = re.fullmatch(r"varchar\((\d+)\)", sql_type)
    return int(match[1]) if match else None


def to_dataframe_type(sql_type: str) -> str:
    """Return the DataFrame type for a SQL type, mapping ``varchar(n)`` to ``string``."""
    return "string" if text_width(sql_type) else sql_type


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL string, such as ``uuid bigint, country varchar(100)``."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


ORDER_COLUMNS = {name: sql_type for name, _, sql_type in _ORDER_FIELDS}
CSV_HEADERS = {name: header for name, header, _ in _ORDER_FIELDS}
LANDED_COLUMNS = dict.fromkeys(ORDER_COLUMNS, "string")
TEXT_WIDTHS = {
    name: text_width(sql_type)
    for name, sql_type in ORDER_COLUMNS.items()
    if text_width(sql_type)
}
NUMBER_COLUMNS = {
    name: sql_type
    for name, sql_type in ORDER_COLUMNS.items()
    if name not in TEXT_WIDTHS
}
DATE_FIELDS = ("order_date", "ship_date")
CATEGORY_FIELDS = tuple(name for name in TEXT_WIDTHS if name not in DATE_FIELDS)

# Lineage columns for stored order rows, populated when the load job has the information.
SOURCE_COLUMNS = {
    "source_file": "string",
    "source_upload_id": "bigint",
    "source_uploaded_at": "timestamp",
    "source_line_no": "bigint",
}

MONEY_TYPE = "decimal(18,2)"
MEASURE_COLUMNS = {
    "total_revenue": MONEY_TYPE,
    "total_cost": MONEY_TYPE,
    "total_profit": MONEY_TYPE,
    "total_units_sold": "bigint",
    "order_count": "bigint",
}


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a stored table.

    Attributes:
        name: The table's name in its store, catalog or database.
        columns: Column names and SQL types, in table order.
        keys: The columns that an upsert matches on. Uniqueness is not enforced.
        nulls_match: Whether an upsert compares keys with null-safe equality.
        optional: Additional columns stored when a job supplies them. They are not exposed in
            catalogs or external databases.
        partition_key: For large tables, an integer SQL expression derived from the keys. It may be null only if
            the keys cannot match any row. Rows that tend to be updated together should share a value.
    """

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...] = ()
    nulls_match: bool = False
    optional: Mapping[str, str] = field(default_factory=dict)
    partition_key: str | None = None

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **self.optional}

    @property
    def schema(self) -> str:
        """The DDL schema used to read the table's files."""
        return to_ddl(
            {
                name: to_dataframe_type(sql_type)
                for name, sql_type in self.stored_columns.items()
            }
        )


@dataclass(frozen=True, eq=False)
class Rollup:
    """An aggregation of the order table by ``keys``, with its staging and target tables."""

    name: str
    keys: tuple[str, ...]
    stage: Table
    target: Table


def _build_rollup(name: str, *keys: str) -> Rollup:
    columns = {key: ORDER_COLUMNS[key] for key in keys} | MEASURE_COLUMNS
    stage = Table(f"stage_sales_by_{name}", columns, keys)
    target = Table(f"target_sales_by_{name}", columns, keys)
    return Rollup(name, keys, stage, target)


# Order IDs increase over time, so a batch of new and recent orders touches only a few range partitions.
ORDER_RANGE_EXPR = f"uuid div {1 << 24}"

STAGE_SALES = Table("stage_sales", ORDER_COLUMNS, ("uuid",), optional=SOURCE_COLUMNS)
TARGET_SALES = Table(
    "target_sales",
    ORDER_COLUMNS,
    ("uuid",),
    optional=SOURCE_COLUMNS,
    partition_key=ORDER_RANGE_EXPR,
)
BY_REGION = _build_rollup("region", "region")
BY_COUNTRY_ITEM = _build_rollup("country_item", "country", "item_type")
ROLLUPS = (BY_REGION, BY_COUNTRY_ITEM)

TARGET_TABLES = (TARGET_SALES, BY_REGION.target, BY_COUNTRY_ITEM.target)
WAREHOUSE_TABLES = (STAGE_SALES, BY_REGION.stage, BY_COUNTRY_ITEM.stage, *TARGET_TABLES)

# Records from the latest load, typed but otherwise unmodified.
CURATED_ORDERS = Table("curated_orders", LANDED_COLUMNS | NUMBER_COLUMNS)
# Rows rejected from staging because a string exceeds its column width. Loads only append to this table.
OVER_WIDE_ORDERS = Table(
    "over_wide_orders", LANDED_COLUMNS | NUMBER_COLUMNS, optional=SOURCE_COLUMNS
)
