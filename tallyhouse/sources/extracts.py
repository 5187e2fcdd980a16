"""Extracts: a folder of Parquet snapshots of the landing log and warehouse tables, one ``<name>.parquet`` each.

Reports read extracts directly. Jobs that modify tables can be dry-run against a scratch store
seeded with a copy of the extract's tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import (
    BY_COUNTRY_ITEM,
    BY_REGION,
    LANDED_COLUMNS,
    ORDER_COLUMNS,
    STAGE_SALES,
    TARGET_SALES,
    Table,
)
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.warehouse import Warehouse

LANDING_ROWS = Table(
    "landing_rows", {"upload_id": "bigint", "line_no": "bigint"} | LANDED_COLUMNS
)
UPLOADS = Table(
    "uploads",
    {"upload_id": "bigint", "object_key": "string", "uploaded_at": "timestamp"},
)
UPLOAD_NOTICES = Table(
    "upload_notices",
    {"notice_id": "bigint", "received_at": "timestamp", "payload": "string"},
)
CSV_FILES = Table(
    "csv_files", {"file_id": "bigint", "file_name": "string", "body": "string"}
)
WAREHOUSE_ORDERS = Table("warehouse_orders", ORDER_COLUMNS)
STAGED_ORDERS = Table("staged_orders", ORDER_COLUMNS)
OLD_REGION_TOTALS = Table("old_region_totals", BY_REGION.target.columns)
OLD_COUNTRY_ITEM_TOTALS = Table(
    "old_country_item_totals", BY_COUNTRY_ITEM.target.columns
)

# Maps each warehouse table to the extract that contains its data.
EXTRACT_BY_TABLE = {
    STAGE_SALES: STAGED_ORDERS,
    TARGET_SALES: WAREHOUSE_ORDERS,
    BY_REGION.target: OLD_REGION_TOTALS,
    BY_COUNTRY_ITEM.target: OLD_COUNTRY_ITEM_TOTALS,
}
EXTRACTS = (
    LANDING_ROWS,
    UPLOADS,
    UPLOAD_NOTICES,
    CSV_FILES,
    *EXTRACT_BY_TABLE.values(),
)


def read_extract(spark: SparkSession, data_dir: str, extract: Table) -> DataFrame:
    return spark.read.schema(extract.schema).parquet(_path(data_dir, extract))


def read_extracts(
    spark: SparkSession, data_dir: str, *extracts: Table
) -> list[DataFrame]:
    return [read_extract(spark, data_dir, extract) for extract in extracts]


def stream_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the upload log from Parquet files arriving in ``folder``, using the ``uploads`` extract schema."""
    return spark.readStream.schema(UPLOADS.schema).parquet(folder)


def create_scratch_store(spark: SparkSession) -> TableStore:
    """Create an empty store in scratch space."""
    return TableStore(spark, scratch_folder(spark, "store"))


def create_seeded_store(
    spark: SparkSession, data_dir: str, *tables: Table
) -> TableStore:
    """Create a scratch store with the given warehouse ``tables`` seeded from their extracts."""
    store = create_scratch_store(spark)
    store.fill(
        {
            table: read_extract(spark, data_dir, EXTRACT_BY_TABLE[table])
            for table in tables
        }
    )
    return store


@contextmanager
def trial_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Iterator[Warehouse]:
    """Yield a warehouse backed by :func:`create_seeded_store`, in a temporary database that is dropped on exit.

    DataFrames read from the warehouse remain usable afterwards.
    """
    database = f"trial_{uuid.uuid4().hex}"
    root = create_seeded_store(spark, data_dir, *tables).root
    try:
        yield Warehouse.create(spark, database, scratch_folder(spark, "database"), root)
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def _path(data_dir: str, extract: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{extract.name}.parquet"
