"""Tests for the six warehouse tables as exposed through the Spark SQL catalog."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.raw_load import run_raw_load
from tallyhouse.schema import BY_REGION, TARGET_SALES, WAREHOUSE_TABLES, to_ddl
from tallyhouse.sources.warehouse import Warehouse
from tests.building import (
    UUID_RANGE_SIZE,
    row_multiset,
    list_data_files,
    orders,
    upsert_orders,
)


def test_catalog_declares_all_tables_with_column_widths(spark, warehouse):
    assert warehouse.sales_tables() == sorted(table.name for table in WAREHOUSE_TABLES)
    for table in WAREHOUSE_TABLES:
        schema_df = spark.sql(f"DESCRIBE {warehouse.database}.{table.name}").select(
            "col_name", "data_type"
        )
        assert list(map(tuple, schema_df.collect())) == list(table.columns.items())


def test_catalog_reflects_commits(spark, warehouse):
    upsert_orders(warehouse, *zip(range(40)))
    upsert_orders(Warehouse(spark, warehouse.database), (99,))
    assert spark.table(f"{warehouse.database}.target_sales").count() == 41


@pytest.mark.usefixtures("as_if_large")
def test_load_preserves_unaffected_partitions_and_catalog_is_recoverable(
    spark, tmp_path
):
    original = Warehouse.create(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "it's here")
    )
    upsert_orders(
        original, *((i * UUID_RANGE_SIZE, "old") for i in range(8)), (None, "old")
    )
    files_before = list_data_files(original.folder(TARGET_SALES))
    orders(spark, (UUID_RANGE_SIZE + 1, "inserted")).write.insertInto(
        original.name(TARGET_SALES)
    )
    upsert_orders(Warehouse(spark, original.database), (0, "new"), (None, "new"))

    assert len(files_before - list_data_files(original.folder(TARGET_SALES))) == 1
    assert row_multiset(original.table(TARGET_SALES), "country") == {
        ("old",): 8,
        ("new",): 2,
        ("inserted",): 1,
    }
    recovered = Warehouse.create(
        spark, f"{original.database}_again", str(tmp_path / "it's here")
    )
    assert row_multiset(recovered.table(TARGET_SALES)) == row_multiset(
        original.table(TARGET_SALES)
    )


def test_create_adopts_existing_tables_and_preserves_rows(spark, tmp_path):
    database = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/old warehouse'")
    spark.sql(
        f"CREATE TABLE {database}.target_sales ({to_ddl(TARGET_SALES.columns)}) USING parquet"
    )
    orders(spark, (1, "theirs")).write.insertInto(f"{database}.target_sales")
    upsert_orders(Warehouse.create(spark, database), (2, "ours"))
    assert row_multiset(spark.table(f"{database}.target_sales"), "country") == Counter(
        [("theirs",), ("ours",)]
    )


def test_create_rejects_existing_table_with_different_schema(spark, tmp_path):
    database = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}'")
    spark.range(1).select(F.lit("x").alias("region")).write.saveAsTable(
        f"{database}.{BY_REGION.target.name}"
    )
    with pytest.raises(ValueError, match="target_sales_by_region exists"):
        Warehouse.create(spark, database)
    assert spark.table(f"{database}.{BY_REGION.target.name}").count() == 1


def test_create_rejects_sql_injection_in_database_name(spark):
    with pytest.raises(ValueError, match="database name"):
        Warehouse.create(spark, "sales; DROP TABLE x")
