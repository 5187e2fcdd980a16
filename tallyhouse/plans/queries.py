"""Queries that run each batch job against a data extract and return its output."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.fields import cast_order_fields
from tallyhouse.operators.deliveries import get_typed_delivered_rows
from tallyhouse.operators.picking import with_row_positions
from tallyhouse.operators.upsert import build_change_feed
from tallyhouse.plans.archive import create_archive, refresh_archive
from tallyhouse.plans.maintenance import (
    check_row_counts,
    compact_orders,
    table_inventory,
)
from tallyhouse.plans.raw_load import upsert_stage
from tallyhouse.plans.replica import apply_change_feed
from tallyhouse.plans.retention import COLD_ORDERS, move_orders_to_cold_storage
from tallyhouse.plans.star_schema import load_star_schema, member_figures
from tallyhouse.plans.triggers import TRIGGERED_RUNS, request_runs
from tallyhouse.plans.workflow import monthly_batches, run_month_by_month, run_records
from tallyhouse.quality.runs import audit_snapshots, snapshot_totals
from tallyhouse.schema import (
    BY_COUNTRY_ITEM,
    BY_REGION,
    ORDER_COLUMNS,
    STAGE_SALES,
    TARGET_SALES,
    TARGET_TABLES,
    Rollup,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.extracts import (
    EXTRACT_BY_TABLE,
    LANDING_ROWS,
    STAGED_ORDERS,
    UPLOAD_NOTICES,
    UPLOADS,
    WAREHOUSE_ORDERS,
    read_extract,
    read_extracts,
    create_scratch_store,
    create_seeded_store,
    trial_warehouse,
)
from tallyhouse.sources.scratch import materialize, scratch_folder
from tallyhouse.sources.warehouse import Warehouse


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract into a new warehouse, rerun setup and return an inventory of the six tables."""
    table_dfs = {
        table: read_extract(spark, data_dir, extract)
        for table, extract in EXTRACT_BY_TABLE.items()
    }
    with trial_warehouse(spark, data_dir) as warehouse:
        warehouse.fill(table_dfs)
        return table_inventory(
            Warehouse.create(spark, warehouse.database, root=warehouse.root)
        )


def stage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch left in the staging table by an interrupted run and return the order table."""
    with trial_warehouse(spark, data_dir, STAGE_SALES, TARGET_SALES) as warehouse:
        upsert_stage(warehouse)
        return warehouse.read(TARGET_SALES)


def row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and expected row counts of the three target tables after an initial run."""
    store = create_scratch_store(spark)
    run_records(
        store,
        read_extract(spark, data_dir, LANDING_ROWS),
        scratch_folder(spark, "curated"),
    )
    return check_row_counts(store)


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net row changes from upserting the staged batch into the order table."""
    return build_change_feed(
        *read_extracts(spark, data_dir, WAREHOUSE_ORDERS, STAGED_ORDERS),
        TARGET_SALES.keys,
    )


def replica_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a replica of the order table, synced using only the staged batch's change feed."""
    replica = create_seeded_store(spark, data_dir, TARGET_SALES)
    apply_change_feed(replica, materialize(upsert_change_feed(spark, data_dir)))
    return replica.read(TARGET_SALES)


def monthly_archive_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batch into an order archive and return the per-month refresh report."""
    store = create_scratch_store(spark)
    create_archive(store, read_extract(spark, data_dir, WAREHOUSE_ORDERS))
    return refresh_archive(store, read_extract(spark, data_dir, STAGED_ORDERS))


def warehouse_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the order table and return each row with its original number of copies."""
    deduplicated_df, _ = compact_orders(
        create_seeded_store(spark, data_dir, TARGET_SALES)
    )
    return deduplicated_df


def order_retention(
    spark: SparkSession, data_dir: str, before: date = date(2023, 1, 1)
) -> DataFrame:
    """Move old orders to cold storage and return all orders with ``stored_in`` set to ``live`` or ``cold``."""
    store = create_seeded_store(spark, data_dir, TARGET_SALES)
    move_orders_to_cold_storage(store, before)
    live_df = store.read(TARGET_SALES).withColumn("stored_in", F.lit("live"))
    return live_df.union(store.read(COLD_ORDERS).withColumn("stored_in", F.lit("cold")))


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders and then the staged batch as facts, and return the members of the three dimensions."""
    store = create_scratch_store(spark)
    for orders_df in read_extracts(spark, data_dir, WAREHOUSE_ORDERS, STAGED_ORDERS):
        load_star_schema(store, orders_df)
    return member_figures(store)


def upload_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs triggered by the storage notifications."""
    store = create_scratch_store(spark)
    request_runs(store, read_extract(spark, data_dir, UPLOAD_NOTICES))
    return store.read(TRIGGERED_RUNS)
