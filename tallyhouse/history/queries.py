"""Delivery history queries over an extract."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.history import as_of, audit, versions
from tallyhouse.history.conflicts import find_conflict_groups
from tallyhouse.history.overlaps import count_run_overlaps
from tallyhouse.history.overwrites import find_overwritten_orders
from tallyhouse.history.readmission import readmit_over_wide_orders
from tallyhouse.history.rollback import roll_back_deliveries
from tallyhouse.operators.deliveries import get_typed_delivered_rows
from tallyhouse.plans.triggers import triggered_runs
from tallyhouse.schema import ORDER_COLUMNS, TARGET_SALES
from tallyhouse.sources.extracts import (
    LANDING_ROWS,
    UPLOAD_NOTICES,
    UPLOADS,
    WAREHOUSE_ORDERS,
    read_extract,
    read_extracts,
    create_scratch_store,
    create_seeded_store,
)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, quarantined, inserted and deleted by each delivery, and the resulting table size."""
    return audit.load_audit(
        *read_extracts(spark, data_dir, LANDING_ROWS, UPLOADS, WAREHOUSE_ORDERS)
    )


def delivery_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each delivery's rows are still current, and when it was fully superseded."""
    return audit.delivery_survival(
        *read_extracts(spark, data_dir, LANDING_ROWS, UPLOADS)
    )


def run_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triggered runs per day that would overlap or share a name with another run."""
    return count_run_overlaps(
        triggered_runs(read_extract(spark, data_dir, UPLOAD_NOTICES))
    )


def triggered_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing rows that remain if every CSV upload triggers a reload of the whole folder."""
    return audit.triggered_reloads(
        *read_extracts(spark, data_dir, LANDING_ROWS, UPLOADS)
    )


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each order with its validity interval."""
    store = create_scratch_store(spark)
    versions.rebuild_order_history(
        store, *read_extracts(spark, data_dir, LANDING_ROWS, UPLOADS, WAREHOUSE_ORDERS)
    )
    return store.read(versions.ORDER_VERSIONS)


def incremental_history_update(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2025, 3, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Build the history before ``since``, apply the remaining deliveries incrementally, and return all versions."""
    landing, uploads, baseline = read_extracts(
        spark, data_dir, LANDING_ROWS, UPLOADS, WAREHOUSE_ORDERS
    )
    store = create_scratch_store(spark)
    is_new = F.col("uploaded_at") >= since
    versions.rebuild_order_history(store, landing, uploads.filter(~is_new), baseline)
    versions.extend_order_history(store, landing, uploads.filter(is_new))
    return store.read(versions.ORDER_VERSIONS)


def region_totals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region totals as of the end of each load day."""
    return as_of.region_totals_as_of(
        *read_extracts(spark, data_dir, LANDING_ROWS, UPLOADS, WAREHOUSE_ORDERS)
    )


def delivery_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group deliveries so that no order appears in more than one group."""
    return find_conflict_groups(*read_extracts(spark, data_dir, LANDING_ROWS, UPLOADS))


def overwritten_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders lost from the landing folder when their file was overwritten in place."""
    return find_overwritten_orders(
        *read_extracts(spark, data_dir, LANDING_ROWS, UPLOADS)
    )
