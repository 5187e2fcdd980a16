"""Maintenance commands that repair, compact and archive loaded data."""

from __future__ import annotations

from argparse import Namespace
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from tallyhouse.cli.command import (
    DATA_OPTION,
    OUTPUT_OPTION,
    RUN_ID_OPTION,
    WAREHOUSE_OPTIONS,
    command,
    write_or_show,
    open_warehouse,
    option,
)
from tallyhouse.history.readmission import readmit_over_wide_orders
from tallyhouse.history.rollback import roll_back_deliveries
from tallyhouse.history.versions import extend_order_history, rebuild_order_history
from tallyhouse.plans import archive, rollup_load
from tallyhouse.plans.maintenance import (
    SAMPLE_ROW_COUNTS,
    check_row_counts,
    compact_orders,
)
from tallyhouse.plans.retention import move_orders_to_cold_storage
from tallyhouse.plans.star_schema import ORDER_FACTS, load_star_schema
from tallyhouse.schema import STAGE_SALES, TARGET_SALES, TARGET_TABLES
from tallyhouse.sources.extracts import (
    LANDING_ROWS,
    UPLOADS,
    WAREHOUSE_ORDERS,
    read_extracts,
)


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


_PERIOD_OPTIONS = (
    option(
        "--start",
        "the first upload time to withdraw, in UTC unless it says",
        required=True,
        type=_parse_timestamp,
    ),
    option(
        "--end",
        "the first upload time to keep again",
        required=True,
        type=_parse_timestamp,
    ),
)
_BEFORE_OPTION = option(
    "--before",
    "the first order date to keep in the order table",
    required=True,
    type=date.fromisoformat,
)
_EXPECTED_COUNTS_OPTION = option(
    "--expect",
    "the expected rows of the order, region, and country and item tables",
    type=int,
    nargs=3,
    default=list(SAMPLE_ROW_COUNTS.values()),
    metavar=("ORDERS", "REGIONS", "PAIRS"),
)


@command("check-counts", *WAREHOUSE_OPTIONS, _EXPECTED_COUNTS_OPTION)
def check_counts(spark: SparkSession, given: Namespace) -> None:
    """Compare the row counts of the three target tables with the expected counts."""
    expected_counts = dict(zip(TARGET_TABLES, given.expect))
    check_row_counts(open_warehouse(spark, given), expected_counts).show(truncate=False)


@command("rebuild-rollups", *WAREHOUSE_OPTIONS)
def rebuild_rollups(spark: SparkSession, given: Namespace) -> None:
    """Fully recompute both rollups, removing stale and duplicate groups."""
    rollup_load.rebuild_rollups(open_warehouse(spark, given))


@command("compact", *WAREHOUSE_OPTIONS)
def compact(spark: SparkSession, given: Namespace) -> None:
    """Rewrite the order table, dropping exact duplicates."""
    compact_orders(open_warehouse(spark, given))


@command("readmit", *WAREHOUSE_OPTIONS)
def readmit(spark: SparkSession, given: Namespace) -> None:
    """Reprocess quarantined rows whose oversized text values can be unambiguously shortened."""
    readmit_over_wide_orders(open_warehouse(spark, given))


@command("rollback", DATA_OPTION, *_PERIOD_OPTIONS, *WAREHOUSE_OPTIONS, OUTPUT_OPTION)
def rollback(spark: SparkSession, given: Namespace) -> None:
    """Roll back the deliveries in a time range, restoring overwritten rows from an extract."""
    extracts = read_extracts(spark, given.data, LANDING_ROWS, UPLOADS, WAREHOUSE_ORDERS)
    write_or_show(
        roll_back_deliveries(
            open_warehouse(spark, given), *extracts, given.start, given.end
        ),
        given,
    )


@command("record-history", DATA_OPTION, *WAREHOUSE_OPTIONS)
def record_history(spark: SparkSession, given: Namespace) -> None:
    """Rebuild order_versions and order_history from an extract's deliveries."""
    extracts = read_extracts(spark, given.data, LANDING_ROWS, UPLOADS, WAREHOUSE_ORDERS)
    rebuild_order_history(open_warehouse(spark, given), *extracts)


@command("extend-history", DATA_OPTION, *WAREHOUSE_OPTIONS)
def extend_history(spark: SparkSession, given: Namespace) -> None:
    """Add an extract of newer deliveries to order_versions and order_history."""
    extend_order_history(
        open_warehouse(spark, given),
        *read_extracts(spark, given.data, LANDING_ROWS, UPLOADS),
    )


@command("create-archive", *WAREHOUSE_OPTIONS)
def create_archive(spark: SparkSession, given: Namespace) -> None:
    """Copy the order table into orders_by_month, partitioned by order month."""
    warehouse = open_warehouse(spark, given)
    archive.create_archive(warehouse, warehouse.read(TARGET_SALES))


@command("refresh-archive", *WAREHOUSE_OPTIONS, RUN_ID_OPTION, OUTPUT_OPTION)
def refresh_archive(spark: SparkSession, given: Namespace) -> None:
    """Upsert stage_sales into orders_by_month, rewriting only the affected month partitions."""
    warehouse = open_warehouse(spark, given)
    affected_months = archive.refresh_archive(
        warehouse, warehouse.read(STAGE_SALES), given.run_id
    )
    if affected_months is not None:
        write_or_show(affected_months, given)


@command("retire", _BEFORE_OPTION, *WAREHOUSE_OPTIONS)
def retire(spark: SparkSession, given: Namespace) -> None:
    """Move old orders from the order table to cold_orders."""
    move_orders_to_cold_storage(open_warehouse(spark, given), given.before)


@command("load-facts", *WAREHOUSE_OPTIONS, RUN_ID_OPTION)
def load_facts(spark: SparkSession, given: Namespace) -> None:
    """Upsert stage_sales into order_facts and its dimensions. The initial load uses the full order table."""
    warehouse = open_warehouse(spark, given)
    source = TARGET_SALES if warehouse.read(ORDER_FACTS).isEmpty() else STAGE_SALES
    load_star_schema(warehouse, warehouse.read(source), given.run_id)
