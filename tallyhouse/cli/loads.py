"""Commands that set up and load the warehouse."""

from __future__ import annotations

import json
from argparse import Namespace
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.cli.command import (
    DATA_OPTION,
    LANDING_OPTIONS,
    RUN_ID_OPTION,
    SEPARATORS_OPTION,
    SOURCE_OPTION,
    WAREHOUSE_OPTIONS,
    choice,
    command,
    open_warehouse,
    option,
)
from tallyhouse.operators.deliveries import get_typed_delivered_rows
from tallyhouse.operators.picking import with_row_positions
from tallyhouse.plans import raw_load
from tallyhouse.plans.curated import read_curated
from tallyhouse.plans.delivery_load import LOADED_UPLOADS, load_deliveries
from tallyhouse.plans.external import run_external_workflow
from tallyhouse.plans.maintenance import table_inventory
from tallyhouse.plans.replica import apply_change_feed
from tallyhouse.plans.rollup_load import load_rollup
from tallyhouse.plans.workflow import run_workflow
from tallyhouse.quality.limits import DEFAULT_LIMITS
from tallyhouse.quality.reconciliation import capture_opening_snapshot, reconcile_run
from tallyhouse.schema import ROLLUPS, WAREHOUSE_TABLES
from tallyhouse.sources.extracts import (
    EXTRACT_BY_TABLE,
    LANDING_ROWS,
    UPLOADS,
    read_extract,
    read_extracts,
)
from tallyhouse.sources.jdbc import SqlDatabase

_ROLLUPS_BY_NAME = {rollup.name: rollup for rollup in ROLLUPS}


def _parse_limit(text: str) -> tuple[str, float]:
    rule, _, threshold = text.partition("=")
    if rule not in DEFAULT_LIMITS:
        raise ValueError(rule)
    return rule, float(threshold)


def _resolve_limits(given: Namespace) -> dict[str, float] | None:
    return None if given.limits is None else DEFAULT_LIMITS | dict(given.limits)


_LIMITS_OPTION = option(
    "--limits",
    f"refuse a batch that breaks a limit; give any that differ from these: {DEFAULT_LIMITS}",
    nargs="*",
    type=_parse_limit,
    metavar="RULE=SHARE",
)
_RECONCILE_OPTION = option(
    "--reconcile",
    "afterwards, show the control totals of the six tables",
    action="store_true",
)
_CONNECTION_OPTION = option(
    "--connection",
    "a JSON file with the JDBC url and its properties",
    required=True,
    type=Path,
)
_FEED_OPTION = option(
    "--feed",
    "the output of 'preview upsert_change_feed' on the original",
    required=True,
)


@command("setup", *WAREHOUSE_OPTIONS)
def setup(spark: SparkSession, given: Namespace) -> None:
    """Create the six warehouse tables if they do not exist, and list them."""
    table_inventory(open_warehouse(spark, given)).show(truncate=False)


@command("move-in", DATA_OPTION, *WAREHOUSE_OPTIONS)
def move_in(spark: SparkSession, given: Namespace) -> None:
    """Overwrite stage_sales and the three target tables from an extract, and clear the log of loaded uploads."""
    dfs_by_table = {
        table: read_extract(spark, given.data, extract)
        for table, extract in EXTRACT_BY_TABLE.items()
    }
    warehouse = open_warehouse(spark, given)
    warehouse.fill(
        dfs_by_table | {LOADED_UPLOADS: warehouse.read(LOADED_UPLOADS).limit(0)}
    )


@command(
    "run",
    *LANDING_OPTIONS,
    *WAREHOUSE_OPTIONS,
    RUN_ID_OPTION,
    _LIMITS_OPTION,
    _RECONCILE_OPTION,
)
def run(spark: SparkSession, given: Namespace) -> None:
    """Load the landing folder, then both rollups."""
    warehouse = open_warehouse(spark, given)
    opening_snapshot = capture_opening_snapshot(warehouse) if given.reconcile else None
    report = run_workflow(
        warehouse,
        given.source,
        given.curated,
        given.run_id,
        given.multiline,
        _resolve_limits(given),
    )
    if opening_snapshot and report.load:
        reconcile_run(
            opening_snapshot, warehouse, read_curated(spark, given.curated)
        ).orderBy("table_name").show(truncate=False)


@command("load", *LANDING_OPTIONS, *WAREHOUSE_OPTIONS, RUN_ID_OPTION, _LIMITS_OPTION)
def load(spark: SparkSession, given: Namespace) -> None:
    """Load the landing folder into the order table."""
    warehouse = open_warehouse(spark, given)
    raw_load.run_raw_load(
        warehouse,
        given.source,
        given.curated,
        given.run_id,
        given.multiline,
        _resolve_limits(given),
    )


@command(
    "rollup", choice("rollup", _ROLLUPS_BY_NAME), *WAREHOUSE_OPTIONS, RUN_ID_OPTION
)
def rollup(spark: SparkSession, given: Namespace) -> None:
    """Aggregate the order table and upsert the result into one rollup."""
    load_rollup(
        open_warehouse(spark, given), _ROLLUPS_BY_NAME[given.rollup], given.run_id
    )


@command(
    "load-mixed", SOURCE_OPTION, SEPARATORS_OPTION, *WAREHOUSE_OPTIONS, RUN_ID_OPTION
)
def load_mixed(spark: SparkSession, given: Namespace) -> None:
    """Load CSV files with differing headers."""
    raw_load.mixed_layout_load(
        open_warehouse(spark, given), given.source, given.run_id, given.separators
    )


@command("backfill", DATA_OPTION, *WAREHOUSE_OPTIONS, RUN_ID_OPTION)
def backfill(spark: SparkSession, given: Namespace) -> None:
    """Load an extract's new deliveries in one batch, as if they had been upserted sequentially."""
    landing, uploads = read_extracts(spark, given.data, LANDING_ROWS, UPLOADS)
    load_deliveries(
        open_warehouse(spark, given),
        get_typed_delivered_rows(with_row_positions(landing), uploads),
        given.run_id,
    )


@command("upsert-stage", *WAREHOUSE_OPTIONS, RUN_ID_OPTION)
def upsert_stage(spark: SparkSession, given: Namespace) -> None:
    """Upsert stage_sales into the order table."""
    raw_load.upsert_stage(open_warehouse(spark, given), given.run_id)


@command("apply-feed", _FEED_OPTION, *WAREHOUSE_OPTIONS, RUN_ID_OPTION)
def apply_feed(spark: SparkSession, given: Namespace) -> None:
    """Apply a change feed to a replica of the order table."""
    apply_change_feed(
        open_warehouse(spark, given), spark.read.parquet(given.feed), given.run_id
    )


@command("run-external", *LANDING_OPTIONS, _CONNECTION_OPTION)
def run_external(spark: SparkSession, given: Namespace) -> None:
    """Load the landing folder, then both rollups, with the six tables in an external SQL database."""
    database = SqlDatabase(spark, **json.loads(given.connection.read_text()))
    database.create_tables(*WAREHOUSE_TABLES)
    run_external_workflow(database, given.source, given.curated, given.multiline)
