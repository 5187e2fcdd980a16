"""Validation, reporting and prediction commands. None of them modifies the six warehouse tables."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cli.command import (
    DATA_OPTION,
    MULTILINE_OPTION,
    OUTPUT_OPTION,
    WAREHOUSE_OPTIONS,
    choice,
    command,
    write_or_show,
    open_warehouse,
    option,
)
from tallyhouse.functions.fields import exceeds_column_width, cast_order_fields
from tallyhouse.models.demand import forecast_demand
from tallyhouse.quality.records import validate_landing
from tallyhouse.queries import (
    BATCH_REPORTS,
    MODELS,
    ORDER_REPORTS,
    QUERIES,
    STORED_RESULTS,
)
from tallyhouse.schema import STAGE_SALES, TARGET_SALES
from tallyhouse.sources.extracts import LANDING_ROWS, read_extract
from tallyhouse.sources.landing import read_landing
from tallyhouse.sources.store import TableStore

_BATCH_OPTIONS = (
    option(
        "--source",
        "a folder of CSV files to take as the batch; by default, stage_sales",
    ),
    MULTILINE_OPTION,
)
_FORECAST_OPTIONS = (
    option(
        "--start",
        "a day of the first month to forecast",
        required=True,
        type=date.fromisoformat,
    ),
    option("--months", "how many months to forecast", type=int, default=3),
)


@command("report", choice("report", ORDER_REPORTS), *WAREHOUSE_OPTIONS, OUTPUT_OPTION)
def report(spark: SparkSession, given: Namespace) -> None:
    """Run a report or check on the order table."""
    write_or_show(
        ORDER_REPORTS[given.report](open_warehouse(spark, given).read(TARGET_SALES)),
        given,
    )


@command(
    "preview",
    choice("report", BATCH_REPORTS),
    *_BATCH_OPTIONS,
    *WAREHOUSE_OPTIONS,
    OUTPUT_OPTION,
)
def preview(spark: SparkSession, given: Namespace) -> None:
    """Preview the effect of upserting a batch into the order table."""
    warehouse = open_warehouse(spark, given)
    write_or_show(
        BATCH_REPORTS[given.report](
            _read_batch(warehouse, given), warehouse.read(TARGET_SALES)
        ),
        given,
    )


@command("validate", DATA_OPTION, *WAREHOUSE_OPTIONS)
def validate(spark: SparkSession, given: Namespace) -> None:
    """Split an extract's landing records into accepted_records and quarantined_records."""
    validate_landing(
        open_warehouse(spark, given), read_extract(spark, given.data, LANDING_ROWS)
    )


@command("fit", choice("model", MODELS), *WAREHOUSE_OPTIONS)
def fit(spark: SparkSession, given: Namespace) -> None:
    """Fit a model to the order table and save it."""
    warehouse = open_warehouse(spark, given)
    MODELS[given.model].fit(warehouse, warehouse.read(TARGET_SALES))


@command(
    "score", choice("model", MODELS), *_BATCH_OPTIONS, *WAREHOUSE_OPTIONS, OUTPUT_OPTION
)
def score(spark: SparkSession, given: Namespace) -> None:
    """Score a batch with a saved model."""
    warehouse = open_warehouse(spark, given)
    write_or_show(
        MODELS[given.model].score(warehouse, _read_batch(warehouse, given)), given
    )


@command("forecast", *_FORECAST_OPTIONS, *WAREHOUSE_OPTIONS, OUTPUT_OPTION)
def forecast(spark: SparkSession, given: Namespace) -> None:
    """Forecast monthly units by region and item type."""
    write_or_show(
        forecast_demand(
            open_warehouse(spark, given).read(TARGET_SALES), given.start, given.months
        ),
        given,
    )


@command("show", choice("result", STORED_RESULTS), *WAREHOUSE_OPTIONS, OUTPUT_OPTION)
def show(spark: SparkSession, given: Namespace) -> None:
    """Read a job's output table, such as quarantined records or streaming metrics."""
    write_or_show(STORED_RESULTS[given.result](open_warehouse(spark, given)), given)


@command("query", choice("query", QUERIES), DATA_OPTION, OUTPUT_OPTION)
def query(spark: SparkSession, given: Namespace) -> None:
    """Run a check, report or model on an extract, or dry-run a job against one."""
    write_or_show(QUERIES[given.query](spark, given.data), given)


def _read_batch(warehouse: TableStore, given: Namespace) -> DataFrame:
    if given.source is None:
        return warehouse.read(STAGE_SALES)
    return cast_order_fields(
        read_landing(warehouse.spark, given.source, given.multiline).filter(
            ~exceeds_column_width()
        )
    )
