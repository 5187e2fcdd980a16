"""End-to-end workflow: run the raw load, then both rollups concurrently."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_month
from tallyhouse.functions.fields import exceeds_column_width
from tallyhouse.operators.deliveries import get_delivered_records
from tallyhouse.plans.raw_load import StagedLoad, load_records, run_raw_load
from tallyhouse.plans.rollup_load import load_rollup, shared_subtotals
from tallyhouse.schema import ROLLUPS, TARGET_SALES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import HIGH_COMPRESSION_CODEC, materialize
from tallyhouse.sources.store import TableStore


@dataclass(frozen=True)
class RunReport:
    """A run's load result and group count per rollup. None means the step was already completed."""

    load: StagedLoad | None
    groups: dict[str, int | None]


def run_workflow(
    store: TableStore,
    source_folder: str,
    curated_folder: str,
    run_id: str | None = None,
    multiline: bool = False,
    limits: Mapping[str, float] | None = None,
) -> RunReport:
    """Run :func:`~tallyhouse.plans.raw_load.run_raw_load` and, once it succeeds, both rollups.

    The run fails if any of its three jobs fails. Pass a ``run_id`` to make it resumable: each job
    records the id in the same commit that updates its tables, so retrying with the same id runs
    only the remaining jobs, wherever the previous attempt stopped.
    """
    load = run_raw_load(store, source_folder, curated_folder, run_id, multiline, limits)
    return RunReport(load, _load_rollups(store, run_id))


def run_records(
    store: TableStore,
    records: DataFrame,
    curated_folder: str,
    run_id: str | None = None,
) -> RunReport:
    """Run the same steps as :func:`run_workflow` on string-typed records that have already been read."""
    return RunReport(
        load_records(store, records, curated_folder, run_id),
        _load_rollups(store, run_id),
    )


def run_month_by_month(
    store: TableStore,
    landing: DataFrame,
    uploads: DataFrame,
    curated_folder: str,
    run_id: str | None = None,
) -> dict[str, RunReport]:
    """Run the workflow incrementally, once for each month's deliveries, oldest first."""
    return {
        month: run_records(
            store, records, curated_folder, run_id and f"{run_id}-{month}"
        )
        for month, records in monthly_batches(landing, uploads).items()
    }


def monthly_batches(landing: DataFrame, uploads: DataFrame) -> dict[str, DataFrame]:
    """Split delivered records by UTC upload month (``yyyy-MM``), in order, skipping months with nothing to load.

    The landing data is read once and partitioned by month, so each batch scans only its own partition.
    """
    month = F.col("upload_month")
    records = get_delivered_records(landing, uploads).withColumn(
        "upload_month", utc_month(F.col("source_uploaded_at"))
    )
    by_month = materialize(
        records, partition_by="upload_month", compression=HIGH_COMPRESSION_CODEC
    )
    month_starts = sorted(
        row.upload_month
        for row in by_month.filter(~exceeds_column_width())
        .select(month)
        .distinct()
        .collect()
    )
    return {
        f"{day:%Y-%m}": by_month.filter(month == day).drop("upload_month")
        for day in month_starts
    }


def _load_rollups(store: TableStore, run_id: str | None) -> dict[str, int | None]:
    with store.publisher.exclusive():
        subtotals = shared_subtotals(store.read(TARGET_SALES))
        jobs = [
            partial(load_rollup, store, rollup, run_id, subtotals) for rollup in ROLLUPS
        ]
        group_counts = run_concurrently(store.spark, *jobs)
    return {rollup.name: count for rollup, count in zip(ROLLUPS, group_counts)}
