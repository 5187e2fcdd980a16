"""Load records from the landing zone into the order table.

A load overwrites ``stage_sales``, quarantines over-wide rows and upserts into ``target_sales`` in one commit.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.fields import exceeds_column_width, cast_order_fields
from tallyhouse.plans.curated import publish_curated, read_curated
from tallyhouse.quality.limits import check_limits
from tallyhouse.schema import (
    CURATED_ORDERS,
    OVER_WIDE_ORDERS,
    STAGE_SALES,
    TARGET_SALES,
    Table,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_drop import CsvDrop, passed_over_files, read_drop
from tallyhouse.sources.files import FileSystem
from tallyhouse.sources.landing import LandingError, read_landing
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore, Transaction

log = logging.getLogger(__name__)

UNREADABLE_FILES = Table(
    "unreadable_files", {"file": "string", "header": "string", "reason": "string"}
)
UNREADABLE_LINES = Table(
    "unreadable_lines", {"file": "string", "line_no": "bigint", "line": "string"}
)


@dataclass(frozen=True)
class StagedLoad:
    """Counts of the rows a load staged and the rows it quarantined for exceeding a column width."""

    staged: int
    set_aside: int

    @property
    def records_read(self) -> int:
        return self.staged + self.set_aside


def run_raw_load(
    store: TableStore,
    source_folder: str,
    curated_folder: str,
    run_id: str | None = None,
    multiline: bool = False,
    limits: Mapping[str, float] | None = None,
) -> StagedLoad | None:
    """Publish all files in ``source_folder`` as the curated layer, then stage and upsert them as one batch.

    The raw text is parsed once; all later steps read the curated Parquet copy.

    Args:
        limits: If given, the batch is loaded only if it passes :func:`~tallyhouse.quality.limits.check_limits`.
            A rejected batch remains in the curated folder for inspection.

    Returns:
        The load's row counts, or None if ``run_id`` has already been loaded.

    Raises:
        LandingError: If there are no records, a column is missing or a limit is exceeded.
    """
    if store.is_done(load_step_name(run_id)):
        return None
    return load_records(
        store,
        read_landing(store.spark, source_folder, multiline),
        curated_folder,
        run_id,
        limits,
    )


def load_records(
    store: TableStore,
    raw_df: DataFrame,
    curated_folder: str,
    run_id: str | None = None,
    limits: Mapping[str, float] | None = None,
) -> StagedLoad | None:
    """Load an existing DataFrame of string-typed records in the same way as :func:`run_raw_load`."""

    def apply(transaction: Transaction) -> StagedLoad:
        publish_curated(raw_df, curated_folder)
        store.expose(CURATED_ORDERS, FileSystem(store.spark, curated_folder).root)
        batch_df = read_curated(store.spark, curated_folder)
        if limits:
            _enforce_limits(limits, batch_df, transaction.read(TARGET_SALES))
        return _stage_and_upsert(transaction, batch_df)

    if not store.is_done(load_step_name(run_id)) and raw_df.isEmpty():
        raise LandingError("The landing holds no record")
    return store.commit(apply, load_step_name(run_id))


def load_step_name(run_id: str | None) -> str | None:
    """Return the step name used to mark a run's load as complete."""
    return run_id and f"{run_id}/orders"


def mixed_layout_load(
    store: TableStore, folder: str, run_id: str | None = None, delimiters: str = ","
) -> StagedLoad | None:
    """Load a folder of CSV files with differing headers as one batch, keeping each row's source file and line number.

    Files without a usable header are recorded in ``unreadable_files`` instead of being parsed incorrectly, and their
    contents are saved to ``unreadable_lines`` in case the sender overwrites them.

    Args:
        delimiters: The candidate field delimiters, such as ``",;"``.

    Raises:
        LandingError: If no readable file contains a record. Nothing is written.
    """
    step_name = load_step_name(run_id)
    if store.is_done(step_name):
        return None
    drop = read_drop(store.spark, folder, delimiters)
    if drop.records.isEmpty():
        raise LandingError(f"No readable file in {folder} has a record")
    orders = materialize(
        cast_order_fields(drop.records).withColumnsRenamed(
            {"file": "source_file", "line_no": "source_line_no"}
        )
    )

    def apply(transaction: Transaction) -> StagedLoad:
        jobs = partial(_stage_and_upsert, transaction, orders), partial(
            quarantine_unreadable, transaction, drop
        )
        return run_concurrently(store.spark, *jobs)[0]

    return store.commit(apply, step_name)


def read_mixed_layouts(store: TableStore, folder: str) -> DataFrame:
    """Read a folder's CSV records as strings without loading them. Record unreadable files in ``unreadable_files``."""
    drop = read_drop(store.spark, folder)
    store.commit(
        lambda transaction: _report_unreadable(transaction, drop.unreadable_files)
    )
    return drop.records


def quarantine_unreadable(transaction: Transaction, drop: CsvDrop) -> None:
    """Append a CSV drop's unreadable files to ``unreadable_files`` and their lines to ``unreadable_lines``."""
    if _report_unreadable(transaction, drop.unreadable_files):
        transaction.append(UNREADABLE_LINES, drop.unreadable_lines)


def report_skipped_files(store: TableStore, folder: str) -> None:
    """Record the empty and hidden files that a streaming read of ``folder`` skips in ``unreadable_files``, once each."""

    def report(transaction: Transaction) -> None:
        reported_df = transaction.read(UNREADABLE_FILES)
        _report_unreadable(
            transaction,
            passed_over_files(store.spark, folder).join(
                reported_df, "file", "left_anti"
            ),
        )

    store.commit(report)


def upsert_stage(store: TableStore, run_id: str | None = None) -> None:
    """Upsert the contents of ``stage_sales`` into the order table, leaving the staging table unchanged.

    Calling this twice duplicates the staged null-``uuid`` rows, unless both calls pass the same ``run_id``.
    """

    def apply(transaction: Transaction) -> None:
        transaction.upsert_stored(TARGET_SALES, transaction.read_stored(STAGE_SALES))

    store.commit(apply, load_step_name(run_id))


def _enforce_limits(
    limits: Mapping[str, float], batch_df: DataFrame, orders: DataFrame
) -> None:
    if (
        failed_rules := check_limits(batch_df, orders, limits)
        .filter("NOT passed")
        .collect()
    ):
        details = ", ".join(
            f"{rule.rule_name} is {rule.share:.1%}, over {rule.max_share:.1%}"
            for rule in failed_rules
        )
        raise LandingError(f"The batch breaks its limits: {details}")


def _stage_and_upsert(transaction: Transaction, orders: DataFrame) -> StagedLoad:
    def load_valid_rows() -> int:
        staged_count = transaction.replace(
            STAGE_SALES, orders.filter(~exceeds_column_width())
        )
        transaction.upsert_stored(TARGET_SALES, transaction.read_stored(STAGE_SALES))
        return staged_count

    quarantine_over_wide_rows = partial(
        transaction.append, OVER_WIDE_ORDERS, orders.filter(exceeds_column_width())
    )
    result = StagedLoad(
        *run_concurrently(
            transaction.store.spark, load_valid_rows, quarantine_over_wide_rows
        )
    )
    log.info(
        "Read %d records: %d staged, %d set aside",
        result.records_read,
        result.staged,
        result.set_aside,
    )
    return result


def _report_unreadable(transaction: Transaction, files_df: DataFrame) -> int:
    if count := transaction.append(UNREADABLE_FILES, files_df):
        log.warning(
            "%d files could not be read; they are listed in %s",
            count,
            UNREADABLE_FILES.name,
        )
    return count
