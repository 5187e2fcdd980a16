"""Trigger the full workflow from storage notifications of CSV uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.triggers import notified_csv_objects
from tallyhouse.plans.workflow import run_workflow
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.sink import for_each_batch


def run_on_notice(
    store: TableStore,
    notices: DataFrame,
    source_folder: str,
    curated_folder: str,
    multiline: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Reload the whole landing folder and both rollups for each micro-batch that has a CSV notification.

    Use this when producers overwrite files in place, which a file stream source cannot detect. Runs never
    overlap: all notifications that arrive during one run are handled together by the next. An interrupted
    run is resumed, not repeated.

    Every run reads all files, so rows with a null ``uuid`` are appended again. If each upload has a unique
    file name, :func:`~tallyhouse.streaming.orders.follow_deliveries` reads it only once.

    Args:
        notices: A stream with each notification's JSON ``payload``.
    """

    def process_batch(csv_objects: DataFrame, run_id: str) -> None:
        if not csv_objects.isEmpty():
            run_workflow(store, source_folder, curated_folder, run_id, multiline)

    return for_each_batch(
        notified_csv_objects(notices), store, "notices", process_batch, every
    )
