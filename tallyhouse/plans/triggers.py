"""Convert storage notifications into workflow run requests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_utc_timestamp
from tallyhouse.operators.deliveries import is_csv
from tallyhouse.schema import Table
from tallyhouse.sources.notices import parse_notified_objects
from tallyhouse.sources.store import TableStore

log = logging.getLogger(__name__)

RUN_NAME_PREFIX = "sales-"

TRIGGERED_RUNS = Table(
    "triggered_runs",
    {
        "notice_id": "bigint",
        "record_no": "int",
        "bucket": "string",
        "object_key": "string",
        "triggered_at": "timestamp",
        "run_name": "string",
    },
    keys=("notice_id", "record_no"),
    partition_key=f"notice_id div {1 << 24}",
)


def notified_csv_objects(notifications: DataFrame) -> DataFrame:
    """Return the notified objects that should trigger a run: those with a bucket and a key ending in ``.csv``."""
    return parse_notified_objects(notifications).filter(
        F.col("bucket").isNotNull() & is_csv()
    )


def triggered_runs(notifications: DataFrame) -> DataFrame:
    """Return one run per CSV object in ``notifications``, named after its UTC notification time to the second."""
    received_at = F.col("received_at")
    return notified_csv_objects(notifications).withColumns(
        {
            "triggered_at": received_at,
            "run_name": F.concat(
                F.lit(RUN_NAME_PREFIX), format_utc_timestamp(received_at)
            ),
        }
    )


def request_runs(store: TableStore, notifications: DataFrame) -> int:
    """Upsert a request into ``triggered_runs`` for each CSV object in ``notifications`` and return the count.

    A redelivered payload requests its runs again. For one request per object write, see
    :func:`tallyhouse.streaming.triggers.follow_run_requests`.
    """
    request_count = store.commit(
        lambda transaction: transaction.upsert(
            TRIGGERED_RUNS, triggered_runs(notifications)
        )
    )
    log.info("Requested %d runs", request_count)
    return request_count
