"""Sync a downstream replica of the order table using only change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.upsert import build_stage_from_feed
from tallyhouse.plans.raw_load import load_step_name
from tallyhouse.schema import TARGET_SALES
from tallyhouse.sources.store import TableStore, Transaction


def apply_change_feed(
    replica: TableStore, feed: DataFrame, run_id: str | None = None
) -> None:
    """Apply a feed from :func:`~tallyhouse.operators.upsert.build_change_feed` to the replica's order table atomically.

    A lagging replica can catch up by applying the union of all missed feeds at once. If the feed is inconsistent
    with the replica's rows, the job fails without making changes. With a ``run_id``, the feed is applied at most once.
    """

    def apply_changes(transaction: Transaction) -> None:
        existing_orders = transaction.read(TARGET_SALES, near=feed)
        transaction.upsert(
            TARGET_SALES,
            build_stage_from_feed(existing_orders, feed, TARGET_SALES.keys),
        )

    replica.commit(apply_changes, load_step_name(run_id))
