"""Archive orders past their retention date from the order table to cold storage."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_date
from tallyhouse.operators.skew import join_lookup
from tallyhouse.schema import ORDER_COLUMNS, SOURCE_COLUMNS, TARGET_SALES, Table
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore, Transaction

log = logging.getLogger(__name__)

COLD_ORDERS = Table("cold_orders", ORDER_COLUMNS, optional=SOURCE_COLUMNS)


def move_orders_to_cold_storage(store: TableStore, cutoff_date: date) -> int:
    """Move orders dated before ``cutoff_date`` from the order table to ``cold_orders`` and return their row count.

    Rows sharing a ``uuid`` move only if all of them have expired, and rows with an unknown date never move. Both
    tables are updated in one commit, so an interrupted or repeated run cannot lose or duplicate rows.
    """
    is_expired = F.coalesce(parse_date("order_date") < cutoff_date, F.lit(False))

    def archive_orders(transaction: Transaction) -> int:
        orders = transaction.read_stored(TARGET_SALES)
        partially_expired = (
            orders.dropna(subset="uuid")
            .groupBy("uuid")
            .agg((F.bool_or(is_expired) & F.bool_or(~is_expired)).alias("is_held_back"))
            .filter("is_held_back")
        )
        flagged_orders = join_lookup(
            orders, materialize(partially_expired), ["uuid"], "left"
        )
        should_archive = is_expired & F.isnull("is_held_back")
        if archived_count := transaction.append(
            COLD_ORDERS, flagged_orders.filter(should_archive)
        ):
            transaction.replace(TARGET_SALES, flagged_orders.filter(~should_archive))
        return archived_count

    archived_count = store.commit(archive_orders)
    log.info("Moved %d rows to %s", archived_count, COLD_ORDERS.name)
    return archived_count
