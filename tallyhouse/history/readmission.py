"""Reprocess quarantined rows whose over-wide text can be normalised to fit its column."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import null_if_empty, exceeds_column_width
from tallyhouse.history.rollback import ROLLED_BACK_UPLOADS
from tallyhouse.operators.skew import join_lookup
from tallyhouse.plans.delivery_load import DeliveryBatch
from tallyhouse.schema import DATE_FIELDS, OVER_WIDE_ORDERS, TEXT_WIDTHS
from tallyhouse.sources.store import TableStore, Transaction

log = logging.getLogger(__name__)

# Readmitted rows with their original text values.
READMITTED_ORDERS = replace(OVER_WIDE_ORDERS, name="readmitted_orders")

# Senders sometimes spell priorities out in full. The warehouse stores only the first letter.
_PRIORITY_WORDS = ("critical", "high", "medium", "low")
_DATETIME_PATTERN = r"\A([0-9/-]{8,10})[ T][0-9]{1,2}:[0-9]{2}[0-9:.+ APMZ-]*\z"


def readmit_over_wide_orders(store: TableStore) -> int:
    """Move ``over_wide_orders`` rows that fit after :func:`shortened` into the order table and return their count.

    Each row is loaded as part of its original delivery: it is added to that delivery's other rows for the order,
    and never replaces rows from a newer delivery. Rows from unknown or rolled-back deliveries stay quarantined.
    Shortening drops the time of day, so the original rows are also saved in ``readmitted_orders``. All tables are
    updated in a single commit, so the operation is idempotent.
    """

    def readmit(transaction: Transaction) -> int:
        rolled_back = transaction.read(ROLLED_BACK_UPLOADS).select(
            F.col("upload_id").alias("source_upload_id"),
            F.lit(True).alias("is_withdrawn"),
        )
        quarantined = join_lookup(
            transaction.read_stored(OVER_WIDE_ORDERS),
            rolled_back,
            ["source_upload_id"],
            "left",
        )
        candidates = quarantined.withColumn(
            "as_sent", F.struct(*TEXT_WIDTHS)
        ).transform(shortened)
        can_load = (
            ~exceeds_column_width()
            & F.col("source_uploaded_at").isNotNull()
            & F.col("is_withdrawn").isNull()
        )

        batch = DeliveryBatch.of(
            candidates.filter(can_load).select(*OVER_WIDE_ORDERS.stored_columns)
        )
        if readmitted_count := batch.rows.count():
            transaction.append(
                READMITTED_ORDERS, _restore_original_values(candidates.filter(can_load))
            )
            transaction.replace(
                OVER_WIDE_ORDERS, _restore_original_values(candidates.filter(~can_load))
            )
            batch.apply(transaction)
        return readmitted_count

    readmitted_count = store.commit(readmit)
    log.info("Readmitted %d rows from %s", readmitted_count, OVER_WIDE_ORDERS.name)
    return readmitted_count


def shortened(orders: DataFrame) -> DataFrame:
    """Shorten text values that exceed their column width, where possible. Values that fit are unchanged.

    Trims surrounding spaces, strips the time and time zone from dates, and abbreviates priorities to one letter.
    """

    def shorten_column(name: str) -> Column:
        trimmed = null_if_empty(F.trim(name))
        if name in DATE_FIELDS:
            return F.regexp_replace(trimmed, _DATETIME_PATTERN, "$1")
        if name == "order_priority":
            return F.when(
                F.lower(trimmed).isin(*_PRIORITY_WORDS),
                F.upper(F.substring(trimmed, 1, 1)),
            ).otherwise(trimmed)
        return trimmed

    return orders.withColumns(
        {
            name: F.when(F.length(name) > width, shorten_column(name)).otherwise(
                F.col(name)
            )
            for name, width in TEXT_WIDTHS.items()
        }
    )


def _restore_original_values(df: DataFrame) -> DataFrame:
    return df.drop(*TEXT_WIDTHS).select("*", "as_sent.*")
