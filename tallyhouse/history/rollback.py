"""Roll back a time range of bad deliveries from the order table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum
from tallyhouse.operators.deliveries import (
    delivery_version,
    is_csv,
    get_all_loaded_rows,
)
from tallyhouse.operators.picking import split_by_position, with_row_positions
from tallyhouse.operators.skew import join_lookup
from tallyhouse.operators.upsert import latest_rows
from tallyhouse.schema import TARGET_SALES, Table
from tallyhouse.sources.scratch import HIGH_COMPRESSION_CODEC, materialize
from tallyhouse.sources.store import TableStore, Transaction

# Persisted so that a later rollback does not restore rows from a delivery that was already rolled back.
ROLLED_BACK_UPLOADS = Table(
    "withdrawn_uploads", {"upload_id": "bigint"}, keys=("upload_id",)
)


def roll_back_deliveries(
    store: TableStore,
    landing: DataFrame,
    uploads: DataFrame,
    baseline: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Update the order table as if the deliveries uploaded in ``[start, end)`` had never been loaded.

    Their rows are deleted, including those with a null ``uuid``. Each order they last wrote is restored from
    the latest remaining earlier delivery, falling back to ``baseline``. Orders redelivered since are unchanged.
    The table must have been loaded by delivery, so that each row records its source upload.

    Returns:
        One row per affected order with its ``uuid``, ``withdrawn_upload_id``, ``rows_removed``,
        ``restored_from`` (``delivery``, ``warehouse`` or ``nothing``), ``restored_upload_id``,
        ``rows_restored`` and ``restored_revenue``.
    """

    def is_in_period(column: str) -> Column:
        return F.coalesce(
            (F.col(column) >= start) & (F.col(column) < end), F.lit(False)
        )

    def apply_rollback(transaction: Transaction) -> DataFrame:
        transaction.upsert(
            ROLLED_BACK_UPLOADS, uploads.filter(is_csv() & is_in_period("uploaded_at"))
        )
        prior_uploads = uploads.filter(F.col("uploaded_at") < start)
        valid_uploads = prior_uploads.join(
            transaction.read(ROLLED_BACK_UPLOADS), "upload_id", "left_anti"
        )

        stored = transaction.read_stored(TARGET_SALES)
        is_rolled_back = is_in_period("source_uploaded_at")
        removed = materialize(
            stored.filter(is_rolled_back & F.col("uuid").isNotNull())
            .groupBy("uuid")
            .agg(
                F.max("source_upload_id").alias("withdrawn_upload_id"),
                F.count("*").alias("rows_removed"),
            )
        )
        prior_rows = with_row_positions(
            materialize(
                get_all_loaded_rows(landing, valid_uploads, baseline),
                compression=HIGH_COMPRESSION_CODEC,
            )
        )
        candidates = split_by_position(
            prior_rows, join_lookup(prior_rows, removed, ["uuid"], "left_semi")
        ).chosen
        restored = materialize(
            latest_rows(materialize(candidates), "uuid", delivery_version())
        )
        transaction.replace(
            TARGET_SALES,
            stored.filter(~is_rolled_back).unionByName(
                restored, allowMissingColumns=True
            ),
        )
        return _build_rollback_report(removed, restored)

    return store.commit(apply_rollback)


def _build_rollback_report(removed: DataFrame, restored: DataFrame) -> DataFrame:
    restored_totals = restored.groupBy("uuid").agg(
        F.max("source_upload_id").alias("restored_upload_id"),
        F.count("*").alias("rows_restored"),
        money_sum("total_revenue").alias("restored_revenue"),
    )
    restored_from = (
        F.when(F.col("restored_upload_id").isNotNull(), "delivery")
        .when(F.col("rows_restored").isNotNull(), "warehouse")
        .otherwise("nothing")
    )
    return removed.join(restored_totals, "uuid", "left").select(
        *removed.columns,
        restored_from.alias("restored_from"),
        "restored_upload_id",
        F.coalesce("rows_restored", F.lit(0)).alias("rows_restored"),
        "restored_revenue",
    )
