"""Upload-level checks for abnormal error rates, duplicate uploads and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_date, utc_day
from tallyhouse.functions.fields import (
    content_digest,
    null_if_empty,
    exceeds_column_width,
    cast_order_fields,
)
from tallyhouse.functions.numbers import money_sum, ratio, sum_or_zero
from tallyhouse.operators.deliveries import UPLOAD_ORDER, is_csv
from tallyhouse.operators.skew import join_lookup
from tallyhouse.quality.records import with_faults
from tallyhouse.schema import ORDER_COLUMNS
from tallyhouse.sources.scratch import materialize

LATE_AFTER_DAYS = 30

# An upload is suspect if its invalid row count meets all three thresholds: a multiple of the expected count,
# a number of binomial standard deviations above the expected count, and an absolute minimum.
SUSPECT_FACTOR = 2
SUSPECT_DEVIATIONS = 5
SUSPECT_ROWS = 5


def upload_quality(landing: DataFrame, uploads: DataFrame) -> DataFrame:
    """Compute the error rate of each non-empty upload and flag those significantly above the overall rate.

    Returns ``upload_id``, ``object_key``, ``row_count``, ``faulty_rows``, ``faulty_share``,
    ``commonest_fault`` (as ``<column>:<reason>``) and a ``suspect`` flag. A suspect upload
    suggests a broken export rather than data entry errors, and should be raised with its sender.
    """
    row_count = F.col("row_count")
    invalid_count = F.col("faulty_rows")
    has_fault = F.col("fault").isNotNull()
    # Exploding gives one row per fault, or one for a valid record. Count only each record's first row.
    upload_stats = materialize(
        with_faults(landing)
        .select("upload_id", F.posexplode_outer("faults").alias("place", "fault"))
        .groupBy("upload_id", "fault")
        .agg(
            F.count("*").alias("times"),
            F.count_if(F.zeroifnull("place") == 0).alias("records"),
        )
        .groupBy("upload_id")
        .agg(
            F.sum("records").alias("row_count"),
            sum_or_zero(F.when(has_fault, F.col("records"))).alias("faulty_rows"),
            F.min(F.when(has_fault, F.struct(-F.col("times"), "fault")))["fault"].alias(
                "commonest_fault"
            ),
        )
    )
    baseline_rate = (
        upload_stats.agg(ratio(F.sum(invalid_count), F.sum(row_count))).first()[0]
        or 0.0
    )
    expected_count = row_count * baseline_rate
    is_suspect = (
        (invalid_count >= SUSPECT_FACTOR * expected_count)
        & (
            invalid_count - expected_count
            >= SUSPECT_DEVIATIONS * F.sqrt(expected_count * (1 - baseline_rate))
        )
        & (invalid_count >= SUSPECT_ROWS)
    )
    return upload_stats.join(uploads, "upload_id", "left").select(
        "upload_id",
        "object_key",
        row_count,
        invalid_count,
        ratio(invalid_count, row_count).alias("faulty_share"),
        "commonest_fault",
        is_suspect.alias("suspect"),
    )


def resent_uploads(landing: DataFrame, uploads: DataFrame) -> DataFrame:
    """Find uploads with the same records as an earlier upload, regardless of row order or file name.

    Returns ``upload_id``, the ``first_upload_id`` with that content, ``row_count``, and ``same_key``
    (whether the two share an object key). Nulls and empty strings are treated as equal.
    """
    digests = (
        landing.withColumns(
            {name: null_if_empty(F.col(name)) for name in ORDER_COLUMNS}
        )
        .groupBy("upload_id")
        .agg(content_digest().alias("content"))
    )
    uploads_with_digest = materialize(digests.join(uploads, "upload_id"))
    first_uploads = (
        uploads_with_digest.groupBy("content")
        .agg(
            F.min(F.struct(*UPLOAD_ORDER, "object_key")).alias("first"),
            F.count("*").alias("times_sent"),
        )
        .filter(F.col("times_sent") > 1)
    )
    return (
        join_lookup(uploads_with_digest, first_uploads, ["content"])
        .filter(F.col("upload_id") != F.col("first.upload_id"))
        .select(
            "upload_id",
            F.col("first.upload_id").alias("first_upload_id"),
            "content.row_count",
            (F.col("object_key") == F.col("first.object_key")).alias("same_key"),
        )
    )


def late_orders(
    landing: DataFrame, uploads: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Report which order months each month's uploads restate, and how late the rows arrive.

    Lag is the number of days from order date to upload date. Returns ``row_count``, ``late_rows``,
    ``max_lag_days`` and ``late_revenue`` per ``upload_month`` and ``order_month`` (null if unknown).
    """
    daily_totals = (
        cast_order_fields(landing.filter(~exceeds_column_width()))
        .groupBy("upload_id", parse_date("order_date").alias("order_day"))
        .agg(F.count("*").alias("rows"), F.sum("total_revenue").alias("revenue"))
    )
    csv_uploads = uploads.filter(is_csv()).select(
        "upload_id", utc_day(F.col("uploaded_at")).alias("upload_day")
    )
    lag_days = F.datediff("upload_day", "order_day")
    is_late = lag_days > late_after_days
    months = F.trunc("upload_day", "month").alias("upload_month"), F.trunc(
        "order_day", "month"
    ).alias("order_month")
    # After aggregation each upload has at most one row per order day, so this join has no hot key.
    return (
        daily_totals.join(csv_uploads, "upload_id")
        .groupBy(*months)
        .agg(
            F.sum("rows").alias("row_count"),
            sum_or_zero(F.when(is_late, F.col("rows"))).alias("late_rows"),
            F.max(lag_days).alias("max_lag_days"),
            money_sum(F.when(is_late, F.col("revenue"))).alias("late_revenue"),
        )
    )
