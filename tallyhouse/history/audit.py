"""Compute the effects of loading deliveries sequentially, without replaying any loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import exceeds_column_width, cast_order_fields
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.deliveries import (
    SOURCE_ORDER,
    UPLOAD_ORDER,
    is_csv,
    get_loadable_rows,
)
from tallyhouse.operators.ordering import BlockOrdering, Ordering, in_sequence
from tallyhouse.operators.skew import join_lookup
from tallyhouse.operators.upsert import latest_rows
from tallyhouse.sources.scratch import materialize


def load_audit(
    landing: DataFrame, uploads: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Compute load metrics for every delivery, including empty ones, as if upserted sequentially into ``baseline``.

    Returns ``upload_id``, ``rows_read``, ``rows_set_aside`` (exceeding a column width), ``null_uuid_rows``, the
    counts of ``new_uuids`` and ``replaced_uuids``, ``rows_deleted``, and ``target_rows`` after the load.

    A delivery deletes exactly the rows of the previous version of each of its orders. The baseline
    is treated as a delivery with a null timestamp and id, so it sorts first.
    """
    deliveries = uploads.filter(is_csv()).select(*UPLOAD_ORDER)
    is_quarantined = F.col("set_aside")
    uuid = F.col("uuid")
    row_count = F.col("count")
    replaced_count = F.col("displaced")
    landing_counts = (
        cast_order_fields(landing.withColumn("set_aside", exceeds_column_width()))
        .groupBy("upload_id", "set_aside", F.when(~is_quarantined, uuid).alias("uuid"))
        .count()
    )
    version_row_counts = join_lookup(
        landing_counts, deliveries, ["upload_id"]
    ).unionByName(baseline.groupBy("uuid").count(), allowMissingColumns=True)

    def with_replaced_count(df: DataFrame, ordering: Ordering) -> DataFrame:
        return ordering.with_previous(
            df, "displaced", F.when(uuid.isNotNull(), row_count)
        )

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, row_count))

    metrics = (
        in_sequence(version_row_counts, ["uuid"], UPLOAD_ORDER, with_replaced_count)
        .unionByName(deliveries, allowMissingColumns=True)
        .groupBy(*UPLOAD_ORDER)
        .agg(
            sum_or_zero(row_count).alias("rows_read"),
            count_rows_where(is_quarantined).alias("rows_set_aside"),
            count_rows_where(~is_quarantined & uuid.isNull()).alias("null_uuid_rows"),
            F.count_if(uuid.isNotNull() & replaced_count.isNull()).alias("new_uuids"),
            F.count(replaced_count).alias("replaced_uuids"),
            sum_or_zero(replaced_count).alias("rows_deleted"),
        )
    )
    global_ordering = BlockOrdering((), UPLOAD_ORDER)
    row_delta = F.col("rows_read") - F.col("rows_set_aside") - F.col("rows_deleted")
    cumulative_metrics = global_ordering.with_running_sum(
        global_ordering.in_blocks(metrics), "target_rows", row_delta
    )
    return cumulative_metrics.filter(F.col("upload_id").isNotNull()).select(
        *metrics.drop("uploaded_at").columns, "target_rows"
    )


def delivery_survival(landing: DataFrame, uploads: DataFrame) -> DataFrame:
    """Count each delivery's rows that remain in the order table after all deliveries are upserted sequentially.

    Returns ``upload_id``, ``object_key``, ``rows_loaded``, ``rows_current`` and, if no rows are current, the time
    the delivery became obsolete as ``obsolete_since``. The table can be rebuilt without the obsolete files.
    """
    row_count = F.col("count")
    replaced_at = F.col("replaced_at")

    def with_replaced_at(df: DataFrame, ordering: Ordering) -> DataFrame:
        return ordering.with_next(
            df,
            "replaced_at",
            F.when(F.col("uuid").isNotNull(), F.col("source_uploaded_at")),
        )

    version_row_counts = (
        get_loadable_rows(landing, uploads).groupBy("uuid", *SOURCE_ORDER).count()
    )
    metrics = (
        in_sequence(version_row_counts, ["uuid"], SOURCE_ORDER, with_replaced_at)
        .groupBy(F.col("source_upload_id").alias("upload_id"))
        .agg(
            F.sum(row_count).alias("rows_loaded"),
            F.sum(F.when(replaced_at.isNull(), row_count)).alias("rows_current"),
            F.max(replaced_at).alias("replaced_at"),
        )
    )
    obsolete_since = F.when(
        F.isnull("rows_current"), F.coalesce(replaced_at, "uploaded_at")
    )
    return (
        uploads.filter(is_csv())
        .join(metrics, "upload_id", "left")
        .select(
            "upload_id",
            "object_key",
            "rows_loaded",
            "rows_current",
            obsolete_since.alias("obsolete_since"),
        )
        .fillna(0, ["rows_loaded", "rows_current"])
    )


def triggered_reloads(landing: DataFrame, uploads: DataFrame) -> DataFrame:
    """Compute the order table that results if every ``.csv`` upload triggers a full reload of the landing folder.

    An upload overwrites any file with the same key, and a load reads all files regardless of extension, so each
    file is read by a contiguous range of runs. An order keeps its rows from the last run that read it, and
    a row with a null ``uuid`` is appended again by every run that reads its file.

    Returns ``upload_id``, ``line_no``, ``uuid`` and ``total_revenue`` for each landing row that ends up in
    the initially empty table, along with its number of ``copies``.
    """
    loadable_rows = cast_order_fields(landing.filter(~exceeds_column_width())).select(
        "upload_id", "line_no", "uuid", "total_revenue"
    )
    loaded_rows = materialize(
        join_lookup(loadable_rows, _get_upload_run_spans(uploads), ["upload_id"])
    )
    copies = F.when(F.col("uuid").isNull(), F.col("runs")).otherwise(1)
    return latest_rows(loaded_rows, "uuid", F.col("last_run")).select(
        *loadable_rows.columns, copies.alias("copies")
    )


def _get_upload_run_spans(uploads: DataFrame) -> DataFrame:
    """Return the number of ``runs`` that read each upload and the ``last_run`` to do so, omitting unread uploads."""
    global_ordering = BlockOrdering((), UPLOAD_ORDER)
    key_ordering = BlockOrdering(["object_key"], UPLOAD_ORDER)
    trigger_flag = is_csv().cast("int")
    run_counts = global_ordering.with_running_sum(
        global_ordering.in_blocks(uploads),
        "runs_so_far",
        trigger_flag,
        total="all_runs",
    )
    runs_before = F.col("runs_so_far") - trigger_flag
    last_run = F.coalesce("runs_before_rewrite", "all_runs")
    return (
        key_ordering.with_next(run_counts, "runs_before_rewrite", runs_before)
        .select(
            "upload_id",
            last_run.alias("last_run"),
            (last_run - runs_before).alias("runs"),
        )
        .filter(F.col("runs") > 0)
    )
