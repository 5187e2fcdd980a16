"""Preview a batch's impact on the order table before upserting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import content_digest
from tallyhouse.functions.numbers import as_money, ratio, sum_or_zero
from tallyhouse.operators.skew import join_lookup
from tallyhouse.operators.upsert import get_replaced_rows
from tallyhouse.schema import CATEGORY_FIELDS
from tallyhouse.sources.scratch import materialize


def preview_upsert(batch: DataFrame, orders: DataFrame) -> DataFrame:
    """Return ``status``, ``rows_added``, ``rows_deleted`` and ``revenue_change`` for each ``uuid`` in a typed batch.

    The status is ``no_key`` (one row for all null uuids), ``new``, ``unchanged`` or ``changed``.
    Both sides are aggregated to one row per order before the join, and the table is filtered to the
    orders in the batch. Nothing is written.
    """

    def aggregate_by_order(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("uuid").agg(
            content_digest().alias(side),
            F.sum("total_revenue").alias(f"{side}_revenue"),
        )

    status = (
        F.when(F.col("uuid").isNull(), "no_key")
        .when(F.col("stored").isNull(), "new")
        .when(F.col("sent") == F.col("stored"), "unchanged")
        .otherwise("changed")
    )
    return (
        aggregate_by_order(batch, "sent")
        .join(
            aggregate_by_order(get_replaced_rows(orders, batch, ["uuid"]), "stored"),
            "uuid",
            "left",
        )
        .select(
            "uuid",
            status.alias("status"),
            F.col("sent.row_count").alias("rows_added"),
            F.zeroifnull("stored.row_count").alias("rows_deleted"),
            as_money(
                F.zeroifnull("sent_revenue") - F.zeroifnull("stored_revenue")
            ).alias("revenue_change"),
        )
    )


def category_drift(batch: DataFrame, orders: DataFrame) -> DataFrame:
    """Measure the distribution drift of each categorical column between the batch and the order table.

    Returns, per ``column_name``, the total variation ``distance`` between the distributions (0 to 1, null if
    either side is empty), the number of ``new_values`` in the batch and the ``new_value_rows`` containing them.
    """
    in_batch = F.col("in_batch")
    staged = F.col("staged")
    stored = F.col("stored")
    batch_values = batch.select(*CATEGORY_FIELDS)
    stored_values = orders.select(*CATEGORY_FIELDS)
    combined = batch_values.withColumn("in_batch", F.lit(True)).union(
        stored_values.withColumn("in_batch", F.lit(False))
    )
    value_counts = materialize(
        combined.unpivot("in_batch", CATEGORY_FIELDS, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(
            F.count_if(in_batch).alias("staged"), F.count_if(~in_batch).alias("stored")
        )
    )
    totals = value_counts.groupBy("column_name").agg(
        F.sum(staged).alias("all_staged"), F.sum(stored).alias("all_stored")
    )
    frequency_diff = F.abs(
        ratio(staged, F.col("all_staged")) - ratio(stored, F.col("all_stored"))
    )
    all_fields = batch.sparkSession.tvf.explode(F.lit(list(CATEGORY_FIELDS))).toDF(
        "column_name"
    )
    return (
        join_lookup(value_counts, totals, ["column_name"])
        .unionByName(all_fields, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            (F.sum(frequency_diff) / 2).alias("distance"),
            F.count_if(stored == 0).alias("new_values"),
            sum_or_zero(F.when(stored == 0, staged)).alias("new_value_rows"),
        )
    )
