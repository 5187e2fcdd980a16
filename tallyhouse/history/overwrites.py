"""Find orders lost from the landing folder when their file was overwritten. Loads never delete or restore them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import cast_order_fields
from tallyhouse.functions.numbers import as_money
from tallyhouse.operators.deliveries import UPLOAD_ORDER
from tallyhouse.operators.ordering import Ordering, in_sequence
from tallyhouse.operators.skew import join_lookup


def find_overwritten_orders(landing: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return each ``uuid`` that appears only in overwritten files.

    Each row has the order's totals from the last file that contained it, and the upload that overwrote that file.
    A file is overwritten by the next upload with exactly the same object key, even if that upload has no records.
    """

    def with_successor(df: DataFrame, ordering: Ordering) -> DataFrame:
        return ordering.with_next(df, "successor", F.struct(*UPLOAD_ORDER))

    files = in_sequence(uploads, ["object_key"], UPLOAD_ORDER, with_successor)
    order_totals = (
        cast_order_fields(landing)
        .dropna(subset="uuid")
        .groupBy("uuid", "upload_id")
        .agg(F.count("*").alias("row_count"), F.sum("total_revenue").alias("revenue"))
    )
    latest_upload = F.max(
        F.struct(*UPLOAD_ORDER, "object_key", "row_count", "revenue", "successor")
    )
    return (
        join_lookup(order_totals, files, ["upload_id"])
        .groupBy("uuid")
        .agg(
            latest_upload.alias("last"),
            F.bool_or(F.isnull("successor")).alias("remains"),
        )
        .filter("NOT remains")
        .select(
            "uuid",
            F.col("last.upload_id").alias("last_upload_id"),
            "last.object_key",
            "last.row_count",
            as_money(F.col("last.revenue")).alias("total_revenue"),
            F.col("last.successor.upload_id").alias("replaced_by_upload_id"),
            F.col("last.successor.uploaded_at").alias("replaced_at"),
        )
    )
