"""Group deliveries that depend on one another through shared orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import group_by_shared_values
from tallyhouse.operators.deliveries import UPLOAD_ORDER, is_csv, get_loadable_rows
from tallyhouse.operators.ordering import BlockOrdering


def find_conflict_groups(landing: DataFrame, uploads: DataFrame) -> DataFrame:
    """Split deliveries into groups that share no ``uuid``, and so can be loaded or rolled back independently.

    Returns one row per delivery with its ``upload_id``, the ``group_id`` (the group's smallest upload id), the
    ``group_size``, and its 1-based ``load_position`` within the group.
    """
    upload_orders = get_loadable_rows(landing, uploads).select(
        F.col("source_upload_id").alias("upload_id"), "uuid"
    )
    members = (
        uploads.filter(is_csv())
        .join(
            group_by_shared_values(upload_orders, "upload_id", "uuid", "group_id"),
            "upload_id",
            "left",
        )
        .select(*UPLOAD_ORDER, F.coalesce("group_id", "upload_id").alias("group_id"))
    )
    # Groups can be heavily skewed: one placeholder order id is enough to link most deliveries into a single group.
    ordering = BlockOrdering(["group_id"], UPLOAD_ORDER)
    ranked = ordering.with_running_sum(
        ordering.in_blocks(members), "load_position", F.lit(1), total="group_size"
    )
    return ranked.select("upload_id", "group_id", "group_size", "load_position")
