"""Select the uploads to load (deliveries) and define their precedence.

A delivery is an upload whose key ends in lower-case ``.csv``. Deliveries are ordered by upload
time and then by upload id, and a later delivery replaces all rows for each order number it contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import exceeds_column_width, cast_order_fields
from tallyhouse.operators.picking import ROW_POSITION_COLUMNS, has_row_positions
from tallyhouse.operators.skew import broadcast_if_small, join_lookup
from tallyhouse.schema import ORDER_COLUMNS

CSV_SUFFIX = ".csv"
UPLOAD_ORDER = ("uploaded_at", "upload_id")
SOURCE_ORDER = ("source_uploaded_at", "source_upload_id")


def is_csv() -> Column:
    """Return whether ``object_key`` ends in ``.csv`` (case-sensitive) and therefore triggers a load."""
    return F.col("object_key").endswith(CSV_SUFFIX)


def delivery_version() -> Column:
    """Return a sort key that orders rows by delivery. Rows without a delivery sort first."""
    return F.struct(*SOURCE_ORDER)


def get_delivered_records(landing: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the raw string records of all deliveries, with their source upload and line number.

    Columns added to ``landing`` by :func:`~tallyhouse.operators.picking.with_row_positions` are preserved.
    """
    deliveries = broadcast_if_small(
        uploads.filter(is_csv()).select(*UPLOAD_ORDER), row_bytes=32
    )
    lineage_cols = [
        F.col(name).alias(f"source_{name}") for name in (*UPLOAD_ORDER, "line_no")
    ]
    position_cols = ROW_POSITION_COLUMNS if has_row_positions(landing) else ()
    return join_lookup(landing, deliveries, ["upload_id"]).select(
        *ORDER_COLUMNS, *lineage_cols, *position_cols
    )


def get_typed_delivered_rows(landing: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the delivered records cast to the order schema, including those that exceed a column width."""
    return cast_order_fields(get_delivered_records(landing, uploads))


def get_loadable_rows(landing: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the typed delivered rows that fit the warehouse column widths."""
    return cast_order_fields(
        get_delivered_records(landing, uploads).filter(~exceeds_column_width())
    )


def get_all_loaded_rows(
    landing: DataFrame, uploads: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Return the union of the order table's initial ``baseline`` rows and every row loaded since."""
    return get_loadable_rows(landing, uploads).unionByName(
        baseline.select(*ORDER_COLUMNS), allowMissingColumns=True
    )
