"""Order version history (SCD Type 2), which preserves the versions that upserts overwrite.

``order_versions`` has one row per version and ``order_history`` has their full rows. Each delivery of an order
creates a new version unless its rows match the current ones. The latest version has a null ``valid_to``. Rows with
a null ``uuid`` are not tracked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import conform_to_schema, content_digest
from tallyhouse.functions.numbers import money_sum
from tallyhouse.operators.deliveries import (
    SOURCE_ORDER,
    get_loadable_rows,
    get_all_loaded_rows,
)
from tallyhouse.operators.ordering import Ordering, in_sequence
from tallyhouse.operators.picking import split_by_position, with_row_positions
from tallyhouse.operators.skew import join_lookup, with_key_aggregates
from tallyhouse.operators.upsert import get_replaced_rows
from tallyhouse.plans.delivery_load import DeliveryBatch
from tallyhouse.schema import MONEY_TYPE, ORDER_COLUMNS, ORDER_RANGE_EXPR, Table
from tallyhouse.sources.scratch import HIGH_COMPRESSION_CODEC, materialize
from tallyhouse.sources.store import TableStore, Transaction

_VERSION_COLUMNS = {
    "version_no": "int",
    "upload_id": "bigint",
    "valid_from": "timestamp",
    "valid_to": "timestamp",
}
_VERSION_KEY = ("uuid", "version_no")

ORDER_VERSIONS = Table(
    "order_versions",
    {
        "uuid": "bigint",
        **_VERSION_COLUMNS,
        "row_count": "bigint",
        "total_revenue": MONEY_TYPE,
    },
    _VERSION_KEY,
    partition_key=ORDER_RANGE_EXPR,
)
ORDER_HISTORY = Table(
    "order_history",
    ORDER_COLUMNS | _VERSION_COLUMNS,
    _VERSION_KEY,
    partition_key=ORDER_RANGE_EXPR,
)

# Single-row table with the upload time of the latest delivery included in the history.
_HISTORY_WATERMARK = Table("order_history_reach", {"micros": "bigint"})


def rebuild_order_history(
    store: TableStore, landing: DataFrame, uploads: DataFrame, baseline: DataFrame
) -> None:
    """Rebuild both history tables from scratch in a single commit.

    An order's ``baseline`` rows are its first version, with a null ``upload_id`` and ``valid_from``.
    """
    batch = DeliveryBatch.of(get_all_loaded_rows(landing, uploads, baseline))

    def rebuild(transaction: Transaction) -> None:
        for table, rows in _build_history_tables(
            with_row_positions(batch.rows).withColumn("versions", F.lit(1))
        ).items():
            transaction.replace(table, rows)
        _write_watermark(transaction, batch)

    store.commit(rebuild)


def extend_order_history(
    store: TableStore, landing: DataFrame, uploads: DataFrame
) -> None:
    """Incrementally add newer deliveries to both history tables, with the same result as a full rebuild.

    In the existing history, only the current versions of the delivered orders are compared and updated.

    Raises:
        ValueError: If a delivery is not newer than the history watermark. No tables are modified.
    """
    batch = DeliveryBatch.of(get_loadable_rows(landing, uploads))
    if batch.earliest is None:
        return

    def extend(transaction: Transaction) -> None:
        if (
            not transaction.read(_HISTORY_WATERMARK)
            .filter(F.col("micros") >= batch.earliest)
            .isEmpty()
        ):
            raise ValueError(
                "The history already reaches past some of these deliveries; record it afresh"
            )
        current = transaction.read(ORDER_HISTORY, near=batch.rows).filter(
            F.isnull("valid_to")
        )
        rows = with_row_positions(batch.rows).withColumn("versions", F.lit(1))
        if not current.isEmpty():
            current = with_row_positions(current)
            redelivered = split_by_position(
                current, get_replaced_rows(current, batch.rows, ["uuid"])
            ).chosen
            # Treat each current version as the delivery that created it; its version number seeds the running count.
            seed_rows = materialize(
                redelivered, compression=HIGH_COMPRESSION_CODEC
            ).withColumnsRenamed(
                {
                    "upload_id": "source_upload_id",
                    "valid_from": "source_uploaded_at",
                    "version_no": "versions",
                }
            )
            rows = rows.unionByName(seed_rows, allowMissingColumns=True)
        for table, updates in _build_history_tables(rows).items():
            transaction.upsert(table, updates)
        _write_watermark(transaction, batch)

    store.commit(extend)


def _write_watermark(transaction: Transaction, batch: DeliveryBatch) -> None:
    one_row = transaction.store.spark.range(1, numPartitions=1)
    transaction.replace(
        _HISTORY_WATERMARK, one_row.select(F.lit(batch.latest).alias("micros"))
    )


def _build_history_tables(rows: DataFrame) -> dict[Table, DataFrame]:
    """Build both history tables from order rows.

    Each row must have a row position, source columns and ``versions``, the number of versions it represents.
    Single-row orders need no change detection, so their row becomes the current version without being shuffled.
    """
    keyed = rows.dropna(subset="uuid")
    multi_row, single_row = split_by_position(
        keyed,
        with_key_aggregates(keyed, "uuid", order_rows=F.count("*")).filter(
            "order_rows > 1"
        ),
    )
    current = single_row.withColumns(
        {
            "version_no": F.col("versions"),
            "upload_id": F.col("source_upload_id"),
            "valid_from": F.col("source_uploaded_at"),
            "valid_to": F.lit(None),
            "row_count": F.lit(1),
        }
    )
    return {
        table: conform_to_schema(df, table).union(conform_to_schema(current, table))
        for table, df in _detect_version_changes(multi_row).items()
    }


def _detect_version_changes(keyed: DataFrame) -> dict[Table, DataFrame]:
    """Build both history tables by comparing each delivery of an order with the previous one."""
    order_deliveries = keyed.groupBy("uuid", *SOURCE_ORDER).agg(
        content_digest().alias("content"),
        money_sum("total_revenue").alias("total_revenue"),
        F.max("versions").alias("versions"),
    )
    changes = in_sequence(
        order_deliveries, ["uuid"], SOURCE_ORDER, _with_version_columns
    )
    versions = materialize(
        conform_to_schema(changes, ORDER_VERSIONS), compression=HIGH_COMPRESSION_CODEC
    )

    validity_intervals = versions.select("uuid", *_VERSION_COLUMNS)
    order_rows = keyed.select(
        *ORDER_COLUMNS, F.col("source_upload_id").alias("upload_id")
    )
    history = join_lookup(
        order_rows, validity_intervals, ["uuid", "upload_id"], nulls_match=True
    )
    return {ORDER_VERSIONS: versions, ORDER_HISTORY: history}


def _with_version_columns(sendings: DataFrame, ordering: Ordering) -> DataFrame:
    lagged = ordering.with_previous(sendings, "earlier_content", F.col("content"))
    changes = lagged.filter(~F.equal_null("content", "earlier_content"))
    numbered = ordering.with_running_sum(changes, "version_no", F.col("versions"))
    return ordering.with_next(
        numbered, "valid_to", F.col("source_uploaded_at")
    ).withColumns(
        {
            "upload_id": F.col("source_upload_id"),
            "valid_from": F.col("source_uploaded_at"),
            "row_count": F.col("content.row_count"),
        }
    )
