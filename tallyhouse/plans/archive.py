"""The order archive: a Parquet dataset partitioned by ``order_month``, which is ``yyyy-MM`` or ``unknown``.

Corrections mostly affect recent orders, so a refresh rewrites a few partitions and leaves the rest untouched.
Valid dates span 150 years, which bounds every per-month list in this module at 1,801 entries.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.fields import conform_to_schema
from tallyhouse.functions.numbers import money_sum, sum_or_zero
from tallyhouse.operators.upsert import SIGN_COLUMN, get_signed_changes, upsert
from tallyhouse.schema import ORDER_COLUMNS, TARGET_SALES, Table
from tallyhouse.sources.files import basename
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore, Transaction

ARCHIVE = Table("orders_by_month", ORDER_COLUMNS | {"order_month": "string"})
UNKNOWN_MONTH = "unknown"


def create_archive(store: TableStore, orders_df: DataFrame) -> None:
    """Overwrite the entire archive with ``orders_df``."""
    store.commit(
        lambda transaction: _overwrite_month_partitions(
            transaction, _with_month(orders_df)
        )
    )


def read_archive(store: TableStore) -> DataFrame:
    """Read the archived orders. Filters on ``order_month`` benefit from partition pruning."""
    store.publisher.settle()
    if not store.publisher.files.children(store.folder(ARCHIVE)):
        return store.read(ARCHIVE)
    return store.spark.read.schema(ARCHIVE.schema).parquet(store.folder(ARCHIVE))


def refresh_archive(
    store: TableStore, stage_df: DataFrame, run_id: str | None = None
) -> DataFrame | None:
    """Upsert ``stage_df`` by ``uuid`` in one commit, rewriting only the partitions with deletes or inserts.

    An order whose month is corrected moves to its new partition. Partitions left empty are removed.

    Returns:
        For every ``order_month`` with rows before or after: ``rows_before``, ``rows_deleted``,
        ``rows_added``, ``rows_after``, ``revenue_after`` and whether it was ``rewritten``.
        None if ``run_id`` has already refreshed the archive.
    """
    updates_df = _with_month(stage_df)

    def apply(transaction: Transaction) -> DataFrame:
        archive_df = read_archive(store)
        changes_df = materialize(_count_changes_by_month(archive_df, updates_df))
        affected_months = [
            row.order_month
            for row in changes_df.collect()
            if row.rows_deleted or row.rows_added
        ]
        affected_df = archive_df.filter(F.col("order_month").isin(affected_months))
        _overwrite_month_partitions(
            transaction,
            upsert(affected_df, updates_df, TARGET_SALES.keys),
            affected_months,
        )
        return changes_df

    changes_df = store.commit(apply, run_id and f"{run_id}/{ARCHIVE.name}")
    return (
        None
        if changes_df is None
        else _build_refresh_report(changes_df, read_archive(store))
    )


def _with_month(orders_df: DataFrame) -> DataFrame:
    month = F.substring_index(parse_date("order_date").cast("string"), "-", 2)
    return orders_df.select(
        *ORDER_COLUMNS, F.coalesce(month, F.lit(UNKNOWN_MONTH)).alias("order_month")
    )


def _overwrite_month_partitions(
    transaction: Transaction,
    orders_df: DataFrame,
    months: Collection[str] | None = None,
) -> None:
    """Overwrite the partitions for ``months`` with ``orders_df``, or all partitions if ``months`` is None."""
    switch = transaction.switch
    fs = transaction.store.publisher.files
    root = transaction.store.folder(ARCHIVE)
    staging_folder = switch.new_folder()
    # Rebalancing coalesces a small month into one file and splits a very large one across tasks.
    conform_to_schema(orders_df, ARCHIVE).hint(
        "rebalance", "order_month"
    ).write.parquet(staging_folder, partitionBy="order_month")
    for folder in fs.children(root):
        if months is None or folder.rpartition("=")[2] in months:
            switch.retire(folder)
    for folder in fs.children(staging_folder):
        switch.install(folder, f"{root}/{basename(folder)}")


def _count_changes_by_month(archive_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    archive_df, updates_df = (
        df.select(*TARGET_SALES.keys, "order_month") for df in (archive_df, updates_df)
    )
    signed_df = get_signed_changes(
        archive_df, updates_df, TARGET_SALES.keys
    ).unionByName(archive_df.withColumn(SIGN_COLUMN, F.lit(0)))
    signs = {"rows_before": 0, "rows_deleted": -1, "rows_added": 1}
    counts = [
        F.count_if(F.col(SIGN_COLUMN) == sign).alias(name)
        for name, sign in signs.items()
    ]
    return signed_df.groupBy("order_month").agg(*counts)


def _build_refresh_report(changes_df: DataFrame, refreshed_df: DataFrame) -> DataFrame:
    remaining_df = refreshed_df.select(
        "order_month", F.lit(1).alias("rows_after"), "total_revenue"
    )
    counts = [
        sum_or_zero(name).alias(name)
        for name in ("rows_before", "rows_deleted", "rows_added", "rows_after")
    ]
    return (
        changes_df.unionByName(remaining_df, allowMissingColumns=True)
        .groupBy("order_month")
        .agg(*counts, money_sum("total_revenue").alias("revenue_after"))
        .withColumn("rewritten", F.col("rows_deleted") + F.col("rows_added") > 0)
    )
