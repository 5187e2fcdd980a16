"""Populate, compact and inspect the warehouse tables."""

from __future__ import annotations

import logging
import operator
from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum, sum_or_zero
from tallyhouse.operators.deliveries import SOURCE_ORDER
from tallyhouse.schema import (
    BY_COUNTRY_ITEM,
    BY_REGION,
    ORDER_COLUMNS,
    SOURCE_COLUMNS,
    TARGET_SALES,
    WAREHOUSE_TABLES,
    Table,
)
from tallyhouse.sources.store import TableStore, Transaction
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Expected row counts of the three target tables after an initial run on the standard sample export.
SAMPLE_ROW_COUNTS = {
    TARGET_SALES: 899,
    BY_REGION.target: 7,
    BY_COUNTRY_ITEM.target: 736,
}

# The order table's schema plus a copies column, which is not visible to readers of the order table.
_COMPACTED_ORDERS = replace(TARGET_SALES, columns=ORDER_COLUMNS | {"copies": "bigint"})


def compact_orders(store: TableStore) -> tuple[DataFrame, int]:
    """Rewrite the order table, deduplicating on all 14 order columns.

    Rows that share a ``uuid`` but differ in any order column are all kept. Each deduplicated row
    retains the source metadata of its earliest occurrence.

    Returns:
        The remaining rows with their original number of ``copies``, and the number of rows removed.
    """
    source_metadata = F.struct(
        *SOURCE_ORDER, *(name for name in SOURCE_COLUMNS if name not in SOURCE_ORDER)
    )

    def apply(transaction: Transaction) -> int:
        duplicate_metrics = Observation()
        deduplicated_df = (
            transaction.read_stored(TARGET_SALES)
            .groupBy(*ORDER_COLUMNS)
            .agg(F.count("*").alias("copies"), F.min(source_metadata).alias("source"))
            .select("*", "source.*")
            .observe(duplicate_metrics, sum_or_zero(F.col("copies") - 1).alias("rows"))
        )
        transaction.replace(_COMPACTED_ORDERS, deduplicated_df)
        return duplicate_metrics.get.get("rows", 0)

    removed_count = store.commit(apply)
    log.info("Removed %d repeated rows from %s", removed_count, TARGET_SALES.name)
    return store.read(_COMPACTED_ORDERS), removed_count


def table_inventory(warehouse: Warehouse) -> DataFrame:
    """Return ``table_name``, ``column_names`` and ``row_count`` for each sales table in the catalog, sorted by name."""

    def describe_table(name: str) -> DataFrame:
        df = warehouse.spark.table(f"{warehouse.database}.{name}")
        column_names = F.lit(",".join(df.columns)).alias("column_names")
        return _summarise_table(name, df, column_names, F.count("*").alias("row_count"))

    return _union_summaries(map(describe_table, warehouse.sales_tables())).orderBy(
        "table_name"
    )


def compute_table_stats(store: TableStore) -> DataFrame:
    """Compute ``row_count``, ``null_key_rows`` and ``total_revenue`` for each of the six warehouse tables.

    Rows with a null key are the ones that would be duplicated if an upsert were applied twice.
    """

    def compute_stats(table: Table) -> DataFrame:
        has_null_key = reduce(operator.or_, map(F.isnull, table.keys))
        return _summarise_table(
            table.name,
            store.read(table),
            F.count("*").alias("row_count"),
            F.count_if(has_null_key).alias("null_key_rows"),
            money_sum("total_revenue").alias("total_revenue"),
        )

    return _union_summaries(map(compute_stats, WAREHOUSE_TABLES))


def check_row_counts(
    store: TableStore, expected: Mapping[Table, int] = SAMPLE_ROW_COUNTS
) -> DataFrame:
    """Compare ``actual_rows`` with ``expected_rows`` per table. A mismatch sets ``ok`` to false and does not raise."""

    def count_rows(table: Table) -> DataFrame:
        expected_rows = F.lit(expected[table]).cast("bigint").alias("expected_rows")
        return _summarise_table(
            table.name,
            store.read(table),
            F.count("*").alias("actual_rows"),
            expected_rows,
        )

    return _union_summaries(map(count_rows, expected)).withColumn(
        "ok", F.col("actual_rows") == F.col("expected_rows")
    )


def _summarise_table(table_name: str, df: DataFrame, *aggregates: Column) -> DataFrame:
    return df.agg(F.lit(table_name).alias("table_name"), *aggregates)


def _union_summaries(summaries: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, summaries)
