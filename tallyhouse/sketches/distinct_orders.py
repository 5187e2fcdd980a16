"""Approximate distinct order counts from HyperLogLog sketches, updated incrementally with each load.

The rollups count rows, and an order can have multiple rows. Exact distinct counts are not additive across
groups or loads, but sketches can be merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.totals import ROLLUP_KEYS, aggregate_all_levels
from tallyhouse.schema import Table
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore, Transaction

# 2^14 registers: at most 16 KB per group, and a standard error of 0.8%.
_REGISTER_BITS = 14
_GROUP_KEYS = ("rollup_name", *ROLLUP_KEYS)

ORDER_SKETCHES = Table(
    "order_sketches",
    dict.fromkeys(_GROUP_KEYS, "string") | {"row_count": "bigint", "sketch": "binary"},
)


def add_to_order_sketches(
    store: TableStore, orders: DataFrame, run_id: str | None = None
) -> None:
    """Merge typed ``orders`` into the stored sketches for each rollup group and the grand total."""
    sketch = F.hll_sketch_agg("uuid", _REGISTER_BITS).alias("sketch")
    base_sketches = materialize(
        orders.groupBy(*ROLLUP_KEYS).agg(F.count("*").alias("row_count"), sketch)
    )
    batch_sketches = aggregate_all_levels(
        lambda keys: base_sketches.groupBy(*keys).agg(*_sketch_merge_aggregates())
    )

    def merge_sketches(transaction: Transaction) -> None:
        all_sketches = transaction.read(ORDER_SKETCHES).unionByName(batch_sketches)
        transaction.replace(
            ORDER_SKETCHES,
            all_sketches.groupBy(*_GROUP_KEYS).agg(*_sketch_merge_aggregates()),
        )

    store.commit(merge_sketches, run_id and f"{run_id}/order_sketches")


def estimate_distinct_orders(store: TableStore) -> DataFrame:
    """Return the exact ``row_count`` and approximate ``distinct_orders`` count for each group."""
    estimate = F.zeroifnull(F.hll_sketch_estimate("sketch")).alias("distinct_orders")
    return store.read(ORDER_SKETCHES).select(*_GROUP_KEYS, "row_count", estimate)


def _sketch_merge_aggregates() -> list[Column]:
    # With no input, hll_union_agg returns an empty sketch at Spark's default precision, degrading all later merges.
    merged_sketch = F.when(F.count("sketch") > 0, F.hll_union_agg("sketch"))
    return [sum_or_zero("row_count").alias("row_count"), merged_sketch.alias("sketch")]
