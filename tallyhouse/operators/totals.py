"""Aggregate the five rollup table measures by any grouping keys.

Sums ignore nulls and are null if all values are null. ``order_count`` counts rows, not distinct orders.
String keys are compared exactly, and null keys form their own group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import as_money, sum_or_zero
from tallyhouse.schema import MEASURE_COLUMNS, MONEY_TYPE, ROLLUPS

# Maps each summed measure to its source column in the orders.
SUMMED_FIELDS = {
    "total_revenue": "total_revenue",
    "total_cost": "total_cost",
    "total_profit": "total_profit",
    "total_units_sold": "units_sold",
}
ROLLUP_KEYS = tuple(key for rollup in ROLLUPS for key in rollup.keys)
GRAND_TOTAL = "total"


def aggregate_totals(orders_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the order measures by ``keys`` and cast them to the rollup table types."""
    return cast_money_totals(aggregate_subtotals(orders_df, keys))


def aggregate_subtotals(orders_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the measures by ``keys``, keeping the widened sum types so they can be rolled up further."""
    sums = [F.sum(source).alias(measure) for measure, source in SUMMED_FIELDS.items()]
    return orders_df.groupBy(*keys).agg(*sums, F.count("*").alias("order_count"))


def roll_up_subtotals(subtotals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up finer-grained subtotals into totals by ``keys``."""
    return cast_money_totals(subtotals_df.groupBy(*keys).agg(*subtotal_aggregates()))


def subtotal_aggregates() -> list[Column]:
    """Return the aggregate expressions that sum subtotal rows."""
    sums = [F.sum(measure).alias(measure) for measure in SUMMED_FIELDS]
    return [*sums, sum_or_zero("order_count").alias("order_count")]


def cast_money_totals(subtotals_df: DataFrame) -> DataFrame:
    """Cast monetary sums to their table type. Overflow fails the job."""
    money_cols = [
        measure
        for measure, sql_type in MEASURE_COLUMNS.items()
        if sql_type == MONEY_TYPE
    ]
    return subtotals_df.withColumns(
        {measure: as_money(F.col(measure)) for measure in money_cols}
    )


def union_rollups(rollups: Mapping[str, DataFrame]) -> DataFrame:
    """Union rollups into one DataFrame: ``rollup_name``, every key column (null if unused), then the other columns."""

    def align_schema(name: str, df: DataFrame) -> DataFrame:
        key_cols = [
            (F.col(key) if key in df.columns else F.lit(None)).cast("string").alias(key)
            for key in ROLLUP_KEYS
        ]
        return df.select(
            F.lit(name).alias("rollup_name"), *key_cols, *df.drop(*ROLLUP_KEYS).columns
        )

    return reduce(
        DataFrame.unionByName, (align_schema(name, df) for name, df in rollups.items())
    )


def aggregate_all_levels(summarise: Callable[[Sequence[str]], DataFrame]) -> DataFrame:
    """Union the results of ``summarise(keys)`` for each rollup's keys and, with no keys, for the grand total."""
    return union_rollups(
        {rollup.name: summarise(rollup.keys) for rollup in ROLLUPS}
        | {GRAND_TOTAL: summarise(())}
    )
