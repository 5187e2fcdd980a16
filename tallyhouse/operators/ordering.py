"""Lag, lead, running sums and running minima within groups that may be too large for one task.

A window function sorts each group in a single task. :class:`BlockOrdering` produces the same
results by range-partitioning the rows into blocks: windows run within each block, and only the
boundary rows are brought together to propagate values between blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.skew import join_lookup
from tallyhouse.sources.scratch import HIGH_COMPRESSION_CODEC, materialize

# Maximum group size processed with a regular window.
MAX_WINDOW_ROWS = 100_000

BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class Ordering:
    """Window operations partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    The order of rows that tie on ``order`` is nondeterministic.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def with_previous(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the previous row's ``value`` (lag), or null for the first row of a group."""
        return self._with_neighbour(rows, name, value, -1)

    def with_next(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the next row's ``value`` (lead), or null for the last row of a group."""
        return self._with_neighbour(rows, name, value, 1)

    def with_running_sum(
        self, rows: DataFrame, name: str, value: Column, total: str | None = None
    ) -> DataFrame:
        """Add the running sum of a non-null ``value`` and, optionally, the group total as ``total``."""
        sum_cols = {name: F.sum(value).over(_cumulative_window(self._window()))}
        if total:
            sum_cols[total] = F.sum(value).over(Window.partitionBy(*self.keys))
        return rows.withColumns(sum_cols)

    def with_running_min(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running minimum of ``value``, which is null until the first non-null value."""
        return rows.withColumn(
            name, F.min(value).over(_cumulative_window(self._window()))
        )

    def _with_neighbour(
        self, rows: DataFrame, name: str, value: Column, step: int
    ) -> DataFrame:
        return rows.withColumn(name, F.lead(value, step).over(self._window()))

    def _window(self, *extra_keys: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)


class BlockOrdering(Ordering):
    """An :class:`Ordering` for groups of any size. Call :meth:`in_blocks` on the input first."""

    def in_blocks(self, rows: DataFrame) -> DataFrame:
        """Range-partition the rows and add a block ID. Each block is about the size of a shuffle partition."""
        return rows.repartitionByRange(*self.keys, *self.order).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        )

    def with_running_sum(
        self, rows: DataFrame, name: str, value: Column, total: str | None = None
    ) -> DataFrame:
        sum_cols = {name: F.col(name) + F.zeroifnull("_blocks.earlier")}
        if total:
            sum_cols[total] = F.col("_blocks.all")
        return (
            self._running(rows, name, value, F.sum)
            .withColumns(sum_cols)
            .drop("_blocks")
        )

    def with_running_min(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        running_min = F.least(name, "_blocks.earlier")
        return (
            self._running(rows, name, value, F.min)
            .withColumn(name, running_min)
            .drop("_blocks")
        )

    def _running(
        self,
        rows: DataFrame,
        name: str,
        value: Column,
        agg_func: Callable[[Column], Column],
    ) -> DataFrame:
        """Add the per-block running aggregate, and a ``_blocks`` struct aggregating ``earlier`` and ``all`` blocks."""
        is_last = F.col("_last")
        # The last row of each block supplies that block's aggregate and receives the cross-block aggregates.
        block_agg = agg_func(F.when(is_last, F.col(name)))
        boundary_window = self._meeting(is_last)
        cross_block_aggs = F.struct(
            block_agg.over(
                boundary_window.rowsBetween(Window.unboundedPreceding, -1)
            ).alias("earlier"),
            block_agg.over(_unbounded_window(boundary_window)).alias("all"),
        )
        return (
            rows.withColumns(
                {
                    name: agg_func(value).over(
                        _cumulative_window(self._window(BLOCK_COLUMN))
                    ),
                    "_last": self._at_edge(1),
                }
            )
            .withColumn("_blocks", F.when(is_last, cross_block_aggs))
            .withColumn(
                "_blocks",
                F.first("_blocks", ignorenulls=True).over(
                    Window.partitionBy(*self.keys, BLOCK_COLUMN)
                ),
            )
            .drop("_last")
        )

    def _with_neighbour(
        self, rows: DataFrame, name: str, value: Column, step: int
    ) -> DataFrame:
        offset_value = F.lead(value, step)
        flagged_df = rows.withColumns(
            {
                "_inside": offset_value.over(self._window(BLOCK_COLUMN)),
                "_asks": self._at_edge(step),
                "_tells": self._at_edge(-step),
            }
        )
        # A row whose neighbour is in another block (_asks) reads from that block's nearest boundary row (_tells).
        cross_block_value = offset_value.over(
            self._meeting(F.col("_asks") | F.col("_tells"))
        )
        resolved_value = F.when(F.col("_asks"), cross_block_value).otherwise(
            F.col("_inside")
        )
        return flagged_df.withColumn(name, resolved_value).drop(
            "_inside", "_asks", "_tells"
        )

    def _at_edge(self, step: int) -> Column:
        """Return a condition that is true when offset ``step`` falls outside the row's block."""
        return F.lead(BLOCK_COLUMN, step).over(self._window(BLOCK_COLUMN)).isNull()

    def _meeting(self, is_boundary: Column) -> WindowSpec:
        """Return a window that puts a group's boundary rows in one partition and partitions the rest by block."""
        return self._window(F.when(~is_boundary, F.col(BLOCK_COLUMN)))


def in_sequence(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[DataFrame, Ordering], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to ordered groups that are nearly all small, such as the deliveries of each order.

    Small groups use regular windows, which share one shuffle. Only groups with more than
    ``MAX_WINDOW_ROWS`` rows incur the cost of being split into blocks.
    """
    ordering = Ordering(keys, order_by)
    block_ordering = BlockOrdering(keys, order_by)
    observation = Observation()
    rows = materialize(
        rows.observe(observation, F.count("*").alias("rows")),
        compression=HIGH_COMPRESSION_CODEC,
    )
    if observation.get["rows"] <= MAX_WINDOW_ROWS:
        return transform(rows, ordering)
    large_keys_df = materialize(
        rows.groupBy(*keys)
        .count()
        .filter(F.col("count") > MAX_WINDOW_ROWS)
        .drop("count")
    )
    if large_keys_df.isEmpty():
        return transform(rows, ordering)
    small_df = join_lookup(rows, large_keys_df, keys, "left_anti", nulls_match=True)
    large_df = join_lookup(rows, large_keys_df, keys, "left_semi", nulls_match=True)
    return transform(small_df, ordering).unionByName(
        transform(block_ordering.in_blocks(large_df), block_ordering).drop(BLOCK_COLUMN)
    )


def value_positions(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the rank range of each distinct ``value`` within its group, for exact percentiles.

    Returns ``keys``, ``value``, the 1-based ``first_position`` and ``last_position`` of the rows
    with that value, and the group size as ``group_rows``.
    """
    ordering = BlockOrdering(keys, [value])
    counts_df = ordering.in_blocks(rows.groupBy(*keys, value).count())
    ranked_df = ordering.with_running_sum(
        counts_df, "last_position", F.col("count"), total="group_rows"
    )
    first_position = (F.col("last_position") - F.col("count") + 1).alias(
        "first_position"
    )
    return ranked_df.select(*keys, value, first_position, "last_position", "group_rows")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
