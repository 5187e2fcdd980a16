"""Revenue and profit reports.

Each report aggregates the orders before applying window functions, so a window partition holds
one row per day, month or item type, regardless of how many orders a region or country has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_number, with_order_day
from tallyhouse.functions.numbers import as_money, ceil_div, floor_div, money_sum, ratio
from tallyhouse.operators.ordering import value_positions
from tallyhouse.operators.totals import (
    subtotal_aggregates,
    cast_money_totals,
    aggregate_subtotals,
    aggregate_totals,
)
from tallyhouse.schema import MEASURE_COLUMNS

CUBE_DIMENSIONS = ("region", "item_type", "sales_channel", "order_priority")
TOP_ITEMS = 3
TRAILING_DAYS = 28
DECILES = 10


def order_cube(orders: DataFrame) -> DataFrame:
    """Compute the rollup measures for all 16 grouping sets of region, item type, sales channel and priority.

    ``grouping_mask`` has a bit set for each rolled-up dimension (8, 4, 2 and 1 respectively), which distinguishes
    subtotals from null values. The cube runs on totals pre-aggregated at the finest grain, not on order rows.
    """
    cube = aggregate_subtotals(orders, CUBE_DIMENSIONS).cube(*CUBE_DIMENSIONS)
    totals = cube.agg(
        F.grouping_id().cast("int").alias("grouping_mask"), *subtotal_aggregates()
    )
    return cast_money_totals(totals).select(
        "grouping_mask", *CUBE_DIMENSIONS, *MEASURE_COLUMNS
    )


def monthly_region_trend(orders: DataFrame) -> DataFrame:
    """Compute the rollup measures by region and ``order_month``, with prior-period revenue for comparison.

    Adds ``previous_month_revenue`` and ``previous_year_revenue``, which are null if that calendar month
    had no orders, and ``year_to_date_revenue``. Orders with an unknown date are excluded.
    """
    dated_orders = with_order_day(orders).withColumn(
        "order_month", F.trunc("order_day", "month")
    )
    month_window = Window.partitionBy("region").orderBy(
        month_number(F.col("order_month"))
    )
    ytd_window = Window.partitionBy("region", F.year("order_month")).orderBy(
        "order_month"
    )

    def lag_revenue(months: int) -> Column:
        return F.first("total_revenue").over(
            month_window.rangeBetween(-months, -months)
        )

    return aggregate_totals(dated_orders, ["region", "order_month"]).withColumns(
        {
            "previous_month_revenue": lag_revenue(1),
            "previous_year_revenue": lag_revenue(12),
            "year_to_date_revenue": as_money(F.sum("total_revenue").over(ytd_window)),
        }
    )


def top_items_per_country(orders: DataFrame, count: int = TOP_ITEMS) -> DataFrame:
    """Return the ``count`` most profitable item types per country, with ``profit_rank`` and ``margin``.

    Ties are broken by item type in code point order, nulls last. Item types with null total profit are excluded.
    """
    rank_window = Window.partitionBy("country").orderBy(
        F.desc("total_profit"), F.asc_nulls_last("item_type")
    )
    return (
        aggregate_totals(orders, ["country", "item_type"])
        .dropna(subset="total_profit")
        .withColumn("profit_rank", F.row_number().over(rank_window))
        .filter(F.col("profit_rank") <= count)
        .select("country", "profit_rank", "item_type", "total_profit", "total_revenue")
        .withColumn("margin", ratio(F.col("total_profit"), F.col("total_revenue")))
    )


def rolling_country_revenue(orders: DataFrame) -> DataFrame:
    """Return order count and revenue by country and ``order_day``, plus totals for the 28 calendar days ending that day."""
    rolling_window = (
        Window.partitionBy("country")
        .orderBy(F.unix_date("order_day"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    return aggregate_totals(with_order_day(orders), ["country", "order_day"]).select(
        "country",
        "order_day",
        "order_count",
        "total_revenue",
        F.sum("order_count").over(rolling_window).alias("orders_28d"),
        as_money(F.sum("total_revenue").over(rolling_window)).alias("revenue_28d"),
    )


def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Aggregate each region's orders into exact revenue deciles, highest first, with their ``cumulative_share``.

    To avoid sorting individual orders, each distinct revenue value is assigned a range of positions within
    its region, and that range is split across the deciles it overlaps.
    """
    first_pos, last_pos, group_size, decile = (
        F.col(name)
        for name in ("first_position", "last_position", "group_rows", "decile")
    )
    negated_revenues = orders.dropna(subset="total_revenue").select(
        "region", (-F.col("total_revenue")).alias("negated")
    )

    def get_decile(position: Column) -> Column:
        return (floor_div((position - 1) * DECILES, group_size) + 1).cast("int")

    def get_decile_end(decile_number: Column) -> Column:
        return ceil_div(group_size * decile_number, DECILES)

    revenue = -F.col("negated")
    overlap = F.least(last_pos, get_decile_end(decile)) - F.greatest(
        first_pos - 1, get_decile_end(decile - 1)
    )
    deciles = (
        value_positions(negated_revenues, ["region"], "negated")
        .withColumn(
            "decile", F.explode(F.sequence(get_decile(first_pos), get_decile(last_pos)))
        )
        .filter(overlap > 0)
        .groupBy("region", "decile")
        .agg(
            F.sum(overlap).alias("order_count"),
            F.min(revenue).alias("min_revenue"),
            F.max(revenue).alias("max_revenue"),
            money_sum(revenue * overlap).alias("total_revenue"),
        )
    )
    window = Window.partitionBy("region")
    revenue_sum = F.sum("total_revenue")
    return deciles.withColumn(
        "cumulative_share",
        ratio(revenue_sum.over(window.orderBy(decile)), revenue_sum.over(window)),
    )


def price_volume_bridge(orders: DataFrame) -> DataFrame:
    """Decompose the year-over-year revenue change per country and item type into volume and price effects.

    ``volume_effect`` is the change in units times the previous year's average price; ``price_effect`` is the
    remainder. Both years must have positive units. The numerators are exact, so unchanged inputs give exactly 0.
    """
    yearly_totals = (
        with_order_day(orders.dropna(subset=["units_sold", "total_revenue"]))
        .groupBy("country", "item_type", F.year("order_day").alias("order_year"))
        .agg(
            F.sum("units_sold").alias("units"),
            money_sum("total_revenue").alias("revenue"),
        )
    )
    prev_year_window = (
        Window.partitionBy("country", "item_type")
        .orderBy("order_year")
        .rangeBetween(-1, -1)
    )
    units, revenue = F.col("units"), F.col("revenue")
    prev_units = F.col("previous_units")
    prev_revenue = F.col("previous_revenue")
    return (
        yearly_totals.select(
            "country",
            "item_type",
            "order_year",
            units,
            F.first(units).over(prev_year_window).alias("previous_units"),
            revenue,
            F.first(revenue).over(prev_year_window).alias("previous_revenue"),
        )
        .filter((units > 0) & (prev_units > 0))
        .withColumns(
            {
                "volume_effect": ratio((units - prev_units) * prev_revenue, prev_units),
                "price_effect": ratio(
                    revenue * prev_units - prev_revenue * units, prev_units
                ),
            }
        )
    )
