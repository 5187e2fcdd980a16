"""Shipping reports. Orders are pre-aggregated by day, so window partition size is bounded by the number of days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_to_ship, parse_date, with_order_day
from tallyhouse.functions.numbers import as_money, ceil_div, ratio, sum_or_zero


def lead_times(orders: DataFrame) -> DataFrame:
    """Compute the mean, exact median, exact 95th percentile and maximum days to ship, by region and priority.

    ``order_count`` counts all rows; ``measured_count`` counts those with both dates known and in chronological order.
    """
    keys = ("region", "order_priority")
    days = F.col("days")
    measured_count = F.when(days.isNotNull(), F.col("count"))
    window = Window.partitionBy(*keys)
    histogram = (
        orders.groupBy(*keys, days_to_ship().alias("days"))
        .count()
        .withColumns(
            {
                "position": F.sum(measured_count).over(window.orderBy(days)),
                "size": F.sum(measured_count).over(window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("position") >= ceil_div(F.col("size") * percent, 100), days)
        )

    return histogram.groupBy(*keys).agg(
        F.sum("count").alias("order_count"),
        sum_or_zero(measured_count).alias("measured_count"),
        ratio(F.sum(days * measured_count), F.sum(measured_count)).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        F.max(days).alias("max_days"),
    )


def open_backlog(orders: DataFrame) -> DataFrame:
    """Return the end-of-day backlog for each region and ``backlog_day`` with ``opened`` or ``shipped`` orders.

    Orders with an unknown ship date stay open indefinitely. Orders shipped before their order date are excluded.
    """

    def build_event(date_column: str, delta: int) -> Column:
        return F.struct(
            F.col(date_column).alias("backlog_day"), F.lit(delta).alias("change")
        )

    open_event = build_event("order_day", 1)
    change = F.col("change")
    events = F.when(F.col("ship_day").isNull(), F.array(open_event)).when(
        F.col("ship_day") >= F.col("order_day"),
        F.array(open_event, build_event("ship_day", -1)),
    )
    daily_changes = (
        with_order_day(orders)
        .withColumn("ship_day", parse_date("ship_date"))
        .select("region", "total_revenue", F.inline(events))
        .groupBy("region", "backlog_day")
        .agg(
            F.count_if(change > 0).alias("opened"),
            F.count_if(change < 0).alias("shipped"),
            sum_or_zero(F.col("total_revenue") * change).alias("revenue_change"),
        )
    )
    cumulative_window = Window.partitionBy("region").orderBy("backlog_day")
    return daily_changes.withColumns(
        {
            "open_orders": F.sum(F.col("opened") - F.col("shipped")).over(
                cumulative_window
            ),
            "open_revenue": as_money(F.sum("revenue_change").over(cumulative_window)),
        }
    ).drop("revenue_change")
