"""Entry points that run each report on an extract's order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.totals import aggregate_totals
from tallyhouse.reports import sales, shipping
from tallyhouse.schema import BY_COUNTRY_ITEM, BY_REGION
from tallyhouse.sources.extracts import WAREHOUSE_ORDERS, read_extract


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute totals by region, as the rollup job would stage them."""
    return aggregate_totals(
        read_extract(spark, data_dir, WAREHOUSE_ORDERS), BY_REGION.keys
    )


def country_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute totals by country and item type, as the rollup job would stage them."""
    return aggregate_totals(
        read_extract(spark, data_dir, WAREHOUSE_ORDERS), BY_COUNTRY_ITEM.keys
    )


def order_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all subtotals over region, item type, sales channel and priority."""
    return sales.order_cube(read_extract(spark, data_dir, WAREHOUSE_ORDERS))


def monthly_region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals by region with prior-month, prior-year and year-to-date revenue."""
    return sales.monthly_region_trend(read_extract(spark, data_dir, WAREHOUSE_ORDERS))


def top_items_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most profitable item types per country."""
    return sales.top_items_per_country(read_extract(spark, data_dir, WAREHOUSE_ORDERS))


def rolling_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts and revenue per country, with trailing 28-day totals."""
    return sales.rolling_country_revenue(
        read_extract(spark, data_dir, WAREHOUSE_ORDERS)
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's revenue by order value decile, highest first."""
    return sales.revenue_concentration(read_extract(spark, data_dir, WAREHOUSE_ORDERS))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose year-over-year revenue changes into volume and price effects."""
    return sales.price_volume_bridge(read_extract(spark, data_dir, WAREHOUSE_ORDERS))


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order-to-ship lead times in days, by region and priority."""
    return shipping.lead_times(read_extract(spark, data_dir, WAREHOUSE_ORDERS))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and revenue of unshipped orders per region over time."""
    return shipping.open_backlog(read_extract(spark, data_dir, WAREHOUSE_ORDERS))
