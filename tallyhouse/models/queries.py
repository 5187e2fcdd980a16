"""Queries that fit the models on an extract's earlier orders and apply them to the rest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_to_ship, parse_date, with_order_day
from tallyhouse.models import demand
from tallyhouse.models.anomalies import fit_ordinary_orders, rank_unusual_orders
from tallyhouse.models.item_types import fit_item_types, predict_item_types
from tallyhouse.models.segments import segment_countries
from tallyhouse.models.ship_delay import FACTORS, fit_ship_delay, predict_ship_delay
from tallyhouse.sources.extracts import (
    STAGED_ORDERS,
    WAREHOUSE_ORDERS,
    read_extract,
    create_scratch_store,
)

HOLDOUT_START = date(2024, 7, 1)
FORECAST_START = date(2024, 10, 1)


def ship_delay_model(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Train on orders before ``holdout_start`` and return predicted and actual days to ship for the holdout set."""
    store = create_scratch_store(spark)
    orders = with_order_day(read_extract(spark, data_dir, WAREHOUSE_ORDERS))
    is_holdout = F.col("order_day") >= holdout_start
    fit_ship_delay(store, orders.filter(~is_holdout))
    holdout = orders.filter(is_holdout).select(
        "uuid", *FACTORS, "order_day", days_to_ship().alias("actual_days")
    )
    return predict_ship_delay(store, holdout)


def item_type_imputation(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Train on labelled orders before ``holdout_start`` and predict the item type of all other orders."""
    store = create_scratch_store(spark)
    orders = read_extract(spark, data_dir, WAREHOUSE_ORDERS)
    is_training = F.col("item_type").isNotNull() & F.coalesce(
        parse_date("order_date") < holdout_start, F.lit(False)
    )
    fit_item_types(store, orders.filter(is_training))
    predictions = predict_item_types(store, orders.filter(~is_training))
    return predictions.select(
        "uuid", "country", "unit_price", "unit_cost", "item_type", "predicted_item_type"
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the staged orders by anomaly score, using the warehouse orders as the baseline."""
    store = create_scratch_store(spark)
    fit_ordinary_orders(store, read_extract(spark, data_dir, WAREHOUSE_ORDERS))
    return rank_unusual_orders(store, read_extract(spark, data_dir, STAGED_ORDERS))


def demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual units by region and item type for the quarter beginning at ``start``."""
    return demand.forecast_demand(
        read_extract(spark, data_dir, WAREHOUSE_ORDERS), start
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of order quantity by item type and sales channel."""
    return demand.price_elasticity(read_extract(spark, data_dir, WAREHOUSE_ORDERS))


def country_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries into four market segments by item type distribution."""
    return segment_countries(read_extract(spark, data_dir, WAREHOUSE_ORDERS))
