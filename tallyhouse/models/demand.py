"""Monthly demand forecasting and price elasticity estimation."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_number, with_order_day
from tallyhouse.functions.numbers import ratio, sum_or_zero
from tallyhouse.sources.scratch import materialize

# Exponential decay factor per month of history.
_MONTHLY_DECAY = 0.97
# Concentration of the seasonal kernel: at 6, adjacent months get just under half the weight.
_SEASON_SHARPNESS = 6.0
# Recent order count at which a series weights its own seasonality and its item type's equally.
_CREDIBLE_ORDERS = 5000
# Ridge penalty of the market model, in orders.
_SHRINKAGE_ORDERS = 100


def forecast_demand(orders: DataFrame, start: date, months: int = 3) -> DataFrame:
    """Forecast units by region and item type for ``months`` months, from the orders before month ``start``.

    Individual series are noisy, so the forecast is top-down. Trend and seasonality are fitted to the whole
    market, which is allocated to item types by seasonal share and then to regions by their historical share
    of the item type. High-volume series are weighted towards their own seasonal share.

    Returns ``region``, ``item_type``, ``forecast_month`` and ``forecast_units``, plus ``actual_units`` and
    ``last_year_units`` for evaluation. Only orders with a known date and positive units are used.
    """
    start_month = start.year * 12 + start.month - 1
    month = F.col("month")
    target = F.col("target")
    units = F.col("units")
    monthly = materialize(
        with_order_day(orders.filter(F.col("units_sold") > 0))
        .groupBy("region", "item_type", month_number(F.col("order_day")).alias("month"))
        .agg(F.sum("units_sold").alias("units"), F.count("*").alias("orders"))
    )
    # Valid dates span 1,800 months, which bounds the size of the collected market series and its weights.
    market_rows = (
        monthly.filter(month < start_month)
        .groupBy(month)
        .agg(F.sum(units), F.sum("orders"))
        .collect()
    )
    market_series = np.array(sorted(market_rows), float).reshape(-1, 3)
    weights = orders.sparkSession.createDataFrame(
        _month_weights(market_series, start_month, months)
    )

    recency = F.when(
        month < start_month, F.pow(F.lit(_MONTHLY_DECAY), start_month - month)
    )
    series = (
        monthly.withColumn(
            "target",
            F.explode(F.sequence(F.lit(start_month), F.lit(start_month + months - 1))),
        )
        .join(F.broadcast(weights), ["month", "target"], "left")
        .groupBy("region", "item_type", target)
        .agg(
            sum_or_zero(F.when(month == target, units)).alias("actual_units"),
            sum_or_zero(F.when(month == target - 12, units)).alias("last_year_units"),
            F.sum(units * F.col("weight")).alias("own"),
            F.sum(units * recency).alias("recent_units"),
            F.sum(F.col("orders") * recency).alias("recent_orders"),
        )
        .dropna(subset="own")
    )
    item_window = Window.partitionBy("item_type", target)
    pooled = (
        F.sum("own").over(item_window)
        * F.col("recent_units")
        / F.sum("recent_units").over(item_window)
    )
    credibility = F.col("recent_orders") / (F.col("recent_orders") + _CREDIBLE_ORDERS)
    return series.select(
        "region",
        "item_type",
        F.add_months(F.lit(start.replace(day=1)), target - start_month).alias(
            "forecast_month"
        ),
        "actual_units",
        "last_year_units",
        (credibility * F.col("own") + (1 - credibility) * pooled).alias(
            "forecast_units"
        ),
    )


def price_elasticity(orders: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(units) on ln(price) for each item type and sales channel.

    Returns ``order_count``, ``elasticity`` (the slope), ``intercept`` and ``r_squared``. Only orders with
    positive units and price are used, and groups need at least two distinct prices. If a group's units are
    constant, its elasticity is 0 and ``r_squared`` is null.
    """
    units = F.col("units_sold")
    price = F.col("unit_price")
    x, y = F.ln(price), F.ln(units)
    units_vary = F.min(units) < F.max(units)
    slope = F.when(units_vary, F.regr_slope(y, x)).otherwise(0.0)
    return (
        orders.filter((units > 0) & (price > 0))
        .groupBy("item_type", "sales_channel")
        .agg(
            F.count("*").alias("order_count"),
            slope.alias("elasticity"),
            (F.avg(y) - slope * F.avg(x)).alias("intercept"),
            F.when(units_vary, slope * ratio(F.covar_pop(y, x), F.var_pop(y))).alias(
                "r_squared"
            ),
            (F.min(price) < F.max(price)).alias("prices_vary"),
        )
        .filter("prices_vary")
        .drop("prices_vary")
    )


def _month_weights(
    market_series: np.ndarray, start_month: int, months: int
) -> pa.Table:
    """Compute the ``weight`` of each past ``month``'s units in the forecast for each ``target`` month.

    Recent months and months in the same season get the most weight. Weights are scaled so that applying
    them to ``market_series`` (rows of month, units and orders) reproduces the market-level forecast.
    """
    past_months, units, orders = market_series.T
    targets = np.arange(start_month, start_month + months)
    recency = _MONTHLY_DECAY ** (start_month - past_months)
    weights = recency * np.exp(
        _SEASON_SHARPNESS * np.cos((targets[:, None] - past_months) * np.pi / 6)
    )
    if len(past_months):
        weights *= (
            _forecast_market_units(past_months, units, orders * recency, targets)
            / (weights @ units)
        )[:, None]
    month_values = np.tile(past_months, months).astype(int)
    target_values = np.repeat(targets, len(past_months))
    return pa.table(
        {"month": month_values, "target": target_values, "weight": weights.ravel()}
    )


def _forecast_market_units(
    past_months: np.ndarray, units: np.ndarray, weights: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Forecast total units with a weighted ridge regression of ln(units) on time and month of year."""
    mean_month = np.average(past_months, weights=weights)
    level = np.average(np.log(units), weights=weights)

    def build_design_matrix(months: np.ndarray) -> np.ndarray:
        # Extrapolate the trend at most one year past the last month with orders.
        years = (np.minimum(months, past_months.max() + 12) - mean_month) / 12
        return np.column_stack([years, months[:, None] % 12 == np.arange(12)])

    design = build_design_matrix(past_months)
    weighted = design.T * weights
    coefs = np.linalg.solve(
        weighted @ design + _SHRINKAGE_ORDERS * np.eye(13),
        weighted @ (np.log(units) - level),
    )
    return np.exp(level + build_design_matrix(targets) @ coefs)
