"""Predict an order's item type from its unit price and cost.

Each item type has a characteristic price level and markup. The model stores the most frequent item type
in each price and markup bin, and falls back to coarser bins where training data is sparse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import ratio
from tallyhouse.models.lookup import (
    explode_term_cells,
    load_model,
    log_bin,
    model_table,
    get_global_value,
    save_model,
    with_fitted_values,
)
from tallyhouse.sources.store import TableStore

ITEM_TYPE_MODEL = model_table("item_type_model", "string")

# In fallback order, from most to least predictive.
_TERMS = {
    "by_markup_and_price": ["markup_band", "price_band"],
    "by_rough_markup_and_price": ["wide_markup_band", "wide_price_band"],
    "by_price": ["price_band"],
    "by_markup": ["markup_band"],
    "by_cost": ["cost_band"],
}
_MODE_TERM = "commonest"
_MIN_VOTES = 2


def fit_item_types(store: TableStore, orders: DataFrame) -> None:
    """Fit the model on the ``orders`` with a non-null item type and save it."""
    features = _binned_features()
    counts = (
        orders.dropna(subset="item_type")
        .withColumns(features)
        .groupBy(*features, "item_type")
        .count()
    )
    votes = (
        explode_term_cells(counts, {**_TERMS, _MODE_TERM: []}, "item_type", "count")
        .groupBy("term", "cell", "item_type")
        .agg(F.sum("count").alias("votes"))
        .filter((F.col("votes") >= _MIN_VOTES) | (F.col("term") == _MODE_TERM))
    )
    top_item_type = F.min(F.struct(-F.col("votes"), "item_type"))["item_type"]
    save_model(
        store,
        ITEM_TYPE_MODEL,
        votes.groupBy("term", "cell").agg(top_item_type.alias("value")),
    )


def predict_item_types(store: TableStore, orders: DataFrame) -> DataFrame:
    """Add ``predicted_item_type``, which is always a label seen in training. ``item_type`` is unchanged."""
    model = load_model(store, ITEM_TYPE_MODEL)
    features = _binned_features()
    prediction = F.coalesce(*_TERMS, get_global_value(model, _MODE_TERM))
    with_candidates = with_fitted_values(orders.withColumns(features), model, _TERMS)
    return with_candidates.withColumn("predicted_item_type", prediction).drop(
        *features, *_TERMS
    )


def _binned_features() -> dict[str, Column]:
    """Return log-binned markup, price and cost. A null unit price or cost is derived from the order total."""
    price = F.coalesce("unit_price", ratio(F.col("total_revenue"), F.col("units_sold")))
    cost = F.coalesce("unit_cost", ratio(F.col("total_cost"), F.col("units_sold")))
    markup = ratio(price, cost)
    return {
        "markup_band": log_bin(markup, 0.01),
        "wide_markup_band": log_bin(markup, 0.08),
        "price_band": log_bin(price, 0.125),
        "wide_price_band": log_bin(price, 0.5),
        "cost_band": log_bin(cost, 0.125),
    }
