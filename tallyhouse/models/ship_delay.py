"""Predict how many days an order will take to ship.

The model is additive: a global mean, main effects for priority, region and sales channel, and a
three-way interaction. Each effect is fitted to the residuals of the previous terms and shrunk towards 0,
so rare values have little effect and unseen values have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_to_ship
from tallyhouse.functions.fields import normalize_name
from tallyhouse.functions.numbers import ratio
from tallyhouse.models.lookup import (
    Terms,
    cell_key,
    load_model,
    model_table,
    get_global_value,
    save_model,
    with_fitted_values,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore

SHIP_DELAY_MODEL = model_table("ship_delay_model", "double")
FACTORS = ("region", "sales_channel", "order_priority")

_MEAN_TERM = "mean_days"
# Each effect is fitted as if its cell had this many extra orders with zero residual.
_SHRINKAGE_ORDERS = 10


def fit_ship_delay(store: TableStore, orders: DataFrame) -> None:
    """Fit the model on the ``orders`` with a known shipping time and save it."""
    groups = materialize(
        orders.select(*FACTORS, days_to_ship().alias("days"))
        .groupBy(*FACTORS)
        .agg(F.count("days").alias("orders"), F.sum("days").alias("unexplained"))
        .filter(F.col("orders") > 0)
    )
    global_mean = groups.agg(ratio(F.sum("unexplained"), F.sum("orders"))).first()[0]

    terms = {_MEAN_TERM: [], **_terms()}
    for term, features in terms.items():
        cell_window = Window.partitionBy(*features)
        shrunk_mean = F.sum("unexplained").over(cell_window) / (
            F.sum("orders").over(cell_window) + _SHRINKAGE_ORDERS
        )
        groups = groups.withColumn(
            term, shrunk_mean if features else F.lit(global_mean).cast("double")
        )
        groups = groups.withColumn(
            "unexplained", F.col("unexplained") - F.col("orders") * F.col(term)
        )

    fitted_values = [
        F.struct(
            F.lit(term).alias("term"),
            cell_key(features).alias("cell"),
            F.col(term).alias("value"),
        )
        for term, features in terms.items()
    ]
    save_model(
        store,
        SHIP_DELAY_MODEL,
        groups.select(F.inline(F.array(*fitted_values))).distinct(),
    )


def predict_ship_delay(store: TableStore, orders: DataFrame) -> DataFrame:
    """Add ``predicted_days``, which is never null or negative, using the stored model."""
    model = load_model(store, SHIP_DELAY_MODEL)
    terms = _terms()
    days = sum(map(F.zeroifnull, terms), get_global_value(model, _MEAN_TERM))
    with_effects = with_fitted_values(orders, model, terms)
    return with_effects.withColumn("predicted_days", F.greatest(days, F.lit(0.0))).drop(
        *terms
    )


def _terms() -> Terms:
    return {
        "priority_effect": [normalize_name("order_priority")],
        "region_effect": [normalize_name("region")],
        "channel_effect": [normalize_name("sales_channel")],
        "combination_effect": FACTORS,
    }
