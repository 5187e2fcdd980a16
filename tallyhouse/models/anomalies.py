"""Anomaly scoring for a batch of orders, using the warehouse orders as the baseline.

The model counts how often each value of a field occurs *conditional on another field*: price given item
type, region given country, shipping time given priority. A value's surprisal is the log ratio of the
most frequent value's count to its own count in the same context. An order's score is the sum of its
surprisals, and the largest one is reported as the main reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.fields import normalize_name
from tallyhouse.functions.numbers import ratio
from tallyhouse.models.lookup import (
    cell_key,
    explode_term_cells,
    load_model,
    log_bin,
    model_table,
    save_model,
    with_fitted_values,
)
from tallyhouse.operators.ordering import value_positions
from tallyhouse.operators.skew import join_lookup
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore

ANOMALY_MODEL = model_table("order_anomaly_model", "double")

# Features per term: the conditioning feature, if any, followed by the feature being scored.
_TERMS = {
    "rare_item_type": ["item_name"],
    "rare_channel_and_priority": ["channel_and_priority"],
    "region_for_country": ["country_name", "region_name"],
    "price_for_item_type": ["item_name", "price_band"],
    "markup_for_item_type": ["item_name", "markup_band"],
    "quantity_for_item_type": ["item_name", "quantity_band"],
    "shipping_time_for_priority": ["priority_name", "shipping_band"],
    "totals_do_not_add_up": ["sums_that_hold"],
}
# Count assumed for values not seen in training.
_UNSEEN_PSEUDOCOUNT = 0.5


def fit_ordinary_orders(store: TableStore, orders: DataFrame) -> None:
    """Fit the anomaly model on the baseline ``orders`` and save it."""
    counts = materialize(
        explode_term_cells(orders.withColumns(_features()), _TERMS)
        .groupBy("term", "cell")
        .count()
        .withColumn("context", F.slice("cell", 1, F.size("cell") - 1))
    )
    contexts = counts.groupBy("term", "context").agg(
        F.max("count").alias("commonest"), F.sum("count").alias("orders")
    )
    seen_scores = join_lookup(counts, contexts, ["term", "context"]).select(
        "term", "cell", F.ln(F.col("commonest") / F.col("count")).alias("value")
    )
    # Each term's empty cell stores the surprisal for unseen values, averaged over contexts weighted by order count.
    fallback = F.sum(
        F.ln(F.col("commonest") / _UNSEEN_PSEUDOCOUNT) * F.col("orders")
    ) / F.sum("orders")
    unseen_scores = contexts.groupBy("term").agg(
        cell_key([]).alias("cell"), fallback.alias("value")
    )
    save_model(store, ANOMALY_MODEL, seen_scores.unionByName(unseen_scores))


def rank_unusual_orders(store: TableStore, batch: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, ``main_reason`` and ``review_rank`` to every row of ``batch``.

    Rank 1 is the most anomalous row; tied scores share a rank.
    """
    model = load_model(store, ANOMALY_MODEL)
    unseen_scores = dict(
        model.filter(F.size("cell") == 0).select("term", "value").collect()
    )
    surprisals = {term: F.coalesce(term, F.lit(unseen_scores[term])) for term in _TERMS}
    reasons = [
        F.struct(value.alias("surprise"), F.lit(term).alias("term"))
        for term, value in surprisals.items()
    ]
    score = F.round(sum(surprisals.values()), 6)
    scored = materialize(
        with_fitted_values(batch.withColumns(_features()), model, _TERMS).select(
            *batch.columns,
            score.alias("anomaly_score"),
            F.when(score > 0, F.greatest(*reasons)["term"]).alias("main_reason"),
        )
    ).withColumn("negated", -F.col("anomaly_score"))
    ranks = value_positions(scored, [], "negated").select(
        "negated", F.col("first_position").alias("review_rank")
    )
    return join_lookup(scored, ranks, ["negated"]).drop("negated")


def _features() -> dict[str, Column]:
    units, price, cost, revenue = map(
        F.col, ("units_sold", "unit_price", "unit_cost", "total_revenue")
    )
    return {
        "item_name": normalize_name("item_type"),
        "country_name": normalize_name("country"),
        "region_name": normalize_name("region"),
        "priority_name": normalize_name("order_priority"),
        "channel_and_priority": F.array(
            normalize_name("sales_channel"), normalize_name("order_priority")
        ),
        "price_band": log_bin(price, 0.25),
        "markup_band": log_bin(ratio(price, cost), 0.2),
        "quantity_band": F.floor(F.asinh(units)),
        "shipping_band": F.floor(
            F.datediff(parse_date("ship_date"), parse_date("order_date")) / 5
        ),
        "sums_that_hold": F.array(
            revenue == units * price,
            F.col("total_cost") == units * cost,
            F.col("total_profit") == revenue - F.col("total_cost"),
        ),
    }
