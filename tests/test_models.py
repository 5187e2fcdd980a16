"""Tests that evaluate the models against simple baselines on held-out orders."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date
from statistics import fmean

import numpy as np
import pytest

from tallyhouse.functions.dates import parse_date
from tallyhouse.models import queries
from tallyhouse.models.anomalies import fit_ordinary_orders, rank_unusual_orders
from tallyhouse.models.demand import forecast_demand, price_elasticity
from tallyhouse.models.item_types import fit_item_types
from tallyhouse.models.lookup import EmptyTrainingSetError
from tallyhouse.models.segments import segment_countries
from tallyhouse.models.ship_delay import fit_ship_delay, predict_ship_delay
from tallyhouse.sources.extracts import STAGED_ORDERS, WAREHOUSE_ORDERS, read_extract
from tallyhouse.sources.store import TableStore
from tests.building import row_multiset, orders
from tests.comparing import sql_rows

RECENT_ORDERS_WITH_GROUP_MEANS = """-- uses: dated_orders
SELECT uuid, region, sales_channel, order_priority, order_day, days,
       coalesce(avg(taught) OVER (PARTITION BY region, sales_channel, order_priority), avg(taught) OVER ())
FROM (SELECT *, CASE WHEN ship_day >= order_day THEN ship_day - order_day END AS days,
             CASE WHEN order_day < DATE '2024-07-01' THEN days END AS taught
      FROM dated_orders)
QUALIFY order_day >= DATE '2024-07-01'"""

TRAINING_ROW_PREDICATE = (
    "coalesce(item_type NOT NULL AND order_day < DATE '2024-07-01', false)"
)


def test_ship_delay_is_predicted_for_every_recent_order(spark, any_extract):
    predictions = queries.ship_delay_model(spark, any_extract).collect()
    expected = sql_rows(any_extract, RECENT_ORDERS_WITH_GROUP_MEANS)
    assert Counter(row[:-1] for row in predictions) == Counter(
        row[:-1] for row in expected
    )
    assert all(0 <= row.predicted_days < math.inf for row in predictions)


def test_ship_delay_model_beats_group_mean_baseline(spark, small_extract):
    def compute_mae(rows):
        return fmean(
            abs(actual - predicted)
            for *_, actual, predicted in rows
            if actual is not None
        )

    baseline_rows = sql_rows(small_extract, RECENT_ORDERS_WITH_GROUP_MEANS)
    assert compute_mae(
        queries.ship_delay_model(spark, small_extract).collect()
    ) <= compute_mae(baseline_rows)


def test_persisted_model_scores_unseen_categories(spark, store):
    fit_ship_delay(
        store,
        orders(
            spark,
            *(
                {"order_date": "1/1/2024", "ship_date": f"1/{day}/2024"}
                for day in (3, 7)
            ),
        ),
    )
    unseen_df = orders(
        spark, {"region": "Moon", "sales_channel": "Post", "order_priority": "?"}
    )
    assert (
        predict_ship_delay(TableStore(spark, store.root), unseen_df)
        .first()
        .predicted_days
        == 4
    )


@pytest.mark.parametrize("fit", [fit_ship_delay, fit_item_types])
def test_fit_raises_on_empty_training_set(spark, store, fit):
    with pytest.raises(EmptyTrainingSetError):
        fit(store, orders(spark, (1, "Velkia")))


def test_imputation_predicts_known_item_type_for_every_non_training_order(
    spark, any_extract
):
    predictions = queries.item_type_imputation(spark, any_extract).collect()
    columns = "uuid, country, unit_price, unit_cost, item_type"
    rows = sql_rows(
        any_extract,
        f"-- uses: dated_orders\nSELECT {columns}, {TRAINING_ROW_PREDICATE} FROM dated_orders",
    )
    assert Counter(row[:-1] for row in predictions) == Counter(
        row[:-1] for row in rows if not row[-1]
    )
    assert {row.predicted_item_type for row in predictions} <= {
        item_type for *_, item_type, is_training in rows if is_training
    }


def test_item_type_model_beats_nearest_median_price_baseline(spark, small_extract):
    median_prices = sql_rows(
        small_extract,
        f"""-- uses: dated_orders
        SELECT item_type, quantile_disc(unit_price, 0.5) FROM dated_orders WHERE {TRAINING_ROW_PREDICATE}
        GROUP BY item_type QUALIFY count(*) >= 0.01 * sum(count(*)) OVER ()""",
    )
    labelled_rows = (
        queries.item_type_imputation(spark, small_extract)
        .dropna(subset=["item_type", "unit_price"])
        .collect()
    )

    def predict_baseline(row):
        return min(
            (abs(row.unit_price - price), item_type)
            for item_type, price in median_prices
        )[1]

    baseline_accuracy = fmean(
        predict_baseline(row) == row.item_type for row in labelled_rows
    )
    assert fmean(
        row.predicted_item_type == row.item_type for row in labelled_rows
    ) >= max(baseline_accuracy, 0.9)


def test_forecast_covers_three_months_per_series(spark, any_extract):
    expected = sql_rows(
        any_extract,
        """-- uses: dated_orders
        SELECT region, item_type, make_date(2024, target, 1),
               coalesce(sum(units_sold) FILTER (date_trunc('month', order_day) = make_date(2024, target, 1)), 0),
               coalesce(sum(units_sold) FILTER (date_trunc('month', order_day) = make_date(2023, target, 1)), 0)
        FROM (SELECT *, unnest([10, 11, 12]) AS target FROM dated_orders WHERE units_sold > 0)
        GROUP BY region, item_type, target HAVING min(order_day) < DATE '2024-10-01'""",
    )
    forecasts = queries.demand_forecast(spark, any_extract).collect()
    assert Counter(row[:-1] for row in forecasts) == Counter(expected)
    assert all(0 <= row.forecast_units < math.inf for row in forecasts)


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, small_extract
):
    forecasts = queries.demand_forecast(spark, small_extract).collect()
    total_abs_error = sum(
        abs(row.forecast_units - row.actual_units) for row in forecasts
    )
    assert total_abs_error < 0.9 * sum(
        abs(row.last_year_units - row.actual_units) for row in forecasts
    )

    training_df = read_extract(spark, small_extract, WAREHOUSE_ORDERS).where(
        parse_date("order_date") < queries.FORECAST_START
    )
    training_only_forecasts = {
        row[:3]: row.forecast_units
        for row in forecast_demand(training_df, queries.FORECAST_START).collect()
    }
    assert training_only_forecasts == pytest.approx(
        {row[:3]: row.forecast_units for row in forecasts}
    )


def test_forecast_is_empty_without_history(spark):
    assert forecast_demand(
        orders(spark, {"order_date": "1/1/2025", "units_sold": 1}), date(2024, 10, 1)
    ).isEmpty()


def test_price_elasticity_handles_exact_fit_and_degenerate_groups(spark):
    sales = {
        "halving": [(1, 8), (2, 4), (4, 2)],
        "steady": [(1, 5), (3, 5)],
        "one price": [(2, 1), (2, 9), (0, 3)],
    }
    columns = ("item_type", "unit_price", "units_sold")
    orders_df = orders(
        spark,
        *(
            dict(zip(columns, (item_type, *sale)))
            for item_type in sales
            for sale in sales[item_type]
        ),
    )
    assert {
        row.item_type: row[3:] for row in price_elasticity(orders_df).collect()
    } == {
        "halving": pytest.approx((-1, math.log(8), 1)),
        "steady": pytest.approx((0, math.log(5), None)),
    }


def test_segmentation_assigns_countries_to_nearest_centroid(spark, any_extract):
    segments = (
        queries.country_segments(spark, any_extract)
        .toPandas()
        .set_index("country")
        .sort_index()
    )
    country_items = (
        read_extract(spark, any_extract, WAREHOUSE_ORDERS)
        .select("country", "item_type")
        .toPandas()
    )
    country_counts = (
        country_items.groupby(["country", "item_type"]).size().unstack(fill_value=0)
    )
    segment_counts = country_counts.groupby(segments.segment).sum()
    country_shares, centroids = (
        counts.div(counts.sum(axis=1), axis=0).to_numpy()
        for counts in (country_counts, segment_counts)
    )
    distances = ((country_shares[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(country_counts)),
        segment_counts.index.get_indexer(segments.segment),
    ]

    assert segments.order_count.to_dict() == country_counts.sum(axis=1).to_dict()
    assert [min(members.index) for _, members in segments.groupby("segment")] == list(
        segment_counts.index
    ) and len(segment_counts) == 4
    assert segments.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.001


def test_segmentation_converges_within_spark_job_budget(spark, small_extract):
    spark.sparkContext.setJobGroup("segments", "counted by a test")
    queries.country_segments(spark, small_extract).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("segments")) <= 25


def test_segment_count_is_capped_by_distinct_item_distributions(spark):
    orders_df = orders(
        spark,
        (1, "a", "Tea"),
        (2, "b", "Tea"),
        (3, "b", "Tea"),
        (4, "c", "Nuts"),
        (5, "d", None),
    )
    assert row_multiset(segment_countries(orders_df)) == Counter(
        [("a", 1, "a", 0), ("b", 2, "a", 0), ("c", 1, "c", 0)]
    )


def test_every_staged_order_is_ranked_by_anomaly_score(spark, any_extract):
    stage_df = read_extract(spark, any_extract, STAGED_ORDERS)
    ranked_df = queries.order_anomaly_scores(spark, any_extract)
    assert row_multiset(ranked_df, *stage_df.columns) == row_multiset(stage_df)
    ranks = sorted(ranked_df.select("review_rank", "anomaly_score").collect())
    scores = sorted((score for _, score in ranks), reverse=True)
    assert all(
        rank == scores.index(score) + 1 and 0 <= score < math.inf
        for rank, score in ranks
    )


def test_anomalous_combinations_of_common_values_rank_first(spark, store):
    tea = {"country": "Velkia", "region": "North", "item_type": "Tea", "unit_price": 5}
    lamp = {
        "country": "Ornbia",
        "region": "South",
        "item_type": "Lamps",
        "unit_price": 500,
    }
    fit_ordinary_orders(store, orders(spark, *[tea, lamp] * 50))
    ranked_df = rank_unusual_orders(
        store,
        orders(spark, tea, lamp, tea | {"unit_price": 500}, tea | {"region": "South"}),
    )
    reasons = row_multiset(ranked_df, "review_rank", "main_reason")
    assert reasons == {
        (1, "price_for_item_type"): 1,
        (1, "region_for_country"): 1,
        (3, None): 2,
    }
