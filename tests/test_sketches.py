"""Tests that compare sketch estimates and samples against exact results."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.sketches import queries
from tallyhouse.sketches.distinct_orders import (
    add_to_order_sketches,
    estimate_distinct_orders,
)
from tallyhouse.sketches.known_orders import (
    KNOWN_ORDERS,
    screen_batch,
    summarise_known_orders,
)
from tallyhouse.sketches.sampling import audit_sample
from tallyhouse.sources.extracts import LANDING_ROWS, read_extract
from tests.building import row_multiset, orders
from tests.comparing import sql_rows


def test_approx_distinct_orders_are_within_five_percent(spark, any_extract):
    exact_rows = sql_rows(
        any_extract,
        """-- uses: typed_landing
        SELECT CASE grouping(region, country) WHEN 1 THEN 'region' WHEN 2 THEN 'country_item' ELSE 'total' END,
               region, country, item_type, count(*), count(DISTINCT uuid)
        FROM typed_landing GROUP BY GROUPING SETS ((region), (country, item_type), ())""",
    )
    estimates = queries.approx_distinct_orders(spark, any_extract).collect()
    estimates_by_group = {row[:4]: row for row in estimates}
    assert len(estimates) == len(exact_rows)
    for *group, row_count, distinct_count in exact_rows:
        estimate = estimates_by_group[tuple(group)]
        assert estimate.row_count == row_count
        assert abs(estimate.distinct_orders - distinct_count) <= (
            max(2, 0.05 * distinct_count) if distinct_count else 0
        )


def test_incremental_loads_merge_into_sketches(spark, store):
    for run_id, uuids in [
        ("none", []),
        ("one", range(30_000)),
        ("two", range(20_000, 50_000)),
        ("two", [7]),
    ]:
        add_to_order_sketches(store, orders(spark, *zip(uuids)), run_id)
    total = estimate_distinct_orders(store).filter("rollup_name = 'total'").first()
    assert (total.row_count, total.distinct_orders) == (
        60_000,
        pytest.approx(50_000, rel=0.03),
    )


def test_approx_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, any_extract
):
    exact_sql = """SELECT region, item_type, list_sort(list(total_revenue))
        FROM warehouse_orders WHERE total_revenue NOT NULL GROUP BY ALL"""
    revenues = {row[:2]: row[2] for row in sql_rows(any_extract, exact_sql)}
    estimates = queries.approx_order_value_quantiles(spark, any_extract).collect()
    assert Counter(row[:3] for row in estimates) == Counter(
        (*group, len(values)) for group, values in revenues.items()
    )
    for row in estimates:
        assert row.p50 <= row.p90 <= row.p99
        for estimate, quantile in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            min_rank = math.floor((quantile - 0.005) * row.value_count)
            max_rank = math.ceil((quantile + 0.005) * row.value_count) + 1
            assert estimate in revenues[row[:2]][max(min_rank - 1, 0) : max_rank]


def test_all_hot_keys_are_detected_with_bounded_count_error(spark, any_extract):
    exact_rows = sql_rows(
        any_extract,
        """-- uses: typed_landing
        SELECT name, value, count(*)
        FROM (SELECT CAST(uuid AS VARCHAR) AS uuid, country, item_type, region FROM typed_landing)
        UNPIVOT INCLUDE NULLS (value FOR name IN (uuid, country, item_type, region)) GROUP BY ALL""",
    )
    exact_counts = {row[:2]: row[2] for row in exact_rows}
    total_rows = sum(exact_counts.values()) / 4
    estimates = {
        row[:2]: row.estimated_rows
        for row in queries.approx_hot_keys(spark, any_extract).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.003 * total_rows
    } <= estimates.keys()
    assert all(
        exact_counts[key] >= 0.002 * total_rows
        and abs(count - exact_counts[key]) <= 0.001 * total_rows
        for key, count in estimates.items()
    )


def test_known_orders_filter_has_no_false_negatives(spark, any_extract):
    exact_rows = sql_rows(
        any_extract,
        """SELECT uuid, count(*), uuid IN (SELECT uuid FROM warehouse_orders WHERE uuid NOT NULL)
        FROM staged_orders WHERE uuid NOT NULL GROUP BY uuid""",
    )
    screened_rows = queries.approx_known_orders(spark, any_extract).collect()
    assert Counter(row[:2] for row in screened_rows) == Counter(
        row[:2] for row in exact_rows
    )
    flagged_uuids = {row.uuid for row in screened_rows if row.maybe_known}
    known_uuids = {uuid for uuid, _, is_known in exact_rows if is_known}
    assert known_uuids <= flagged_uuids
    assert (
        len(flagged_uuids - known_uuids)
        <= 0.01 * (len(exact_rows) - len(known_uuids)) + 1
    )


def test_known_orders_filter_is_compact_with_low_false_positive_rate(spark, store):
    summarise_known_orders(store, spark.range(400_000).toDF("uuid"))
    files = store.read(KNOWN_ORDERS).inputFiles()
    assert (
        sum(os.path.getsize(file.removeprefix("file:")) for file in files) < 3 * 400_000
    )
    assert (
        screen_batch(store, spark.range(400_000, 500_000).toDF("uuid"))
        .filter("maybe_known")
        .count()
        < 300
    )


def test_screen_batch_raises_without_known_orders_filter(spark, store):
    with pytest.raises(LookupError):
        screen_batch(store, orders(spark, (1,)))


def test_audit_sample_selects_lowest_hashes_per_country(spark, any_extract):
    landing_df = read_extract(spark, any_extract, LANDING_ROWS)
    ids_by_country = {}
    hashed_df = landing_df.select(
        F.xxhash64(F.lit(0), "upload_id", "line_no"), "upload_id", "line_no", "country"
    )
    for row in sorted(hashed_df.collect()):
        ids_by_country.setdefault(row.country or None, []).append(row[1:3])
    expected = Counter()
    for country, ids in ids_by_country.items():
        sample_size = math.ceil(len(ids) / 100)
        expected.update(
            (*record_id, country, len(ids), len(ids) / sample_size)
            for record_id in ids[:sample_size]
        )
    assert row_multiset(queries.audit_sample(spark, any_extract)) == expected


def test_audit_sample_is_uniform_and_deterministic_per_seed(spark):
    landing_df = (
        spark.range(200_001)
        .select("id", F.lit(1), F.lit(""))
        .toDF("upload_id", "line_no", "country")
    )
    sample = row_multiset(audit_sample(landing_df, seed=1), "upload_id")
    assert len(sample) == 2001
    assert (
        max(
            abs(upload_id / 200_001 - rank / 2001)
            for rank, (upload_id,) in enumerate(sorted(sample))
        )
        < 0.04
    )
    assert sample == row_multiset(
        audit_sample(landing_df.repartition(3), seed=1), "upload_id"
    )
    assert (
        len(sample & row_multiset(audit_sample(landing_df, seed=2), "upload_id")) < 60
    )
