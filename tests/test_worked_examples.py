"""Tests for reports on small inputs with hand-computed results, covering ties, nulls and date gaps."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from tallyhouse.queries import QUERIES
from tallyhouse.sources.extracts import (
    LANDING_ROWS,
    STAGED_ORDERS,
    UPLOAD_NOTICES,
    UPLOADS,
    WAREHOUSE_ORDERS,
)
from tests.awkward import write_extract
from tests.building import make_timestamp, row_multiset, make_payload


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


@pytest.fixture
def result(spark, tmp_path):
    def run_query(
        query_name: str,
        columns: str,
        stored=(),
        landed=(),
        uploads=(),
        staged=(),
        notices=(),
    ) -> Counter:
        tables = (
            WAREHOUSE_ORDERS,
            LANDING_ROWS,
            UPLOADS,
            STAGED_ORDERS,
            UPLOAD_NOTICES,
        )
        extract_dir = write_extract(
            tmp_path, dict(zip(tables, (stored, landed, uploads, staged, notices)))
        )
        return row_multiset(QUERIES[query_name](spark, extract_dir), *columns.split())

    return run_query


def test_cube_distinguishes_null_values_from_subtotals(result):
    stored = rows("region total_revenue", ("North", 1), (None, 2), (None, None))
    cube = result(
        "order_cube", "grouping_mask region total_revenue order_count", stored
    )
    assert cube.total() == 8 * 2 + 8
    assert {row for row in cube if row[0] in (7, 15)} == {
        (7, "North", 1, 1),
        (7, None, 2, 2),
        (15, None, 3, 3),
    }


def test_monthly_trend_lags_by_calendar_period(result):
    stored = rows(
        "order_date total_revenue",
        *[
            ("3/9/2023", 1),
            ("2023-12-31", 2),
            ("1/1/2024", 4),
            ("2024-01-31", 4),
            ("3/1/2024", None),
            ("2/30/2024", 9),
        ],
    )
    columns = "order_month total_revenue previous_month_revenue previous_year_revenue year_to_date_revenue"
    assert result("monthly_region_trend", columns, stored) == Counter(
        [
            (date(2023, 3, 1), 1, None, None, 1),
            (date(2023, 12, 1), 2, None, None, 3),
            (date(2024, 1, 1), 8, 2, None, 8),
            (date(2024, 3, 1), None, None, 1, 8),
        ]
    )


def test_tied_items_rank_by_name_with_nulls_last(result):
    stored = rows(
        "item_type total_profit total_revenue",
        (None, 5, 0),
        ("b", 5, 10),
        ("B", 5, None),
        ("loss", -1, 1),
        ("x", None, 1),
    )
    ranked = result("top_items_per_country", "profit_rank item_type margin", stored)
    assert ranked == Counter([(1, "B", None), (2, "b", 0.5), (3, None, None)])


def test_rolling_window_covers_28_calendar_days(result):
    stored = rows(
        "order_date total_revenue",
        ("2/1/2024", 1),
        ("2/28/2024", None),
        ("2/29/2024", None),
        ("2024-03-01", 4),
    )
    assert result(
        "rolling_country_revenue", "order_day orders_28d revenue_28d", stored
    ) == Counter(
        [
            (date(2024, 2, 1), 1, 1),
            (date(2024, 2, 28), 2, 1),
            (date(2024, 2, 29), 2, None),
            (date(2024, 3, 1), 3, 4),
        ]
    )


def test_equal_revenues_can_fall_into_different_deciles(result):
    stored = rows(
        "region total_revenue",
        (None, 3),
        (None, 3),
        (None, -2),
        (None, None),
        ("Even", 1),
        ("Even", -1),
    )
    assert result(
        "revenue_concentration", "region decile total_revenue cumulative_share", stored
    ) == Counter(
        [
            (None, 1, 3, 0.75),
            (None, 4, 3, 1.5),
            (None, 7, -2, 1.0),
            ("Even", 1, 1, None),
            ("Even", 6, -1, None),
        ]
    )


def test_price_volume_bridge_requires_consecutive_years_with_units_sold(result):
    stored = rows(
        "order_date units_sold total_revenue",
        *[
            ("1/1/2019", 1, 1),
            ("1/1/2021", 10, 100),
            ("1/1/2022", 20, 200),
            ("2/2/2022", -5, -20),
            ("1/1/2023", 0, 5),
        ],
    )
    assert result(
        "price_volume_bridge", "order_year units volume_effect price_effect", stored
    ) == {(2022, 15, 50, 30): 1}


def test_lead_time_percentiles_are_not_interpolated(result):
    ship_dates = ["2/28/2024", "3/1/2024", "3/1/2024", "3/11/2024", "2/27/2024", None]
    stored = rows(
        "region order_date ship_date",
        *((None, "2/28/2024", day) for day in ship_dates),
        ("North", "soon", None),
    )
    columns = "region order_count measured_count mean_days median_days p95_days"
    assert result("shipping_lead_times", columns, stored) == Counter(
        [(None, 6, 4, 4, 2, 12), ("North", 1, 0, None, None, None)]
    )


def test_backlog_excludes_order_starting_on_ship_date(result):
    stored = rows(
        "order_date ship_date total_revenue",
        *[
            ("1/1/2024", "1/1/2024", 1),
            ("1/1/2024", "1/9/2024", 2),
            ("1/5/2024", None, None),
            ("1/5/2024", "1/4/2024", 8),
        ],
    )
    assert result(
        "open_order_backlog",
        "backlog_day opened shipped open_orders open_revenue",
        stored,
    ) == Counter(
        [
            (date(2024, 1, 1), 2, 1, 1, 2),
            (date(2024, 1, 5), 1, 0, 2, 2),
            (date(2024, 1, 9), 0, 1, 1, 0),
        ]
    )


def test_load_audit_breaks_timestamp_ties_by_upload_id(result):
    uploads = [
        (2, "a.csv", make_timestamp()),
        (1, "b.csv", make_timestamp()),
        (3, "empty.csv", make_timestamp(days=1)),
        (4, "c.CSV", make_timestamp()),
    ]
    landed = [
        (1, 1, "7"),
        (1, 2, "8"),
        (1, 3, "8"),
        (2, 1, "8"),
        (2, 2, None),
        (2, 3, "7", "x" * 101),
        (4, 1, "9"),
    ]
    columns = "upload_id rows_read rows_set_aside null_uuid_rows new_uuids replaced_uuids rows_deleted target_rows"
    assert result(
        "load_audit", columns, [(7,), (7,), (None,)], landed, uploads
    ) == Counter(
        [(1, 3, 0, 0, 1, 1, 2, 4), (2, 3, 1, 1, 0, 1, 2, 4), (3, 0, 0, 0, 0, 0, 0, 4)]
    )


def test_each_reload_duplicates_null_key_rows(result):
    uploads = [
        (i, key, make_timestamp(days=i))
        for i, key in enumerate(["notes.txt", "a.csv", "b.csv", "a.csv"])
    ]
    landed = [(0, 1, None), (1, 1, None), (1, 2, "7"), (1, 3, "8"), (3, 1, "8")]
    copy_counts = result(
        "triggered_reloads", "upload_id line_no copies", (), landed, uploads
    )
    assert copy_counts == Counter([(0, 1, 3), (1, 1, 2), (1, 2, 1), (3, 1, 1)])


def test_region_change_takes_effect_on_correction_date(result):
    uploads = [
        (1, "empty.csv", make_timestamp(hours=23.9)),
        (2, "a.csv", make_timestamp(days=5)),
    ]
    landed = rows("upload_id line_no uuid region total_revenue", (2, 1, "7", "", "3"))
    stored = rows("uuid region total_revenue", (7, "North", 5), (None, None, None))
    assert result(
        "region_totals_as_of",
        "as_of_day region total_revenue order_count",
        stored,
        landed,
        uploads,
    ) == Counter(
        [
            (date(2025, 1, 1), "North", 5, 1),
            (date(2025, 1, 1), None, 0, 1),
            (date(2025, 1, 6), None, 3, 2),
        ]
    )


def test_duplicate_upload_requires_same_record_multiset(result):
    uploads = [
        (1, "a.csv", make_timestamp(days=1)),
        (2, "b.txt", make_timestamp()),
        (3, "b.txt", make_timestamp()),
        (4, "a.csv", make_timestamp()),
    ]
    landed = [
        (1, 1, "7", ""),
        (1, 2, "8"),
        (2, 1, "8"),
        (2, 2, "7"),
        (3, 1, "7"),
        (3, 2, "8"),
        (3, 3, "8"),
    ]
    assert result("resent_uploads", "", (), landed, uploads) == {(1, 2, 2, False): 1}


def test_price_outliers_differ_from_lower_median_by_more_than_5x(result):
    stored = rows("unit_price", *zip([0, 2, 10, 10, 11, 50, 51, 51, None]))
    assert result("price_outliers", "unit_price median_price direction", stored) == {
        (0, 10, "low"): 1,
        (51, 10, "high"): 2,
    }


def test_standardization_breaks_spelling_ties_by_code_point_order(result):
    stored = rows(
        "country item_type region",
        ("Velkia", "tea", "North"),
        ("Velkia", "Tea", None),
        ("velkya ", None, "South"),
    )
    assert result(
        "standard_orders", "country item_type region changed_fields", stored
    ) == Counter(
        [
            ("Velkia", "Tea", "North", "item_type"),
            ("Velkia", "Tea", "North", "region"),
            ("Velkia", None, "North", "country,region"),
        ]
    )


def test_upload_trigger_requires_payload_to_be_single_json_value(result):
    # The malformed payloads are synthetic test cases.
    suffixes = [
        "",
        " \n",
        ',"x":1',
        ",1",
        ',"x"]',
        "]",
        "}",
        ',"whole":true}',
        make_payload("b.csv"),
    ]
    notices = [
        (i, make_timestamp(), make_payload("a.csv") + suffix)
        for i, suffix in enumerate(suffixes)
    ]
    assert result("upload_trigger", "notice_id", notices=notices) == {(0,): 1, (1,): 1}


def test_keyless_record_matching_counts_distinct_candidate_orders(result):
    stored = [
        (5, "a", "x"),
        (5, "a", "y"),
        (5, "z", "b"),
        (6, "a", "b"),
        (6, "a", "b"),
        (4, "a", None),
        (3, "y", "y"),
        (0, "a", "b"),
    ]
    landed = [
        (1, 1, "0", "a", "b"),
        (1, 2, None, "a", "c"),
        (1, 3, "", "q", "q"),
        (1, 4, "9", "a", "b"),
    ]
    matches = result(
        "keyless_order_matches",
        "line_no candidate_orders matched_uuid differing_fields",
        stored,
        landed,
    )
    assert matches == Counter([(1, 3, 6, 0), (2, 3, 4, 1), (3, 0, None, None)])


def test_dimension_member_is_retained_when_no_facts_reference_it(result):
    stored = [(1, None, "Tea"), (2, None, None)]
    staged = [(1, None, "Nuts"), (None, None, None)]
    assert result(
        "star_schema_load",
        "dimension_name item_type first_load order_count",
        stored,
        staged=staged,
    ) == Counter(
        [
            ("item", "Tea", 1, 0),
            ("item", "Nuts", 2, 1),
            ("item", None, 1, 2),
            ("market", None, 1, 3),
            ("handling", None, 1, 3),
        ]
    )
