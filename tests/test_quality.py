"""Tests for the data quality checks, using rows with injected errors. All corrupted values are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.workflow import run_workflow
from tallyhouse.quality.corrections import corrected_fields, revenue_roll_forward
from tallyhouse.quality.limits import DEFAULT_LIMITS, check_limits
from tallyhouse.quality.reconciliation import capture_opening_snapshot, reconcile_run
from tallyhouse.quality.records import (
    ACCEPTED_RECORDS,
    QUARANTINED_RECORDS,
    summarise_fault_patterns,
    read_faults,
    validate_landing,
)
from tallyhouse.quality.uploads import upload_quality
from tallyhouse.sources.extracts import LANDING_ROWS, UPLOADS, read_extract
from tests.building import row_multiset, make_df, orders, upsert_orders, write_csv


def test_every_record_is_either_accepted_or_quarantined(spark, store, awkward_extract):
    landing_df = read_extract(spark, awkward_extract, LANDING_ROWS)
    validate_landing(store, landing_df)
    accepted = row_multiset(store.read(ACCEPTED_RECORDS), "upload_id", "line_no")
    quarantined = row_multiset(store.read(QUARANTINED_RECORDS), "upload_id", "line_no")
    assert accepted and quarantined
    assert accepted + quarantined == row_multiset(landing_df, "upload_id", "line_no")
    assert store.read(ACCEPTED_RECORDS).filter(F.isnull("uuid")).isEmpty()


def test_invalid_values_are_grouped_by_format_pattern(spark, store):
    records = [
        {"uuid": "1", "unit_price": price}
        for price in ("$1,250", "$12,000", "$12,000", "12.50")
    ]
    records += [
        {"uuid": "1", "ship_date": ship_date}
        for ship_date in ("5 Jan 24", "5 Jan 2024")
    ]
    validate_landing(store, make_df(spark, LANDING_ROWS.columns, records))
    assert row_multiset(
        summarise_fault_patterns(read_faults(store)).drop("column_name")
    ) == Counter(
        [
            ("bad_number", "$9,9", 3, 2, "$12,000"),
            ("bad_date", "9 a 99", 1, 1, "5 Jan 24"),
            ("bad_date", "9 a 9999", 1, 1, "5 Jan 2024"),
        ]
    )


def test_upload_is_suspect_only_when_error_rate_is_significantly_high(spark):
    uuids = {1: ["7"] * 990 + ["x"] * 10, 2: ["7"] * 10 + ["x"] * 10, 3: ["x"]}
    records = [
        {"upload_id": upload_id, "uuid": uuid}
        for upload_id in uuids
        for uuid in uuids[upload_id]
    ]
    quality_df = upload_quality(
        make_df(spark, LANDING_ROWS.columns, records),
        make_df(spark, UPLOADS.columns, []),
    )
    assert row_multiset(quality_df, "upload_id", "suspect") == Counter(
        [(1, False), (2, True), (3, False)]
    )


def test_control_totals_balance_after_run_and_detect_unexpected_row(
    store, landing, curated
):
    def get_balanced_tables():
        totals_df = reconcile_run(
            opening_snapshot, store, store.spark.read.parquet(curated)
        )
        return {row.table_name for row in totals_df.filter("balanced").collect()}

    upsert_orders(store, {"uuid": 1, "total_revenue": 5}, {"uuid": 2, "units_sold": 3})
    opening_snapshot = capture_opening_snapshot(store)
    write_csv(
        landing / "a.csv",
        {"uuid": 1, "total_revenue": 7},
        {"uuid": 2, "country": "x" * 101},
    )
    run_workflow(store, str(landing), curated)
    assert len(get_balanced_tables()) == 6
    upsert_orders(store, (None, "stray"))
    assert get_balanced_tables() == {"stage_sales"}


def test_roll_forward_separates_region_transfers_from_corrections(spark):
    def make_sales(*rows):
        return orders(
            spark,
            *(dict(zip(("uuid", "region", "total_revenue"), row)) for row in rows),
        )

    target_df = make_sales((1, "North", 100), (2, "North", 20), (None, "North", 3))
    batch_df = make_sales(
        (1, "North", 110), (2, None, 25), (9, None, 400), (None, "North", 3)
    )
    assert row_multiset(revenue_roll_forward(batch_df, target_df)) == Counter(
        [("North", 123, 0, 3, 10, 0, -20, 116), (None, 0, 400, 0, 0, 25, 0, 425)]
    )


def test_corrections_are_counted_by_field(spark):
    target_df = orders(
        spark, (1, "a", "Tea"), (2, None, "Tea"), (3, "a", "Tea"), (None, "a")
    )
    batch_df = orders(
        spark,
        (1, "b"),
        (2, "a"),
        (3, "a", "Tea"),
        (3, "a", "Tea"),
        (9, "new"),
        (None, "b"),
    )
    changed_df = corrected_fields(batch_df, target_df).filter("changed_orders > 0")
    assert row_multiset(changed_df) == Counter(
        [("country", 3, 2, 1, 0), ("item_type", 3, 2, 0, 2)]
    )


def test_check_limits_passes_on_empty_input(spark):
    results_df = check_limits(orders(spark), orders(spark))
    assert row_multiset(results_df, "rule_name", "passed") == Counter(
        (rule, True) for rule in DEFAULT_LIMITS
    )


def test_check_limits_rejects_unknown_rule(spark):
    with pytest.raises(ValueError, match="null_uuid, over_wide"):
        check_limits(orders(spark), orders(spark), {"nul_uuid": 0.1})
