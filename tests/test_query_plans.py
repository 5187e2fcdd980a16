"""Tests for column pruning and shuffles in query plans, which determine how they scale to large tables."""

from __future__ import annotations

import re

import pytest

from tallyhouse.operators.upsert import upsert
from tallyhouse.queries import QUERIES
from tallyhouse.sources.extracts import STAGED_ORDERS, WAREHOUSE_ORDERS, read_extracts
from tests.building import get_executed_plan

AMOUNT_COLUMNS = {"units_sold", "total_revenue", "total_cost", "total_profit"}


def scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)]", plan)
    ]


@pytest.mark.parametrize(
    ("name", "needed"),
    [
        ("region_totals", {"region", *AMOUNT_COLUMNS}),
        ("country_item_totals", {"country", "item_type", *AMOUNT_COLUMNS}),
        (
            "order_cube",
            {"region", "item_type", "sales_channel", "order_priority", *AMOUNT_COLUMNS},
        ),
        ("monthly_region_trend", {"region", "order_date", *AMOUNT_COLUMNS}),
        ("rolling_country_revenue", {"country", "order_date", "total_revenue"}),
        ("revenue_concentration", {"region", "total_revenue"}),
        (
            "shipping_lead_times",
            {"region", "order_priority", "order_date", "ship_date"},
        ),
        ("open_order_backlog", {"region", "order_date", "ship_date", "total_revenue"}),
    ],
)
def test_report_scans_required_columns_once_and_aggregates_before_shuffle(
    spark, awkward_extract, name, needed
):
    plan = get_executed_plan(QUERIES[name](spark, awkward_extract))
    assert scanned_columns(plan) == [needed]
    assert "partial_" in plan.rpartition("Exchange ")[2]
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|EvalPython", plan)


def test_upsert_anti_join_reads_only_stage_keys(spark, awkward_extract):
    target_df, stage_df = read_extracts(
        spark, awkward_extract, WAREHOUSE_ORDERS, STAGED_ORDERS
    )
    plan = get_executed_plan(upsert(target_df, stage_df, ["uuid"]))
    assert "LeftAnti" in plan
    assert sorted(map(len, scanned_columns(plan))) == [1, 14, 14]
