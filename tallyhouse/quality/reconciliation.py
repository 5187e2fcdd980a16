"""Reconcile control totals to verify that a run neither lost nor duplicated data between landing and the rollups."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import as_money, sum_or_zero
from tallyhouse.operators.totals import SUMMED_FIELDS, aggregate_subtotals
from tallyhouse.operators.upsert import get_replaced_rows
from tallyhouse.schema import OVER_WIDE_ORDERS, ROLLUPS, STAGE_SALES, TARGET_SALES
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore

# Maps each table to its (expected, actual) control totals, with the sign applied to each total.
_BALANCES = {
    STAGE_SALES.name: (
        {"curated": 1, "set_aside_after": -1, "set_aside_before": 1},
        {"staged": 1},
    ),
    TARGET_SALES.name: (
        {"orders_before": 1, "replaced": -1, "staged": 1},
        {"orders_after": 1},
    ),
    **{
        table.name: ({"orders_after": 1}, {table.name: 1})
        for rollup in ROLLUPS
        for table in (rollup.stage, rollup.target)
    },
}
_METRICS = {
    "rows": "order_count",
    "units": "total_units_sold",
    "revenue": "total_revenue",
}


class OpeningSnapshot(NamedTuple):
    """Snapshot of the keys and amounts before a run."""

    orders: DataFrame
    set_aside: DataFrame


def capture_opening_snapshot(store: TableStore) -> OpeningSnapshot:
    """Materialize the pre-run table state that :func:`reconcile_run` needs."""
    tables = (
        store.read(table).select("uuid", *SUMMED_FIELDS.values())
        for table in (TARGET_SALES, OVER_WIDE_ORDERS)
    )
    return OpeningSnapshot(*map(materialize, tables))


def reconcile_run(
    snapshot: OpeningSnapshot, store: TableStore, curated: DataFrame
) -> DataFrame:
    """Reconcile each of the six tables against its expected post-run totals. No counts need to be known in advance.

    The staging table must equal the curated rows minus quarantined rows. The order table must equal its previous
    rows, minus replaced rows, plus staged rows. Each rollup table must sum to the order table; a rollup target that
    does not has stale or duplicate groups, which :func:`~tallyhouse.plans.rollup_load.rebuild_rollups` removes.

    Args:
        snapshot: The result of :func:`capture_opening_snapshot` immediately before the run.
        store: The table store immediately after the run.
        curated: The run's curated layer.

    Returns:
        For each ``table_name``, the expected and actual order ``rows``, ``units`` and ``revenue``, with null
        amounts counting as 0, and whether all three are ``balanced``.
    """
    staged = store.read(STAGE_SALES)
    orders_before = snapshot.orders
    order_dfs = {
        "curated": curated,
        "set_aside_before": snapshot.set_aside,
        "set_aside_after": store.read(OVER_WIDE_ORDERS),
        "staged": staged,
        "orders_before": orders_before,
        "replaced": get_replaced_rows(orders_before, staged, TARGET_SALES.keys),
        "orders_after": store.read(TARGET_SALES),
    }
    totals = {name: aggregate_subtotals(df, []) for name, df in order_dfs.items()}
    totals |= {
        table.name: store.read(table)
        for rollup in ROLLUPS
        for table in (rollup.stage, rollup.target)
    }

    # Compute each total once, then explode it into every balance that uses it.
    entries = (
        df.select(F.inline(_balance_signs(name)), *_METRICS.values())
        for name, df in totals.items()
    )
    agg_exprs = [
        sum_or_zero(F.col(measure) * F.col(side)).alias(f"{side}_{metric}")
        for metric, measure in _METRICS.items()
        for side in ("expected", "actual")
    ]
    expected, actual = (
        F.struct(*(f"{side}_{metric}" for metric in _METRICS))
        for side in ("expected", "actual")
    )
    return (
        reduce(DataFrame.union, entries)
        .groupBy("table_name")
        .agg(*agg_exprs)
        .withColumns(
            {
                name: as_money(F.col(name))
                for name in ("expected_revenue", "actual_revenue")
            }
        )
        .withColumn("balanced", expected == actual)
    )


def _balance_signs(total_name: str) -> Column:
    """Return an array of the balances that use a total, with its sign on the ``expected`` and ``actual`` sides."""
    entries = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(expected.get(total_name, 0)).alias("expected"),
            F.lit(actual.get(total_name, 0)).alias("actual"),
        )
        for table_name, (expected, actual) in _BALANCES.items()
        if total_name in expected or total_name in actual
    ]
    return F.array(*entries)
