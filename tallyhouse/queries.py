"""Registries of named queries, reports and models, grouped by input: extract, order table, batch or store."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from operator import methodcaller
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.history import queries as history
from tallyhouse.history.readmission import READMITTED_ORDERS
from tallyhouse.history.versions import ORDER_HISTORY, ORDER_VERSIONS
from tallyhouse.models import anomalies, demand, item_types, segments, ship_delay
from tallyhouse.models import queries as models
from tallyhouse.operators.upsert import build_change_feed
from tallyhouse.plans import queries as plans
from tallyhouse.plans.archive import ARCHIVE, read_archive
from tallyhouse.plans.raw_load import UNREADABLE_FILES, UNREADABLE_LINES
from tallyhouse.plans.retention import COLD_ORDERS
from tallyhouse.plans.star_schema import ORDER_FACTS, member_figures
from tallyhouse.quality import (
    batches,
    corrections,
    orders,
    records,
    spellings,
    standard_orders,
)
from tallyhouse.quality import queries as quality
from tallyhouse.reports import queries as reports
from tallyhouse.reports import sales, shipping
from tallyhouse.schema import OVER_WIDE_ORDERS, TARGET_SALES, WAREHOUSE_TABLES
from tallyhouse.sketches import distributions, known_orders
from tallyhouse.sketches import queries as sketches
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming import triggers


class Model(NamedTuple):
    """A model's entry points: ``fit`` trains on orders and saves the model; ``score`` applies it to a batch."""

    fit: Callable[[TableStore, DataFrame], None]
    score: Callable[[TableStore, DataFrame], DataFrame]


QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, history, quality, reports, sketches, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

ORDER_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "order_cube": sales.order_cube,
    "monthly_region_trend": sales.monthly_region_trend,
    "top_items_per_country": sales.top_items_per_country,
    "rolling_country_revenue": sales.rolling_country_revenue,
    "revenue_concentration": sales.revenue_concentration,
    "price_volume_bridge": sales.price_volume_bridge,
    "shipping_lead_times": shipping.lead_times,
    "open_order_backlog": shipping.open_backlog,
    "uuid_conflict_report": orders.uuid_conflicts,
    "amount_consistency_check": orders.inconsistent_amounts,
    "country_region_conflicts": orders.region_conflicts,
    "price_outliers": orders.price_outliers,
    "country_spelling_groups": spellings.spelling_groups,
    "standard_orders": standard_orders.standardise,
    "approx_order_value_quantiles": distributions.revenue_quantiles,
    "price_elasticity": demand.price_elasticity,
    "country_segments": segments.segment_countries,
}

# Each function takes a typed batch and the order table, in that order.
BATCH_REPORTS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "raw_load_preview": batches.preview_upsert,
    "stage_drift_check": batches.category_drift,
    "region_roll_forward": corrections.revenue_roll_forward,
    "correction_field_report": corrections.corrected_fields,
    "upsert_change_feed": lambda batch, target: build_change_feed(
        target, batch, TARGET_SALES.keys
    ),
}

MODELS = {
    "ship_delay": Model(ship_delay.fit_ship_delay, ship_delay.predict_ship_delay),
    "item_type": Model(item_types.fit_item_types, item_types.predict_item_types),
    "anomalies": Model(anomalies.fit_ordinary_orders, anomalies.rank_unusual_orders),
    "known_orders": Model(
        known_orders.summarise_known_orders, known_orders.screen_batch
    ),
}

_PERSISTED_TABLES = (
    *WAREHOUSE_TABLES,
    OVER_WIDE_ORDERS,
    UNREADABLE_FILES,
    UNREADABLE_LINES,
    records.ACCEPTED_RECORDS,
    records.QUARANTINED_RECORDS,
    READMITTED_ORDERS,
    COLD_ORDERS,
    ORDER_FACTS,
    ORDER_VERSIONS,
    ORDER_HISTORY,
    triggers.RUN_REQUESTS,
)
STORED_RESULTS: dict[str, Callable[[TableStore], DataFrame]] = {
    **{table.name: methodcaller("read", table) for table in _PERSISTED_TABLES},
    ARCHIVE.name: read_archive,
    "dimension_members": member_figures,
    "faults": records.read_faults,
    "upload_bursts": triggers.read_upload_bursts,
    "missed_triggers": triggers.read_missed_triggers,
}
