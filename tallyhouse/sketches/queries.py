"""Approximate queries and audit sampling over an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.fields import cast_order_fields
from tallyhouse.sketches import sampling
from tallyhouse.sketches.distinct_orders import (
    add_to_order_sketches,
    estimate_distinct_orders,
)
from tallyhouse.sketches.distributions import estimate_hot_keys, revenue_quantiles
from tallyhouse.sketches.known_orders import screen_batch, summarise_known_orders
from tallyhouse.sources.extracts import (
    LANDING_ROWS,
    STAGED_ORDERS,
    WAREHOUSE_ORDERS,
    read_extract,
    create_scratch_store,
)


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct landed orders per rollup group and overall."""
    store = create_scratch_store(spark)
    add_to_order_sketches(
        store, cast_order_fields(read_extract(spark, data_dir, LANDING_ROWS))
    )
    return estimate_distinct_orders(store)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order revenue by region and item type."""
    return revenue_quantiles(read_extract(spark, data_dir, WAREHOUSE_ORDERS))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent key values in the landing data."""
    return estimate_hot_keys(
        cast_order_fields(read_extract(spark, data_dir, LANDING_ROWS))
    )


def approx_known_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag staged orders that may already exist in the warehouse, using a stored Bloom filter."""
    store = create_scratch_store(spark)
    summarise_known_orders(store, read_extract(spark, data_dir, WAREHOUSE_ORDERS))
    return screen_batch(store, read_extract(spark, data_dir, STAGED_ORDERS))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a 1% sample of landed records, stratified by country."""
    return sampling.audit_sample(read_extract(spark, data_dir, LANDING_ROWS), seed)
