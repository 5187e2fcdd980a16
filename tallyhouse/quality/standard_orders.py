"""A standardised copy of the orders for analysis. The warehouse itself retains the source values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.fields import normalize_name
from tallyhouse.operators.skew import join_lookup
from tallyhouse.quality.spellings import group_counted_spellings
from tallyhouse.schema import CATEGORY_FIELDS, NUMBER_COLUMNS
from tallyhouse.sources.scratch import materialize


def standardise(orders: DataFrame) -> DataFrame:
    """Standardise the categorical values and parse the dates of every order row.

    Countries use the standard spelling from :func:`~tallyhouse.quality.spellings.spelling_groups`. Other categorical
    values use the most frequent variant that differs only in case and leading or trailing spaces. The region
    is then set to the country's most frequent region, if it has one. Ties are broken by ascending
    code point order.

    Returns the numeric columns, the five categorical columns, ``order_day`` and ``ship_day`` (null if unknown), and
    ``changed_fields``, a comma-separated list of the categorical columns that changed.
    """
    changed_fields = [
        F.when(~F.equal_null(name, f"standard_{name}"), name)
        for name in CATEGORY_FIELDS
    ]
    return join_lookup(
        orders, _build_standard_name_lookup(orders), CATEGORY_FIELDS, nulls_match=True
    ).select(
        *NUMBER_COLUMNS,
        *(F.col(f"standard_{name}").alias(name) for name in CATEGORY_FIELDS),
        parse_date("order_date").alias("order_day"),
        parse_date("ship_date").alias("ship_day"),
        F.concat_ws(",", *changed_fields).alias("changed_fields"),
    )


def _build_standard_name_lookup(orders: DataFrame) -> DataFrame:
    """Map each distinct category combination to its ``standard_<name>`` values, so the orders need only one join."""
    category_counts = materialize(orders.groupBy(*CATEGORY_FIELDS).count())
    countries = group_counted_spellings(
        category_counts.withColumn("total_revenue", F.lit(0))
    )
    lookup = join_lookup(
        category_counts,
        countries.select("country", "standard_country"),
        ["country"],
        "left",
    )
    for name in CATEGORY_FIELDS:
        if name != "country":
            modes = _get_mode_by_group(
                category_counts, name, normalize_name(name)
            ).withColumnRenamed("commonest", f"standard_{name}")
            lookup = join_lookup(
                lookup.withColumn("among", normalize_name(name)),
                modes,
                ["among"],
                "left",
            ).drop("among")

    lookup = materialize(lookup)
    region_modes = _get_mode_by_group(
        lookup, "standard_region", F.col("standard_country")
    )
    return materialize(
        join_lookup(
            lookup.withColumn("among", F.col("standard_country")),
            region_modes,
            ["among"],
            "left",
        )
        .withColumn("standard_region", F.coalesce("commonest", "standard_region"))
        .drop("among", "commonest", "count")
    )


def _get_mode_by_group(
    value_counts: DataFrame, column_name: str, group_key: Column
) -> DataFrame:
    """Return the most frequent non-null value of ``column_name`` per ``group_key``, as ``commonest``."""
    return (
        value_counts.dropna(subset=column_name)
        .groupBy(group_key.alias("among"), column_name)
        .agg(F.sum("count").alias("rows"))
        .groupBy("among")
        .agg(
            F.min(F.struct(-F.col("rows"), column_name))[column_name].alias("commonest")
        )
    )
