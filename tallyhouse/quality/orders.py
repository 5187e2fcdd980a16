"""Data quality checks for the order table and the rollups derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import ceil_div, money_sum, ratio
from tallyhouse.operators.ordering import value_positions
from tallyhouse.operators.skew import join_lookup
from tallyhouse.operators.totals import aggregate_totals
from tallyhouse.schema import BY_COUNTRY_ITEM, MEASURE_COLUMNS, ORDER_COLUMNS, Rollup
from tallyhouse.sources.scratch import materialize

OUTLIER_FACTOR = 5

_EXACT_AMOUNT_TYPE = "decimal(22,2)"


def uuid_conflicts(orders: DataFrame) -> DataFrame:
    """Find order numbers that appear in more than one row.

    Returns ``uuid``, ``row_count``, the number of ``distinct_rows``, the ``differing_columns`` between
    them (null counts as a value) and their ``total_revenue``.
    """
    # Duplicate keys are rare, so find them from the key column alone before comparing full rows.
    duplicate_keys = (
        orders.filter(F.col("uuid").isNotNull())
        .groupBy("uuid")
        .count()
        .filter(F.col("count") > 1)
    )
    variants = (
        join_lookup(
            orders, materialize(duplicate_keys.select("uuid")), ["uuid"], "left_semi"
        )
        .groupBy(*ORDER_COLUMNS)
        .agg(F.count("*").alias("copies"), F.sum("total_revenue").alias("revenue"))
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    return variants.groupBy("uuid").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.concat_ws(
            ",", *(F.when(has_conflict(name), name) for name in ORDER_COLUMNS)
        ).alias("differing_columns"),
        money_sum("revenue").alias("total_revenue"),
    )


def inconsistent_amounts(orders: DataFrame) -> DataFrame:
    """Return the ``stated`` and ``expected`` totals and their ``difference`` for each order row and violated rule.

    Revenue must equal units times price, cost must equal units times unit cost, and profit must equal revenue
    minus cost, to the cent. A rule is skipped if any of its inputs is null.
    """
    rules = {
        "revenue": ("total_revenue", F.col("units_sold") * F.col("unit_price")),
        "cost": ("total_cost", F.col("units_sold") * F.col("unit_cost")),
        "profit": ("total_profit", F.col("total_revenue") - F.col("total_cost")),
    }
    checks = [
        F.struct(
            F.lit(rule).alias("rule_name"),
            F.col(stated).alias("stated"),
            expected.cast(_EXACT_AMOUNT_TYPE).alias("expected"),
        )
        for rule, (stated, expected) in rules.items()
    ]
    return (
        orders.select("uuid", "country", "item_type", F.inline(F.array(*checks)))
        .filter(F.col("stated") != F.col("expected"))
        .withColumn(
            "difference", (F.col("stated") - F.col("expected")).cast(_EXACT_AMOUNT_TYPE)
        )
    )


def region_conflicts(orders: DataFrame) -> DataFrame:
    """Find country and region pairs whose region is null or differs from the country's ``usual_region``.

    The usual region is the most frequent one, with ties broken by ascending code point. Returns the
    ``order_count``, ``total_revenue`` and ``country_share`` of each conflicting pair.
    """
    country_region_totals = (
        orders.filter(F.col("country").isNotNull())
        .groupBy("country", "region")
        .agg(
            F.count("*").alias("order_count"),
            money_sum("total_revenue").alias("total_revenue"),
        )
    )
    country_window = Window.partitionBy("country")
    sort_key = F.when(
        F.col("region").isNotNull(), F.struct(-F.col("order_count"), "region")
    )
    return country_region_totals.select(
        "country",
        "region",
        F.min(sort_key).over(country_window)["region"].alias("usual_region"),
        "order_count",
        "total_revenue",
        ratio(F.col("order_count"), F.sum("order_count").over(country_window)).alias(
            "country_share"
        ),
    ).filter(
        F.col("usual_region").isNotNull() & ~F.equal_null("region", "usual_region")
    )


def price_outliers(orders: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Find order rows priced above the median times ``factor`` or below the median divided by ``factor``.

    ``median_price`` is the exact lower median per country and item type; groups with a non-positive
    median are excluded. ``direction`` is ``high`` or ``low``.
    """
    keys = BY_COUNTRY_ITEM.keys
    price = F.col("unit_price")
    median = F.col("median_price")
    priced_orders = orders.select("uuid", *keys, price).filter(price.isNotNull())
    medians = materialize(
        value_positions(priced_orders, keys, "unit_price")
        .filter(
            ceil_div(F.col("group_rows"), 2).between(
                F.col("first_position"), F.col("last_position")
            )
        )
        .select(*keys, price.alias("median_price"))
    )
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    orders_with_median = join_lookup(
        priced_orders, medians.filter(median > 0), keys, nulls_match=True
    )
    return orders_with_median.withColumn("direction", direction).dropna(
        subset="direction"
    )


def rollup_drift(
    orders: DataFrame, stored_totals: DataFrame, rollup: Rollup
) -> DataFrame:
    """Compare a rollup's ``stored_totals`` with totals recomputed from ``orders``, using null-safe key matching.

    ``status`` is the first match among ``missing`` (not stored), ``stale`` (no orders left),
    ``repeated`` (stored more than once), ``differs`` (in any measure) and ``ok``.
    """
    measures = F.struct(*MEASURE_COLUMNS)
    combined = stored_totals.select(*rollup.keys, measures.alias("stored")).unionByName(
        aggregate_totals(orders, rollup.keys).select(
            *rollup.keys, measures.alias("fresh")
        ),
        allowMissingColumns=True,
    )
    stored_row_count = F.count("stored")
    status = (
        F.when(stored_row_count == 0, "missing")
        .when(F.count("fresh") == 0, "stale")
        .when(stored_row_count > 1, "repeated")
        .when(F.max("stored") != F.max("fresh"), "differs")
        .otherwise("ok")
    )
    return combined.groupBy(*rollup.keys).agg(
        status.alias("status"),
        stored_row_count.alias("stored_rows"),
        F.zeroifnull(F.sum("fresh.order_count")).alias("fresh_orders"),
        money_sum("stored.total_revenue").alias("stored_revenue"),
        money_sum("fresh.total_revenue").alias("fresh_revenue"),
    )
