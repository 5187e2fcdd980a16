"""Report how a batch's corrections affect order fields and revenue per region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import as_money, sum_or_zero
from tallyhouse.operators.upsert import (
    SIGN_COLUMN,
    get_replaced_rows,
    get_signed_changes,
)
from tallyhouse.schema import ORDER_COLUMNS, TARGET_SALES
from tallyhouse.sources.scratch import materialize

_CHANGE_CAUSES = (
    "opening",
    "new_orders",
    "keyless_orders",
    "corrections",
    "moved_in",
    "moved_out",
)


def revenue_roll_forward(batch: DataFrame, orders: DataFrame) -> DataFrame:
    """Break down how upserting ``batch`` changes each region's revenue from ``opening`` to ``closing`` balance.

    The components are ``new_orders``, ``keyless_orders`` (null ``uuid``), ``corrections`` to orders that stay in the
    region, and existing orders that are ``moved_in`` or ``moved_out`` (a negative amount). Nulls count as 0.
    """
    required_columns = ("uuid", "region", "total_revenue")
    sign = F.col(SIGN_COLUMN)
    revenue_deltas = (
        get_signed_changes(
            orders.select(*required_columns),
            batch.select(*required_columns),
            TARGET_SALES.keys,
        )
        .groupBy("uuid", "region")
        .agg(
            F.bool_or(sign < 0).alias("loses"),
            F.bool_or(sign > 0).alias("gains"),
            F.sum(F.col("total_revenue") * sign).alias("amount"),
        )
    )
    # Each window partition has only one row per region, however many rows the order has.
    is_existing_order = F.bool_or("loses").over(Window.partitionBy("uuid"))
    cause = (
        F.when(F.col("uuid").isNull(), "keyless_orders")
        .when(~is_existing_order, "new_orders")
        .when(F.col("loses") & F.col("gains"), "corrections")
        .when(F.col("gains"), "moved_in")
        .otherwise("moved_out")
    )
    amounts = [
        sum_or_zero(F.when(F.col("cause") == name, F.col("amount"))).alias(name)
        for name in _CHANGE_CAUSES
    ]
    return (
        revenue_deltas.select("region", cause.alias("cause"), "amount")
        .union(orders.groupBy("region").agg(F.lit("opening"), F.sum("total_revenue")))
        .groupBy("region")
        .agg(*amounts, sum_or_zero("amount").alias("closing"))
        .withColumns(
            {name: as_money(F.col(name)) for name in (*_CHANGE_CAUSES, "closing")}
        )
    )


def corrected_fields(batch: DataFrame, orders: DataFrame) -> DataFrame:
    """Count, for each field except ``uuid``, the resent orders in a batch that change that field.

    A field changes if its set of values across the order's rows changes. Returns ``column_name``,
    ``resent_orders``, ``changed_orders`` and, among those, ``filled_orders`` (no longer null) and
    ``emptied_orders`` (newly null). A high ``emptied_orders`` count indicates that an export has dropped a column.
    """
    fields = [name for name in ORDER_COLUMNS if name not in TARGET_SALES.keys]
    replaced = materialize(get_replaced_rows(orders, batch, TARGET_SALES.keys))
    resent = get_replaced_rows(batch, replaced, TARGET_SALES.keys)

    def cast_to_strings(df: DataFrame, in_batch: bool) -> DataFrame:
        return df.select(
            "uuid",
            F.lit(in_batch).alias("is_sent"),
            *(F.col(name).cast("string") for name in fields),
        )

    in_target = F.col("was_held")
    in_batch = F.col("is_sent")
    is_null = F.isnull("value")
    change_flags = {
        "changed": in_target != in_batch,
        "filled": is_null & ~in_batch,
        "emptied": is_null & ~in_target,
    }
    return (
        cast_to_strings(replaced, False)
        .union(cast_to_strings(resent, True))
        .unpivot(["uuid", "is_sent"], fields, "column_name", "value")
        .groupBy("uuid", "column_name", "value")
        .agg(
            F.bool_or(~in_batch).alias("was_held"), F.bool_or(in_batch).alias("is_sent")
        )
        .groupBy("uuid", "column_name")
        .agg(*(F.bool_or(flag).alias(name) for name, flag in change_flags.items()))
        .groupBy("column_name")
        .agg(
            F.count("*").alias("resent_orders"),
            *(F.count_if(name).alias(f"{name}_orders") for name in change_flags),
        )
    )
