"""Type casting, width validation and row comparison for the 14 order fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import parse_amount, parse_integer
from tallyhouse.schema import (
    NUMBER_COLUMNS,
    ORDER_COLUMNS,
    TEXT_WIDTHS,
    Table,
    to_dataframe_type,
    text_width,
)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.when(text != "", text)


def parse_order_field(name: str, text: Column) -> Column:
    """Parse raw ``text`` as the type of order field ``name``, returning null if it is empty or malformed."""
    sql_type = NUMBER_COLUMNS.get(name)
    if sql_type is None:
        return null_if_empty(text)
    parse = parse_amount if sql_type.startswith("decimal") else parse_integer
    return parse(text, sql_type)


def cast_order_fields(records: DataFrame) -> DataFrame:
    """Cast the order fields of ``records`` from strings to their schema types. Other columns pass through."""
    return records.withColumns(
        {name: parse_order_field(name, F.col(name)) for name in ORDER_COLUMNS}
    )


def exceeds_column_width() -> Column:
    """Return whether any text field of an order exceeds its warehouse column width, in code points. Never null."""
    predicate = " OR ".join(
        _exceeds_width_sql(name, width) for name, width in TEXT_WIDTHS.items()
    )
    return F.expr(f"({predicate}) IS TRUE")


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select columns by name, ordered and cast to match the table schema. Oversized text values fail the job."""
    missing_optional = set(table.optional) - set(df.columns)

    def build_column_sql(name: str, sql_type: str) -> str:
        if name in missing_optional:
            return "NULL"
        if width := text_width(sql_type):
            error = (
                f"raise_error('A value of {table.name}.{name} does not fit {sql_type}')"
            )
            return f"IF({_exceeds_width_sql(name, width)}, {error}, {name})"
        return name

    columns = table.stored_columns.items()
    return df.selectExpr(
        *(
            f"CAST({build_column_sql(name, sql_type)} AS {to_dataframe_type(sql_type)}) AS {name}"
            for name, sql_type in columns
        )
    )


def _exceeds_width_sql(column: str, width: int) -> str:
    # Check byte length first: it is O(1) and short-circuits the code point count for nearly every value.
    return f"octet_length({column}) > {width} AND length({column}) > {width}"


def normalize_name(column: str) -> Column:
    """Trim and lowercase a name to handle inconsistent source formatting."""
    return F.lower(F.trim(column))


def content_digest() -> Column:
    """Return an aggregate checksum that matches for groups with the same order rows, including duplicates.

    It consists of the row count and two independent sums of 64-bit row hashes. Sums are order-independent
    and partially aggregated before the shuffle, so a group of any size reduces to three numbers.
    """
    # xxhash64 skips nulls, so without null flags, swapping a value with an adjacent null would not change the hash.
    hash_inputs = [*ORDER_COLUMNS, *(F.isnull(name) for name in ORDER_COLUMNS)]
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28,0)")).alias(
            f"sum_{seed}"
        )
        for seed in (1, 2)
    ]
    return F.struct(F.count("*").alias("row_count"), *hash_sums)
