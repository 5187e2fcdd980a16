"""Data quality checks on landing records, before they are cast from strings."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.fields import (
    conform_to_schema,
    null_if_empty,
    parse_order_field,
)
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.schema import (
    DATE_FIELDS,
    LANDED_COLUMNS,
    NUMBER_COLUMNS,
    ORDER_COLUMNS,
    TEXT_WIDTHS,
    Table,
)
from tallyhouse.sources.store import TableStore, Transaction

log = logging.getLogger(__name__)

_RECORD_ID = {"upload_id": "bigint", "line_no": "bigint"}

ACCEPTED_RECORDS = Table("accepted_records", _RECORD_ID | ORDER_COLUMNS)
# Each entry in ``faults`` has the format ``<column>:<reason>``.
QUARANTINED_RECORDS = Table(
    "quarantined_records",
    _RECORD_ID | {"as_landed": "map<string, string>", "faults": "array<string>"},
)
# Combines both schemas so the two tables can be written in a single pass. Each reads only its own columns.
_CHECKED_RECORDS = Table(
    "checked_records",
    {
        **QUARANTINED_RECORDS.columns,
        **LANDED_COLUMNS,
        **NUMBER_COLUMNS,
        "outcome": "string",
    },
)


def validate_landing(store: TableStore, landing: DataFrame) -> None:
    """Route each record to either ``accepted_records`` (typed) or ``quarantined_records`` (raw).

    The quarantine reasons are ``missing_key``, ``bad_number``, ``too_wide`` and ``bad_date``.
    Missing values in non-key columns are allowed. Both tables are overwritten in a single commit.
    """
    is_invalid = F.col("faults").isNotNull()
    observation = Observation()
    raw_values = F.map_from_arrays(F.lit(list(ORDER_COLUMNS)), F.array(*ORDER_COLUMNS))
    validated = (
        with_faults(landing)
        .observe(
            observation,
            F.count_if(~is_invalid).alias("accepted"),
            F.count_if(is_invalid).alias("quarantined"),
        )
        .withColumn("as_landed", F.when(is_invalid, raw_values))
        .withColumn(
            "outcome",
            F.when(is_invalid, QUARANTINED_RECORDS.name).otherwise(
                ACCEPTED_RECORDS.name
            ),
        )
        .withColumns({name: _typed_column(name) for name in ORDER_COLUMNS})
    )

    def write_tables(transaction: Transaction) -> None:
        output_dir = transaction.switch.new_folder()
        conform_to_schema(validated, _CHECKED_RECORDS).write.parquet(
            output_dir, partitionBy="outcome"
        )
        for table in (ACCEPTED_RECORDS, QUARANTINED_RECORDS):
            transaction.replace_with_folder(table, f"{output_dir}/outcome={table.name}")

    store.commit(write_tables)
    log.info("Checked the landed records: %s", observation.get)


def with_faults(landing: DataFrame) -> DataFrame:
    """Add a ``typed_<field>`` column per numeric field and a ``faults`` array of failed checks (null if all pass)."""
    checks = {"uuid:missing_key": null_if_empty(F.col("uuid")).isNull()}
    for name in ORDER_COLUMNS:
        reason = "bad_number" if name in NUMBER_COLUMNS else "too_wide"
        checks[f"{name}:{reason}"] = _is_unusable(
            name, F.col(name), _typed_column(name)
        )
    for name in DATE_FIELDS:
        checks[f"{name}:bad_date"] = (F.col(name) != "") & parse_date(name).isNull()
    # concat_ws skips the nulls from passing checks and, unlike array_compact, supports codegen.
    fault_codes = F.concat_ws(
        ",", *(F.when(failed, fault) for fault, failed in checks.items())
    )
    return (
        landing.withColumns(
            {
                f"typed_{name}": parse_order_field(name, F.col(name))
                for name in NUMBER_COLUMNS
            }
        )
        .withColumn("faults", fault_codes)
        .withColumn("faults", F.split(null_if_empty(F.col("faults")), ","))
    )


def read_faults(store: TableStore) -> DataFrame:
    """Return one row per quarantined record and failed check, with ``column_name``, ``reason`` and ``raw_value``."""
    column_name = F.substring_index("fault", ":", 1)
    return (
        store.read(QUARANTINED_RECORDS)
        .withColumn("fault", F.explode("faults"))
        .select(
            *_RECORD_ID,
            column_name.alias("column_name"),
            F.substring_index("fault", ":", -1).alias("reason"),
            null_if_empty(F.col("as_landed")[column_name]).alias("raw_value"),
        )
    )


def summarise_fault_patterns(faults: DataFrame) -> DataFrame:
    """Group the output of :func:`read_faults` by value pattern to show which formats cause the most rejected rows.

    The pattern (``shape``) masks each run of ASCII letters as ``a`` and each run of digits as ``9``, so ``$1,250``
    becomes ``$9,9``. Dates keep one ``9`` per digit, since the length of each part identifies the format.

    Returns ``row_count``, ``distinct_values`` (a count) and ``commonest_value`` per ``column_name``, ``reason``
    and ``shape``. Ties are broken by ascending code point order.
    """
    masked_value = F.regexp_replace(
        F.regexp_replace("raw_value", "[A-Za-z]+", "a"), "[0-9]", "9"
    )
    is_date = F.col("column_name").isin(*DATE_FIELDS)
    pattern = F.when(is_date, masked_value).otherwise(
        F.regexp_replace(masked_value, "9+", "9")
    )
    return (
        faults.groupBy("column_name", "reason", "raw_value")
        .count()
        .groupBy("column_name", "reason", pattern.alias("shape"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count("raw_value").alias("distinct_values"),
            F.min(F.struct(-F.col("count"), "raw_value"))["raw_value"].alias(
                "commonest_value"
            ),
        )
    )


def profile_columns(landing: DataFrame) -> DataFrame:
    """Return the missing, distinct and unusable value counts and the maximum length for each order column.

    A value is unusable if it is an unparseable number or a string that exceeds the column width.
    Rows are aggregated by value first, so each distinct value is validated only once.
    """
    column_name = F.col("column_name")
    value = F.col("value")
    row_count = F.col("count")
    value_counts = (
        landing.unpivot([], list(ORDER_COLUMNS), "column_name", "value")
        .groupBy(column_name, null_if_empty(value).alias("value"))
        .count()
    )
    checks = [
        F.when(
            column_name == field,
            _is_unusable(field, value, parse_order_field(field, value)),
        )
        for field in ORDER_COLUMNS
    ]
    all_columns = landing.sparkSession.tvf.explode(F.lit(list(ORDER_COLUMNS))).toDF(
        "column_name"
    )
    return (
        value_counts.withColumn("unusable", F.coalesce(*checks))
        .unionByName(all_columns, allowMissingColumns=True)
        .groupBy(column_name)
        .agg(
            sum_or_zero(row_count).alias("row_count"),
            sum_or_zero(F.when(value.isNull(), row_count)).alias("missing_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            sum_or_zero(F.when(F.col("unusable"), row_count)).alias("unusable_count"),
        )
    )


def _is_unusable(name: str, raw_value: Column, typed_value: Column) -> Column:
    if name in NUMBER_COLUMNS:
        return (raw_value != "") & typed_value.isNull()
    return (F.octet_length(raw_value) > TEXT_WIDTHS[name]) & (
        F.length(raw_value) > TEXT_WIDTHS[name]
    )


def _typed_column(name: str) -> Column:
    """Return the typed column for a field in the output of :func:`with_faults`."""
    return (
        F.col(f"typed_{name}") if name in NUMBER_COLUMNS else null_if_empty(F.col(name))
    )
