"""Pre-load validation of raw CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import EXPECTED_NAMES, expected_only, split_fields
from tallyhouse.schema import CSV_HEADERS, Table
from tallyhouse.sources.csv_drop import lines_of_bodies, with_header
from tallyhouse.sources.store import TableStore

MALFORMED_LINES = Table(
    "malformed_lines",
    {
        "file": "string",
        "line_no": "bigint",
        "expected_fields": "int",
        "found_fields": "int",
        "raw_line": "string",
    },
    keys=("file",),
)


def check_headers(files: DataFrame) -> DataFrame:
    """Validate the header in the ``body`` of each ``file`` against the expected columns.

    Returns the ``missing_columns``, the number of ``extra_columns``, the ``record_count``, whether the
    header has the ``standard_layout``, and a ``status``, which is the first match among ``empty``,
    ``missing_columns``, ``repeated_columns``, ``no_records`` and ``ok``.
    """
    header_names = F.coalesce("names", F.array())
    missing = [
        F.when(~F.array_contains(header_names, header.lower()), header)
        for header in CSV_HEADERS.values()
    ]
    status = (
        F.when(F.col("names").isNull(), "empty")
        .when(F.col("missing_columns") != "", "missing_columns")
        .when(F.col("matched") > len(CSV_HEADERS), "repeated_columns")
        .when(F.col("record_count") == 0, "no_records")
        .otherwise("ok")
    )
    return (
        with_header(files)
        .withColumns(
            {
                "missing_columns": F.concat_ws(",", *missing),
                "matched": F.size(expected_only(header_names)),
            }
        )
        .select(
            "file",
            status.alias("status"),
            "missing_columns",
            (F.size(header_names) - F.col("matched")).alias("extra_columns"),
            "record_count",
            (header_names == F.lit(EXPECTED_NAMES)).alias("standard_layout"),
        )
    )


def quarantine_malformed_lines(store: TableStore, files: DataFrame) -> int:
    """Upsert records that a permissive read would pad or truncate into ``malformed_lines`` and return the count.

    Each row has the ``raw_line`` to report to the sender, the header's ``expected_fields`` and its ``found_fields``.

    Args:
        files: One row per ``file``, with its ``body``.
    """
    records = lines_of_bodies(files).filter("layout IS NOT NULL AND NOT is_header")
    field_counts = records.select(
        "file",
        "line_no",
        F.col("layout.field_count").alias("expected_fields"),
        F.size(split_fields(F.col("line"), F.col("separator"))).alias("found_fields"),
        F.col("line").alias("raw_line"),
    )
    malformed = field_counts.filter(F.col("found_fields") != F.col("expected_fields"))
    return store.commit(
        lambda transaction: transaction.upsert(MALFORMED_LINES, malformed)
    )
