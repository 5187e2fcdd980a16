"""Helpers for building small test inputs. All names and amounts in the tests are synthetic."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schema import (
    CSV_HEADERS,
    ORDER_COLUMNS,
    TARGET_SALES,
    to_dataframe_type,
)
from tallyhouse.sources.store import TableStore

HEADER = ",".join(CSV_HEADERS.values())
# Order IDs this far apart fall in different partitions.
UUID_RANGE_SIZE = 1 << 24
NEW_YEAR = datetime(2025, 1, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(
    columns: Mapping[str, str], rows: Iterable[Mapping[str, object] | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples in column order or from dicts. Missing columns are null."""
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]

    def make_column(name: str, sql_type: str) -> pa.Array:
        values = [row.get(name) for row in row_dicts]
        if sql_type.startswith("decimal"):
            decimals = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            return pa.array(
                decimals, pa.decimal128(*map(int, re.findall(r"\d+", sql_type)))
            )
        return pa.array(values, _ARROW_TYPES[to_dataframe_type(sql_type)])

    return pa.table(
        {name: make_column(name, sql_type) for name, sql_type in columns.items()}
    )


def make_df(
    spark: SparkSession,
    columns: Mapping[str, str],
    rows: Iterable[Mapping[str, object] | tuple],
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(columns, rows))


def orders(spark: SparkSession, *rows: Mapping[str, object] | tuple) -> DataFrame:
    """Build a typed orders DataFrame. Tuples fill the leading columns: ``uuid``, ``country``, ``item_type``, etc."""
    return make_df(spark, ORDER_COLUMNS, rows)


def make_delivery(
    spark: SparkSession, upload_id: int, *rows: Mapping[str, object] | tuple
) -> DataFrame:
    """Build :func:`orders` rows tagged with ``upload_id`` and an upload time that many days after ``NEW_YEAR``."""
    lineage_columns = {
        "source_uploaded_at": F.lit(make_timestamp(days=upload_id)),
        "source_upload_id": F.lit(upload_id).cast("bigint"),
    }
    return orders(spark, *rows).withColumns(lineage_columns)


def upsert_orders(
    store: TableStore, *rows: Mapping[str, object] | tuple, step: str | None = None
) -> int | None:
    return store.commit(
        lambda transaction: transaction.upsert(
            TARGET_SALES, orders(store.spark, *rows)
        ),
        step,
    )


def make_payload(key: str, sequencer: str | None = None) -> str:
    """Build the JSON storage notification for a single write to ``key``."""
    s3_object = {"key": key} | ({"sequencer": sequencer} if sequencer else {})
    return json.dumps(
        {"Records": [{"s3": {"bucket": {"name": "drop"}, "object": s3_object}}]}
    )


def row_multiset(rows: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in ``columns`` (all columns by default)."""
    table = rows.select(*(columns or rows.columns)).toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def make_timestamp(**offset: float) -> datetime:
    return NEW_YEAR + timedelta(**offset)


def write_csv(path: Path, *records: Mapping[str, object] | tuple) -> Path:
    """Write an unquoted CSV file with the standard header. Records take the same form as :func:`orders` rows."""
    record_dicts = [
        record if isinstance(record, Mapping) else dict(zip(ORDER_COLUMNS, record))
        for record in records
    ]
    lines = [
        ",".join(str(record.get(name, "")) for name in ORDER_COLUMNS)
        for record in record_dicts
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([HEADER, *lines, ""]), encoding="utf-8")
    return path


def list_data_files(folder: str) -> set[Path]:
    return set(Path(folder.removeprefix("file:")).rglob("*.parquet"))


def get_executed_plan(rows: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
