"""Compare Spark results with the output of their reference SQL as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.definitions import with_shared_subqueries
from tallyhouse.sources.extracts import EXTRACTS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables of an extract."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for extract in EXTRACTS:
            connection.read_parquet(
                str(Path(data_dir, f"{extract.name}.parquet"))
            ).create_view(extract.name)
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a query and return its rows as tuples. It may reference the shared subqueries of the SQL definitions."""
    return list(
        zip(
            *(
                column.to_pylist()
                for column in run_sql(with_shared_subqueries(sql), data_dir).columns
            )
        )
    )


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, may_be_empty: bool = False
) -> None:
    """Assert that column names, order, types and row multisets match. Only floats are compared with a tolerance."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert expected.num_rows or may_be_empty, "the data gives this query nothing to do"
    assert _normalised_schema(actual) == _normalised_schema(expected)

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    actual_counts = Counter(_to_tuples(actual, exact_columns))
    expected_counts = Counter(_to_tuples(expected, exact_columns))
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert (
        not unexpected and not missing
    ), f"{exact_columns}\nsurplus: {unexpected}\nlacking: {missing}"

    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    for actual_row, expected_row in zip(
        _to_tuples(actual.sort_by(sort_keys), float_columns),
        _to_tuples(expected.sort_by(sort_keys), float_columns),
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{float_columns}: {actual_row} is not {expected_row}"


def _normalised_schema(table: pa.Table) -> list[tuple[str, str]]:
    types = [
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    ]
    return list(zip(table.column_names, types))


def _to_tuples(table: pa.Table, columns: list[str]) -> list[tuple]:
    return list(zip(*(table[name].to_pylist() for name in columns)))


def _is_close(ours: float | None, theirs: float | None) -> bool:
    if ours is None or theirs is None:
        return ours is theirs
    return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
