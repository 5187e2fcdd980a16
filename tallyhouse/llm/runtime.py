"""Shared helpers for corpus operators: Python tasks over Arrow batches and size-aware broadcast joins."""

from __future__ import annotations

import gc
import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tallyhouse.llm.text_arrays import row_ranges
from tallyhouse.sources.files import FileSystem
from tallyhouse.sources.scratch import scratch_folder

T = TypeVar("T")

BROADCAST_BYTES = 64 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "tallyhouse-tasks.zip"
_ship_lock = threading.Lock()
_cache_clear_callbacks: list[Callable[[], None]] = []


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers, whether or not it is installed there."""
    with _ship_lock:
        if not _PACKAGE_DIR.is_dir() or any(
            file.endswith(_ARCHIVE_NAME) for file in spark.sparkContext.listFiles
        ):
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for file in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    file.relative_to(_PACKAGE_DIR.parent).as_posix(), file.read_bytes()
                )
        fs = FileSystem(spark, scratch_folder(spark, "code", lasting=True))
        fs.write_bytes(f"{fs.root}/{_ARCHIVE_NAME}", buffer.getvalue())
        spark.sparkContext.addPyFile(f"{fs.root}/{_ARCHIVE_NAME}")


def kept_for_step(build: Callable[..., T]) -> Callable[..., T]:
    """Cache the latest result of ``build`` across a worker's tasks, until it runs a task from another step."""
    cached = lru_cache(maxsize=1)(build)
    _cache_clear_callbacks.append(cached.cache_clear)
    return cached


@lru_cache(maxsize=1)
def begin_step(step: str) -> None:
    """Release this worker's caches and memory from earlier steps, so that usage does not accumulate across steps."""
    for clear_cache in _cache_clear_callbacks:
        clear_cache()
    gc.collect()
    pa.default_memory_pool().release_unused()
    # Releasing the system pool trims the C heap, which NumPy and the tokenizer also use.
    pa.system_memory_pool().release_unused()


def make_text_udf(
    func: Callable[..., list], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create a UDF from a function that takes Arrow arrays, text column first, and returns a list of values.

    ``func`` receives a few megabytes of text at a time, so its working memory does not depend on Spark's batch size.
    """
    ship_library(SparkSession.active())
    step = uuid.uuid4().hex

    def process_batch(*columns: pa.Array) -> pa.Array:
        begin_step(step)
        chunks = (
            func(*(column[start:end] for column in columns))
            for start, end in row_ranges(columns[0])
        )
        return pa.concat_arrays(
            [pa.array(chunk, return_type) for chunk in chunks]
            or [pa.array([], return_type)]
        )

    # Marked nondeterministic only to stop the optimizer from duplicating the call in every filter on its result.
    return F.arrow_udf(process_batch, from_arrow_type(return_type)).asNondeterministic()


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    ship_library(rows.sparkSession)
    step = uuid.uuid4().hex

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        begin_step(step)
        return func(batches)

    return rows.mapInArrow(process_partition, from_arrow_schema(schema))


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting them in small chunks."""
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 64).columns)
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, size: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches of at most ``size`` rows."""
    rows = iter(rows)
    while chunk := list(islice(rows, size)):
        yield pa.record_batch(
            [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), schema)
            ],
            schema,
        )


def broadcast_if_small(
    materialized_df: DataFrame, row_bytes: Column | int = 64
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size is at most ``BROADCAST_BYTES``.

    Larger DataFrames use a shuffle join. Because the input is materialized, Spark can split skewed join partitions.
    """
    total_bytes = materialized_df.select(F.sum(F.lit(row_bytes))).first()[0] or 0
    return (
        F.broadcast(materialized_df)
        if total_bytes <= BROADCAST_BYTES
        else materialized_df
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]
