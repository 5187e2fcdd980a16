"""Scratch space for intermediate results, on shared storage that survives executor loss.

All data is written under ``spark.checkpoint.dir``. Lazily evaluated results still read from there,
so scratch data is only cleaned up when it is created inside :func:`temporary_scratch`.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import unsorted_writes
from tallyhouse.sources.files import FileSystem

# Codec for full tables of orders or lines, where smaller files are worth the extra CPU time.
HIGH_COMPRESSION_CODEC = "zstd"

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def scratch_folder(spark: SparkSession, prefix: str, lasting: bool = False) -> str:
    """Return a unique path in the shared checkpoint folder. If ``lasting``, it survives :func:`temporary_scratch`."""
    parent = (
        not lasting and _temporary_folder.get()
    ) or f"{_shared_root(spark).rstrip('/')}/tallyhouse"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to scratch as Parquet, optionally partitioned by ``partition_by``, and read them back.

    This truncates lineage in a way that survives executor loss, lets multiple consumers reuse one
    computation with column pruning, and gives the optimizer accurate size statistics.
    """
    folder = scratch_folder(rows.sparkSession, "rows")
    with unsorted_writes(rows.sparkSession) if partition_by else nullcontext():
        rows.write.parquet(folder, partitionBy=partition_by, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect the block's scratch data to a temporary folder that is deleted on exit.

    Data committed to a store is preserved. DataFrames created inside the block cannot be read afterwards.
    """
    temp_folder = scratch_folder(spark, "job")
    context_token = _temporary_folder.set(temp_folder)
    try:
        yield
    finally:
        _temporary_folder.reset(context_token)
        FileSystem(spark, temp_folder).remove(temp_folder)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_root()


@cache
def _local_root() -> str:
    return Path(tempfile.mkdtemp(prefix="tallyhouse-")).as_uri()
