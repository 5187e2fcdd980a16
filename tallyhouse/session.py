"""Helpers for creating a Spark session and running concurrent jobs in it."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# A task that writes to more partition directories than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 72

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_unsorted_writes: Counter[SparkSession] = Counter()
_unsorted_writes_lock = threading.Lock()


def create_local_session(
    cores: int, memory: str = "4g", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for a single machine. On a cluster, ``spark-submit`` supplies the configuration.

    No result depends on these settings, so any session can be passed to the library.
    """
    default_conf = {
        "spark.driver.memory": memory,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tallyhouse")
    return builder.config(map={**default_conf, **(extra_conf or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run ``jobs`` concurrently and return their results in order.

    Waits for all jobs to finish, then raises the first exception in submission order, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers so that partitioned writes avoid sorting and spilling rows.

    An existing session setting is left unchanged. Otherwise, the setting is unset when the last active context exits.
    """
    with _unsorted_writes_lock:
        if (
            owns_conf := spark in _unsorted_writes
            or spark.conf.get(_MAX_WRITERS_CONF, None) is None
        ):
            spark.conf.set(_MAX_WRITERS_CONF, MAX_OPEN_FILES)
            _unsorted_writes[spark] += 1
    try:
        yield
    finally:
        with _unsorted_writes_lock:
            if owns_conf:
                _unsorted_writes[spark] -= 1
                if not _unsorted_writes[spark]:
                    del _unsorted_writes[spark]
                    spark.conf.unset(_MAX_WRITERS_CONF)
