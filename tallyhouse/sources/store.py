"""Tables stored as plain Parquet folders.

A table consists of all Parquet files under its folder, regardless of the writer. Jobs stage subfolders and commit
them through a :class:`~tallyhouse.sources.publishing.Publisher`. Large tables are partitioned by key, one subfolder
per partition, so an upsert reads and rewrites only the affected partitions. Rows are written by the same task that
reads them; only their keys are shuffled.
"""

from __future__ import annotations

import hashlib
import json
import logging
import math
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.fields import conform_to_schema
from tallyhouse.operators.picking import split_replaced_rows, with_row_positions
from tallyhouse.operators.upsert import get_retained_rows
from tallyhouse.schema import Table, to_dataframe_type
from tallyhouse.session import run_concurrently, unsorted_writes
from tallyhouse.sources.files import input_file_sizes, basename
from tallyhouse.sources.publishing import Publisher, CommitPlan
from tallyhouse.sources.scratch import HIGH_COMPRESSION_CODEC, materialize

log = logging.getLogger(__name__)
T = TypeVar("T")

DEFAULT_PARTITIONS = 64
# Minimum input per task, to limit small files: each task writes a file to every partition it has rows for.
_MIN_TASK_BYTES = 1 << 20

# part=<partition>of<number of partitions>-<id>, or part=keyless-<id> for null-key rows, which upserts never delete.
_PARTITION_FOLDER_PATTERN = re.compile(
    r".*/part=(?P<label>[0-9]+of(?P<count>[0-9]+)|keyless)-\w+"
)


class RewrittenPartitions(NamedTuple):
    """Contents of the affected partitions before and after an upsert. Readable until the transaction ends."""

    before: DataFrame
    after: DataFrame


class TableStore:
    """A set of tables under one root folder, modified through :meth:`commit`.

    Args:
        partitions: Number of partitions for writing large tables. Defaults to each table's current partition count.
    """

    def __init__(
        self, spark: SparkSession, root: str, partitions: int | None = None
    ) -> None:
        self.spark, self.partitions = spark, partitions
        self.publisher = Publisher(spark, root, self.refresh)
        self.root = self.publisher.home

    def folder(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def read(self, table: Table) -> DataFrame:
        """Read the table, which is empty if never written. The result is valid until a job replaces its files."""
        return self.read_stored(table).select(*table.columns)

    def read_stored(self, table: Table) -> DataFrame:
        """Read the table, including its optional columns."""
        self.publisher.settle()
        return _read(
            self.spark,
            table,
            list(filter(self.publisher.files.exists, [self.folder(table)])),
        )

    def commit(
        self, operation: Callable[[Transaction], T], step: str | None = None
    ) -> T | None:
        """Run ``operation`` in a transaction under the exclusive lock, publish its changes, and return its result.

        ``step`` is an idempotency key: each step is committed at most once per store, and repeating it returns None.
        """
        with self.publisher.exclusive():
            if self.is_done(step):
                log.info("Step %s is already done", step)
                return None
            result = operation(transaction := Transaction(self))
            if (plan := transaction.finished()).moves or step:
                self.publisher.publish(plan, step)
                self.refresh(transaction.table_names)
            return result

    def fill(self, table_data: Mapping[Table, DataFrame]) -> None:
        """Overwrite multiple tables in a single commit, e.g. when migrating from another warehouse."""

        def replace_all(transaction: Transaction) -> None:
            run_concurrently(
                self.spark,
                *(
                    partial(transaction.replace, table, df)
                    for table, df in table_data.items()
                ),
            )

        self.commit(replace_all)

    def is_done(self, step: str | None) -> bool:
        """Return whether ``step`` has been committed."""
        return self.publisher.is_done(step)

    def refresh(self, table_names: Collection[str] | None = None) -> None:
        """Refresh cached catalog metadata for the given tables (all by default), if the store has a catalog."""

    def expose(self, table: Table, folder: str) -> None:
        """Register a Parquet folder as an external table, if the store has a catalog."""


class Transaction:
    """Stages one job's changes for :meth:`TableStore.commit`. Reads see the transaction's own writes."""

    def __init__(self, store: TableStore) -> None:
        self.store = store
        self.switch = CommitPlan(store.root)
        self._files = store.publisher.files
        self._found: dict[str, tuple[str, list[str]]] = {}
        self._current: dict[str, list[str]] = {}

    @property
    def table_names(self) -> Collection[str]:
        """Names of the tables read or written in this transaction."""
        return self._current.keys()

    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions for the keys in ``near``."""
        return self.read_stored(table, near).select(*table.columns)

    def read_stored(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Like :meth:`read`, but include the table's optional columns."""
        return _read(
            self.store.spark,
            table,
            self._paths(table) if near is None else self._paths_near(table, near),
        )

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        return self._rewrite(table, self._paths(table), df)[0]

    def replace_with_folder(self, table: Table, staged_path: str) -> None:
        """Overwrite the table with data staged under a ``switch.new_folder()``. A missing folder empties the table."""
        self._paths(table)[:] = filter(self._files.exists, [staged_path])

    def append(self, table: Table, df: DataFrame) -> int:
        """Append ``df`` to the table and return the number of rows written."""
        return self._rewrite(table, [], df)[0]

    def upsert(self, table: Table, df: DataFrame) -> int:
        """Delete existing rows whose keys appear in ``df``, insert all of ``df``, and return the inserted row count."""
        observation = Observation()
        staged_df = materialize(
            conform_to_schema(df, table).observe(
                observation, F.count("*").alias("rows")
            )
        )
        if observation.get["rows"]:
            self.upsert_stored(table, staged_df)
        return observation.get["rows"]

    def upsert_stored(self, table: Table, staged_df: DataFrame) -> RewrittenPartitions:
        """Like :meth:`upsert`, for a file-backed DataFrame that already has the table's stored schema."""
        affected_paths = self._paths_near(table, staged_df)
        existing_df = _read(self.store.spark, table, affected_paths)
        if table.partition_key and affected_paths:
            retained_df = split_replaced_rows(
                with_row_positions(existing_df),
                staged_df,
                table.keys,
                table.nulls_match,
            ).others
            retained_df = retained_df.select(*existing_df.columns)
        else:
            retained_df = get_retained_rows(
                existing_df, staged_df, table.keys, table.nulls_match
            )
        _, written_paths = self._rewrite(
            table, affected_paths, retained_df.unionByName(staged_df)
        )
        return RewrittenPartitions(
            existing_df, _read(self.store.spark, table, written_paths)
        )

    def state(self, table: Table) -> str:
        """Return a fingerprint of the table's folder listing, used to detect changes by any writer."""
        return hashlib.sha256(
            repr(sorted(map(self._published_name, self._paths(table)))).encode()
        ).hexdigest()[:32]

    def note(self, table: Table, key: str) -> int | str | None:
        """Return the metadata value saved by :meth:`set_note`, or None if unset or the table has since changed."""
        path = self._note_file(table, key)
        return (
            json.loads(self._files.read_text(path))
            if self._files.exists(path)
            else None
        )

    def set_note(self, table: Table, key: str, value: int | str) -> None:
        """Save a metadata value for the table's current state in this transaction."""
        if not self._files.exists(path := self._note_file(table, key)):
            self._files.write_text(path, json.dumps(value))

    def finished(self) -> CommitPlan:
        """Finalize the commit plan with the renames for all modified tables. Tables with only appends come first."""
        for name in sorted(
            self._found,
            key=lambda name: not {*self._found[name][1]} <= {*self._current[name]},
        ):
            folder, original_paths = self._found[name]
            for path in sorted({*original_paths} - {*self._current[name]}):
                self.switch.retire(path)
            for path in sorted({*self._current[name]} - {*original_paths}):
                self.switch.install(path, f"{folder}/{self._published_name(path)}")
        return self.switch

    def _paths(self, table: Table) -> list[str]:
        if table.name not in self._current:
            folder = self.store.folder(table)
            self._found[table.name] = folder, self._files.children(folder)
            self._current[table.name] = list(self._found[table.name][1])
        return self._current[table.name]

    def _paths_near(self, table: Table, df: DataFrame) -> list[str]:
        """Prune the table's paths to those that may contain keys from ``df``.

        Paths outside the current partitioning scheme, such as files inserted with SQL, may contain any key
        and are always included.
        """
        if not (table.partition_key and self._paths(table)):
            return list(self._paths(table))
        labels = {
            label for (label,) in df.select(self._partition(table)).distinct().collect()
        } - {"keyless"}
        prunable_counts = (None, str(self._partition_count(table)))
        matches = (
            (path, _PARTITION_FOLDER_PATTERN.fullmatch(path))
            for path in self._paths(table)
        )
        return [
            path
            for path, match in matches
            if not match
            or match["label"] in labels
            or match["count"] not in prunable_counts
        ]

    def _rewrite(
        self, table: Table, replaced_paths: Sequence[str], df: DataFrame
    ) -> tuple[int, list[str]]:
        folder = self.switch.new_folder()
        observation = Observation()
        df = conform_to_schema(df, table)
        if table.partition_key:
            label = F.concat(self._partition(table), F.lit(f"-{basename(folder)[:12]}"))
            df = _coalesce_small_input(df.withColumn("part", label))
        with unsorted_writes(df.sparkSession):
            observed_df = df.observe(observation, F.count("*").alias("rows"))
            observed_df.write.parquet(
                folder,
                partitionBy=table.partition_key and "part",
                compression=HIGH_COMPRESSION_CODEC,
            )
        row_count = observation.get.get("rows", 0)
        written_paths = (
            self._files.children(folder)
            if table.partition_key or not row_count
            else [folder]
        )
        self._current[table.name] = (
            sorted({*self._paths(table)} - {*replaced_paths}) + written_paths
        )
        return row_count, written_paths

    def _partition(self, table: Table) -> Column:
        num_partitions = self._partition_count(table)
        return F.expr(
            f"coalesce(concat(pmod({table.partition_key}, {num_partitions}), 'of{num_partitions}'), 'keyless')"
        )

    def _partition_count(self, table: Table) -> int:
        matches = filter(
            None, map(_PARTITION_FOLDER_PATTERN.fullmatch, self._paths(table))
        )
        existing_count = max((int(match["count"] or 0) for match in matches), default=0)
        return self.store.partitions or existing_count or DEFAULT_PARTITIONS

    def _note_file(self, table: Table, key: str) -> str:
        return f"{self.store.root}/_notes/{table.name}-{self.state(table)}-{key}"

    def _published_name(self, path: str) -> str:
        """Return the name that a file or folder has in its table's folder once published."""
        if not path.startswith(
            self.switch.staging
        ) or _PARTITION_FOLDER_PATTERN.fullmatch(path):
            return basename(path)
        return "part=" + path.removeprefix(self.switch.staging).partition("/")[0]


def _coalesce_small_input(df: DataFrame) -> DataFrame:
    """Coalesce a small input into fewer tasks. If its size is unknown (no input files), rebalance by ``part``."""
    total_bytes = 0
    threshold_bytes = _MIN_TASK_BYTES * df.sparkSession.sparkContext.defaultParallelism
    for total_bytes in accumulate(input_file_sizes(df)):
        if total_bytes >= threshold_bytes:
            return df
    return (
        df.coalesce(math.ceil(total_bytes / _MIN_TASK_BYTES))
        if total_bytes
        else df.hint("rebalance", "part")
    )


def _read(spark: SparkSession, table: Table, paths: Sequence[str]) -> DataFrame:
    if paths:
        return spark.read.schema(table.schema).parquet(*paths, recursiveFileLookup=True)
    null_columns = ", ".join(
        f"CAST(NULL AS {to_dataframe_type(dtype)}) AS {name}"
        for name, dtype in table.stored_columns.items()
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")
