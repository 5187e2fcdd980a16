"""Range partitioning by document id, for distributed processing that must preserve corpus order."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENTS_PER_RANGE = 2048
MAX_RANGES = 100_000
# Null ids map to the same ranges as this id and sort before it.
LOWEST_ID = -(1 << 63)

_SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class IdRanges:
    """Contiguous id ranges. ``last_ids[i]`` is the inclusive upper bound of range ``i``; the final range is unbounded.

    A heavily skewed id is the upper bound of several ranges, and its rows are distributed across them.
    """

    last_ids: tuple[int, ...]

    @classmethod
    def of(
        cls, documents: DataFrame, documents_per_range: int = DOCUMENTS_PER_RANGE
    ) -> IdRanges:
        """Build ranges with roughly equal row counts, enlarging them if there would be more than ``MAX_RANGES``.

        Boundaries are sampled by hash, so they are deterministic and independent of input partitioning.
        """
        range_size = max(documents_per_range, math.ceil(documents.count() / MAX_RANGES))
        samples_per_range = min(_SAMPLES_PER_RANGE, range_size)
        rows_per_sample = range_size // samples_per_range
        sample_counts = (
            documents.groupBy(_fill_null_id(F.col("doc_id")).alias("id"))
            .count()
            .selectExpr(
                "id",
                f"(count + pmod(xxhash64(id), {rows_per_sample})) div {rows_per_sample} AS probes",
            )
            .filter("probes > 0")
        )
        sampled_ids = sorted(
            row.id for row in sample_counts.collect() for _ in range(row.probes)
        )
        return cls(tuple(sampled_ids[samples_per_range - 1 : -1 : samples_per_range]))

    def __len__(self) -> int:
        return len(self.last_ids) + 1

    def number(self, doc_id: Column) -> Column:
        """Return the index of the first range that contains ``doc_id``."""
        return self._count_ends(lambda last_id: last_id < _fill_null_id(doc_id))

    def last_id(self, range_index: Column) -> Column:
        """Return a range's inclusive upper bound, or null for the final range."""
        return F.get(
            F.from_json(F.lit(str(list(self.last_ids))), "array<long>"), range_index
        )

    def in_order(self, documents: DataFrame, content_col: str) -> DataFrame:
        """Add a ``range`` column and repartition to one partition per range, sorted by id and ``content_col``."""
        doc_id = F.col("doc_id")
        first_range = F.col("range")
        num_ranges = (
            self._count_ends(lambda last_id: last_id <= _fill_null_id(doc_id))
            - first_range
        )
        salt = F.when(doc_id == LOWEST_ID, -1).otherwise(F.hash(content_col))
        offset = F.when(
            self.last_id(first_range + 1) == _fill_null_id(doc_id),
            F.pmod(salt, num_ranges),
        ).otherwise(0)
        with_range = documents.withColumn("range", self.number(doc_id)).withColumn(
            "range", first_range + offset
        )
        return with_range.repartitionById(len(self), "range").sortWithinPartitions(
            "doc_id", content_col
        )

    def _count_ends(self, predicate: Callable[[Column], Column]) -> Column:
        """Count the leading ``last_ids`` that satisfy ``predicate``, using binary search."""
        steps = F.lit([1 << power for power in reversed(range(len(self).bit_length()))])
        return F.aggregate(
            steps,
            F.lit(0),
            lambda acc, step: F.when(
                predicate(self.last_id(acc + step - 1)), acc + step
            ).otherwise(acc),
        )


def _fill_null_id(doc_id: Column) -> Column:
    return F.coalesce(doc_id, F.lit(LOWEST_ID))
