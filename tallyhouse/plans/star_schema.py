"""Star schema for reporting tools: an order fact table and three dimensions.

A dimension member's surrogate key is a hash of its values, so keys are stable and facts need no lookup join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum
from tallyhouse.schema import ORDER_COLUMNS, ORDER_RANGE_EXPR, Table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore, Transaction


@dataclass(frozen=True)
class Dimension:
    """A dimension with one member per distinct combination of the given order fields. Null counts as a value."""

    name: str
    fields: tuple[str, ...]

    @property
    def table(self) -> Table:
        column_types = {field: ORDER_COLUMNS[field] for field in self.fields}
        return Table(
            f"{self.name}_dimension",
            column_types | {"first_load": "int", "member_key": "bigint"},
        )

    @property
    def fact_column(self) -> str:
        return f"{self.name}_key"

    def key(self) -> Column:
        return F.xxhash64(*self.fields, *map(F.isnull, self.fields))


DIMENSIONS = (
    Dimension("market", ("region", "country")),
    Dimension("item", ("item_type",)),
    Dimension("handling", ("sales_channel", "order_priority")),
)
_FIELDS = [field for dimension in DIMENSIONS for field in dimension.fields]

ORDER_FACTS = Table(
    "order_facts",
    {
        name: data_type
        for name, data_type in ORDER_COLUMNS.items()
        if name not in _FIELDS
    }
    | {dimension.fact_column: "bigint" for dimension in DIMENSIONS},
    keys=("uuid",),
    partition_key=ORDER_RANGE_EXPR,
)
_LOADS = Table("order_fact_loads", {"id": "int"})


def load_star_schema(
    store: TableStore, orders: DataFrame, run_id: str | None = None
) -> None:
    """Insert new dimension members from ``orders`` and upsert the facts by ``uuid``, in one commit.

    Raises:
        ValueError: If two members' surrogate keys collide. No changes are committed.
    """

    def load_tables(transaction: Transaction) -> None:
        load_id = transaction.read(_LOADS).count() + 1
        transaction.append(
            _LOADS, store.spark.range(load_id, load_id + 1, numPartitions=1)
        )
        in_use = materialize(
            orders.select(*_FIELDS).distinct().withColumn("first_load", F.lit(load_id))
        )
        run_concurrently(
            store.spark,
            *(
                partial(_add_members, transaction, dimension, in_use)
                for dimension in DIMENSIONS
            ),
        )
        transaction.upsert(
            ORDER_FACTS,
            orders.withColumns({dim.fact_column: dim.key() for dim in DIMENSIONS}),
        )

    store.commit(load_tables, run_id and f"{run_id}/{ORDER_FACTS.name}")


def member_figures(store: TableStore) -> DataFrame:
    """Return every member of every dimension with the ``order_count`` and ``total_revenue`` of its facts."""
    facts = store.read(ORDER_FACTS)

    def aggregate_by_member(dimension: Dimension) -> DataFrame:
        metrics = facts.groupBy(F.col(dimension.fact_column).alias("member_key")).agg(
            F.count("*").alias("order_count"),
            money_sum("total_revenue").alias("total_revenue"),
        )
        members = store.read(dimension.table).withColumn(
            "dimension_name", F.lit(dimension.name)
        )
        return members.join(metrics, "member_key", "left").fillna({"order_count": 0})

    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(aggregate_by_member, DIMENSIONS),
    )
    return combined.select(
        "dimension_name",
        *_FIELDS,
        "first_load",
        "member_key",
        "order_count",
        "total_revenue",
    )


def _add_members(
    transaction: Transaction, dimension: Dimension, in_use: DataFrame
) -> None:
    members = in_use.select(
        *dimension.fields, "first_load", dimension.key().alias("member_key")
    ).distinct()
    existing_members = transaction.read(dimension.table)
    join_conditions = [
        members[field].eqNullSafe(existing_members[field]) for field in dimension.fields
    ]
    if transaction.append(
        dimension.table, members.join(existing_members, join_conditions, "left_anti")
    ):
        if (
            not transaction.read(dimension.table)
            .groupBy("member_key")
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            raise ValueError(
                f"Two members of the {dimension.name} dimension have the same key"
            )
