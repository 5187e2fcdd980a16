"""Models stored as lookup tables.

A model has a few named *terms*. Each term maps an order to a *cell*, such as its priority or price bin,
and the model stores one fitted value per term and cell. Fitting is therefore an aggregation, scoring
is a join, and the model can be stored, versioned and read like any other table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import join_lookup
from tallyhouse.schema import Table
from tallyhouse.sources.store import TableStore, Transaction

Terms = Mapping[str, Sequence[Column | str]]


class EmptyTrainingSetError(ValueError):
    """Raised when there are no training rows. Any previously saved model is left unchanged."""


def model_table(name: str, value_type: str) -> Table:
    return Table(name, {"term": "string", "cell": "array<string>", "value": value_type})


def cell_key(features: Sequence[Column | str]) -> Column:
    """Build a cell's join key from ``features``. Nulls are treated as regular values."""
    string_cols = [
        (F.col(feature) if isinstance(feature, str) else feature).cast("string")
        for feature in features
    ]
    return F.array(*string_cols).cast("array<string>")


def explode_term_cells(df: DataFrame, terms: Terms, *keep_cols: str) -> DataFrame:
    """Explode each row into one row per term, with ``term``, ``cell`` and the columns in ``keep_cols``."""
    cells = [
        F.struct(F.lit(term).alias("term"), cell_key(features).alias("cell"))
        for term, features in terms.items()
    ]
    return df.select(F.inline(F.array(*cells)), *keep_cols)


def with_fitted_values(df: DataFrame, model: DataFrame, terms: Terms) -> DataFrame:
    """Add a column named after each term with the fitted value for the row's cell, or null if the cell is unseen."""
    for term, features in terms.items():
        term_values = model.filter(F.col("term") == term).select(
            "cell", F.col("value").alias(term)
        )
        df = join_lookup(
            df.withColumn("cell", cell_key(features)), term_values, ["cell"], "left"
        ).drop("cell")
    return df


def get_global_value(model: DataFrame, term: str) -> Column:
    """Return the single fitted value of a term with no features as a literal column."""
    return F.lit(model.filter(F.col("term") == term).first().value)


def save_model(store: TableStore, table: Table, model: DataFrame) -> None:
    def save(transaction: Transaction) -> None:
        if not transaction.replace(table, model):
            raise EmptyTrainingSetError(f"No rows to fit {table.name} to")

    store.commit(save)


def load_model(store: TableStore, table: Table) -> DataFrame:
    if (model := store.read(table)).isEmpty():
        raise LookupError(f"{store.root} holds no {table.name}; fit it first")
    return model


def log_bin(amount: Column, width: float) -> Column:
    """Return the log-scale bin index of ``amount``, or null if it is not positive."""
    return F.floor(F.ln(amount) / width)
