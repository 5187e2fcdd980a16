"""Helpers for declaring CLI commands, and their shared options."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.warehouse import Warehouse

Job = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Option:
    """A CLI argument's name and its ``argparse`` settings."""

    name: str
    settings: Mapping[str, object]


@dataclass(frozen=True)
class Command:
    """A named CLI subcommand that runs a job. The job's docstring is its help text."""

    name: str
    job: Job
    options: Sequence[Option]


def option(name: str, description: str, **settings: object) -> Option:
    return Option(name, {"help": description, **settings})


def choice(name: str, choices: Mapping[str, object]) -> Option:
    """Build a positional argument restricted to the keys of ``choices``."""
    return option(name, "one of: %(choices)s", choices=sorted(choices), metavar=name)


def command(name: str, *options: Option) -> Callable[[Job], Command]:
    return lambda job: Command(name, job, options)


WAREHOUSE_OPTIONS = (
    option("--database", "the warehouse's database; created if absent", required=True),
    option("--location", "the database's folder, if it has to be created"),
    option(
        "--partitions",
        "how many key partitions large tables are to have; by default, as many as now",
        type=int,
    ),
)
SOURCE_OPTION = option("--source", "the folder of CSV files", required=True)
MULTILINE_OPTION = option(
    "--multiline", "allow line breaks inside quoted fields", action="store_true"
)
SEPARATORS_OPTION = option(
    "--separators",
    "the characters that may separate a file's fields, such as ',;'",
    default=",",
)
LANDING_OPTIONS = (
    SOURCE_OPTION,
    MULTILINE_OPTION,
    option("--curated", "the folder of the curated Parquet layer", required=True),
)
RUN_ID_OPTION = option(
    "--run-id",
    "names the run; repeating a command with the same id does only what is left",
)
DATA_OPTION = option(
    "--data", "the folder of an extract's Parquet tables", required=True
)
OUTPUT_OPTION = option(
    "--output",
    "a new folder for the result as Parquet; by default its first rows are shown",
)


def open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse.create(
        spark, args.database, args.location, partitions=args.partitions
    )


def write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)
