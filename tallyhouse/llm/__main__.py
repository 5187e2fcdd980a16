"""Apply one corpus operator to a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.llm import queries
from tallyhouse.sources.scratch import temporary_scratch


def main(argv: Sequence[str] | None = None) -> None:
    query_names = [
        name
        for name, func in inspect.getmembers(queries, inspect.isfunction)
        if func.__module__ == queries.__name__
    ]
    parser = ArgumentParser(prog="tallyhouse.llm", description=__doc__)
    parser.add_argument("query", choices=query_names)
    parser.add_argument(
        "corpus", help="the folder with documents, pages, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tallyhouse {args.query}").getOrCreate()
    with temporary_scratch(spark):
        getattr(queries, args.query)(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
