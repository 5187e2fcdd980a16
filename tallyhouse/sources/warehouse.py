"""The six staging and target tables, registered as a database in the Spark catalog."""

from __future__ import annotations

import json
import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schema import WAREHOUSE_TABLES, Table, to_ddl, to_dataframe_type
from tallyhouse.sources.scratch import HIGH_COMPRESSION_CODEC
from tallyhouse.sources.store import TableStore

_CATALOG_TABLES = {table.name: table for table in WAREHOUSE_TABLES}
_RECURSIVE_LOOKUP_OPTION = "recursiveFileLookup"


class Warehouse(TableStore):
    """A :class:`TableStore` whose six sales tables are registered in the catalog as plain Parquet tables.

    Table locations are resolved from the catalog, so jobs and SQL always see the same data, and either may modify it
    between jobs. After the first load, the curated layer is also registered as ``curated_orders``.

    Args:
        database: An existing database; see :meth:`create`.
        root: Folder for new tables and internal job files, under the database location by default. Must be on the
            same file system as the tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        root: str | None = None,
        partitions: int | None = None,
    ) -> None:
        self.database = _validate_database_name(database)
        super().__init__(
            spark,
            root or f"{_database_location(spark, database)}/tallyhouse",
            partitions,
        )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        root: str | None = None,
        partitions: int | None = None,
    ) -> Warehouse:
        """Create the database and the six tables if they do not exist. Existing tables keep their location and data.

        If the catalog was lost but the data files remain, the tables are re-registered with their existing data.
        """
        location_clause = f"LOCATION {_to_sql_literal(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_validate_database_name(database)} {location_clause}"
        )
        warehouse = cls(spark, database, root, partitions)
        existing_tables = warehouse.sales_tables()
        for table in WAREHOUSE_TABLES:
            if table.name not in existing_tables:
                warehouse.publisher.files.make_folder(f"{warehouse.root}/{table.name}")
                warehouse._declare(table, f"{warehouse.root}/{table.name}")
            elif warehouse.table(table).dtypes != [
                (name, to_dataframe_type(dtype))
                for name, dtype in table.columns.items()
            ]:
                raise warehouse._misfit(table)
        warehouse.publisher.settle()
        return warehouse

    def sales_tables(self) -> list[str]:
        """Return the database's table names that contain ``sales``, read from the catalog and sorted."""
        tables_df = self.spark.sql(f"SHOW TABLES IN {self.database}")
        sales_tables_df = tables_df.filter(
            ~F.col("isTemporary") & F.col("tableName").like("%sales%")
        )
        return sorted(row.tableName for row in sales_tables_df.collect())

    def name(self, table: Table) -> str:
        return f"{self.database}.{table.name}"

    def table(self, table: Table) -> DataFrame:
        """Read the table through the catalog, as a SQL query would."""
        return self.spark.table(self.name(table))

    def folder(self, table: Table) -> str:
        if table.name not in _CATALOG_TABLES:
            return super().folder(table)
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name(table)} AS JSON").collect()[
                0
            ][0]
        )
        if metadata.get("provider", "").lower() != "parquet" or metadata.keys() & {
            "partition_columns",
            "bucket_columns",
        }:
            raise self._misfit(_CATALOG_TABLES[table.name])
        if (
            metadata.get("storage_properties", {}).get(_RECURSIVE_LOOKUP_OPTION)
            != "true"
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} SET SERDEPROPERTIES ('{_RECURSIVE_LOOKUP_OPTION}' = 'true')"
            )
        return metadata["location"].rstrip("/")

    def refresh(self, table_names: Collection[str] | None = None) -> None:
        for table in WAREHOUSE_TABLES:
            if table_names is None or table.name in table_names:
                self.spark.sql(f"REFRESH TABLE {self.name(table)}")

    def expose(self, table: Table, folder: str) -> None:
        self._declare(table, folder)
        self.spark.sql(
            f"ALTER TABLE {self.name(table)} SET LOCATION {_to_sql_literal(folder)}"
        )

    def _declare(self, table: Table, folder: str) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({to_ddl(table.columns)}) USING parquet "
            f"OPTIONS ('{_RECURSIVE_LOOKUP_OPTION}' = 'true', 'compression' = '{HIGH_COMPRESSION_CODEC}') LOCATION {_to_sql_literal(folder)}"
        )

    def _misfit(self, table: Table) -> ValueError:
        return ValueError(
            f"{self.name(table)} exists, but is not a plain Parquet table of ({to_ddl(table.columns)})"
        )


def _to_sql_literal(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _database_location(spark: SparkSession, database: str) -> str:
    return dict(spark.sql(f"DESCRIBE DATABASE {database}").collect())["Location"]


def _validate_database_name(database: str) -> str:
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(
            f"A database name may hold only letters, digits and underscores: {database!r}"
        )
    return database
