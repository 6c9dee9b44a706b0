"""Register folders as external tables and query them with SQL. This module never moves or deletes files."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordersift.folders import Folder
from ordersift.functions.text import quote_name
from ordersift.sources.published import read_digest_mapping

_DEFINITION_PROPERTY = "ordersift.definition"


def _sql_literal(text: str) -> str:
    """Quote text as a SQL string literal. Escaping the brace prevents Spark's ``${...}`` variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


@dataclass(frozen=True)
class Database:
    """A database in the session catalog, created on first table registration, at ``location`` if one is given."""

    spark: SparkSession
    name: str
    location: str | None = None

    def create(self) -> None:
        """Create the database if it does not exist."""
        location_clause = (
            f" LOCATION {_sql_literal(Folder(self.spark, self.location).absolute)}"
            if self.location
            else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_name(self.name)}{location_clause}"
        )

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{quote_name(self.name)}.{quote_name(table)}"

    def table(self, table: str) -> DataFrame:
        """Return a registered table as a DataFrame."""
        return self.spark.table(self.qualified(table))

    def has_table(self, table: str) -> bool:
        """Return whether the database exists and contains the table."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def table_names(self) -> list[str]:
        """Return the sorted names of the registered tables."""
        if not self.spark.catalog.databaseExists(quote_name(self.name)):
            return []
        tables = self.spark.sql(f"SHOW TABLES IN {quote_name(self.name)}").collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def register_table(
        self,
        table: str,
        folder: str,
        file_format: str,
        schema: StructType,
        partition_cols: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Register the folder as an external table and sync its current partitions. This is idempotent."""
        spark = self.spark
        qualified_name = self.qualified(table)
        self.create()
        columns_ddl = ", ".join(
            f"{quote_name(field.name)} {field.dataType.simpleString()}"
            for field in schema
        )
        clauses = [
            f"({columns_ddl}) USING {file_format} LOCATION {_sql_literal(Folder(spark, folder).absolute)}"
        ]
        if options:
            clauses.append(
                f"OPTIONS ({', '.join(f'{key} {_sql_literal(value)}' for key, value in options.items())})"
            )
        if partition_cols:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quote_name, partition_cols))})"
            )
        self._define(table, " ".join(clauses))
        spark.sql(
            f"REPAIR TABLE {qualified_name} SYNC PARTITIONS"
            if partition_cols
            else f"REFRESH TABLE {qualified_name}"
        )
        if partition_cols:
            self._restore_long_values(table, Folder(spark, folder), partition_cols[0])

    def _restore_long_values(self, table: str, folder: Folder, column: str) -> None:
        """Re-register hashed partitions under their original values. The table is external, so no files are deleted."""
        alter_sql = f"ALTER TABLE {self.qualified(table)}"
        for digest, value in read_digest_mapping(self.spark, folder.path).items():
            location = _sql_literal((folder / f"{column}={digest}").absolute)
            self.spark.sql(f"{alter_sql} DROP PARTITION ({column} = '{digest}')")
            self.spark.sql(
                f"{alter_sql} ADD IF NOT EXISTS PARTITION ({column} = {_sql_literal(value)}) LOCATION {location}"
            )

    def _define(self, table: str, definition: str) -> None:
        """Create the table, or recreate it if its definition changed, since Spark cannot alter a column's type."""
        spark = self.spark
        qualified_name = self.qualified(table)
        digest = sha256(definition.encode()).hexdigest()
        if self.has_table(table):
            if (
                spark.sql(
                    f"SHOW TBLPROPERTIES {qualified_name} ('{_DEFINITION_PROPERTY}')"
                ).first()["value"]
                == digest
            ):
                return
            # Dropping a managed table would delete its files.
            if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{self.name}.{table} exists and is not an external table"
                )
            spark.sql(f"DROP TABLE {qualified_name}")
        spark.sql(
            f"CREATE TABLE {qualified_name} {definition} TBLPROPERTIES ('{_DEFINITION_PROPERTY}' = '{digest}')"
        )

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL, resolving unqualified table names against this database. Invalid statements raise."""
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(quote_name(self.name))
        try:
            return self.spark.sql(statement)
        finally:
            catalog.setCurrentDatabase(previous_database)
