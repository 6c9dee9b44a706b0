"""Crawl folders to infer their schemas and register them as catalog tables."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from ordersift.cleansing.evolution import SchemaChange, diff_schemas
from ordersift.folders import Folder
from ordersift.functions.text import empty_to_null, quote_name
from ordersift.functions.value_types import infer_type_from_masks, compatible_types_mask
from ordersift.operators.scratch import scratch_scope
from ordersift.operators.totals import labelled_totals
from ordersift.session import create_local_df
from ordersift.sources.catalog import Database
from ordersift.sources.csv_files import WEIGHT, CsvFiles, reader_options
from ordersift.sources.landed import LandedFiles
from ordersift.sources.published import discover_schema

log = logging.getLogger(__name__)

RAW_PREFIX = "raw_"
CLEAN_TABLE = "clean_orders"


@dataclass(frozen=True)
class CrawledTable:
    """A registered CSV table and its schema changes since the previous crawl."""

    name: str
    folder: str
    schema: StructType
    row_count: int
    changes: list[SchemaChange]


def crawl_published(
    database: Database, folder: str, table_name: str = CLEAN_TABLE
) -> None:
    """Register a Parquet folder as a table with its current schema and partitions."""
    schema, partition_columns = discover_schema(database.spark, folder)
    database.register_table(table_name, folder, "parquet", schema, partition_columns)


def describe_table(database: Database, table_name: str) -> DataFrame:
    """Return one row per column of a registered table, including its non-null count."""
    column_stats = {
        column.name: {
            "ordinal": F.lit(ordinal),
            "data_type": F.lit(column.dataType),
            "is_partition": F.lit(column.isPartition),
            "filled_rows": F.count(quote_name(column.name)),
        }
        for ordinal, column in enumerate(
            database.spark.catalog.listColumns(database.qualified(table_name)), start=1
        )
    }
    stats_df = labelled_totals(database.table(table_name), "column_name", column_stats)
    return stats_df.select(
        "ordinal", "column_name", "data_type", "is_partition", "filled_rows"
    )


def crawl_raw_folders(
    database: Database, root: str, prefix: str = RAW_PREFIX, multi_line: bool = False
) -> list[CrawledTable]:
    """Register each subfolder of ``root`` as a table.

    Tables whose folder is missing or empty are logged and stay registered. All folders are scanned together in two
    passes: one to read the headers and one to infer the types.
    """
    database.create()
    root_folder, folder_metadata = Folder(database.spark, root), {}
    if root_folder.exists():
        with scratch_scope():
            csv = CsvFiles(LandedFiles.under(database.spark, root), multi_line)
            folder_metadata = _discover_schemas(
                csv,
                empty_to_null(F.regexp_extract(csv.files.plain_key(), "^([^/]*)/", 1)),
            )
    table_names = _unique_names(
        [
            re.sub(r"\W", "_", prefix + folder, flags=re.ASCII)
            for folder in folder_metadata
        ]
    )
    crawled_tables = [
        _register_csv(
            database,
            name,
            (root_folder / folder).path,
            *folder_metadata[folder],
            multi_line,
        )
        for folder, name in zip(folder_metadata, table_names, strict=True)
    ]
    registered_names = database.table_names()
    crawled_names = {table.name.lower() for table in crawled_tables}
    for name in registered_names:
        if name.startswith(prefix.lower()) and name not in crawled_names:
            log.warning(
                "Table %s has no files under %s any more; it stays registered",
                name,
                root,
            )
    log.info("Tables in %s: %s", database.name, ", ".join(registered_names))
    return crawled_tables


def describe_crawl(spark: SparkSession, tables: Sequence[CrawledTable]) -> DataFrame:
    """Return one row per crawled table and column, including the table's row count."""
    rows = [
        (
            table.name,
            ordinal,
            field.name,
            field.dataType.simpleString(),
            table.row_count,
        )
        for table in tables
        for ordinal, field in enumerate(table.schema, start=1)
    ]
    schema = "table_name string, ordinal int, column_name string, data_type string, row_count bigint"
    return create_local_df(spark, schema, rows)


def crawl_csv_folder(
    database: Database, csv: CsvFiles, table_name: str
) -> CrawledTable | None:
    """Register the CSV root folder with its inferred schema, or return None if no file has a header."""
    schema, row_count = discover_csv_schema(csv)
    return (
        _register_csv(
            database, table_name, csv.files.root.path, schema, row_count, csv.multi_line
        )
        if schema
        else None
    )


def discover_csv_schema(csv: CsvFiles) -> tuple[StructType, int]:
    """Return the inferred schema and row count, using the most common header and types that fit all values."""
    return _discover_schemas(csv, F.lit("")).get("", (StructType(), 0))


def _register_csv(
    database: Database,
    table_name: str,
    folder: str,
    schema: StructType,
    row_count: int,
    multi_line: bool,
) -> CrawledTable:
    """Register a CSV table and log any schema changes since the previous crawl.

    Added columns and type changes are applied. Removed columns are retained at the end of the schema.
    """
    changes = []
    if database.has_table(table_name):
        existing_schema = database.table(table_name).schema
        changes = diff_schemas(existing_schema, schema)
        schema = StructType(
            [
                *schema,
                *(
                    existing_schema[c.column_name]
                    for c in changes
                    if c.change == "removed"
                ),
            ]
        )
    for change in changes:
        log.warning("Table %s: %s", table_name, change)
    database.register_table(
        table_name, folder, "csv", schema, options=reader_options(multi_line)
    )
    return CrawledTable(table_name, folder, schema, row_count, changes)


def _discover_schemas(
    csv: CsvFiles, folder_expr: Column
) -> dict[str, tuple[StructType, int]]:
    """Return the inferred schema and row count of each folder that has a header, sorted by folder name."""
    folder_col = folder_expr.alias("folder")
    header_counts_df = (
        csv.headers.rows.groupBy(folder_col, "names")
        .agg(F.count("*").alias("files"), F.min(csv.files.plain_key()).alias("first"))
        .dropna(subset=["folder", "names"])
    )
    most_common_header = F.min(F.struct(-F.col("files"), "first", "names"))["names"]
    headers = dict(
        sorted(header_counts_df.groupBy("folder").agg(most_common_header).collect())
    )
    if not headers:
        return {}
    max_columns = max(map(len, headers.values()))
    # Pre-aggregate by file so the folder expression is evaluated on only a few rows per file.
    stats_df = (
        csv.tally(max_columns)
        .select(
            "object_key",
            WEIGHT,
            F.posexplode_outer(F.slice("fields", 1, max_columns)).alias(
                "place", "field"
            ),
        )
        .groupBy(
            "object_key",
            "place",
            compatible_types_mask(empty_to_null(F.col("field"))).alias("mask"),
        )
        .agg(F.sum(WEIGHT).alias("values"))
        .filter(F.col("values") > 0)
        .groupBy(folder_col, "place")
        .agg(infer_type_from_masks(F.col("mask")), F.sum("values"))
    )
    stats = {
        (folder, index): (DataType.fromDDL(ddl), count)
        for folder, index, ddl, count in stats_df.collect()
    }

    def get_schema_and_row_count(folder: str) -> tuple[StructType, int]:
        column_stats = [
            stats.get((folder, index), (StringType(), 0))
            for index in range(len(headers[folder]))
        ]
        types, counts = zip(*column_stats, strict=True)
        # Every row has a first field, so the first column's count is the row count.
        return (
            StructType(list(map(StructField, _unique_names(headers[folder]), types))),
            counts[0],
        )

    return {folder: get_schema_and_row_count(folder) for folder in headers}


def _unique_names(names: Sequence[str]) -> list[str]:
    """Disambiguate empty and duplicate names (case-insensitive) by adding their position as a suffix."""
    unique_names = []
    used_names = set()
    original_names = {name.lower() for name in names}
    for position, name in enumerate(names, start=1):
        if not name or name.lower() in used_names:
            name = f"{name or 'column'}_{position}"
            while name.lower() in used_names | original_names:
                name += "_"
        unique_names.append(name)
        used_names.add(name.lower())
    return unique_names
