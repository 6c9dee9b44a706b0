"""Per-file schema inference and schema drift detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions.text import empty_to_null
from ordersift.functions.value_types import inferred_type
from ordersift.operators.ordering import OrderedGroups
from ordersift.sources.csv_files import materialize_headers
from ordersift.uploads.headers import parse_data_lines


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Return one row per file and header field, with its name, inferred type and count of non-empty values."""
    return _infer_column_types(lines).drop("is_reached")


def _infer_column_types(lines: DataFrame) -> DataFrame:
    headers = materialize_headers(lines).rows
    header_widths = headers.select(
        "object_key", "header_no", F.array_size("names").alias("width")
    )
    field_values = (
        parse_data_lines(lines, header_widths)
        .select(
            "object_key",
            F.posexplode(F.slice("fields", 1, "width")).alias("place", "field"),
        )
        .withColumn("value", empty_to_null(F.col("field")))
    )
    column_types = field_values.groupBy("object_key", "place").agg(
        inferred_type(F.col("value")).alias("data_type"),
        F.count("value").alias("filled_rows"),
    )
    header_columns = headers.select(
        "object_key", F.posexplode("names").alias("place", "column_name")
    )
    return header_columns.join(column_types, ["object_key", "place"], "left").select(
        "object_key",
        (F.col("place") + 1).alias("ordinal"),
        "column_name",
        F.coalesce("data_type", F.lit("string")).alias("data_type"),
        F.coalesce("filled_rows", F.lit(0)).alias("filled_rows"),
        F.isnotnull("data_type").alias("is_reached"),
    )


def get_parent_folder(object_key: Column) -> Column:
    """Return the key's prefix before the last slash, or an empty string if it has no slash."""
    return F.regexp_extract(object_key, r"(?s)\A(.*)/", 1)


def detect_schema_changes(lines: DataFrame) -> DataFrame:
    """Return the columns each file adds, removes or retypes relative to the previous file in its folder.

    Files are ordered by object key. Files without data rows are skipped because their types cannot be inferred.
    """
    name = F.col("column_name")
    current = F.col("columns")
    previous = F.col("previous.columns")
    file_schemas = (
        _infer_column_types(lines)
        .groupBy(get_parent_folder(F.col("object_key")).alias("folder"), "object_key")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("ordinal", "column_name", "data_type"))
            ).alias("columns"),
            F.bool_or("is_reached").alias("has_rows"),
        )
        .filter("has_rows")
    )
    by_folder = OrderedGroups.of(file_schemas, ["folder"], ["object_key"])
    changed_df = by_folder.with_previous(
        "previous", F.struct("object_key", "columns")
    ).rows.filter(current != previous)

    def get_column_type(schema: Column) -> Column:
        return F.get(
            schema["data_type"],
            (F.array_position(schema["column_name"], name) - 1).cast("int"),
        )

    old_type = get_column_type(previous)
    new_type = get_column_type(current)
    change_type = (
        F.when(old_type.isNull(), "added")
        .when(new_type.isNull(), "removed")
        .otherwise("retyped")
    )
    return (
        changed_df.withColumn(
            "column_name",
            F.explode(F.array_union(previous["column_name"], current["column_name"])),
        )
        .filter(~old_type.eqNullSafe(new_type))
        .select(
            "object_key",
            "column_name",
            F.col("previous.object_key").alias("previous_key"),
            change_type.alias("change"),
            old_type.alias("old_type"),
            new_type.alias("new_type"),
        )
    )
