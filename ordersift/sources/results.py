"""Export query results as standard CSV (RFC 4180) for downstream tools."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordersift.folders import Folder

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _null_marker(schema: StructType) -> str | None:
    r"""Return ``\N`` for single-column results, where the default empty null would be skipped as a blank line."""
    return r"\N" if len(schema) == 1 else None


@dataclass(frozen=True)
class StoredResult:
    """The path of an exported result and its schema, since CSV does not preserve types."""

    path: str
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the exported result with its original schema."""
        # The reader distinguishes null (an empty field) from a quoted empty string only if nullValue is non-empty.
        null_value = _null_marker(self.schema) or uuid4().hex
        return spark.read.options(**_CSV_OPTIONS).csv(
            self.path, self.schema, multiLine=True, nullValue=null_value
        )


def export_result(
    df: DataFrame, results_folder: str, name: str = "query"
) -> StoredResult:
    """Write ``df`` as CSV to a new folder under ``<results_folder>/<name>``, preserving previous results.

    Each task writes its own file with a header. For a sorted result, file name order matches the sort order.
    """
    path = (Folder(df.sparkSession, results_folder) / name).new_subfolder().path
    df.write.options(**_CSV_OPTIONS).csv(path, nullValue=_null_marker(df.schema))
    return StoredResult(path, df.schema)
