"""List the files in a landing area and read them as lines of text.

Spark skips names that start with an underscore or a dot, but uploaders may use any name. These hidden files are
listed separately, copied to the shared scratch folder under visible names, and read from there.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersift.folders import Folder
from ordersift.functions.paths import relative_path
from ordersift.operators.joins import lookup_join
from ordersift.operators.scratch import create_scratch_folder, materialize
from ordersift.session import create_local_df

# Matches the marker files, checksums and temporary output that Spark and Hadoop write alongside data files.
_METADATA_PATH_PATTERN = re.compile(
    r"(\A|/)(_SUCCESS|_temporary|_spark_metadata|_(common_)?metadata|\.spark-staging-[^/]*|\.[^/]*\.crc)(/|\Z)"
)
_HIDDEN_PATH_PATTERN = re.compile(r"(\A|/)[_.]")

# Prepended to each path segment when copying a hidden file, so that Spark does not skip the copy.
_VISIBLE_PREFIX = "v"


def list_landed_files(spark: SparkSession, root: str, subfolder: str = "") -> DataFrame:
    """List each file's ``object_key`` (relative to ``root``), ``modified_millis`` and ``size_bytes`` without opening it."""
    root_folder = Folder(spark, root)
    schema_ddl = "object_key string, modified_millis bigint, size_bytes bigint"
    hidden_df = create_local_df(
        spark, schema_ddl, _list_hidden_files(root_folder, subfolder)
    )
    if not root_folder.has(subfolder):
        return hidden_df
    visible_df = spark.read.load(
        (root_folder / subfolder).literal, "binaryFile", recursiveFileLookup=True
    )
    object_key = relative_path(F.col("_metadata.file_path"), root_folder.uri)
    return hidden_df.union(
        visible_df.select(object_key, F.unix_millis("modificationTime"), "length")
    )


def _list_hidden_files(root: Folder, subfolder: str) -> list[tuple[str, int, int]]:
    prefix = f"{subfolder.strip('/')}/" if subfolder else ""
    files = (root / subfolder).hidden_files()
    return [
        (prefix + key, modified, size)
        for key, modified, size in files
        if size and not _METADATA_PATH_PATTERN.search(key)
    ]


@dataclass(frozen=True)
class LandedFiles:
    """A set of files under a root folder, ready to be read by Spark."""

    root: Folder
    _copies: Folder
    _paths: list[str]

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, subfolder: str = ""
    ) -> "LandedFiles":
        """Select all files under ``<root>/<subfolder>`` recursively."""
        root_folder = Folder(spark, root)
        return cls._of(
            root_folder,
            [subfolder],
            [key for key, *_ in _list_hidden_files(root_folder, subfolder)],
        )

    @classmethod
    def named(cls, root: str, listing_df: DataFrame) -> "LandedFiles":
        """Select the listed files by ``object_key``. As with any file scan, the paths are held on the driver."""
        keys = [row.object_key for row in listing_df.select("object_key").collect()]
        visible_keys = [key for key in keys if not _HIDDEN_PATH_PATTERN.search(key)]
        return cls._of(
            Folder(listing_df.sparkSession, root),
            visible_keys,
            filter(_HIDDEN_PATH_PATTERN.search, keys),
        )

    @classmethod
    def _of(
        cls, root: Folder, visible_keys: Iterable[str], hidden_keys: Iterable[str]
    ) -> "LandedFiles":
        scratch_folder = create_scratch_folder(root.spark)
        scratch_folder.write_text("_SUCCESS")
        root.copy_files_to(
            scratch_folder,
            {
                key: "/".join(_VISIBLE_PREFIX + name for name in key.split("/"))
                for key in hidden_keys
            },
        )
        return cls(
            root,
            scratch_folder,
            [scratch_folder.literal, *((root / key).literal for key in visible_keys)],
        )

    def scan(self, read_fn: Callable[[list[str]], DataFrame]) -> DataFrame:
        """Read the files with ``read_fn`` and add each file's full, URL-encoded path as ``object_key``."""
        return read_fn(self._paths).withColumn(
            "object_key", F.col("_metadata.file_path")
        )

    def plain_key(self) -> Column:
        """Decode a scan's ``object_key`` to a path relative to the root. Too expensive to evaluate per line."""
        path = F.col("object_key")
        hidden_key = F.regexp_replace(
            relative_path(path, self._copies.uri), rf"(\A|/){_VISIBLE_PREFIX}", "$1"
        )
        return F.coalesce(hidden_key, relative_path(path, self.root.uri))

    def scan_lines(self) -> DataFrame:
        """Read all lines with ``scan``, in a single pass without a shuffle.

        ``line_no`` is a sort key rather than a line number. It depends on the file splits, which vary with the number
        of executors, so it is only comparable within one pass. Use ``read_lines`` for actual line numbers.
        """
        lines_df = self.scan(
            lambda paths: self.root.spark.read.text(paths, recursiveFileLookup=True)
        )
        block_start = F.col("_metadata.file_block_start")
        row_id = F.monotonically_increasing_id()
        return lines_df.select(
            "object_key",
            F.struct(block_start.alias("block"), row_id.alias("row")).alias("line_no"),
            F.col("value").alias("line_text"),
            F.unix_micros("_metadata.file_modification_time").alias("modified_micros"),
        )

    def read_lines(self) -> DataFrame:
        """Return each line's ``object_key`` (decoded, root-relative), ``line_no``, ``line_text`` and ``landed_at``.

        Large files are read in blocks by multiple tasks. Each block's offset comes from cumulative line counts, so no
        task has to scan a whole file to number its lines.
        """
        lines_df = materialize(
            self.scan_lines().select(
                "object_key", "line_no.*", "line_text", "modified_micros"
            )
        ).rows
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy("object_key").orderBy("block")
        )
        line_offset = cumulative_lines - F.col("last_row")
        block_offsets_df = (
            lines_df.groupBy("object_key", "block")
            .agg(F.count("*").alias("lines"), F.max("row").alias("last_row"))
            .select(
                "object_key",
                "block",
                line_offset.alias("shift"),
                self.plain_key().alias("plain_key"),
            )
        )
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        return lookup_join(
            lines_df, block_offsets_df, ["object_key", "block"], "inner"
        ).select(
            F.col("plain_key").alias("object_key"),
            (F.col("row") + F.col("shift")).cast("int").alias("line_no"),
            "line_text",
            F.timestamp_add("MICROSECOND", "modified_micros", epoch).alias("landed_at"),
        )


def read_lines(spark: SparkSession, root: str, subfolder: str = "") -> DataFrame:
    """Read all files under ``<root>/<subfolder>`` with ``LandedFiles.read_lines``."""
    return LandedFiles.under(spark, root, subfolder).read_lines()
