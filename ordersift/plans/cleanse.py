"""The main job: cleanse a folder of order CSV files and publish it as Parquet partitioned by status."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersift.cleansing.orders import (
    DUPLICATE_COUNT_COLUMN,
    MissingColumnsError,
    validate_orders,
    filter_valid_orders,
)
from ordersift.cleansing.rules import STAGES
from ordersift.cleansing.steps import add_audit_columns, text_columns
from ordersift.folders import Folder
from ordersift.functions.text import quote_name
from ordersift.operators.joins import lookup_join
from ordersift.operators.scratch import scratch_scope
from ordersift.plans.compaction import compact_small_statuses
from ordersift.plans.crawl import CLEAN_TABLE
from ordersift.plans.run_log import recorded_run
from ordersift.quality.funnel import raw_row_count, stage_drop_counts
from ordersift.schema import ORDER_COLUMNS
from ordersift.sources.catalog import Database
from ordersift.sources.csv_files import (
    WEIGHT,
    CsvFiles,
    fields_by_position,
    field_at,
    header_positions,
)
from ordersift.sources.landed import LandedFiles
from ordersift.sources.published import read_partitioned, write_partitioned
from ordersift.sources.rewrite import abandon_interrupted_rewrite
from ordersift.uploads.headers import read_by_header

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


class Layout(StrEnum):
    """How the fields of the input files are mapped to columns."""

    BY_NAME = "by-name"
    """Each header lists the nine order columns, in any order. Extra columns are kept; a missing one fails the run."""

    POSITION = "position"
    """The first nine fields are the order columns, regardless of the headers."""

    OWN_HEADER = "own-header"
    """Missing columns are null, and files without ``order_id`` are skipped and reported under ``<output>.findings``.

    This requires a scratch copy of the input and does not support multiline values.
    """


@dataclass(frozen=True)
class CleanseReport:
    """Summary of a run: row counts, a preview of the output and its schema."""

    raw_rows: int
    dropped: dict[str, int]
    preview: list[Row]
    schema: StructType

    @property
    def removed_rows(self) -> int:
        return sum(self.dropped.values())

    @property
    def clean_rows(self) -> int:
        return self.raw_rows - self.removed_rows

    @property
    def counts(self) -> dict[str, int]:
        """All row counts, keyed by metric name."""
        drop_counts = {
            f"dropped_{stage}": count for stage, count in self.dropped.items()
        }
        return {
            "raw_rows": self.raw_rows,
            **drop_counts,
            "removed_rows": self.removed_rows,
            "clean_rows": self.clean_rows,
        }

    def __str__(self) -> str:
        count_lines = (f"{name:<20}{count:>15,}" for name, count in self.counts.items())
        return "\n".join(
            [
                *count_lines,
                self.schema.treeString().rstrip(),
                *(str(tuple(row)) for row in self.preview),
            ]
        )


@dataclass(frozen=True)
class CleanseJob:
    """Reads every file in ``input_folder`` and overwrites ``output_folder`` with the clean orders.

    ``extra_steps`` are applied to the clean rows before they are written; rows that they drop are not counted.
    If ``database`` is set, its ``clean_orders`` table is refreshed after each run.
    """

    name: str
    input_folder: str
    output_folder: str
    layout: Layout = Layout.BY_NAME
    multi_line: bool = False
    extra_steps: Sequence[Callable[[DataFrame], DataFrame]] = ()
    database: Database | None = None

    def open_input(self, spark: SparkSession) -> CsvFiles:
        """Return the files currently in the input folder."""
        return CsvFiles(LandedFiles.under(spark, self.input_folder), self.multi_line)

    def run(
        self,
        spark: SparkSession,
        run_at: datetime | None = None,
        started_by: str | None = None,
        opened: CsvFiles | None = None,
    ) -> CleanseReport:
        """Run the job. A failed run leaves the previous output readable, and a rerun is enough to recover.

        ``started_by`` is stored in the run record. Pass already opened input as ``opened`` to avoid an extra scan.
        """
        log.info(
            "Job %s: cleansing %s into %s",
            self.name,
            self.input_folder,
            self.output_folder,
        )
        with recorded_run(
            spark, self.name, self.output_folder, started_by
        ) as run_record, scratch_scope():
            findings_folder = (
                Folder(spark, self.output_folder).sidecar("findings")
                / run_record.run_id
            )
            report = self._publish(
                *self._read(opened or self.open_input(spark), findings_folder), run_at
            )
            if self.database:
                self.database.register_table(
                    CLEAN_TABLE,
                    self.output_folder,
                    "parquet",
                    report.schema,
                    ["status"],
                )
            run_record.counts = report.counts
        log.info("Job %s finished\n%s", self.name, report)
        return report

    def _read(
        self, csv: CsvFiles, findings_folder: Folder
    ) -> tuple[DataFrame, dict[str, int]]:
        """Return the weighted raw rows and the counts of rows skipped at read time."""
        if self.layout == Layout.POSITION:
            return (
                csv.tally(len(ORDER_COLUMNS)).select(
                    *fields_by_position(ORDER_COLUMNS), WEIGHT
                ),
                {},
            )
        if self.layout == Layout.OWN_HEADER:
            result = read_by_header(csv.files.read_lines())
            return result.rows.select(*ORDER_COLUMNS, F.lit(1).alias(WEIGHT)), {
                "skipped": result.store_findings(findings_folder)
            }
        return _tally_by_column_name(csv), {}

    def _publish(
        self,
        weighted_df: DataFrame,
        skipped_counts: dict[str, int],
        run_at: datetime | None,
    ) -> CleanseReport:
        """Deduplicate, validate and publish in one scan, one shuffle and one write.

        Row counts are observed in the write stage, where Spark counts a retried task only once.
        """
        spark = weighted_df.sparkSession
        columns = text_columns(weighted_df)
        observation = Observation()
        deduplicated_df = (
            weighted_df.groupBy(*map(quote_name, columns))
            .agg(F.sum(WEIGHT).alias(DUPLICATE_COUNT_COLUMN))
            .filter(F.col(DUPLICATE_COUNT_COLUMN) > 0)
        )
        metrics = (
            total.alias(name)
            for name, total in {
                "raw_rows": raw_row_count(),
                **stage_drop_counts(),
            }.items()
        )
        validated_df = validate_orders(deduplicated_df, columns).observe(
            observation, *metrics
        )
        clean_df = add_audit_columns(
            filter_valid_orders(validated_df).drop(DUPLICATE_COUNT_COLUMN), run_at
        )
        for step in self.extra_steps:
            clean_df = clean_df.transform(step)
        write_partitioned(clean_df, self.output_folder)
        abandon_interrupted_rewrite(spark, self.output_folder)
        compact_small_statuses(spark, self.output_folder)
        counts = observation.get
        published_df = read_partitioned(spark, self.output_folder, clean_df.schema)
        drop_counts = skipped_counts | {stage: counts[stage] for stage in STAGES}
        raw_count = counts["raw_rows"] + sum(skipped_counts.values())
        return CleanseReport(
            raw_count, drop_counts, published_df.take(PREVIEW_ROWS), published_df.schema
        )


def _tally_by_column_name(csv: CsvFiles) -> DataFrame:
    """Read weighted rows with the nine order columns and any extra columns, resolved by each file's header."""
    headers = csv.headers.rows.dropna(subset="names")
    missing_columns = F.array_except(F.lit(list(ORDER_COLUMNS)), "names")
    incomplete_header = F.when(
        F.array_size(missing_columns) > 0,
        F.struct(csv.files.plain_key(), missing_columns),
    )
    header_stats = headers.agg(
        F.min("names").alias("least"),
        F.max("names").alias("greatest"),
        F.min(incomplete_header).alias("example"),
        F.count(incomplete_header).alias("incomplete"),
    ).first()
    if header_stats.least is None:
        raise MissingColumnsError(f"No file under {csv.files.root.path} has a header")
    if header_stats.incomplete:
        key, names = header_stats.example
        raise MissingColumnsError(
            f"{header_stats.incomplete} file(s) lack order columns; {key} lacks {', '.join(names)}"
        )

    headers_match = header_stats.least == header_stats.greatest
    names = (
        header_stats.least
        if headers_match
        else [row[0] for row in headers.select(F.explode("names")).distinct().collect()]
    )
    columns = [
        *ORDER_COLUMNS,
        *sorted(set(names) - {*ORDER_COLUMNS, "", WEIGHT, DUPLICATE_COUNT_COLUMN}),
    ]
    if headers_match:
        return csv.tally(len(names)).select(
            *(field_at(names.index(name)).alias(name) for name in columns), WEIGHT
        )
    max_fields = headers.agg(F.max(F.array_size("names"))).first()[0]
    joined_df = lookup_join(
        csv.tally(max_fields),
        headers.select("object_key", header_positions(columns).alias("places")),
        "object_key",
    )
    return joined_df.select(
        *(field_at(F.get("places", i)).alias(name) for i, name in enumerate(columns)),
        WEIGHT,
    )
