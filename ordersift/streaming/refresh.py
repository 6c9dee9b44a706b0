"""Rerun the full cleansing job whenever files are uploaded, and record the run history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersift.folders import Folder
from ordersift.functions.dates import utc_timestamp_literal
from ordersift.plans.cleanse import CleanseJob
from ordersift.plans.run_log import describe_error
from ordersift.streaming.schedule import Schedule
from ordersift.streaming.tables import AppendTable
from ordersift.streaming.watch import FolderWatcher

SUCCEEDED, FAILED = "SUCCEEDED", "FAILED"

_COUNT_COLUMNS = ("raw_rows", "clean_rows", "removed_rows")
_HISTORY_SCHEMA = (
    "triggered_by string, run_no int, started_at timestamp_ntz, state string, "
    "raw_rows bigint, clean_rows bigint, removed_rows bigint, error string, wave int"
)


def refresh_on_arrival(
    spark: SparkSession, job: CleanseJob, schedule: Schedule
) -> StreamingQuery:
    """Run the job whenever ``.csv`` files are added or overwritten in its input folder.

    Files that land together trigger a single run. Other file types do not trigger a run, but every run reads them.
    A failed run stops the query, and its files trigger a retry when the query restarts.
    """
    history = _get_history_table(spark, job.output_folder)

    def run_refresh(files: DataFrame, file_batch_id: int) -> None:
        run_index = history.last_batch(spark) + 1
        has_succeeded = (F.col("wave") == file_batch_id) & (F.col("state") == SUCCEEDED)
        if (
            run_index > file_batch_id
            and not history.read(spark).filter(has_succeeded).isEmpty()
        ):
            return
        started_at = datetime.now(UTC)

        def record_run(
            state: str, counts: dict[str, int], error: str | None = None
        ) -> None:
            values = (
                run_index + 1,
                utc_timestamp_literal(started_at),
                state,
                *map(counts.get, _COUNT_COLUMNS),
                error,
                file_batch_id,
            )
            history.write(files.select("object_key", *map(F.lit, values)), run_index)

        try:
            report = job.run(
                spark,
                started_at,
                started_by=f"the files of run {run_index + 1} in {history.folder}",
            )
        except Exception as error:
            record_run(FAILED, {}, describe_error(error))
            raise
        record_run(SUCCEEDED, report.counts)

    return FolderWatcher(job.input_folder, replacements=True).start(
        spark, schedule, run_refresh
    )


def read_refresh_history(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return one row per run and triggering file. ``triggered_by`` is the file's path relative to the input folder.

    The other columns describe the whole run. Failed runs have an ``error`` instead of row counts.
    """
    return _get_history_table(spark, output_folder).read(spark).drop("wave")


def _get_history_table(spark: SparkSession, output_folder: str) -> AppendTable:
    return AppendTable(
        Folder(spark, output_folder).sidecar("refreshes").path, _HISTORY_SCHEMA
    )
