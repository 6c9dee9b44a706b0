"""Run history for an output folder, stored as one JSON file per run under ``<folder>.runs``."""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from ordersift.folders import Folder, new_run_id

log = logging.getLogger(__name__)

RUNNING = "running"
SUCCEEDED = "succeeded"
FAILED = "failed"


@dataclass
class RunRecord:
    """The state and metrics of a run. A killed run cannot update its record and remains ``running``."""

    run_id: str
    job_name: str
    state: str = RUNNING
    error: str | None = None
    counts: dict[str, int] = field(default_factory=dict)
    started_by: str | None = None

    @property
    def finished(self) -> bool:
        """Whether the run succeeded and wrote its complete output."""
        return self.state == SUCCEEDED


def describe_error(error: BaseException) -> str:
    """Return the exception type and the first line of its message."""
    return f"{type(error).__name__}: {error}".splitlines()[0]


@contextmanager
def recorded_run(
    spark: SparkSession,
    job_name: str,
    output_folder: str,
    started_by: str | None = None,
) -> Iterator[RunRecord]:
    """Track the enclosed block as a run, saving its record on entry and again on success or failure."""
    if (
        previous_run := get_last_run(spark, output_folder)
    ) and not previous_run.finished:
        log.warning(
            "Run %s of %s on %s did not finish",
            previous_run.run_id,
            previous_run.job_name,
            output_folder,
        )
    runs_folder = Folder(spark, output_folder).sidecar("runs")
    record = RunRecord(new_run_id(), job_name, started_by=started_by)

    def save_record() -> None:
        runs_folder.write_text(f"{record.run_id}.json", json.dumps(asdict(record)))

    save_record()
    try:
        yield record
        record.state = SUCCEEDED
    except BaseException as error:
        record.state, record.error = FAILED, describe_error(error)
        raise
    finally:
        save_record()


def get_last_run(spark: SparkSession, output_folder: str) -> RunRecord | None:
    """Return the most recently started run for the folder, or None if there are no runs."""
    runs_folder = Folder(spark, output_folder).sidecar("runs")
    file_names = runs_folder.names("*.json")
    if not file_names:
        return None
    try:
        return RunRecord(**json.loads(runs_folder.read_text(file_names[-1])))
    except json.JSONDecodeError:
        return RunRecord(
            file_names[-1].removesuffix(".json"),
            "unknown",
            error="stopped while writing its record",
        )
