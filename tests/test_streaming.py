"""Tests for the streaming jobs across restarts, replayed batches and late-arriving data."""

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ordersift.cleansing.orders import clean_orders
from ordersift.folders import Folder
from ordersift.plans.cleanse import CleanseJob
from ordersift.plans.compaction import compact_output
from ordersift.plans.ingest import ingest_landed_files, read_feed
from ordersift.plans.run_log import get_last_run
from ordersift.schema import ORDER_COLUMNS
from ordersift.session import using_settings
from ordersift.sources.published import read_partitioned, write_partitioned
from ordersift.streaming.arrivals import ArrivedRows, stream_ingest_files
from ordersift.streaming.bursts import UploadBursts
from ordersift.streaming.inputs import (
    stream_arrivals,
    stream_feed,
    read_notification_stream,
)
from ordersift.streaming.monitors import HourlyQualityMonitor, RevenueMonitor
from ordersift.streaming.publishing import CurrentOrdersTable, cleanse_incremental
from ordersift.streaming.refresh import read_refresh_history, refresh_on_arrival
from ordersift.streaming.schedule import Schedule
from ordersift.streaming.tables import AppendTable, MergeTable, SnapshotTable
from ordersift.streaming.triggers import MissedTriggerMonitor, dispatch_arrival_runs
from ordersift.streaming.watch import FolderWatcher
from ordersift.streaming.withdrawals import propagate_file_deletions
from tests.builders import (
    feed,
    make_df,
    write_csv,
    make_csv_line,
    at_minute,
    notices,
    make_order,
    values,
)
from tests.compare import assert_same_rows


class CrashBeforeCommit(Schedule):
    """A schedule that fails after writing a batch but before committing it, forcing a replay on restart."""

    def for_each_batch(self, stream, process):
        def process_and_crash(batch_df, batch_id):
            process(batch_df, batch_id)
            raise RuntimeError("crashed on purpose")

        return super().for_each_batch(stream, process_and_crash)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with using_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def schedule(tmp_path) -> Schedule:
    return Schedule(str(tmp_path / "checkpoint"))


@pytest.fixture
def landing(tmp_path) -> Path:
    return tmp_path / "landing"


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def catch_up(schedule):
    """Run a job over the available input, crashing and restarting it so each batch is processed twice."""

    def run(start_query) -> None:
        with pytest.raises(StreamingQueryException, match="crashed on purpose"):
            start_query(CrashBeforeCommit(schedule.checkpoint)).awaitTermination()
        start_query(schedule).awaitTermination()

    return run


def append_parquet(df, folder: Path) -> None:
    df.coalesce(1).write.parquet(str(folder), mode="append")


def count_state_partitions(schedule: Schedule) -> int:
    return len(list(Path(schedule.checkpoint).glob("state/0/[0-9]*")))


def test_each_csv_file_is_delivered_once(spark, landing, output, schedule):
    for name in ("a +1%.csv", "b.CSV", "c.txt"):
        write_csv(landing / name, make_csv_line(), make_csv_line())
    schedule.append(stream_arrivals(spark, str(landing)), output).awaitTermination()
    write_csv(landing / "sub" / "moved in.csv", " 2 ")
    os.utime(landing / "sub" / "moved in.csv", (0, 10**9))
    schedule.append(stream_arrivals(spark, str(landing)), output).awaitTermination()
    delivered = values(spark.read.parquet(output), "file_name", "order_id")
    assert delivered == [
        ("a +1%.csv", "1"),
        ("a +1%.csv", "1"),
        ("moved in.csv", " 2 "),
    ]


def test_stream_tolerates_lines_with_too_many_columns(spark, landing, output, schedule):
    write_csv(
        landing / "a.csv",
        make_csv_line(order_id='"2, \\"b\\""'),
        "3",
        header="order_id" + "," * 21_000,
    )
    write_csv(landing / "b.csv", make_csv_line(order_id="4") + "," * 21_000)
    schedule.append(stream_arrivals(spark, str(landing)), output).awaitTermination()
    delivered = values(spark.read.parquet(output), "order_id", "status")
    assert delivered == [('2, "b"', "pending"), ("3", None), ("4", "pending")]


def test_refresh_triggers_only_on_csv_but_reads_all_files(
    spark, landing, output, schedule
):
    job = CleanseJob("test", str(landing), output)

    def refresh_and_get_run_id() -> str:
        refresh_on_arrival(spark, job, schedule).awaitTermination()
        return get_last_run(spark, output).run_id

    write_csv(landing / "a.csv", make_csv_line())
    first_run_id = refresh_and_get_run_id()
    write_csv(landing / "b.txt", make_csv_line(order_id="2"))
    assert refresh_and_get_run_id() == first_run_id
    write_csv(landing / "c.csv", make_csv_line(), make_csv_line(order_id="3"))
    assert refresh_and_get_run_id() != first_run_id
    assert values(read_partitioned(spark, output), "order_id") == ["1", "2", "3"]


def test_overwritten_file_triggers_refresh_recorded_in_history(
    spark, landing, output, schedule
):
    def refresh() -> None:
        refresh_on_arrival(
            spark, CleanseJob("test", str(landing), output), schedule
        ).awaitTermination()

    write_csv(landing / "a.csv", "1", header="order_id")
    write_csv(
        landing / "b.csv", make_csv_line(order_id="2"), make_csv_line(quantity="0")
    )
    with pytest.raises(StreamingQueryException, match="a.csv lacks"):
        refresh()
    write_csv(landing / "a.csv", make_csv_line())
    refresh()
    write_csv(landing / "a.csv", make_csv_line(status="shipped"))
    refresh()
    refresh()

    assert values(read_partitioned(spark, output), "order_id", "status") == [
        ("1", "shipped"),
        ("2", "pending"),
    ]
    history_df = read_refresh_history(spark, output)
    assert values(
        history_df,
        "run_no",
        "triggered_by",
        "state",
        "raw_rows",
        "clean_rows",
        "removed_rows",
    ) == [
        *((1, name, "FAILED", None, None, None) for name in ("a.csv", "b.csv")),
        *((2, name, "SUCCEEDED", 3, 2, 1) for name in ("a.csv", "b.csv")),
        *((run_no, "a.csv", "SUCCEEDED", 3, 2, 1) for run_no in (3, 4)),
    ]
    assert (
        "a.csv lacks" in values(history_df, "error")[-1]
        and "run 4" in get_last_run(spark, output).started_by
    )


@pytest.fixture
def catch_up_with_files(schedule, monkeypatch):
    """Run a job over the landed files, crashing and restarting it so the file batch is delivered twice."""

    def crash_before_commit_marker(
        folder, name, text="", original_write=Folder.write_text
    ):
        if name == "last-wave-done":
            raise RuntimeError("crashed on purpose")
        original_write(folder, name, text)

    def run(start_query) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crashed on purpose"
        ):
            patch.setattr(Folder, "write_text", crash_before_commit_marker)
            start_query(schedule).awaitTermination()
        start_query(schedule).awaitTermination()

    return run


def test_completed_refresh_is_recorded_once_on_replay(
    spark, landing, output, catch_up_with_files
):
    write_csv(landing / "a.csv", make_csv_line())
    catch_up_with_files(
        lambda schedule: refresh_on_arrival(
            spark, CleanseJob("test", str(landing), output), schedule
        )
    )
    assert values(read_refresh_history(spark, output), "run_no", "triggered_by") == [
        (1, "a.csv")
    ]


def test_arrived_rows_include_special_file_names_and_malformed_lines_once(
    spark, landing, output, catch_up_with_files
):
    table = ArrivedRows(output)
    for name, lines in {
        "a +1%.csv": ["\t", "wide" + "," * 21_000],
        "sub/_b.csv": ["hidden"],
    }.items():
        write_csv(landing / name, *lines)
        write_csv(landing / f"{name}.txt", "not watched")
        catch_up_with_files(
            lambda schedule: table.start(spark, FolderWatcher(str(landing)), schedule)
        )
    delivered = values(table.read(spark), "file_name", "order_id")
    assert delivered == [
        ("_b.csv", "hidden"),
        ("a +1%.csv", "\t"),
        ("a +1%.csv", "wide"),
    ]


def test_each_file_is_ingested_once_across_batch_and_streaming(
    spark, landing, output, catch_up_with_files
):
    write_csv(landing / "raw/orders/a.csv", make_csv_line(), make_csv_line())
    assert [
        ingest_landed_files(spark, str(landing), output)["new_files"] for _ in range(2)
    ] == [1, 0]
    write_csv(landing / "raw/orders/_b.csv", "", "shipped,2", header="status,order_id")
    os.utime(landing / "raw/orders/_b.csv", (0, 10**9))
    write_csv(landing / "raw/orders/c.csv", "x", "y", header="no key")
    catch_up_with_files(
        lambda schedule: stream_ingest_files(spark, str(landing), output, schedule)
    )

    rows = values(
        read_feed(spark, output), "object_key", "line_no", "order_id", "landed_at"
    )
    assert rows[0] == ("raw/orders/_b.csv", 3, "2", datetime(2001, 9, 9, 1, 46, 40))
    assert [row[:3] for row in rows[1:]] == [
        ("raw/orders/a.csv", 2, "1"),
        ("raw/orders/a.csv", 3, "1"),
    ]
    skipped_df = spark.read.parquet(
        f"{output}.findings/{get_last_run(spark, output).run_id}/skipped_files"
    )
    assert values(skipped_df) == [("raw/orders/c.csv", 2)]


def test_rows_are_deleted_with_last_source_file_and_restored_on_reupload(
    spark, landing, output, tmp_path, catch_up
):
    shared = make_order()
    only_in_a = make_order(order_id="2", status="shipped")
    feed_df = feed(spark, shared, only_in_a, key="raw/orders/a.csv").union(
        feed(spark, shared, key="raw/orders/b.csv")
    )
    feed_df.write.parquet(feed_folder := str(tmp_path / "feed"))
    write_partitioned(clean_orders(feed_df.select(*ORDER_COLUMNS)), output)

    def apply_events_and_get_order_ids(
        event_type: str, *events: tuple[str, float]
    ) -> list[str]:
        append_parquet(notices(spark, *events, event=event_type), landing)
        stream = read_notification_stream(spark, str(landing))
        catch_up(
            lambda schedule: propagate_file_deletions(
                stream, feed_folder, output, schedule
            )
        )
        return values(read_partitioned(spark, output), "order_id")

    assert apply_events_and_get_order_ids("ObjectRemoved:Delete", ("a.csv", 5)) == ["1"]
    assert apply_events_and_get_order_ids("ObjectCreated:Put", ("a.csv", 4)) == ["1"]
    assert apply_events_and_get_order_ids("ObjectCreated:Put", ("a.csv", 5)) == [
        "1",
        "2",
    ]


def test_append_table_compaction_limits_folder_count(spark, output, monkeypatch):
    monkeypatch.setattr(AppendTable, "MERGE_EVERY", 2)
    table = AppendTable(output, "n bigint")
    for batch_id in range(15):
        for _attempt in range(2):
            table.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert values(table.read(spark, batch_id - 1)) == list(range(batch_id))
    assert (
        values(table.read(spark)) == list(range(15))
        and len(list(Path(output).iterdir())) == 7
    )


def test_running_stream_picks_up_new_files(spark, landing, output, schedule):
    write_csv(landing / "a.csv", make_csv_line())
    monitor = RevenueMonitor(output)
    query = monitor.start(
        stream_arrivals(spark, str(landing)),
        Schedule(schedule.checkpoint, "100 milliseconds"),
    )
    try:
        query.processAllAvailable()
        write_csv(landing / "b.part", make_csv_line(), make_csv_line(order_id="2"))
        (landing / "b.part").rename(landing / "b.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(monitor.read(spark)) == [("pending", 2, 40.0)]


def test_incremental_cleansing_deduplicates_within_and_across_batches(
    spark, landing, output, catch_up
):
    batches = [
        [make_csv_line(quantity="0")],
        [make_csv_line(), make_csv_line(), make_csv_line(order_id="2", status="")],
        [
            make_csv_line(),
            make_csv_line(order_id="2", status=""),
            make_csv_line(country="VELORIA"),
        ],
    ]
    for file_index, lines in enumerate(batches):
        write_csv(landing / f"{file_index}.csv", *lines)
        catch_up(
            lambda schedule: cleanse_incremental(
                stream_arrivals(spark, str(landing)), output, schedule
            )
        )
    assert values(read_partitioned(spark, output), "order_id", "status") == [
        *[("1", "pending")] * 2,
        ("2", None),
    ]


def test_partial_append_is_completed_on_restart(
    spark, landing, output, schedule, monkeypatch
):
    def run() -> None:
        cleanse_incremental(
            stream_arrivals(spark, str(landing)), output, schedule
        ).awaitTermination()

    def move_and_crash(source, target, original_move=Folder.move_files_to):
        original_move(source, target)
        raise RuntimeError("crashed on purpose")

    write_csv(
        landing / "a.csv",
        make_csv_line(status="a/b [1]"),
        make_csv_line(status="shipped"),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed on purpose"
    ):
        patch.setattr(Folder, "move_files_to", move_and_crash)
        run()
    write_csv(landing / "b.csv", make_csv_line(order_id="2", status="shipped"))
    run()
    assert compact_output(spark, output).planned == {"shipped": 1}
    assert values(read_partitioned(spark, output), "status") == [
        "a/b [1]",
        "shipped",
        "shipped",
    ]
    assert list(Path(schedule.checkpoint).glob("state/*/*/*.changelog"))


def test_output_rejects_stream_with_different_checkpoint(
    spark, landing, output, schedule
):
    write_csv(landing / "a.csv", make_csv_line())
    arrivals = stream_arrivals(spark, str(landing))
    cleanse_incremental(arrivals, output, schedule).awaitTermination()
    with pytest.raises(
        StreamingQueryException, match="not written under this checkpoint"
    ):
        cleanse_incremental(
            arrivals, output, Schedule(f"{schedule.checkpoint}-new")
        ).awaitTermination()


def test_revenue_counts_each_distinct_row_once(spark, landing, output, catch_up):
    monitor = RevenueMonitor(output)
    for minute, orders in enumerate(
        [
            [make_order(), make_order(status=" ")],
            [make_order(), make_order(status=None), make_order(quantity="3")],
        ]
    ):
        append_parquet(feed(spark, *orders, at=minute), landing)
        catch_up(
            lambda schedule: monitor.start(stream_feed(spark, str(landing)), schedule)
        )
    assert values(monitor.read(spark)) == [(None, 2, 40.0), ("pending", 2, 50.0)]


def test_late_rows_update_their_hourly_window(spark, landing, output, catch_up):
    monitor = HourlyQualityMonitor(output)
    initial_df = feed(
        spark,
        make_order(),
        make_order(),
        make_order(country=None, landed_at=at_minute(100_000)),
        at=120,
    )
    for batch_df in (
        initial_df,
        feed(
            spark,
            make_order(email="x"),
            make_order(quantity="x", landed_at=at_minute(180)),
            at=179.99,
        ),
    ):
        append_parquet(batch_df, landing)
        catch_up(
            lambda schedule: monitor.start(stream_feed(spark, str(landing)), schedule)
        )
    assert values(monitor.read(spark)) == [
        (at_minute(120), 3, 0, 1, 0, 2),
        (at_minute(180), 1, 0, 0, 1, 0),
        (at_minute(99_960), 1, 1, 0, 0, 0),
    ]


def test_duplicate_and_invalid_rows_do_not_overwrite_current_order(
    spark, landing, output, catch_up
):
    table = CurrentOrdersTable(output)
    batches = [
        [make_order(), make_order(order_id="2")],
        [make_order(status="shipped"), make_order(status="")],
        [make_order(), make_order(email="x")],
    ]
    for minute, orders in enumerate(batches):
        append_parquet(feed(spark, *orders, at=minute), landing)
        catch_up(
            lambda schedule: table.start(stream_feed(spark, str(landing)), schedule)
        )
    current_orders = values(table.read(spark), "order_id", "status", "landed_at")
    assert current_orders == [("1", None, at_minute(1)), ("2", "pending", at_minute(0))]


@pytest.mark.parametrize(("expected_rows", "partitions"), [(1, 2), (1_000_001, 5)])
def test_initial_expected_rows_sets_state_partition_count(
    spark, landing, output, tmp_path, expected_rows, partitions
):
    table = CurrentOrdersTable(output)
    original_orders = [make_order(order_id=str(n)) for n in range(10)]
    for minute, orders in enumerate(
        [original_orders, [make_order(status="shipped"), *original_orders]]
    ):
        append_parquet(feed(spark, *orders, at=minute), landing)
        schedule = Schedule(
            str(tmp_path / "checkpoint"), expected_rows=expected_rows * (minute + 1)
        )
        table.start(stream_feed(spark, str(landing)), schedule).awaitTermination()
    assert count_state_partitions(schedule) == partitions
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert values(table.read(spark), "status", "landed_at") == [
        *[("pending", at_minute(0))] * 9,
        ("shipped", at_minute(1)),
    ]


@pytest.mark.parametrize("source", ["lines", "multi-line", "feed"])
@pytest.mark.parametrize(
    ("split_size", "files_by_task"), [(None, [2, 2, 2, 2]), ("64m", [4, 4])]
)
def test_backlog_is_read_in_bounded_splits(
    spark, landing, output, tmp_path, source, split_size, files_by_task
):
    if source == "feed":
        feed(spark, *[make_order()] * 8).write.option("maxRecordsPerFile", 1).parquet(
            str(landing)
        )
    else:
        for file_index in range(8):
            write_csv(landing / f"{file_index}.csv", make_csv_line())
    # Simulate a backlog: each file counts as 16 MB, and splits are planned as if for a single core.
    backlog_conf = {
        "spark.sql.files.openCostInBytes": "16m",
        "spark.sql.files.minPartitionNum": "1",
    }
    with using_settings(
        spark,
        backlog_conf
        | ({"spark.sql.files.maxPartitionBytes": split_size} if split_size else {}),
    ):
        if source == "feed":
            stream = stream_feed(spark, str(landing))
        else:
            stream = stream_arrivals(
                spark, str(landing), multi_line=source == "multi-line"
            )
        schedule = Schedule(str(tmp_path / "checkpoint"), expected_rows=8)
        schedule.append(
            stream.withColumn("task", F.spark_partition_id()), output
        ).awaitTermination()
    assert (
        values(spark.read.parquet(output).groupBy("task").count(), "count")
        == files_by_task
    )


def test_stream_runs_in_given_session_without_modifying_it(
    spark, landing, output, schedule
):
    write_csv(landing / "a.csv", make_csv_line())
    settings = spark.conf.getAll
    views = spark.catalog.listTables("global_temp")
    query = cleanse_incremental(
        stream_arrivals(spark, str(landing)),
        output,
        Schedule(schedule.checkpoint, "1 second"),
    )
    try:
        query.processAllAvailable()
        assert query.id in [active.id for active in spark.streams.active]
        assert (spark.conf.getAll, spark.catalog.listTables("global_temp")) == (
            settings,
            views,
        )
    finally:
        query.stop()


def test_merge_table_upserts_correctly_when_folders_are_reused(
    spark, output, monkeypatch
):
    monkeypatch.setattr(MergeTable, "FULL_COPY_EVERY", 3)
    table = MergeTable(output, ["key"])
    expected = {}
    rng = random.Random(8)
    for batch_id in range(9):
        changes = dict.fromkeys(rng.sample(range(8), 3), batch_id)
        for _attempt in range(2):
            table.merge(make_df(spark, "key int, n int", changes.items()), batch_id)
        expected |= changes
        assert values(table.read(spark)) == sorted(expected.items())
    assert len(list(Path(output).iterdir())) == 6


def test_table_rejects_out_of_order_batches(spark, output):
    table = SnapshotTable(output)
    for batch_id in range(3):
        table.replace(spark.range(1), batch_id)
    with pytest.raises(RuntimeError, match="checkpoint"):
        table.replace(spark.range(1), 0)


def test_each_notification_delivery_requests_a_run(spark, landing, output, schedule):
    for _delivery in range(2):
        append_parquet(notices(spark, ("a.csv", 0), ("b.CSV", 0)), landing)
        dispatch_arrival_runs(
            read_notification_stream(spark, str(landing)), output, schedule
        ).awaitTermination()
    assert values(spark.read.parquet(output)) == [(0, 1, "raw/orders/a.csv")] * 2


def test_bursts_match_brute_force_with_late_notifications(
    spark, landing, output, catch_up
):
    batches = [
        {
            "shop": [("a.csv", 0), ("a.csv", 10), ("b.csv", 30), ("c.csv", 40.01)],
            None: [("a.csv", 5), ("z.csv", 15)],
        },
        {"shop": [("d.csv", 50)], None: [("y.csv", 25), ("y.csv", 25)]},
        {"shop": [("b.csv", 20)]},
        {"shop": [("ignored.txt", 35)]},
    ]
    bursts = UploadBursts(output)
    seen = defaultdict(list)
    for batch in batches:
        for uploader, events in batch.items():
            append_parquet(notices(spark, *events, uploader=uploader), landing)
            seen[uploader] += [event for event in events if event[0].endswith(".csv")]
        catch_up(
            lambda schedule: bursts.start(
                read_notification_stream(spark, str(landing)), schedule
            )
        )
        expected = [
            (uploader, *burst)
            for uploader, events in seen.items()
            for burst in brute_force_bursts(events)
        ]
        assert_same_rows(bursts.read(spark).collect(), expected)


def brute_force_bursts(events: list[tuple[str, float]]) -> list[tuple]:
    bursts = []
    for name, minute in sorted(events, key=lambda event: event[1]):
        if not bursts or minute - bursts[-1][-1][1] > 10:
            bursts.append([])
        bursts[-1].append((name, minute))
    return [
        (at_minute(burst[0][1]), at_minute(burst[-1][1]), len(dict(burst)))
        for burst in bursts
    ]


@pytest.fixture
def alerts_after(spark, landing, catch_up):
    """Run a monitor on files and notifications, given as (name, minute) pairs, and return all alerted file names."""

    def run(
        monitor: MissedTriggerMonitor, files: list, notifications: list
    ) -> list[str]:
        rows = (
            make_order(object_key=f"raw/orders/{name}", landed_at=at_minute(minute))
            for name, minute in files * 2
        )
        append_parquet(feed(spark, *rows), landing / "feed")
        append_parquet(notices(spark, *notifications), landing / "notices")
        streams = stream_feed(spark, str(landing / "feed")), read_notification_stream(
            spark, str(landing / "notices")
        )
        catch_up(lambda schedule: monitor.start(*streams, schedule))
        return [
            key.removeprefix("raw/orders/")
            for key in values(monitor.read(spark), "object_key")
        ]

    return run


def test_alerts_are_raised_once_no_matching_notification_can_arrive(
    spark, output, alerts_after
):
    monitor = MissedTriggerMonitor(output, notice_delay=timedelta(minutes=30))
    files = [
        ("on_the_hour.csv", 10),
        ("too_late.csv", 10),
        ("too_early.csv", 10),
        ("slow.csv", 130),
        ("x.txt", 0),
    ]
    notifications = [
        ("on_the_hour.csv", 70),
        ("too_late.csv", 70.01),
        ("too_early.csv", 9.99),
        ("other.csv", 200),
    ]
    expected_alerts = ["too_early.csv", "too_late.csv"]
    assert alerts_after(monitor, files, notifications) == expected_alerts
    assert (
        alerts_after(monitor, [*files, ("last.csv", 500)], [("slow.csv", 185)])
        == expected_alerts
    )

    monitor.close(spark)
    monitor.close(spark)
    assert alerts_after(monitor, [], [("other.csv", 900)]) == [
        "last.csv",
        *expected_alerts,
    ]


def test_unbounded_delay_tolerates_out_of_order_notifications(
    spark, output, alerts_after
):
    monitor = MissedTriggerMonitor(output, notice_delay=None)
    assert (
        alerts_after(
            monitor, [("a.csv", 0), ("b.csv", 0), ("c.csv", 10**6)], [("c.csv", 10**6)]
        )
        == []
    )
    assert alerts_after(monitor, [], [("a.csv", 0)]) == []
    monitor.close(spark)
    assert values(monitor.read(spark)) == [("raw/orders/b.csv", at_minute(0))]
