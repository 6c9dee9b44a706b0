"""Tests for the cleanse job and the end-to-end pipeline, from CSV input to stored reports."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ordersift.cleansing.orders import MissingColumnsError
from ordersift.plans.cleanse import CleanseJob, Layout
from ordersift.plans.crawl import CLEAN_TABLE, crawl_published
from ordersift.plans.end_to_end import run_order_flow
from ordersift.plans.reporting import (
    STANDARD_REPORTS,
    ReportsFailedError,
    summarize_reports,
    run_reports,
)
from ordersift.plans.run_log import FAILED, RUNNING, get_last_run, recorded_run
from ordersift.session import using_settings
from ordersift.sources.published import (
    output_manifest,
    read_partitioned,
    write_partitioned,
)
from tests.builders import HEADER, write_csv, make_csv_line, published, values

# Synthetic CSV input in which each line exercises a validation or normalization rule.
DIRTY_LINES = (
    "1,Ida Vorn,ida@shop.example,2025-02-03,Tent,1,249.50,URV,completed",
    "1,Ida Vorn,ida@shop.example,2025-02-03,Tent,1,249.50,URV,completed",
    "2,olin tasker,OLIN@SHOP.EXAMPLE,04/02/2025,Flask,3,19.99,urv,COMPLETED",
    "3,  Mira Holt ,,2025/02/05,Stove,2,45.25,Veloria,Pending",
    "4,Bren Oske,bren@shop.example,February 6 2025,Rope,10000,0.10,north quessel, ",
    "5,,,2025-02-07,Tent,1,249.50,URV,shipped",
    "6,Tove Lind,tove@shop.example,2025-02-08,NULL,1,9.00,URV,shipped",
    "7,Rurik Dale,rurik@shop.example,02/28/2025,Rope,1,9.00,URV,shipped",
    "8,Sela Marsh,sela@,2025-02-09,Rope,1,9.00,URV,shipped",
    "9,Joss Penn,joss@shop.example,Feb 10 2025,Rope,-1,9.00,URV,shipped",
    "10,Una Frey,una@shop.example,11-02-2025,Rope,10001,9.00,URV,shipped",
    "11,Calder Wick,calder@shop.example,2025-02-12,Rope,0,,URV,shipped",
)


@pytest.fixture
def job(tmp_path) -> CleanseJob:
    return CleanseJob("test", str(tmp_path / "raw"), str(tmp_path / "clean"))


@pytest.fixture
def landing(job) -> Path:
    return Path(job.input_folder)


def test_job_publishes_clean_orders_and_reports_counts(spark, job, landing):
    write_csv(landing / "orders.csv", *DIRTY_LINES)
    write_csv(landing / "sent_again.txt", *DIRTY_LINES)
    report = job.run(spark)

    output_df = read_partitioned(spark, job.output_folder)
    assert values(
        output_df,
        "order_id",
        "customer_name",
        "order_date",
        "country",
        "order_total",
        "status",
    ) == [
        ("1", "Ida Vorn", "2025-02-03", "Urv", 249.5, "completed"),
        ("2", "Olin Tasker", "2025-02-04", "Urv", 59.97, "completed"),
        ("3", "Mira Holt", "2025-02-05", "Veloria", 90.5, "pending"),
        ("4", "Bren Oske", "2025-02-06", "North Quessel", 1000.0, None),
    ]
    assert len(set(values(output_df, "cleaned_at"))) == 1
    assert (report.raw_rows, report.clean_rows, report.removed_rows) == (24, 4, 20)
    assert report.dropped == {
        "duplicates": 13,
        "required": 3,
        "email": 1,
        "numerics": 3,
    }
    assert len(report.preview) == 4 and "order_total: double" in str(report)
    last_run = get_last_run(spark, job.output_folder)
    assert last_run.finished and last_run.counts == report.counts


@pytest.mark.parametrize("lines", [(), (make_csv_line(quantity="0"),)])
def test_no_valid_rows_writes_empty_table_and_reports_counts(
    spark, job, landing, database, lines
):
    write_partitioned(published(spark, {}), job.output_folder)
    write_csv(landing / "orders.csv", *lines)
    report = replace(job, database=database).run(spark)
    assert (report.raw_rows, report.dropped["numerics"], report.clean_rows) == (
        len(lines),
        len(lines),
        0,
    )
    assert (
        database.table(CLEAN_TABLE).count()
        == spark.read.parquet(job.output_folder).count()
        == 0
    )


def test_shared_header_allows_reordered_and_extra_columns(spark, job, landing):
    write_csv(
        landing / "a.csv", f" A1 ,{make_csv_line()}", header=f"Copies, {HEADER.upper()}"
    )
    job.run(spark)
    assert values(
        read_partitioned(spark, job.output_folder, schema=None), "order_id", "copies"
    ) == [("1", "A1")]


@pytest.mark.parametrize("multi_line", [False, True])
def test_added_and_reordered_columns_are_read_by_name(spark, job, landing, multi_line):
    write_csv(landing / "a.csv", make_csv_line())
    write_csv(
        landing / "_b.csv",
        f"{make_csv_line(order_id='2')},SAVE5",
        header=f"{HEADER},coupon_code",
    )
    write_csv(
        landing / "c.csv",
        ",".join(make_csv_line(order_id="3").split(",")[::-1]),
        header=",".join(HEADER.split(",")[::-1]),
    )
    assert replace(job, multi_line=multi_line).run(spark).raw_rows == 3
    output_rows = values(
        read_partitioned(spark, job.output_folder, schema=None),
        "order_id",
        "product",
        "coupon_code",
    )
    assert output_rows == [
        ("1", "Lamp", None),
        ("2", "Lamp", "SAVE5"),
        ("3", "Lamp", None),
    ]


def test_long_status_is_not_truncated(spark, job, landing):
    write_csv(landing / "a.csv", make_csv_line(status="x" * 5_000), make_csv_line())
    job.run(spark)
    assert values(read_partitioned(spark, job.output_folder), "status") == [
        "pending",
        "x" * 5_000,
    ]


def test_small_status_partition_gets_one_file_despite_many_tasks(spark, job, landing):
    write_csv(
        landing / "a.csv",
        *(
            make_csv_line(order_id=str(n), status="rare" * 30 if n % 9 else "pending")
            for n in range(120)
        ),
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with using_settings(spark, shuffle_conf):
        job.run(spark)
    files = values(output_manifest(spark, job.output_folder), "status", "row_count")
    assert files == [("pending", 14), ("rare" * 30, 106)]


def test_rows_of_skipped_files_are_counted(spark, job, landing):
    write_csv(landing / "a.csv", make_csv_line())
    write_csv(landing / "b.csv", "1", "2", header="something,else")
    report = replace(job, layout=Layout.OWN_HEADER).run(spark)
    assert (report.raw_rows, report.dropped["skipped"], report.clean_rows) == (3, 2, 1)


def test_missing_column_fails_job_and_preserves_existing_output(spark, job, landing):
    write_partitioned(published(spark, {"order_id": "old"}), job.output_folder)
    write_csv(
        landing / "a.csv", make_csv_line(), header=HEADER.replace("email", "phone")
    )
    with pytest.raises(MissingColumnsError, match="email"):
        job.run(spark)
    write_csv(landing / "larger.csv", *[make_csv_line()] * 5)
    with pytest.raises(Exception, match="a.csv"):
        job.run(spark)
    assert values(read_partitioned(spark, job.output_folder), "order_id") == ["old"]


@pytest.mark.parametrize(
    ("layout", "products"),
    [(Layout.POSITION, ["Ann Lee", "Lamp"]), (Layout.OWN_HEADER, ["Desk", "Lamp"])],
)
def test_layout_controls_column_mapping_when_headers_differ(
    spark, job, landing, layout, products
):
    write_csv(landing / "a.csv", make_csv_line())
    swapped_header = "order_id,product,email,order_date,customer_name,quantity,unit_price,country,status"
    write_csv(
        landing / "b.csv",
        make_csv_line(customer_name="Desk", product="Ann Lee"),
        header=swapped_header,
    )
    replace(job, layout=layout).run(spark)
    assert values(read_partitioned(spark, job.output_folder), "product") == products


def test_rerun_after_failure_removes_stale_output(spark, job, landing, database):
    write_partitioned(published(spark, {"status": "backordered"}), job.output_folder)
    crawl_published(database, job.output_folder)
    assert database.table(CLEAN_TABLE).count() == 1
    write_csv(landing / "orders.csv", *DIRTY_LINES)
    job = replace(job, database=database)

    def inject_failure(df):
        return df.withColumn("product", F.raise_error("stopped").cast("string"))

    with pytest.raises(Exception, match="stopped"):
        replace(job, extra_steps=[inject_failure]).run(spark)
    assert get_last_run(spark, job.output_folder).state == FAILED
    assert values(read_partitioned(spark, job.output_folder), "status") == [
        "backordered"
    ]
    # Simulate a killed run: temporary files from a completed task, plus files that were already committed.
    for stale_dir in ("_temporary/0/task_1/status=half", "status=half"):
        published(spark, {}).drop("status").write.parquet(
            f"{job.output_folder}/{stale_dir}"
        )

    job.run(spark)
    assert values(database.table(CLEAN_TABLE), "status") == [
        None,
        "completed",
        "completed",
        "pending",
    ]


def test_in_progress_run_is_recorded_as_running(spark, job):
    assert get_last_run(spark, job.output_folder) is None
    with recorded_run(spark, job.name, job.output_folder):
        last_run = get_last_run(spark, job.output_folder)
        assert last_run.state == RUNNING and not last_run.finished


def test_order_flow_end_to_end(spark, job, landing, database, tmp_path):
    write_csv(landing / "orders.csv", *DIRTY_LINES)
    result = run_order_flow(spark, job, database, str(tmp_path / "results"))
    assert database.table_names() == ["clean_orders", "raw_orders"]
    assert database.table("raw_orders").count() == result.raw_table.row_count == 12
    assert (
        sum(values(result.manifest.read(spark), "row_count"))
        == result.cleansing.clean_rows
    )
    assert values(summarize_reports(spark, result.reports)) == [
        ("revenue_by_status", 1, None, 1, 1000.0),
        ("revenue_by_status", 2, "completed", 2, 309.47),
        ("revenue_by_status", 3, "pending", 1, 90.5),
        ("top_countries", 1, "Urv", 2, None),
        ("top_countries", 2, "North Quessel", 1, None),
        ("top_countries", 3, "Veloria", 1, None),
        ("total_clean_orders", 1, None, 4, None),
    ]


def test_flow_stops_at_first_failure(spark, job, landing, database, tmp_path):
    write_csv(landing / "orders.csv", "1", header="order_id")
    with pytest.raises(MissingColumnsError):
        run_order_flow(spark, job, database, str(tmp_path / "results"))
    assert (
        database.table_names() == ["raw_orders"] and not (tmp_path / "results").exists()
    )


def test_report_errors_are_raised_after_all_reports_run(spark, job, database, tmp_path):
    write_partitioned(published(spark, {}), job.output_folder)
    crawl_published(database, job.output_folder)
    failing_reports = {
        "misspelt": "SELEKT 1",
        "crashing": "SELECT string(raise_error(product)) FROM clean_orders",
    }
    with pytest.raises(ReportsFailedError) as exc_info:
        run_reports(
            database, str(tmp_path / "results"), failing_reports | STANDARD_REPORTS
        )
    assert list(exc_info.value.errors) == list(failing_reports) and list(
        exc_info.value.stored
    ) == list(STANDARD_REPORTS)
