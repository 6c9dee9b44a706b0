"""Tests for the jobs that modify published output: upsert, compaction, quarantine, backfill and erasure."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordersift.cleansing.queries import FIXED_RUN_TIME
from ordersift.cleansing.sql import CLEAN_ORDERS
from ordersift.plans.backfill import backfill_old_runs, read_with_quarantine
from ordersift.plans.cleanse import CleanseJob
from ordersift.plans.compaction import compact_output
from ordersift.plans.erasure import erase_customer
from ordersift.plans.quarantine import cleanse_with_quarantine, read_quarantine
from ordersift.plans.run_log import get_last_run
from ordersift.plans.upsert import upsert_orders
from ordersift.sources import rewrite
from ordersift.sources.published import (
    files_by_status,
    output_manifest,
    read_partitioned,
    write_partitioned,
)
from ordersift.sources.sql import as_published
from ordersift.sources.tables import load_feed
from tests.builders import feed, write_csv, make_csv_line, make_order, published, values
from tests.compare import assert_matches_sql


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "orders")


def publish_orders(spark, folder: str, *orders: tuple[str, str | None]) -> None:
    write_partitioned(
        published(
            spark,
            *({"order_id": order_id, "status": status} for order_id, status in orders),
        ),
        folder,
    )


def read_published_orders(spark, folder: str) -> list:
    return values(read_partitioned(spark, folder), "order_id", "status")


def run_with_overwrite_failure(monkeypatch, job) -> None:
    """Run a job and inject a write failure after Spark has started overwriting the published folder."""

    def fail_during_overwrite(
        df, *args, original_overwrite=rewrite.overwrite_partitions, **kwargs
    ):
        original_overwrite(
            df.withColumn("product", F.raise_error("stopped").cast("string")),
            *args,
            **kwargs,
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(rewrite, "overwrite_partitions", fail_during_overwrite)
        job()


def test_upsert_rewrites_only_affected_partitions(spark, folder, at_any_scale):
    publish_orders(
        spark, folder, *[("1", None)] * 5, ("01", None), ("01", None), ("3", "returned")
    )
    unaffected_files = list(Path(folder).glob("status=returned/*"))
    updates_df = feed(
        spark,
        make_order(),
        make_order(status="shipped"),
        make_order(quantity="0"),
        make_order(order_id="2", status=" "),
    )

    assert upsert_orders(updates_df, folder) == {
        "kept_rows": 3,
        "replaced_rows": 5,
        "merged_rows": 2,
    }
    expected = [
        ("01", None),
        ("01", None),
        ("1", "shipped"),
        ("2", None),
        ("3", "returned"),
    ]
    assert read_published_orders(spark, folder) == expected
    upsert_orders(updates_df, folder)
    assert read_published_orders(spark, folder) == expected
    assert list(Path(folder).glob("status=returned/*")) == unaffected_files
    assert not list(Path(f"{folder}.rewrites").iterdir())


def test_upsert_creates_folder_and_drops_empty_partition(spark, folder):
    upsert_orders(feed(spark, make_order()), folder)
    upsert_orders(feed(spark, make_order(status="shipped")), folder)
    assert [path.name for path in Path(folder).glob("status=*")] == ["status=shipped"]


def test_interrupted_upsert_is_recovered_by_next_upsert(spark, folder, monkeypatch):
    publish_orders(
        spark, folder, ("1", "pending"), ("2", "returned"), ("2", "returned")
    )
    updates_df = feed(spark, make_order(status="shipped"))
    run_with_overwrite_failure(monkeypatch, lambda: upsert_orders(updates_df, folder))
    assert (
        read_published_orders(spark, folder) == []
        and not get_last_run(spark, folder).finished
    )

    upsert_orders(updates_df, folder)
    assert read_published_orders(spark, folder) == [
        ("1", "shipped"),
        ("2", "returned"),
        ("2", "returned"),
    ]
    upsert_orders(feed(spark, make_order(status="completed")), folder)
    compact_output(spark, folder)
    assert read_published_orders(spark, folder) == [
        ("1", "completed"),
        ("2", "returned"),
        ("2", "returned"),
    ]


def test_full_refresh_supersedes_interrupted_upsert(
    spark, folder, tmp_path, monkeypatch
):
    publish_orders(spark, folder, ("1", "returned"))
    run_with_overwrite_failure(
        monkeypatch, lambda: upsert_orders(feed(spark, make_order()), folder)
    )
    write_csv(tmp_path / "raw" / "a.csv", make_csv_line(order_id="2"))
    CleanseJob("test", str(tmp_path / "raw"), folder).run(spark)
    upsert_orders(feed(spark, make_order(order_id="3")), folder)
    assert read_published_orders(spark, folder) == [("2", "pending"), ("3", "pending")]


def test_compaction_preserves_all_rows_after_interruption(spark, folder, monkeypatch):
    publish_orders(
        spark,
        folder,
        *[("1", None), ("2", ""), ("3", "01")] * 4,
        ("4", "compact already"),
    )
    original_rows = values(read_partitioned(spark, folder))
    unaffected_files = list(Path(folder).glob("status=compact*/*"))
    run_with_overwrite_failure(monkeypatch, lambda: compact_output(spark, folder))

    compact_output(spark, folder)
    assert values(read_partitioned(spark, folder)) == original_rows
    assert values(files_by_status(spark, folder), "status", "files") == [
        (None, 1),
        ("01", 1),
        ("compact already", 1),
    ]
    assert list(Path(folder).glob("status=compact*/*")) == unaffected_files
    assert compact_output(spark, folder).planned == {}


def test_compaction_splits_large_partition_of_duplicates_evenly(spark, folder):
    duplicates_df = published(spark, {}).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(3000)))
    )
    write_partitioned(duplicates_df.repartition(12).drop("copy"), folder)
    size_bytes = files_by_status(spark, folder).first()["size_bytes"]
    assert compact_output(spark, folder, file_bytes=size_bytes // 3 + 1).planned == {
        "pending": 3
    }
    row_counts = values(output_manifest(spark, folder), "row_count")
    assert len(row_counts) == 3 and sum(row_counts) == 3000 and row_counts[0] > 800


def test_quarantine_and_clean_output_reconcile_with_feed(
    spark, folder, tmp_path, odd_dir
):
    feed_df = load_feed(spark, odd_dir)
    quarantine_path = str(tmp_path / "rejects")
    cleanse_with_quarantine(feed_df, folder, quarantine_path, FIXED_RUN_TIME)
    assert_matches_sql(
        read_partitioned(spark, folder), as_published(CLEAN_ORDERS), odd_dir
    )
    assert (
        read_partitioned(spark, folder).count()
        + read_quarantine(spark, quarantine_path).count()
        == feed_df.count()
    )


def test_interrupted_backfill_does_not_lose_or_duplicate_rows(
    spark, folder, tmp_path, monkeypatch
):
    repairable_order = {
        "status": " PENDING",
        "order_date": "5/3/2025",
        "order_total": 1.0,
    }
    up_to_date_order = {"order_id": "2", "quantity": 0, "pipeline_version": "1.0.0"}
    write_partitioned(
        published(
            spark,
            repairable_order,
            repairable_order,
            up_to_date_order,
            {"order_id": "3", "email": " X "},
        ),
        folder,
    )
    quarantine_path = str(tmp_path / "rejects")
    run_with_overwrite_failure(
        monkeypatch, lambda: backfill_old_runs(spark, folder, quarantine_path)
    )

    assert backfill_old_runs(spark, folder, quarantine_path) == {
        "untouched_rows": 3,
        "mended_rows": 0,
        "quarantined_rows": 0,
    }
    columns = (
        "order_id",
        "order_date",
        "order_total",
        "status",
        "pipeline_version",
        "failed_stage",
    )
    assert values(read_with_quarantine(spark, folder, quarantine_path), *columns) == [
        *[("1", "2025-03-05", 20.0, "pending", "1.0.0", None)] * 2,
        ("2", "2025-03-05", 20.0, "pending", "1.0.0", None),
        ("3", "2025-03-05", 20.0, "pending", "0.9.0", "email"),
    ]
    assert values(spark.read.parquet(quarantine_path), "email") == [" X "]


def test_erasure_removes_customer_from_all_files_after_interruption(
    spark, folder, tmp_path, monkeypatch
):
    target_order = {"product": "Theirs"}
    other_order = {"customer_name": "Ann\tLee", "email": None}
    write_partitioned(published(spark, target_order | {"status": "retired"}), folder)
    write_partitioned(
        published(
            spark, target_order | {"status": "emptied"}, target_order, other_order
        ),
        folder,
    )
    tables = {"feed": str(tmp_path / "feed"), "published": folder}
    name_match = {"customer_name": " ANN LEE", "email": ""}
    email_match = {"customer_name": None, "email": "Ann@Shop.Example"}
    feed(
        spark,
        make_order(**target_order, **name_match),
        make_order(**target_order, **email_match),
        make_order(**other_order),
    ).write.parquet(tables["feed"])

    def run_erasure() -> list:
        return values(erase_customer(spark, tables, "ann lee ", "ANN@shop.example"))

    run_with_overwrite_failure(monkeypatch, run_erasure)
    assert run_erasure() == [("feed", "pending", 0, 1), ("published", "pending", 0, 1)]
    arrow_tables = (pq.ParquetFile(file).read() for file in tmp_path.rglob("*.parquet"))
    assert {
        product for table in arrow_tables for product in table["product"].to_pylist()
    } == {"Lamp"}


def test_blank_erasure_request_deletes_no_rows(spark, folder):
    write_partitioned(published(spark, {"customer_name": "", "email": None}), folder)
    assert values(erase_customer(spark, {"orders": folder}, " ", None)) == [
        ("orders", "pending", 0, 1)
    ]
