"""Tests for initial and repeated crawls of raw and published folders."""

import os
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from ordersift.cleansing.evolution import SchemaChange
from ordersift.plans.crawl import (
    CLEAN_TABLE,
    crawl_published,
    crawl_raw_folders,
    describe_crawl,
)
from ordersift.plans.raw_sql import query_raw_tables
from ordersift.sources.published import write_partitioned
from tests.builders import write_csv, published, values


def test_crawl_uses_most_common_header_and_infers_types_per_folder(
    spark, tmp_path, database
):
    raw_dir = tmp_path / "raw"
    write_csv(raw_dir / "refunds" / "a.csv", "3,,,surplus", header="other,names")
    write_csv(
        raw_dir / "refunds" / "b.csv", "1,2025-01-02,true", header="\ufeffID, Day,ok"
    )
    write_csv(raw_dir / "refunds" / "c.csv", "id,day,ok", "3000000000", header="")
    write_csv(raw_dir / "tied-up" / "b.csv", header="late")
    write_csv(raw_dir / "tied-up" / "a.csv", header="x,,x,x_3")
    write_csv(raw_dir / "blank" / "a.csv", header=" ")

    assert values(describe_crawl(spark, crawl_raw_folders(database, str(raw_dir)))) == [
        ("raw_refunds", 1, "id", "bigint", 3),
        ("raw_refunds", 2, "day", "date", 3),
        ("raw_refunds", 3, "ok", "boolean", 3),
        *(
            ("raw_tied_up", n, name, "string", 0)
            for n, name in enumerate(["x", "column_2", "x_3_", "x_3"], start=1)
        ),
    ]
    assert database.table_names() == ["raw_refunds", "raw_tied_up"]
    assert values(database.table("raw_refunds")) == [
        (1, date(2025, 1, 2), True),
        (3, None, None),
        (3e9, None, None),
    ]


def test_recrawl_applies_schema_changes_and_only_logs_deletions(
    spark, tmp_path, database, caplog
):
    raw_dir = tmp_path / "raw"
    write_csv(raw_dir / "orders" / "a.csv", "1,x", header="id,note")
    write_csv(raw_dir / "refunds" / "a.csv", "1", header="id")
    crawl_raw_folders(database, str(raw_dir))
    write_csv(raw_dir / "orders" / "a.csv", "A1,2", header="id,parcels")
    write_csv(raw_dir / "refunds" / "a.csv", header="")

    (orders_table,) = crawl_raw_folders(database, str(raw_dir))
    assert orders_table.changes == [
        SchemaChange("id", "retyped", "int", "string"),
        SchemaChange("note", "removed", "string", None),
        SchemaChange("parcels", "added", None, "int"),
    ]
    assert values(database.table("raw_orders"), "id", "parcels", "note") == [
        ("A1", 2, None)
    ]
    assert (
        database.has_table("raw_refunds") and "raw_refunds has no files" in caplog.text
    )


def test_recrawl_syncs_partitions(spark, tmp_path, database):
    output_dir = str(tmp_path / "clean")
    for statuses in (["01", "gone"], [None, "01", "a/b"], [None, "01", "a/b"]):
        write_partitioned(
            published(spark, *({"status": status} for status in statuses)), output_dir
        )
        crawl_published(database, output_dir)
        assert values(database.table(CLEAN_TABLE), "status") == statuses
        assert database.sql(f"SHOW PARTITIONS {CLEAN_TABLE}").count() == len(statuses)


def test_unchanged_table_is_not_recreated(spark, tmp_path, database):
    output_dir = os.path.relpath(tmp_path / "clean")
    write_partitioned(published(spark, {}), output_dir)
    crawl_published(database, output_dir)
    database.sql(f"COMMENT ON TABLE {CLEAN_TABLE} IS 'kept'")
    crawl_published(database, output_dir)
    assert spark.catalog.getTable(database.qualified(CLEAN_TABLE)).description == "kept"
    assert database.table(CLEAN_TABLE).count() == 1


def test_raw_sql_returns_all_crawled_rows(spark, tmp_path, database):
    raw_dir = tmp_path / "raw"
    write_csv(
        raw_dir / "notes" / "a.csv", "\t", "wide,+07" + "," * 21_000, header="note,n"
    )
    write_csv(raw_dir / "notes" / "_b.csv", "hidden,8", header="note,n")
    assert [table.row_count for table in crawl_raw_folders(database, str(raw_dir))] == [
        3
    ]
    result_df = query_raw_tables(
        database, str(raw_dir), "SELECT note, n + 1 FROM RAW_NOTES"
    )
    assert values(result_df) == [("\t", None), ("hidden", 9), ("wide", 8)]
    with pytest.raises(AnalysisException):
        query_raw_tables(database, str(raw_dir), "SELECT nothing FROM raw_notes")
    assert not spark.catalog.tableExists("raw_notes")
