"""Tests for reading CSV files, publishing Parquet, exporting results and registering tables."""

import csv
import math
import os
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from ordersift.folders import Folder
from ordersift.schema import PUBLISHED_SCHEMA, RAW_SCHEMA
from ordersift.session import using_settings
from ordersift.sources import queries
from ordersift.sources.csv_files import read_raw_csv
from ordersift.sources.landed import read_lines
from ordersift.sources.published import (
    discover_schema,
    output_manifest,
    read_partitioned,
    read_statuses,
    write_partitioned,
)
from ordersift.sources.results import export_result
from ordersift.sources.sql import PUBLISHED_ARCHIVE
from ordersift.uploads.headers import read_by_header
from tests.builders import HEADER, make_df, write_csv, published, values
from tests.compare import assert_matches_sql, assert_same_rows


def test_csv_fields_map_to_schema_by_position(spark, tmp_path):
    write_csv(
        tmp_path / "a.txt",
        "  ",
        HEADER,
        HEADER,
        '1," Lee, \\"Ann\\"",""',
        "2,b,c,4,5,6,7,8,9,cut",
        header="\ufeff",
    )
    assert values(
        read_raw_csv(spark, str(tmp_path), RAW_SCHEMA),
        "order_id",
        "customer_name",
        "email",
        "status",
    ) == [
        ("1", ' Lee, "Ann"', None, None),
        ("2", "b", "c", "9"),
        ("order_id", "customer_name", "email", "status"),
    ]


def test_csv_reader_keeps_malformed_lines_and_hidden_data_files(
    spark, tmp_path, at_any_scale
):
    write_csv(
        tmp_path / "a.csv",
        "\t",
        "wide" + "," * 21_000,
        "\ufeff",
        header=f"\ufeff\n{HEADER}",
    )
    for name in (
        "_b.csv",
        ".c",
        "_sub/[d].csv",
        "sub/deeper/_e.csv",
        "_SUCCESS",
        "_temporary/0/part.csv",
    ):
        write_csv(tmp_path / name, name)
    order_ids = values(read_raw_csv(spark, str(tmp_path)), "order_id")
    assert order_ids == [
        "\t",
        ".c",
        "_b.csv",
        "_sub/[d].csv",
        "sub/deeper/_e.csv",
        "wide",
        "\ufeff",
    ]


def test_all_skipped_files_and_unknown_columns_are_reported(spark, tmp_path):
    lines = [
        (f"skipped{n}", line_no, "no,key")
        for n in range(25)
        for line_no in range(n + 1)
    ]
    lines += [(f"read{n}", 1, f"order_id,extra{n}") for n in range(25)]
    read_result = read_by_header(
        make_df(spark, "object_key string, line_no int, line_text string", lines)
    )
    assert read_result.store_findings(Folder(spark, str(tmp_path))) == sum(range(25))
    assert values(spark.read.parquet(str(tmp_path / "skipped_files"))) == sorted(
        (f"skipped{n}", n) for n in range(25)
    )
    assert values(spark.read.parquet(str(tmp_path / "unknown_columns"))) == sorted(
        (f"extra{n}", 1) for n in range(25)
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, at_any_scale):
    root = tmp_path / "landing area"
    object_key = "sub/é +%41.csv"
    write_csv(
        root / object_key,
        *(f"line {line_no}" for line_no in range(2, 2001)),
        header="line 1",
    )
    write_csv(root / "small.csv", "", header="line 1")
    landed_at = datetime(2025, 3, 9, 2, 30)
    os.utime(root / object_key, (0, landed_at.replace(tzinfo=UTC).timestamp()))
    with using_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines_df = read_lines(spark, str(root))
    # With the settings restored, a rescan would split the files differently, as it could after executor loss.
    lines = values(lines_df)
    assert [row[:3] for row in lines[:2]] == [
        ("small.csv", 1, "line 1"),
        ("small.csv", 2, ""),
    ]
    assert lines[2:] == [
        (object_key, line_no, f"line {line_no}", landed_at)
        for line_no in range(1, 2001)
    ]


def test_status_partition_values_round_trip(spark, tmp_path):
    statuses = ["01", "2", "a/b", "50%25 = x", "über+:", "line\nbreak"]
    write_partitioned(
        published(spark, *({"status": status} for status in [None, "", *statuses])),
        str(tmp_path),
    )
    assert values(read_partitioned(spark, str(tmp_path)), "status") == [
        None,
        None,
        *sorted(statuses),
    ]
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.glob("*/*.parquet")
    }
    assert codecs == {"SNAPPY"}


def test_path_unsafe_statuses_round_trip(spark, tmp_path, database):
    statuses = sorted(
        [
            "x" * 5_000,
            "x" * 5_001,
            "é/'\\${a}" * 30,
            "nul\0",
            "__HIVE_DEFAULT_PARTITION__",
            "short",
        ]
    )
    folder = str(tmp_path / "orders")
    write_partitioned(
        published(spark, *({"status": status} for status in statuses)), folder
    )
    assert discover_schema(spark, folder) == (PUBLISHED_SCHEMA, ["status"])
    assert values(read_partitioned(spark, folder), "status") == statuses
    assert values(output_manifest(spark, folder), "status") == statuses
    assert values(read_statuses(spark, folder, ["x" * 5_000]), "status") == [
        "x" * 5_000
    ]
    for _ in range(2):
        database.register_table(
            "orders", folder, "parquet", PUBLISHED_SCHEMA, ["status"]
        )
        # The catalog reads the first status, __HIVE_DEFAULT_PARTITION__, as null.
        assert values(database.table("orders"), "status") == [None, *statuses[1:]]


@pytest.mark.parametrize("statuses", [["01", "2"], [None], []])
def test_schema_discovery_always_infers_status_as_string(spark, tmp_path, statuses):
    write_partitioned(
        published(spark, *({"status": status} for status in statuses)), str(tmp_path)
    )
    assert discover_schema(spark, str(tmp_path)) == (PUBLISHED_SCHEMA, ["status"])
    assert (
        values(read_partitioned(spark, str(tmp_path), schema=None), "status")
        == statuses
    )


def test_publishing_drops_stale_partitions_even_in_dynamic_overwrite_mode(
    spark, tmp_path
):
    with using_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for status in ("old", "new"):
            write_partitioned(published(spark, {"status": status}), str(tmp_path))
    assert [path.name for path in tmp_path.glob("status=*")] == ["status=new"]


def test_folder_with_unrelated_content_is_not_overwritten(spark, tmp_path):
    write_csv(tmp_path / "raw" / "a.csv")
    with pytest.raises(ValueError, match="left alone"):
        write_partitioned(published(spark, {}), str(tmp_path))
    assert (tmp_path / "raw" / "a.csv").exists()


def test_read_statuses_prunes_other_partitions(spark, tmp_path):
    write_partitioned(
        published(spark, {"status": "01"}, {"status": "1"}, {"status": None}),
        str(tmp_path),
    )
    # This corrupt file would fail the read if its partition were scanned.
    (tmp_path / "status=1" / "broken.parquet").write_text("not Parquet")
    assert values(
        read_statuses(spark, str(tmp_path), ["01", "absent", None]), "status"
    ) == [None, "01"]


def test_manifest_matches_files_on_disk(spark, tmp_path):
    folder = tmp_path / "clean orders"
    write_partitioned(
        published(spark, {"status": "a/b +"}, {"status": None}, {}, {}).coalesce(1),
        str(folder),
    )
    files_on_disk = [
        (
            str(file.relative_to(folder)),
            file.stat().st_size,
            pq.read_metadata(file).num_rows,
        )
        for file in folder.glob("*/*.parquet")
    ]
    manifest_df = output_manifest(spark, str(folder))
    assert values(manifest_df, "file_path", "size_bytes", "row_count") == sorted(
        files_on_disk
    )
    assert values(manifest_df, "status") == [None, "a/b +", "pending"]


def test_manifest_row_counts_match_archive(spark, data_dir):
    totals_df = (
        queries.output_manifest(spark, data_dir)
        .groupBy("status")
        .sum("row_count")
        .toDF("status", "n")
    )
    assert_matches_sql(
        totals_df,
        f"SELECT status, count(*) AS n FROM ({PUBLISHED_ARCHIVE}) GROUP BY 1",
        data_dir,
    )


def test_export_round_trips_arbitrary_strings(spark, tmp_path):
    rng = random.Random(7)
    alphabet = "a ,\"'\\\n\r\t\0\ufeff#é🎁"
    texts = [
        None,
        "",
        "x" * 300_000,
        *("".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3000)),
    ]
    numbers = [None, math.nan, math.inf, -math.inf, 1e-7, 1234567890123.45]
    rows = [(text, rng.choice(numbers), rng.choice(texts)) for text in texts]
    export = export_result(
        make_df(spark, "a string, x double, b string", rows), str(tmp_path)
    )
    assert_same_rows(export.read(spark).collect(), rows)


def test_single_column_export_preserves_null_and_empty_rows(spark, tmp_path):
    rows = [(None,), ("",), (" ",), ("a",)]
    assert_same_rows(
        export_result(make_df(spark, "a string", rows), str(tmp_path))
        .read(spark)
        .collect(),
        rows,
    )


def test_exports_are_standard_csv_and_do_not_overwrite_each_other(spark, tmp_path):
    row = ('say "hi",\nbye\\', " x")
    first_export, second_export = (
        export_result(make_df(spark, "a string, b string", [row]), str(tmp_path))
        for _ in range(2)
    )
    assert first_export.path != second_export.path
    (file,) = Path(first_export.path).glob("*.csv")
    with file.open(newline="") as lines:
        assert list(csv.reader(lines)) == [["a", "b"], list(row)]


def test_sql_runs_in_target_database_and_restores_current_database(
    spark, tmp_path, database
):
    folder = str(tmp_path / "it's here")
    write_partitioned(published(spark, {}), folder)
    database.register_table("orders", folder, "parquet", PUBLISHED_SCHEMA, ["status"])
    assert values(database.sql("SELECT status, quantity FROM orders")) == [
        ("pending", 2)
    ]
    with pytest.raises(AnalysisException):
        database.sql("SELECT nothing FROM orders")
    assert spark.catalog.currentDatabase() == "default"


def test_managed_table_is_never_replaced(spark, tmp_path, database):
    database.register_table("first", str(tmp_path / "empty"), "parquet", RAW_SCHEMA)
    spark.range(3).write.saveAsTable(database.qualified("owned"))
    with pytest.raises(ValueError, match="not an external table"):
        database.register_table("owned", str(tmp_path / "empty"), "parquet", RAW_SCHEMA)
    assert database.table("owned").count() == 3
