"""Tests for the physical plan properties that performance at scale depends on."""

import contextlib
import io
import re

import pytest

from ordersift.cleansing import queries as cleansing
from ordersift.history import queries as history
from ordersift.operators.joins import lookup_join
from ordersift.quality import queries as quality
from ordersift.reports import queries as reports
from ordersift.session import using_settings
from ordersift.sources.csv_files import find_headers
from ordersift.sources.landed import LandedFiles
from ordersift.uploads import queries as uploads


def get_query_plan(df, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (cleansing.require_fields, 0),
        (cleansing.clean_orders, 1),
        (quality.quality_funnel, 1),
        (quality.rejected_revenue, 2),
        (history.latest_order_versions, 2),
        (history.refresh_changes, 2),
    ],
)
def test_feed_is_scanned_and_parsed_once_in_jvm(spark, sample_dir, query, shuffles):
    plan = get_query_plan(query(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert sum("january" in operator for operator in plan.splitlines()) == 1
    assert not any(name in plan for name in ("Python", "Window", "Join"))


@pytest.mark.parametrize(
    "query",
    [
        cleansing.cleanse_two_sources,
        history.latest_order_versions,
        quality.repair_rejects,
        uploads.read_csv_by_header,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, sample_dir, query):
    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)",
            get_query_plan(query(spark, sample_dir), "codegen"),
        )
    assert max(map(int, method_sizes)) < 8000


def test_header_detection_does_not_sort_lines(spark, tmp_path):
    plan = get_query_plan(
        find_headers(LandedFiles.under(spark, str(tmp_path)).scan_lines())
    )
    assert plan.count("FileScan") == 1 and "Sort" not in plan


def test_quality_funnel_skips_title_casing(spark, sample_dir):
    assert "initcap" not in get_query_plan(quality.quality_funnel(spark, sample_dir))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    assert "EqualTo(customer_name" in get_query_plan(
        reports.lookup_customer(spark, sample_dir)
    )
    assert "ReadSchema: struct<country:string>" in get_query_plan(
        reports.orders_by_country(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "query", [reports.top_products_by_country, quality.sample_rejects_for_review]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, query):
    operators = get_query_plan(query(spark, sample_dir)).splitlines()
    assert any(
        "WindowGroupLimit" in operator and "Partial" in operator
        for operator in operators
    )


def test_broadcast_decision_uses_uncompressed_size(spark):
    df = spark.range(10).selectExpr("id", "0 AS n")
    compressible_df = spark.range(100, numPartitions=1).selectExpr(
        "id", "repeat('x', 3000) AS text"
    )
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "Broadcast" in get_query_plan(
            lookup_join(df, compressible_df.limit(3), "id")
        )
        assert "Broadcast" not in get_query_plan(lookup_join(df, compressible_df, "id"))
