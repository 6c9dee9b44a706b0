"""Tests for the order cleansing pipeline, its individual steps and schema evolution."""

from datetime import datetime, timedelta, timezone

import pytest

from ordersift.cleansing import rules, steps
from ordersift.cleansing.evolution import (
    SchemaChange,
    resolve_common_type,
    evolve_schema,
)
from ordersift.cleansing.orders import (
    MissingColumnsError,
    clean_orders,
    validate_orders,
)
from tests.builders import make_df, make_order, raw_orders, values


def test_dirty_order_is_normalized(spark):
    dirty_order = make_order(
        order_id=" 007 ",
        customer_name="  o'neil ann-marie McKAY ",
        email="Ann@Shop.Example ",
        order_date="5/3/2025",
        product=" eLamp\t",
        quantity="1.9",
        unit_price="1.005",
        country="URV",
        status=" Null ",
    )
    run_at = datetime(2026, 1, 2, 5, 4, 5, 999, timezone(timedelta(hours=2)))
    assert clean_orders(raw_orders(spark, dirty_order), run_at).first().asDict() == {
        "order_id": "007",
        "customer_name": "O'neil Ann-marie Mckay",
        "email": "ann@shop.example",
        "order_date": "2025-03-05",
        "product": "eLamp\t",
        "quantity": 1,
        "unit_price": 1.005,
        "country": "Urv",
        "status": None,
        "order_total": 1.01,
        "cleaned_at": "2026-01-02 03:04:05",
        "pipeline_version": "1.0.0",
    }


def test_rows_are_tagged_with_first_failed_stage(spark):
    cases = [
        (None, make_order(email=None, status="")),
        (None, make_order(email="null", quantity="10000.9", unit_price="NaN")),
        (None, make_order(product="\t", unit_price="Infinity")),
        ("required", make_order(customer_name="  ", email="x", quantity="0")),
        ("required", make_order(product=" NULL")),
        ("required", make_order(order_date="31/02/2025")),
        ("required", make_order(country=None)),
        ("email", make_order(email=" ", quantity="0")),
        ("numerics", make_order(quantity="10001")),
        ("numerics", make_order(quantity="0.9")),
        ("numerics", make_order(unit_price="0")),
        ("numerics", make_order(unit_price=None)),
    ]
    raw_df = raw_orders(
        spark, *(row | {"order_id": f"{i:02}"} for i, (_, row) in enumerate(cases))
    )
    assert [
        stage
        for _, stage in values(validate_orders(raw_df), "order_id", "failed_stage")
    ] == [expected for expected, _ in cases]


def test_deduplicates_only_identical_raw_rows(spark):
    raw_df = raw_orders(
        spark,
        make_order(email=None),
        make_order(email=None),
        make_order(email=None, country="VELORIA"),
    )
    assert values(clean_orders(raw_df), "country") == ["Veloria", "Veloria"]


def test_extra_columns_are_normalized_and_preserved(spark):
    raw_df = raw_orders(spark, make_order()).selectExpr(
        "*", "explode(array(' Gift ', 'null')) AS `note.1`", "7 AS number"
    )
    assert values(clean_orders(raw_df), "`note.1`", "number") == [
        (None, 7),
        ("Gift", 7),
    ]


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(MissingColumnsError, match="email"):
        clean_orders(raw_orders(spark).drop("email"))


def test_steps_and_filters_accept_custom_columns(spark):
    rows = [(" N/a", "a@b.example", "5"), ("x", None, "5"), ("y", "a@b.example", "6")]
    valid_df = (
        make_df(spark, "note string, contact string, stars string", rows)
        .transform(steps.trim_strings)
        .transform(steps.nullify_sentinels, tokens=["n/a"])
        .transform(steps.cast_integer, ["stars"])
        .transform(rules.validate_email, "contact", allow_null=False)
        .transform(rules.filter_range, "stars", at_most=5)
    )
    assert values(valid_df) == [(None, "a@b.example", 5)]


def test_schema_changes_are_merged_and_reported(spark):
    current_df = make_df(spark, "id string, gone string, n int", [("junk", "a", 1)])
    incoming_df = make_df(spark, "n bigint, new string, id bigint", [(2**40, "b", -7)])
    merged_df, changes = evolve_schema(current_df, incoming_df)
    assert values(merged_df) == [("-7", None, 2**40, "b"), ("junk", "a", 1, None)]
    assert changes == [
        SchemaChange("id", "retyped", "string", "bigint"),
        SchemaChange("gone", "removed", "string", None),
        SchemaChange("n", "retyped", "int", "bigint"),
        SchemaChange("new", "added", None, "string"),
    ]


@pytest.mark.parametrize(
    ("one", "other", "common"),
    [
        ("int", "double", "double"),
        ("bigint", "double", "string"),
        ("date", "int", "string"),
    ],
)
def test_type_widening_is_lossless(one, other, common):
    assert resolve_common_type(one, other) == resolve_common_type(other, one) == common
