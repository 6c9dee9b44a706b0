"""Tests for column expressions, using synthetic edge cases for each rule."""

import math
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from ordersift.functions.csv_fields import field_count, split_fields
from ordersift.functions.dates import (
    DateFormat,
    parse_date,
    parse_iso_date,
    period_start,
    utc_timestamp_literal,
)
from ordersift.functions.hashing import row_digest, row_hash
from ordersift.functions.numbers import parse_double, parse_integer, rounded_sum
from ordersift.functions.sql import STRPTIME_FORMATS
from ordersift.functions.text import empty_to_null, is_email
from ordersift.functions.value_types import inferred_type
from ordersift.session import using_settings
from tests.builders import evaluate_expression, make_df


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, spark):
    with using_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_date_accepts_all_supported_formats(spark, either_ansi_mode):
    inputs = [
        "2023-3-5",
        "05/03/2023",
        "2023/3/05",
        "mar 5 2023",
        "MARCH \t05  2023",
        "5-3-2023",
        "\t2023-03-05\n",
    ]
    assert set(evaluate_expression(spark, parse_date, inputs).values()) == {
        date(2023, 3, 5)
    }


def test_parse_date_returns_null_for_invalid_input(spark, either_ansi_mode):
    inputs = [
        "03/25/2023",
        "2023-02-29",
        "5/3/23",
        "Sept 5 2023",
        "Mar 5, 2023",
        "2023-03-05 10:00:00",
        "2023-003-05",
    ]
    inputs += [
        "0000-01-01",
        "2023-03/05",
        "2023-03",
        "２０２３-03-05",
        "\xa02023-03-05",
        "+2023-03-05",
        "$1",
        "",
        None,
    ]
    assert set(evaluate_expression(spark, parse_date, inputs).values()) == {None}


def test_parse_date_matches_strptime(spark):
    rng = random.Random(1)

    def generate_date_string() -> str:
        year = rng.choice(["0001", "1582", "1900", "2000", "2024", "9999", "24"])
        day = f"{rng.randrange(33):02}"
        month = rng.choice(
            [str(rng.randrange(14)), "10", "02", "Feb", "OCTOBER", "may", "Octo"]
        )
        return rng.choice("-/ ").join(
            rng.choice([(year, month, day), (day, month, year), (month, day, year)])
        )

    def parse_with_strptime(text: str) -> date | None:
        for fmt in STRPTIME_FORMATS.values():
            try:
                return datetime.strptime(text, fmt).date()
            except ValueError:
                continue
        return None

    inputs = {generate_date_string() for _ in range(8000)}
    assert evaluate_expression(spark, parse_date, inputs) == {
        text: parse_with_strptime(text) for text in inputs
    }


def test_parse_date_with_custom_formats(spark):
    months = (
        "jän",
        "feb",
        "mär",
        "apr",
        "mai",
        "jun",
        "jul",
        "aug",
        "sep",
        "okt",
        "nov",
        "dez",
    )
    formats = [
        DateFormat("dotted", r"{day}\.{month}\.{year}"),
        DateFormat("named", r"{day}\. {month} {year}", months),
    ]
    parsed = evaluate_expression(
        spark,
        lambda col: parse_date(col, formats),
        ["5.3.2023", "5. MÄR 2023", "2023-03-05"],
    )
    assert parsed == {
        "5.3.2023": date(2023, 3, 5),
        "5. MÄR 2023": date(2023, 3, 5),
        "2023-03-05": None,
    }


def test_parse_iso_date_is_strict(spark):
    parsed = evaluate_expression(
        spark,
        parse_iso_date,
        ["2024-02-29", "2023-02-29", "2024-2-9", " 2024-02-29", "2024-02-29\n"],
    )
    assert {text for text, parsed_date in parsed.items() if parsed_date} == {
        "2024-02-29"
    }


def test_timestamps_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2025, 3, 9, 3, 30, tzinfo=timezone(timedelta(hours=1)))
    df = spark.range(1).select(utc_timestamp_literal(dst_gap_time).alias("time"))
    row = df.select("time", period_start(F.col("time"), timedelta(hours=1))).first()
    assert tuple(row) == (datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 2))


def test_parse_integer(spark, either_ansi_mode):
    expected = {
        "2.7": 2,
        "-2.7": -2,
        "+3": 3,
        "5.": 5,
        "\t7 ": 7,
        "0" * 30 + "1": 1,
        "-2147483648": -(2**31),
    }
    expected |= dict.fromkeys(
        ["2147483648", "1e2", "1,200", "1_000", ".5", "two", "", None]
    )
    assert evaluate_expression(spark, parse_integer, expected) == expected


def test_parse_double(spark, either_ansi_mode):
    expected = {
        "1e2": 100.0,
        "5d": 5.0,
        "-.5F": -0.5,
        " 3.\n": 3.0,
        "+INF": math.inf,
        "-infinity": -math.inf,
    }
    expected |= dict.fromkeys(["$5", "1,5", "-NaN", "1e", ".", "\x011", "", None])
    assert evaluate_expression(spark, parse_double, expected) == expected
    assert math.isnan(evaluate_expression(spark, parse_double, ["nAn"])["nAn"])


def test_email_format_validation(spark):
    expected = dict.fromkeys(["a..b@-.test", "A%+_@b.CO"], True)
    expected |= dict.fromkeys(
        ["", "a@", "a@b.c", "é@b.co", "a@b.co\n", "a@b.co\t", "a@b@c.de"], False
    )
    assert evaluate_expression(spark, is_email, expected) == expected


def test_long_malformed_input_is_rejected_without_error(spark):
    malformed_inputs = ["1" * 200_000 + "x", " " * 200_000 + "x", "a@" + "b." * 100_000]
    for expression in (parse_date, parse_integer, parse_double, is_email):
        assert not any(
            evaluate_expression(spark, expression, malformed_inputs).values()
        )


def test_rounded_sum_avoids_floating_point_drift(spark):
    df = spark.range(200_001, numPartitions=1).select(
        F.when(F.col("id") == 0, 1e13).otherwise(0.01).alias("x")
    )
    float_sum, exact_sum = df.agg(F.round(F.sum("x"), 2), rounded_sum("x")).first()
    assert exact_sum == 1e13 + 2000 != float_sum


def test_rounded_sum_handles_non_finite_large_and_sub_cent_values(spark):
    groups = {"nan": [1.0, math.nan], "inf": [1.0, math.inf], "huge": [1e308, 1.0]}
    groups |= {"half": [1.005], "mills": [0.004] * 3}
    df = make_df(
        spark,
        "name string, x double",
        [(name, x) for name, amounts in groups.items() for x in amounts],
    )
    sums = dict(df.groupBy("name").agg(rounded_sum("x")).collect())
    assert math.isnan(sums.pop("nan"))
    assert sums == {"inf": math.inf, "huge": 1e308, "half": 1.01, "mills": 0.01}


def test_split_fields_matches_spark_csv_parser(spark):
    rng = random.Random(2)
    fields = [
        "",
        " ",
        "a",
        ' "a"',
        'a"b',
        '""',
        '"a,b"',
        '"\\""',
        '" a "',
        '"18\\", é"',
        "a\\b",
        '","',
    ]
    fields.append('"' + "x," * 9000 + '"')
    lines = {",".join(rng.choices(fields, k=4)) for _ in range(300)}

    def parse_with_spark(line):
        parsed = F.from_csv(line, "a string, b string, c string, d string")
        return F.array(*(parsed[name] for name in "abcd"))

    actual = evaluate_expression(
        spark, lambda line: F.transform(split_fields(line), empty_to_null), lines
    )
    assert actual == evaluate_expression(spark, parse_with_spark, lines)
    assert set(evaluate_expression(spark, field_count, lines).values()) == {4}


def test_inferred_type_fits_every_value(spark):
    cases = [
        ("int", ["+1", "-2147483648", "007", None]),
        ("bigint", ["1", "2147483648"]),
        ("double", ["1", "9223372036854775808"]),
        ("double", [".5", "1e-3"]),
        ("date", ["2024-02-29"]),
        ("boolean", ["TRUE", "false"]),
        *(
            ("string", inputs)
            for inputs in (
                ["1", " 2"],
                ["1.5", "NaN"],
                ["5d"],
                ["1", "true"],
                ["2023-02-29"],
                [None],
            )
        ),
    ]
    df = make_df(
        spark,
        "id int, text string",
        [(n, text) for n, (_, inputs) in enumerate(cases) for text in inputs],
    )
    inferred = dict(df.groupBy("id").agg(inferred_type(F.col("text"))).collect())
    assert inferred == {
        case_id: type_name for case_id, (type_name, _) in enumerate(cases)
    }


@pytest.mark.parametrize("hashed", [row_hash, row_digest])
def test_row_hashes_distinguish_nulls_and_column_boundaries(spark, hashed):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None), ("", "")]
    rows += [("null", None), ("ab", ""), ("a", "b")]
    assert make_df(spark, "x string, y string", rows).select(
        hashed(["x", "y"])
    ).distinct().count() == len(rows)
