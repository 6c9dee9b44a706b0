"""Tests that compare sketch-based estimates and samples against exact results."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ordersift.cleansing.sql import ORDER_COLUMNS_SQL, NORMALIZED_TEXT
from ordersift.matching import files
from ordersift.matching import queries as matching
from ordersift.operators.joins import bucket_mates
from ordersift.plans.sql import QUARANTINED_ROWS
from ordersift.quality import profile, rejects
from ordersift.quality import queries as quality
from ordersift.reports import queries as reports
from ordersift.reports.sql import DATED_ORDERS
from ordersift.schema import ORDER_COLUMNS
from ordersift.sources.tables import load_feed
from tests.builders import feed, make_order, values
from tests.compare import fetch_rows


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_cardinality(spark, data_dir):
    expressions = {name: name for name in ORDER_COLUMNS} | {
        "whole_row": f"[{ORDER_COLUMNS_SQL}]"
    }
    rows = quality.approx_column_cardinality(spark, data_dir).collect()
    assert [row.column_name for row in rows] == list(expressions)
    for row, expr in zip(rows, expressions.values(), strict=True):
        ((non_null_count, distinct_count),) = fetch_rows(
            f"SELECT count({expr}), count(DISTINCT {expr}) FROM raw_orders", data_dir
        )
        assert (row.counted_rows, row.approx_distinct) == (
            non_null_count,
            approx_count(distinct_count),
        )


def test_distinct_customers(spark, data_dir):
    exact_sql = f"""
        SELECT left(order_date, 7) AS order_month, country, count(*), count(DISTINCT customer_name)
        FROM ({DATED_ORDERS}) WHERE order_day IS NOT NULL GROUP BY CUBE (order_month, country)
    """
    estimates = {
        row[:2]: row[2:]
        for row in reports.approx_distinct_customers(spark, data_dir).collect()
    }
    assert estimates == {
        row[:2]: (row[2], approx_count(row[3]))
        for row in fetch_rows(exact_sql, data_dir)
    }


def test_order_total_quantiles(spark, data_dir):
    totals_sql = "SELECT country, list(order_total) FROM order_archive WHERE isfinite(order_total) GROUP BY 1"
    totals = dict(fetch_rows(totals_sql, data_dir))
    rows = reports.approx_order_total_quantiles(spark, data_dir).collect()
    assert {row.country: row.orders for row in rows} == {
        country: len(amounts) for country, amounts in totals.items()
    }
    for country, n, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in totals[country]
            assert (
                sum(total < estimate for total in totals[country])
                <= (quantile + 0.002) * n + 1
            )
            assert (
                sum(total <= estimate for total in totals[country])
                >= (quantile - 0.002) * n - 1
            )


def assert_frequent_values(estimates: dict, column_values: list) -> None:
    counts = Counter(filter(None, column_values))
    n = len(column_values)
    assert {value for value, count in counts.items() if count >= 0.01 * n} <= set(
        estimates
    )
    assert all(
        counts[value] >= 0.005 * n >= abs(count - counts[value])
        for value, count in estimates.items()
    )


def test_frequent_values(spark, data_dir):
    rows = quality.approx_frequent_values(spark, data_dir).collect()
    for column in ("customer_name", "email", "product", "country"):
        column_values = [
            row[0]
            for row in fetch_rows(f"SELECT {column} FROM ({NORMALIZED_TEXT})", data_dir)
        ]
        assert_frequent_values(
            {row.value: row.approx_rows for row in rows if row.column_name == column},
            column_values,
        )


def test_frequent_value_thresholds_with_high_cardinality(spark):
    text_col = (
        F.when(F.col("id") < 3000, "just in")
        .when(F.col("id") > 298_500, "just out")
        .otherwise(F.hex("id"))
    )
    df = spark.range(300_000, numPartitions=20).select(
        text_col.alias("text"), F.lit(None).cast("string").alias("none")
    )
    estimates = dict(
        values(profile.approx_frequent_values(df, df.columns), "value", "approx_rows")
    )
    assert_frequent_values(estimates, df.toArrow()["text"].to_pylist())


def test_estimates_on_empty_tables(spark, empty_dir):
    assert (
        values(quality.approx_column_cardinality(spark, empty_dir), "approx_distinct")
        == [0] * 10
    )
    assert values(reports.approx_distinct_customers(spark, empty_dir)) == [
        (None, None, 0, 0)
    ]
    assert quality.approx_frequent_values(spark, empty_dir).count() == 0


def assert_overlaps(overlaps_df, feed_df) -> None:
    rows_by_file = defaultdict(set)
    for key, *row in feed_df.select("object_key", *ORDER_COLUMNS).collect():
        rows_by_file[key].add(tuple(row))
    jaccard = {
        (a, b): len(rows_by_file[a] & rows_by_file[b])
        / len(rows_by_file[a] | rows_by_file[b])
        for a, b in combinations(sorted(rows_by_file), 2)
    }
    pairs = overlaps_df.collect()
    estimates = {(a, b): similarity for a, b, similarity in pairs}
    similar_pairs = {pair for pair, similarity in jaccard.items() if similarity >= 0.7}
    assert len(estimates) == len(pairs) and similar_pairs
    assert {pair for pair in similar_pairs if jaccard[pair] == 1} <= set(estimates)
    assert len(similar_pairs & set(estimates)) >= int(0.95 * len(similar_pairs))
    assert all(
        jaccard[pair] >= 0.4 and abs(jaccard[pair] - estimate) <= 0.15
        for pair, estimate in estimates.items()
    )


def test_overlapping_files(spark, data_dir):
    assert_overlaps(
        matching.approx_overlapping_files(spark, data_dir), load_feed(spark, data_dir)
    )


def test_overlaps_with_large_files_and_many_duplicates(spark):
    ids_by_file = {
        "large": range(9000),
        "large copy": range(8999, -1, -1),
        "large cut": range(6400),
        "tail": range(3000),
    }
    ids_by_file |= {f"copy {n}": range(-10, 0) for n in range(40)} | {
        f"cut {n}": range(-8, 0) for n in range(30)
    }
    for n in range(1, 61):
        ids_by_file |= {
            f"whole {n}": range(n * 10**5, n * 10**5 + 10),
            f"most {n}": range(n * 10**5, n * 10**5 + 7),
        }
    feed_df = feed(
        spark,
        *(
            make_order(order_id=str(n), object_key=key)
            for key, ids in ids_by_file.items()
            for n in ids
        ),
    )
    assert_overlaps(files.approx_overlapping_files(feed_df), feed_df)


def test_rows_shared_by_all_files_generate_no_candidate_pairs(spark, monkeypatch):
    candidate_counts = []

    def bucket_mates_spy(*args):
        pairs_df = bucket_mates(*args)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(files, "bucket_mates", bucket_mates_spy)
    feed_df = feed(
        spark,
        *(
            make_order(order_id=key, object_key=str(n))
            for n in range(500)
            for key in ("x", "y", str(n))
        ),
    )
    assert files.approx_overlapping_files(
        feed_df
    ).count() == 0 and candidate_counts == [0, 0]


def test_sample_contains_only_rejects_and_is_independent_of_row_order(spark, data_dir):
    reject_keys_by_stage = defaultdict(set)
    for stage, *row_key in fetch_rows(
        f"SELECT stage, object_key, line_no FROM ({QUARANTINED_ROWS})", data_dir
    ):
        reject_keys_by_stage[stage].add(tuple(row_key))
    sample = values(quality.sample_rejects_for_review(spark, data_dir))
    for stage, reject_keys in reject_keys_by_stage.items():
        stage_sample = [row for row in sample if row[0] == stage]
        assert [row[1] for row in stage_sample] == list(
            range(1, min(20, len(reject_keys)) + 1)
        )
        assert len({row[2:4] for row in stage_sample} & reject_keys) == len(
            stage_sample
        )
        assert {row[4] for row in stage_sample} == {len(reject_keys)}
    assert (
        values(rejects.sample_rejects(load_feed(spark, data_dir).repartition(5)))
        == sample
    )
    assert values(quality.sample_rejects_for_review(spark, data_dir, seed=1)) != sample


def test_sample_is_not_biased_by_source_file(spark):
    keys = ["large"] * 3000 + [f"small {i}" for i in range(1000)]
    random.Random(9).shuffle(keys)
    feed_df = feed(
        spark,
        *(
            make_order(order_id=str(i), email="x", object_key=key)
            for i, key in enumerate(keys)
        ),
    )
    sampled_keys = values(rejects.sample_rejects(feed_df, per_stage=800), "object_key")
    assert sampled_keys.count("large") == pytest.approx(600, abs=45)
