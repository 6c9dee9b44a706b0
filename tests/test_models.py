"""Tests for the models: holdout accuracy against baselines, data leakage, and brute-force reference checks."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordersift.cleansing.sql import build_validation_query
from ordersift.models import (
    anomalies,
    forecast,
    price,
    quantity_limits,
    queries,
    status,
)
from ordersift.models.queries import TRAINING_END
from ordersift.operators import scratch
from ordersift.reports.sql import DATED_ORDERS
from ordersift.sources.tables import load_archive, load_feed
from tests.builders import START_TIME, feed, make_order, published, raw_orders, values
from tests.compare import assert_same_rows, fetch_rows

PARSED_ORDERS_SQL = build_validation_query("SELECT * FROM raw_orders")
FORECAST_START = date(2024, 12, 4)


def apply_sigma_clipping(quantities: list[int]) -> tuple:
    inliers = quantities
    while True:
        limit = statistics.mean(inliers) + 3.0 * (
            statistics.stdev(inliers) if len(inliers) > 1 else 0
        )
        if max(inliers) <= limit:
            return len(quantities), len(inliers), max(inliers), limit
        inliers = [quantity for quantity in inliers if quantity <= limit]


def test_quantity_limits_match_iterative_sigma_clipping(spark, data_dir):
    quantities_sql = f"SELECT product, list(quantity) FROM ({PARSED_ORDERS_SQL}) WHERE product <> '' AND quantity >= 1 GROUP BY 1"
    expected = [
        (product, *apply_sigma_clipping(quantities))
        for product, quantities in fetch_rows(quantities_sql, data_dir)
    ]
    assert_same_rows(queries.fit_quantity_limits(spark, data_dir).collect(), expected)


def test_quantity_limits_handle_edge_cases(spark, at_any_scale):
    products = {
        "many removals": [1] * 30 + [2**power for power in range(1, 31)],
        "stops above a lower resting point": [1] * 100 + [50] + [1000] * 20 + [10**6],
        "exactly on the limit": [1] * 3 + [2] * 9 + [5],
        "huge and nearly equal": [2**31 - 2] * 40 + [2**31 - 1],
        "single": [7],
    }
    rows = (
        make_order(product=name, quantity=str(n))
        for name, quantities in products.items()
        for n in quantities
    )
    limits_df = quantity_limits.fit_quantity_limits(raw_orders(spark, *rows))
    assert_same_rows(
        limits_df.collect(),
        [
            (name, *apply_sigma_clipping(quantities))
            for name, quantities in products.items()
        ],
    )


def split(
    label_expr: str, feature_expr: str, condition: str, data_dir: str
) -> tuple[dict, dict]:
    """Return training labels grouped by feature, and (feature, label) for all other rows by (object_key, line_no)."""
    training, holdout = defaultdict(list), {}
    query = f"SELECT object_key, line_no, landed_at, {feature_expr}, {label_expr} FROM ({PARSED_ORDERS_SQL}) WHERE {condition}"
    for object_key, line_no, landed_at, feature, label in fetch_rows(query, data_dir):
        if label is not None and landed_at < TRAINING_END:
            training[feature].append(label)
        else:
            holdout[object_key, line_no] = feature, label
    return training, holdout


def replace_after_training(column: str, replacement: str):
    return F.when(F.col("landed_at") >= f"{TRAINING_END}", replacement).otherwise(
        F.col(column)
    )


def test_status_model_is_no_worse_than_baseline(spark, sample_dir):
    age_expr = "landed_at::DATE - order_date::DATE"
    training, holdout = split(
        "nullif(status, '')", age_expr, "failed_stage IS NULL", sample_dir
    )
    mode_by_age = {
        age: min(statistics.multimode(statuses)) for age, statuses in training.items()
    }
    global_mode = min(
        statistics.multimode(
            label for statuses in training.values() for label in statuses
        )
    )
    baseline = statistics.mean(
        mode_by_age.get(age, global_mode) == actual
        for age, actual in holdout.values()
        if actual
    )

    predictions = status.predict_missing_status(
        load_feed(spark, sample_dir), TRAINING_END
    )
    rows = values(predictions.rows)
    assert [row[:3] for row in rows] == sorted(
        (*row_key, actual) for row_key, (_, actual) in holdout.items()
    )
    accuracy = statistics.mean(
        actual == predicted for *_, actual, predicted in rows if actual
    )
    assert accuracy >= baseline
    assert (predictions.score.model, predictions.score.baseline) == pytest.approx(
        (accuracy, baseline)
    )


def test_status_predictions_depend_only_on_training_labels(spark, odd_dir):
    modified_df = (
        load_feed(spark, odd_dir)
        .repartition(3)
        .withColumn("status", replace_after_training("status", "leaked"))
    )
    columns = "object_key", "line_no", "predicted_status"
    predictions = values(queries.predict_missing_status(spark, odd_dir), *columns)
    assert predictions == values(
        status.predict_missing_status(modified_df, TRAINING_END).rows, *columns
    )
    assert all(predicted for *_, predicted in predictions)


def test_price_model_beats_baseline(spark, sample_dir):
    valid_price_expr = (
        "CASE WHEN isfinite(unit_price) AND unit_price > 0 THEN unit_price END"
    )
    training, holdout = split(valid_price_expr, "product", "product <> ''", sample_dir)
    medians = {
        product: statistics.median(prices) for product, prices in training.items()
    }
    global_median = statistics.median(
        unit_price for prices in training.values() for unit_price in prices
    )
    baseline = statistics.median(
        abs(medians.get(product, global_median) / actual - 1)
        for product, actual in holdout.values()
        if actual
    )

    predictions = price.estimate_missing_price(
        load_feed(spark, sample_dir), TRAINING_END
    )
    rows = values(predictions.rows)
    assert [row[:3] for row in rows] == sorted(
        (*row_key, actual) for row_key, (_, actual) in holdout.items()
    )
    error = statistics.median(
        abs(estimate / actual - 1) for *_, actual, estimate in rows if actual
    )
    assert error < baseline / 2
    assert (predictions.score.model, predictions.score.baseline) == pytest.approx(
        (error, baseline), rel=0.01
    )


def test_price_estimates_are_valid_and_depend_only_on_training_prices(spark, odd_dir):
    modified_df = load_feed(spark, odd_dir).withColumn(
        "unit_price", replace_after_training("unit_price", "12345")
    )
    columns = "object_key", "line_no", "estimated_price"
    estimates = values(queries.estimate_missing_price(spark, odd_dir), *columns)
    assert estimates == values(
        price.estimate_missing_price(modified_df, TRAINING_END).rows, *columns
    )
    assert all(0 < estimate < math.inf for *_, estimate in estimates)


@pytest.mark.parametrize(
    "predict", [status.predict_missing_status, price.estimate_missing_price]
)
def test_predictions_are_null_without_training_rows(spark, predict):
    assert [
        row[-1]
        for row in predict(
            feed(spark, make_order()), train_before=START_TIME
        ).rows.collect()
    ] == [None]


def test_forecast_is_no_worse_than_seasonal_naive_baseline(spark, data_dir):
    counts = Counter(
        fetch_rows(
            f"SELECT country, order_day FROM ({DATED_ORDERS}) WHERE order_day NOTNULL",
            data_dir,
        )
    )
    countries = sorted({country for country, day in counts if day < FORECAST_START})
    forecast_keys = [
        (country, FORECAST_START + timedelta(days_ahead))
        for country in countries
        for days_ahead in range(28)
    ]

    def get_baseline_date(day: date) -> date:
        return FORECAST_START + timedelta((day - FORECAST_START).days % 7 - 7)

    predictions = forecast.forecast_daily_orders(
        load_archive(spark, data_dir), FORECAST_START
    )
    rows = values(predictions.rows)
    assert [row[:3] for row in rows] == [(*key, counts[key]) for key in forecast_keys]
    assert all(0 <= predicted < math.inf for *_, predicted in rows)
    error = sum((predicted - actual) ** 2 for *_, actual, predicted in rows)
    baseline = sum(
        (counts[country, get_baseline_date(day)] - counts[country, day]) ** 2
        for country, day in forecast_keys
    )
    assert error <= baseline
    assert (predictions.score.model, predictions.score.baseline) == pytest.approx(
        (error, baseline)
    )


def test_forecast_does_not_leak_future_data(spark, sample_dir):
    history_df = load_archive(spark, sample_dir).filter(
        F.col("order_date") < f"{FORECAST_START}"
    )
    columns = "country", "order_day", "forecast_orders"
    forecast_df = forecast.forecast_daily_orders(history_df, FORECAST_START).rows
    assert values(forecast_df, *columns) == values(
        queries.forecast_daily_orders(spark, sample_dir), *columns
    )


def test_forecast_week_weights_do_not_depend_on_volume(spark):
    def compute_old_to_new_ratio(num_copies: int) -> float:
        daily_orders = [
            (FORECAST_START - timedelta(days_ago), "New" if days_ago <= 7 else "Old")
            for days_ago in range(1, 141)
        ]
        orders_df = published(
            spark,
            *(
                {"order_date": f"{day}", "country": country}
                for day, country in daily_orders
            ),
        )
        replicated_df = orders_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(num_copies)))
        )
        forecast_df = forecast.forecast_daily_orders(replicated_df, FORECAST_START).rows
        totals = dict(forecast_df.groupBy("country").sum("forecast_orders").collect())
        return totals["Old"] / totals["New"]

    assert (
        0.5
        < compute_old_to_new_ratio(1)
        == pytest.approx(compute_old_to_new_ratio(1_000))
    )


def test_small_sample_affects_price_factor(spark):
    train_df = feed(
        spark,
        *[make_order()] * 40,
        *[make_order(country="Dear", unit_price="20")] * 3,
        at=-1,
    )
    missing_price_df = feed(
        spark,
        make_order(unit_price=None),
        make_order(unit_price=None, country="Dear"),
        at=1,
    )
    estimates_df = price.estimate_missing_price(
        train_df.union(missing_price_df), train_before=START_TIME
    ).rows
    base_price, premium_price = (
        estimate for _, estimate in values(estimates_df, "line_no", "estimated_price")
    )
    assert base_price == pytest.approx(10, rel=1e-3) and 11 < premium_price < 20


def test_forecast_is_robust_to_bulk_load(spark, sample_dir):
    archive_df = load_archive(spark, sample_dir)
    bulk_load_df = archive_df.withColumn(
        "order_date", F.lit(f"{FORECAST_START - timedelta(10)}")
    )
    score = forecast.forecast_daily_orders(
        archive_df.union(bulk_load_df), FORECAST_START
    ).score
    assert score.model <= score.baseline


CUSTOMER_METRICS_SQL = f"""
    SELECT customer_name, DATE '2025-01-01' - max(order_day), count(*), round(sum(order_total), 2)
    FROM ({DATED_ORDERS})
    WHERE order_day < '2025-01-01' AND order_total > 0 AND isfinite(order_total)
    GROUP BY 1
"""


def test_customer_segmentation_converges(spark, data_dir):
    rows = queries.segment_customers(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows], fetch_rows(CUSTOMER_METRICS_SQL, data_dir)
    )

    log_features = np.log1p([row[1:4] for row in rows])
    segments = np.array([row.segment for row in rows])
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(segments) == set(range(5))
    centroids = np.array(
        [scaled_features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_squared_distances = squared_distances[np.arange(len(rows)), segments]
    assert np.mean(assigned_squared_distances <= squared_distances.min(axis=1)) >= 0.98
    assert assigned_squared_distances.sum() <= (scaled_features**2).sum() / 2
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_empty_input_produces_no_segments(spark, empty_dir):
    assert queries.segment_customers(spark, empty_dir).count() == 0


def test_injected_anomalies_rank_first_with_correct_reason(spark):
    profiles = [("Ann Lee", "Veloria", "Lamp"), ("Bo Ng", "Urv", "Desk")]
    normal_orders = [
        dict(zip(("customer_name", "country", "product"), profile, strict=True))
        for profile in profiles
    ]
    history_df = published(
        spark,
        *(
            order | {"unit_price": 9.5 + n / 100}
            for order in normal_orders
            for n in range(100)
        ),
    )
    anomalous_values = {
        "unit_price": "1000.00",
        "quantity": "900",
        "country": "Urv",
        "product": "Desk",
    }
    feed_df = feed(
        spark,
        *(
            make_order(order_id=f"usual {n}", **order)
            for order in normal_orders
            for n in range(10)
        ),
        *(
            make_order(order_id=column, **{column: value})
            for column, value in anomalous_values.items()
        ),
        make_order(order_id="new customer", customer_name="Cy Roe"),
        make_order(order_id="invalid", quantity="0"),
    )
    ranked = values(
        anomalies.score_unusual_orders(feed_df, history_df),
        "rank",
        "order_id",
        "main_reason",
    )
    assert len(ranked) == 25
    assert {row[1:] for row in ranked[:4]} == {
        (column, column) for column in anomalous_values
    }


def test_every_valid_order_is_ranked_by_a_finite_score(spark, data_dir):
    ranked = values(queries.score_unusual_orders(spark, data_dir), "rank", "score")
    validation_sql = build_validation_query(
        "SELECT DISTINCT * EXCLUDE (object_key, line_no, landed_at) FROM raw_orders"
    )
    ((valid_count,),) = fetch_rows(
        f"SELECT count(*) FROM ({validation_sql}) WHERE failed_stage IS NULL", data_dir
    )
    scores = [score for _, score in ranked]
    assert [rank for rank, _ in ranked] == list(range(1, valid_count + 1))
    assert scores == sorted(scores, reverse=True) and all(
        0 <= score < math.inf for score in scores
    )


def test_categorical_scores_match_brute_force_at_low_and_high_cardinality(
    spark, at_any_scale
):
    columns = ("customer_name", "country", "product")
    history = [("Ann Lee", "Veloria", "Lamp")] * 400 + [
        ("Ann Lee", "Urv", None),
        (None, "Urv", "Desk"),
    ]
    history += [("Bo Ng", "Urv", f"Item {n % 260}") for n in range(300)]
    customers = ("Ann Lee", "Bo Ng", "Cy Roe")
    products = ("Lamp", "Desk", "Item 1", "Item 259", "Sofa")
    new_orders = [
        (name, country, product)
        for name in customers
        for country in ("Urv", "Veloria", "Oss")
        for product in products
    ]

    def compute_excess_surprisal(row: tuple, col_idx: int) -> float:
        global_counts = Counter(x[col_idx] for x in history)
        customer_counts = Counter(x[col_idx] for x in history if x[0] == row[0])
        entropy = -sum(
            n / len(history) * math.log(n / len(history))
            for n in global_counts.values()
        )
        prior_weight = len(customer_counts) or 1
        probability = (
            customer_counts[row[col_idx]]
            + prior_weight * (global_counts[row[col_idx]] or 0.5) / len(history)
        ) / (customer_counts.total() + prior_weight)
        return max(-math.log(probability) - entropy, 0)

    history_df = published(
        spark, *(dict(zip(columns, row, strict=True)) for row in history)
    )
    feed_df = feed(
        spark,
        *(make_order(**dict(zip(columns, row, strict=True))) for row in new_orders),
    )
    scored = values(
        anomalies.score_unusual_orders(feed_df, history_df), *columns, "score"
    )
    assert scored == [
        (
            *row,
            pytest.approx(
                compute_excess_surprisal(row, 1) + compute_excess_surprisal(row, 2),
                abs=1e-6,
            ),
        )
        for row in sorted(new_orders)
    ]


def test_scoring_materializes_feed_at_most_twice(
    spark, at_scale, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    feed_df = feed(
        spark, *(make_order(customer_name=f"Buyer {n}") for n in range(1000))
    )
    ranked_df = anomalies.score_unusual_orders(feed_df, published(spark, {}))
    assert values(ranked_df, "rank", "line_no") == [(n + 1, n + 2) for n in range(1000)]
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        < 2100
    )
