"""Entry points that fit the models on the tables in a data directory and log holdout scores with their baselines."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ordersift.models import (
    anomalies,
    country,
    forecast,
    price,
    quantity_limits,
    segments,
    status,
)
from ordersift.models.holdout import Predictions
from ordersift.sources.tables import load_archive, load_feed, load_raw_orders

log = logging.getLogger(__name__)

TRAINING_END = datetime(2025, 11, 1)


def _log_scores_and_get_rows(model_name: str, predictions: Predictions) -> DataFrame:
    log.info("%s: %s", model_name, predictions.score)
    return predictions.rows


def fill_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing countries from the same customer's clean orders."""
    return country.fill_missing_country(load_feed(spark, data_dir))


def fit_quantity_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an upper quantity limit for each product."""
    return quantity_limits.fit_quantity_limits(load_raw_orders(spark, data_dir))


def predict_missing_status(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAINING_END
) -> DataFrame:
    """Predict the status of valid rows that have no status or landed after the training period."""
    return _log_scores_and_get_rows(
        "Status",
        status.predict_missing_status(load_feed(spark, data_dir), train_before),
    )


def estimate_missing_price(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAINING_END
) -> DataFrame:
    """Estimate the price of rows that have no valid price or landed after the training period."""
    return _log_scores_and_get_rows(
        "Price", price.estimate_missing_price(load_feed(spark, data_dir), train_before)
    )


def forecast_daily_orders(
    spark: SparkSession, data_dir: str, start: date = date(2024, 12, 4)
) -> DataFrame:
    """Return forecast and actual daily order counts by country over a 28-day horizon."""
    return _log_scores_and_get_rows(
        "Daily orders",
        forecast.forecast_daily_orders(load_archive(spark, data_dir), start),
    )


def segment_customers(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and revenue."""
    return segments.segment_customers(load_archive(spark, data_dir), as_of)


def score_unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank valid feed rows by their anomaly score relative to the archive."""
    return anomalies.score_unusual_orders(
        load_feed(spark, data_dir), load_archive(spark, data_dir)
    )
