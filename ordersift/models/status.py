"""Predict the status of orders that arrive without one.

An order's age at arrival is the strongest predictor of its status. Delivery times differ between countries, so a
country overrides the most frequent status for an age when its own orders clearly favour another. The model is a
frequency table: it trains in one aggregation and is deterministic regardless of how the input is partitioned.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.cleansing.orders import validate_orders, filter_valid_orders
from ordersift.functions.text import empty_to_null
from ordersift.history.ageing import arrival_lag_days
from ordersift.models.holdout import (
    Predictions,
    evaluate_holdout,
    split_by_landing_time,
)
from ordersift.operators.joins import lookup_join, lookup_join_all
from ordersift.operators.ordering import weighted_mode
from ordersift.operators.scratch import Stored, materialize
from ordersift.schema import ORIGIN_COLUMNS

# Sign test z-score that a country's most frequent status must exceed to override the age-only prediction.
_REQUIRED_LEAD = 1.0


@dataclass(frozen=True)
class StatusModel:
    """The most frequent status overall and by age, with overrides by age and country."""

    overall: str | None
    by_age: Stored
    by_age_and_country: Stored

    @classmethod
    def fit(cls, train_df: DataFrame) -> "StatusModel":
        """Fit the model on rows with ``age``, ``country`` and ``known_status``."""
        counts = materialize(
            train_df.groupBy("age", "country", "known_status").count()
        ).rows
        status_mode = weighted_mode("known_status", "count")

        def compute_mode_by(*keys: str) -> DataFrame:
            totals = counts.groupBy(*keys, "known_status").agg(
                F.sum("count").alias("count")
            )
            return totals.groupBy(*keys).agg(status_mode.alias("usual_status"))

        by_age = materialize(compute_mode_by("age"))
        local_count = F.max("count")
        baseline_count = F.sum(
            F.when(
                F.col("known_status") == F.col("usual_status"), F.col("count")
            ).otherwise(0)
        )
        z_score = (local_count - baseline_count) / F.sqrt(local_count + baseline_count)
        overrides = (
            lookup_join(counts, by_age, "age")
            .groupBy("age", "country")
            .agg(status_mode.alias("local_status"), z_score.alias("lead"))
            .filter(F.col("lead") > _REQUIRED_LEAD)
            .drop("lead")
        )
        return cls(
            compute_mode_by().first()["usual_status"], by_age, materialize(overrides)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_status`` and the age-only baseline prediction, ``usual_status``."""
        joined_df = lookup_join_all(
            df, [(self.by_age, "age"), (self.by_age_and_country, ["age", "country"])]
        )
        baseline = F.coalesce("usual_status", F.lit(self.overall))
        prediction = F.coalesce("local_status", baseline)
        return joined_df.withColumns(
            {"usual_status": baseline, "predicted_status": prediction}
        ).drop("local_status")


def predict_missing_status(feed: DataFrame, train_before: datetime) -> Predictions:
    """Train on valid, labelled rows that landed before the cut-off, and predict the status of all other valid rows."""
    features_df = filter_valid_orders(validate_orders(feed)).select(
        *ORIGIN_COLUMNS,
        "landed_at",
        "country",
        arrival_lag_days().alias("age"),
        empty_to_null(F.col("status")).alias("known_status"),
    )
    train_df, scoring_df = split_by_landing_time(
        features_df, "known_status", train_before
    )
    predictions_df = StatusModel.fit(train_df).predict(scoring_df)

    def accuracy(prediction_col: str) -> Column:
        return F.avg((F.col(prediction_col) == F.col("known_status")).cast("int"))

    holdout_df = predictions_df.filter(F.isnotnull("known_status"))
    return Predictions(
        predictions_df.select(*ORIGIN_COLUMNS, "known_status", "predicted_status"),
        evaluate_holdout(
            holdout_df,
            "accuracy",
            accuracy("predicted_status"),
            accuracy("usual_status"),
        ),
    )
