"""Time-based train/test splitting and holdout evaluation of predictions."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions.dates import utc_timestamp_literal
from ordersift.operators.scratch import materialize


@dataclass(frozen=True)
class HoldoutScore:
    """A holdout metric for the model and a naive baseline. Both values are None if the holdout set is empty."""

    metric: str
    rows: int
    model: float | None
    baseline: float | None

    def __str__(self) -> str:
        return f"{self.metric} on {self.rows} held-out rows: model {self.model}, baseline {self.baseline}"


@dataclass(frozen=True)
class Predictions:
    """A model's predictions and its holdout score."""

    rows: DataFrame
    score: HoldoutScore


def evaluate_holdout(
    holdout_df: DataFrame, metric: str, model_agg: Column, baseline_agg: Column
) -> HoldoutScore:
    """Compute the model and baseline metrics on the holdout set."""
    return HoldoutScore(
        metric, *holdout_df.agg(F.count("*"), model_agg, baseline_agg).first()
    )


def split_by_landing_time(
    df: DataFrame, label_col: str, train_before: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows (labeled and landed before the cutoff) and all remaining rows."""
    is_training = (
        F.col("landed_at") < utc_timestamp_literal(train_before)
    ) & F.isnotnull(label_col)
    materialized = materialize(df).rows
    return materialized.filter(is_training), materialized.filter(~is_training)
