"""Imputation of missing or invalid prices.

A price is modelled as the product's list price times one factor each for country, order size and month. The factors
are fitted sequentially, each as the median of the remaining residuals (Tukey's median polish), which makes the model
robust to misplaced decimal points and one-off discounts in the training data.
"""

import math
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.cleansing.orders import parse_orders
from ordersift.functions.dates import utc_timestamp_literal
from ordersift.functions.numbers import is_finite_positive
from ordersift.functions.text import is_filled
from ordersift.models.holdout import (
    Predictions,
    evaluate_holdout,
    split_by_landing_time,
)
from ordersift.operators.joins import lookup_join, lookup_join_all
from ordersift.operators.ordering import exact_median
from ordersift.operators.scratch import Stored, materialize
from ordersift.schema import ORIGIN_COLUMNS

_FACTORS = ("country", "quantity_digits", "month")

# Each factor is shrunk towards 1 as if this many additional rows had shown no effect.
_PRIOR_ROWS = 5

# Round logs to this many decimal places to bound the distinct values the median aggregate holds in memory.
_LOG_PLACES = 4


def _valid_price_or_null(price: Column) -> Column:
    return F.when(is_finite_positive(price), price)


def _median_log_ratio(fitted: Column) -> Column:
    """Return an aggregate for the median log ratio of ``known_price`` to ``fitted``, weighted by ``rows``."""
    ratio = _valid_price_or_null(F.try_divide("known_price", fitted))
    return F.percentile(F.round(F.log(ratio), _LOG_PLACES), 0.5, F.col("rows"))


def _with_multiplier(df: DataFrame, factors: dict[str, Stored]) -> DataFrame:
    """Add ``multiplier``: the product of the row's factors."""
    joined = lookup_join_all(
        df, ((table, feature) for feature, table in factors.items())
    )
    factor_cols = (F.coalesce(f"{feature}_factor", F.lit(1.0)) for feature in factors)
    return joined.select(
        *df.columns, math.prod(factor_cols, start=F.lit(1.0)).alias("multiplier")
    )


@dataclass(frozen=True)
class PriceModel:
    """List prices by case-insensitive product name, and a factor table for each feature."""

    list_prices: Stored
    factors: dict[str, Stored]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "PriceModel":
        """Fit ``known_price`` on the features, with ``median_price`` as the initial estimate and ``rows`` as weight."""
        factors = {}
        data_weight = F.sum("rows") / (F.sum("rows") + _PRIOR_ROWS)
        factor = _valid_price_or_null(
            F.exp(
                data_weight
                * _median_log_ratio(F.col("median_price") * F.col("multiplier"))
            )
        )
        for feature in _FACTORS:
            groups = _with_multiplier(train_df, factors).groupBy(feature)
            factors[feature] = materialize(
                groups.agg(factor.alias(f"{feature}_factor")).dropna()
            )
        list_price = _valid_price_or_null(
            F.exp(_median_log_ratio(F.col("multiplier")))
        ).alias("list_price")
        return cls(
            materialize(
                _with_multiplier(train_df, factors)
                .groupBy("product_key")
                .agg(list_price)
            ),
            factors,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``estimated_price``, which is null for a product without a list price."""
        joined = lookup_join(
            _with_multiplier(df, self.factors), self.list_prices, "product_key"
        )
        estimate = _valid_price_or_null(
            F.round(F.col("list_price") * F.col("multiplier"), 4)
        )
        return joined.select(*df.columns, estimate.alias("estimated_price"))


def _build_features(feed: DataFrame, train_before: datetime) -> DataFrame:
    day = F.coalesce(F.col("order_date").cast("date"), F.col("landed_at").cast("date"))
    # Clamp later months to the last training month to carry its price level forward.
    last_training_day = utc_timestamp_literal(
        train_before - timedelta(microseconds=1)
    ).cast("date")
    return (
        parse_orders(feed)
        .filter(is_filled(F.col("product")))
        .select(
            *ORIGIN_COLUMNS,
            "landed_at",
            "product",
            F.lower("product").alias("product_key"),
            "country",
            F.floor(F.log10("quantity") + 1).alias("quantity_digits"),
            F.trunc(F.least(day, last_training_day), "month").alias("month"),
            _valid_price_or_null(F.col("unit_price")).alias("known_price"),
        )
    )


def estimate_missing_price(feed: DataFrame, train_before: datetime) -> Predictions:
    """Train on priced rows that landed before the cutoff, and estimate prices for all other rows with a product.

    The baseline is the product's median training price, or the global median for an unseen product. It is also the
    fallback when the model has no estimate.
    """
    train_df, inference_df = split_by_landing_time(
        _build_features(feed, train_before), "known_price", train_before
    )
    # Product is never null here, so null can serve as the grouping key for the global median.
    rollup_input = train_df.withColumn(
        "product", F.explode(F.array("product", F.lit(None)))
    )
    medians = materialize(exact_median(rollup_input, ["product"], "known_price"))
    global_median = (
        medians.rows.filter(F.isnull("product")).agg(F.max("median")).first()[0]
    )

    def with_median_price(df: DataFrame) -> DataFrame:
        return lookup_join(df, medians, "product").withColumn(
            "median_price", F.coalesce("median", F.lit(global_median))
        )

    def median_relative_error(estimate_col: str) -> Column:
        return F.percentile_approx(
            F.abs(F.col(estimate_col) - F.col("known_price")) / F.col("known_price"),
            0.5,
        )

    price_counts = train_df.groupBy(
        "product", "product_key", *_FACTORS, "known_price"
    ).agg(F.count("*").alias("rows"))
    model = PriceModel.fit(
        materialize(with_median_price(price_counts).drop("product", "median")).rows
    )
    predictions_df = with_median_price(model.predict(inference_df))
    estimate = F.coalesce("estimated_price", "median_price").alias("estimated_price")
    estimates_df = materialize(
        predictions_df.select(*ORIGIN_COLUMNS, "known_price", estimate, "median_price")
    ).rows
    holdout_df = estimates_df.filter(F.isnotnull("known_price"))
    return Predictions(
        estimates_df.drop("median_price"),
        evaluate_holdout(
            holdout_df,
            "median relative error",
            median_relative_error("estimated_price"),
            median_relative_error("median_price"),
        ),
    )
