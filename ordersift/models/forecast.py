"""Daily order volume forecasts by country.

The forecast is the product of a weekly level, a weekday share and a damped trend. All three use the full history with
weights that decay exponentially by week, regardless of volume. Weekday shares are shrunk towards the global shares,
and the trend is fitted only globally.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersift.models.holdout import Predictions, evaluate_holdout
from ordersift.operators.scratch import materialize
from ordersift.reports.revenue import order_day

# Daily counts are capped at this factor times the busiest other day within two weeks, plus the margin.
_SPIKE_FACTOR = 1.25
_SPIKE_MARGIN = 3

# Weekly exponential decay factors for the level and the weekday shares.
_LEVEL_DECAY = 0.7
_WEEKDAY_DECAY = 0.97

# Prior weight, in orders, of the global weekday shares when smoothing a country's shares.
_WEEKDAY_PRIOR_ORDERS = 200

# The trend compares the level with a more slowly decaying one. It is shrunk towards zero growth, damped by half and
# clamped.
_TREND_DECAY = 0.85
_TREND_PRIOR_WEEKLY_ORDERS = 250
_TREND_DAMPING = 0.5
_MAX_WEEKLY_GROWTH = 1.03


def forecast_daily_orders(
    orders: DataFrame, start: date, days: int = 28
) -> Predictions:
    """Forecast ``days`` days from ``start`` using earlier orders, and return the forecast with the actual counts.

    The seasonal naive baseline repeats the last week before ``start``.
    """
    counts = orders.groupBy("country", order_day().alias("order_day")).agg(
        F.count("*").alias("orders")
    )
    daily_counts = materialize(counts).rows
    weeks_ago = F.ceil(F.datediff(F.lit(start), "order_day") / 7)
    history = _with_capped_orders(
        daily_counts.filter(F.col("order_day") < start).withColumn(
            "weeks_ago", weeks_ago
        )
    )
    global_shares, weekly_growth = _fit_global_pattern(history)

    weekday = F.weekday("order_day")
    weekday_share = (
        F.col("by_weekday")[weekday]
        + _WEEKDAY_PRIOR_ORDERS * F.lit(global_shares)[weekday]
    ) / (F.col("weekday_orders") + _WEEKDAY_PRIOR_ORDERS)
    weeks_since_level = (
        F.datediff("order_day", F.lit(start)) / 7 + F.col("level_age") - 0.5
    )
    forecast = (
        F.col("weekly_level")
        * weekday_share
        * F.pow(F.lit(weekly_growth), weeks_since_level)
    )
    forecast_df = (
        _fit_country_patterns(history)
        .withColumn(
            "order_day",
            F.explode(F.sequence(F.lit(start), F.lit(start + timedelta(days - 1)))),
        )
        .join(
            daily_counts.filter(F.col("order_day") >= start),
            ["country", "order_day"],
            "left",
        )
        .withColumns(
            {"actual_orders": F.zeroifnull("orders"), "forecast_orders": forecast}
        )
    )

    def sum_squared_errors(prediction: Column) -> Column:
        return F.sum(F.pow(prediction - F.col("actual_orders"), 2))

    errors = sum_squared_errors(F.col("forecast_orders")), sum_squared_errors(
        F.col("last_week")[weekday]
    )
    return Predictions(
        forecast_df.select("country", "order_day", "actual_orders", "forecast_orders"),
        evaluate_holdout(forecast_df, "sum of squared errors", *errors),
    )


def _with_capped_orders(history: DataFrame) -> DataFrame:
    """Add ``usual_orders``: the daily order count, capped to limit spikes from bulk loads or placeholder dates."""
    # The window input has only one row per country and calendar day.
    window = Window.partitionBy("country").orderBy(F.unix_date("order_day"))
    nearby_max = F.greatest(
        *(
            F.max("orders").over(window.rangeBetween(*bounds))
            for bounds in ((-14, -1), (1, 14))
        )
    )
    cap = F.zeroifnull(nearby_max) * _SPIKE_FACTOR + _SPIKE_MARGIN
    return history.withColumn("usual_orders", F.least("orders", cap))


def _weighted_orders(decay: float) -> Column:
    return F.col("usual_orders") * F.pow(F.lit(decay), F.col("weeks_ago") - 1)


def _weekly_level(decay: float) -> Column:
    """Aggregate orders into an exponentially weighted weekly mean since the first order, including empty weeks."""
    total_weight = (1 - F.pow(F.lit(decay), F.max("weeks_ago"))) / (1 - decay)
    return F.zeroifnull(F.sum(_weighted_orders(decay)) / total_weight)


def _mean_age(decay: float) -> float:
    """Return the weighted mean age, in weeks, of a long history with the given decay."""
    return 1 / (1 - decay)


def _sum_by_weekday(orders: Column) -> Column:
    """Aggregate orders into an array of weekday totals, starting with Monday."""
    return F.array(
        *(
            F.zeroifnull(F.sum(F.when(F.weekday("order_day") == day, orders)))
            for day in range(7)
        )
    )


def _fit_global_pattern(history: DataFrame) -> tuple[list[float], float]:
    """Return the weekday shares and the damped weekly growth factor across all countries."""
    weekday_totals, short_term_level, long_term_level = history.agg(
        _sum_by_weekday(_weighted_orders(_WEEKDAY_DECAY)),
        _weekly_level(_LEVEL_DECAY),
        _weekly_level(_TREND_DECAY),
    ).first()
    shares = [(total + 1) / (sum(weekday_totals) + 7) for total in weekday_totals]
    level_ratio = (short_term_level + _TREND_PRIOR_WEEKLY_ORDERS) / (
        long_term_level + _TREND_PRIOR_WEEKLY_ORDERS
    )
    growth = level_ratio ** (
        _TREND_DAMPING / (_mean_age(_TREND_DECAY) - _mean_age(_LEVEL_DECAY))
    )
    return shares, min(max(growth, 1 / _MAX_WEEKLY_GROWTH), _MAX_WEEKLY_GROWTH)


def _fit_country_patterns(history: DataFrame) -> DataFrame:
    """Return one row per country with its weekly level, the level's age in weeks, and its orders by weekday."""
    return history.groupBy("country").agg(
        _weekly_level(_LEVEL_DECAY).alias("weekly_level"),
        F.least(F.lit(_mean_age(_LEVEL_DECAY)), (F.max("weeks_ago") + 1) / 2).alias(
            "level_age"
        ),
        _sum_by_weekday(_weighted_orders(_WEEKDAY_DECAY)).alias("by_weekday"),
        F.sum(_weighted_orders(_WEEKDAY_DECAY)).alias("weekday_orders"),
        _sum_by_weekday(F.when(F.col("weeks_ago") == 1, F.col("orders"))).alias(
            "last_week"
        ),
    )
