"""Anomaly scoring of valid orders against the published order history.

Four features are scored by surprisal in nats: country and product given the customer, and quantity and price given
the product. The anomaly score is their sum, and the largest contributor is reported as the reason.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions.numbers import is_finite_positive
from ordersift.history.versions import order_versions
from ordersift.operators.joins import lookup_join, lookup_join_all
from ordersift.operators.ordering import OrderedGroups
from ordersift.operators.scratch import materialize
from ordersift.schema import ORIGIN_COLUMNS
from ordersift.session import using_settings

_CATEGORICAL_FEATURES = ("country", "product")
_CUSTOMER_COLUMN = "customer_name"

# Map lookups are linear and each map is held in memory, so only use maps for customers with up to this many values.
_MAX_MAPPED_VALUES = 256

# Deduplication sorts each feed split, which takes about ten times its Parquet size. Spark's default splits would spill.
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_DEFAULT_SPLIT = "32m"

_STANDARD_NORMAL_IQR = 1.349

# Minimum scale of each feature in log space, so that a product with a single historical price tolerates small changes.
_MIN_SCALE = {"quantity": 0.7, "unit_price": 0.1}

# NaN and infinite prices pass validation and hit this cap. Ordinary values never reach it.
_MAX_SURPRISAL = 50.0


def score_unusual_orders(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Return each distinct valid feed row with its ``score``, ``main_reason`` and ``rank`` (1 is most anomalous).

    As long as the country and product tables can be broadcast, each row is shuffled three times: for deduplication,
    for the join with customer counts, and for ranking.
    """
    output_cols = (
        *ORIGIN_COLUMNS,
        "order_id",
        "customer_name",
        "product",
        "country",
        "quantity",
        "unit_price",
    )
    spark = feed.sparkSession
    with using_settings(
        spark, {_SPLIT_SETTING: spark.conf.get(_SPLIT_SETTING, _DEFAULT_SPLIT)}
    ):
        orders = materialize(order_versions(feed).select(*output_cols)).rows
    quartile_aggs, numeric_surprisals = _score_numeric_features(history)
    global_stats = {
        "country": materialize(
            history.groupBy("country").agg(F.count("*").alias("country_anyone"))
        ),
        "product": materialize(
            history.groupBy("product").agg(
                F.count("*").alias("product_anyone"), *quartile_aggs
            )
        ),
    }
    enriched = lookup_join_all(
        _with_customer_counts(orders, history),
        ((table, name) for name, table in global_stats.items()),
        like=orders,
    )

    surprisals = {
        name: _categorical_surprisal(name, global_stats[name].rows)
        for name in _CATEGORICAL_FEATURES
    } | numeric_surprisals
    feature_scores = enriched.select(
        *output_cols,
        *(expr.alias(f"{name}_surprise") for name, expr in surprisals.items()),
    )
    surprisal_cols = {name: F.col(f"{name}_surprise") for name in surprisals}
    reasons = (
        F.struct(expr.alias("nats"), F.lit(name).alias("name"))
        for name, expr in surprisal_cols.items()
    )
    score = F.round(sum(surprisal_cols.values()), 6)
    main_reason = F.greatest(*reasons)["name"]
    scored = feature_scores.select(
        *output_cols, main_reason.alias("main_reason"), (-score).alias("normality")
    )
    ranked = OrderedGroups.of(
        scored, [], ["normality", *ORIGIN_COLUMNS]
    ).with_running_total("rank", F.lit(1))
    return ranked.rows.select(
        *output_cols, (-F.col("normality")).alias("score"), "main_reason", "rank"
    )


def _with_customer_counts(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Add the customer's historical order counts for each categorical feature.

    ``<feature>_own`` counts orders with the row's value, ``<feature>_all`` all orders, and ``<feature>_kinds`` distinct
    values. Each customer's counts are packed into maps in a single row, so one join retrieves them all.
    High-cardinality customers fall back to joins on customer and feature value.
    """
    exploded_features = F.posexplode(F.array(*_CATEGORICAL_FEATURES)).alias(
        "habit", "value"
    )
    customer_history = history.filter(F.isnotnull(_CUSTOMER_COLUMN))
    counts = materialize(
        customer_history.select(_CUSTOMER_COLUMN, exploded_features)
        .groupBy(_CUSTOMER_COLUMN, "habit", "value")
        .count()
    ).rows
    high_card_customers = materialize(
        counts.groupBy(_CUSTOMER_COLUMN)
        .count()
        .filter(F.col("count") > _MAX_MAPPED_VALUES)
        .select(_CUSTOMER_COLUMN)
    )

    def split_by_cardinality(df: DataFrame) -> list[DataFrame]:
        return [
            lookup_join(df, high_card_customers, _CUSTOMER_COLUMN, how)
            for how in ("anti", "semi")
        ]

    (low_card_orders, high_card_orders), (low_card_counts, high_card_counts) = (
        split_by_cardinality(orders),
        split_by_cardinality(counts),
    )
    total_aggs, map_aggs, value_lookups = [], [], []
    for index, name in enumerate(_CATEGORICAL_FEATURES):
        is_feature = F.col("habit") == index
        value = F.col("value")
        count = F.col("count")
        total_aggs += [
            F.sum(F.when(is_feature, count)).alias(f"{name}_all"),
            F.count_if(is_feature).alias(f"{name}_kinds"),
        ]
        entries = F.collect_list(
            F.when(is_feature & value.isNotNull(), F.struct(value, count))
        )
        map_aggs.append(F.map_from_entries(entries).alias(f"{name}_own"))
        value_counts = high_card_counts.filter(is_feature).select(
            _CUSTOMER_COLUMN, value.alias(name), count.alias(f"{name}_own")
        )
        value_lookups.append((value_counts, [_CUSTOMER_COLUMN, name]))

    # Repartition first: the raw counts are smaller to shuffle than partially aggregated lists.
    profiles = (
        low_card_counts.repartition(_CUSTOMER_COLUMN)
        .groupBy(_CUSTOMER_COLUMN)
        .agg(*total_aggs, *map_aggs)
    )
    low_card_joined = lookup_join(low_card_orders, profiles, _CUSTOMER_COLUMN)
    high_card_joined = lookup_join_all(
        high_card_orders,
        [
            (
                high_card_counts.groupBy(_CUSTOMER_COLUMN).agg(*total_aggs),
                _CUSTOMER_COLUMN,
            ),
            *value_lookups,
        ],
    )
    map_lookups = {
        f"{name}_own": F.try_element_at(f"{name}_own", F.col(name))
        for name in _CATEGORICAL_FEATURES
    }
    return low_card_joined.withColumns(map_lookups).unionByName(high_card_joined)


def _categorical_surprisal(name: str, value_counts: DataFrame) -> Column:
    """Return the surprisal of a row's feature value given its customer, in excess of the feature's global entropy.

    Witten-Bell smoothing blends the customer's counts with the global counts: the more distinct values a customer
    has, the lower the surprisal of a new one. Unseen customers are scored on the global counts alone.
    """
    global_count = F.col(f"{name}_anyone")
    total, weighted_log_sum = value_counts.agg(
        F.sum(global_count), F.sum(global_count * F.log(global_count))
    ).first()
    if not total:
        return F.lit(0.0)
    entropy = math.log(total) - weighted_log_sum / total
    prior_weight = F.coalesce(f"{name}_kinds", F.lit(1))
    prior = F.coalesce(global_count, F.lit(0.5)) / total
    probability = (F.zeroifnull(f"{name}_own") + prior_weight * prior) / (
        F.zeroifnull(f"{name}_all") + prior_weight
    )
    return F.greatest(-F.log(probability) - entropy, F.lit(0.0))


def _score_numeric_features(
    history: DataFrame,
) -> tuple[list[Column], dict[str, Column]]:
    """Score log quantity and log price per product under a Student's t-distribution with three degrees of freedom.

    Location and scale come from quartiles, which are robust to data entry errors in the history. Unseen products fall
    back to the global quartiles. Returns the quartile aggregates and the surprisal expressions that depend on them.
    """

    def build_quartile_agg(name: str) -> Column:
        log_value = F.when(is_finite_positive(F.col(name)), F.log(name))
        return F.percentile_approx(log_value, [0.25, 0.5, 0.75], 1000).alias(
            f"{name}_quartiles"
        )

    global_quartiles = history.agg(*map(build_quartile_agg, _MIN_SCALE)).first()

    def build_surprisal(name: str) -> Column:
        quartiles = F.coalesce(
            f"{name}_quartiles", F.lit(global_quartiles[f"{name}_quartiles"])
        )
        scale = F.greatest(
            (quartiles[2] - quartiles[0]) / _STANDARD_NORMAL_IQR,
            F.lit(_MIN_SCALE[name]),
        )
        surprisal = 2 * F.log1p(F.pow((F.log(name) - quartiles[1]) / scale, 2) / 3)
        return F.least(F.zeroifnull(surprisal), F.lit(_MAX_SURPRISAL))

    return list(map(build_quartile_agg, _MIN_SCALE)), {
        name: build_surprisal(name) for name in _MIN_SCALE
    }
