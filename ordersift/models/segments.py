"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.functions.numbers import is_finite_positive, rounded_sum
from ordersift.operators.scratch import materialize
from ordersift.reports.revenue import order_day

_RFM_COLUMNS = ("recency_days", "orders", "revenue")


def segment_customers(
    orders: DataFrame, as_of: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's recency, order count and revenue before ``as_of``, with their k-means segment.

    Segments are numbered from 0 by ascending centroid revenue, so that the labels keep their meaning between runs.
    """
    paid_orders = orders.filter(is_finite_positive(F.col("order_total")))
    past_orders = paid_orders.withColumn("day", order_day()).filter(
        F.col("day") < as_of
    )
    customers = materialize(
        past_orders.groupBy("customer_name").agg(
            F.datediff(F.lit(as_of), F.max("day")).alias("recency_days"),
            F.count("*").alias("orders"),
            rounded_sum().alias("revenue"),
        )
    )
    if not customers.count:
        return customers.rows.withColumn("segment", F.lit(0))
    features = _with_standardised_features(customers.rows)
    model = KMeans(
        featuresCol="point",
        k=num_segments,
        seed=seed,
        initSteps=4,
        maxIter=200,
        tol=2e-3,
    ).fit(features)
    centroid_revenues = [
        centroid[_RFM_COLUMNS.index("revenue")] for centroid in model.clusterCenters()
    ]
    clusters_by_revenue = sorted(
        range(len(centroid_revenues)), key=centroid_revenues.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_revenue), F.col("prediction")) - 1
    return model.transform(features).select(
        "customer_name", *_RFM_COLUMNS, segment.cast("int").alias("segment")
    )


def _with_standardised_features(customers: DataFrame) -> DataFrame:
    """Add ``point``: a vector of z-scores of the log-transformed RFM features. Constant features are set to 0."""
    log_features = {f"scaled_{name}": F.log1p(name) for name in _RFM_COLUMNS}
    stats = customers.agg(
        *(F.struct(F.avg(expr), F.stddev_pop(expr)) for expr in log_features.values())
    ).first()
    scaled = {
        name: (expr - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for (name, expr), (mean, stddev) in zip(
            log_features.items(), stats, strict=True
        )
    }
    return VectorAssembler(inputCols=list(scaled), outputCol="point").transform(
        customers.withColumns(scaled)
    )
