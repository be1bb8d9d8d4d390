"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.orders import amount, is_sale
from ordertide.functions.times import day_of
from ordertide.session import materialize


def cluster_customers_by_value(
    orders: DataFrame, as_of_date: date, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Assign a k-means ``segment`` to each customer with sales in the validated ``orders``.

    Order count and value are log-transformed so that a single outlier does not form its own
    cluster. All three features are standardised to give them equal weight.
    """
    customers = materialize(
        orders.filter(is_sale())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.sum(amount()).alias("lifetime_value"),
            F.datediff(F.lit(as_of_date), F.max(day_of("created_at"))).alias(
                "recency_days"
            ),
        )
    )
    features = [
        F.col("recency_days"),
        F.log1p("total_orders"),
        F.log1p("lifetime_value"),
    ]
    means, stddevs = customers.agg(
        F.array(*map(F.avg, features)), F.array(*map(F.stddev_pop, features))
    ).first()
    if not any(stddevs):
        return customers.withColumn("segment", F.lit(0))
    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(features, means, stddevs)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.005, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
