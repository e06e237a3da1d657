"""Customer clustering by payment behaviour."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    datediff,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from tenorbook.functions.numbers import ratio
from tenorbook.operators.payments import payment_activity
from tenorbook.sources.workspace import materialise, materialise_and_count


def cluster_by_payment_behaviour(
    payments: DataFrame,
    agreements: DataFrame,
    customers: DataFrame,
    as_of: dt.date,
    n_clusters: int = 5,
    n_init: int = 2,
) -> DataFrame:
    """Cluster paying customers by payment frequency, late payment rate and recency.

    Runs k-means on standardised features (log ``payment_count``, ``late_share`` and log ``days_silent``) and keeps
    the lowest-cost model of ``n_init`` runs. Customers with identical features are fitted as one weighted point.
    """
    behaviour = materialise(
        payment_activity(payments.filter(col("payment_date") <= as_of))
        .join(agreements.select("agreement_id", "customer_id"), "agreement_id")
        .groupBy("customer_id")
        .agg(
            F.sum("payment_count").alias("payment_count"),
            ratio(F.sum("late_count"), F.sum("payment_count")).alias("late_share"),
            datediff(lit(as_of), F.max("last_payment_date")).alias("days_silent"),
        )
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )
    weighted_points, n_points = materialise_and_count(
        behaviour.groupBy("payment_count", "late_share", "days_silent").count()
    )
    if n_points < 2:
        return behaviour.withColumn("cluster_id", lit(0))

    features = [log("payment_count"), col("late_share"), log1p("days_silent")]
    stats = behaviour.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    feature_vector = array_to_vector(
        array(
            *[
                (feature - mean) / (stddev or 1.0)
                for feature, (mean, stddev) in zip(features, stats)
            ]
        )
    )
    k_means = KMeans(k=n_clusters, weightCol="count", maxIter=60, tol=0.01)
    models = [
        k_means.setSeed(seed).fit(
            weighted_points.withColumn("features", feature_vector)
        )
        for seed in range(n_init)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return (
        best_model.setPredictionCol("cluster_id")
        .transform(behaviour.withColumn("features", feature_vector))
        .drop("features")
    )
