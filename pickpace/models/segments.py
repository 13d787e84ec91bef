"""Clustering of warehouses into peer groups for like-for-like comparison."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, isnotnull, lit

from pickpace.functions.columns import to_flag
from pickpace.functions.fulfilment import is_packed_late, is_pickup
from pickpace.operators.lookups import with_codes
from pickpace.operators.records import get_dispatched_consignments
from pickpace.session import run_concurrently
from pickpace.sources.extract import Extract
from pickpace.sources.workspace import materialize

# K-means can converge to a poor local optimum, so run it with this many seeds and keep the lowest-cost model.
_NUM_KMEANS_RUNS = 4


def warehouse_segments(
    spark: SparkSession, folder: str, *, segments: int = 4
) -> DataFrame:
    """Cluster warehouses into peer groups by their pickup, cancellation and late packing rates."""
    return build_warehouse_segments(Extract.open(spark, folder), segments)


def build_warehouse_segments(extract: Extract, segments: int = 4) -> DataFrame:
    """Run k-means on the three rates, standardised so that they carry equal weight."""
    feature_conditions = {
        "pickup_share": is_pickup(),
        "cancel_share": isnotnull("cancel_ts"),
        "slow_share": is_packed_late(),
    }
    profiles = (
        with_codes(
            get_dispatched_consignments(
                extract, "p_ofcorderdeliverytype", "packed_ts", "cancel_ts"
            ),
            extract,
            "ofc_type",
        )
        .groupBy("p_warehouse")
        .agg(
            *(
                avg(to_flag(condition)).alias(name)
                for name, condition in feature_conditions.items()
            )
        )
    )
    # Sort so that the seeded initialisation, and therefore the segments, are deterministic.
    profiles = materialize(profiles.orderBy("p_warehouse"), "profiles")
    if profiles.count() < 2:
        return profiles.withColumn("segment", lit(0))
    features = VectorAssembler(
        inputCols=list(feature_conditions), outputCol="shares"
    ).transform(profiles)
    features = (
        StandardScaler(inputCol="shares", outputCol="features", withMean=True)
        .fit(features)
        .transform(features)
    )
    estimators = (
        KMeans(k=segments, seed=seed, predictionCol="segment")
        for seed in range(_NUM_KMEANS_RUNS)
    )
    models = run_concurrently(
        features.sparkSession, lambda estimator: estimator.fit(features), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).select(*profiles.columns, "segment")
