"""Segment users by message volume, open rate and recency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dripmeter.operators.users import build_user_profiles
from dripmeter.sources.scratch import materialize

FEATURE_COLUMNS = ["log_deliveries", "open_rate", "idle_days"]
MAX_IDLE_DAYS = 28
MAX_ITERATIONS = 100
# Convergence threshold for centroid movement, in standard deviations.
CENTRE_TOLERANCE = 0.005


def user_traits(events: DataFrame) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` for each user with at least one delivery."""
    idle_days = F.greatest(F.least("days_since_open", F.lit(MAX_IDLE_DAYS)), F.lit(0))
    return (
        build_user_profiles(events)
        .where(F.col("delivered") > 0)
        .select(
            "userId", F.log("delivered"), F.least("open_rate", F.lit(1.0)), idle_days
        )
        .toDF("userId", *FEATURE_COLUMNS)
    )


def segment_users(events: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Add a ``segment`` column to ``user_traits`` by k-means on features scaled to unit variance.

    The features derive from small counts, so many users share the same values. The model is fitted
    on the distinct feature vectors, weighted by user count.
    """
    users = materialize(user_traits(events), "user-traits")
    weighted_points = users.groupBy(*FEATURE_COLUMNS).count().persist()
    try:
        num_segments = min(num_segments, weighted_points.count())
        if num_segments < 2:
            return users.withColumn("segment", F.lit(0))
        unscaled = _scaled_features([1.0] * len(FEATURE_COLUMNS))
        stddevs = weighted_points.select(
            Summarizer.std(unscaled, F.col("count"))
        ).first()
        features = _scaled_features(stddevs[0].toArray().tolist())
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=CENTRE_TOLERANCE,
            weightCol="count",
            predictionCol="segment",
        )
        model = kmeans.fit(weighted_points.withColumn("features", features))
    finally:
        weighted_points.unpersist()
    return model.transform(users.withColumn("features", features)).drop("features")


def _scaled_features(stddevs: list[float]) -> Column:
    features = [
        F.col(name) / (stddev or 1.0) for name, stddev in zip(FEATURE_COLUMNS, stddevs)
    ]
    return array_to_vector(F.array(*features))
