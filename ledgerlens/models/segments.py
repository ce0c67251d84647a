"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.policy import SEED
from ledgerlens.sources.scratch import materialize

_MAX_ITERATIONS = 100

# K-means has converged when no centroid moves by more than this many standard deviations.
_TOLERANCE = 5e-3


def segment_customers(
    rfm_df: DataFrame, segment_count: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a k-means ``segment``, numbered from most to least recently active.

    The features are ``days_idle`` and the logarithms of ``transaction_count`` and ``total_amount``,
    each standardized to mean 0 and variance 1 so that none dominates the distances.
    """
    rfm_df = materialize(rfm_df)
    features = [F.col("days_idle"), F.log("transaction_count"), F.log("total_amount")]
    stats = rfm_df.agg(*[F.array(F.avg(x), F.stddev_pop(x)) for x in features]).first()
    if stats[0][0] is None:
        return rfm_df.withColumn("segment", F.lit(0))

    scaled = [
        (x - mean) / (stddev or 1.0) for x, (mean, stddev) in zip(features, stats)
    ]
    features_df = rfm_df.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(
        k=segment_count, seed=seed, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    ).fit(features_df)

    centroids = model.clusterCenters()
    clusters_by_recency = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    segment = F.array_position(F.lit(clusters_by_recency), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *rfm_df.columns, segment.cast("int").alias("segment")
    )
