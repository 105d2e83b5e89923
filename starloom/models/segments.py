"""Customer segmentation using k-means on recency, order count and spend (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from starloom.operators.lineage import checkpoint_with_metrics
from starloom.session import map_concurrently

_RFM_COLUMNS = ("recency_days", "orders", "spend")
_SPREAD_EPSILON = 1e-12


def segment_customers(
    rfm_df: DataFrame, num_segments: int = 5, restarts: int = 3
) -> DataFrame:
    """Add each customer's `segment`, numbered from 0 in ascending order of centroid spend.

    The features are heavy-tailed, so they are log-transformed and standardized before clustering.
    K-means can converge to a poor local optimum, so the lowest-cost run over several seeds is kept.
    """
    log_features = [log1p(greatest(name, lit(0))) for name in _RFM_COLUMNS]
    customers, metrics = checkpoint_with_metrics(
        rfm_df,
        rows=count("*"),
        **{f"mean_{i}": avg(feature) for i, feature in enumerate(log_features)},
        **{
            f"spread_{i}": stddev_pop(feature) for i, feature in enumerate(log_features)
        },
    )
    if not metrics["rows"]:
        return customers.withColumn("segment", lit(0))
    scaled_features = [
        (
            (feature - metrics[f"mean_{i}"]) / stddev
            if stddev > _SPREAD_EPSILON
            else lit(0.0)
        )
        for i, feature in enumerate(log_features)
        for stddev in [metrics[f"spread_{i}"]]
    ]
    training_df = customers.select(
        array_to_vector(array(*scaled_features)).alias("features")
    )

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than segments.
        return KMeans(
            k=num_segments, seed=seed, maxIter=40, tol=0.005, solver="row"
        ).fit(training_df)

    models = map_concurrently(rfm_df.sparkSession, fit, range(restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()),
        key=lambda c: c[::-1],
    )
    distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(scaled_features, centroid, strict=True))
            for centroid in centroids
        )
    )
    nearest_cluster = array_position(distances, array_min(distances)) - 1
    return customers.withColumn("segment", nearest_cluster.cast("int"))
