"""Cluster agencies by email capture quality using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, get, lit

from mailtally.operators.metrics import class_counts, kpi_aggregates
from mailtally.workspace import materialize

FEATURE_COLUMNS = ["empty_share", "invalid_share", "duplicate_share"]

_MAX_ITERATIONS = 500
_MAX_ATTEMPTS = 20

# Random initialization depends on partitioning, so fix the partition count for reproducibility.
_TRAINING_PARTITIONS = 4


def compute_agency_features(contacts: DataFrame) -> DataFrame:
    """Compute the share of each agency's rows with an empty, invalid or duplicate email."""
    total = col("total")
    with_email = col("with_email")
    valid = col("valid")
    counts = [total - with_email, with_email - valid, valid - col("unique_valid")]
    return (
        class_counts(contacts, "agency")
        .groupBy("agency")
        .agg(*kpi_aggregates())
        .select(
            "agency",
            *[
                (count / total).alias(name)
                for count, name in zip(counts, FEATURE_COLUMNS)
            ],
        )
    )


def cluster_agencies(contacts: DataFrame, k: int = 4) -> DataFrame:
    """Return each agency's features and its ``segment``, one of ``k`` non-empty clusters.

    With at most ``k`` distinct feature vectors, each gets its own segment. Segments are numbered
    from 0 in centroid order, and the result is deterministic.
    """
    features = materialize(compute_agency_features(contacts))
    distinct_points = (
        features.select(FEATURE_COLUMNS).distinct().orderBy(FEATURE_COLUMNS).take(k + 1)
    )
    if len(distinct_points) <= k:
        points = lit([list(point) for point in distinct_points]).cast(
            "array<array<double>>"
        )
        position = array_position(points, array(FEATURE_COLUMNS))
        return features.withColumn("segment", (position - 1).cast("int"))

    vectors = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform(features)
    model = _fit_kmeans(vectors, k)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = get(segment_ids, "prediction").alias("segment")
    return model.transform(vectors).select(*features.columns, segment)


def _fit_kmeans(vectors: DataFrame, k: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed in the rare case of an empty cluster."""
    points = vectors.repartition(_TRAINING_PARTITIONS, "agency").sortWithinPartitions(
        "agency"
    )
    for seed in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=k, seed=seed, tol=1e-9, maxIter=_MAX_ITERATIONS, initSteps=k
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(
        f"No start out of {_MAX_ATTEMPTS} gave {k} segments that are all in use"
    )
