"""K-means segmentation of stores by sales and customers, for comparison with their store types."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    when,
)

from storepanel.operators.panel import filter_open_days
from storepanel.sources.scratch import materialize

FEATURE_COLUMNS = ("avg_sales", "avg_customers")

# K-means can converge to a poor local optimum, so it is run with up to this many different seeds.
MAX_KMEANS_ATTEMPTS = 10


def store_segments(
    days: DataFrame, stores: DataFrame, k: int = 4, seed: int = 42
) -> DataFrame:
    """Return each store's open-day averages and k-means ``segment``, numbered by ascending sales.

    Both averages are standardized before clustering. There are fewer than ``k`` segments only if
    there are fewer than ``k`` distinct points.
    """
    averages = materialize(
        filter_open_days(days)
        .groupBy("store")
        .agg(avg("sales").alias("avg_sales"), avg("customers").alias("avg_customers"))
        .dropna()
        .join(stores, "store")
        .select("store", "store_type", *FEATURE_COLUMNS)
    )
    standardized = averages.withColumn("point", _standardize_features(averages))
    points = standardized.groupBy("point").agg(count("*").alias("stores"))

    first_points = [row.point for row in points.take(k + 1)]
    if not first_points:
        return averages.withColumn("segment", lit(1))
    centres = (
        first_points
        if len(first_points) <= k
        else _fit_cluster_centres(points, k, seed)
    )
    distances = array(*(_squared_distance(centre) for centre in sorted(centres)))
    nearest_cluster = array_position(distances, array_min(distances))
    return standardized.select(
        *averages.columns, nearest_cluster.cast("int").alias("segment")
    )


def _standardize_features(averages: DataFrame) -> Column:
    """Return the features as an array of z-scores, using 0 for a constant feature."""
    stat_exprs = [
        when(F.min(feature) < F.max(feature), array(avg(feature), stddev_pop(feature)))
        for feature in FEATURE_COLUMNS
    ]
    z_scores = [
        (col(feature) - stats[0]) / stats[1] if stats else lit(0.0)
        for feature, stats in zip(FEATURE_COLUMNS, averages.agg(*stat_exprs).first())
    ]
    return array(*z_scores)


def _fit_cluster_centres(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Fit k-means with restarts and return the cluster centres of the best model.

    Stops early once a model has ``k`` non-empty clusters and explains at least half the variance.
    """
    vectors = points.select(array_to_vector("point").alias("features"), "stores")
    total_sum_of_squares = points.agg(
        F.sum(col("stores") * _squared_distance([0.0, 0.0]))
    ).first()[0]
    models = []
    for attempt in range(MAX_KMEANS_ATTEMPTS):
        kmeans = KMeans(k=k, seed=seed + attempt, weightCol="stores", maxIter=300)
        models.append(kmeans.fit(vectors))
        if (
            _count_nonempty_clusters(models[-1]) == k
            and models[-1].summary.trainingCost <= total_sum_of_squares / 2
        ):
            break
    best_model = min(
        models,
        key=lambda model: (
            -_count_nonempty_clusters(model),
            model.summary.trainingCost,
        ),
    )
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _count_nonempty_clusters(model: KMeansModel) -> int:
    return sum(size > 0 for size in model.summary.clusterSizes)


def _squared_distance(centre: list[float]) -> Column:
    return sum(
        F.pow(col("point")[axis] - value, 2) for axis, value in enumerate(centre)
    )
