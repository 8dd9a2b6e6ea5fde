"""Creator lookalikes and k-means segmentation based on followers, readership and price."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.operators.neighbours import find_nearest_neighbours
from paperkite.plans.creators import primary_category
from paperkite.session import materialize

FEATURE_COLUMNS = ("fans_num", "click_mid_num", "picture_price")

# One feature vector per cluster.
Centroids = list[list[float]]

_MODEL_SCHEMA = (
    "means array<double>, deviations array<double>, centres array<array<double>>"
)


def _build_log_features(creators: DataFrame) -> DataFrame:
    """Keep creators with all features positive and log-transform, so distances reflect ratios."""
    valid = creators.where(
        " AND ".join(f"{feature} > 0" for feature in FEATURE_COLUMNS)
    )
    return valid.withColumns({feature: F.ln(feature) for feature in FEATURE_COLUMNS})


def find_lookalikes(creators: DataFrame, k: int = 5) -> DataFrame:
    """Return each creator's ``k`` approximate nearest neighbours within the same category."""
    points = (
        _build_log_features(creators)
        .withColumn("category", primary_category())
        .dropna(subset="category")
    )
    neighbours = find_nearest_neighbours(
        points, "user_id", "category", FEATURE_COLUMNS, k
    )
    return neighbours.withColumnRenamed("neighbour", "lookalike_id")


def fit_segments(
    creators: DataFrame, model_dir: str, num_segments: int = 6
) -> DataFrame:
    """Cluster creators with k-means and save the scaling parameters and centroids.

    Returns each creator's segment and distance to its centroid, the mean of the segment's
    standardised points.
    """
    log_features = materialize(
        _build_log_features(creators).select("user_id", *FEATURE_COLUMNS)
    )
    stddev_exprs = [
        F.when(F.max(feature) > F.min(feature), F.stddev_pop(feature))
        for feature in FEATURE_COLUMNS
    ]
    means, stddevs = log_features.agg(
        F.array(*map(F.avg, FEATURE_COLUMNS)), F.array(*stddev_exprs)
    ).first()
    points = _standardise_features(log_features, means, stddevs)
    if None in means:
        return points.selectExpr("user_id", "0 AS segment", "0D AS distance")

    assigned = _assign_nearest_centroid(
        points, _fit_nonempty_centroids(points, num_segments)
    )
    mean_point = F.array(
        *(F.avg(F.get("point", index)) for index in range(len(FEATURE_COLUMNS)))
    )
    segments = sorted(assigned.groupBy("segment").agg(mean_point).collect())
    centroids = [centroid for _, centroid in segments]
    model = creators.sparkSession.createDataFrame(
        [(means, stddevs, centroids)], _MODEL_SCHEMA
    )
    model.coalesce(1).write.parquet(model_dir)
    distance = _euclidean_distance(F.get(F.lit(centroids), "segment"))
    return assigned.select("user_id", "segment", distance.alias("distance"))


def assign_segments(creators: DataFrame, model_dir: str) -> DataFrame:
    """Assign creators, including unseen ones, to the nearest segment of the saved model."""
    model = creators.sparkSession.read.schema(_MODEL_SCHEMA).parquet(model_dir).first()
    points = _standardise_features(
        _build_log_features(creators), model.means, model.deviations
    )
    return _assign_nearest_centroid(points, model.centres).drop("point")


def _standardise_features(
    log_features: DataFrame, means: list, stddevs: list
) -> DataFrame:
    """Return each creator's z-scores as ``point``. Constant features are set to 0."""
    scaled = [
        (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(FEATURE_COLUMNS, means, stddevs)
    ]
    return log_features.select("user_id", F.array(*scaled).alias("point"))


def _euclidean_distance(centroid: Column) -> Column:
    squared_diffs = [
        (F.get("point", i) - F.get(centroid, i)) ** 2
        for i in range(len(FEATURE_COLUMNS))
    ]
    return F.sqrt(sum(squared_diffs))


def _assign_nearest_centroid(points: DataFrame, centroids: Centroids) -> DataFrame:
    distances = F.transform(
        F.lit(centroids),
        lambda centroid, index: F.struct(
            _euclidean_distance(centroid).alias("distance"), index.alias("segment")
        ),
    )
    nearest = points.withColumn("nearest", F.array_min(distances))
    return nearest.select("user_id", "point", "nearest.segment", "nearest.distance")


def _fit_nonempty_centroids(points: DataFrame, k: int) -> Centroids:
    """Fit ``k`` centroids with non-empty clusters, or fewer if there are too few distinct points.

    K-means can leave a cluster empty. It is then reseeded at the point farthest from its centroid.
    """
    kmeans = KMeans(
        k=k, seed=0, maxIter=30, tol=0.02, solver="row", featuresCol="point"
    )
    model = kmeans.fit(points.withColumn("point", array_to_vector("point")))
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        farthest_expr = F.max(F.struct("distance", "point"))
        farthest_by_segment = dict(
            _assign_nearest_centroid(points, centroids)
            .groupBy("segment")
            .agg(farthest_expr)
            .collect()
        )
        centroids = [centroids[segment] for segment in sorted(farthest_by_segment)]
        farthest = max(farthest_by_segment.values())
        if len(centroids) == k or farthest.distance == 0:
            return centroids
        centroids.append(farthest.point)
