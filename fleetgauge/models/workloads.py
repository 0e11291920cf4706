"""Cluster CPU usage into workload patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import MINUTE, floor_timestamp
from fleetgauge.models.features import SEED, with_features
from fleetgauge.plans.scratch import pin

_FEATURE_COLUMNS = {
    "mean_user": "cpu_user",
    "mean_system": "cpu_system",
    "mean_iowait": "cpu_iowait",
    "mean_steal": "cpu_steal",
}


def cluster_host_minutes(series: DataFrame, k: int = 5) -> DataFrame:
    """Fit k-means on all host-minutes and assign each to the nearest of ``k`` centroids."""
    points = pin(
        series.groupBy(
            "host_id", floor_timestamp("ts", MINUTE).alias("minute_start")
        ).agg(
            *(
                F.expr(f"avg({metric}) AS {name}")
                for name, metric in _FEATURE_COLUMNS.items()
            )
        )
    )
    centroids = F.lit(_fit_centroids(points, k)).cast("array<array<double>>")
    distances = F.transform(
        centroids,
        lambda centroid: sum(
            (centroid[index] - F.col(name)) ** 2
            for index, name in enumerate(_FEATURE_COLUMNS)
        ),
    )
    return (
        points.withColumn("distances", distances)
        .withColumn(
            "cluster_id",
            F.expr("int(array_position(distances, array_min(distances)) - 1)"),
        )
        .select(
            *points.columns,
            "cluster_id",
            F.get(centroids, "cluster_id").alias("centre"),
        )
    )


def _fit_centroids(points: DataFrame, k: int) -> list[list[float]]:
    distinct_points = points.select(*_FEATURE_COLUMNS).distinct().take(k + 1)
    if len(distinct_points) <= k:
        return sorted(map(list, distinct_points))
    # An initialization step may sample only a single distant outlier, so run one step per centroid.
    model = KMeans(k=k, initSteps=k, maxIter=40, tol=0.05, seed=SEED).fit(
        with_features(points, _FEATURE_COLUMNS)
    )
    return sorted(centroid.tolist() for centroid in model.clusterCenters())
