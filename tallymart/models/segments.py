"""Customer segmentation by average sale amount and B2B share."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.runtime import materialize, run_concurrently


def segment_customers(
    trailing_metrics: DataFrame,
    num_segments: int = 5,
    restarts: int = 4,
    bins_per_stddev: int = 25,
) -> DataFrame:
    """Cluster customers with a positive six-month average sale using k-means. Segment 0 has the smallest sales.

    The features are the log of that average and the B2B share clipped to [0, 1], both standardized. Centroids are
    fitted on all points, aggregated on a grid with ``bins_per_stddev`` bins per standard deviation along each axis.
    Each customer is then assigned to the centroid nearest to their unbinned features.
    """
    columns = ["customer_id", "avg_amount_6m", "b2b_share_6m"]
    customers = materialize(
        trailing_metrics.where(F.col("avg_amount_6m") > 0).select(*columns)
    )
    log_amount = F.log1p("avg_amount_6m")
    share = F.greatest(F.least("b2b_share_6m", F.lit(1.0)), F.lit(0.0))
    stats = customers.agg(
        F.avg(log_amount), F.stddev_pop(log_amount), F.avg(share), F.stddev_pop(share)
    ).first()
    points = customers.withColumns(
        {
            "x": _standardize(log_amount, *stats[:2]),
            "y": _standardize(share, *stats[2:]),
        }
    )

    centroids = sorted(
        _fit_centroids(points, num_segments, restarts, bins_per_stddev)
    ) or [(0.0, 0.0)]
    distances = F.array(
        *(F.hypot(F.col("x") - x, F.col("y") - y) for x, y in centroids)
    )
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return points.select(*columns, nearest_index.cast("int").alias("segment"))


def _standardize(value: Column, mean: float | None, stddev: float | None) -> Column:
    return (value - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)


def _fit_centroids(
    points: DataFrame, k: int, restarts: int, bins_per_stddev: int
) -> list[tuple[float, float]]:
    """Return the centroids of the lowest-cost k-means run, approximating the points by a fine grid of weighted bins."""
    bins = materialize(
        points.groupBy(
            *(
                F.floor(F.col(axis) * bins_per_stddev).alias(f"{axis}_cell")
                for axis in "xy"
            )
        )
        .agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("weight"))
        .orderBy("x_cell", "y_cell")
    )
    if len(first_bins := bins.take(k + 1)) <= k:
        return [(row.x, row.y) for row in first_bins]
    assembled_df = VectorAssembler(
        inputCols=["x", "y"], outputCol="features"
    ).transform(bins)
    estimators = (
        KMeans(k=k, weightCol="weight", seed=seed, maxIter=50, tol=5e-3)
        for seed in range(restarts)
    )
    fit_jobs = [partial(estimator.fit, assembled_df) for estimator in estimators]
    best_model = min(
        run_concurrently(points.sparkSession, fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return [(float(x), float(y)) for x, y in best_model.clusterCenters()]
