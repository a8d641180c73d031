"""User segmentation by k-means clustering on engagement metrics.

Centroids are initialized from equal-sized activity buckets instead of at random. The segments are
therefore deterministic across runs and partitionings, and their within-cluster variance never
exceeds that of the initial buckets.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from splitmart.scaling.ordering import add_row_number
from splitmart.scaling.scratch import cut_lineage

CLUSTER_METRICS = (
    "events_in_window",
    "events_in_exposure_session",
    "avg_session_duration_seconds",
)
FEATURE_COLUMNS = tuple(f"log_{name}" for name in CLUSTER_METRICS)

# Stop once another iteration would reassign at most this fraction of the users.
CONVERGENCE_THRESHOLD = 0.02
MAX_ITERATIONS = 100

Point = tuple[float, ...]


def engagement_segments(outcomes: DataFrame, n_segments: int) -> DataFrame:
    """Assign each user a ``segment``, numbered from 1 in order of increasing activity.

    Users with identical features get the same segment.
    """
    log_exprs = [
        f"log1p(greatest({name}, 0)) AS {feature}"
        for name, feature in zip(CLUSTER_METRICS, FEATURE_COLUMNS)
    ]
    users = cut_lineage(outcomes.selectExpr("user_id", *log_exprs))
    inverse_variances = [
        f"if(min({feature}) < max({feature}), 1 / var_pop({feature}), 0D)"
        for feature in FEATURE_COLUMNS
    ]
    n_users, *weights = users.selectExpr("count(*)", *inverse_variances).first()
    if not n_users:
        return users.selectExpr("user_id", "1 AS segment")
    weights = _round_point(weights)

    ranked = add_row_number(users, [FEATURE_COLUMNS[0], "user_id"], "rank")
    buckets = ranked.groupBy(F.expr(f"(rank - 1) * {n_segments} div {n_users}")).agg(
        _agg_centroid()
    )
    prev_centroids, centroids = None, sorted(
        {_round_point(bucket.mean) for bucket in buckets.collect()}
    )
    for _ in range(MAX_ITERATIONS):
        assigned = users.withColumn(
            "nearest", _find_nearest_centroid(centroids, weights)
        )
        clusters = _collect_cluster_stats(
            assigned, _find_nearest_centroid(prev_centroids or centroids, weights)
        )
        if (
            prev_centroids
            and sum(cluster.moved for cluster in clusters)
            <= CONVERGENCE_THRESHOLD * n_users
        ):
            break
        prev_centroids = [centroids[cluster.centre] for cluster in clusters]
        centroids = [_round_point(cluster.mean) for cluster in clusters]
        if len(clusters) < n_segments and (
            outlier := _find_replacement_centroid(assigned)
        ):
            prev_centroids, centroids = None, [*centroids, outlier]
    else:
        raise RuntimeError(f"the segments did not settle in {MAX_ITERATIONS} passes")

    # Assign by the previous centroids, since the current ones are the means of those clusters.
    segment_ids = F.lit(
        [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    )
    return users.select(
        "user_id",
        segment_ids[_find_nearest_centroid(prev_centroids, weights).centre].alias(
            "segment"
        ),
    )


def _collect_cluster_stats(assigned: DataFrame, prev_nearest: Column) -> list[Row]:
    """Collect each non-empty cluster's ``mean`` and how many users ``moved`` in this iteration."""
    moved_count = F.count_if(F.col("nearest.centre") != prev_nearest.centre).alias(
        "moved"
    )
    return sorted(
        assigned.groupBy("nearest.centre").agg(_agg_centroid(), moved_count).collect()
    )


def _find_replacement_centroid(assigned: DataFrame) -> Point | None:
    """Return the farthest point of any splittable cluster, to reseed an empty cluster."""
    point = F.struct(*FEATURE_COLUMNS)
    clusters = assigned.groupBy("nearest.centre").agg(
        (F.min(point) < F.max(point)).alias("varies"),
        F.max(F.struct("nearest.distance", *FEATURE_COLUMNS)).alias("farthest"),
    )
    candidates = [cluster.farthest for cluster in clusters.collect() if cluster.varies]
    return max(candidates)[1:] if candidates else None


def _find_nearest_centroid(centroids: list[Point], weights: Point) -> Column:
    """Return the nearest centroid's squared standardized ``distance`` and index (``centre``)."""
    candidates = []
    for index, centroid in enumerate(centroids):
        terms = (
            f"{w!r}D * pow({feature} - {x!r}D, 2)"
            for feature, x, w in zip(FEATURE_COLUMNS, centroid, weights)
        )
        candidates.append(f"struct({' + '.join(terms)} AS distance, {index} AS centre)")
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _agg_centroid() -> Column:
    return F.array(*map(F.avg, FEATURE_COLUMNS)).alias("mean")


def _round_point(values: list[float]) -> Point:
    """Round to 12 significant digits to remove floating-point noise from summation order."""
    return tuple(float(f"{value:.12g}") for value in values)
