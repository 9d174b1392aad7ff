"""K-means clustering of hospitals into peer groups with similar score profiles.

Centroids are initialized from equal-frequency bins of the overall score instead of random points, which k-means
in ``pyspark.ml`` does not support. The clusters are therefore reproducible and never fit worse than those bins.
Each iteration is a single aggregation that returns a few statistics per cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    desc,
    expr,
    lit,
    sqrt,
)

from wardscore.operators.ordering import add_surrogate_key
from wardscore.schemas import DOUBLE, INT, LONG, SCORES, TARGET, schema_of
from wardscore.sources.tables import create_local_dataframe

# A hospital within this many score points of a centroid is treated as identical to it.
_DISTANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Segmentation:
    """The result of a k-means segmentation.

    ``hospitals`` holds the complete rows with their ``segment`` and ``distance`` from its mean, and ``segments`` has
    one row per segment. ``settled_share`` is the fraction of hospitals assigned to their nearest segment mean after
    ``passes`` iterations.
    """

    hospitals: DataFrame
    segments: DataFrame
    passes: int = 0
    settled_share: float = 1.0


class SegmentationConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the iteration limit."""


@dataclass(frozen=True, eq=False)
class _Clusters:
    """The centroids, sizes and means of one iteration's non-empty clusters, and the number of reassigned hospitals."""

    centres: np.ndarray
    sizes: list[int]
    means: np.ndarray
    moved: int


def segment_hospitals(
    scores: DataFrame,
    k: int = 4,
    columns: Sequence[str] = SCORES,
    unsettled_share: float = 0.01,
    max_passes: int = 100,
) -> Segmentation:
    """Run k-means until the fraction of hospitals that would be reassigned is at most ``unsettled_share``.

    Raises ``SegmentationConvergenceError`` if it does not converge within ``max_passes`` iterations.
    """
    spark = scores.sparkSession
    df = scores.dropna(subset=list(columns))
    schema = schema_of(segment=INT, hospitals=LONG, **dict.fromkeys(columns, DOUBLE))
    count = df.count()
    if count == 0:
        null_columns = {
            "segment": lit(None).cast(INT),
            "distance": lit(None).cast(DOUBLE),
        }
        return Segmentation(
            df.withColumns(null_columns), create_local_dataframe(spark, [], schema)
        )

    initial_centroids = _init_centroids(df, columns, count, k)
    clusters = _assign_clusters(
        df, columns, initial_centroids, previous=initial_centroids
    )
    for iteration in range(1, max_passes + 1):
        centroids = (
            clusters.means
            if len(clusters.sizes) == k
            else _add_furthest_centroid(df, columns, clusters.means)
        )
        updated = _assign_clusters(df, columns, centroids, previous=clusters.centres)
        if updated.moved <= unsettled_share * count and len(centroids) == len(
            clusters.sizes
        ):
            break
        clusters = updated
    else:
        raise SegmentationConvergenceError(
            f"{clusters.moved} of {count} hospitals still moved in pass {max_passes}"
        )

    hospitals = _with_segment(df, columns, clusters.centres, clusters.means)
    summary = [
        (segment, size, *clusters.means[segment])
        for segment, size in enumerate(clusters.sizes)
    ]
    return Segmentation(
        hospitals,
        create_local_dataframe(spark, summary, schema),
        iteration,
        1 - updated.moved / count,
    )


def _init_centroids(
    df: DataFrame, columns: Sequence[str], count: int, k: int
) -> np.ndarray:
    """Return the means of ``k`` equal-frequency bins by ascending overall score. Earlier bins get any extra rows."""
    profiles = df.select("hospital_id", *dict.fromkeys([TARGET, *columns]))
    bin_edges = (bin_id * (count // k) + min(bin_id, count % k) for bin_id in range(k))
    bin_id = sum((col("place") > edge).cast(INT) for edge in bin_edges).alias("band")
    means = (
        add_surrogate_key(profiles, "place", [TARGET, "hospital_id"])
        .groupBy(bin_id)
        .avg(*columns)
    )
    return np.array(sorted(means.collect()))[:, 1:]


def _assign_clusters(
    df: DataFrame, columns: Sequence[str], centroids: np.ndarray, previous: np.ndarray
) -> _Clusters:
    assigned = df.select(
        *columns,
        _nearest_centroid_index(columns, centroids).alias("now"),
        _nearest_centroid_index(columns, previous).alias("before"),
    )
    stats_df = assigned.groupBy("now").agg(
        F.count("*"), count_if(col("now") != col("before")), *map(avg, columns)
    )
    stats = np.array(sorted(stats_df.collect()))
    cluster_ids, sizes, reassigned_counts = stats[:, :3].astype(int).T
    return _Clusters(
        centroids[cluster_ids],
        sizes.tolist(),
        stats[:, 3:],
        int(reassigned_counts.sum()),
    )


def _add_furthest_centroid(
    df: DataFrame, columns: Sequence[str], centroids: np.ndarray
) -> np.ndarray:
    """Add a centroid at the hospital furthest from its nearest centroid, unless all are within tolerance."""
    distances = _with_segment(df, columns, centroids, centroids).select(
        "distance", *columns
    )
    distance, *profile = distances.orderBy(desc("distance"), *columns).first()
    return (
        np.vstack([centroids, profile]) if distance > _DISTANCE_TOLERANCE else centroids
    )


def _with_segment(
    df: DataFrame, columns: Sequence[str], centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Add the nearest centroid's index as ``segment``, and the Euclidean ``distance`` from that segment's mean."""
    distance = sqrt(_squared_distances(columns, means)[col("segment")])
    return df.withColumn(
        "segment", _nearest_centroid_index(columns, centroids)
    ).withColumn("distance", distance)


def _nearest_centroid_index(columns: Sequence[str], centroids: np.ndarray) -> Column:
    distances = _squared_distances(columns, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast(INT)


def _squared_distances(columns: Sequence[str], centroids: np.ndarray) -> Column:
    sums = (
        " + ".join(f"pow(`{name}` - {x!r}D, 2)" for name, x in zip(columns, row))
        for row in centroids.tolist()
    )
    return array(*map(expr, sums))
