"""Exact geospatial k-nearest-neighbour search without a cross join.

Adjacent points on a Z-order curve give an upper bound on each point's k-th nearest distance. That radius is then
searched in a grid with cells of comparable width, so dense and sparse regions cost about the same.

If nearly all adjacent points share the query point's owner, they give no bound. The radius then comes from a few
points in each successively larger enclosing quadtree cell, and the search skips same-owner points before pairing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    atan2,
    call_function,
    coalesce,
    col,
    collect_list,
    conv,
    cos,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    log2,
    radians,
    row_number,
    sequence,
    sin,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from wardscore.operators.joins import semi_join, lookup, aggregate_by_key
from wardscore.sources.scratch import materialize

EARTH_RADIUS_KM = 6371

_AXES = ("x", "y", "z")
_CELL = ["level", *_AXES]
_SQUARE = ["doublings", "square"]
_Z_ORDER_BITS = 26
# On the unit sphere: a radius that covers every point, and a tolerance for rounding errors.
_EVERYWHERE, _SLACK = 2.0, 1e-9


def find_nearest_neighbours(
    points: DataFrame, key: str, owner_col: str, k: int
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours as ``row_no``, ``neighbour_id`` and great-circle ``distance_km``.

    Points must have a unique ``key``, a ``latitude`` and a ``longitude``. Pairs with the same non-null ``owner_col``
    are excluded. Distances are ranked at 0.1 mm precision, and ties go to the smaller key.
    """
    point = col("point")
    other = col("other")
    pairs = find_candidate_pairs(points, key, owner_col, k)
    within_radius = pairs.filter(
        (point.family != other.family) & (_chord_length(point, other) <= col("radius"))
    )
    distance = (
        2
        * EARTH_RADIUS_KM
        * atan2(_chord_length(point, other), _chord_length(point, other, sign=1))
    )
    neighbours = within_radius.select(
        point.id.alias(key),
        other.id.alias("neighbour_id"),
        distance.alias("distance_km"),
    )
    row_no = row_number().over(
        Window.partitionBy(key).orderBy(F.round("distance_km", 7), "neighbour_id")
    )
    return neighbours.select(
        key, row_no.alias("row_no"), "neighbour_id", "distance_km"
    ).filter(col("row_no") <= k)


def find_candidate_pairs(
    points: DataFrame, key: str, owner_col: str, k: int
) -> DataFrame:
    """Pair each ``point`` with every candidate (``other``) in the grid cells that overlap its search ``radius``."""
    lat = radians("latitude")
    lon = radians("longitude")
    position = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    owner_group = struct(
        owner_col, when(isnull(owner_col), col(key)).alias("alone")
    ).alias("family")
    point = struct(
        col(key).alias("id"),
        owner_group,
        *(value.alias(axis) for axis, value in zip(_AXES, position))
    )
    query_points = materialize(
        _with_radius(points.select(point.alias("point"), _z_order_index()), k)
    )

    candidates = _prune_colocated_points(query_points, k)
    unbounded_points = query_points.filter(isnull("radius"))
    query_cells, candidate_cells = _assign_grid_cells(
        query_points.filter(isnotnull("radius")), candidates, radii_per_cell=2
    )
    pairs = query_cells.join(candidate_cells, _CELL).select("point", "radius", "other")
    if unbounded_points.isEmpty():
        return pairs

    # Matches for points with no initial bound need an extra shuffle, so a finer grid is worth the cost.
    query_cells, candidate_cells = _assign_grid_cells(
        materialize(_with_wider_radius(unbounded_points, query_points, k)),
        candidates,
        radii_per_cell=1,
    )
    candidate_cells = materialize(
        semi_join(candidate_cells, query_cells, _CELL).withColumn(
            "family", col("other.family")
        )
    )
    other_owner_cells = query_cells.join(
        aggregate_by_key(candidate_cells, [*_CELL, "family"]), _CELL
    ).filter(col("point.family") != col("family"))
    return pairs.union(
        other_owner_cells.join(candidate_cells, [*_CELL, "family"]).select(
            *pairs.columns
        )
    )


def _assign_grid_cells(
    query_points: DataFrame, candidates: DataFrame, radii_per_cell: int
) -> tuple[DataFrame, DataFrame]:
    """Assign query points to every cell their radius overlaps, and candidates to one cell per grid level in use."""
    # Cells at level n are 2 ** -n wide, and there are at most about thirty levels.
    point = col("point")
    other = col("other")
    radius = col("radius")
    query_cells = query_points.select(
        point, radius, floor(-log2(radii_per_cell * radius)).alias("level")
    )
    levels = [row.level for row in query_cells.select("level").distinct().collect()]
    candidate_cells = candidates.withColumn(
        "level", explode(lit(levels).cast("array<long>"))
    )
    for axis in _AXES:
        cell_range = sequence(
            _cell_index(point[axis] - radius), _cell_index(point[axis] + radius)
        )
        query_cells = query_cells.withColumn(axis, explode(cell_range))
    return query_cells, candidate_cells.withColumns(
        {axis: _cell_index(other[axis]) for axis in _AXES}
    )


def _with_radius(points: DataFrame, k: int) -> DataFrame:
    """Add a ``radius`` containing k neighbours, or null if the Z-order window has too few points of other owners."""
    point = col("point")
    partitioned = points.repartitionByRange("curve", xxhash64(point.id)).withColumn(
        "range", spark_partition_id()
    )
    curve_window = (
        Window.partitionBy("range")
        .orderBy("curve", xxhash64(point.id))
        .rowsBetween(-3 * k, 3 * k)
    )
    with_adjacent = materialize(partitioned).select(
        point, "curve", collect_list(point).over(curve_window).alias("beside")
    )
    return with_adjacent.select(
        point, "curve", _kth_distance(col("beside"), k).alias("radius")
    )


def _with_wider_radius(
    unbounded_points: DataFrame, points: DataFrame, k: int
) -> DataFrame:
    """Bound each ``radius`` using an enclosing quadtree cell with k neighbours, falling back to the whole sphere."""

    def assign_quadtree_cells(df: DataFrame) -> DataFrame:
        with_levels = df.select(
            "point",
            "curve",
            explode(sequence(lit(0), lit(_Z_ORDER_BITS))).alias("doublings"),
        )
        return with_levels.withColumn(
            "square", call_function("shiftright", col("curve"), 2 * col("doublings"))
        )

    query_cells = assign_quadtree_cells(unbounded_points)
    candidates = _limit_points_per_owner(
        semi_join(assign_quadtree_cells(points), query_cells, _SQUARE), _SQUARE, k
    )
    candidates_by_cell = materialize(
        candidates.groupBy(*_SQUARE).agg(collect_list("point").alias("members"))
    )
    radius = coalesce(
        F.min(_kth_distance(col("members"), k)), lit(_EVERYWHERE + _SLACK)
    )
    return (
        lookup(query_cells, candidates_by_cell, _SQUARE)
        .groupBy("point")
        .agg(radius.alias("radius"))
    )


def _kth_distance(candidates: Column, k: int) -> Column:
    """Return the k-th smallest distance to a candidate of another owner, plus tolerance; null if fewer than k."""
    point = col("point")
    eligible = F.filter(candidates, lambda other: other.family != point.family)
    return (
        get(
            array_sort(transform(eligible, lambda other: _chord_length(point, other))),
            k - 1,
        )
        + _SLACK
    )


def _prune_colocated_points(points: DataFrame, k: int) -> DataFrame:
    """Keep the first k points per owner and 2k overall at each location; the rest cannot be nearest neighbours."""
    coordinates = [col("point")[axis] for axis in _AXES]
    return _limit_points_per_owner(points.select("point"), coordinates, k).toDF("other")


def _limit_points_per_owner(
    points: DataFrame, group_cols: Sequence[str | Column], k: int
) -> DataFrame:
    """Keep at most 2k points per group. For any owner, k points of other owners remain if the group had that many."""
    for partition_cols, limit in (
        ([*group_cols, "point.family"], k),
        (group_cols, 2 * k),
    ):
        row_no = row_number().over(
            Window.partitionBy(*partition_cols).orderBy("point.id")
        )
        points = (
            points.withColumn("place", row_no)
            .filter(col("place") <= limit)
            .drop("place")
        )
    return points


def _z_order_index() -> Column:
    """Compute the Z-order index (Morton code) by interleaving the bits of latitude and longitude."""
    scaled = [
        floor((col(name) + 180) / 361 * 2**_Z_ORDER_BITS)
        for name in ("latitude", "longitude")
    ]
    # Parsing binary digits as base 4 spreads them to every other bit.
    spread_bits = [conv(F.bin(coordinate), 4, 10).cast("long") for coordinate in scaled]
    return (2 * spread_bits[0] + spread_bits[1]).alias("curve")


def _cell_index(coordinate: Column) -> Column:
    return floor((coordinate + 1) * F.pow(lit(2.0), "level"))


def _chord_length(a: Column, b: Column, sign: int = -1) -> Column:
    """Return the Euclidean norm of ``a - b`` for two unit vectors, or of ``a + b`` when ``sign`` is 1."""
    return sqrt(sum((a[axis] + sign * b[axis]) ** 2 for axis in _AXES))
