"""Find near-duplicate vectors with an exact range join in the metric space of unit vectors.

A cosine similarity of at least t is a Euclidean distance of at most r = sqrt(2 - 2t). Each vector is assigned to
a home cell of its nearest pivot (as a "resident"), and is replicated to another cell (as a "visitor") only if the
triangle inequality allows a neighbour there. Cells are then split into tiles of bounded size and joined
independently. The choice of pivots affects only performance, never the result.

The residents within r / 2 of a pivot form a separate cell, its core. They are all within r of each other, so
they are linked without pairwise comparison, and the cost of a large cluster of near-duplicates stays linear.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from wardscore.llm.batches import derive_columns, build_list_array
from wardscore.llm.components import Forest, with_components
from wardscore.operators.joins import lookup, aggregate_by_key
from wardscore.sources.scratch import Scratch, materialize

# Double- and single-precision tolerances that stop rounding errors from pruning a valid pair.
_SLACK, _SINGLE_SLACK = 1e-6, 1e-3
_MIN_PIVOTS, _STRIP_ROWS = 16, 128
_CELL_KEYS = ["dimensions", "cell"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    max_pivots: int = 1024,
    block_rows: int = 16_384,
) -> DataFrame:
    """Link rows whose ``embedding`` values have a double-precision cosine similarity of at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether that is its own id). Each task
    compares two blocks of about ``block_rows`` vectors at a time, and only the pivots are sent to every task.

    Vectors that are null, empty, zero or contain a null or non-finite element are never linked, nor are vectors of
    different dimensions. Duplicate rows count as separate vectors. A row with a null id is linked as usual but is
    never marked ``kept``. Other columns are ignored, and empty input produces empty output.
    """
    if not -1 < min_cosine <= 1:
        raise ValueError(f"min_cosine must be above -1 and at most 1, not {min_cosine}")
    all_finite = forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    is_valid = all_finite & exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", when(is_valid, col("embedding")).alias("vector"))
    valid_rows = rows.filter(isnotnull("vector"))

    with Scratch(vectors.sparkSession) as scratch:
        distinct = valid_rows.groupBy("vector").agg(
            F.min("vec_id").alias("first_id"), count("*").alias("copies")
        )
        points = scratch.materialize(
            distinct.withColumn("node", monotonically_increasing_id())
        )
        n_pivots = min(max_pivots, max(_MIN_PIVOTS, points.count() // block_rows))
        pivots = Pivots.choose(points, n_pivots, sqrt(2 - 2 * min_cosine))
        edges = scratch.materialize(
            _range_join(points, pivots, min_cosine, block_rows, scratch)
        )
        neighbour_counts = aggregate_by_key(
            edges, ["node"], F.sum("partners").alias("partners")
        )
        components = lookup(
            with_components(points.drop("vector"), edges),
            neighbour_counts,
            ["node"],
            "left",
        )
        n_links = (col("copies") - 1 + zeroifnull("partners")).alias("n_links")
        assignments = components.join(points.select("node", "vector"), "node").select(
            "vector", n_links, "component_id"
        )
        assignments = materialize(assignments)

    invalid_rows = rows.filter(isnull("vector")).select(
        "vec_id", lit(0).cast("long"), "vec_id"
    )
    result = (
        valid_rows.join(assignments, "vector")
        .select("vec_id", "n_links", "component_id")
        .union(invalid_rows)
    )
    return result.withColumn(
        "kept", coalesce(col("vec_id") == col("component_id"), lit(False))
    )


@dataclass(frozen=True)
class Pivots:
    """Unit vectors that partition the space. Pivot p has core cell 2p and outer cell 2p + 1."""

    units: np.ndarray
    radius: float

    @classmethod
    def choose(cls, points: DataFrame, max_pivots: int, radius: float) -> "Pivots":
        """Sample up to ``max_pivots`` points, far enough apart that a tight cluster is assigned to a single pivot."""
        sample = (
            points.orderBy(xxhash64("vector"))
            .limit(2 * max_pivots)
            .toArrow()["vector"]
            .combine_chunks()
        )
        candidates = max(
            (units for _, units in _unit_vectors_by_dimension(sample)),
            key=len,
            default=np.ones((1, 1)),
        )
        distances = _cosine_to_euclidean(candidates @ candidates.T)
        selected = []
        for index in range(len(candidates)):
            if (
                len(selected) < max_pivots
                and (distances[index, selected] > radius).all()
            ):
                selected.append(index)
        return cls(candidates[selected], radius)

    def place(self, vectors: pa.ListArray) -> list[pa.ListArray]:
        """Return each vector's home cell, followed by the cells that it is replicated to."""
        cosines = np.empty((len(vectors), len(self.units)))
        for rows, units in _unit_vectors_by_dimension(vectors):
            common_dims = min(units.shape[1], self.units.shape[1])
            cosines[rows] = units[:, :common_dims] @ self.units[:, :common_dims].T
        distances = _cosine_to_euclidean(cosines)
        nearest = cosines.argmax(axis=1)
        home_distance = distances.min(axis=1, keepdims=True)
        padded_radius = self.radius + _SLACK
        in_core = home_distance <= self.radius / 2 - _SLACK

        # If x has a neighbour y assigned to pivot q, then d(x, q) <= r + d(y, q) <= r + d(y, home) <= 2r + d(x, home).
        # The segment from x to y also crosses the hyperplane bisecting the two pivots, so that plane is within r of x.
        is_candidate = distances <= home_distance + 2 * padded_radius
        is_candidate &= cosines.max(
            axis=1, keepdims=True
        ) - cosines <= padded_radius * _cosine_to_euclidean(
            self.units[nearest] @ self.units.T
        )

        # Replicate in only one direction between two cells of the same type, using parity to balance the load.
        # Between an outer cell and a core cell, always replicate to the core.
        home = nearest[:, None]
        other = np.arange(len(self.units))
        is_outbound = (home != other) & ((home < other) == ((home + other) % 2 == 0))
        core_mask = (
            is_candidate & (distances <= 1.5 * padded_radius) & (is_outbound | ~in_core)
        )
        outer_mask = is_candidate & is_outbound & ~in_core
        replica_mask = np.stack([core_mask, outer_mask], axis=2).reshape(
            len(vectors), -1
        )

        n_replicas = replica_mask.sum(axis=1)
        cells = np.insert(
            np.nonzero(replica_mask)[1],
            np.cumsum(n_replicas) - n_replicas,
            2 * nearest + ~in_core[:, 0],
        )
        return [build_list_array(n_replicas + 1, cells)]


def _range_join(
    points: DataFrame,
    pivots: Pivots,
    min_cosine: float,
    block_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Return (``node``, ``root``) edges, each with a partial count of the node's neighbours in ``partners``."""
    assigned = scratch.materialize(
        derive_columns(
            points, col("vector"), "cells array<int>", pivots.place, limit=1 << 19
        )
    )
    members = assigned.select(
        "node",
        "copies",
        "vector",
        size("vector").alias("dimensions"),
        posexplode("cells").alias("stop", "cell"),
    )
    is_resident = col("stop") == 0
    is_core = col("cell") % 2 == 0
    cell_stats = members.groupBy(*_CELL_KEYS).agg(
        ceil(count_if(is_resident) / block_rows).alias("resident_blocks"),
        ceil(count_if(~is_resident) / block_rows).alias("visitor_blocks"),
        F.min(when(is_resident, col("node"))).alias("root"),
        F.sum(when(is_resident, col("copies"))).alias("residents"),
    )
    members = lookup(members, scratch.materialize(cell_stats), _CELL_KEYS)
    n_core_neighbours = (col("residents") - col("copies")).alias("partners")
    core_edges = members.filter(is_resident & is_core).select(
        "node", "root", n_core_neighbours
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, min_cosine)

    tiles = _assign_tiles(members).groupBy(*_CELL_KEYS, "low", "high")
    return tiles.applyInArrow(
        join_tile, "node long, root long, partners long"
    ).unionByName(core_edges)


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash each cell's residents, then its visitors, into blocks and replicate each block to the tiles that need it."""
    is_resident = col("stop") == 0
    is_core = col("cell") % 2 == 0
    resident_blocks = col("resident_blocks")
    visitor_blocks = col("visitor_blocks")
    node_hash = xxhash64("node")
    block = when(is_resident, pmod(node_hash, resident_blocks)).otherwise(
        resident_blocks + pmod(node_hash, visitor_blocks)
    )
    first = when(is_resident & is_core, resident_blocks).otherwise(0)
    last = (
        when(is_resident, resident_blocks + visitor_blocks).otherwise(resident_blocks)
        - 1
    )
    paired = members.filter(first <= last).select(
        *_CELL_KEYS,
        "node",
        "copies",
        "vector",
        block.alias("block"),
        explode(sequence(first, last)).alias("other"),
    )
    return paired.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    ).drop("other")


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Join two blocks, or self-join one. Return neighbour counts and a spanning forest instead of all the pairs."""
    nodes, copies, block = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    values, norms = _rescale_vectors(tile["vector"].combine_chunks())
    units_f32 = (values / norms[:, None]).astype(np.float32)
    right_f32 = units_f32[right]
    neighbour_counts = np.zeros(len(nodes), np.int64)
    forest = Forest()

    for start in range(0, len(left), _STRIP_ROWS):
        strip = left[start : start + _STRIP_ROWS]
        offset = start if low == high else 0
        is_candidate = (
            units_f32[strip] @ right_f32[offset:].T >= min_cosine - _SINGLE_SLACK
        )
        if low == high:
            is_candidate[:, : len(strip)] = np.triu(is_candidate[:, : len(strip)], 1)
        a = strip[is_candidate.any(axis=1)]
        b = right[offset:][is_candidate.any(axis=0)]
        if len(a):
            is_match = (
                values[a] @ values[b].T / np.outer(norms[a], norms[b]) >= min_cosine
            )
            if low == high:
                is_match &= a[:, None] < b
            neighbour_counts[a] += is_match @ copies[b]
            neighbour_counts[b] += copies[a] @ is_match
            rows, columns = np.nonzero(is_match)
            forest.add(a[rows], b[columns])

    roots = nodes.copy()
    roots[forest.nodes] = nodes[forest.roots]
    return pa.table(
        {"node": nodes, "root": roots, "partners": neighbour_counts}
    ).filter(neighbour_counts > 0)


def _rescale_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors and their norms, scaled by powers of two to avoid overflow or underflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values, np.linalg.norm(values, axis=1)


def _unit_vectors_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        values, norms = _rescale_vectors(vectors.take(rows))
        yield rows, values / norms[:, None]


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
