"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and a path of n edges converges in about log2(n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from wardscore.operators.joins import lookup_first, hint_shuffle_join
from wardscore.sources.scratch import Scratch


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots have no output row."""
    oriented_edges = df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    scratch = Scratch(df.sparkSession)
    edges = scratch.materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        previous_scratch = scratch
        scratch = Scratch(df.sparkSession)
        edges = scratch.materialize(_small_star(_large_star(edges)))
        previous_scratch.remove()
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _with_smallest_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    neighbours = edges.select(
        col("high").alias(endpoint_col), col("low").alias("smallest")
    )
    return lookup_first(
        hint_shuffle_join(edges), neighbours, [endpoint_col], "smallest"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    return _with_smallest_neighbour(edges, "low").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    new_edges = _with_smallest_neighbour(edges, "high").select(
        new_high.alias("high"), col("smallest").alias("low")
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or(col("end") == "high").alias("is_leaf")
    )
    return degrees.filter(col("is_leaf") & (col("degree") > 1)).isEmpty()
