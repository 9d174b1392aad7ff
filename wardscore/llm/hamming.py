"""Link 64-bit fingerprints within a small Hamming distance using multi-index hashing.

The method is from Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (CVPR 2012). Two
fingerprints within d bits are within d // 2 bits in one of their two halves. Each half has a hash table; a query
probes every value in the Hamming ball around its half, then checks the full distance to each candidate.

Near-duplicates skew the data towards a few buckets. An oversized bucket is not scanned. Its members and the
queries that probed it are recursively reindexed on the free bits (those not in its key) until every bucket is small.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    call_function,
    col,
    collect_list,
    explode,
    inline,
    lit,
    struct,
)

from wardscore.llm.components import EDGE_SCHEMA, Forest
from wardscore.operators.joins import lookup, hint_shuffle_join
from wardscore.sources.scratch import Scratch

_BUCKET_KEYS = ["free_from", "key"]


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, scratch: Scratch, bucket_size: int = 256
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have distinct ``node`` values. The result depends on tables in ``scratch``. A bucket with
    eight free bits has at most 256 members, so the default ``bucket_size`` never needs more than three levels.
    """
    if bucket_size < 2:
        raise ValueError("A bucket must hold at least two fingerprints")

    def is_neighbour(member: Column) -> Column:
        return _hamming_distance(member, col("node")).between(1, max_distance)

    # A query is a fingerprint searching an oversized bucket; its probe has the bit flips that led to that bucket.
    queries = fingerprints.select(
        "node", col("node").alias("probe"), lit(0).alias("free_from")
    )
    is_small = F.size("members") <= bucket_size
    match_dfs = []
    for width in (32, 16, 8, 4, 2, 1):
        segments = _split_free_bits(queries, width)
        buckets = scratch.materialize(_build_buckets(segments, width, bucket_size + 1))
        probes = _generate_probes(segments, width, max_distance)
        candidates = lookup(
            hint_shuffle_join(probes), buckets.filter(is_small), _BUCKET_KEYS
        )
        match_dfs.append(
            candidates.select("node", F.filter("members", is_neighbour).alias("near"))
        )
        oversized = buckets.filter(~is_small)
        if oversized.isEmpty():
            break
        queries = scratch.materialize(
            lookup(probes, scratch.materialize(oversized), _BUCKET_KEYS, "left_semi")
        )
    return (
        reduce(DataFrame.union, match_dfs)
        .filter(F.size("near") > 0)
        .mapInArrow(_build_spanning_edges, EDGE_SCHEMA)
    )


def _split_free_bits(queries: DataFrame, width: int) -> DataFrame:
    """Emit two rows per query, each using one half of the free bits as the segment and leaving the other free."""
    lower = col("free_from")
    upper = col("free_from") + width
    splits = (
        struct(a.alias("segment_from"), b.alias("free_from"))
        for a, b in ((lower, upper), (upper, lower))
    )
    return queries.select("node", "probe", inline(array(*splits)))


def _build_buckets(segments: DataFrame, width: int, max_members: int) -> DataFrame:
    """Build the hash buckets, collecting at most ``max_members`` each, which is enough to detect oversized ones."""
    members = segments.filter(col("probe") == col("node")).withColumn(
        "key", _key(col("node"), width)
    )
    row_number = F.row_number().over(Window.partitionBy(*_BUCKET_KEYS).orderBy("node"))
    capped_members = members.withColumn("place", row_number).filter(
        col("place") <= max_members
    )
    return capped_members.groupBy(*_BUCKET_KEYS).agg(
        collect_list("node").alias("members")
    )


def _generate_probes(segments: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Emit one row for each value in the Hamming ball around a query's segment."""
    flipped_bits = (
        bits
        for size in range(max_distance // 2 + 1)
        for bits in combinations(range(width), size)
    )
    flip_masks = lit(
        np.array([sum(1 << bit for bit in bits) for bits in flipped_bits], np.int64)
    )
    node, probe = col("node"), col("probe")
    next_probe = probe.bitwiseXOR(_shift_left(col("flips"), "segment_from"))
    # Members of the same bucket only probe values up to their own, to avoid finding each pair twice.
    should_probe = ((probe != node) | (next_probe <= node)) & (
        _hamming_distance(next_probe, node) <= max_distance
    )
    exploded = segments.withColumn("flips", explode(flip_masks)).filter(should_probe)
    return exploded.select(
        "node",
        next_probe.alias("probe"),
        "free_from",
        _key(next_probe, width).alias("key"),
    )


def _build_spanning_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = np.repeat(
            batch["node"].to_numpy(), batch["near"].value_lengths().to_numpy()
        )
        yield Forest().add(nodes, batch["near"].flatten().to_numpy()).to_arrow()


def _key(bits: Column, width: int) -> Column:
    return bits.bitwiseAND(
        bitwise_not(_shift_left(lit(2**width - 1).cast("long"), "free_from"))
    )


def _shift_left(bits: Column, shift_column: str) -> Column:
    return call_function("shiftleft", bits, col(shift_column))


def _hamming_distance(a: Column, b: Column) -> Column:
    return bit_count(a.bitwiseXOR(b))
