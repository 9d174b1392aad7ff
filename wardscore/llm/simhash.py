"""Near-duplicate document detection using SimHash fingerprints of word shingles (Charikar, STOC 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, to_json

from wardscore.llm.batches import derive_columns
from wardscore.llm.components import with_components
from wardscore.llm.documents import wrap_in_struct, row_key, sanitize_text
from wardscore.llm.hamming import find_hamming_edges
from wardscore.operators.joins import lookup, hint_shuffle_join
from wardscore.operators.ordering import first_per_key
from wardscore.sources.scratch import Scratch, materialize

_SEED, _SHINGLES_AT_ONCE = 42, 65_535


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return one row per document with its ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest id in the
    connected component. Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle
    forms a single shingle. A null text, or one with no words, has fingerprint zero and is matched like any other.

    Duplicate rows are preserved. A row with a null id gets its group's id, which is null only if every member's id
    is null. Other columns are ignored, and empty input produces empty output.
    """
    clustered_df = _cluster_by_fingerprint(docs, shingle_words, max_distance)
    return clustered_df.select(
        "row_key.doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Ties on id are broken by row content.
    """
    sort_key = struct(isnull("row_key.doc_id"), "row_key")
    groups = _cluster_by_fingerprint(docs, shingle_words, max_distance).groupBy("root")
    # A string join key reuses the window's partitioning. A struct key would be cast, shuffling the texts again.
    keep_keys_df = materialize(
        groups.agg(F.min(sort_key).row_key.cast("string").alias("key")).select("key")
    )
    keyed_df = wrap_in_struct(docs, row_key().cast("string").alias("key"))
    deduplicated_df = first_per_key(
        keyed_df, ["key"], to_json(col("row").dropFields("text"))
    )
    return deduplicated_df.join(
        hint_shuffle_join(keep_keys_df), "key", "left_semi"
    ).select("row.*")


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash of UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _cluster_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Assign documents to connected components. Exact duplicates share a fingerprint, so only distinct ones are compared."""

    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        return [
            [
                compute_fingerprint(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    keyed_df = docs.select(row_key(), "text")
    fingerprints_df = materialize(
        derive_columns(
            keyed_df, sanitize_text(), "node long", fingerprint_batch, drop=["text"]
        )
    )
    with Scratch(docs.sparkSession) as scratch:
        nodes_df = scratch.materialize(
            fingerprints_df.groupBy("node").agg(
                F.min("row_key.doc_id").alias("first_id")
            )
        )
        components_df = with_components(
            nodes_df, find_hamming_edges(nodes_df, max_distance, scratch)
        )
    return lookup(fingerprints_df, hint_shuffle_join(components_df), ["node"])
