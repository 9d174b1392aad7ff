"""Pack related documents into fixed-length training sequences.

As in Staniszewski et al., "Structured Packing in LLM Training Improves Long Context Utilization" (2023), each window
starts with a seed document and is filled with its nearest unused BM25 neighbours. A document that overflows the
window is split, and its remainder seeds the next one, so only the last sequence of a shard needs padding.

Documents are sharded by topic, defined as the term selected by weighted MinHash, which similar documents tend to share.
Terms are token ids, so the statistics sent to every task are bounded by the vocabulary size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardscore.llm.batches import (
    SLICE_BYTES,
    derive_columns,
    lengths_to_offsets,
    pack_binary,
    aggregate_batches,
    unpack_binary,
)
from wardscore.llm.bm25 import InvertedIndex, Postings, Weighting
from wardscore.llm.bpe.codec import Codec
from wardscore.llm.documents import sanitize_text
from wardscore.sources.scratch import materialize

_CHUNK_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
# Each document counts as at least this many tokens when sizing shards, which also bounds the documents per shard.
_MIN_TOKEN_COST = 32


def pack_documents(
    docs: DataFrame,
    codec: Codec,
    window: int = 4096,
    eos_id: int = 2,
    shard_tokens: int = 2_000_000,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split the ids into chunks that fill sequences of ``window`` tokens.

    Returns one row per chunk: ``doc_id``, its ``start`` in the document, its ``length``, the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian uint32.
    Every token belongs to exactly one chunk. A task holds one shard of about ``shard_tokens`` tokens at a time,
    regardless of topic skew.

    A null or empty text yields only the EOS token. Duplicate rows and rows with a null id are packed like any other,
    and ties are broken by smallest id. Other columns are ignored, and empty input gives empty output.
    """
    vocabulary_size = max(codec.vocabulary_size, eos_id + 1)
    serializer = _TokenSerializer(np.min_scalar_type(vocabulary_size), vocabulary_size)

    def tokenize(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        ids_with_eos = np.insert(
            ids.flatten().to_numpy().astype(serializer.dtype), offsets[1:], eos_id
        )
        return [pack_binary(offsets + np.arange(len(offsets)), ids_with_eos)]

    tokenized = derive_columns(
        docs.select("doc_id", "text"),
        sanitize_text(),
        "ids binary",
        tokenize,
        ["text"],
        2 * SLICE_BYTES,
    )
    tokenized = materialize(
        tokenized.withColumn("row_no", monotonically_increasing_id())
    )
    weighting = _compute_corpus_weighting(tokenized, serializer, eos_id)

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        postings = serializer.postings(shard["ids"].combine_chunks())
        order = order_by_retrieval(
            InvertedIndex(postings, weighting), postings.lengths, window
        )
        return _split_into_chunks(
            shard.take(order), serializer, window, first_sequence=key[0].as_py() << 32
        )

    shards = _assign_shards(tokenized, serializer, weighting, shard_tokens).groupBy(
        "shard"
    )
    return shards.applyInArrow(
        pack_shard,
        StructType([tokenized.schema["doc_id"], *StructType.fromDDL(_CHUNK_SCHEMA)]),
    )


def assemble_sequences(
    chunks: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids`` padded to ``window``, ``n_tokens`` and the chunk ``lengths``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        sorted_chunks.ids, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return chunks.groupBy("sequence_id").agg(
        rpad(concatenated_ids, 4 * window, lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        F.sum("length").alias("n_tokens"),
        sorted_chunks["length"].alias("lengths"),
    )


def order_by_retrieval(
    index: InvertedIndex, lengths: np.ndarray, window: int
) -> list[int]:
    """Return a shard's document indices in packing order, filling each window with its seed's top BM25 matches."""
    order = []
    unused = np.ones(len(lengths), bool)
    window_offset = 0
    scores = np.zeros(len(lengths))
    while len(order) < len(lengths):
        best_idx = int(scores.argmax())
        order.append(best_idx)
        unused[best_idx], scores[best_idx] = False, -np.inf
        is_seed = window_offset == 0 or window_offset + lengths[best_idx] > window
        window_offset = (window_offset + lengths[best_idx]) % window
        if is_seed:
            scores = np.where(unused, index.scores(best_idx), -np.inf)
    return order


@dataclass(frozen=True)
class _TokenSerializer:
    """Binary format for storing and shuffling token ids, using the narrowest dtype that fits the vocabulary."""

    dtype: np.dtype
    vocabulary_size: int

    def postings(self, documents: pa.Array) -> Postings:
        return Postings.count(*unpack_binary(documents, self.dtype))

    def totals_by_term(self, partial_sums: DataFrame) -> np.ndarray:
        """Sum each value column by ``term`` and return one dense, vocabulary-sized row per column."""
        value_cols = partial_sums.columns[1:]
        summed = (
            partial_sums.groupBy("term")
            .agg(*(F.sum(name).alias(name) for name in value_cols))
            .toArrow()
        )
        totals = np.zeros((len(value_cols), self.vocabulary_size), np.int64)
        totals[:, summed["term"].to_numpy()] = [
            summed[name].to_numpy() for name in value_cols
        ]
        return totals


def _compute_corpus_weighting(
    tokenized: DataFrame, serializer: _TokenSerializer, eos_id: int
) -> Weighting:
    def count_frequencies(documents: pa.Array) -> list[np.ndarray]:
        postings = serializer.postings(documents)
        doc_freqs = np.bincount(postings.terms)
        term_counts = np.bincount(postings.terms, postings.counts)
        terms = np.flatnonzero(doc_freqs)
        return [terms, doc_freqs[terms], term_counts[terms].astype(np.int64)]

    partial_sums = aggregate_batches(
        tokenized, col("ids"), "term long, holders long, uses long", count_frequencies
    )
    doc_freqs, term_counts = serializer.totals_by_term(partial_sums)
    return Weighting.of_corpus(
        doc_freqs, n_documents=doc_freqs[eos_id], n_tokens=term_counts.sum()
    )


def _assign_shards(
    tokenized: DataFrame,
    serializer: _TokenSerializer,
    weighting: Weighting,
    shard_tokens: int,
) -> DataFrame:
    """Range-partition documents into equal shards by topic, hashing each to a position within its topic's range."""
    term_noise = (
        np.random.default_rng(0)
        .exponential(size=serializer.vocabulary_size)
        .astype(np.float32)
    )

    def assign_topics(postings: Postings) -> np.ndarray:
        scores = weighting.weights(postings) / term_noise[postings.terms]
        max_indices = np.flatnonzero(
            scores
            == np.maximum.reduceat(scores, postings.starts[:-1])[postings.documents]
        )
        return postings.terms[
            max_indices[np.searchsorted(max_indices, postings.starts[:-1])]
        ]

    def sum_topic_sizes(documents: pa.Array) -> list[np.ndarray]:
        postings = serializer.postings(documents)
        costs = np.bincount(
            assign_topics(postings), np.maximum(postings.lengths, _MIN_TOKEN_COST)
        ).astype(np.int64)
        return [np.flatnonzero(costs), costs[costs > 0]]

    [sizes] = serializer.totals_by_term(
        aggregate_batches(
            tokenized, col("ids"), "term long, size long", sum_topic_sizes
        )
    )
    n_shards = int(sizes.sum()) // shard_tokens + 1
    bounds = lengths_to_offsets(sizes) * (n_shards / max(sizes.sum(), 1))

    def get_topic_ranges(documents: pa.Array) -> list[np.ndarray]:
        topics = assign_topics(serializer.postings(documents))
        return [bounds[topics], np.diff(bounds)[topics]]

    # Hashing ids makes shards independent of input partitioning, but only row numbers can spread duplicate rows.
    ids_are_unique = (
        tokenized.groupBy("doc_id").count().filter(col("count") > 1).isEmpty()
    )
    salt = pmod(xxhash64("doc_id" if ids_are_unique else "row_no"), lit(2**40)) / 2**40
    with_ranges = derive_columns(
        tokenized, col("ids"), "topic_start double, topic_span double", get_topic_ranges
    )
    return with_ranges.select(
        "doc_id",
        "ids",
        floor(col("topic_start") + salt * col("topic_span")).alias("shard"),
    )


def _split_into_chunks(
    documents: pa.Table, serializer: _TokenSerializer, window: int, first_sequence: int
) -> pa.Table:
    """Concatenate the documents' token ids and split them at document and window boundaries."""
    offsets, ids = unpack_binary(documents["ids"].combine_chunks(), serializer.dtype)
    boundaries = np.union1d(offsets, np.arange(0, offsets[-1], window))
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    return pa.table(
        {
            "doc_id": documents["doc_id"].take(doc_indices),
            "start": starts - offsets[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(offsets)[doc_indices],
            "sequence_id": first_sequence + starts // window,
            "offset": starts % window,
            "ids": pack_binary(boundaries, ids.astype("<u4")).cast(pa.binary()),
        }
    )
