from collections import Counter, defaultdict
from math import log
from random import Random
from zlib import crc32

import numpy as np
import pytest

from tests.comparing import collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_bpe import both, encode_with_reference
from wardscore.llm.batches import lengths_to_offsets
from wardscore.llm.bm25 import InvertedIndex, Postings, Weighting
from wardscore.llm.packing import assemble_sequences, pack_documents
from wardscore.llm.queries import packed_pieces


def get_sequence_lengths(pieces: list, window: int) -> dict[int, int]:
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0 and fit the window."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= window
    return sequence_lengths


def test_index_scores_match_bm25_formula():
    rng = np.random.default_rng(0)
    docs = [
        rng.zipf(1.3, rng.integers(1, 60)).clip(max=500).astype(np.uint16)
        for _ in range(80)
    ]
    lengths = np.array([len(doc) for doc in docs])
    term_counts = [Counter(doc.tolist()) for doc in docs]
    postings = Postings.count(lengths_to_offsets(lengths), np.concatenate(docs))
    index = InvertedIndex(
        postings, Weighting.of_corpus(np.bincount(postings.terms), 80, lengths.sum())
    )

    def compute_bm25(term: int, doc: int) -> float:
        doc_freq = sum(term in counts for counts in term_counts)
        term_freq = term_counts[doc][term]
        idf = log(1 + (80 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * lengths[doc] / lengths.mean()))
        )

    for query_doc in range(5):
        expected = [
            sum(compute_bm25(term, doc) for term in term_counts[query_doc])
            for doc in range(80)
        ]
        assert index.scores(query_doc) == pytest.approx(expected, rel=1e-4)


def test_every_token_is_packed_exactly_once(spark):
    rows = [
        *((doc_id, prose(doc_id, 5 * doc_id)) for doc_id in range(60)),
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "shard")
    pieces = pack_documents(docs, both()[0], window=256, shard_tokens=8000).collect()
    get_sequence_lengths(pieces, 256)
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    expected = [(doc_id, [*encode_with_reference(text), 2]) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *pair) for doc_id, ids in expected for pair in enumerate(ids)
    )


def test_packs_related_documents_together_regardless_of_partitioning(spark):
    topics = [
        "cat dog horse cow sheep goat",
        "red green blue black white pink",
        "piano drum violin guitar horn flute",
    ]
    rows = [
        (doc_id, " ".join(Random(doc_id).choices(topics[doc_id % 3].split(), k=20)))
        for doc_id in range(150)
    ]
    pieces = pack_documents(documents(spark, rows), both()[0], window=128).collect()
    topics_by_sequence = defaultdict(set)
    for piece in pieces:
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 3)
    assert sum(len(topic_ids) > 1 for topic_ids in topics_by_sequence.values()) <= 2
    repartitioned_pieces = pack_documents(
        documents(spark, rows[::-1]).repartition(5), both()[0], window=128
    ).collect()
    assert sorted(repartitioned_pieces) == sorted(pieces)


@pytest.mark.parametrize("id_step", [0, 1])
def test_large_duplicate_group_does_not_skew_shards(spark, id_step):
    rows = [(i * id_step, prose(1)) for i in range(1000)]
    pieces = pack_documents(
        documents(spark, rows), both()[0], window=512, shard_tokens=20_000
    )
    shards = pieces.selectExpr("sequence_id >> 32 AS shard", "length").groupBy("shard")
    sizes = [size for _, size in collect_rows(shards.sum("length"))]
    assert len(sizes) > 3 and max(sizes) < 26_000


def test_sample_data_packs_into_minimal_sequences_with_valid_checksums(
    spark, sample_dir
):
    docs = collect_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    ids_by_doc = {
        doc_id: np.array([*encode_with_reference(text), 2], "<u4")
        for doc_id, text in docs
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    assert all(
        p.ids_crc32
        == crc32(ids_by_doc[p.doc_id][p.start : p.start + p.length].tobytes())
        for p in pieces
    )
    sequence_lengths = get_sequence_lengths(pieces, 4096)
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(sequence_lengths.values()) == total_tokens and len(
        sequence_lengths
    ) == -(-total_tokens // 4096)


def test_assembled_sequences_are_padded(spark):
    pieces = pack_documents(
        documents(spark, [(1, "cat dog"), (2, "cow")]), both()[0], window=8
    )
    [sequence] = assemble_sequences(pieces, window=8, pad_id=9).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *encode_with_reference("cat dog"),
        2,
        *encode_with_reference("cow"),
        2,
        9,
        9,
        9,
    ]
    assert (sequence.n_tokens, sequence.lengths) == (5, [3, 2])


def test_empty_input(spark):
    assert collect_rows(pack_documents(documents(spark, []), both()[0])) == []
