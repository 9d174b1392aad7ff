import re

import numpy as np
import pytest
import xxhash

from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_embeddings import brute_force_components
from tests.test_scale import get_query_plan
from wardscore.llm.components import Forest
from wardscore.llm.hamming import find_hamming_edges
from wardscore.llm.queries import simhash_groups
from wardscore.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from wardscore.sources.scratch import Scratch


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_groups_match_brute_force(spark, tmp_path):
    original = prose(1, 900)
    variants = [
        original.replace(word, "changed", 1) for word in original.split()[:150:3]
    ]
    texts = [
        *variants,
        original.upper(),
        "one",
        "one two",
        "ÄB c d",
        "äb c d",
        *map(prose, range(2, 30)),
    ]
    rows = sorted(
        [*enumerate(texts), *make_edge_case_rows()],
        key=lambda row: (row[0] is None, row[0]),
    )
    with_conflicting_columns(
        documents(spark, rows), "node", "fingerprint"
    ).write.parquet(f"{tmp_path}/documents.parquet")

    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    roots = brute_force_components(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    )
    assert len(set(roots[:51])) < len(set(fingerprints[:51]))
    expected = [
        (row[0], f"{value:016x}", rows[root][0])
        for row, value, root in zip(rows, fingerprints, roots)
    ]
    assert_rows(simhash_groups(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "max_distance, bucket_size", [(3, 256), (3, 4), (4, 16), (1, 256)]
)
def test_skewed_buckets_preserve_connected_components(spark, max_distance, bucket_size):
    rng = np.random.default_rng(max_distance)
    centres = rng.integers(-(2**63), 2**63, 60)
    flip_masks = np.bitwise_or.reduce(
        1 << rng.integers(0, 64, (900, 3)) * (rng.random((900, 3)) < 0.8), axis=1
    )
    fingerprints = [
        centres.repeat(15) ^ flip_masks,
        centres[0] ^ rng.integers(0, 2**18, 300),
    ]
    fingerprints.append(
        centres[1] ^ (rng.integers(0, 2**18, 300) << 46) ^ (flip_masks[:300] & 7)
    )
    fingerprints = np.unique(np.concatenate(fingerprints))
    nodes_df = spark.createDataFrame(
        [(value,) for value in fingerprints.tolist()], "node long"
    )
    with Scratch(spark) as scratch:
        forest = Forest().add(
            *np.array(
                collect_rows(
                    find_hamming_edges(nodes_df, max_distance, scratch, bucket_size)
                )
            ).T
        )
    roots = fingerprints[
        brute_force_components(
            np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
            <= max_distance
        )
    ]
    assert dict(zip(forest.nodes, forest.roots)) == {
        node: root for node, root in zip(fingerprints, roots) if node != root
    }


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [(3, prose(1)), (2, prose(1)), (None, prose(1)), *make_edge_case_rows()]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "row", "row_key", "_place"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(2,), (900,), (903,), (904,), (905,), (910,), (911,), (911,), (None,)],
    )


def test_deduplication_shuffles_text_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Expect one exchange for the document text and one for the keys of the retained rows.
    assert (
        get_query_plan(drop_near_duplicates(documents(spark, [(1, "a")]))).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_near_duplicate_groups(documents(spark, []))) == []


def test_probes_and_retained_keys_are_not_broadcast(spark):
    with Scratch(spark) as scratch:
        fingerprints_df = scratch.materialize(spark.range(20).toDF("node"))
        assert "Broadcast" not in get_query_plan(
            find_hamming_edges(fingerprints_df, 3, scratch)
        )
    deduplicated_df = drop_near_duplicates(
        documents(spark, [(1, prose(1)), (2, prose(1)), (3, prose(3))])
    )
    assert_rows(deduplicated_df, [(1, prose(1)), (3, prose(3))])
    assert "Broadcast" not in get_query_plan(deduplicated_df)


def test_group_tables_are_not_broadcast(spark, written_plans):
    groups_df = find_near_duplicate_groups(
        documents(spark, [(1, prose(1)), (2, prose(1)), (3, prose(3))])
    )
    assert_rows(groups_df.select("doc_id", "component_id"), [(1, 1), (2, 1), (3, 3)])
    assert written_plans
    assert "Broadcast" not in "".join([*written_plans, get_query_plan(groups_df)])
