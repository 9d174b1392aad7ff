"""Tests for toxicity scoring. All insults in this file, including obfuscated ones, are synthetic test data."""

from collections import Counter
from itertools import combinations
from math import sqrt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from wardscore.llm.queries import toxicity_scores
from wardscore.llm.toxicity.classifier import score_toxicity, train_toxicity
from wardscore.llm.toxicity.kernel import SubsequenceKernel
from wardscore.llm.toxicity.words import Words, find_top_words

INSULTS = ["idiot", "stupid", "worthless", "disgusting", "pathetic"]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    insults = [INSULTS[doc_id % 5] if doc_id % 4 == 0 else "" for doc_id in range(600)]
    rows = [
        (doc_id, f"{prose(doc_id, 5)} {insult} {prose(-doc_id, 3)}")
        for doc_id, insult in enumerate(insults)
    ]
    label_rows = [
        *((doc_id, int(bool(insult))) for doc_id, insult in enumerate(insults)),
        (None, 1),
        (1, None),
        (0, 0),
    ]
    return train_toxicity(
        documents(spark, [*rows, *make_edge_case_rows()]),
        labels(spark, [*label_rows, (900, 1), (901, 0)]),
    )


def test_kernel_matches_brute_force():
    kernel = SubsequenceKernel()

    def extract_features(word: str) -> Counter:
        padded = f"^{word}$".ljust(kernel.order, "$")
        weights = Counter()
        for indices in combinations(range(len(padded)), kernel.order):
            if (gaps := indices[-1] - indices[0] + 1 - kernel.order) <= kernel.max_gaps:
                weights["".join(padded[i] for i in indices)] += kernel.decay**gaps
        return weights

    def dot_product(a: str, b: str) -> float:
        return sum(
            weight * extract_features(b)[subsequence]
            for subsequence, weight in extract_features(a).items()
        )

    words = ["idiot", "idxiot", "idiiot", "a", "banana", "müßig", "aaaaaaa"]
    expected = [
        [dot_product(a, b) / sqrt(dot_product(a, a) * dot_product(b, b)) for b in words]
        for a in words
    ]
    assert np.allclose(
        kernel.gram(pa.array(words), pa.array(words)), expected, atol=1e-5
    )


def test_merges_spaced_letters_within_document_only():
    words = Words.of(pa.array(["So C.A.T d o g", "x y", "z", ""]))
    occurrences = sorted(
        zip(words.owners.tolist(), words.distinct.take(words.numbers).to_pylist())
    )
    assert [occurrence for occurrence in occurrences if len(occurrence[1]) > 1] == [
        (0, "cat"),
        (0, "dog"),
        (0, "so"),
    ]


def test_flags_obfuscated_insults_in_long_texts_without_false_positives(spark, model):
    obfuscated = [
        "IDIOT!",
        "i.d.i.o.t",
        "s t u p i d",
        "stuupid",
        "idxiot",
        "worthhless",
        "disgust1ng",
        "pa-theetic",
    ]
    obfuscated += ["stu pid", "idiiiiot"]
    toxic_texts = [
        f"{prose(i + 1000, 2000)} {insult} {prose(i)}"
        for i, insult in enumerate(obfuscated)
    ]
    texts = [*toxic_texts, *(prose(seed, 200) for seed in range(2000, 2050))]
    scores = dict(
        collect_rows(
            score_toxicity(documents(spark, enumerate(texts)), model), "doc_id", "score"
        )
    )
    assert [doc_id for doc_id in sorted(scores) if scores[doc_id] >= 0.5] == list(
        range(len(toxic_texts))
    )


def test_repeated_top_word_counts_as_runner_up():
    texts = pa.array(["to three to three", "three four", "three", ""])
    top_words = find_top_words(
        texts, lambda words: np.array([len(word) for word in words.to_pylist()], float)
    )
    assert top_words.words.to_pylist() == ["three", "three", "three", None]
    assert top_words.runners_up.tolist() == [5, 4, -np.inf, -np.inf]


def test_ambiguous_word_is_flagged_only_when_repeated(spark):
    labelled_suffixes = [
        ("idiot", 1),
        ("donkey. You donkey. Such a donkey", 1),
        ("", 0),
        ("", 0),
    ] * 150 + [("donkey", 0)] * 8
    docs_df = documents(
        spark,
        [
            (doc_id, f"{prose(doc_id, 8)} {suffix}")
            for doc_id, (suffix, _) in enumerate(labelled_suffixes)
        ],
    )
    model = train_toxicity(
        docs_df,
        labels(
            spark,
            [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(labelled_suffixes)],
        ),
    )
    long_text = prose(1000, 5000)
    texts = [f"{long_text} donkey", f"donkey {long_text} donkey", f"{long_text} idiot"]
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    assert_rows(
        scored_df.select("doc_id", col("score") >= 0.5),
        [(0, False), (1, True), (2, True)],
    )


def test_scoring_handles_edge_case_rows(spark, model):
    scored_rows = score_toxicity(
        with_conflicting_columns(documents(spark, make_edge_case_rows()), "score"),
        model,
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= row.score < 0.5 for row in scored_rows
    )
    assert {
        (row.score, row.worst_word)
        for row in scored_rows
        if row.doc_id in (900, 901, 902)
    } == {(0.0, None)}
    assert collect_rows(score_toxicity(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    "known, is_toxic", [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_training_handles_empty_or_single_class_labels(spark, known, is_toxic):
    docs_df = documents(spark, [(1, "idiot")])
    scored_df = score_toxicity(docs_df, train_toxicity(docs_df, labels(spark, known)))
    assert (scored_df.first().score >= 0.5) == is_toxic


def test_held_out_precision_and_recall_exceed_90_percent(spark, large_dir):
    scored_df = toxicity_scores(spark, large_dir).where("held_out")
    results_pdf = scored_df.join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    ).toPandas()
    assert results_pdf.toxic[results_pdf.predicted == 1].mean() > 0.9
    assert results_pdf.predicted[results_pdf.toxic == 1].mean() > 0.9


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    flipped_label = when(
        crc32(col("doc_id").cast("string")) % 5 == 0, 1 - col("toxic")
    ).otherwise(col("toxic"))
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.read.parquet(f"{sample_dir}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows(
        toxicity_scores(spark, str(tmp_path)),
        collect_rows(toxicity_scores(spark, sample_dir)),
    )
