import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from wardscore.llm.label_model import fit_label_model
from wardscore.llm.quality import assess_quality, drop_low_quality
from wardscore.llm.queries import quality_verdicts

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_brute_force(spark):
    rng = Random(0)
    fragments = ["a ", "b ", "a ", "b\n", "\n", "<#> ", "\r\n", "😀  "]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(2, 8)], k=rng.randint(0, 90)))
        for _ in range(300)
    ]
    rows = [*enumerate([*texts, "x " * 8, "x " * 9]), *make_edge_case_rows()]
    quality_df = assess_quality(
        with_conflicting_columns(documents(spark, rows), "kept", "n_words")
    )
    assert_rows(
        quality_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *brute_force_counts(text)) for doc_id, text in rows],
    )
    assert quality_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_rejects_low_quality_text_but_tolerates_one_failed_heuristic(spark):
    # Synthetic examples of several kinds of low-quality text.
    words = prose(1).split()
    low_quality_texts = [
        "### ".join(words),
        " | ".join(words),
        "!! ".join(words).upper(),
        "buy now " * 40,
        "too short",
    ]
    uppercase_text = prose(2).upper()
    rows = [
        *((doc_id, prose(doc_id)) for doc_id in range(60)),
        (60, uppercase_text),
        *enumerate(low_quality_texts, 100),
    ]
    results_by_id = {
        row.doc_id: row for row in assess_quality(documents(spark, rows)).collect()
    }
    assert {doc_id for doc_id, row in results_by_id.items() if row.kept} == set(
        range(61)
    )
    assert results_by_id[60].objections == "capitals"


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = documents(
        spark, [(doc_id, prose(doc_id, 20 + doc_id)) for doc_id in range(400)]
    )
    assert assess_quality(docs_df).filter(~col("kept")).isEmpty()


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    true_accuracies = [(0.95, 0.9), (0.9, 0.6), (0.7, 0.7), (0.99, 0.4), (0.85, 0.8)]
    is_good = rng.random(20_000) < 0.7
    is_correct = [
        rng.random(20_000) < np.where(is_good, *class_accuracies)
        for class_accuracies in true_accuracies
    ]
    votes = np.where(np.array(is_correct) == is_good, 1, -1) * (
        rng.random((5, 20_000)) < 0.8
    )
    df = spark.createDataFrame(votes.T.tolist(), "a int, b int, c int, d int, e int")
    model = fit_label_model(df, {name: col(name) for name in df.columns})
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    estimates = [
        (accuracy.on_good, accuracy.on_bad) for accuracy in model.accuracies.values()
    ]
    assert np.allclose(estimates, true_accuracies, atol=0.03)
    row = df.withColumn(
        "p", model.probability({name: col(name) for name in df.columns})
    ).first()
    assert row.p == pytest.approx(model.posterior(row[:5]))


def test_drop_low_quality_preserves_columns_and_duplicate_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "row", "row_key", "kept"
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("doc_id"), [(904,), (910,), (910,), (911,), (911,), (None,)]
    )
    assert drop_low_quality(documents(spark, [])).isEmpty()


def test_quality_verdicts_agree_with_sample_labels(spark, sample_dir):
    labelled_df = quality_verdicts(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    agreement = [
        row.kept == bool(row[-2])
        for row in labelled_df.filter("n_words >= 20").collect()
    ]
    assert np.mean(agreement) > 0.95
