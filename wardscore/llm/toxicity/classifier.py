"""Train a toxicity classifier on labelled sentences and score whole documents.

A single word can make a sentence toxic, so a sentence's margin is that of its highest-scoring word (the witness), as
in Andrews et al., "Support Vector Machines for Multiple-Instance Learning" (2002). A document takes the score of its
most toxic sentence. Spark extracts and counts the witnesses; only a bounded number are collected for the solver.

Benign words can resemble insults. If the labels show such false positives, a borderline witness is discounted unless
the document contains a second one. Scores are not normalised by length, so a clear insult is detected in a document
of any size.
"""

from dataclasses import dataclass
from math import log
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    split,
    xxhash64,
    zeroifnull,
)

from wardscore.llm.batches import derive_columns, aggregate_batches
from wardscore.llm.documents import sanitize_text
from wardscore.llm.toxicity.kernel import SubsequenceKernel
from wardscore.llm.toxicity.svm import KernelSvm
from wardscore.llm.toxicity.words import WordScorer, TopWords, Words, find_top_words
from wardscore.sources.scratch import Scratch

_SENTENCE_END = r"(?<=\S\S[.!?])\s+|\n"
_TOP_WORDS_SCHEMA = "word string, rating double, runner_up double"
# Assumed probability that a document is toxic, given that it contains a true insult.
_INSULT_PRECISION = 0.95
# Number of synthetic misspellings of toxic witnesses, and their sample weight relative to a real example.
_N_DISGUISES, _DISGUISE_WEIGHT = 2000, 0.1
_SCORE_SLOPE, _FRAGMENT_MARGIN = 3.0, -0.4
# All candidate discounts are well below 1, the SVM margin of a confidently classified insult.
_SINGLE_WITNESS_DISCOUNTS = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8)


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM and the maximum margin discount applied when a document has only one witness."""

    svm: KernelSvm
    lone_discount: float = 0.0


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    n_landmarks: int = 768,
    passes: int = 3,
    cost: float = 10.0,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    max_candidates: int = 50_000,
    max_witnesses: int = 3000,
) -> ToxicityModel:
    """Train on the full text of a deterministic sample of at most ``max_rows`` of the ``labels`` (doc_id, toxic).

    A document may contain one or more sentences. All sentences in a clean document are labelled clean. Sentences in
    a toxic document are labelled toxic if their evidence is comparable to the strongest in that document; the rest
    are ignored. Each of the ``passes`` mines hard negatives from the clean sentences and refits the model.

    Toxic witnesses are chosen from the ``max_candidates`` words most associated with the sample's toxic documents.
    The solver gets at most ``max_witnesses`` distinct witnesses per class, plus up to that many clean ones per pass.

    Labels with a null id or value are ignored. Duplicates count once, and are toxic if any copy is labelled toxic.
    With no toxic examples, the model classifies everything as clean.
    """
    valid_labels = labels.dropna(subset=["doc_id", "toxic"])
    any_toxic = F.max(col("toxic").cast("boolean")).alias("toxic")
    sample = (
        valid_labels.groupBy("doc_id")
        .agg(any_toxic)
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sample), "doc_id"
    )

    with Scratch(docs.sparkSession) as scratch:
        texts = scratch.materialize(labelled.groupBy("text").agg(any_toxic))
        doc_freqs = scratch.materialize(_compute_document_frequencies(texts))
        toxic_counts = _collect_top_word_counts(
            _find_toxic_witnesses(texts, doc_freqs, max_candidates),
            "count",
            max_witnesses,
        )
        if not toxic_counts:
            return ToxicityModel(KernelSvm.constant(kernel, -1.0))

        clean_counts = _collect_top_word_counts(
            doc_freqs.filter(col("clean") > 0).withColumn("count", col("clean")),
            "count",
            max_witnesses,
        )
        svm = _fit_word_svm(
            kernel, toxic_counts, clean_counts, list(clean_counts), n_landmarks, cost
        )
        for _ in range(passes if clean_counts else 0):
            clean_counts |= _collect_top_word_counts(
                _mine_hard_negatives(texts.filter(~col("toxic")), svm),
                "top",
                max_witnesses,
            )
            hard_negatives = pa.array(list(clean_counts)).take(
                np.argsort(-svm.margins(pa.array(list(clean_counts))), kind="stable")
            )
            svm = _fit_word_svm(
                kernel,
                toxic_counts,
                clean_counts,
                hard_negatives.to_pylist(),
                n_landmarks,
                cost,
            )
        return ToxicityModel(svm, _tune_single_witness_discount(texts, svm))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` with a ``score`` from 0 to 1 (0.5 and above is toxic) and the document's ``worst_word``.

    Scoring uses every word in the text and no other column. Text that is null, empty or has no letters scores 0 with
    a null ``worst_word``. All rows are preserved, as are other columns unless an output column overwrites them.
    """

    def score_batch(texts: pa.Array) -> list:
        words, top_margins, second_margins = _find_most_toxic_words(texts, model.svm)
        margins = np.maximum(top_margins - model.lone_discount, second_margins)
        return [1 / (1 + np.exp(-_SCORE_SLOPE * margins)), words]

    return derive_columns(
        docs,
        sanitize_text(),
        "score double, worst_word string",
        score_batch,
        drop=["text"],
    )


def _find_most_toxic_words(texts: pa.Array, svm: KernelSvm) -> TopWords:
    return find_top_words(texts, svm.margins, rejoin_above=_FRAGMENT_MARGIN)


def _tune_single_witness_discount(texts: DataFrame, svm: KernelSvm) -> float:
    """Return the smallest discount that minimises classification errors on the labelled documents."""
    scored = derive_columns(
        texts,
        col("text"),
        _TOP_WORDS_SCHEMA,
        lambda batch: _find_most_toxic_words(batch, svm),
        ["text"],
    )
    predictions = (
        greatest(col("rating") - discount, "runner_up") >= 0
        for discount in _SINGLE_WITNESS_DISCOUNTS
    )
    errors = scored.agg(
        *(count_if(prediction != col("toxic")) for prediction in predictions)
    ).first()
    return min(zip(errors, _SINGLE_WITNESS_DISCOUNTS))[1]


def _compute_document_frequencies(texts: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents that contain each ``word``."""

    def count_documents(texts: pa.Array) -> list:
        words = Words.of(texts)
        doc_word_keys = np.sort(words.owners * len(words.distinct) + words.numbers)
        word_ids = doc_word_keys[np.diff(doc_word_keys, prepend=-1) > 0] % max(
            len(words.distinct), 1
        )
        return [words.distinct, np.bincount(word_ids, minlength=len(words.distinct))]

    toxic_counts = aggregate_batches(
        texts.filter(col("toxic")),
        col("text"),
        "word string, toxic long",
        count_documents,
    )
    clean_counts = aggregate_batches(
        texts.filter(~col("toxic")),
        col("text"),
        "word string, clean long",
        count_documents,
    )
    totals = (zeroifnull(F.sum(name)).alias(name) for name in ("toxic", "clean"))
    return (
        toxic_counts.unionByName(clean_counts, allowMissingColumns=True)
        .groupBy("word")
        .agg(*totals)
    )


def _find_toxic_witnesses(
    texts: DataFrame, doc_freqs: DataFrame, max_candidates: int
) -> DataFrame:
    """Return each witness ``word`` of the sentences labelled toxic, with its sentence ``count``."""
    n_toxic, n_texts = texts.agg(count_if("toxic"), count("*")).first()
    base_rate = min((n_toxic + 1) / (n_texts + 2), _INSULT_PRECISION - 0.05)
    toxic_log_ratio = log(_INSULT_PRECISION / base_rate)
    clean_log_ratio = log((1 - _INSULT_PRECISION) / (1 - base_rate))
    scored = doc_freqs.select(
        "word",
        (col("toxic") * toxic_log_ratio + col("clean") * clean_log_ratio).alias(
            "evidence"
        ),
    )
    candidates = (
        scored.filter(col("evidence") > 0)
        .orderBy(desc("evidence"), "word")
        .limit(max_candidates)
        .toArrow()
    )

    def lookup_evidence(words: pa.Array) -> np.ndarray:
        return (
            candidates["evidence"]
            .take(pc.index_in(words, candidates["word"]))
            .fill_null(0)
            .to_numpy()
        )

    witnesses = _find_witnesses(texts.filter(col("toxic")), lookup_evidence)
    max_doc_score = F.max("rating").over(Window.partitionBy("text_hash"))
    toxic_witnesses = witnesses.withColumn("best", max_doc_score).filter(
        col("rating") > col("best") / 2
    )
    return toxic_witnesses.groupBy("word").count()


def _mine_hard_negatives(clean_texts: DataFrame, svm: KernelSvm) -> DataFrame:
    margin_violations = _find_witnesses(clean_texts, svm.margins).filter(
        col("rating") > -1
    )
    return margin_violations.groupBy("word").agg(
        count("*").alias("count"), F.max("rating").alias("top")
    )


def _find_witnesses(texts: DataFrame, scorer: WordScorer) -> DataFrame:
    """Return the highest-scoring ``word`` in each sentence and its ``rating``."""
    hashed = texts.select(
        xxhash64("text").alias("text_hash"),
        split("text", _SENTENCE_END).alias("sentences"),
    )
    sentences = hashed.select("text_hash", explode("sentences").alias("text"))
    return derive_columns(
        sentences,
        col("text"),
        _TOP_WORDS_SCHEMA,
        lambda batch: find_top_words(batch, scorer),
        ["text"],
    )


def _collect_top_word_counts(
    word_counts: DataFrame, order_by: str, limit: int
) -> dict[str, int]:
    return dict(
        word_counts.orderBy(desc(order_by), "word")
        .limit(limit)
        .select("word", "count")
        .collect()
    )


def _fit_word_svm(
    kernel: SubsequenceKernel,
    toxic_counts: dict[str, int],
    clean_counts: dict[str, int],
    hard_negatives: list[str],
    n_landmarks: int,
    cost: float,
) -> KernelSvm:
    """Fit on log-frequency-weighted words, using the top toxic witnesses and hardest negatives as landmarks."""
    misspellings = _generate_misspellings(toxic_counts)
    landmarks = list(
        dict.fromkeys(
            [*[*toxic_counts, *misspellings][: n_landmarks // 3], *hard_negatives]
        )
    )[:n_landmarks]
    signed_weights = [
        1 + np.log(list(toxic_counts.values())),
        -1 - np.log(list(clean_counts.values())),
        [_DISGUISE_WEIGHT] * len(misspellings),
    ]
    return KernelSvm.fit(
        kernel,
        [*toxic_counts, *clean_counts, *misspellings],
        cost * np.concatenate(signed_weights),
        landmarks,
    )


def _generate_misspellings(toxic_counts: dict[str, int]) -> list[str]:
    """Augment toxic witnesses by inserting or repeating a letter, to avoid overfitting to the observed spellings."""
    rng, misspellings = Random(0), []
    for word in rng.choices(
        list(toxic_counts), list(toxic_counts.values()), k=_N_DISGUISES
    ):
        position = rng.randint(1, max(len(word) - 1, 1))
        inserted = rng.choice(
            [rng.choice(ascii_lowercase), word[position - 1] * rng.randint(1, 3)]
        )
        misspellings.append(word[:position] + inserted + word[position:])
    return misspellings
