"""Document quality scoring with weak supervision, using only built-in Spark functions.

Heuristic rules vote a document good or bad, or abstain. Their accuracies are estimated from their agreement
across the whole corpus, and documents are filtered on their posterior probability of being good. A single
unreliable rule therefore cannot reject a document by itself, as it could if every rule had to pass.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wardscore.llm.documents import (
    wrap_in_struct,
    let,
    row_key,
    sanitize_text,
    split_words,
)
from wardscore.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from wardscore.operators.joins import anti_join
from wardscore.sources.scratch import materialize

MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30

# A run of letters with optional surrounding quotes or brackets and at most one trailing punctuation mark.
_PLAIN_WORD = r"""["(«“¿¡]?+[\p{L}\p{M}'’-]++[")»”]?+[.,;:!?]?+[")»”]?+"""


@dataclass(frozen=True)
class Rule:
    """A labelling rule on a SQL expression over document counts: votes good if <= ``good`` and bad if >= ``bad``."""

    signal: str
    good: float
    bad: float

    def vote(self) -> Column:
        """Return the vote, abstaining between the thresholds or when the text is too short for reliable ratios."""
        signal = when(col("n_words") >= MIN_WORDS, expr(self.signal))
        return (
            when(signal <= self.good, GOOD)
            .when(signal >= self.bad, BAD)
            .otherwise(ABSTAIN)
        )


# No rule uses a word list, so they apply equally to all space-delimited languages.
RULES = {
    "symbols": Rule("n_symbols / n_words", 0.05, 0.2),
    "punctuation": Rule("n_marks / word_chars", 0.07, 0.2),
    "odd_words": Rule("n_odd_words / n_words", 0.15, 0.4),
    "bare_marks": Rule("n_bare_marks / n_words", 0.05, 0.2),
    "capitals": Rule("n_capitals / word_chars", 0.15, 0.35),
    "exclamations": Rule("n_exclamations / n_words", 0.05, 0.3),
    "repeated_passages": Rule("n_repeat_words / n_words", 0.1, 0.3),
    "repeated_lines": Rule("n_dup_lines / n_lines", 0.1, 0.5),
    "stutter": Rule("n_stutters / n_words", 0.05, 0.25),
    "poor_vocabulary": Rule("1 - ln(n_distinct_words) / ln(n_words)", 0.15, 0.3),
}


def assess_quality(
    docs: DataFrame,
    passthrough_cols: Sequence[str | Column] = ("doc_id",),
    rules: Mapping[str, Rule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each document's ``passthrough_cols``, counts, ``base_failed``, ``quality``, ``objections`` and ``kept``.

    A text with fewer than 20 words, or over 30% of its words in repeated 8-grams, is marked ``base_failed`` and never
    kept. Other documents are kept if their posterior probability ``quality`` is at least ``min_probability``.
    ``objections`` lists the rules that voted against the document.

    Null or empty texts have no words and fail. Duplicate rows and null ids are scored like any other row. Input
    columns not in ``passthrough_cols`` are dropped, and empty input produces empty output.
    """
    counts = transform(
        array(split_words(sanitize_text())),
        lambda words: _compute_text_counts(sanitize_text(), words),
    )
    counts_df = materialize(docs.select(*passthrough_cols, inline(counts)))
    votes = {name: rule.vote() for name, rule in rules.items()}
    model = fit_label_model(counts_df, votes)

    n_words = col("n_words")
    scored_df = counts_df.select(
        "*",
        (
            (n_words < MIN_WORDS)
            | (100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words)
        ).alias("base_failed"),
        model.probability(votes).alias("quality"),
        concat_ws(
            ",", *(when(vote == BAD, name) for name, vote in votes.items())
        ).alias("objections"),
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_probability)
    )


def drop_low_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns."""
    rejected_df = assess_quality(docs, [row_key()], rules, min_probability).filter(
        ~col("kept")
    )
    return anti_join(wrap_in_struct(docs, row_key()), rejected_df, ["row_key"]).select(
        "row.*"
    )


def _compute_text_counts(text: Column, words: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_counts_struct(lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": size(array_distinct(words)),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_marks": count_matches(r"[^\p{L}\s\p{M}\p{N}]"),
            "n_bare_marks": count_matches(r"(?<!\S)[^\p{L}\s\p{N}]++(?!\S)"),
            "n_odd_words": count_matches(rf"(?<!\S)(?!{_PLAIN_WORD}(?!\S))\S"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_exclamations": count_matches("!"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")), build_counts_struct
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.words == get(ngrams, i - 1).words) | (
                ngram.words == get(ngrams, i + 1).words
            )

        return sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def build_ngram(start: Column) -> Column:
        text = concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )
        return struct(text.alias("words"), start.alias("start"))

    n_ngrams = size(words) - (WINDOW_WORDS - 1)
    sorted_ngrams = sort_array(transform(sequence(lit(0), n_ngrams - 1), build_ngram))
    # Most texts have no duplicate n-grams, so skip the sort when all hashes are distinct.
    hashes = F.slice(_hash_ngrams(words, WINDOW_WORDS), 1, n_ngrams)
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(let(let(sorted_ngrams, find_duplicate_starts), count_covered_words))
    )


def _hash_ngrams(words: Column, length: int) -> Column:
    """Hash the n-gram of ``length`` words at each position by recursively combining two half-length hashes."""
    if length == 1:
        return transform(words, lambda word: xxhash64(word))
    half = (length + 1) // 2

    def combine_halves(hashes: Column) -> Column:
        return zip_with(
            hashes,
            F.slice(hashes, 1 + length - half, size(hashes)),
            lambda a, b: xxhash64(a, b),
        )

    return let(_hash_ngrams(words, half), combine_halves)
