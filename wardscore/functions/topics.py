"""Match survey question text to score topics."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, when

from wardscore.schemas import SCORES, TOPICS

# A topic's question contains its label, a dash and this phrase.
LINEAR_SCORE_PHRASE = "linear mean score"


def contains_any(text: Column, *phrases: str) -> Column:
    """Return whether the text contains any of the phrases (case-insensitive for ASCII letters only)."""
    return text.rlike("(?i)" + "|".join(map(re.escape, phrases)))


def equals_ignoring_case(text: Column, phrase: str) -> Column:
    """Return whether the text equals the phrase (case-insensitive for ASCII letters only)."""
    return text.rlike(rf"(?i)\A{re.escape(phrase)}\z")


def is_topic(question: Column, score: str) -> Column:
    """Return whether the question reports the linear mean for the given score column."""
    return contains_any(question, f"{TOPICS[score]} - {LINEAR_SCORE_PHRASE}")


def topics_of(question: Column, scores: Sequence[str] = SCORES) -> Column:
    """Return an array of the score names that the question matches: usually zero or one, but possibly several."""
    return array_compact(
        array(*(when(is_topic(question, score), score) for score in scores))
    )
