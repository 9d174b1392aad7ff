"""Small synthetic corpora for the tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ke ri mo tu sha len vor pi da no gre wu zel am ith or ple cu fe".split()


def prose(seed: int, n_words: int = 60) -> str:
    """Generate a single line of sentences made of random pseudo-words."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def make_edge_case_rows(first_id: int = 900) -> list[tuple[int | None, str | None]]:
    """Build rows with null, empty, blank, non-ASCII and very long texts, null ids, and a duplicate row and id."""
    texts = [
        None,
        "",
        " \n\t\r ",
        "İstanbul ΟΔΟΣ 漢字 😀\u00a0x\x00y",
        prose(901, 30_000),
        "z" * 20_000,
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_row = (first_id + 10, prose(902))
    duplicate_id = first_id + 11
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (duplicate_id, prose(903)),
        (duplicate_id, prose(904)),
        (None, prose(905)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's own column names, plus one whose name needs escaping."""
    return df.select("*", *(lit("mine").alias(name) for name in (*names, "a.b `c")))
