from collections import defaultdict
from itertools import combinations
from random import Random

import pytest

from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from wardscore.llm.lines import drop_recurring_lines, find_recurring_templates

NAMES = ["Ada", "Bo", "Cy", "Dee"]


def enumerate_templates(line: str) -> set[tuple]:
    """Return all candidate templates for a line. Assumes the line has no digits or addresses."""
    tokens = line.split()
    rest = tokens[2:]
    fields = [
        (field, *rest[len(rest) * field // 6 : len(rest) * (field + 1) // 6])
        for field in range(6)
    ]
    n_fixed = 6 - min(max(len(tokens) - 4, 0), 3)
    return (
        {(len(tokens), *tokens[:2], fixed) for fixed in combinations(fields, n_fixed)}
        if tokens
        else set()
    )


def brute_force_line_dedup(
    rows: list[tuple[int, str]], keep_first: bool
) -> list[tuple]:
    texts_by_template = defaultdict(dict)
    for _, text in sorted(rows):
        for line in text.split("\n"):
            for template in enumerate_templates(line):
                texts_by_template[template][text] = True
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}

    def should_keep(line: str, text: str) -> bool:
        first_texts = [
            next(iter(texts_by_template[template]))
            for template in enumerate_templates(line)
            if len(texts_by_template[template]) >= 3
        ]
        return (
            not first_texts
            or keep_first
            and min(first_texts, key=min_id_by_text.get) == text
        )

    return [
        (
            doc_id,
            "\n".join(line for line in text.split("\n") if should_keep(line, text)),
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("keep_first", [False, True])
def test_line_dedup_matches_brute_force(spark, keep_first):
    rng = Random(1)

    def make_line() -> str:
        return " ".join(rng.choices("abcde", k=rng.randint(0, 16)))

    rows = [
        (doc_id, "\n".join(make_line() for _ in range(rng.randint(1, 8))))
        for doc_id in range(300)
    ]
    rows += [(doc_id + 1000, text) for doc_id, text in rows[:30]]
    result = drop_recurring_lines(documents(spark, rows), keep_first=keep_first)
    assert_rows(
        result.select("doc_id", "text"), brute_force_line_dedup(rows, keep_first)
    )


def test_variable_fields_become_wildcards(spark):
    def make_page(page_no: int, name: str) -> str:
        return f"Page {page_no} of 4\n{prose(page_no)}\nPosted by {name} in {name}land using the mobile app\n\n{page_no} 7"

    docs = documents(
        spark, [(doc_id, make_page(doc_id, name)) for doc_id, name in enumerate(NAMES)]
    )
    expected = [(doc_id, f"{prose(doc_id)}\n\n{doc_id} 7", 5, 2) for doc_id in range(4)]
    assert_rows(drop_recurring_lines(docs), expected)
    templates = [
        ("Page <*> of <*>", 4),
        ("Posted by <*> in <*> using the mobile app", 4),
    ]
    assert_rows(find_recurring_templates(docs), templates)


def test_preserves_exact_duplicates_intra_document_repeats_and_edge_cases(spark):
    duplicates = [(doc_id, "Home\n" + prose(1)) for doc_id in range(5)]
    rows = [*duplicates, (5, "Again\nAgain\nAgain\nAgain"), *make_edge_case_rows()]
    docs = with_conflicting_columns(
        documents(spark, rows), "row", "dropped", "text_hash", "N_LINES"
    )
    result = drop_recurring_lines(docs)
    assert result.columns == [
        "doc_id",
        "text",
        "row",
        "dropped",
        "text_hash",
        "a.b `c",
        "n_lines",
        "n_lines_dropped",
    ]
    expected = [
        (
            *row,
            "mine",
            "mine",
            "mine",
            "mine",
            row[1].count("\n") + 1 if row[1] else 0,
            0,
        )
        for row in rows
    ]
    assert_rows(result, expected)


def test_keep_first_never_selects_null_doc_id(spark):
    rows = [(None, "Menu\none"), (7, "Menu\ntwo"), (7, "Menu\ntwo"), (8, "Menu")]
    result = drop_recurring_lines(documents(spark, rows), keep_first=True)
    assert_rows(
        result.select("doc_id", "text"),
        [(None, "one"), (7, "Menu\ntwo"), (7, "Menu\ntwo"), (8, "")],
    )


def test_empty_input(spark):
    assert collect_rows(drop_recurring_lines(documents(spark, []))) == []
