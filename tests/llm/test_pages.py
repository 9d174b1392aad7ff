"""Tests for HTML main-text extraction. All pages and reader comments in this file are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import prose, with_conflicting_columns
from wardscore.llm.pages.blocks import parse_page
from wardscore.llm.pages.extraction import extract_main_text, train_block_labeller
from wardscore.llm.pages.lstm import BiLstm
from wardscore.llm.queries import main_texts

NEWS_PAGE = """<html><body class="has-sidebar"><div id="cookieBar">This site uses cookies. <button>Accept</button></div>
<header><a href="/">The Daily Example</a><nav><ul><li><a>World</a><li><a>Sport</a><li><a>Culture</a></ul></nav></header>
<main><article><h1>{0}</h1><p>{1}</p><div class="ad-slot"><a>Cheap flights</a></div><p>{2}</p><h2>{3}</h2><p>{4}</p>
</article><section id="comments"><h3>Comments</h3><div class="comment"><b>Ada</b><p>{5}</p></div>
<div class="comment"><b>Bo</b><p>{6}</p></div><form><label>Your name</label><textarea>Write</textarea></form></section>
</main><aside><h3>Most read</h3><ul><li><a>One other story</a><li><a>And one more story</a></ul></aside>
<footer>&copy; The Daily Example</footer></body></html>"""


def make_pages_df(spark, html_pages):
    return spark.createDataFrame(
        list(enumerate(html_pages)), "page_id long, html string"
    )


def news_page(seed: int) -> tuple[str, str]:
    texts = [
        prose(10 * seed + i, size) for i, size in enumerate([7, 63, 45, 4, 90, 18, 27])
    ]
    return NEWS_PAGE.format(*texts), " ".join(texts[:5])


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return train_block_labeller(spark.read.parquet(f"{sample_dir}/pages.parquet"))


def test_blocks_contain_only_decoded_text():
    markup = """<!DOCTYPE html><title>T</title><SCRIPT>a="<p>"</script ><!-- <p>no --><p title="a>b">A&amp;<b>B</b>
    &#x43;&#0000000068;<br>1 < 2<p><b>open<ul><li>one<li><a href=x>two</a></ul>tail&nbsp;</i>end<style>p{}"""
    page = parse_page(markup)
    assert [
        (page.elements[block.element].tag, block.text) for block in page.blocks
    ] == [
        ("p", "A&B CD 1 < 2"),
        ("b", "open"),
        ("li", "one"),
        ("a", "two"),
        ("html", "tail end"),
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &#;x9",
                "<p>",
                "</p>",
                "<b>",
                "</b>",
                "<![",
                "<!--",
                "<div ",
                "</html>",
            ]
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_blocks(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in parse_page("".join(fragments)).blocks
    )


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<div>x", "</b>", "<script ", "<a b='", "&#" + "9" * 5000]
)
def test_parses_long_repetitive_markup(piece):
    assert len(parse_page(piece * (200_000 // len(piece))).blocks) <= 200_000


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(
        *(weights.astype(np.float64) for weights in BiLstm.untrained(5, 4, 3, rng))
    )
    vectors = rng.normal(size=(9, 5))
    lengths = np.array([2, 0, 6, 1])
    labels = np.array([1, 0, 1, -1, 0, 0, 1, 1, 0])

    def compute_loss() -> float:
        probs = model.probabilities([vectors], lengths)
        return -np.log(np.where(labels == 1, probs, 1 - probs))[labels >= 0].mean()

    for weights, gradients in zip(model, model.gradient(vectors, lengths, labels)):
        for index in np.ndindex(weights.shape):
            baseline_loss = compute_loss()
            weights[index] += 1e-6
            assert (compute_loss() - baseline_loss) / 1e-6 == pytest.approx(
                gradients[index], abs=1e-5
            )
            weights[index] -= 1e-6


def test_predictions_use_bidirectional_context_within_sequence_only():
    rng = np.random.default_rng(0)
    model = BiLstm.untrained(5, 4, 3, rng)
    vectors = rng.normal(size=(7, 5))
    lengths = np.array([2, 3, 2])
    baseline_probs = model.probabilities([vectors], lengths)
    vectors[3] += 1
    assert np.flatnonzero(
        model.probabilities([vectors], lengths) != baseline_probs
    ).tolist() == [2, 3, 4]


def test_extracts_articles_from_unseen_template(spark, labeller):
    html_pages, articles = zip(*map(news_page, range(20)))
    assert_rows(
        extract_main_text(make_pages_df(spark, html_pages), labeller).select(
            "page_id", "text"
        ),
        list(enumerate(articles)),
    )


def test_extracts_articles_without_semantic_markup(spark, labeller):
    def strip_semantics(markup: str) -> str:
        stripped = re.sub(r' (class|id)="[^"]*"', "", markup)
        return re.sub(
            r"(?<=[</])(header|nav|main|article|section|aside|footer|form|label|button)\b",
            "div",
            stripped,
        )

    html_pages, articles = zip(*map(news_page, range(20)))
    texts = dict(
        collect_rows(
            extract_main_text(
                make_pages_df(spark, map(strip_semantics, html_pages)), labeller
            ),
            "page_id",
            "text",
        )
    )
    word_sets = [
        (set(texts[page_id].split()), set(article.split()))
        for page_id, article in enumerate(articles)
    ]
    assert (
        np.mean(
            [
                len(actual & expected) / len(actual | expected)
                for actual, expected in word_sets
            ]
        )
        > 0.9
    )


def test_extraction_handles_edge_case_pages(spark, labeller):
    paragraphs = [prose(seed, 18) for seed in range(6000)]
    long_page = (
        "<nav><a>Home</a></nav><article><p>"
        + "<p>".join(paragraphs)
        + "</article><footer>Bye</footer>"
    )
    df = with_conflicting_columns(
        make_pages_df(
            spark, [None, "", "<script>x</script>", "<nav><a>Home</a></nav>", long_page]
        ),
        "text",
    )
    expected = list(enumerate(["", "", "", "", " ".join(paragraphs)]))
    assert_rows(
        extract_main_text(df.union(df), labeller).select("page_id", "text"),
        expected * 2,
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_pages_df(spark, [])
    assert (
        collect_rows(
            extract_main_text(
                empty_df, train_block_labeller(empty_df, n_layouts=5, steps=2)
            )
        )
        == []
    )


def test_extracts_articles_from_mostly_held_out_crawl(spark, large_dir):
    def extract_article(markup: str) -> str:
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_rows(spark.read.parquet(f"{large_dir}/pages.parquet"))
    expected = [
        (page_id, url, extract_article(markup), len(extract_article(markup)))
        for page_id, url, markup in pages
    ]
    assert_rows(main_texts(spark, large_dir), expected)


def test_keeps_article_and_drops_ads_with_real_world_class_names(spark, labeller):
    title, first, heading, second, third = (
        prose(seed, size) for seed, size in enumerate([6, 45, 4, 27, 18])
    )
    body = f"""<h1>{title}</h1><p>{first}<svg><text>Icon</text></svg></p><h2 class="section-header">{heading}</h2>
    <p>{second} <span class="ad">Buy now</span> {third}<span style="display: none">Cheap pills</span></p>"""
    classes = [
        "post has-comments tag-social",
        "entry category-legal",
        "content content--with-sidebar",
    ]
    html_pages = [
        f'<nav><a>Home</a></nav><div class="{names}">{body}</div><footer>Imprint</footer>'
        for names in classes
    ]
    extracted_df = extract_main_text(make_pages_df(spark, html_pages), labeller)
    assert collect_rows(extracted_df, "text") == [
        (" ".join([title, first, heading, second, third]),)
    ] * len(classes)
