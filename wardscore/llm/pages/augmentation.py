"""Training data augmentation to keep the block labeller from overfitting to one site's template.

Sample text is rendered in random layouts, and any page can have its landmark markup masked while its labels are
preserved. This forces the labeller to identify the main content from words, links and neighbouring blocks.
"""

from collections.abc import Callable, Sequence
from html import escape
from random import Random

from wardscore.llm.pages.blocks import Element, Page
from wardscore.llm.pages.landmarks import LANDMARK_BY_NAME, LANDMARK_BY_TAG, LANDMARKS

# Typical boilerplate phrases by landmark type.
_BOILERPLATE_PHRASES = {
    "footer": (
        "© Copyright. All rights reserved.",
        "Privacy policy | Terms of use | Contact us",
    ),
    "sidebar": ("Related articles", "Most popular", "You may also like", "Read more"),
    "notice": (
        "We use cookies to improve your experience. By using this site you accept our cookie policy.",
    ),
    "advert": ("Advertisement", "Sponsored: buy now and save with this special offer!"),
    "sharing": ("Share this article", "Follow us"),
    "form": (
        "Subscribe to our newsletter",
        "Enter your email address",
        "Sign up",
        "Log in",
        "Search",
    ),
    "comments": ("Comments", "Leave a reply", "Reply", "Posted 2 days ago"),
}


def mask_landmarks(page: Page, mask_rate: float, random: Random) -> Page:
    """Return a copy of the page, masking each element's landmark tag and names with probability ``mask_rate``."""
    generic_tag = random.choice(["div", "div", "div", "td"])

    def mask(element: Element) -> Element:
        names = tuple(name for name in element.names if name not in LANDMARK_BY_NAME)
        return Element(
            element.parent,
            generic_tag if element.tag in LANDMARK_BY_TAG else element.tag,
            names,
        )

    return Page(
        [
            mask(element) if random.random() < mask_rate else element
            for element in page.elements
        ],
        page.blocks,
    )


class LayoutGenerator:
    """Generates synthetic HTML pages with full landmark markup from the given paragraphs."""

    def __init__(self, paragraphs: Sequence[str], random: Random):
        self._paragraphs = paragraphs or [
            phrase for phrases in _BOILERPLATE_PHRASES.values() for phrase in phrases
        ]
        self._random = random

    def page(self) -> str:
        middle = self._some(0.15, "menu", "advert") + self._article()
        middle += self._some(0.3, "sharing", "sidebar", "advert", "comments", "form")
        middle = (
            self._part("content", middle)
            if self._chance(0.4)
            else self._perhaps_wrapped(middle)
        )
        top = (
            self._some(0.3, "notice")
            + self._some(0.6, "header", "menu")
            + self._some(0.25, "advert", "sidebar")
        )
        bottom = (
            self._some(0.3, "sidebar", "comments", "form")
            + self._some(0.8, "footer")
            + self._some(0.2, "notice")
        )
        if self._chance(0.08):
            return self._article()
        return (
            f"<html><body>{self._perhaps_wrapped(top + middle + bottom)}</body></html>"
        )

    def _article(self) -> str:
        if self._chance(0.05):
            return self._brief()
        tag = "div" if self._chance(0.1) else "p"
        fragments = [f"<{tag}>{self._prose()}</{tag}>"]
        for _ in range(min(int(self._random.expovariate(1 / 7)), 30)):
            fragments.append(
                self._insert()
                if self._chance(0.3)
                else f"<{tag}>{self._prose()}</{tag}>"
            )
        headline = f"<h1>{self._words(2, 12)}</h1>" * self._chance(0.85)
        if self._chance(0.1):
            return f"<article><header>{headline}<p>{self._words(2, 6)}</p></header>{''.join(fragments)}</article>"
        footer = self._some(0.1, "sharing", "footer", "form", "comments")
        inner_html = (
            self._some(0.04, "menu", "notice")
            + headline
            + self._perhaps_wrapped("".join(fragments))
            + footer
        )
        return self._part("content" if self._chance(0.25) else "article", inner_html)

    def _brief(self) -> str:
        """Generate a very short article, so that the main content is not always the longest part of the page."""

        def generate_line() -> str:
            return self._random.choice(["<p>{}.</p>", "<p><b>{}.</b></p>"]).format(
                self._words(1, 6)
            )

        return f"<article><h1>{self._words(1, 6)}</h1>{self._repeat(1, 3, generate_line)}</article>"

    def _insert(self) -> str:
        factories: list[Callable[[], str]] = [
            lambda: f"<h2>{self._words(1, 9)}</h2>",
            lambda: f"<section><h3>{self._words(1, 9)}</h3><p>{self._prose()}</p></section>",
            lambda: f"<ul>{self._repeat(2, 5, lambda: f'<li>{self._words(1, 20)}</li>')}</ul>",
            lambda: f"<table><tr>{self._repeat(2, 5, lambda: f'<td>{self._words(1, 4)}</td>')}</tr></table>",
            lambda: f"<blockquote>{self._prose()}</blockquote>",
            lambda: f"<p>{self._words(1, 4)}</p>",
            lambda: f"<p><b>{self._words(1, 4)}{'.' * self._chance(0.5)}</b></p>",
            lambda: self._prose(),
            lambda: self._some(1, "advert"),
            lambda: f"<p>{self._prose()} {self._intruder()} {self._words(1, 20)}.</p>",
            lambda: self._some(
                1, self._random.choice(["sidebar", "notice", "form", "sharing", "menu"])
            ),
        ]
        return self._random.choice(factories)()

    def _intruder(self) -> str:
        return f"<span class={self._random.choice(['ad', 'sponsored', 'hidden'])}>{self._words(1, 10)}</span>"

    def _some(self, probability: float, *landmarks: str) -> str:
        return "".join(
            self._part(name, self._filling(name))
            for name in landmarks
            if self._chance(probability)
        )

    def _filling(self, landmark: str) -> str:
        phrase = (
            self._random.choice(_BOILERPLATE_PHRASES[landmark])
            if landmark in _BOILERPLATE_PHRASES and self._chance(0.5)
            else self._words(1, 14)
        )
        heading = f"<h3>{phrase}</h3>" * self._chance(0.7)
        if landmark == "comments":
            return heading + self._repeat(1, 4, self._comment)
        if landmark == "menu" or self._chance(0.15):
            return self._links()
        if landmark == "header":
            site_name = f"<h1>{self._words(1, 3)}</h1>" * self._chance(0.4)
            return f"{site_name}<div>{phrase}</div>" + self._some(0.4, "menu")
        if landmark == "sidebar":
            return heading + (self._links() if self._chance(0.6) else self._paragraph())
        button = f"<button>{self._words(1, 2)}</button>" * (
            landmark in ("form", "notice") and self._chance(0.7)
        )
        return (
            self._random.choice([phrase, phrase, f"<p>{phrase}</p>", self._paragraph()])
            + button
        )

    def _comment(self) -> str:
        author = self._random.choice(
            ["", "<b>{}</b>", "<div>{}</div>", "<a>{}</a>"]
        ).format(self._words(1, 3))
        return (
            self._part("comments", author + self._paragraph())
            if self._chance(0.8)
            else self._paragraph()
        )

    def _links(self) -> str:
        max_words = self._random.choice([1, 3, 10])
        if self._chance(0.3):
            return self._repeat(1, 6, lambda: f"<a>{self._words(1, max_words)}</a> ")
        return f"<ul>{self._repeat(2, 7, lambda: f'<li><a>{self._words(1, max_words)}</a></li>')}</ul>"

    def _part(self, landmark: str, inner_html: str) -> str:
        tags, names = (words.split() for words in LANDMARKS[landmark])
        tag, name = (
            (tags[0], "")
            if tags and self._chance(0.5)
            else ("div", self._random.choice(names))
        )
        return f'<{tag} class="{name} {self._meaningless_names()}">{inner_html}</{tag}>'

    def _perhaps_wrapped(self, inner_html: str) -> str:
        return (
            f'<div class="{self._meaningless_names()}">{inner_html}</div>'
            if self._chance(0.3)
            else inner_html
        )

    def _meaningless_names(self) -> str:
        return self._repeat(
            0, 2, lambda: "".join(self._random.choices("bcdfgklmnpqrstvwxz", k=4)) + " "
        )

    def _paragraph(self) -> str:
        return f"<p>{self._words(4, 60)}.</p>"

    def _prose(self) -> str:
        text = (
            escape(self._random.choice(self._paragraphs))
            if self._chance(0.6)
            else self._words(5, 80) + "."
        )
        if self._chance(0.15):
            return f"{text} <a>{self._words(1, 4)}</a> {self._words(1, 20)}."
        return f"<b>{text}</b>" if self._chance(0.1) else text

    def _words(self, min_words: int, max_words: int) -> str:
        words = self._random.choice(self._paragraphs).split()
        return escape(
            " ".join(
                self._random.choices(
                    words, k=self._random.randint(min_words, max_words)
                )
            )
        )

    def _repeat(
        self, min_count: int, max_count: int, factory: Callable[[], str]
    ) -> str:
        return "".join(
            factory() for _ in range(self._random.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
