"""Detect page landmarks in semantic markup and derive weak labels from them to train the block labeller."""

from collections.abc import Sequence

from wardscore.llm.pages.blocks import Page

# Maps each landmark to its tags and its conventional class, id and role tokens.
LANDMARKS = {
    "article": ("article", "article entry post story"),
    "content": ("main", "content main"),
    "header": ("header", "header hdr masthead topbar toolbar byline"),
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager",
    ),
    "footer": ("footer", "footer foot ftr contentinfo copyright legal"),
    "sidebar": (
        "aside",
        "sidebar side rail aside complementary widget related recommended trending popular",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent gdpr notice alert banner modal popup dialog paywall hidden",
    ),
    "advert": (
        "",
        "ad ads advert adverts advertisement advertising sponsor sponsored promo",
    ),
    "sharing": ("", "share sharing social tags"),
    "form": (
        "form button select label",
        "form search login signup subscribe newsletter",
    ),
    "comments": ("", "comment comments reply replies discussion respond responses"),
}
ARTICLE, CONTENT, HEADER = 1, 2, 4
KEEP, DROP, UNKNOWN = 1, 0, -1

LANDMARK_BY_TAG = {
    tag: 1 << bit
    for bit, (tags, _) in enumerate(LANDMARKS.values())
    for tag in tags.split()
}
LANDMARK_BY_NAME = {
    name: 1 << bit
    for bit, (_, names) in enumerate(LANDMARKS.values())
    for name in names.split()
}

_MAIN_CONTENT_MASK = ARTICLE | CONTENT
_SUBHEADINGS = ("h2", "h3", "h4", "h5", "h6")


def detect_landmarks(page: Page) -> list[int]:
    """Return a landmark bitmask for each element, with bits in ``LANDMARKS`` order.

    Regardless of their names, main content wrappers never count as boilerplate, and subheadings never count as headers.
    """
    masks = []
    wraps_main = [False] * len(page.elements)
    has_headline = [False] * len(page.elements)
    for index in reversed(range(len(page.elements))):
        parent, tag, names = page.elements[index]
        mask = LANDMARK_BY_TAG.get(tag, 0)
        for name in names:
            mask |= LANDMARK_BY_NAME.get(name, 0)
        if tag in _SUBHEADINGS:
            mask &= ~HEADER
        has_headline[parent] |= has_headline[index] or tag == "h1"
        if (
            wraps_main[index]
            or tag == "main"
            or has_headline[index]
            and (tag == "article" or mask == ARTICLE)
        ):
            wraps_main[parent], mask = True, mask & _MAIN_CONTENT_MASK
        masks.append(0 if tag in ("html", "body") else mask)
    return masks[::-1]


def propagate_ancestor_bits(page: Page, masks: Sequence[int]) -> list[int]:
    """Return the bitwise OR of each element's bitmask with those of its ancestors."""
    path_masks = list(masks)
    for index, element in enumerate(page.elements):
        path_masks[index] |= path_masks[element.parent]
    return path_masks


def derive_markup_labels(page: Page) -> list[int]:
    """Label each block ``KEEP`` (main text), ``DROP`` (boilerplate) or ``UNKNOWN`` based on the page's markup."""
    path_masks = propagate_ancestor_bits(page, detect_landmarks(page))
    block_masks = {path_masks[block.element] for block in page.blocks}
    main_bit = (
        ARTICLE
        if block_masks & {ARTICLE, _MAIN_CONTENT_MASK}
        else CONTENT if CONTENT in block_masks else 0
    )

    def label_element(element: int) -> int:
        path_mask = path_masks[element]
        is_headline = page.elements[element].tag == "h1"
        if path_mask & ~(
            _MAIN_CONTENT_MASK | HEADER
            if is_headline and path_mask & ARTICLE
            else _MAIN_CONTENT_MASK
        ):
            return DROP
        if path_mask & main_bit:
            return KEEP
        return DROP if main_bit and not path_mask and not is_headline else UNKNOWN

    return [label_element(block.element) for block in page.blocks]
