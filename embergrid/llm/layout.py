"""Article detection from page structure. Extraction uses the results as training labels and as a scoring signal."""

import re
from collections import Counter
from collections.abc import Callable, Sequence

from embergrid.llm.markup import SUBHEADING_TAGS, WORD, WORDS, Box, Token

Region = Callable[[Box], bool]

_MIN_MENU_LINKS = 3
# Matches `_classify_token` codes: an <h1> without link text, and the tags between it and the next plain text.
_LEAD_PATTERN = re.compile("H[iw]*+H[iB]*+(?=w)")


class Layout:
    """The length of the text directly inside each box of a page, and the boxes that contain an <h1>."""

    def __init__(self, tokens: Sequence[Token]):
        self.sizes: Counter[Box] = Counter()
        for token in tokens:
            self.sizes[token.box] += (
                len(token.text.strip()) if token.kind == WORD else 0
            )
        self.headlines = [token.box for token in tokens if token.kind == "h1"]

    def marked_article(self) -> Region | None:
        """Return a predicate for the longest <article> with an <h1>, falling back to all articles, then <main>.

        Regions with no <h1> and less than half of the page's text are ignored, as they may be teasers.
        """
        article_lengths = Counter()
        for box, size in self.sizes.items():
            article_lengths[box.article] += size
        main_article = max(
            (box.article for box in self.headlines if box.article),
            key=article_lengths.get,
            default=None,
        )
        if main_article and article_lengths[main_article]:
            return lambda box: box.article is main_article
        for in_region in (
            lambda box: box.article is not None,
            lambda box: box.is_marked,
        ):
            region_length = sum(
                size for box, size in self.sizes.items() if in_region(box)
            )
            if region_length and (
                any(map(in_region, self.headlines))
                or 2 * region_length >= self.sizes.total()
            ):
                return in_region
        return None

    def likely_article(self) -> Box | None:
        """Return the smallest non-fragment box containing both the box with the most text and the preceding <h1>."""
        largest_box = max(self.sizes, key=self.sizes.get, default=None)
        headline = next(
            (box for box in reversed(self.headlines) if box.number <= largest_box.last),
            None,
        )
        if headline is None:
            return None
        sibling_counts = Counter(
            (box.parent, box.attributes) for box in self.sizes if box.attributes
        )

        def is_fragment(box: Box) -> bool:
            return (
                box.name == "section"
                or box.article not in (None, box)
                or sibling_counts[box.parent, box.attributes] > 1
            )

        container = largest_box
        while not container.holds(headline) or is_fragment(container):
            container = container.parent
        return container


def remove_menus(tokens: Sequence[Token]) -> list[Token]:
    """Drop the text tokens of boxes that have several links but no paragraph, headline or non-link words."""
    link_tag_counts = Counter(token.box for token in tokens if token.kind == "a")
    menus = {
        box for box, count in link_tag_counts.items() if count >= 2 * _MIN_MENU_LINKS
    }
    menus -= {token.box for token in tokens if token.box in menus and _is_prose(token)}
    return [
        token for token in tokens if token.box not in menus or token.kind not in WORDS
    ]


def find_headline_leads(tokens: Sequence[Token]) -> dict[int, Box]:
    """Map each token index, from an <h1> up to the text it introduces, to the box containing that text."""
    matches = _LEAD_PATTERN.finditer("".join(map(_classify_token, tokens)))
    return {
        index: tokens[match.end()].box
        for match in matches
        for index in range(*match.span())
    }


def _is_prose(token: Token) -> bool:
    return token.kind in ("h1", "p") or (
        token.kind == WORD and any(map(str.isalnum, token.text))
    )


def _classify_token(token: Token) -> str:
    """Return a code: H (<h1> tag), S (subheading tag), B (other block tag), w (text), l (link text) or i (other)."""
    if token.breaks_block:
        return (
            "H" if token.kind == "h1" else "S" if token.kind in SUBHEADING_TAGS else "B"
        )
    if not token.text or token.text.isspace():
        return "i"
    return "w" if token.kind == WORD else "l"
