"""A lenient, linear-time HTML tokenizer that turns a page into a flat sequence of tags and text."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from enum import Enum
from html import unescape
from typing import NamedTuple

WORD, LINK_WORD = WORDS = ("#word", "#link-word")
FURNITURE, OTHER_TAG = "#furniture", "#other-tag"

# HTML elements by category: void, raw text, block-level and inline.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
PROSE_BLOCKS = frozenset(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr p pre summary".split()
)
LIST_BLOCKS = frozenset("li ol table tbody td tfoot th thead tr ul".split())
LAYOUT_BLOCKS = frozenset(
    "address article body center details div form header hgroup html main section".split()
)
INLINE_TAGS = frozenset(
    "a abbr b button cite code em font i img kbd label mark q s select small span strong sub sup svg time u wbr".split()
)
BLOCK_TAGS = PROSE_BLOCKS | LIST_BLOCKS | LAYOUT_BLOCKS
SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article div main section table".split())

# Tags, and keywords in an element's class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog foot footer gdpr menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar widget""".split()
)
# Keywords that can also name part of an article, so they only indicate boilerplate outside one.
_OUTER_BOILERPLATE_NAMES = frozenset(
    "alert banner discussion feedback header masthead respond responses topbar".split()
)
# Position and layout affixes that are often attached to a keyword, as in "topnav" and "commentlist".
_AFFIX_PATTERN = re.compile(
    "^(?:bottom|left|main|page|right|site|sub|top|user)|(?:area|bar|block|box|list|slot|wrap)$"
)
# Comment section headings in English, French, German and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\d\s]*+(?:(?:readers?'? |user |leave a )?(?:comments?|repl(?:y|ies))|commentaires?|kommentare?|comentarios?)"
    r"[\d\s():]*+",
    re.IGNORECASE,
)
# A subheading's end tag followed by a list or container rather than a paragraph.
_THREAD_START_PATTERN = re.compile(
    r"</h[2-6]>\s*+<(?:article|div|form|ol|section|ul)\b", re.IGNORECASE
)
# Attributes that give an element the role of <article> or <main>, and those that only give it a post-like name.
_CONTENT_ROLE_PATTERN = re.compile(
    r"""\srole\s*+=\s*+["']?(article|main)\b""", re.IGNORECASE
)
_POST_NAME_PATTERN = re.compile(
    r"""["'\s=](?:article|entry|post|story)(?:["'\s]|\Z)""", re.IGNORECASE
)
# Keywords in a class, id or role that indicate the main content.
_CONTENT_NAMES = frozenset("article articlebody content entry main post story".split())
# Class name prefixes that describe a state or topic rather than the element's purpose.
_MODIFIERS = frozenset("category has is no tag with".split())

# A quoted value extends to its closing quote; if it is unterminated, the tag ends at the first ">". Only the last
# quote of each type in a page can be unterminated, so the scan stays linear.
_TAG_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CAMEL_CASE_BOUNDARY_PATTERN = re.compile("(?<=[a-z])(?=[A-Z])")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in RAW_TEXT_TAGS
}
_CLOSED_BY_SIBLING = frozenset("a dd dt li option td th tr".split())


@dataclass(eq=False)
class Box:
    """The page root or a container element. Boxes are numbered in document order; descendants run up to `last`.

    `article` is the enclosing <article>, possibly the box itself, and `is_marked` is true within <article> or <main>.
    `in_post` is also true within a box that only has an article-like name.
    """

    name: str = ""
    attributes: str = ""
    number: int = 0
    parent: "Box | None" = field(default=None, repr=False)
    article: "Box | None" = field(default=None, repr=False)
    is_marked: bool = False
    in_post: bool = False
    has_paragraph: bool = False
    last: float = math.inf

    def child(self, name: str, attributes: str, number: int) -> "Box":
        """Create a child box. An article nested after a paragraph of the outer one is a separate comment or teaser."""
        if role := _CONTENT_ROLE_PATTERN.search(attributes):
            name = name if name == "article" else role[1].lower()
        box = Box(
            name,
            attributes,
            number,
            self,
            self.article,
            self.is_marked or name in ("article", "main"),
        )
        box.in_post = (
            box.is_marked or self.in_post or bool(_POST_NAME_PATTERN.search(attributes))
        )
        if name == "article" and (self.article is None or self.article.has_paragraph):
            box.article = box
        return box

    def holds(self, other: "Box") -> bool:
        """Return whether `other` is this box or one of its descendants."""
        return self.number <= other.number <= self.last


class Token(NamedTuple):
    """A tag or a run of text. `kind` is the lookup key for its weight, and `box` is its innermost enclosing box."""

    kind: str
    text: str
    breaks_block: bool
    box: Box


class _BoilerplateConfidence(Enum):
    """Confidence that an element has no article content. A `LIKELY` element may turn out to wrap the whole page."""

    CERTAIN = 1
    LIKELY = 2


def scan(html: str) -> Iterator[Token]:
    """Tokenize a page, collapsing each boilerplate element (menu, footer, advert, etc.) into a single tag token.

    HTML comments, scripts and styles are skipped. An end tag also closes any unclosed elements nested in its
    element, and an unmatched end tag closes nothing.
    """
    elements, position = _OpenElements(), 0
    while position < len(html):
        tag = _TAG_PATTERN.search(html, position)
        start = tag.start() if tag else len(html)
        if start > position and (token := elements.text(html, position, start)):
            yield token
        if not tag:
            return
        position = tag.end()
        closing, name, attributes = tag.groups("")
        name = name.lower()
        if name in RAW_TEXT_TAGS and not closing:
            position = (
                position
                if attributes.endswith("/")
                else _RAW_TEXT_END_PATTERNS[name].search(html, position).end()
            )
        elif name and (
            token := (
                elements.close(name) if closing else elements.open(name, attributes)
            )
        ):
            yield token


class _OpenElements:
    """The stack of open elements. `furniture` tracks the depth and confidence of those classified as boilerplate."""

    def __init__(self):
        self.names: list[str] = []
        self.counts: Counter[str] = Counter()
        self.furniture: list[tuple[int, _BoilerplateConfidence]] = []
        self.had_headline = False
        self.box = Box()
        self.box_depths: list[int] = []
        self.n_boxes = self.n_boxes_at_last_word = 0

    def text(self, html: str, start: int, end: int) -> Token | None:
        raw_text = html[start:end]
        if (
            not self.furniture
            and _COMMENTS_HEADING_PATTERN.fullmatch(raw_text)
            and self._heads_thread(html, end)
        ):
            self.furniture.append(
                (
                    self.box_depths[-1] if self.box_depths else -1,
                    _BoilerplateConfidence.LIKELY,
                )
            )
        if self.furniture:
            return None
        if not raw_text.isspace():
            self.n_boxes_at_last_word = self.n_boxes
        return Token(
            LINK_WORD if self.counts["a"] else WORD,
            _decode_entities(raw_text),
            False,
            self.box,
        )

    def open(self, name: str, attributes: str) -> Token | None:
        if name in BLOCK_TAGS and name != "br":
            self._pop_through("p")
        if name in _CLOSED_BY_SIBLING and self.names[-1:] == [name]:
            self._pop_through(name)
        if self.furniture and self._begins_article(name):
            self.furniture.clear()
        in_boilerplate = bool(self.furniture)
        box = self.box
        self.had_headline |= name == "h1" and not in_boilerplate
        if name == "p" and box.article and not in_boilerplate:
            box.article.has_paragraph = True
        in_certain_boilerplate = (
            in_boilerplate and self.furniture[-1][1] is _BoilerplateConfidence.CERTAIN
        )
        boilerplate_confidence = (
            None
            if in_certain_boilerplate
            else _classify_boilerplate(name, attributes, box.in_post)
        )
        if name not in VOID_TAGS and not (
            attributes.endswith("/") and name not in BLOCK_TAGS and name != "a"
        ):
            if boilerplate_confidence:
                self.furniture.append((len(self.names), boilerplate_confidence))
            if name in _CONTAINER_TAGS:
                self.n_boxes += 1
                self.box = box.child(name, attributes, self.n_boxes)
                self.box_depths.append(len(self.names))
            self.names.append(name)
            self.counts[name] += 1
        if in_boilerplate:
            return None
        return (
            Token(FURNITURE, "", name not in INLINE_TAGS, box)
            if boilerplate_confidence
            else _make_tag_token(name, box)
        )

    def close(self, name: str) -> Token | None:
        outer_boilerplate_depth = self.furniture[0][0] if self.furniture else None
        self._pop_through(name)
        return (
            None
            if self.furniture or outer_boilerplate_depth == len(self.names)
            else _make_tag_token(name, self.box)
        )

    def _begins_article(self, name: str) -> bool:
        """Return whether the tag implies that the enclosing boilerplate is unclosed or wraps the whole page."""
        if name != "h1" or self.had_headline or self.counts["aside"]:
            return name == "main"
        return (
            self.box.article is not None
            or self.furniture[-1][1] is _BoilerplateConfidence.LIKELY
        )

    def _heads_thread(self, html: str, end: int) -> bool:
        """Return whether the text ending at `end` is positioned like a comment section heading.

        It must be a subheading that either starts its box, or follows the article and precedes a list or container.
        """
        if self.box.number > self.n_boxes_at_last_word:
            return self.names[-1] in SUBHEADING_TAGS
        return (self.had_headline or self.box.in_post) and bool(
            _THREAD_START_PATTERN.match(html, end)
        )

    def _pop_through(self, name: str) -> None:
        remaining = max(self.counts[name] - 1, 0)
        while self.counts[name] > remaining:
            self.counts[self.names.pop()] -= 1
        while self.furniture and len(self.names) <= self.furniture[-1][0]:
            self.furniture.pop()
        while self.box_depths and len(self.names) <= self.box_depths[-1]:
            self.box_depths.pop()
            self.box.last = self.n_boxes
            self.box = self.box.parent


def _make_tag_token(name: str, box: Box) -> Token:
    return Token(
        name if name in BLOCK_TAGS or name in INLINE_TAGS else OTHER_TAG,
        "",
        name in BLOCK_TAGS,
        box,
    )


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Overlong numeric ones are replaced as invalid, as they can exceed Python's digit limit."""
    return (
        unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _classify_boilerplate(
    name: str, attributes: str, in_post: bool
) -> _BoilerplateConfidence | None:
    if name in _BOILERPLATE_TAGS:
        return _BoilerplateConfidence.CERTAIN
    if name in ("body", "html", "main"):
        return None
    values = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if "hidden" in values or "display:none" in values.get("style", "").lower().replace(
        " ", ""
    ):
        return _BoilerplateConfidence.CERTAIN
    if (
        values.get("aria-hidden") == "true"
        or values.get("aria-label", "").lower() in _BOILERPLATE_NAMES
    ):
        return _BoilerplateConfidence.LIKELY
    labels = (
        _CAMEL_CASE_BOUNDARY_PATTERN.sub(
            "-", " ".join(values.get(key, "") for key in ("class", "id", "role"))
        )
        .lower()
        .split()
    )
    label_words = [
        words
        for words in (re.findall("[a-z]+", label) for label in labels)
        if words and words[0] not in _MODIFIERS
    ]
    keywords = {
        variant
        for words in label_words
        for word in words
        for variant in (word, _AFFIX_PATTERN.sub("", word, count=1))
    }
    if (
        (name == "header" or keywords & _OUTER_BOILERPLATE_NAMES)
        and not in_post
        and not keywords & (_CONTENT_NAMES - {"main"})
    ):
        return _BoilerplateConfidence.CERTAIN
    is_labelled_content = any(
        map(_CONTENT_NAMES.issuperset, label_words)
    ) and _BOILERPLATE_NAMES.isdisjoint(labels)
    return (
        _BoilerplateConfidence.LIKELY
        if name == "form" or (keywords & _BOILERPLATE_NAMES and not is_labelled_content)
        else None
    )
