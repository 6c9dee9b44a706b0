"""Parse an HTML page into text blocks, each with the path of its enclosing containers."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import groupby
from typing import NamedTuple

import xxhash

# Tag names grouped by role, based on the HTML standard.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noframes noembed".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section table td".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li menu "
    "ol p pre summary tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _TEXT_BLOCK_TAGS
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_DOCUMENT_STRUCTURE_TAGS = frozenset(["html", "head", "body"])
# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Non-semantic layout tags, and tags that indicate an article.
LAYOUT_TAGS = frozenset(["div", "table", "td"])
_ARTICLE_INDICATOR_TAGS = frozenset(["article", "h1", "main"])

# Boilerplate is identified by tag name, ARIA role, or a keyword in the class or id.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs colophon comment commentlist "
    "comments consent cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored submenu "
    "subscribe toolbar topbar topnav widget".split()
)
# A class such as "has-sidebar" describes the layout around the content and not the element itself.
_LAYOUT_KEYWORDS = frozenset(["has", "no", "with", "without", "category", "tag"])

# Minimum number of consecutive links, with no words between them, that can count as a menu.
_MIN_MENU_LINKS = 3
# A headline with less paragraph text than this is treated as a caption or site name rather than an article.
_MIN_ARTICLE_CHARS = 200

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_DIGITS = re.compile(r"\d+")
_WORD_CHARACTER = re.compile(r"\w")
# Eight digits are enough to detect an out-of-range code point, and Python's int() rejects thousands of digits.
_NUMERIC_CHAR_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True, eq=False, repr=False)
class Container:
    """An element that may contain the article. ``path_key`` is a hash of its normalised path from the root."""

    tag: str
    step: str
    parent: "Container | None"
    path_key: int

    def child(self, tag: str, attributes: dict[str, str]) -> "Container":
        """Create a child container. Numbers in class names vary between pages, so they are replaced with ``#``.

        A layout element without a class falls back to its id.
        """
        class_names = attributes.get("class") or (
            attributes.get("id", "") if tag in LAYOUT_TAGS else ""
        )
        step = ".".join(
            [tag, *sorted(set(_DIGITS.sub("#", class_names.lower()).split()))]
        )
        return Container(
            tag, step, self, xxhash.xxh64_intdigest(step.encode(), self.path_key) >> 1
        )

    @property
    def path(self) -> str:
        """The human-readable path, such as ``body>div.post-#>article``."""
        steps, container = [], self
        while container:
            steps.append(container.step)
            container = container.parent
        return ">".join(reversed(steps))


class Block(NamedTuple):
    """A text block, such as a paragraph, heading or list item, with its nearest enclosing container.

    ``bare_links`` is the link count if all words are inside links, otherwise 0. ``heading`` is the heading level, or 0.
    """

    text: str
    link_chars: int
    bare_links: int
    heading: int
    container: Container


class Page(NamedTuple):
    """A page's non-boilerplate blocks and containers, both in document order."""

    blocks: list[Block]
    containers: list[Container]


class _ParserSnapshot(NamedTuple):
    """Parser counters captured when an element is opened."""

    elements: int
    headlines: int
    paragraph_chars: int


class _OpenElement(NamedTuple):
    tag: str
    container: Container
    is_clutter: bool
    heading: int = 0
    suspected_since: _ParserSnapshot | None = None


def parse_page(html: str) -> Page:
    """Parse HTML in linear time, even if it is malformed or deeply nested.

    Some sites wrap the whole page in a form or an element with a boilerplate-like name such as "sidebar". If no other
    article is found, a second pass includes such an element when it contains a headline and most of the page's
    paragraph text.
    """
    reader = _read(html, wrappers=frozenset())
    if wrappers := reader.wrappers():
        reader = _read(html, wrappers)
    return Page(_remove_menus(reader.page.blocks), reader.page.containers)


def _remove_menus(blocks: list[Block]) -> list[Block]:
    """Remove unmarked menus: runs of link-only blocks that fill a container or sit directly in the body."""
    block_counts = Counter(block.container for block in blocks)
    content_blocks = []
    for (container, _), group in groupby(
        blocks, key=lambda block: (block.container, block.bare_links > 0)
    ):
        run = list(group)
        is_standalone = container.parent is None or len(run) == block_counts[container]
        if (
            not is_standalone
            or sum(block.bare_links for block in run) < _MIN_MENU_LINKS
        ):
            content_blocks += run
    return content_blocks


def _read(html: str, wrappers: frozenset[int]) -> "_Reader":
    reader = _Reader(wrappers)
    position = 0
    while match := _MARKUP.search(html, position):
        reader.add_text(html[position : match.start()])
        position = match.end()
        closing_slash, name, attributes = match.groups()
        if not name or (tag := name.lower()) in _DOCUMENT_STRUCTURE_TAGS:
            continue
        if closing_slash:
            reader.close(tag)
        elif tag not in _RAW_TEXT_TAGS:
            reader.open(tag, attributes)
        elif not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                html, position
            )
            position = end_tag.start() if end_tag else len(html)
    reader.add_text(html[position:])
    reader.finish()
    return reader


class _Reader:
    """Track the stack of open elements and the current block's text.

    Elements whose indices are in ``wrappers`` are never treated as boilerplate candidates.
    """

    def __init__(self, wrappers: frozenset[int]):
        body = Container("body", "body", None, 0)
        self.page = Page([], [body])
        self._wrappers = wrappers
        self._stack = [_OpenElement("body", body, False)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._links = 0
        self._has_plain_word = False
        self._elements = self._headlines = self._paragraph_chars = 0
        self._has_article = False
        self._chars_of_suspects: dict[int, int] = {}

    def wrappers(self) -> frozenset[int]:
        """Return the indices of boilerplate candidates that actually wrap the article."""
        if self._has_article:
            return frozenset()
        threshold = max(_MIN_ARTICLE_CHARS, self._paragraph_chars / 2)
        return frozenset(
            index
            for index, char_count in self._chars_of_suspects.items()
            if char_count > threshold
        )

    def add_text(self, text: str) -> None:
        if not text:
            return
        self._paragraph_chars += len(text) if self._open_tags["p"] else 0
        if self._stack[-1].is_clutter:
            return
        unescaped = (
            unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text))
            if "&" in text
            else text
        )
        self._pieces.append(unescaped)
        if self._open_tags["a"]:
            self._link_chars += len(unescaped)
        elif _WORD_CHARACTER.search(unescaped):
            self._has_plain_word = True

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            parent = self._stack[-1]
            bare_links = 0 if self._has_plain_word else self._links
            link_chars = min(self._link_chars, len(text))
            self.page.blocks.append(
                Block(text, link_chars, bare_links, parent.heading, parent.container)
            )
        self._pieces, self._link_chars, self._links, self._has_plain_word = (
            [],
            0,
            0,
            False,
        )

    def open(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1].tag, ()):
                self._pop()
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or (tag == "svg" and attribute_text.endswith("/")):
            return
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(attribute_text)
        }
        parent = self._stack[-1]
        in_article = self._open_tags["article"] > 0
        is_candidate = (
            self._elements not in self._wrappers
            and _is_boilerplate_candidate(tag, attributes, in_article)
        )
        # <main> holds the content regardless of its class, id or ancestors.
        is_boilerplate = (
            tag != "main" and (parent.is_clutter or is_candidate)
        ) or _is_boilerplate(tag, attributes, in_article)
        container = parent.container
        if tag in _CONTAINER_TAGS and not is_boilerplate:
            container = container.child(tag, attributes)
            self.page.containers.append(container)
        snapshot = (
            _ParserSnapshot(self._elements, self._headlines, self._paragraph_chars)
            if is_candidate
            else None
        )
        self._push(
            _OpenElement(
                tag,
                container,
                is_boilerplate,
                _HEADING_LEVELS.get(tag, parent.heading),
                snapshot,
            )
        )

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if not self._open_tags[tag]:
            return
        while self._stack[-1].tag != tag:
            if self._stack[-1].tag in _CONTAINER_TAGS:
                self.end_block()
            self._pop()
        self._pop()

    def finish(self) -> None:
        self.end_block()
        while len(self._stack) > 1:
            self._pop()

    def _push(self, element: _OpenElement) -> None:
        self._stack.append(element)
        self._open_tags[element.tag] += 1
        self._elements += 1
        self._headlines += element.tag == "h1"
        if not element.is_clutter:
            self._links += element.tag == "a"
            self._has_article |= element.tag in _ARTICLE_INDICATOR_TAGS

    def _pop(self) -> None:
        element = self._stack.pop()
        self._open_tags[element.tag] -= 1
        if (
            snapshot := element.suspected_since
        ) and self._headlines > snapshot.headlines:
            self._chars_of_suspects[snapshot.elements] = (
                self._paragraph_chars - snapshot.paragraph_chars
            )


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Return whether the element is hidden or has a boilerplate tag or ARIA role.

    A ``<header>`` inside an article is exempt from the tag check because it contains the headline.
    """
    if tag in _BOILERPLATE_TAGS and not (tag == "header" and in_article):
        return True
    if not attributes:
        return False
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    is_invisible = _INVISIBLE_STYLE.search(attributes.get("style", "")) is not None
    return is_invisible or attributes.get("role", "").lower() in _BOILERPLATE_ROLES


def _is_boilerplate_candidate(
    tag: str, attributes: dict[str, str], in_article: bool
) -> bool:
    """Return whether the element is a form or has a boilerplate keyword in its class or id.

    Candidates are treated as boilerplate unless they turn out to wrap the article.
    """
    if tag == "form":
        return True
    if not attributes:
        return False
    keywords = (
        _BOILERPLATE_KEYWORDS - {"header"} if in_article else _BOILERPLATE_KEYWORDS
    )
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        if words & keywords and not words & _LAYOUT_KEYWORDS:
            return True
    return False
