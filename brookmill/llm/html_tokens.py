"""Tokenize HTML into a flat sequence of tags and text. Malformed markup is parsed leniently, as in a browser."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

TEXT = "#text"

# HTML element categories: inline (no line break), void (no content), raw text (content is not parsed as markup)
# and implicitly closed (ended by the next opening tag of the same name).
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub"
    " sup time tt u var wbr button input select svg".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset("script style title textarea noscript iframe".split())
IMPLICITLY_CLOSED_TAGS = frozenset("p li dt dd td th tr option a".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, and keywords in a class, id or role, that mark an element as boilerplate rather than article content.
BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog template button select svg".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb"
    " breadcrumbs pagination header masthead footer contentinfo sidebar complementary widget related share social"
    " cookie cookies consent notice alert popup modal dialog newsletter subscribe signup search comment comments"
    " reply replies".split()
)

PLAIN, MAIN, ARTICLE = range(3)

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.I) for name in RAW_TEXT_TAGS
}
# Skip classes such as "has-sidebar" or "tag-ads", which describe the page rather than the element.
_NAME_WORD = re.compile(
    r"(?i:\b(?:has|with|no|tag|category)[-_]\S*)|([A-Z]?[a-z]+|[A-Z]+)"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_LONG_NUMERIC_ENTITY = re.compile(r"&#0*+(\d{0,8})\d*")


class DomPath(NamedTuple):
    """A block's position in the DOM.

    ``holder`` is its parent, ``shape`` is a hash of the tag names on the path from the root, and ``style`` is a hash
    of those tag names and their classes.
    """

    holder: Element | None = None
    shape: int = 0
    style: int = 0


@dataclass(slots=True, eq=False)
class Element:
    """A parsed HTML element.

    ``landmark`` and ``in_link`` are inherited. ``furniture`` is the outermost enclosing boilerplate element, which may
    be this element itself.
    """

    name: str
    parent: Element | None = None
    landmark: int = PLAIN
    in_link: bool = False
    is_furniture: bool = False
    is_header: bool = False
    nesting: DomPath = DomPath()
    furniture: Element | None = None

    def lineage(self) -> Iterator[Element]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


# (name, decoded text, owning element). The name is TEXT or a tag name, prefixed with a slash for closing tags.
Token = tuple[str, str, Element]


def tokenize(page: str) -> list[Token]:
    """Tokenize a page, dropping scripts, styles and comments. Boilerplate elements emit only their opening tag."""
    root = Element("")
    stack = [root]
    open_counts = Counter()
    elements = []
    tokens = []

    def close_element(name: str) -> Element:
        while True:
            element = stack.pop()
            open_counts[element.name] -= 1
            if element.name == name:
                return element

    for is_closing, name, content in _iter_markup(page):
        if name == TEXT:
            tokens.append((TEXT, content, stack[-1]))
        elif is_closing:
            tokens.append(
                (
                    f"/{name}",
                    "",
                    close_element(name) if open_counts[name] else stack[-1],
                )
            )
        else:
            if (
                name in IMPLICITLY_CLOSED_TAGS
                and open_counts[name]
                and _is_unclosed(name, stack)
            ):
                close_element(name)
            elements.append(_build_element(name, content, stack[-1]))
            tokens.append((name, "", elements[-1]))
            if (
                name not in VOID_TAGS
                and not content.endswith(("'/", '"/', " /"))
                and content != "/"
            ):
                stack.append(elements[-1])
                open_counts[name] += 1
    _mark_boilerplate(elements)
    return [
        (name, text, element)
        for name, text, element in tokens
        if element.furniture is None
        or element.furniture is element
        and name == element.name
    ]


def _iter_markup(page: str) -> Iterator[tuple[bool, str, str]]:
    """Yield ``(is_closing, name, attributes)`` for each tag and ``(False, TEXT, text)`` for each text node."""
    pos = 0
    while pos < len(page):
        match = _MARKUP.search(page, pos)
        text = page[pos : match.start() if match else None]
        if text:
            yield False, TEXT, _unescape_entities(text)
        if not match:
            return
        pos = match.end()
        name = (match[2] or "").lower()
        if name in RAW_TEXT_TAGS and not match[1]:
            pos = _RAW_TEXT_END_PATTERNS[name].search(page, pos).end()
        elif name:
            yield bool(match[1]), name, match[3]


def _unescape_entities(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. Truncate to eight, which is still out of the Unicode range.
        return html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#0\1", text))


def _is_unclosed(name: str, stack: list[Element]) -> bool:
    """Return whether a ``name`` element is open with at most a few inline elements above it on the stack."""
    return (
        next(
            (
                node.name
                for node in stack[:-9:-1]
                if node.name == name or node.name not in INLINE_TAGS
            ),
            "",
        )
        == name
    )


def _build_element(name: str, raw_attrs: str, parent: Element) -> Element:
    attrs = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(raw_attrs)
    }
    identifiers = (
        " ".join(attrs.get(key, "") for key in ("class", "id", "role")) if attrs else ""
    )
    keywords = (
        {word.lower() for word in _NAME_WORD.findall(identifiers)}
        if name not in ("html", "body")
        else set()
    )
    boilerplate_hints = (keywords & BOILERPLATE_KEYWORDS) | ({name} & BOILERPLATE_TAGS)
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        boilerplate_hints.add("hidden")
    if (
        name == "article"
        or attrs.get("role") == "article"
        or attrs.get("itemprop") == "articleBody"
    ):
        landmark = ARTICLE
    else:
        landmark = max(
            parent.landmark, MAIN if "main" in (name, attrs.get("role")) else PLAIN
        )
    in_link = parent.in_link or name == "a" and "href" in attrs
    dom_path = parent.nesting
    if name not in INLINE_TAGS:
        dom_path = DomPath(
            parent,
            hash((dom_path.shape, name)),
            hash((dom_path.style, name, attrs.get("class"))),
        )
    return Element(
        name,
        parent,
        landmark,
        in_link,
        bool(boilerplate_hints),
        boilerplate_hints == {"header"},
        dom_path,
    )


def _mark_boilerplate(elements: list[Element]) -> None:
    """Propagate boilerplate status to descendants, exempting main content wrappers and article headings."""
    wrappers = set()
    for element in reversed(elements):
        is_title = element.name == "h1" and element.landmark == ARTICLE
        if (
            element in wrappers
            or is_title
            or element.landmark == MAIN > element.parent.landmark
        ):
            element.is_furniture = element.is_header and element.landmark != PLAIN
            wrappers.add(element.parent)
    for element in elements:
        ancestor = element.parent.furniture
        if (
            element.name in HEADING_TAGS
            and ancestor
            and ancestor.is_header
            and ancestor.landmark != PLAIN
        ):
            ancestor = None
        is_boilerplate = element.is_furniture and not (
            element.is_header and element.name in HEADING_TAGS
        )
        element.furniture = ancestor or (element if is_boilerplate else None)
