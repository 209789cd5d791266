"""Split an HTML page into one text line per block element and classify each line by page region."""

import html
import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple


class Region(IntEnum):
    UNMARKED = 0
    ARTICLE = 1
    # A container with a class or id inside the article, which may be article content or site boilerplate.
    INSET = 2
    ARTICLE_HEADER = 3
    FURNITURE = 4


class Line(NamedTuple):
    text: str
    region: Region
    mostly_links: bool


# HTML elements by parsing behaviour: void (no content), raw text (content is not markup) and block (starts a line).
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.I)
    for tag in "iframe noscript script style textarea title".split()
}
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_IMPLIED_END_TAGS = frozenset("dd dt li option td th tr".split())

# Tags, ARIA roles and class/id keywords that sites use to distinguish boilerplate from article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sharing
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_NAMES = frozenset("article body content entry main post story text".split())
_STATE_CLASS_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_REGION_HINT_PATTERN = re.compile("class|id|role|hidden|style", re.I)
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@lru_cache(4096)
def _classify_region(outer: Region, tag: str, attributes: str) -> Region:
    if tag in ("html", "body"):
        return outer
    attrs = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    # Ignore heading ids (derived from the heading text) and classes like "has-sidebar" (about the surrounding page).
    labels = [
        *attrs.get("class", "").split(),
        "" if tag in _HEADING_TAGS else attrs.get("id", ""),
    ]
    names = {
        name
        for label in labels
        if not label.startswith(_STATE_CLASS_PREFIXES)
        for name in re.findall("[a-z]+", label)
    }
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or re.search("display *: *none", attrs.get("style", ""))
    ):
        return Region.FURNITURE
    if (
        tag in _BOILERPLATE_TAGS
        or attrs.get("role") in _BOILERPLATE_ROLES
        or (names & _BOILERPLATE_NAMES and tag != "main")
    ):
        return Region.FURNITURE
    if tag == "header" or "header" in names:
        return Region.FURNITURE if outer == Region.UNMARKED else Region.ARTICLE_HEADER
    if tag in ("article", "main") or attrs.get("role") in ("article", "main"):
        return Region.ARTICLE
    if outer in (Region.ARTICLE, Region.INSET) and names and tag in ("div", "section"):
        return Region.ARTICLE if names & _ARTICLE_NAMES else Region.INSET
    return outer


def _unescape_html(raw: str) -> str:
    return (
        html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", raw)) if "&" in raw else raw
    )


class Page:
    """Parse an HTML page into ``title`` and ``lines`` in a single pass, tolerating unclosed and unmatched tags."""

    def __init__(self, source: str) -> None:
        self.title, self.lines = "", list[Line]()
        self._stack = [("", Region.UNMARKED)]
        self._open = Counter[str]()
        self._parts = list[str]()
        self._linked = 0
        self._region = Region.UNMARKED
        self._furniture = list[str]()
        pos = 0
        while match := _MARKUP_PATTERN.search(source, pos):
            self._add_text(source[pos : match.start()])
            pos = match.end()
            closing, tag, attributes = match.groups("")
            tag = tag.lower()
            if tag in _BLOCK_TAGS:
                self._end_line()
            if closing:
                self._close(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(source, pos)
                if tag == "title" and not self.title:
                    self.title = source[pos : end_match.start()].strip()
                pos = end_match.end()
            elif (
                tag
                and tag not in _VOID_TAGS
                and not (tag == "svg" and attributes.endswith("/"))
            ):
                self._enter(tag, attributes)
        self._add_text(source[pos:])
        self._end_line()

    def _enter(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close("p")
        if tag == "a" or (tag in _IMPLIED_END_TAGS and self._stack[-1][0] == tag):
            self._close(tag)
        region = self._stack[-1][1]
        if region != Region.FURNITURE:
            region = _classify_region(
                region,
                tag,
                attributes if _REGION_HINT_PATTERN.search(attributes) else "",
            )
        self._stack.append(
            (
                tag,
                (
                    Region.ARTICLE
                    if region == Region.ARTICLE_HEADER and tag in _HEADING_TAGS
                    else region
                ),
            )
        )
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while self._open[tag] > max(remaining, 0):
            closed_tag = self._stack.pop()[0]
            self._open[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self._end_line()

    def _add_text(self, raw: str) -> None:
        region = self._stack[-1][1]
        if raw and region >= Region.ARTICLE_HEADER:
            self._furniture.append(_unescape_html(raw))
        elif raw:
            self._parts.append(text := _unescape_html(raw))
            self._linked += len(text.strip()) if self._open["a"] else 0
            self._region = region

    def _end_line(self) -> None:
        """Flush buffered text to ``lines``. Boilerplate inside a block, such as a button, becomes a separate line."""
        for parts, region in (
            (self._parts, self._region),
            (self._furniture, Region.FURNITURE),
        ):
            if parts and (text := " ".join("".join(parts).split())):
                self.lines.append(Line(text, region, 3 * self._linked > 2 * len(text)))
            parts.clear()
        self._linked = 0
