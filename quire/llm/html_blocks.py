"""Split an HTML page into text blocks, tolerating malformed markup."""

from __future__ import annotations

import re
import sys
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate, takewhile
from typing import NamedTuple

# Block-level elements, void elements (no end tag), and elements implicitly closed by a sibling with the same tag.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li td th tr".split())
# Elements whose blocks are grouped with the surrounding text.
_PROSE_CONTAINER_TAGS = frozenset("blockquote dl figure ol ul".split())
# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply share sidebar signup social sponsor sponsored subscribe".split()
)
# Keywords that mark a class or id as a layout modifier rather than boilerplate, as in "has-sidebar".
_LAYOUT_KEYWORDS = frozenset("and has no with without".split())
# Exact classes or ids of the site header, and of content containers. Content names override an element's other names.
_HEADER_NAMES = frozenset("header site-header".split())
_CONTENT_NAMES = frozenset("article content entry main page story".split())
# Matches names that identify an article header rather than the site header.
_TITLE_HEADER = re.compile(r"\b(?:article|entry|post|story)[-_]*head", re.IGNORECASE)
# Minimum length for a text node to count as prose rather than a label or link.
_MIN_PROSE_CHARS = 80

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*>?|\Z)
           | [!?][^>]*>?
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_DIGITS = re.compile("[0-9]+")

SIDE, UNMARKED, MAIN, ARTICLE = range(4)


@dataclass(eq=False)
class Element:
    """An HTML element spanning tokens ``[start, stop)``.

    Elements share a ``kind`` if their paths from the root have the same tags and attributes, ignoring digits
    in the attributes.
    """

    name: str
    zone: int
    # Depth of the innermost block element, which may be this one.
    block_depth: int
    kind: int
    # Index of the outermost article element's start tag, or 0 if not inside an article.
    story: int
    start: int
    # Indices of the tags that open and close this element.
    opened: int
    closed: int = sys.maxsize
    stop: int = sys.maxsize


class Block(NamedTuple):
    """A text block with its link character count (``linked``), container element (``holder``) and token span."""

    text: str
    linked: int
    tag: str
    zone: int
    story: int
    holder: Element
    start: int
    stop: int


class Page:
    """A parsed page: its non-boilerplate ``blocks``, and ``tokens``, their words interleaved with block tags.

    Some sites wrap the whole page in a form or in an element named like "sidebar-left". If every ``h1`` is
    classified as boilerplate, the page is parsed again, this time keeping the elements that contain both an
    ``h1`` and most of the page's prose.
    """

    def __init__(self, html: str | None):
        leading_text, *parts = _MARKUP.split(html or "")
        tags = [
            ("", "", "", leading_text),
            *zip(parts[1::5], parts[2::5], parts[3::5], parts[4::5]),
        ]
        self._read(tags, set())
        if self._around_lost_titles and not any(
            block.tag == "h1" for block in self.blocks
        ):
            lengths = (len(text.strip()) for *_, text in tags)
            cum_prose = list(
                accumulate(
                    (length * (length >= _MIN_PROSE_CHARS) for length in lengths),
                    initial=0,
                )
            )
            spans = (
                (element.opened, min(element.closed, len(tags)))
                for element in self._around_lost_titles
            )
            self._read(
                tags,
                {
                    start
                    for start, stop in spans
                    if 2 * (cum_prose[stop] - cum_prose[start]) > cum_prose[-1]
                },
            )

    def _read(
        self, tags: list[tuple[str, str, str, str]], wrapper_indices: set[int]
    ) -> None:
        self.blocks: list[Block] = []
        self._parts, self._n_tokens, self._texts, self._linked = [], 0, [], 0
        self._open, self._open_names = [Element("", UNMARKED, 0, 0, 0, 0, 0)], Counter()
        self._around_lost_titles: set[Element] = set()
        for tag_idx, (closing_slash, name, attributes, text) in enumerate(tags):
            if closing_slash:
                self._close(tag_idx, name.lower())
            elif name:
                self._start(
                    tag_idx, name.lower(), attributes, tag_idx in wrapper_indices
                )
            if text:
                self._add_text(text)
        self._end_block("</>")
        self.tokens = " ".join(self._parts)

    def _add_text(self, text: str) -> None:
        if self._open[-1].zone != SIDE:
            self._texts.append(text := unescape(text))
            self._linked += len(text.strip()) if self._open_names.get("a") else 0

    def _end_block(self, tag: str) -> None:
        if words := "".join(self._texts).split():
            start, self._n_tokens = self._n_tokens, self._n_tokens + len(words)
            self._parts.append(text := " ".join(words))
            elem = self._open[depth := self._open[-1].block_depth]
            parent = self._around(depth)
            parent = (
                self._around(parent.block_depth)
                if parent.name in _PROSE_CONTAINER_TAGS
                else parent
            )
            self.blocks.append(
                Block(
                    text,
                    self._linked,
                    elem.name,
                    elem.zone,
                    elem.story,
                    parent,
                    start,
                    self._n_tokens,
                )
            )
        self._texts, self._linked = [], 0
        if self._open[-1].zone != SIDE:
            self._parts.append(tag)
            self._n_tokens += 1

    def _around(self, depth: int) -> Element:
        return self._open[self._open[max(depth - 1, 0)].block_depth]

    def _start(
        self, tag_idx: int, name: str, attributes: str, is_wrapper: bool
    ) -> None:
        if is_block := name in _BLOCK_TAGS:
            enclosing_tag = self._open[self._open[-1].block_depth].name
            if enclosing_tag == "p" or (
                enclosing_tag == name and name in _OPTIONAL_END_TAGS
            ):
                self._close(tag_idx, enclosing_tag)
            self._end_block(f"<{name}>")
        elif name == "br":
            self._add_text(" ")
        if name not in _VOID_TAGS and (
            is_block or name == "a" or not attributes.endswith("/")
        ):
            parent = self._open[-1]
            depth = len(self._open) if is_block else parent.block_depth
            path_hash = hash(
                (parent.kind, name, attributes and _DIGITS.sub("", attributes))
            )
            zone = _classify_zone(name, attributes, parent.zone)
            if is_wrapper and zone == SIDE:
                zone = (
                    parent.zone
                    if name == "form"
                    else _classify_zone(name, "", parent.zone)
                )
            if name == "h1" and zone == SIDE:
                title_ancestors = self._around_lost_titles
                title_ancestors.update(
                    takewhile(
                        lambda element: element not in title_ancestors,
                        reversed(self._open),
                    )
                )
            article_idx = parent.story or tag_idx * (zone == ARTICLE)
            self._open.append(
                Element(
                    name, zone, depth, path_hash, article_idx, self._n_tokens, tag_idx
                )
            )
            self._open_names[name] += 1

    def _close(self, tag_idx: int, name: str) -> None:
        depth = len(self._open)
        if self._open_names.get(name):
            depth = next(
                i for i in reversed(range(depth)) if self._open[i].name == name
            )
        if name in _BLOCK_TAGS or depth <= self._open[-1].block_depth:
            self._end_block(f"</{name}>")
        while len(self._open) > depth:
            self._open[-1].stop, self._open[-1].closed = self._n_tokens, tag_idx
            self._open_names[self._open.pop().name] -= 1


def _classify_zone(name: str, attributes: str, parent_zone: int) -> int:
    """Return an element's zone based on its tag, its attributes and its parent's zone."""
    if name == "main":
        return max(parent_zone, MAIN)
    is_site_header = (
        name == "header" and parent_zone < MAIN and not _TITLE_HEADER.search(attributes)
    )
    if parent_zone == SIDE or name in _BOILERPLATE_TAGS or is_site_header:
        return SIDE
    if attributes and name not in ("html", "body"):
        attr_values = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE.findall(attributes)
        }
        is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
            "style", ""
        ).replace(" ", "")
        if (
            is_hidden
            or attr_values.get("role") in _BOILERPLATE_ROLES
            or _has_boilerplate_name(attr_values)
        ):
            return SIDE
        if attr_values.get("role") == "main":
            parent_zone = max(parent_zone, MAIN)
    return ARTICLE if name == "article" else parent_zone


def _has_boilerplate_name(attributes: dict[str, str]) -> bool:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    for name in names if _CONTENT_NAMES.isdisjoint(names) else ():
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        if name in _HEADER_NAMES or (
            words & _BOILERPLATE_KEYWORDS and not words & _LAYOUT_KEYWORDS
        ):
            return True
    return False
