"""Parse the XML parts of a .docx package (ECMA-376) and extract their text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

W = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
MAX_PART_BYTES = 16 * 2**20

PARAGRAPH = W + "p"
TABLE = W + "tbl"
ROW = W + "tr"
CELL = W + "tc"
_RUN, _TEXT = W + "r", W + "t"
# Excluded from the body text: tracked deletions and moves, ruby annotations and text boxes.
_SKIPPED_TAGS = {W + "del", W + "moveFrom", W + "rt", W + "txbxContent"}
# The whitespace characters that these elements represent inside a run.
_BREAK_CHARS_BY_TAG = {W + "tab": "\t", W + "br": "\n", W + "cr": "\n"}


class UnreadablePackageError(Exception):
    """Raised when a package or part cannot be read. The message is a short error code."""


class _RootReached(Exception):
    """Raised at the root element to stop parsing after the XML prolog."""


class Package:
    """An open Word file. Raises :class:`UnreadablePackageError` if its main part cannot be parsed."""

    def __init__(self, content: bytes):
        try:
            self._archive = zipfile.ZipFile(io.BytesIO(content))
        except Exception as exc:
            raise UnreadablePackageError("not_zip") from exc
        self.names = self._archive.namelist()
        if "word/document.xml" not in self.names:
            raise UnreadablePackageError("no_main_part")
        body = self._parse("word/document.xml").find(W + "body")
        self.body = Element(W + "body") if body is None else body

    def part(self, name: str) -> Element | None:
        """Return the root element of an optional part, or ``None`` if the part is missing or unreadable."""
        try:
            return self._parse(name)
        except UnreadablePackageError:
            return None

    def elements(self, name: str, tag: str | None = None) -> Iterable[Element]:
        """Iterate over the elements of an optional part in document order, filtered by ``tag`` if given."""
        root = self.part(name)
        return () if root is None else root.iter(tag)

    def _parse(self, name: str) -> Element:
        try:
            entry = self._archive.getinfo(name)
            data = self._inflate(entry) if entry.file_size <= MAX_PART_BYTES else None
        except Exception as exc:
            raise UnreadablePackageError("not_zip") from exc
        if data is None:
            raise UnreadablePackageError("too_large")
        try:
            _reject_dtd(data)
            return ElementTree.fromstring(data)
        except (
            ElementTree.ParseError,
            expat.ExpatError,
            LookupError,
            ValueError,
        ) as exc:
            raise UnreadablePackageError("bad_xml") from exc

    def _inflate(self, entry: zipfile.ZipInfo) -> bytes:
        # ECMA-376 allows only these two methods, and zipfile cannot limit the decompressed size of the others.
        if entry.compress_type not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
            raise zipfile.BadZipFile("unsupported compression")
        with self._archive.open(entry) as stream:
            return stream.read(MAX_PART_BYTES)


def _reject_dtd(data: bytes) -> None:
    """Raise if the XML declares a DTD. Only the prolog is scanned, which prevents entity expansion."""

    def on_doctype(*_: object) -> None:
        raise UnreadablePackageError("has_dtd")

    def on_root(*_: object) -> None:
        raise _RootReached

    parser = expat.ParserCreate()
    parser.StartDoctypeDeclHandler, parser.StartElementHandler = on_doctype, on_root
    try:
        parser.Parse(data, True)
    except _RootReached:
        pass


def iter_outermost(parent: Iterable[Element], *tags: str) -> Iterator[Element]:
    """Yield the outermost elements matching ``tags`` in document order, descending into wrapper elements."""
    stack = list(parent)[::-1]
    while stack:
        element = stack.pop()
        if element.tag in tags:
            yield element
        elif element.tag not in _SKIPPED_TAGS:
            stack += element[::-1]


def get_child_val(element: Element, *path: str) -> str | None:
    """Return the ``w:val`` of the child at ``path``: an empty string if unset, ``None`` if the child is missing."""
    for tag in path:
        element = element.find(W + tag)
        if element is None:
            return None
    return element.get(W + "val", "")


def paragraph_text(paragraph: Element) -> str:
    fragments = []
    stack = [(iter(paragraph), False)]
    while stack:
        children, in_run = stack[-1]
        for child in children:
            tag = child.tag
            if tag == _TEXT:
                fragments.append(child.text or "")
            elif in_run and tag in _BREAK_CHARS_BY_TAG:
                fragments.append(_BREAK_CHARS_BY_TAG[tag])
            elif len(child) and tag not in _SKIPPED_TAGS:
                stack.append((iter(child), tag == _RUN))
                break
        else:
            stack.pop()
    return "".join(fragments)


def body_text(body: Iterable[Element]) -> str:
    """Extract text at any nesting depth, joining paragraphs and table rows with newlines and cells with tabs."""
    fragments = []
    stack = [(enumerate(iter_outermost(body, PARAGRAPH, ROW)), "\n")]
    while stack:
        children, separator = stack[-1]
        for position, child in children:
            if position:
                fragments.append(separator)
            if child.tag == PARAGRAPH:
                fragments.append(paragraph_text(child))
                continue
            tags, child_separator = (
                ((CELL,), "\t") if child.tag == ROW else ((PARAGRAPH, ROW), "\n")
            )
            stack.append((enumerate(iter_outermost(child, *tags)), child_separator))
            break
        else:
            stack.pop()
    return "".join(fragments)
