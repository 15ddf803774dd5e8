"""Extract text, table cells, notes, properties and sections from DataFrames of Word files (``path, content``).

Files are parsed in their input partitions, with no shuffle, and a malformed file never fails the job. Columns
other than ``content`` are passed through.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quire.functions.text import WHITESPACE, has_text, tidy
from quire.operators.chunking import chunk_fixed, clean_text
from quire.sources.docx import (
    CELL,
    PARAGRAPH,
    ROW,
    TABLE,
    Package,
    UnreadablePackageError,
    W,
    body_text,
    iter_outermost,
    paragraph_text,
    get_child_val,
)

# Qualified XML names of the core properties to extract.
_PROPERTY_TAGS = (
    "{http://purl.org/dc/elements/1.1/}title",
    "{http://purl.org/dc/elements/1.1/}creator",
    "{http://schemas.openxmlformats.org/package/2006/metadata/core-properties}revision",
    "{http://purl.org/dc/terms/}created",
)
# Extracted text can be 1000x the size of its file, so tasks emit results in small batches.
_FILES_PER_BATCH = 64


def extract_text(files: DataFrame) -> DataFrame:
    """Extract the body ``text`` of each file. Unreadable files get null text and an ``error`` code.

    The error codes are ``not_zip``, ``no_main_part``, ``too_large``, ``has_dtd`` and ``bad_xml``.
    """
    return _read_packages(
        files,
        "text string, error string",
        lambda package: [(body_text(package.body), None)],
        lambda error: [(None, error)],
    )


def extract_tables(files: DataFrame) -> DataFrame:
    """Return one row per cell of each top-level table, with its position, text and column ``header``.

    A cell that continues a vertical merge repeats the text above it.
    """
    schema_ddl = "table_no int, row_no int, col_no bigint, col_span int, text string, header string"
    return _read_packages(files, schema_ddl, _parse_table_cells).withColumn(
        "col_no", expr("try_cast(col_no AS int)")
    )


def chunk_table_rows(cells: DataFrame) -> DataFrame:
    """Format each non-header table row as ``content``, with one ``header: text`` line per non-blank cell."""
    line = concat_ws(": ", when(has_text("header"), tidy("header")), tidy("text"))
    lines = sort_array(
        collect_list(struct("col_no", regexp_replace(line, "\n", " ").alias("line")))
    )
    data_cells = cells.where((col("row_no") > 0) & has_text("text"))
    return data_cells.groupBy("path", "table_no", "row_no").agg(
        array_join(lines["line"], "\n").alias("content")
    )


def extract_notes(files: DataFrame) -> DataFrame:
    """Return one row per footnote, comment, header and footer: ``kind, note_no, text, author``."""
    return _read_packages(
        files, "kind string, note_no int, text string, author string", _parse_notes
    )


def extract_properties(files: DataFrame) -> DataFrame:
    """Extract each readable file's ``title`` (default: file name), ``author``, ``revision`` and ``created_at``."""
    schema_ddl = "title string, author string, revision string, created_at timestamp"
    file_stem = regexp_replace(substring_index("path", "/", -1), r"(?i)\.docx\z", "")
    revision = when(
        col("revision").rlike(r"\A[0-9]{1,9}\z"), col("revision").cast("int")
    )
    properties = _read_packages(files, schema_ddl, _parse_properties)
    return properties.withColumns(
        {"title": coalesce("title", file_stem), "revision": revision}
    )


def chunk_sections(files: DataFrame, size: int = 500, overlap: int = 100) -> DataFrame:
    """Split each section into fixed-size chunks, with ``section_no`` and the heading path in ``headings``."""
    sections = _read_packages(
        files, "section_no int, headings array<string>, text string", _parse_sections
    )
    heading_path = array_join(transform("headings", tidy), " > ")
    return chunk_fixed(
        clean_text(sections).withColumn("headings", heading_path), size, overlap
    )


def _read_packages(
    files: DataFrame,
    schema_ddl: str,
    parser: Callable[[Package], Iterable[tuple]],
    on_error: Callable[[str], Iterable[tuple]] = lambda error: (),
) -> DataFrame:
    """Parse each file into rows with ``parser``, replacing ``content`` with the columns in ``schema_ddl``."""
    parsed_schema = StructType.fromDDL(schema_ddl)
    row_type = pa.struct(to_arrow_schema(parsed_schema))

    def parse_file(content: bytes) -> list[tuple]:
        try:
            return list(parser(Package(content)))
        except UnreadablePackageError as error:
            return list(on_error(str(error)))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                sub_batch = batch.slice(start, _FILES_PER_BATCH)
                parsed = pa.array(
                    map(parse_file, sub_batch["content"].to_pylist()),
                    pa.list_(row_type),
                )
                passthrough = sub_batch.drop_columns("content").take(
                    parsed.value_parent_indices()
                )
                yield pa.record_batch(
                    passthrough.columns + parsed.flatten().flatten(),
                    passthrough.column_names + parsed_schema.names,
                )

    return files.mapInArrow(
        parse_batches,
        StructType(files.drop("content").schema.fields + parsed_schema.fields),
    )


def _parse_table_cells(package: Package) -> Iterator[tuple]:
    for table_no, table in enumerate(iter_outermost(package.body, TABLE)):
        previous_texts, header_ends, headers = {}, [], []
        for row_no, row in enumerate(iter_outermost(table, ROW)):
            texts, col_no = {}, 0
            for cell in iter_outermost(row, CELL):
                span = max(
                    _parse_int32(get_child_val(cell, "tcPr", "gridSpan")) or 1, 1
                )
                continues_merge = (
                    get_child_val(cell, "tcPr", "vMerge") not in (None, "restart")
                    and col_no in previous_texts
                )
                texts[col_no] = text = (
                    previous_texts[col_no] if continues_merge else body_text(cell)
                )
                header_idx = bisect.bisect_right(header_ends, col_no)
                yield table_no, row_no, col_no, span, text, (
                    headers[header_idx] if header_idx < len(headers) else None
                )
                col_no += span
                if row_no == 0:
                    header_ends.append(col_no)
                    headers.append(text)
            previous_texts = texts


def _parse_notes(package: Package) -> Iterable[tuple]:
    raw_notes = [
        ("footnote", note.get(W + "id"), note, None)
        for note in package.elements("word/footnotes.xml", W + "footnote")
        if note.get(W + "type", "normal") == "normal"
    ]
    for note in package.elements("word/comments.xml", W + "comment"):
        raw_notes.append(("comment", note.get(W + "id"), note, note.get(W + "author")))
    for name in package.names:
        match = re.fullmatch(r"word/(header|footer)([0-9]+)\.xml", name)
        if match and (root := package.part(name)) is not None:
            raw_notes.append((*match.groups(), root, None))
    notes = {}
    for kind, raw_id, note, author in raw_notes:
        if (note_no := _parse_int32(raw_id)) is not None:
            notes.setdefault((kind, note_no), (kind, note_no, body_text(note), author))
    return notes.values()


def _parse_properties(package: Package) -> list[tuple]:
    values = {}
    for element in package.elements("docProps/core.xml"):
        if element.tag in _PROPERTY_TAGS:
            values.setdefault(
                element.tag, "".join(element.itertext()).strip(" \t\r\n") or None
            )
    *texts, created = map(values.get, _PROPERTY_TAGS)
    return [(*texts, _parse_timestamp(created or ""))]


def _parse_sections(package: Package) -> Iterator[tuple]:
    level_by_style = {}
    for style in package.elements("word/styles.xml", W + "style"):
        match = re.fullmatch(
            "heading ([1-9])", (get_child_val(style, "name") or "").lower()
        )
        if match and W + "styleId" in style.attrib:
            level_by_style.setdefault(style.get(W + "styleId"), int(match[1]))
    section_no, heading_path, blocks = 0, {}, []
    for block in iter_outermost(package.body, PARAGRAPH, TABLE):
        level = level_by_style.get(get_child_val(block, "pPr", "pStyle"))
        if level and (heading := paragraph_text(block)).strip(WHITESPACE):
            yield section_no, list(heading_path.values()), body_text(blocks)
            heading_path = {
                depth: text for depth, text in heading_path.items() if depth < level
            } | {level: heading}
            section_no, blocks = section_no + 1, []
        else:
            blocks.append(block)
    yield section_no, list(heading_path.values()), body_text(blocks)


def _parse_int32(text: str | None) -> int | None:
    """Parse a decimal string as a signed 32-bit integer, or return ``None`` if invalid or out of range."""
    match = re.fullmatch(r"\s*[+-]?[0-9]{1,20}\s*", text or "", re.ASCII)
    return int(text) if match and -(2**31) <= int(text) < 2**31 else None


def _parse_timestamp(text: str) -> datetime | None:
    """Parse an ISO 8601 timestamp and convert it to UTC, or return ``None`` if it is invalid or has no offset."""
    try:
        timestamp = datetime.fromisoformat(text)
        return (
            timestamp.astimezone(timezone.utc)
            if timestamp.tzinfo and "T" in text
            else None
        )
    except (ValueError, OverflowError):
        return None
