"""Tests for individual Word parsing rules. All documents, including the corrupt ones, are synthetic."""

from datetime import datetime, timezone

import pytest

from quire.operators import word
from quire.sources.docx import (
    MAX_PART_BYTES,
    Package,
    UnreadablePackageError,
    body_text,
)
from quire.sources.tables import SCHEMAS
from quire.sources.word_folder import read_word_folder, write_file_tree
from tests.support import assert_rows, create_df
from tests.word_builder import (
    NAMESPACE,
    zip_archive,
    cell,
    content_control,
    core_properties,
    docx,
    paragraph,
    part,
    run,
    styles,
    table,
)

DTD = '<!DOCTYPE d [<!ENTITY a "aaaa"><!ENTITY b "&a;&a;&a;">]>'
BODY_CASES = {
    "split runs": (f"<w:p>{run('Wo')}{run('rd ')}</w:p>", "Word "),
    "empty paragraphs": (f"<w:p/>{paragraph('a')}<w:p/>", "\na\n"),
    "empty body": ("<w:sectPr/>", ""),
    "breaks": (
        "<w:p><w:pPr><w:tabs><w:tab/></w:tabs></w:pPr><w:r><w:tab/><w:br/><w:cr/></w:r></w:p>",
        "\t\n\n",
    ),
    "tracked changes": (
        f"<w:p><w:del>{run('x')}</w:del><w:ins>{run('a')}</w:ins><w:moveFrom>{run('y')}</w:moveFrom></w:p>",
        "a",
    ),
    "ruby": (
        f"<w:p><w:r><w:ruby><w:rt>{run('かん')}</w:rt><w:rubyBase>{run('漢')}</w:rubyBase></w:ruby></w:r></w:p>",
        "漢",
    ),
    "text box": (
        f"<w:p><w:r><w:pict><w:txbxContent>{paragraph('x')}</w:txbxContent></w:pict></w:r></w:p>",
        "",
    ),
    "field code": (
        f"<w:p><w:r><w:instrText>PAGE</w:instrText></w:r>{run('3')}</w:p>",
        "3",
    ),
    "content controls": (
        content_control(paragraph("a") + content_control(paragraph("b"))),
        "a\nb",
    ),
    "foreign namespace": (
        '<w:p><w:r><t xmlns="urn:other">x</t><w:t>a</w:t></w:r></w:p>',
        "a",
    ),
    "nested table": (
        table(
            [
                cell("a"),
                f"<w:tc>{table([cell('b'), cell('c')])}{paragraph('d')}</w:tc>",
            ],
            [cell(""), cell("e")],
        ),
        "a\tb\tc\nd\n\te",
    ),
    "very deep nesting": (
        "<w:tbl><w:tr><w:tc>" * 2000 + paragraph("a") + "</w:tc></w:tr></w:tbl>" * 2000,
        "a",
    ),
}
UNREADABLE_CASES = [
    (b"plain text", "not_zip"),
    (docx(paragraph("cut short"))[:-30], "not_zip"),
    (zip_archive({"xl/workbook.xml": "<a/>"}), "no_main_part"),
    (zip_archive({"word/document.xml": DTD + " " * MAX_PART_BYTES}), "too_large"),
    (zip_archive({"word/document.xml": DTD + "<broken>&b;"}), "has_dtd"),
    (
        zip_archive({"word/document.xml": (DTD + "<d>&b;</d>").encode("utf-16")}),
        "has_dtd",
    ),
    (docx("<w:p>"), "bad_xml"),
    (zip_archive({"word/document.xml": ""}), "bad_xml"),
    (
        zip_archive(
            {"word/document.xml": '<?xml version="1.0" encoding="no-such"?><a/>'}
        ),
        "bad_xml",
    ),
]


def files(spark, *contents):
    return create_df(
        spark,
        [(f"f/{n}.DOCX", content) for n, content in enumerate(contents)],
        "path string, content binary",
    )


@pytest.mark.parametrize("body, text", BODY_CASES.values(), ids=BODY_CASES)
def test_body_text(body, text):
    assert body_text(Package(docx(body)).body) == text


def test_body_text_ignores_namespace_prefixes_and_xml_comments():
    default_namespace = NAMESPACE.replace(":w=", "=")
    xml = f"<!-- <!DOCTYPE x> --><document {default_namespace}><body><p><r><t>a</t></r></p></body></document>"
    assert body_text(Package(zip_archive({"word/document.xml": xml})).body) == "a"


@pytest.mark.parametrize(
    "content, reason", UNREADABLE_CASES, ids=[reason for _, reason in UNREADABLE_CASES]
)
def test_unreadable_files_report_first_error(content, reason):
    with pytest.raises(UnreadablePackageError, match=reason):
        Package(content)


def test_single_byte_corruption_does_not_fail_job(spark):
    valid_docx = docx(paragraph("text"))
    corrupt_files = [
        valid_docx[:n] + bytes([valid_docx[n] ^ 0xFF]) + valid_docx[n + 1 :]
        for n in range(len(valid_docx))
    ]
    result_df = word.extract_text(files(spark, None, *corrupt_files))
    assert (
        result_df.filter("if(error IS NULL, text = 'text', text IS NULL)").count()
        == len(corrupt_files) + 1
    )


def test_extract_tables_handles_column_spans_and_vertical_merges(spark):
    grid_span = '<w:gridSpan w:val="{}"/>'.format
    merge_restart = '<w:vMerge w:val="restart"/>'
    merge_continue = "<w:vMerge/>"
    rows = (
        [cell("A", grid_span(2)), cell("B", merge_continue)],
        [
            cell("x", merge_restart),
            cell("y", grid_span("0")),
            cell("z", grid_span("two")),
            cell("extra"),
        ],
        [
            cell("", merge_continue),
            content_control(cell("w", grid_span(3))),
            cell("own", merge_continue),
        ],
        [cell("", '<w:vMerge w:val="continue"/>')],
    )
    cells_df = word.extract_tables(
        files(spark, docx("<w:tbl/>" + content_control(table(*rows))))
    ).filter("table_no = 1")
    assert_rows(
        cells_df.drop("path", "table_no"),
        [
            *[(0, 0, 2, "A", None), (0, 2, 1, "B", None)],
            *[
                (1, 0, 1, "x", "A"),
                (1, 1, 1, "y", "A"),
                (1, 2, 1, "z", "B"),
                (1, 3, 1, "extra", None),
            ],
            *[(2, 0, 1, "x", "A"), (2, 1, 3, "w", "A"), (2, 4, 1, "own", None)],
            (3, 0, 1, "x", "A"),
        ],
    )


def test_extract_notes_skips_invalid_ids_and_parts(spark):
    attributes = [
        'w:id="0" w:type="separator"',
        'w:id="1"',
        'w:id="1"',
        'w:id="x"',
        "",
        'w:id="99999999999"',
    ]
    footnotes = "".join(
        f"<w:footnote {note_attrs}>{paragraph(str(n))}</w:footnote>"
        for n, note_attrs in enumerate(attributes)
    )
    parts = {
        "word/footnotes.xml": part("footnotes", footnotes),
        "word/comments.xml": part(
            "comments", '<w:comment w:id="-2" w:author="staff1"/>'
        ),
        "word/header2.xml": part("hdr", paragraph(" top ")),
        "word/header.xml": part("hdr", paragraph("no number")),
        "word/footer1.xml": DTD + part("ftr", paragraph("has a DTD")),
        "word/footer2.xml": "<broken",
    }
    notes_df = word.extract_notes(
        files(spark, docx("", parts), docx("<w:p>", parts))
    ).drop("path")
    assert_rows(
        notes_df,
        [
            ("footnote", 1, "1", None),
            ("comment", -2, "", "staff1"),
            ("header", 2, " top ", None),
        ],
    )


def test_extract_properties_falls_back_on_invalid_values(spark):
    def make_docx_with_properties(title, revision, created):
        titles_xml = f"<dc:title>{title}</dc:title><dc:title>second</dc:title>"
        metadata_xml = f"<cp:revision>{revision}</cp:revision><dcterms:created>{created}</dcterms:created>"
        return docx("", core_properties(titles_xml + metadata_xml))

    contents = (
        make_docx_with_properties(" Ｔitle\n", " 007 ", "2024-02-29T09:00:00.5+09:00"),
        make_docx_with_properties(" ", "１２", "2023-02-29T00:00:00Z"),
        make_docx_with_properties("a", "1234567890", "2024-02-01T00:00:00"),
        make_docx_with_properties("b", "-1", "0001-01-01T00:00:00+09:00"),
        docx("", {"docProps/core.xml": "<broken"}),
    )
    assert_rows(
        word.extract_properties(files(spark, *contents)).select(
            "title", "revision", "created_at"
        ),
        [("Ｔitle", 7, datetime(2024, 2, 29, 0, 0, 0, 500000, timezone.utc))]
        + [(title, None, None) for title in ("1", "a", "b", "4")],
    )


def test_section_chunks_include_heading_hierarchy(spark):
    blocks = [
        *(
            paragraph("before"),
            paragraph(" A ", "h1"),
            paragraph("B", "h3"),
            paragraph(" ", "h1"),
            paragraph("b"),
        ),
        table([f"<w:tc>{paragraph('in a table', 'h1')}</w:tc>"]),
        *(
            content_control(paragraph("C", "h2")),
            paragraph("c", "ten"),
            paragraph("D", "h1"),
            paragraph("d" * 501),
        ),
    ]
    styles_part = styles(
        {"h1": "Heading 1", "h2": "heading 2", "h3": "HEADING 3", "ten": "heading 10"}
    )
    chunks_df = word.chunk_sections(
        files(
            spark,
            docx("".join(blocks), styles_part),
            docx(paragraph("no styles", "h1")),
        )
    )
    assert_rows(
        chunks_df.select("section_no", "chunk_no", "headings", "content"),
        [
            *[
                (0, 0, "", "before"),
                (2, 0, "A > B", "b\nin a table"),
                (3, 0, "A > C", "c"),
            ],
            *[(4, 0, "D", "d" * 500), (4, 1, "D", "d" * 101), (0, 0, "", "no styles")],
        ],
    )


def test_file_tree_round_trips_special_characters_and_blocks_path_traversal(
    spark, tmp_path
):
    root = tmp_path / "raw [文書] 100%"
    modified_at = datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
    paths = ["a/b c/文書 #1.DocX", "a/~$lock.docx", "a/notes.txt", "../escaped.docx"]
    write_file_tree(
        create_df(
            spark,
            [(path, modified_at, 1, b"x") for path in paths],
            SCHEMAS["word_files"],
        ),
        str(root),
    )
    assert_rows(read_word_folder(spark, f"{root}/"), [(paths[0], modified_at, 1, b"x")])
    assert list(tmp_path.iterdir()) == [root]
