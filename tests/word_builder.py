"""Helpers for building minimal Word files. All content, including corrupt files, is synthetic test data."""

import io
import zipfile
from xml.sax.saxutils import escape

NAMESPACE = 'xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"'


def zip_archive(parts):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, data in parts.items():
            package.writestr(name, data)
    return buffer.getvalue()


def part(root_tag, inner_xml):
    return f"<w:{root_tag} {NAMESPACE}>{inner_xml}</w:{root_tag}>"


def docx(body, parts=None):
    return zip_archive(
        {
            "word/document.xml": part("document", f"<w:body>{body}</w:body>"),
            **(parts or {}),
        }
    )


def text_docx(text):
    return docx("".join(map(paragraph, text.split("\n"))))


def run(text):
    return f"<w:r><w:t>{escape(text)}</w:t></w:r>"


def paragraph(text, style=None):
    properties = f'<w:pPr><w:pStyle w:val="{style}"/></w:pPr>' if style else ""
    return f"<w:p>{properties}{run(text)}</w:p>"


def cell(text, properties=""):
    return f"<w:tc><w:tcPr>{properties}</w:tcPr>{paragraph(text)}</w:tc>"


def table(*rows):
    return (
        "<w:tbl>"
        + "".join(f"<w:tr>{''.join(cells)}</w:tr>" for cells in rows)
        + "</w:tbl>"
    )


def content_control(inner_xml):
    return f"<w:sdt><w:sdtPr/><w:sdtContent>{inner_xml}</w:sdtContent></w:sdt>"


def styles(names_by_id):
    entries = (
        f'<w:style w:styleId="{style_id}"><w:name w:val="{name}"/></w:style>'
        for style_id, name in names_by_id.items()
    )
    return {"word/styles.xml": part("styles", "".join(entries))}


def core_properties(inner_xml):
    namespaces = (
        'xmlns:cp="http://schemas.openxmlformats.org/package/2006/metadata/core-properties" '
        'xmlns:dc="http://purl.org/dc/elements/1.1/" xmlns:dcterms="http://purl.org/dc/terms/"'
    )
    return {
        "docProps/core.xml": f"<cp:coreProperties {namespaces}>{inner_xml}</cp:coreProperties>"
    }
