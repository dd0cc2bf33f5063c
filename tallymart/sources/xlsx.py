"""Parse the first sheet of an xlsx file. Runs on executors; cell values are interpreted later in Spark."""

from __future__ import annotations

import io
import lzma
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

TEXT = "text"
NUMBER = "number"
DATE = "date"
BOOLEAN = "boolean"

Cell = tuple[str, str | None]
"""A cell's kind and its value as text."""

# Exceptions raised by the zip, compression and XML layers for a corrupt or invalid workbook.
WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Built-in date format ids and maximum sheet dimensions, as defined by ECMA-376.
_DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}
_LAST_ROW, _LAST_COLUMN = 1_048_576, 16_384

_FORMAT_LITERAL = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each row's number and its cells keyed by column number, both 1-based. Skip error and empty cells."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_path = _read_relationships(archive, "")["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_path))
        parts = _read_relationships(archive, workbook_path)
        sheet_attrs = {
            _strip_namespace(name): value
            for name, value in workbook.findall("{*}sheets/{*}sheet")[0].items()
        }
        is_date1904 = any(
            options.get("date1904") in ("1", "true")
            for options in workbook.findall("{*}workbookPr")
        )
        string_items = (
            _iter_elements(archive, parts["sharedStrings"], "si")
            if "sharedStrings" in parts
            else ()
        )
        shared_strings = [_extract_text(item) for item in string_items]
        date_styles = (
            _find_date_styles(archive.read(parts["styles"]))
            if "styles" in parts
            else set()
        )

        row_number = 0
        for row in _iter_elements(archive, parts[sheet_attrs["id"]], "row"):
            row_number, position, cells = int(row.get("r", row_number + 1)), 0, {}
            for element in row:
                position = _parse_column_number(element.get("r", "")) or position + 1
                if cell := _cell(element, shared_strings, date_styles, is_date1904):
                    cells[position] = cell
            if not 0 < row_number <= _LAST_ROW or max(cells, default=0) > _LAST_COLUMN:
                raise ValueError(f"row {row_number} lies outside the sheet")
            yield row_number, cells


def _cell(
    element: Element,
    shared_strings: list[str],
    date_styles: set[str],
    is_date1904: bool,
) -> Cell | None:
    cell_type = element.get("t", "n")
    namespace = element.tag[:-1]
    if cell_type == "inlineStr":
        value = "".join(map(_extract_text, element.findall(namespace + "is")))
    else:
        value = element.findtext(namespace + "v")
        if value and cell_type == "s":
            value = shared_strings[int(value)]
    if not value or cell_type == "e":
        return None
    if cell_type == "n":
        return (
            (DATE, _parse_date_serial(value, is_date1904))
            if element.get("s", "0") in date_styles
            else (NUMBER, value)
        )
    if cell_type == "d":
        return DATE, value.partition("T")[0]
    return (BOOLEAN if cell_type == "b" else TEXT), value


def _parse_date_serial(serial: str, is_date1904: bool) -> str | None:
    """Convert an Excel date serial to an ISO date. In the 1900 system, serial 60 is the nonexistent 29 February 1900."""
    try:
        days = float(serial) // 1
        if days < 0 or (days in (0, 60) and not is_date1904):
            return None
        epoch = (
            date(1904, 1, 1) if is_date1904 else date(1899, 12, 31 if days < 60 else 30)
        )
        return (epoch + timedelta(days)).isoformat()
    except (OverflowError, ValueError):
        return None


def _extract_text(item: Element) -> str:
    """Extract the text of a plain or rich-text string, excluding phonetic hints."""
    runs = [item, *(child for child in item if _strip_namespace(child.tag) == "r")]
    text = "".join(
        node.text or ""
        for run in runs
        for node in run
        if _strip_namespace(node.tag) == "t"
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _find_date_styles(content: bytes) -> set[str]:
    """Return the indexes of cell styles whose number format includes a day or year."""
    styles = ElementTree.fromstring(content)
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERAL.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[custom_format.get("numFmtId")] = (
            "d" in format_code or "y" in format_code
        )
    format_ids = (style.get("numFmtId") for style in styles.findall("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    paths = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        paths[relationship.attrib["Id"]] = paths[
            relationship.attrib["Type"].rpartition("/")[2]
        ] = path
    return paths


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream a part's elements with the given tag, clearing each after use to free memory."""
    suffix = "}" + tag
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _parse_column_number(cell_ref: str) -> int:
    column_number = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_number = column_number * 26 + int(letter, 36) - 9
    return column_number


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]
