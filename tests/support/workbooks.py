"""A minimal xlsx writer and a simple reference parser for the sample workbooks."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal
from html import escape, unescape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

HEADERS = [
    "Código do Cliente",
    "CEP cliente",
    "data_doc",
    "cod_material",
    "material",
    "materialPackaging",
    "b2b status",
    "brand",
    "brand_desc",
    "valor",
]


class RawCellXml(str):
    """A cell's XML attributes and content, written verbatim."""


def build_workbook(
    rows: Sequence[Sequence],
    *,
    from_1904: bool = False,
    sheet_end: str = "</sheetData></worksheet>",
) -> bytes:
    """Build an xlsx file with the rows in its first worksheet, which is not ``sheet1.xml``. None skips a cell."""
    shared_strings: list[str] = []

    def render_cell(value: object) -> str:
        if isinstance(value, RawCellXml):
            return value
        if isinstance(value, bool):
            return f't="b"><v>{int(value)}</v>'
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            return f't="s"><v>{len(shared_strings) - 1}</v>'
        if isinstance(value, date):
            return f's="1"><v>{(value - _excel_epoch(from_1904)).days}</v>'
        return f"><v>{value}</v>"

    def render_row(row_number: int, values: Sequence) -> str:
        non_null_cells = (
            (_letters(index), value)
            for index, value in enumerate(values)
            if value is not None
        )
        cells_xml = "".join(
            f'<c r="{column}{row_number}" {render_cell(value)}</c>'
            for column, value in non_null_cells
        )
        return f'<row r="{row_number}">{cells_xml}</row>'

    def render_relationships(*targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="r{index}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{path}"/>'
            for index, (rel_type, path) in enumerate(targets)
        )
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(entries)}</Relationships>'

    rows_xml = "".join(
        render_row(row_number, values)
        for row_number, values in enumerate(rows, start=1)
    )
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
        '<sheets><sheet name="b" sheetId="2" r:id="r1"/><sheet name="a" sheetId="1" r:id="r0"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}{sheet_end}',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.00&quot; a day&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def read_sample_workbook(content: bytes) -> dict[int, dict[int, object]] | None:
    """Parse a sample workbook's first worksheet with regexes and return its values by row and column number."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    workbook_xml = parts["xl/workbook.xml"]
    rel_id = re.search(r'r:id="(\w+)"', workbook_xml)[1]
    sheet_xml = parts[
        "xl/"
        + re.search(
            f'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
        )[1]
    ]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )

    rows: dict[int, dict[int, object]] = {}
    for column, row_number, attributes, cell_xml in re.findall(
        r'<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', sheet_xml, re.DOTALL
    ):
        raw_value = "".join(re.findall("<v>(.*?)</v>", cell_xml))
        if 't="s"' in attributes or "inlineStr" in attributes:
            value = unescape(
                re.sub(
                    "<[^>]*>",
                    "",
                    shared_strings[int(raw_value)] if raw_value else cell_xml,
                )
            )
        elif 't="e"' in attributes:
            value = ""
        elif 't="b"' in attributes:
            value = raw_value == "1"
        elif re.search('s="[12]"', attributes):
            value = _excel_epoch('date1904="1"' in workbook_xml) + timedelta(
                int(raw_value)
            )
        else:
            value = Decimal(raw_value)
        if value != "":
            rows.setdefault(int(row_number), {})[ord(column) - ord("A") + 1] = value
    return rows


def _letters(index: int) -> str:
    return (_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _excel_epoch(from_1904: bool) -> date:
    return date(1904, 1, 1) if from_1904 else date(1899, 12, 30)
