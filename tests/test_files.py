"""Tests for reading workbooks, goal files and landing folders. The corrupt files are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.plans.raw import load_goals, load_sales
from tallymart.queries.loading import (
    raw_sales_load,
    sales_flat_extra_columns,
    workbook_schema_inference,
)
from tallymart.schemas import SALES_SCHEMA
from tallymart.sources.goal_files import goal_lines
from tallymart.sources.landing import build_manifest, read_folder
from tallymart.sources.workbooks import (
    find_dropped_cells,
    infer_layouts,
    pivot_cells,
    read_workbooks,
    extract_raw_sales,
    parse_sales_sheets,
)
from tallymart.sources.xlsx import WORKBOOK_READ_ERRORS, iter_first_sheet_rows
from tests.support.compare import collect_sorted_rows
from tests.support.inputs import make_upload_rows, uploads, write_inputs
from tests.support.workbooks import (
    HEADERS,
    RawCellXml,
    read_sample_workbook,
    build_workbook,
)

RICH_TEXT = RawCellXml(
    't="inlineStr"><is><r><t>Ri</t></r><r><rPr><b/></rPr><t>ch</t></r><rPh><t>hint</t></rPh></is>'
)
ERROR = RawCellXml('t="e"><v>#VALUE!</v>')

CELL_READINGS = {
    "customer_id": [
        (7, 7),
        (7.0, 7),
        (RawCellXml("><v>7.5E3</v>"), 7500),
        (2**63 - 1, 2**63 - 1),
        (2**63, None),
    ]
    + [(7.5, None), ("7", None), (True, None), (date(2024, 1, 1), None), (ERROR, None)],
    "zip_raw": [
        (1310100, "01310100"),
        (123456789, "123456789"),
        ("1310100", "1310100"),
        (1.5, None),
    ],
    "date_raw": [
        (date(2024, 2, 29), "2024-02-29"),
        (RawCellXml('s="2"><v>45000.75</v>'), "2023-03-15"),
        (45000, "45000"),
    ]
    + [
        (RawCellXml(f's="1"><v>{serial}</v>'), day)
        for serial, day in [(59, "1900-02-28"), (60, None), (9e9, None)]
    ]
    + [
        (RawCellXml('t="d"><v>2024-01-05T10:00:00</v>'), "2024-01-05"),
        (RawCellXml('s="3"><v>45000</v>'), "45000"),
    ],
    "brand_desc": [
        (" A & B ", " A & B "),
        (RICH_TEXT, "Rich"),
        (RawCellXml('t="str"><f>A1</f><v>x</v>'), "x"),
    ]
    + [
        ("a_x000D_b", "a\rb"),
        ("", None),
        (False, None),
        (None, None),
        (1e21, "1" + "0" * 21),
    ],
    "b2b_status": [(True, True), (False, False), (1, None), ("true", None)],
    "amount": [
        (1.005, Decimal("1.01")),
        (-1.005, Decimal("-1.01")),
        (RawCellXml("><f>9/2</f><v>4.5</v>"), Decimal("4.5")),
    ]
    + [
        (1e-9, 0),
        (1e16, None),
        ("4.5", None),
        (RawCellXml("><f>9/2</f>"), None),
        (RawCellXml("><v>NaN</v>"), None),
    ],
}


@pytest.fixture(scope="module")
def samples(data_root) -> list[tuple[int, str, dict | None]]:
    table = pq.read_table(f"{data_root}/sf0.01/sales_workbooks.parquet").sort_by(
        "upload_id"
    )
    return [
        (row["upload_id"], row["file_name"], read_sample_workbook(row["file_bytes"]))
        for row in table.to_pylist()
    ]


def normalize_header(header: str) -> str:
    return header.translate(str.maketrans(" çã", "_ca"))


@pytest.mark.parametrize("column", CELL_READINGS)
def test_cells_load_only_when_compatible_with_column_type(spark, column):
    header = dict(zip(SALES_SCHEMA, HEADERS))[column]
    content = build_workbook(
        [
            ["extra", header, "brand"],
            *([0, cell, 1] for cell, _ in CELL_READINGS[column]),
        ]
    )
    sales = extract_raw_sales(parse_sales_sheets(uploads(spark, ("a.xlsx", content))))
    assert collect_sorted_rows(sales, "sheet_row", column) == [
        (n, value) for n, (_, value) in enumerate(CELL_READINGS[column], 2)
    ]


def test_parses_1904_date_system(spark):
    content = build_workbook([["data_doc"], [date(2024, 2, 29)]], from_1904=True)
    assert collect_sorted_rows(
        extract_raw_sales(parse_sales_sheets(uploads(spark, ("a.xlsx", content)))),
        "date_raw",
    ) == [("2024-02-29",)]


def test_folder_load_quarantines_invalid_files(spark, layer, tmp_path):
    valid_workbook = build_workbook(
        [["valor", "note"], [1], [], [None, "no sale here"], [1]]
    )
    files = {
        "vendas 1 (cópia) 50%+.xlsx": valid_workbook,
        "header only.xlsx": build_workbook([HEADERS]),
        "no header.xlsx": build_workbook([[], [1]]),
        "collide.xlsx": build_workbook([["valor", "a b", "a_b"], [1]]),
        "cut.xlsx": valid_workbook[:300],
        "cut sheet.xlsx": build_workbook([["valor"], *[[1]] * 6000], sheet_end="<row"),
        "empty one.xlsx": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    for _ in range(2):
        sales = load_sales(layer, str(tmp_path)).read()
        expected = [
            ("vendas 1 (cópia) 50%+.xlsx", row_number, 1) for row_number in (2, 5)
        ]
        assert (
            collect_sorted_rows(sales, "file_name", "sheet_row", "amount") == expected
        )
    reasons = dict(
        collect_sorted_rows(layer.table("rejected_files").read(), "file_name", "reason")
    )
    assert list(reasons) == [
        "collide.xlsx",
        "cut sheet.xlsx",
        "cut.xlsx",
        "empty one.xlsx",
    ]
    assert (
        "collide" in reasons["collide.xlsx"]
        and "not a readable workbook" in reasons["cut.xlsx"]
    )


def test_empty_folder_produces_empty_tables(layer, tmp_path):
    assert (
        collect_sorted_rows(load_sales(layer, str(tmp_path)).read())
        == collect_sorted_rows(load_goals(layer, str(tmp_path)).read())
        == []
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 10_000), st.integers(0, 255)), min_size=1, max_size=4
    )
)
def test_corrupt_workbook_parses_or_raises_known_read_error(mutations):
    content = bytearray(build_workbook([HEADERS, [1, "x", date(2024, 1, 1)]]))
    for position, byte in mutations:
        content[position % len(content)] = byte
    try:
        assert len(list(iter_first_sheet_rows(bytes(content)))) == 2
    except WORKBOOK_READ_ERRORS:
        pass


def test_sample_workbook_load_matches_reference_reader(spark, data_root, samples):
    def cast_cell(column, value):
        is_integer = isinstance(value, Decimal) and value == int(value)
        if SALES_SCHEMA[column] == "bigint":
            return int(value) if is_integer else None
        if column == "amount":
            return (
                value.quantize(Decimal("0.01"), ROUND_HALF_UP)
                if isinstance(value, Decimal)
                else None
            )
        if column == "b2b_status":
            return value if isinstance(value, bool) else None
        if is_integer:
            return str(int(value)).zfill(8 if column == "zip_raw" else 0)
        return str(value) if isinstance(value, str | date) else None

    expected = []
    for name, sheet in sorted({name: sheet for _, name, sheet in samples}.items()):
        positions = (
            {
                normalize_header(header): position
                for position, header in sheet[1].items()
            }
            if sheet
            else {}
        )
        if sheet and len(positions) == len(sheet[1]):
            for row_number, cells in list(sheet.items())[1:]:
                raw_values = (
                    cells.get(positions.get(normalize_header(header)))
                    for header in HEADERS
                )
                values = list(map(cast_cell, SALES_SCHEMA, raw_values))
                expected += (
                    [(name, row_number, *values)] if values != [None] * 10 else []
                )
    assert collect_sorted_rows(raw_sales_load(spark, f"{data_root}/sf0.01")) == expected


def test_sample_schema_inference_matches_reference_reader(spark, data_root, samples):
    expected = []
    for upload_id, _, sheet in samples:
        for position, header in sheet[1].items() if sheet else ():
            values = [
                cells[position]
                for row_number, cells in sheet.items()
                if row_number > 1 and position in cells
            ]
            cell_types = {
                {bool: "boolean", date: "date", Decimal: "double", str: "string"}[
                    type(value)
                ]
                for value in values
            }
            dtype = "string" if len(cell_types) > 1 else min(cell_types, default=None)
            dtype = (
                "bigint"
                if dtype == "double" and all(value == int(value) for value in values)
                else dtype
            )
            expected.append(
                (
                    upload_id,
                    position,
                    header,
                    normalize_header(header),
                    len(values),
                    dtype,
                )
            )
    assert (
        collect_sorted_rows(workbook_schema_inference(spark, f"{data_root}/sf0.01"))
        == expected
    )


def test_schema_inference_handles_mixed_empty_and_unnamed_columns(spark):
    content = build_workbook(
        [
            ["Descrição", None, "when", "void"],
            [1, 5, date(2024, 1, 1), ERROR],
            [2.5, 5, 45000, ""],
        ]
    )
    layout = infer_layouts(uploads(spark, ("a.xlsx", content)))
    expected = [
        (1, "Descricao", 2, "double"),
        (3, "when", 2, "string"),
        (4, "void", 0, None),
    ]
    assert (
        collect_sorted_rows(
            layout, "position", "column_name", "filled", "inferred_type"
        )
        == expected
    )


def test_workbooks_with_any_schema_round_trip_without_data_loss(spark, layer):
    first = build_workbook(
        [
            ["valor", None, "file name", "dia útil"],
            [1, True, "x", date(2024, 1, 2)],
            [],
            [2, "y"],
        ]
    )
    second = build_workbook([["Valor", "x y", "x_y"], [2.5, None, "z"]])
    wide = build_workbook([[f"h{i}" for i in range(2001)], range(2001)])
    files = uploads(spark, ("a", first), ("b", second), ("wide", wide), ("d", b""))
    cells = layer.table("cells").overwrite(read_workbooks(files)).read()
    assert collect_sorted_rows(cells.where("file_name != 'wide'")) == [
        ("a", 2, 1, "valor", "bigint", "1"),
        ("a", 2, 2, "column_2", "string", "true"),
        ("a", 2, 3, "file_name", "string", "x"),
        ("a", 2, 4, "dia_útil", "date", "2024-01-02"),
        ("a", 4, 1, "valor", "bigint", "2"),
        ("a", 4, 2, "column_2", "string", "y"),
        ("b", 2, 1, "Valor", "double", "2.5"),
        ("b", 2, 3, "x_y", "string", "z"),
    ]
    assert cells.where("column_name = concat('h', value)").count() == 2001
    pivoted = pivot_cells(cells, ["valor", "h2000"])
    assert collect_sorted_rows(pivoted) == [
        ("a", 2, "1", None),
        ("a", 4, "2", None),
        ("wide", 2, None, "2000"),
    ]


def test_flat_table_includes_extra_columns(spark, tmp_path):
    rows = [
        ["valor", "seller note", None, "Valor"],
        [1, "late", True, 2.5],
        [2, ERROR],
        [None, "no sale"],
    ]
    files = make_upload_rows([("a", build_workbook([*rows, [3, date(2024, 1, 2)]]))])
    flat_sales = sales_flat_extra_columns(
        spark, write_inputs(tmp_path, {"sales_workbooks": files})
    )
    assert collect_sorted_rows(
        flat_sales,
        "sheet_row",
        "amount",
        "position",
        "column_name",
        "number_value",
        "text_value",
    ) == [
        (2, 1, 2, "seller_note", None, "late"),
        (2, 1, 3, None, None, "true"),
        (2, 1, 4, "Valor", 2.5, None),
        (3, 2, None, None, None, None),
        (5, 3, 2, "seller_note", None, "2024-01-02"),
    ]


def test_find_dropped_cells_reports_values_loaded_as_null(spark):
    content = build_workbook(
        [["valor", "brand", "note"], ["4,50", 1.5, "x"], [ERROR, 1], [2]]
    )
    dropped = find_dropped_cells(
        uploads(
            spark,
            ("a", content),
            ("rejected", build_workbook([["valor", "valor"], ["x"]])),
        )
    )
    assert collect_sorted_rows(dropped) == [
        ("a", 2, "amount", "text", "4,50"),
        ("a", 2, "brand_id", "number", "1.5"),
    ]


def test_goal_lines_preserve_raw_text(spark):
    text = '\ufeff"Ano";Marca;x;Meta\r\n 2024 ;"A; ""B""";;1,5;more\r\n\r\n;;;\n2025;5" can\n"";"open;;7'
    files = {"a.csv": text, "b.csv": "Marca\nA\n", "c.csv": b"Marca\n\xff", "d.csv": ""}
    lines = goal_lines(uploads(spark, *files.items()))
    assert collect_sorted_rows(lines.drop("file_name")) == [
        (1, 2, 'A; "B"', "1,5", " 2024 "),
        (1, 4, None, None, None),
        (1, 5, '5" can', None, "2025"),
        (1, 6, '"open', "7", None),
        (2, 2, "A", None, None),
        (3, 2, "\ufffd", None, None),
    ]


def test_builds_manifest_from_folder_with_glob_filter(spark, tmp_path):
    for name, content in {
        "a b.csv": "same",
        "copy.csv": "same",
        "empty.csv": "",
        "other.txt": "same",
    }.items():
        (tmp_path / name).write_text(content)
    manifest = build_manifest(read_folder(spark, str(tmp_path), "*.csv"), "goals")
    expected = [("a b.csv", 4, 1, 1), ("copy.csv", 4, 1, 1), ("empty.csv", 0, 1, 0)]
    assert (
        collect_sorted_rows(manifest, "file_name", "length", "uploads", "copies")
        == expected
    )
