"""Small test inputs. All sales, names, addresses and malformed responses are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallymart.operators.cleaning import parse_sales
from tallymart.operators.goals import get_valid_goals
from tallymart.queries.inputs import INPUT_SCHEMAS
from tallymart.schemas import (
    GOALS_SCHEMA,
    STAGED_SALES_SCHEMA,
    UPLOADS_SCHEMA,
    Schema,
    to_ddl,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}

DEFAULT_SALE = {
    "customer_id": 1,
    "zip_raw": "01310-100",
    "date_raw": "2024-06-15",
    "material_id": 7,
    "material_type": "can",
    "material_packaging": "350",
    "b2b_status": True,
    "brand_id": 1,
    "brand_desc": "A",
    "amount": 10,
    "loaded_at": datetime(2024, 6, 16),
}

EDGE_CASE_VALUES = {
    "customer_id": [None, 0, -5, 2**63 - 1, *range(1, 30), *[1] * 15],
    "zip_raw": [
        None,
        "",
        "N/A",
        "1310100",
        "01310-100",
        "cep 01.310-100",
        "00000000",
        "１２３４５６７８",
        "9" * 40,
    ]
    + [f"2000{number:04}" for number in range(1, 14)],
    "date_raw": [
        None,
        "",
        "31/2/2024",
        "29/2/2024",
        "2023-02-29",
        "2024-1-5",
        "5/1/24",
        " 2024-01-05",
        "2024-01-05\n",
    ]
    + [
        "0000-01-01",
        "1/1/0000",
        "2024-13-01",
        "45408",
        "2015-12-31",
        "1/1/2033",
        "2024-09-08",
        "31/05/2024",
    ]
    + [
        f"{month + 3}/{month}/{year}"
        for year in (2023, 2024, 2025)
        for month in range(1, 13, 2)
    ]
    * 2,
    "material_id": [None, 1, 2, 3],
    "material_type": [None, "N/A", "", "can", "Can"],
    "material_packaging": [
        None,
        "N/A",
        "",
        "350",
        " 350 ",
        "+350",
        "-1",
        "350.0",
        "350\t",
        "2147483648",
        "３５０",
    ],
    "b2b_status": [None, True, False],
    "brand_id": [None, -1, 1, 2, 3, 4, 5, 6],
    "brand_desc": [
        None,
        "N/A",
        "",
        "A",
        "A",
        "A",
        "A",
        "a ",
        "Ébano",
        "E\u0301BANO",
        "B;C",
    ]
    + ["Ａ", "\U0001f37a", "x" * 5000],
    "amount": [
        None,
        0,
        "0.01",
        "-0.01",
        "1.00",
        "1.01",
        "2.50",
        "-2.50",
        "33.33",
        "100",
        "-100",
        "987654321.99",
    ],
    "loaded_at": [
        datetime(2025, 6, 1) + timedelta(days=days)
        for days in (-400, -266, -61, -31, -30, 0, 1, 45)
    ],
}
EDGE_CASE_GOALS = [
    ("A", "1000", "2024"),
    ("A", " +2000.505 ", " 2025 "),
    ("A", "oops", "2025"),
    ("A", "0", "2023"),
    ("A", "7", "2026"),
    ("A", "7", "2147483647"),
    ("A", "7", "-1900"),
    ("N/A", "50", "2024"),
    ("N/A", "9", "-1"),
    ("", "0.07", "2024"),
    ("Ébano", "-300.25", "2024"),
    ("Ébano", "999999999999.99", "2025"),
    ("ébano", "5", "2025"),
    ("B;C", "10", "2024"),
    ("B;C", "10", "+2024"),
    ("B;C", "1,5", "2025"),
    ("B;C", "1234567890123456", "2023"),
    ("B;C", "1.", "2026"),
    ("B;C", "1", "2025.0"),
    (None, "1", "2024"),
    (None, None, None),
]
EDGE_CASE_RESPONSES = [
    ("01310100", 200, 2000, '{"localidade": "S\\u00e3o Bento",\n "uf": "XA"}'),
    ("20000001", 200, 2001, '{"localidade": "Late", "uf": "XA"}'),
    ("20000002", 500, 5, '{"localidade": "Refused", "uf": "XA"}'),
    ("20000003", None, 5, None),
    ("20000004", 200, 5, '{"erro": true}'),
    ("20000005", 200, 5, '{"localidade": null, "uf": "XB"}'),
    ("20000006", 200, 5, '{"localidade": "Cut", "uf": "X'),
    ("20000007", 200, 5, '[{"localidade": "Listed"}]'),
    ("20000008", 200, 5, '{"localidade": "Trailed"} and more'),
    ("20000009", 200, 5, '{"localidade": "São Bento", "uf": "XB"}'),
    ("20000010", 200, 5, '{"localidade": "", "uf": "N/A"}'),
    ("77777777", 200, 5, '{"localidade": "Unsold", "uf": "XC"}'),
]
EDGE_CASE_GOAL_FILES = [
    ("a.csv", "\ufeffMarca;Meta;Ano\nA;1000.0;2024\nA;5;2025\n\n;;\nshort\n"),
    (
        "b.csv",
        'Ano;Nota;"Marca";Meta\r\n2024;;"B;C";40;surplus\r\n2023;;A;1\r\n2023;;A;2\r\n',
    ),
    ("a.csv", "Marca;Meta;Ano\nA;6;2025\nN/A;51;2024"),
    ("empty.csv", ""),
    ("also empty.csv", ""),
]


def make_arrow_table(rows: Sequence[Sequence], schema: Schema) -> pa.Table:
    """Build an Arrow table from rows whose values are in schema order."""
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    return pa.Table.from_pylist([dict(zip(schema, row)) for row in rows], arrow_schema)


def make_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Build a DataFrame from rows whose values are in schema order."""
    return spark.createDataFrame(make_arrow_table(rows, schema), to_ddl(schema))


def make_sale(**overrides: object) -> tuple:
    """Build a staged sales row from ``DEFAULT_SALE``, overriding the given columns."""
    row = {**DEFAULT_SALE, **overrides}
    row["amount"] = None if row["amount"] is None else Decimal(str(row["amount"]))
    return tuple(row.values())


def make_typed_sales(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Parse staged sales rows into a typed DataFrame."""
    return parse_sales(make_dataframe(spark, rows, STAGED_SALES_SCHEMA))


def make_goals(spark: SparkSession, *goals: tuple[str, object, int]) -> DataFrame:
    """Build a DataFrame of valid goals from (brand, goal, year) tuples."""
    return get_valid_goals(
        make_dataframe(spark, [tuple(map(str, goal)) for goal in goals], GOALS_SCHEMA)
    )


def make_upload_rows(
    files: Sequence[tuple[str, bytes | str]], first_id: int = 1
) -> list[tuple]:
    """Build upload rows from (name, content) pairs, with timestamps one day apart."""
    return [
        (
            upload_id,
            name,
            datetime(2024, 1, 1) + timedelta(upload_id),
            body.encode() if isinstance(body, str) else body,
        )
        for upload_id, (name, body) in enumerate(files, start=first_id)
    ]


def uploads(
    spark: SparkSession, *files: tuple[str, bytes | str], first_id: int = 1
) -> DataFrame:
    """Build an uploads DataFrame from (name, content) pairs."""
    return make_dataframe(spark, make_upload_rows(files, first_id), UPLOADS_SCHEMA)


def generate_edge_case_sales(count: int = 900, seed: int = 1) -> list[tuple]:
    """Generate random sales from edge-case values, with duplicates within and across deliveries."""
    rng = random.Random(seed)
    rows = [
        make_sale(
            **{name: rng.choice(values) for name, values in EDGE_CASE_VALUES.items()}
        )
        for _ in range(count)
    ]
    duplicates = [
        (*row[:-1], rng.choice(EDGE_CASE_VALUES["loaded_at"]))
        for row in rows[: count // 10] * 3
    ]
    one_off_sales = [
        make_sale(customer_id=90, date_raw=None, zip_raw=None),
        make_sale(customer_id=91, amount=None, zip_raw="30000000"),
    ]
    return rows + duplicates + one_off_sales + [make_sale()] * (count // 2)


def write_inputs(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write the five input tables to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_edge_case_inputs(data_dir: Path) -> str:
    """Write input tables in which nearly every row is an edge case."""
    tables = {
        "staged_sales": generate_edge_case_sales(),
        "staged_goals": EDGE_CASE_GOALS,
        "postal_replies": EDGE_CASE_RESPONSES,
        "goal_files": make_upload_rows(EDGE_CASE_GOAL_FILES),
        "sales_workbooks": make_upload_rows(
            [("broken.xlsx", b"PK"), ("empty.xlsx", b"")]
        ),
    }
    return write_inputs(data_dir, tables)
