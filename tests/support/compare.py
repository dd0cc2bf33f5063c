"""Helpers for comparing Spark results with expected rows and running the reference DuckDB SQL."""

from __future__ import annotations

import importlib
import importlib.util
from fractions import Fraction
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymart.queries.catalog import discover_queries
from tallymart.queries.inputs import INPUT_SCHEMAS


def get_sql_statements() -> dict[str, str]:
    """Return the DuckDB SQL by query name, skipping queries that have none."""
    statements = {}
    for name, query in discover_queries().items():
        module = f"{query.__module__}_sql"
        if importlib.util.find_spec(module) and (
            sql := getattr(importlib.import_module(module), name.upper(), None)
        ):
            statements[name] = sql
    return statements


def run_sql(sql: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL against the input tables in ``data_dir``. ``tables`` adds to or overrides those inputs."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS.keys() - tables.keys():
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a small tolerance."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda field: field.type == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if actual_col.type == pa.float64():
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-11,
                atol=1e-12,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [left == right for left, right in zip(actual_col, expected_col)]
            )
        mismatches = np.flatnonzero(~matches)[:2]
        assert (
            len(mismatches) == 0
        ), f"{name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def data_files(folder: str) -> dict[str, int]:
    """Map the relative path of each Parquet file under ``folder`` to its modification time."""
    root = Path(folder.removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("*.parquet")
    }


def round_half_up(value: Fraction, digits: int) -> Fraction:
    """Round half away from zero."""
    return Fraction(
        int(value * 10**digits + Fraction(1 if value > 0 else -1, 2)), 10**digits
    )
