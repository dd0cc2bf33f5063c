"""Helpers for measuring a job's scans, shuffles and sorts."""

from __future__ import annotations

import io
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from tallymart.operators.joins import BROADCAST_LIMIT_SETTING
from tallymart.storage.tables import Table


def session_with_broadcast_limit(
    spark: SparkSession, broadcast_limit: int
) -> SparkSession:
    """Create a session with the given broadcast limit and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, str(broadcast_limit))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    return (
        df.mapInArrow(
            lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
            df.schema,
        ),
        rows_read,
    )


def find_operators(df: DataFrame, name: str) -> list[str]:
    """Return the descriptions of the physical plan operators with the given name."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return [
        node
        for node in re.split(r"\n\(\d+\) ", plan.getvalue())[1:]
        if node.split()[0] == name
    ]


@contextmanager
def recorded_writes() -> Iterator[dict[str, list[DataFrame]]]:
    """Record the DataFrames written inside the block, keyed by table name."""
    writes = defaultdict(list)

    def with_recording(write: Callable[..., Table]) -> Callable[..., Table]:
        def record_and_write(table: Table, *args: object, **kwargs: object) -> Table:
            writes[table.name].extend(arg for arg in args if isinstance(arg, DataFrame))
            return write(table, *args, **kwargs)

        return record_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("_insert", "_switch_to"):
            patch.setattr(Table, name, with_recording(getattr(Table, name)))
        yield writes
