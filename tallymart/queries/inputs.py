"""Read the five input tables used by the ready-to-run queries."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.operators.cleaning import parse_sales
from tallymart.operators.goals import get_valid_goals
from tallymart.operators.postal import PostalLookup
from tallymart.runtime import materialize
from tallymart.schemas import (
    GOALS_SCHEMA,
    POSTAL_RESPONSES_SCHEMA,
    STAGED_SALES_SCHEMA,
    UPLOADS_SCHEMA,
    to_ddl,
)
from tallymart.sources.postal_service import RecordedService

INPUT_SCHEMAS = {
    "staged_sales": STAGED_SALES_SCHEMA,
    "staged_goals": GOALS_SCHEMA,
    "postal_replies": POSTAL_RESPONSES_SCHEMA,
    "sales_workbooks": UPLOADS_SCHEMA,
    "goal_files": UPLOADS_SCHEMA,
}

DELIVERY_START = "2025-06-01"
"""Sales loaded before this date are historical; the rest form the incremental batch."""


def loaded_before(day: str) -> Column:
    """Return a predicate matching staged sales loaded before the start of ``day``."""
    return F.col("loaded_at") < F.lit(day).cast("timestamp_ntz")


@dataclass(frozen=True)
class InputReader:
    """Reads ``<folder>/<table>.parquet`` for the tables in ``INPUT_SCHEMAS``."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read an input table without transforming it."""
        return self.spark.read.schema(to_ddl(INPUT_SCHEMAS[table])).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def view(self, table: str) -> str:
        """Register an input table as a temporary view and return the view's unique name."""
        view_name = f"{table}_{uuid.uuid4().hex}"
        self.read(table).createTempView(view_name)
        return view_name

    def sales(self) -> DataFrame:
        """Return the staged sales parsed into typed columns."""
        return parse_sales(self.read("staged_sales"))

    def history_and_delivery(self) -> tuple[DataFrame, DataFrame]:
        """Split the parsed sales into historical and incremental batches at ``DELIVERY_START``."""
        historical_sales, incremental_sales = self.deliveries(DELIVERY_START)
        return historical_sales, incremental_sales

    def deliveries(self, *cutoff_dates: str) -> list[DataFrame]:
        """Split the parsed sales into batches by load time, at the start of each of the ascending ``cutoff_dates``."""
        sales = self.sales()
        cutoff_predicates = [
            F.lit(False),
            *map(loaded_before, cutoff_dates),
            F.lit(True),
        ]
        return [
            sales.where(before_end & ~before_start)
            for before_start, before_end in pairwise(cutoff_predicates)
        ]

    def goals(self) -> DataFrame:
        """Return the valid staged goals."""
        return get_valid_goals(self.read("staged_goals"))

    def postal(self) -> PostalLookup:
        """Return a postal lookup backed by the recorded responses."""
        return PostalLookup(RecordedService(self.read("postal_replies")))

    def addresses(self) -> DataFrame:
        """Resolve all postal codes in the staged sales, materializing the result so the lookups run once."""
        return materialize(self.postal().resolve(self.sales()))
