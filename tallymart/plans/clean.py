"""The clean layer: a denormalized table of parsed and enriched sales, plus quarantined records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymart.operators.cleaning import denormalize_sales, parse_sales
from tallymart.operators.goals import (
    rejected_goals,
    require_unique_goals,
    get_valid_goals,
)
from tallymart.operators.postal import PostalLookup
from tallymart.plans.progress import BuildLog, write_tables
from tallymart.schemas import SALES_SCHEMA, conform_to_schema, get_schema
from tallymart.storage.tables import Layer, Table


def quarantine_invalid_goals(
    layer: Layer, staged_goals: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Write invalid goals and their rejection reasons to ``rejected_goals``, and return the valid goals.

    With ``strict``, a duplicate brand and year raises ``DuplicateGoalsError`` after the rejected rows are written.
    """
    rejected_table = layer.table("rejected_goals").overwrite(
        rejected_goals(staged_goals), replace_schema=True
    )
    if strict:
        require_unique_goals(rejected_table.read(), rejected_table.full_name)
    return get_valid_goals(staged_goals)


def build_sales_flat(
    layer: Layer,
    sales_table: str,
    goals_table: str,
    postal: PostalLookup,
    *,
    strict: bool = False,
    carry: Sequence[str] = (),
    log: BuildLog | None = None,
) -> Table:
    """Rebuild ``sales_flat`` from the named sales and goals staging tables.

    Postal lookup results are written to ``postal_lookups`` first, so downstream reads never repeat a request.
    ``carry`` lists additional staged sales columns to pass through to the flat table.
    """
    staged = layer.spark.table(sales_table)
    sales = parse_sales(
        conform_to_schema(
            staged,
            {**SALES_SCHEMA, **{name: get_schema(staged)[name] for name in carry}},
        )
    )
    goals = quarantine_invalid_goals(
        layer, layer.spark.table(goals_table), strict=strict
    )
    postal_table = layer.table("postal_lookups")
    flat_table = layer.table("sales_flat")
    write_tables(
        layer,
        {postal_table.name: lambda table: table.overwrite(postal.resolve(sales))},
        log,
    )

    def write_flat(table: Table) -> None:
        table.overwrite(
            denormalize_sales(sales, goals, postal_table.read()), replace_schema=True
        )

    write_tables(layer, {flat_table.name: write_flat}, log)
    return flat_table
