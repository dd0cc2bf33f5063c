"""Apply revisions to stored goals and reallocate the goals that changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.text import EXACT_DECIMAL_TYPE
from tallymart.operators.allocation import (
    CUSTOMER_AND_BRAND,
    allocate_from_sales,
    reallocate_changed_goals,
)
from tallymart.operators.dimensions import BRAND
from tallymart.operators.goals import (
    GOAL_KEY,
    rejected_goals,
    apply_goal_revisions,
    get_valid_goals,
)
from tallymart.operators.joins import lookup
from tallymart.runtime import materialize
from tallymart.schemas import (
    FACT_GOAL_ALLOCATION_SCHEMA,
    SALES_FLAT_SCHEMA,
    Schema,
    conform_to_schema,
    get_schema,
)
from tallymart.sources.goal_files import goal_lines
from tallymart.storage.merging import MergeTable
from tallymart.storage.tables import Table

REVISED_GOALS_SCHEMA: Schema = {
    "brand_desc": "string",
    "year": "int",
    "goal": "double",
    "exact_goal": EXACT_DECIMAL_TYPE,
    "staged_goal": "double",
    "last_upload_id": "bigint",
    "changes": "bigint",
}
ALLOCATION_SCHEMA: Schema = {
    **{name: SALES_FLAT_SCHEMA[name] for name in CUSTOMER_AND_BRAND},
    **{
        name: data_type
        for name, data_type in FACT_GOAL_ALLOCATION_SCHEMA.items()
        if not name.startswith("sk_")
    },
    "goal_id": "string",
}


def write_initial_goals(table: Table, goals: DataFrame) -> Table:
    """Overwrite the table with the valid goals and initialize the revision tracking columns."""
    revision_defaults = {
        "staged_goal": F.col("goal"),
        "last_upload_id": F.lit(None),
        "changes": F.lit(0),
    }
    return table.overwrite(
        conform_to_schema(goals.withColumns(revision_defaults), REVISED_GOALS_SCHEMA)
    )


def apply_goal_uploads(table: Table, uploads: DataFrame) -> Table:
    """Upsert the valid lines of goal files in upload order. The operation is idempotent.

    Lines are validated per upload. Invalid lines are written to ``<table>_rejected_lines``.
    """
    lines = materialize(goal_lines(uploads))
    rejected_lines = rejected_goals(lines, within=["upload_id"])
    rejected_table = table.layer.table(f"{table.name}_rejected_lines").create(
        get_schema(rejected_lines), ["upload_id"]
    )
    rejected_table.overwrite_partitions(rejected_lines)

    target = MergeTable(table.create(REVISED_GOALS_SCHEMA))
    target.upsert(
        apply_goal_revisions(
            target.read(), get_valid_goals(lines, within=["upload_id"])
        ),
        GOAL_KEY,
    )
    return table


def write_allocation(table: Table, sales: DataFrame, goals: DataFrame) -> Table:
    """Overwrite the table with the customer goal allocations, in one partition per brand and year."""
    return table.create(ALLOCATION_SCHEMA, ["goal_id"]).overwrite(_split(sales, goals))


def reallocate(table: Table, sales: DataFrame, changed: DataFrame) -> Table:
    """Replace allocations only for the goals from ``find_changed_goals``. The result matches a full rebuild.

    Goals with existing allocations reuse the stored shares. Sales are read only if a goal has no allocation yet.
    """
    target = MergeTable(table)
    changed = materialize(changed.withColumn("goal_id", _goal_partition_key()))
    active_goals = changed.where(F.isnotnull("goal"))
    allocations = materialize(
        reallocate_changed_goals(target.read(active_goals), active_goals)
    )
    unallocated_goals = materialize(
        active_goals.join(
            allocations.select(*GOAL_KEY).distinct(), GOAL_KEY, "left_anti"
        ).drop("goal_id")
    )
    if not unallocated_goals.isEmpty():
        filled_sales = BRAND.fill(
            sales.select(*CUSTOMER_AND_BRAND, "sale_date", "year", "amount")
        )
        allocations = allocations.unionByName(
            _split(
                lookup(filled_sales, unallocated_goals, GOAL_KEY, "left_semi"),
                unallocated_goals,
            )
        )
    target.replace_groups(changed.select(*GOAL_KEY, "goal_id"), allocations)
    return table


def _split(sales: DataFrame, goals: DataFrame) -> DataFrame:
    return conform_to_schema(
        allocate_from_sales(sales, goals).withColumn("goal_id", _goal_partition_key()),
        ALLOCATION_SCHEMA,
    )


def _goal_partition_key() -> Column:
    """Build the partition key from the year and a brand hash, since brand names can exceed directory name limits."""
    return F.format_string("%d_%016x", "year", F.xxhash64("brand_desc"))
