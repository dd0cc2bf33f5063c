"""The mart layer: six dimension tables and three fact tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.allocation import allocate_from_fact
from tallymart.operators.census import SALE_DAY, DimensionMemberCounts
from tallymart.operators.dimensions import (
    ADDRESS,
    BRAND,
    CUSTOMER,
    MATERIAL,
    build_calendar_dimension,
    build_goal_dimension,
)
from tallymart.operators.facts import (
    build_sales_fact,
    denormalize_sales_fact,
    count_customers_by_year,
)
from tallymart.operators.joins import ProbeStats, LookupTable, fits_broadcast
from tallymart.operators.trailing import customer_trailing
from tallymart.plans.progress import BuildLog, write_tables
from tallymart.schemas import (
    FACT_CUSTOMER_TRAILING_SCHEMA,
    FACT_GOAL_ALLOCATION_SCHEMA,
    FACT_SALES_SCHEMA,
    conform_to_schema,
    cast_decimals_to_double,
    get_schema,
)
from tallymart.storage.tables import Layer, Table

DIMENSIONS = (
    "dim_calendar",
    "dim_customer",
    "dim_address",
    "dim_material",
    "dim_brand",
    "dim_goal",
)
FACT_SCHEMAS = {
    "fact_sales": FACT_SALES_SCHEMA,
    "fact_customer_trailing": FACT_CUSTOMER_TRAILING_SCHEMA,
    "fact_goal_allocation": FACT_GOAL_ALLOCATION_SCHEMA,
}
MART_TABLES = (*DIMENSIONS, *FACT_SCHEMAS)
SALES_STAR_TABLES = (
    "dim_customer",
    "dim_material",
    "dim_brand",
    "dim_goal",
    "fact_sales",
)
"""The sales fact and the dimensions it references by surrogate key. None of them require address data."""

# Each stage depends only on tables written by earlier stages.
_BUILD_STAGES = (
    DIMENSIONS,
    ("fact_sales",),
    ("fact_customer_trailing", "fact_goal_allocation", "customers_per_year"),
)

# The column to sum for each table's control total.
CONTROL_TOTAL_COLUMNS = {
    "sales": "amount",
    "sales_flat": "amount",
    "dim_goal": "goal",
    "fact_sales": "amount",
    "fact_customer_trailing": "avg_amount_6m",
    "fact_goal_allocation": "customer_goal",
}


@dataclass(frozen=True)
class Mart:
    """A star schema stored in a single layer.

    A new dimension member shifts all subsequent surrogate keys, so a build overwrites dimensions and facts together.
    For incremental loads with stable keys, see ``tallymart.plans.live_mart``.
    """

    layer: Layer
    _is_small: dict[str, bool] = field(default_factory=dict, init=False, compare=False)
    _demand: dict[str, ProbeStats | None] = field(
        default_factory=dict, init=False, compare=False
    )

    def read(self, name: str) -> DataFrame:
        """Read a mart table."""
        return self.layer.table(name).read()

    def lookup(
        self, name: str, join_keys: Sequence[str], columns: Sequence[str | Column]
    ) -> LookupTable:
        """Return a dimension lookup of ``columns`` by ``join_keys``, with size and probe statistics from its build."""
        is_natural_key = not join_keys[0].startswith("sk_")
        probe_stats = self._demand.get(name) if is_natural_key else None
        return LookupTable(
            self.read(name).select(*join_keys, *columns),
            join_keys,
            self._is_small.get(name),
            probe_stats,
        )

    def store(self, name: str, df: DataFrame) -> Table:
        """Overwrite a table. Fact tables keep their declared schema; other tables take the schema of ``df``."""
        table = self.layer.table(name)
        self._is_small.pop(name, None)
        if name in FACT_SCHEMAS:
            return table.create(FACT_SCHEMAS[name]).overwrite(
                conform_to_schema(df, FACT_SCHEMAS[name])
            )
        return table.overwrite(df, replace_schema=True)

    def build(
        self,
        flat: DataFrame,
        goals: DataFrame,
        only: Collection[str] | None = None,
        log: BuildLog | None = None,
    ) -> Mart:
        """Build the star schema and its ``customers_per_year`` report from the flat table and the valid goals.

        The dimensions share one scan of the sales, and the sales fact requires a second. ``only`` restricts the build
        to the given tables; their dependencies must either be included or already exist.
        """
        stages = [
            [name for name in stage if only is None or name in only]
            for stage in _BUILD_STAGES
        ]
        selected_dims = {
            dim.table: dim
            for dim in (CUSTOMER, ADDRESS, MATERIAL, BRAND)
            if dim.table in stages[0]
        }
        member_counts = DimensionMemberCounts(
            flat,
            [
                *selected_dims.values(),
                *([SALE_DAY] if "dim_calendar" in stages[0] else []),
            ],
        )
        builders: dict[str, Callable[[], DataFrame]] = {
            "dim_calendar": lambda: build_calendar_dimension(
                member_counts.members(SALE_DAY)
            ),
            "dim_goal": lambda: build_goal_dimension(goals),
            "fact_sales": lambda: build_sales_fact(flat, self),
            "fact_customer_trailing": lambda: customer_trailing(flat),
            "fact_goal_allocation": lambda: allocate_from_fact(
                self.read("fact_sales"), self.read("dim_goal")
            ),
            "customers_per_year": lambda: count_customers_by_year(
                self.read("fact_sales"), "date", [CUSTOMER.key]
            ),
        }

        def write_table(table: Table) -> None:
            if dimension := selected_dims.get(table.name):
                self.store(
                    table.name, dimension.keyed(member_counts.members(dimension))
                )
                self._is_small[table.name], self._demand[table.name] = (
                    member_counts.profile(dimension)
                )
            else:
                self.store(table.name, builders[table.name]())
                if table.name in DIMENSIONS:
                    self._is_small[table.name] = fits_broadcast(table.read())

        for stage in stages:
            write_tables(self.layer, dict.fromkeys(stage, write_table), log)
        return self

    def export_wide_fact(self, target: Table) -> DataFrame:
        """Overwrite ``target`` with the denormalized sales fact, partitioned by year, and read it back.

        There are few distinct years, so each task writes its own file per year, which avoids shuffling the wide rows.
        """
        wide_df = cast_decimals_to_double(
            denormalize_sales_fact(self.read("fact_sales"), self)
        )
        return (
            target.create(get_schema(wide_df), ["year"])
            .overwrite(wide_df, rebalance=False)
            .read()
            .select(*wide_df.columns)
        )


def compute_control_total(
    name: str, df: DataFrame, sum_col: Column | str | None
) -> DataFrame:
    """Return one row with ``table_name``, ``row_count`` and the ``total`` of ``sum_col`` (null if it is None)."""
    column = F.col(sum_col) if isinstance(sum_col, str) else F.lit(sum_col)
    total = F.sum(column.cast("decimal(38,10)")).cast("double")
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        total.alias("total"),
    )


def compute_control_totals(
    tables: Iterable[Table], sum_cols: Mapping[str, str] = CONTROL_TOTAL_COLUMNS
) -> DataFrame:
    """Compute each table's control total, summing the column that ``sum_cols`` maps it to."""
    return reduce(
        DataFrame.unionByName,
        (
            compute_control_total(table.name, table.read(), sum_cols.get(table.name))
            for table in tables
        ),
    )
