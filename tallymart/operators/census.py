"""Compute the members, sizes and hot keys of several dimensions in a single scan of the sales."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from threading import RLock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.text import fill_unknown
from tallymart.operators.dimensions import Dimension
from tallymart.operators.joins import (
    ProbeStats,
    fits_broadcast,
    key_hash_sql,
    rows_per_hot_key,
)
from tallymart.runtime import materialize

SALE_DAY = Dimension("sale_day", ("sale_date",))
"""Distinct sale dates, which the calendar dimension must cover."""

BRAND_YEAR = Dimension("brand_year", ("brand_desc", "year"), filled=("brand_desc",))
"""Distinct brand names and years with sales, whose goals must be allocated."""


class DimensionMemberCounts:
    """Sales counts per member of the given dimensions, computed once on first access. Thread-safe."""

    def __init__(self, sales: DataFrame, dimensions: Sequence[Dimension]) -> None:
        self._sales = sales
        self._dimensions = dimensions
        self._lock = RLock()

    def members(self, dimension: Dimension) -> DataFrame:
        """Return the dimension's distinct members, equivalent to ``dimension.members(sales)``."""
        return self._counted(dimension).drop("count")

    def profile(self, dimension: Dimension) -> tuple[bool, ProbeStats | None]:
        """Return whether the dimension can be broadcast and, if it cannot, its probe-side statistics."""
        if fits_broadcast(self._counted(dimension)):
            return True, None
        return False, self.demand(dimension)

    def demand(self, dimension: Dimension) -> ProbeStats:
        """Return the probe-side row count and hot key hashes for joining the sales to the dimension."""
        member_counts = self._counted(dimension)
        row_count = member_counts.agg(F.sum("count")).first()[0] or 0
        hot_keys = member_counts.where(
            F.col("count") * rows_per_hot_key(self._sales.sparkSession) >= row_count
        )
        return ProbeStats(
            row_count,
            [
                value
                for (value,) in hot_keys.selectExpr(
                    key_hash_sql(hot_keys, dimension.columns)
                ).collect()
            ],
        )

    def _counted(self, dimension: Dimension) -> DataFrame:
        with self._lock:
            counts = self._counts
        columns = (
            F.col(f"{dimension.name}_{name}").alias(name) for name in dimension.columns
        )
        return counts.where(F.col("dimension") == dimension.name).select(
            *columns, "count"
        )

    @cached_property
    def _counts(self) -> DataFrame:
        """Counts for all members. Columns are prefixed per dimension, since one may fill nulls that another keeps."""

        def prefix_column(dimension: Dimension, name: str) -> Column:
            return (
                fill_unknown(name) if name in dimension.filled else F.col(name)
            ).alias(f"{dimension.name}_{name}")

        grouping_sets = {
            dim.name: [f"{dim.name}_{name}" for name in dim.columns]
            for dim in self._dimensions
        }
        prefixed = self._sales.select(
            *(
                prefix_column(dim, name)
                for dim in self._dimensions
                for name in dim.columns
            )
        )
        label = F.coalesce(
            *(
                F.when(F.grouping(columns[0]) == 0, name)
                for name, columns in grouping_sets.items()
            )
        )
        grouped = prefixed.groupingSets(list(grouping_sets.values()), *prefixed.columns)
        return materialize(
            grouped.agg(label.alias("dimension"), F.count("*").alias("count"))
        )
