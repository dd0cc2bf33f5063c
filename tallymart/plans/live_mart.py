"""An incrementally maintained star schema with stable surrogate keys.

Deliveries add sales; goal lists insert, update and delete goals; and corrected workbooks retract sales. Each change
touches only the affected months, customers and goals. Every step is either recorded under the change's id or
idempotent, so a failed call can safely be retried.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.text import fill_unknown
from tallymart.operators.allocation import allocate_from_fact, reallocate_changed_goals
from tallymart.operators.census import BRAND_YEAR, SALE_DAY, DimensionMemberCounts
from tallymart.operators.cleaning import filter_dated_sales, parse_sales
from tallymart.operators.dimensions import (
    ADDRESS,
    BRAND,
    CUSTOMER,
    MATERIAL,
    NO_GOAL_KEY,
    Dimension,
    build_calendar_dimension,
    build_goal_dimension,
    exclude_sentinel_goal,
)
from tallymart.operators.facts import FACT_GRAIN, build_sales_fact
from tallymart.operators.goals import GOAL_KEY, find_changed_goals
from tallymart.operators.joins import lookup
from tallymart.operators.postal import PostalLookup, enrich_with_addresses
from tallymart.operators.ranking import add_row_numbers
from tallymart.plans.deliveries import (
    LINEAGE_SCHEMA,
    get_dimension_schema,
    refresh_trailing,
    restate_trailing,
)
from tallymart.plans.mart import Mart
from tallymart.plans.workbook_store import WorkbookStore
from tallymart.runtime import materialize, run_concurrently
from tallymart.schemas import (
    FACT_GOAL_ALLOCATION_SCHEMA,
    FACT_SALES_SCHEMA,
    Schema,
    conform_to_schema,
    create_empty_df,
)
from tallymart.storage.keyed import KeyedTable
from tallymart.storage.merging import MergeTable

SALE_COUNTS_SCHEMA: Schema = {"sale_count": "bigint", "priced_sales": "bigint"}
"""Counts of sales and of non-null amounts per fact row, used to decide when to delete the row or null its amount."""

_TRAILING = "fact_customer_trailing"
_ALLOCATION = "fact_goal_allocation"
_ALLOCATION_BY_GOAL_SCHEMA: Schema = {
    **FACT_GOAL_ALLOCATION_SCHEMA,
    "sk_goal": "bigint",
}
_PENDING_GOALS_SCHEMA: Schema = {
    "brand_desc": "string",
    "year": "int",
    "sk_goal": "bigint",
}


class IncrementalMart(Mart):
    """The ``Mart`` tables with additional columns, in a dedicated layer. Tables are created on the first change.

    The sales fact is partitioned by month and the allocation fact by goal. The trailing metrics are a ``KeyedTable``.
    """

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a mart table."""
        table = self.layer.table(name)
        if name == _TRAILING:
            return KeyedTable(table).read()
        return (
            MergeTable(table).read()
            if name in ("fact_sales", _ALLOCATION)
            else table.read()
        )

    def merge_delivery(
        self, sales: DataFrame, goals: DataFrame, postal: PostalLookup, delivery_id: str
    ) -> None:
        """Merge a delivery of parsed sales and valid goals into all nine tables.

        Only postal codes without a stored address are looked up. Existing addresses are never updated.
        """
        customer_counts = DimensionMemberCounts(sales, [CUSTOMER])
        date_counts = DimensionMemberCounts(sales, [SALE_DAY, BRAND_YEAR])

        def merge_facts() -> None:
            self._merge_sales(sales, customer_counts, goals, delivery_id)
            self._allocate(date_counts.members(BRAND_YEAR))

        self._together(
            merge_facts,
            partial(refresh_trailing, self.layer.table(_TRAILING), sales, delivery_id),
            lambda: self._extend_calendar(date_counts.members(SALE_DAY)),
            lambda: self._extend_addresses(customer_counts.members(CUSTOMER), postal),
        )

    def merge_sales(
        self,
        sales: DataFrame,
        goals: DataFrame,
        delivery_id: str,
        taken_back: DataFrame | None = None,
    ) -> None:
        """Merge parsed sales into the sales fact and its four dimensions, retracting stored sales in ``taken_back``.

        ``goals`` are upserted and also apply to previously loaded sales. Existing goals not in ``goals`` are retained.
        """
        self._merge_sales(
            sales,
            DimensionMemberCounts(sales, [CUSTOMER]),
            goals,
            delivery_id,
            taken_back,
        )

    def allocate(self, sales: DataFrame) -> None:
        """Recompute goal allocations from the stored sales fact for the brands and years in the given parsed sales."""
        self._allocate(BRAND_YEAR.members(filter_dated_sales(sales)))

    def reload_goals(self, goals: DataFrame) -> None:
        """Replace all goals with the given valid goals, and propagate the changes to the sales and allocation facts.

        Retained goals keep their surrogate keys, and the keys of deleted goals are never reused.
        """
        self._revise_goals(goals, withdraw=True)

    def restate(self, uploads: DataFrame, goals: DataFrame) -> None:
        """Load new and corrected workbooks into the three fact tables, retracting the sales of superseded files.

        Workbook rows and load results are stored in the layer's ``WorkbookStore``, which must be the layer's only
        source of sales. An upload that is not newer than the stored version is a no-op.
        """
        workbooks = WorkbookStore(self.layer)
        if workbooks.files.version:
            # The previous run may have failed after loading workbooks but before updating the fact tables.
            self._follow_load(workbooks, goals)
        workbooks.load(uploads)
        self._follow_load(workbooks, goals)

    def _merge_sales(
        self,
        sales: DataFrame,
        customer_counts: DimensionMemberCounts,
        goals: DataFrame,
        delivery_id: str,
        taken_back: DataFrame | None = None,
    ) -> None:
        fact = self._sales_fact()
        if fact.has_applied(delivery_id):
            return
        self._together(
            lambda: self._extend(CUSTOMER, customer_counts.members(CUSTOMER)),
            partial(self._extend, BRAND, sales),
            partial(self._extend, MATERIAL, sales),
        )
        self._revise_goals(goals, withdraw=False)

        self._demand[CUSTOMER.table] = (
            customer_counts.demand(CUSTOMER) if taken_back is None else None
        )
        signed_sales = sales.withColumn("sale_count", F.lit(1))
        if taken_back is not None:
            signed_sales = signed_sales.unionByName(
                taken_back.withColumns(
                    {"sale_count": F.lit(-1), "amount": -F.col("amount")}
                )
            )
        priced_count = (
            F.when(F.isnotnull("amount"), F.col("sale_count"))
            .otherwise(0)
            .alias("priced_sales")
        )
        changes = build_sales_fact(
            signed_sales, self, [F.col("sale_count"), priced_count]
        ).withColumn("month", F.trunc("date", "month"))
        fact.merge(changes, partial(_merge_fact_changes, delivery_id), delivery_id)

    def _allocate(self, brand_years: DataFrame) -> None:
        goals = materialize(
            self.read("dim_goal").join(brand_years, GOAL_KEY, "left_semi")
        )
        self._allocation().replace_groups(goals.select("sk_goal"), self._split(goals))

    def _follow_load(self, workbooks: WorkbookStore, goals: DataFrame) -> None:
        load_id = f"load-{workbooks.files.version}"
        applied_loads = self.layer.journal("_followed_loads")
        if applied_loads.get(load_id) is not None:
            return
        added_sales, replaced_sales = workbooks.latest_change()
        added_sales, replaced_sales = parse_sales(added_sales), materialize(
            parse_sales(replaced_sales)
        )
        affected_sales = added_sales.unionByName(replaced_sales)

        def merge_facts() -> None:
            self.merge_sales(added_sales, goals, load_id, taken_back=replaced_sales)
            self.allocate(affected_sales)

        trailing_table = self.layer.table(_TRAILING)
        all_sales = parse_sales(workbooks.sales())
        self._together(
            merge_facts,
            partial(
                restate_trailing, trailing_table, all_sales, affected_sales, load_id
            ),
        )
        applied_loads.put(load_id)

    def _revise_goals(self, goals: DataFrame, *, withdraw: bool) -> None:
        """Apply goal changes, marking them pending before the dimension is written and until both facts are updated."""
        dim_table = self.layer.table("dim_goal")
        key_journal = self.layer.journal("dim_goal")
        if not dim_table.exists() or dim_table.read().isEmpty():
            self.store(dim_table.name, build_goal_dimension(goals))
            return
        pending_table = self.layer.table("unsettled_goals").create(
            _PENDING_GOALS_SCHEMA
        )
        stored = dim_table.read()
        changed_goals = find_changed_goals(
            exclude_sentinel_goal(stored), exclude_sentinel_goal(goals)
        ).where(F.isnotnull("goal") | F.lit(withdraw))
        changed_goals = materialize(
            changed_goals.join(stored.select(*GOAL_KEY, "sk_goal"), GOAL_KEY, "left")
        )
        if not changed_goals.isEmpty():
            last_key = max(
                stored.agg(F.max("sk_goal")).first()[0],
                (key_journal.get("keys") or {"last": NO_GOAL_KEY})["last"],
            )
            new_goals = add_row_numbers(
                changed_goals.where(F.isnull("sk_goal")).drop("sk_goal"),
                GOAL_KEY,
                "sk_goal",
                last_key + 1,
            )
            key_journal.put("keys", last=last_key + new_goals.count())
            changed_goals = changed_goals.where(F.isnotnull("sk_goal")).unionByName(
                new_goals
            )
            pending_table.append(changed_goals)
            unchanged_goals = stored.join(changed_goals, GOAL_KEY, "left_anti")
            self.store(
                dim_table.name,
                unchanged_goals.unionByName(changed_goals.where(F.isnotnull("goal"))),
            )
        if not pending_table.read().isEmpty():
            if self.layer.table(BRAND.table).exists():
                self._rekey_sales(pending_table.read().select(*GOAL_KEY).distinct())
            if self.layer.table(_ALLOCATION).exists():
                self._follow_goals(pending_table.read().select("sk_goal").distinct())
            pending_table.overwrite(
                create_empty_df(self.layer.spark, _PENDING_GOALS_SCHEMA)
            )

    def _rekey_sales(self, brand_years: DataFrame) -> None:
        """Update ``sk_goal`` to the current goal dimension key in fact rows for the given brand names and years."""
        fact = self._sales_fact()
        goal_keys = materialize(
            brand_years.join(self.read("dim_goal"), GOAL_KEY, "left")
            .join(self.read(BRAND.table), "brand_desc")
            .select(
                BRAND.key,
                "year",
                F.coalesce("sk_goal", F.lit(NO_GOAL_KEY)).alias("right_key"),
            )
        )
        matched_df = lookup(
            self._sales_in_years(goal_keys).withColumn("year", F.year("date")),
            goal_keys,
            [BRAND.key, "year"],
            "inner",
        )
        rekeyed_df = materialize(
            matched_df.where("sk_goal != right_key").withColumn(
                "sk_goal", F.col("right_key")
            )
        )
        fact.replace_groups(
            rekeyed_df.select("month", BRAND.key).distinct(), rekeyed_df
        )

    def _follow_goals(self, goal_keys: DataFrame) -> None:
        """Update allocations for changed goals, create them for new goals, and remove them for deleted goals."""
        allocation = self._allocation()
        goals = materialize(
            self.read("dim_goal").join(goal_keys, "sk_goal", "left_semi")
        )
        reallocated_df = materialize(
            reallocate_changed_goals(allocation.read(goals), goals, ["sk_goal"])
        )
        new_goals = materialize(
            goals.join(
                reallocated_df.select("sk_goal").distinct(), "sk_goal", "left_anti"
            )
        )
        allocation.replace_groups(
            goal_keys, reallocated_df.unionByName(self._split(new_goals))
        )

    def _split(self, goals: DataFrame) -> DataFrame:
        sales = self._sales_in_years(goals).select(*FACT_SALES_SCHEMA)
        goal_sales = lookup(sales, goals.select("sk_goal"), ["sk_goal"], "left_semi")
        return conform_to_schema(
            allocate_from_fact(goal_sales, goals), _ALLOCATION_BY_GOAL_SCHEMA
        )

    def _sales_in_years(self, goals: DataFrame) -> DataFrame:
        """Read only the fact partitions for these years. Sale years have at most four digits, bounding the collect."""
        years = (
            goals.select("year")
            .where(F.col("year").between(1, 9999))
            .distinct()
            .collect()
        )
        return (
            self._sales_fact()
            .read()
            .where(F.year("month").isin([year for (year,) in years]))
        )

    def _extend(self, dimension: Dimension, sales: DataFrame) -> None:
        """Append new dimension members. A retry after a partial append adds only the members still missing."""
        table = self.layer.table(dimension.table).create(
            get_dimension_schema(dimension)
        )
        table.append(dimension.additions(sales, table.read()))

    def _extend_addresses(self, sales: DataFrame, postal: PostalLookup) -> None:
        stored = (
            self.layer.table(ADDRESS.table).create(get_dimension_schema(ADDRESS)).read()
        )
        zip_codes = (
            sales.select("zip_code")
            .distinct()
            .withColumn("member_code", fill_unknown("zip_code"))
        )
        new_codes = materialize(
            zip_codes.join(
                stored.select(F.col("zip_code").alias("member_code")),
                "member_code",
                "anti",
            )
        )
        self._extend(
            ADDRESS,
            enrich_with_addresses(new_codes, materialize(postal.resolve(new_codes))),
        )

    def _extend_calendar(self, sales: DataFrame) -> None:
        calendar_df = build_calendar_dimension(sales)
        table = self.layer.table("dim_calendar").create(dict(calendar_df.dtypes))
        table.append(calendar_df.join(table.read(), "date", "left_anti").coalesce(1))

    def _sales_fact(self) -> MergeTable:
        schema = {
            **FACT_SALES_SCHEMA,
            **SALE_COUNTS_SCHEMA,
            **LINEAGE_SCHEMA,
            "month": "date",
        }
        return MergeTable(self.layer.table("fact_sales").create(schema, ["month"]))

    def _allocation(self) -> MergeTable:
        return MergeTable(
            self.layer.table(_ALLOCATION).create(
                _ALLOCATION_BY_GOAL_SCHEMA, ["sk_goal"]
            )
        )

    def _together(self, *steps: Callable[[], object]) -> None:
        run_concurrently(self.layer.spark, steps)


def _merge_fact_changes(
    delivery_id: str, stored: DataFrame, changes: DataFrame
) -> DataFrame:
    """Apply deltas to fact rows. A row is deleted when its sale count reaches zero, not when its amount does."""
    measure_cols = ("amount", *SALE_COUNTS_SCHEMA)
    changes = changes.withColumnsRenamed(
        {name: f"more_{name}" for name in measure_cols}
    )
    return (
        stored.join(
            changes.withColumn("delivery_id", F.lit(delivery_id)),
            [*FACT_GRAIN, "month"],
            "full",
        )
        .withColumns(
            {
                name: F.zeroifnull(name) + F.zeroifnull(f"more_{name}")
                for name in measure_cols
            }
        )
        .where(F.col("sale_count") > 0)
        .withColumns(
            {
                "amount": F.when(F.col("priced_sales") > 0, F.col("amount")),
                "added_by": F.coalesce("added_by", "delivery_id"),
                "changed_by": F.coalesce("delivery_id", "changed_by"),
            }
        )
    )
