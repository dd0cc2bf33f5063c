"""Table maintenance queries: overwrites, appends, updates, incremental loads and goal revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.text import UNKNOWN, fill_unknown
from tallymart.operators.allocation import CUSTOMER_AND_BRAND
from tallymart.operators.cleaning import filter_dated_sales
from tallymart.operators.dimensions import (
    CUSTOMER,
    MATERIAL,
    MEMBER_COLUMNS,
    NO_GOAL_YEAR,
)
from tallymart.operators.facts import FACT_GRAIN, enrich_sales_fact
from tallymart.operators.goals import GOAL_KEY, join_goals, find_changed_goals
from tallymart.operators.joins import join_null_safe, lookup
from tallymart.plans.deliveries import (
    get_merge_action,
    backfill_flat,
    refresh_postal_cache,
    refresh_trailing,
    upsert_customers,
)
from tallymart.plans.live_mart import IncrementalMart
from tallymart.plans.revisions import (
    apply_goal_uploads,
    reallocate,
    write_allocation,
    write_initial_goals,
)
from tallymart.queries.inputs import InputReader
from tallymart.runtime import materialize
from tallymart.schemas import (
    FACT_CUSTOMER_TRAILING_SCHEMA,
    POSTAL_LOOKUPS_SCHEMA,
    Schema,
)
from tallymart.storage.keyed import KeyedTable
from tallymart.storage.merging import MergeTable
from tallymart.storage.tables import Layer

HISTORY, DELIVERY = "history", "delivery"

DAILY_BRAND_SALES: Schema = {
    "batch": "int",
    "date": "date",
    "brand_id": "bigint",
    "sale_count": "bigint",
    "amount": "double",
}


def overwrite_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the materials table, then overwrite its data and schema.

    The new schema drops the B2B flag, makes the pack size numeric and adds a sale count.
    """
    sales = InputReader(spark, data_dir).sales()
    table = (
        Layer.scratch(spark)
        .table("materials")
        .overwrite(sales.select(*MATERIAL.columns).distinct())
    )
    new_version = (
        sales.withColumns(
            {
                "material_type": fill_unknown("material_type"),
                "material_packaging": F.col("packaging"),
            }
        )
        .groupBy("material_id", "material_type", "material_packaging")
        .agg(F.count("*").alias("sale_count"))
    )
    return table.overwrite(new_version, replace_schema=True).read()


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append daily brand totals to a typed table: historical sales as batch 1, the new delivery as batch 2."""
    table = Layer.scratch(spark).table("daily_brand_sales")
    for batch, sales in enumerate(
        InputReader(spark, data_dir).history_and_delivery(), start=1
    ):
        totals = (
            filter_dated_sales(sales)
            .groupBy(F.col("sale_date").alias("date"), "brand_id")
            .agg(
                F.lit(batch).alias("batch"),
                F.count("*").alias("sale_count"),
                F.sum("amount").alias("amount"),
            )
        )
        table.create(DAILY_BRAND_SALES).append(totals)
    return table.read()


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales joined to goals, then set year to -1 and goal to 0 where a known brand has no goal."""
    inputs = InputReader(spark, data_dir)
    sales = inputs.sales().select(
        "customer_id", "brand_desc", "sale_date", "amount", "year"
    )
    sales_with_goals = join_goals(sales, inputs.goals())
    table = MergeTable(
        Layer.scratch(spark).table("sales_with_goals").overwrite(sales_with_goals)
    )
    table.update(
        F.isnull("goal") & (F.col("brand_desc") != UNKNOWN),
        {"year": F.lit(NO_GOAL_YEAR), "goal": F.lit(0)},
    )
    return table.read()


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new delivery into the customer dimension and return each member's surrogate key before and after."""
    history, delivery = InputReader(spark, data_dir).history_and_delivery()
    table = Layer.scratch(spark).table(CUSTOMER.table)
    existing = upsert_customers(table, history).read()
    before = materialize(
        existing.select(*CUSTOMER.columns, F.col(CUSTOMER.key).alias("sk_before"))
    )
    return join_null_safe(
        upsert_customers(table, delivery).read(), before, CUSTOMER.columns, "left"
    ).select(
        *CUSTOMER.columns,
        CUSTOMER.key,
        "sk_before",
        F.isnull("sk_before").alias("is_new"),
        "last_loaded",
    )


def fact_sales_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new delivery, including late-arriving sales, into the sales fact and return each row's merge action."""
    inputs = InputReader(spark, data_dir)
    mart = IncrementalMart(Layer.scratch(spark))
    for delivery_id, sales in _split_deliveries(inputs):
        mart.merge_sales(sales, inputs.goals(), delivery_id)
    amount = F.col("amount").cast("double")
    action = get_merge_action(DELIVERY).alias("action")
    fact = mart.read("fact_sales").select(*FACT_GRAIN, amount, action)
    return enrich_sales_fact(fact, mart).select(
        "date", *MEMBER_COLUMNS, "goal_year", "amount", "action"
    )


def customer_trailing_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh trailing metrics for the customers in the new delivery and return all rows with their merge action."""
    table = Layer.scratch(spark).table("customer_trailing")
    for delivery_id, sales in _split_deliveries(InputReader(spark, data_dir)):
        refresh_trailing(table, sales, delivery_id)
    return (
        KeyedTable(table)
        .read()
        .select(
            *FACT_CUSTOMER_TRAILING_SCHEMA, get_merge_action(DELIVERY).alias("action")
        )
    )


def sales_flat_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the month-partitioned flat table with the new delivery and return monthly metrics before and after."""
    inputs = InputReader(spark, data_dir)
    table = Layer.scratch(spark).table("sales_flat")
    history, delivery = inputs.history_and_delivery()
    goals = inputs.goals()
    addresses = inputs.addresses()

    backfill_flat(table, history, goals, addresses, HISTORY)
    before = materialize(table.read().groupBy("month").count())
    backfill_flat(table, delivery, goals, addresses, DELIVERY)
    by_month = table.read().groupBy("month")
    after = by_month.agg(
        F.count("*").alias("rows_after"),
        F.sum("amount").cast("double").alias("amount"),
        F.count("goal").alias("with_goal"),
        F.count("state").alias("with_state"),
    )
    is_changed = (F.col("rows_before") != F.col("rows_after")).alias("touched")
    months = join_null_safe(after, before, ["month"], "left").withColumn(
        "rows_before", F.zeroifnull("count")
    )
    return months.select(
        "month",
        "rows_before",
        "rows_after",
        is_changed,
        "amount",
        "with_goal",
        "with_state",
    )


def postal_cache_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache postal lookups for historical sales, then request only the new delivery's uncached or failed codes."""
    inputs = InputReader(spark, data_dir)
    table = Layer.scratch(spark).table("postal_cache")
    for delivery_id, sales in _split_deliveries(inputs):
        refresh_postal_cache(table, sales, inputs.postal(), delivery_id)
    is_new = F.col("added_by") == DELIVERY
    requested = F.col("asked_by").eqNullSafe(DELIVERY)
    return (
        KeyedTable(table)
        .read()
        .select(
            *POSTAL_LOOKUPS_SCHEMA, is_new.alias("is_new"), requested.alias("asked")
        )
    )


def goal_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each uploaded goal file, in upload order, as a revision of the staged goals."""
    return _build_revised_goals(
        InputReader(spark, data_dir), Layer.scratch(spark)
    ).drop("exact_goal")


def goal_allocation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate only the goals revised by the uploaded files and return each customer's old and new goal."""
    inputs = InputReader(spark, data_dir)
    layer = Layer.scratch(spark)
    changed_goals = materialize(
        find_changed_goals(inputs.goals(), _build_revised_goals(inputs, layer))
    )
    table = write_allocation(
        layer.table("goal_allocation"), inputs.sales(), inputs.goals()
    )
    join_keys = [*CUSTOMER_AND_BRAND, "year"]

    def read_affected_rows() -> DataFrame:
        return lookup(table.read(), changed_goals, GOAL_KEY, "left_semi")

    before = materialize(
        read_affected_rows().select(
            *join_keys, F.col("customer_goal").alias("old_customer_goal")
        )
    )
    reallocate(table, inputs.sales(), changed_goals)
    comparison = join_null_safe(read_affected_rows(), before, join_keys, "left")
    return comparison.select(
        *join_keys, "share", "goal", "old_customer_goal", "customer_goal"
    )


def _split_deliveries(inputs: InputReader) -> list[tuple[str, DataFrame]]:
    return list(zip((HISTORY, DELIVERY), inputs.history_and_delivery()))


def _build_revised_goals(inputs: InputReader, layer: Layer) -> DataFrame:
    table = write_initial_goals(layer.table("goals"), inputs.goals())
    return apply_goal_uploads(table, inputs.read("goal_files")).read()
