"""Incrementally load a delivery (batch) of parsed sales into individual tables, without rescanning earlier sales.

The first delivery creates the table, and later ones write only the changed rows. Every job is idempotent and can be
retried with the same delivery after a failure at any point. A ``delivery_id`` is any string that uniquely and
permanently identifies a delivery. To update the full star schema, see ``tallymart.plans.live_mart``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.cleaning import denormalize_sales, filter_not_null
from tallymart.operators.dimensions import CUSTOMER, Dimension
from tallymart.operators.joins import lookup
from tallymart.operators.postal import ERROR, INVALID, PostalLookup
from tallymart.operators.trailing import (
    MONTHLY_TOTALS_SCHEMA,
    TRAILING_INPUT_COLUMNS,
    merge_monthly_totals,
    compute_monthly_totals,
    compute_trailing_metrics,
)
from tallymart.runtime import materialize, tuned
from tallymart.schemas import (
    FACT_CUSTOMER_TRAILING_SCHEMA,
    POSTAL_LOOKUPS_SCHEMA,
    SALES_FLAT_SCHEMA,
    Schema,
    to_ddl,
)
from tallymart.storage.keyed import KeyedTable
from tallymart.storage.merging import MergeTable
from tallymart.storage.sizing import SHUFFLE_BYTES_PER_FILE
from tallymart.storage.tables import Table

LINEAGE_SCHEMA: Schema = {"added_by": "string", "changed_by": "string"}
"""Ids of the delivery that inserted a row and of the last delivery that contained sales for it."""

CUSTOMER_TRAILING_SCHEMA: Schema = {
    **FACT_CUSTOMER_TRAILING_SCHEMA,
    "recent_months": f"array<struct<{to_ddl(MONTHLY_TOTALS_SCHEMA)}>>",
    **LINEAGE_SCHEMA,
}
POSTAL_CACHE_SCHEMA: Schema = {
    **POSTAL_LOOKUPS_SCHEMA,
    "added_by": "string",
    "asked_by": "string",
}


def get_merge_action(delivery_id: str) -> Column:
    """Derive the latest delivery's action from ``LINEAGE_SCHEMA`` columns: ``inserted``, ``updated`` or ``kept``."""
    return (
        F.when(F.col("added_by") == delivery_id, "inserted")
        .when(F.col("changed_by") == delivery_id, "updated")
        .otherwise("kept")
    )


def get_dimension_schema(dimension: Dimension) -> Schema:
    """Return the schema of a dimension table."""
    return {
        **{name: SALES_FLAT_SCHEMA[name] for name in dimension.columns},
        dimension.key: "bigint",
    }


def upsert_customers(table: Table, sales: DataFrame) -> KeyedTable:
    """Insert new customer members with new surrogate keys, and advance ``last_loaded`` for existing members."""
    target = KeyedTable.create(
        table,
        {**get_dimension_schema(CUSTOMER), "last_loaded": "timestamp_ntz"},
        CUSTOMER.columns,
    )
    incoming_df = materialize(
        sales.groupBy(*CUSTOMER.columns).agg(F.max("loaded_at").alias("loaded_at"))
    )
    existing_df = materialize(target.read(among=incoming_df))
    keyed_df = existing_df.unionByName(
        CUSTOMER.additions(incoming_df, target.read(), existing_df),
        allowMissingColumns=True,
    )
    grouped = keyed_df.unionByName(incoming_df, allowMissingColumns=True).groupBy(
        *CUSTOMER.columns
    )
    merged_df = grouped.agg(
        *(
            F.max(name).alias(name)
            for name in (CUSTOMER.key, "last_loaded", "loaded_at")
        )
    )
    changed_df = merged_df.where(
        F.isnull("last_loaded") | (F.col("loaded_at") > F.col("last_loaded"))
    )
    return target.upsert(changed_df.withColumn("last_loaded", F.col("loaded_at")))


def refresh_trailing(table: Table, sales: DataFrame, delivery_id: str) -> KeyedTable:
    """Update trailing metrics for the customers in ``sales`` by merging the sales into their stored monthly totals."""
    target = KeyedTable.create(table, CUSTOMER_TRAILING_SCHEMA, ["customer_id"])
    if target.has_applied(delivery_id):
        return target
    new_totals = materialize(compute_monthly_totals(sales))
    existing_df = target.read(among=new_totals)
    totals = merge_monthly_totals(
        existing_df.select("customer_id", F.inline("recent_months")), new_totals
    )
    return target.upsert(
        _build_trailing_rows(totals, existing_df, delivery_id), delivery_id
    )


def restate_trailing(
    table: Table, sales: DataFrame, customers: DataFrame, delivery_id: str
) -> KeyedTable:
    """Recompute trailing metrics for ``customers`` from their full ``sales`` history, deleting those with no sales.

    Retracting sales can move the last purchase date back beyond the months that ``refresh_trailing`` retains.
    """
    target = KeyedTable.create(table, CUSTOMER_TRAILING_SCHEMA, ["customer_id"])
    if target.has_applied(delivery_id):
        return target
    customers = materialize(
        filter_not_null(customers, "customer_id").select("customer_id").distinct()
    )
    customer_sales = lookup(
        sales.select(*TRAILING_INPUT_COLUMNS), customers, ["customer_id"], "left_semi"
    )
    restated_df = materialize(
        _build_trailing_rows(
            compute_monthly_totals(customer_sales),
            target.read(among=customers),
            delivery_id,
        )
    )
    return target.upsert(
        restated_df,
        delivery_id,
        removed=customers.join(restated_df, "customer_id", "left_anti"),
    )


def backfill_flat(
    table: Table,
    sales: DataFrame,
    goals: DataFrame,
    addresses: DataFrame,
    delivery_id: str,
) -> MergeTable:
    """Append sales to a flat table partitioned by sale month. Undated sales go to the null partition.

    Existing files are never rewritten. Large loads produce full-sized files; use the table's ``compact`` method to
    merge the small files left by other deliveries.
    """
    target = MergeTable(
        table.create(
            {**SALES_FLAT_SCHEMA, "delivery_id": "string", "month": "date"}, ["month"]
        )
    )
    flat = denormalize_sales(sales, goals, addresses).withColumn(
        "month", F.trunc("sale_date", "month")
    )
    with tuned(
        sales.sparkSession,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        str(SHUFFLE_BYTES_PER_FILE),
    ):
        target.append(flat, delivery_id, "delivery_id")
    return target


def refresh_postal_cache(
    table: Table, sales: DataFrame, postal: PostalLookup, delivery_id: str
) -> KeyedTable:
    """Look up uncached postal codes and retry cached errors. ``asked_by`` is the last delivery to request a code."""
    cache = KeyedTable.create(table, POSTAL_CACHE_SCHEMA, ["zip_code"])
    if cache.has_applied(delivery_id):
        return cache
    zip_codes = materialize(
        filter_not_null(sales.select("zip_code").distinct(), "zip_code")
    )
    pending_codes = materialize(
        zip_codes.join(cache.read(among=zip_codes), "zip_code", "left")
        .where(F.isnull("status") | (F.col("status") == ERROR))
        .select(
            "zip_code", F.coalesce("added_by", F.lit(delivery_id)).alias("added_by")
        )
    )
    asked_by = F.when(F.col("status") != INVALID, delivery_id)
    return cache.upsert(
        postal.resolve(pending_codes)
        .join(pending_codes, "zip_code")
        .withColumn("asked_by", asked_by),
        delivery_id,
    )


def _build_trailing_rows(
    totals: DataFrame, existing_df: DataFrame, delivery_id: str
) -> DataFrame:
    return (
        compute_trailing_metrics(totals)
        .join(existing_df.select("customer_id", "added_by"), "customer_id", "left")
        .fillna({"added_by": delivery_id})
        .withColumn("changed_by", F.lit(delivery_id))
    )
