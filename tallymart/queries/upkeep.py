"""Incremental mart maintenance: delivery merges, goal reloads, workbook restatements, and compaction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.numbers import sum_or_zero
from tallymart.functions.text import UNKNOWN
from tallymart.operators.dimensions import FACT_DIMENSIONS, MEMBER_COLUMNS
from tallymart.operators.facts import (
    FACT_GRAIN,
    join_dimensions,
    denormalize_sales_fact,
)
from tallymart.operators.goals import GOAL_AMOUNT_COLUMNS, GOAL_KEY
from tallymart.operators.joins import join_null_safe
from tallymart.plans.clean import quarantine_invalid_goals
from tallymart.plans.deliveries import backfill_flat, refresh_trailing
from tallymart.plans.live_mart import IncrementalMart
from tallymart.plans.mart import (
    CONTROL_TOTAL_COLUMNS,
    MART_TABLES,
    compute_control_total,
)
from tallymart.plans.raw import load_goals
from tallymart.queries.inputs import DELIVERY_START, InputReader
from tallymart.runtime import materialize
from tallymart.sources.landing import filter_uploads
from tallymart.storage.keyed import KeyedTable
from tallymart.storage.merging import MergeTable
from tallymart.storage.tables import Layer, Table

# Three runs spanning a year boundary: the load dates that separate them, and the last goal year in the first two.
RUN_STARTS = ("2024-12-01", "2025-02-01")
LAST_YEAR_OF_EARLY_GOALS = 2024

LAST_DELIVERY_START = "2025-07-01"


def mart_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three deliveries into the mart, the last with the new year's goals, and return control totals per run."""
    inputs = InputReader(spark, data_dir)
    mart = IncrementalMart(Layer.scratch(spark))
    goals = materialize(inputs.goals())
    early_goals = goals.where(F.col("year") <= LAST_YEAR_OF_EARLY_GOALS)
    run_totals = []
    for run, (sales, run_goals) in enumerate(
        zip(inputs.deliveries(*RUN_STARTS), (early_goals, early_goals, goals)), 1
    ):
        mart.merge_delivery(sales, run_goals, inputs.postal(), f"run-{run}")
        known_state_amount = F.when(F.col("state") != UNKNOWN, F.col("amount"))
        totals = [
            compute_control_total(
                name, mart.read(name), CONTROL_TOTAL_COLUMNS.get(name)
            )
            for name in MART_TABLES
        ]
        totals.append(
            compute_control_total(
                "denormalize_fact",
                denormalize_sales_fact(mart.read("fact_sales"), mart),
                known_state_amount,
            )
        )
        run_totals.append(
            materialize(
                reduce(DataFrame.union, totals).select(F.lit(run).alias("run"), "*")
            )
        )
    return reduce(DataFrame.union, run_totals)


def mart_goal_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace an existing mart's staged goals with those from the landed files, and report the change to each goal."""
    inputs = InputReader(spark, data_dir)
    mart = IncrementalMart(Layer.scratch(spark))
    mart.merge_sales(inputs.sales(), inputs.goals(), "all sales")
    mart.allocate(inputs.sales())

    def snapshot_goals(label: str) -> DataFrame:
        by_goal = mart.read("fact_sales").groupBy("sk_goal")
        sales_totals = by_goal.agg(
            F.count("*").alias("rows"), F.sum("amount").alias("amount")
        )
        goal_struct = F.struct(
            F.struct(*GOAL_AMOUNT_COLUMNS).alias("value"),
            "goal",
            "sk_goal",
            "rows",
            "amount",
        )
        return (
            mart.read("dim_goal")
            .join(sales_totals, "sk_goal", "left")
            .select(*GOAL_KEY, goal_struct.alias(label))
        )

    before = materialize(snapshot_goals("before"))
    mart.reload_goals(_load_landed_goals(inputs, mart.layer))
    allocated = (
        mart.read("fact_goal_allocation")
        .groupBy("sk_goal")
        .agg(_exact_sum("customer_goal").alias("allocated"))
    )
    return (
        before.join(snapshot_goals("after"), GOAL_KEY, "full")
        .join(allocated, F.col("after.sk_goal") == F.col("sk_goal"), "left")
        .select(
            *GOAL_KEY,
            _classify_change("value").alias("action"),
            *(
                F.col(f"{label}.goal").alias(f"goal_{label}")
                for label in ("before", "after")
            ),
            *(
                F.col(f"{label}.sk_goal").alias(f"sk_{label}")
                for label in ("before", "after")
            ),
            *(
                F.zeroifnull(f"{label}.rows").alias(f"rows_{label}")
                for label in ("before", "after")
            ),
            F.col("after.amount").cast("double").alias("amount"),
            "allocated",
        )
    )


def mart_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the facts from each workbook's first upload, restate them from its latest, and return the changed rows."""
    inputs = InputReader(spark, data_dir)
    mart = IncrementalMart(Layer.scratch(spark))
    uploads = inputs.read("sales_workbooks")
    goals = _load_landed_goals(inputs, mart.layer)

    def snapshot_amounts(label: str) -> DataFrame:
        return mart.read("fact_sales").select(
            *FACT_GRAIN, F.struct("amount").alias(label)
        )

    mart.restate(
        filter_uploads(
            uploads,
            uploads.groupBy("file_name").agg(F.min("upload_id").alias("upload_id")),
        ),
        goals,
    )
    before = materialize(snapshot_amounts("before"))
    mart.restate(uploads, goals)
    comparison = before.join(snapshot_amounts("after"), FACT_GRAIN, "full").select(
        *FACT_GRAIN,
        _classify_change("amount").alias("action"),
        *(
            F.col(f"{label}.amount").cast("double").alias(f"amount_{label}")
            for label in ("before", "after")
        ),
    )
    changes = join_dimensions(
        materialize(comparison.where(F.col("action") != "kept")), mart, FACT_DIMENSIONS
    )
    return changes.select(
        "date", *MEMBER_COLUMNS, "action", "amount_before", "amount_after"
    )


def delivery_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply deliveries to the flat and trailing tables, compact both, and return file statistics per partition."""
    inputs = InputReader(spark, data_dir)
    layer = Layer.scratch(spark)
    flat_table = layer.table("sales_flat")
    trailing_table = layer.table("fact_customer_trailing")
    goals = materialize(inputs.goals())
    addresses = inputs.addresses()
    for index, sales in enumerate(
        inputs.deliveries(DELIVERY_START, LAST_DELIVERY_START)
    ):
        backfill_flat(flat_table, sales, goals, addresses, f"delivery-{index}")
        refresh_trailing(trailing_table, sales, f"delivery-{index}")

    def compute_partition_stats() -> DataFrame:
        trailing_stats = _compute_file_totals(trailing_table, [], "avg_amount_6m")
        return _compute_file_totals(flat_table, ["month"], "amount").unionByName(
            trailing_stats, allowMissingColumns=True
        )

    before = materialize(
        compute_partition_stats().select(
            "table_name", "month", F.col("files").alias("files_before")
        )
    )
    MergeTable(flat_table).compact()
    KeyedTable(trailing_table).compact()
    return join_null_safe(
        compute_partition_stats(), before, ["table_name", "month"], "left"
    ).selectExpr(
        "table_name",
        "month",
        "stored_rows",
        "total",
        "files_before",
        "files AS files_after",
        "bytes AS bytes_after",
    )


def _load_landed_goals(inputs: InputReader, layer: Layer) -> DataFrame:
    return materialize(
        quarantine_invalid_goals(
            layer, load_goals(layer, inputs.read("goal_files")).read()
        )
    )


def _classify_change(field: str) -> Column:
    """Return the change type between the ``before`` and ``after`` structs, comparing ``field`` when both exist."""
    return (
        F.when(F.isnull("before"), "inserted")
        .when(F.isnull("after"), "deleted")
        .when(F.col("before")[field].eqNullSafe(F.col("after")[field]), "kept")
        .otherwise("updated")
    )


def _exact_sum(amount_col: str) -> Column:
    return F.sum(F.col(amount_col).cast("decimal(38,2)")).cast("double")


def _compute_file_totals(
    table: Table, partition_cols: list[str], amount_col: str
) -> DataFrame:
    """Return row, amount, file and byte totals per partition of the table's data files, including superseded rows."""
    by_file = table.read().groupBy(
        *partition_cols, "_metadata.file_path", "_metadata.file_size"
    )
    file_stats = by_file.agg(
        F.count("*").alias("rows"),
        F.sum(F.col(amount_col).cast("decimal(38,2)")).alias("total"),
    )
    return file_stats.groupBy(*partition_cols).agg(
        F.lit(table.name).alias("table_name"),
        sum_or_zero("rows").alias("stored_rows"),
        _exact_sum("total").alias("total"),
        F.count("*").alias("files"),
        sum_or_zero("file_size").alias("bytes"),
    )
