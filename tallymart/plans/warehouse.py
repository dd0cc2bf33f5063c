"""Build the warehouse end to end, from landed files through the raw and clean layers to the mart."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.operators.postal import PostalLookup
from tallymart.plans.clean import build_sales_flat, quarantine_invalid_goals
from tallymart.plans.mart import MART_TABLES, Mart, compute_control_totals
from tallymart.plans.progress import BuildLog, write_tables
from tallymart.plans.raw import load_goals, load_sales
from tallymart.sources.landing import Landing
from tallymart.storage.tables import Layer

LAYERS = ("raw", "clean", "mart")


@dataclass(frozen=True)
class Warehouse:
    """A three-layer warehouse. Each layer reads persisted upstream data and can be built independently.

    With ``strict``, duplicate goals for a brand and year fail the build instead of being quarantined. With
    ``extra_columns``, the raw and flat sales also keep their source file, sheet row and additional column values.
    """

    raw: Layer
    clean: Layer
    mart: Layer
    strict: bool = False
    extra_columns: bool = False

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        location: str,
        name: str,
        format: str = "parquet",
        **options: bool,
    ) -> Warehouse:
        """Return the warehouse rooted at ``location``, with the databases ``<name>_raw``, ``_clean`` and ``_mart``."""
        return cls(
            *(
                Layer(spark, f"{name}_{layer}", f"{location}/{layer}", format)
                for layer in LAYERS
            ),
            **options,
        )

    def load_raw(
        self, sales: Landing, goals: Landing, log: BuildLog | None = None
    ) -> None:
        """Load the landed workbooks and goal files."""
        loaders = {
            "sales": lambda _: load_sales(
                self.raw, sales, extra_columns=self.extra_columns
            ),
            "goals": lambda _: load_goals(self.raw, goals),
        }
        write_tables(self.raw, loaders, log)

    def build_clean(self, postal: PostalLookup, log: BuildLog | None = None) -> None:
        """Build the flat table from the raw layer."""
        sales_table, goals_table = (
            self.raw.table(name).require().full_name for name in ("sales", "goals")
        )
        passthrough_cols = (
            ("file_name", "sheet_row", "extras") if self.extra_columns else ()
        )
        build_sales_flat(
            self.clean,
            sales_table,
            goals_table,
            postal,
            strict=self.strict,
            carry=passthrough_cols,
            log=log,
        )

    def build_mart(self, log: BuildLog | None = None) -> None:
        """Build the dimensions and facts from the flat table and the raw goals."""
        goals = quarantine_invalid_goals(
            self.clean, self.raw.table("goals").read(), strict=self.strict
        )
        Mart(self.mart).build(self.clean.table("sales_flat").read(), goals, log=log)

    def build(
        self,
        sales: Landing,
        goals: Landing,
        postal: PostalLookup,
        log: BuildLog | None = None,
    ) -> None:
        """Build all three layers. Pass the ``log`` of an interrupted build to resume it."""
        self.load_raw(sales, goals, log)
        self.build_clean(postal, log)
        self.build_mart(log)

    def summary(self) -> DataFrame:
        """Return the ``layer``, row count and control total for each of the twelve stored tables."""
        layer_tables = zip(
            LAYERS,
            (self.raw, self.clean, self.mart),
            (("sales", "goals"), ("sales_flat",), MART_TABLES),
        )
        summaries = (
            compute_control_totals(map(layer.table, table_names)).select(
                F.lit(layer_name).alias("layer"), "*"
            )
            for layer_name, layer, table_names in layer_tables
        )
        return reduce(DataFrame.unionByName, summaries)
