"""Repair sales records with lenient date parsing, mode imputation and brand name normalization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.dates import parse_date_candidates
from tallymart.functions.text import UNKNOWN, fold_name
from tallymart.operators.joins import lookup
from tallymart.runtime import materialize

REPAIRED_COLUMNS = ["sale_date", "brand_id", "brand_desc", "material_type", "packaging"]

_MATERIAL_ATTRIBUTES = ["brand_id", "material_type", "packaging"]


def repair_sales(sales: DataFrame) -> DataFrame:
    """Repair the ``REPAIRED_COLUMNS`` of parsed sales, preserving the original values as ``staged_*``.

    Invalid dates are reparsed leniently. A missing brand id, material type or pack size is imputed with the mode for
    its material, and a missing brand name with the mode for its repaired brand id. Brand names that differ only in
    case, surrounding spaces or Unicode form are then normalized to their most frequent spelling. Null, empty and
    ``N/A`` count as missing, ties resolve to the smallest value, and values with no replacement are left unchanged.
    The added ``repairs`` column lists the changed columns.

    All modes are derived from value combination counts computed in a single scan.
    """
    cleaned_cols = {name: _known(name) for name in ("brand_desc", "material_type")}
    counts = materialize(
        sales.withColumns(cleaned_cols)
        .groupBy("material_id", "brand_desc", *_MATERIAL_ATTRIBUTES)
        .count()
    )
    material_modes = _mode_by_key(counts, "material_id", _MATERIAL_ATTRIBUTES[0])
    for name in _MATERIAL_ATTRIBUTES[1:]:
        material_modes = material_modes.join(
            _mode_by_key(counts, "material_id", name), "material_id", "full"
        )
    brand_counts = counts.groupBy("brand_desc").agg(F.sum("count").alias("count"))
    brand_counts = materialize(
        brand_counts.withColumn("folded", fold_name("brand_desc"))
    )
    canonical_names = brand_counts.join(
        _mode_by_key(brand_counts, "folded", "brand_desc"), "folded"
    )

    df = sales.withColumns({f"staged_{name}": F.col(name) for name in REPAIRED_COLUMNS})
    df = df.withColumn(
        "sale_date",
        F.coalesce("sale_date", *parse_date_candidates(F.col("date_raw")).values()),
    )
    for modes_df, join_key, target_cols in (
        (material_modes, "material_id", _MATERIAL_ATTRIBUTES),
        (_mode_by_key(counts, "brand_id", "brand_desc"), "brand_id", ["brand_desc"]),
    ):
        imputed_cols = {
            name: F.coalesce(cleaned_cols.get(name, F.col(name)), f"usual_{name}", name)
            for name in target_cols
        }
        df = (
            lookup(df, materialize(modes_df), [join_key])
            .withColumns(imputed_cols)
            .select(*df.columns)
        )
    joined_df = lookup(
        df,
        materialize(canonical_names.select("brand_desc", "usual_brand_desc")),
        ["brand_desc"],
    )
    df = joined_df.withColumn(
        "brand_desc", F.coalesce("usual_brand_desc", "brand_desc")
    ).select(*df.columns)

    changed_cols = (
        F.when(~F.col(name).eqNullSafe(F.col(f"staged_{name}")), name)
        for name in REPAIRED_COLUMNS
    )
    return df.withColumn("repairs", F.concat_ws(",", *changed_cols))


def _known(col_name: str) -> Column:
    return F.when(~F.col(col_name).isin("", UNKNOWN), F.col(col_name))


def _mode_by_key(counts: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the most frequent value per key as ``usual_<value_col>``, ignoring null keys and values."""
    totals = (
        counts.dropna(subset=[key_col, value_col])
        .groupBy(key_col, value_col)
        .agg((-F.sum("count")).alias("rarity"))
    )
    return totals.groupBy(key_col).agg(
        F.min(F.struct("rarity", value_col))[value_col].alias(f"usual_{value_col}")
    )
