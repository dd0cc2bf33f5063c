"""Many-to-one lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.operators.frequent import find_frequent_values, is_frequent_value
from tallymart.runtime import (
    run_concurrently,
    get_shuffle_partitions,
    estimate_num_partitions,
)
from tallymart.schemas import quoted

BROADCAST_LIMIT_SETTING = "spark.tallymart.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 16
_SALTS_PER_TASK = 8

# Keys with a frequency below 1 / _MAX_ROWS_PER_HOT_KEY are left to Spark's built-in skew join handling.
_MAX_ROWS_PER_HOT_KEY = 1000


class ProbeStats(NamedTuple):
    """A join's probe-side row count and hot key hashes (see ``key_hash_sql`` and ``rows_per_hot_key``)."""

    rows: int
    hot: Sequence[int]


class LookupTable(NamedTuple):
    """A table with one row per join key, plus any known statistics so they need not be recomputed."""

    table: DataFrame
    keys: Sequence[str]
    small: bool | None = None
    demand: ProbeStats | None = None


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's maximum broadcast table size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the broadcast size in bytes of a row of fixed-width, string, binary and numeric array columns."""
    variable_sizes = [
        F.octet_length(name)
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    variable_sizes += [
        F.array_size(name) * _FIELD_BYTES
        for name, dtype in table.dtypes
        if dtype.startswith("array")
    ]
    fixed_size = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(table.columns)).cast(
        "bigint"
    )
    return sum((F.coalesce(size, F.lit(0)) for size in variable_sizes), fixed_size)


def fits_broadcast(table: DataFrame) -> bool:
    """Scan the table and return whether its estimated size is within the session's broadcast limit."""
    return (
        table.agg(F.sum(estimate_row_bytes(table))).first()[0] or 0
    ) <= get_broadcast_limit(table.sparkSession)


def rows_per_hot_key(spark: SparkSession) -> int:
    """Return N such that a key is hot if it occurs in at least 1 in N rows, enough to fill half a partition."""
    return min(2 * get_shuffle_partitions(spark), _MAX_ROWS_PER_HOT_KEY)


def key_hash_sql(df: DataFrame, keys: Sequence[str]) -> str:
    """Return a SQL expression that hashes the keys after casting them to their data types in ``df``."""
    dtypes = dict(df.dtypes)
    return f"xxhash64({', '.join(f'CAST({quoted(key)} AS {dtypes[key]})' for key in keys)})"


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``key_hash_sql`` hashes of all hot keys, using a sketch of all rows. May include false positives."""
    return find_frequent_values(
        df, key_hash_sql(df, keys), rows_per_hot_key(df.sparkSession)
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table fits the limit. Use for joins whose other side has no hot keys."""
    return F.broadcast(table) if fits_broadcast(table) else table


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    small: bool | None = None,
) -> DataFrame:
    """Join the non-key columns of ``table``, which must have at most one row per key, to ``df``.

    A table within the broadcast limit is broadcast, so ``df`` is not shuffled. Otherwise both sides are shuffled and
    hot keys are salted across all partitions. The size check scans the table, so pass one that is stored, materialized
    or cheap to compute. Salting reads all columns of ``df``, so select only those needed.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        null_safe: whether a null key matches a null key.
        small: precomputed ``fits_broadcast`` result for this table, or for one that bounds its size.
    """
    if fits_broadcast(table) if small is None else small:
        return _join(df, F.broadcast(table), keys, how, null_safe)
    return _salted_join(
        df, table, keys, how, null_safe, _build_hot_key_predicate(df, keys)
    )


def lookup_all(
    df: DataFrame,
    tables: Sequence[LookupTable | tuple[DataFrame, Sequence[str]]],
    *,
    null_safe: bool = False,
    hashed: bool = False,
) -> DataFrame:
    """Apply a left ``lookup`` against each table in order. All join keys must already be in ``df``.

    Table sizes are checked concurrently, and hot keys are detected on ``df`` without running the preceding joins.
    With ``hashed``, large tables use a shuffle hash join to avoid a sort. This suits narrow tables and non-null keys.
    """

    def check_size(spec: LookupTable) -> LookupTable:
        return (
            spec._replace(small=fits_broadcast(spec.table))
            if spec.small is None
            else spec
        )

    joined = df
    size_checks = [partial(check_size, LookupTable(*spec)) for spec in tables]
    for table, keys, small, probe_stats in run_concurrently(
        df.sparkSession, size_checks
    ):
        if small:
            joined = _join(joined, F.broadcast(table), keys, "left", null_safe)
        elif hashed:
            joined = _hash_join(
                joined,
                table,
                keys,
                null_safe,
                probe_stats.hot if probe_stats else find_hot_keys(df, keys),
            )
        else:
            joined = _salted_join(
                joined,
                table,
                keys,
                "left",
                null_safe,
                _build_hot_key_predicate(df, keys, probe_stats),
            )
    return joined


def sum_by_member(
    df: DataFrame,
    members: LookupTable,
    add_group_keys: Callable[[DataFrame], DataFrame],
    group_keys: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Sum ``sum_columns`` by member and ``group_keys``, which ``add_group_keys`` adds to ``df``, in a single shuffle.

    The members' non-key columns replace the join keys in the result. Every row must have a null-safe match in
    ``members``. If that table is too large to broadcast, the aggregation reuses the join's partitioning: hot keys are
    salted with a hash of ``group_keys``, which keeps each group in one partition.
    """
    table, keys, small, probe_stats = members
    output_keys = [*(name for name in table.columns if name not in keys), *group_keys]
    aggregations = [F.sum(name).alias(name) for name in sum_columns]
    if fits_broadcast(table) if small is None else small:
        return (
            _join(add_group_keys(df), F.broadcast(table), keys, "left", null_safe=True)
            .groupBy(*output_keys)
            .agg(*aggregations)
        )

    num_partitions = max(
        estimate_num_partitions(
            df.sparkSession, probe_stats.rows if probe_stats else df.count()
        ),
        _estimate_hash_join_partitions(table),
    )
    is_hot = _build_hot_key_predicate(df, keys, probe_stats)
    num_salts = _SALTS_PER_TASK * num_partitions
    partition_keys = [*keys, "_salt"]

    def repartition_for_join(side: DataFrame) -> DataFrame:
        """Repartition with null keys encoded as zero plus a salt bit, since Spark reshuffles after a null-safe join."""
        null_mask = sum(
            F.isnull(key).cast("int") * 2**bit for bit, key in enumerate(keys)
        )
        filled_keys = {
            key: F.coalesce(key, F.lit(0).cast(dtype)).cast(dtype)
            for key, dtype in table.select(*keys).dtypes
        }
        return side.withColumns(
            {**filled_keys, "_salt": F.col("_salt") * 2 ** len(keys) + null_mask}
        ).repartition(num_partitions, *partition_keys)

    salted = add_group_keys(df).withColumn(
        "_salt", F.when(is_hot, F.pmod(F.hash(*group_keys), num_salts)).otherwise(0)
    )
    replicated = repartition_for_join(
        _replicate_hot_keys(table, is_hot, num_salts)
    ).hint("shuffle_hash")
    joined = repartition_for_join(
        salted.select(*partition_keys, *group_keys, *sum_columns)
    ).join(replicated, partition_keys, "left")
    return (
        joined.groupBy(*partition_keys, *output_keys)
        .agg(*aggregations)
        .drop(*partition_keys)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join two tables with unique keys using null-safe equality. The result keeps the left table's key columns."""
    return _join(left, right, keys, how, null_safe=True)


def _join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    operator = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{quoted(key)} {operator} {quoted(alias)}"
        for key, alias in key_aliases.items()
    )
    return df.join(table.withColumnsRenamed(key_aliases), F.expr(condition), how).drop(
        *key_aliases.values()
    )


def _build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], probe_stats: ProbeStats | None = None
) -> Column:
    """Build a predicate matching at least the hot keys on either join side, from ``probe_stats`` or else a sketch."""
    return is_frequent_value(
        key_hash_sql(df, keys),
        probe_stats.hot if probe_stats else find_hot_keys(df, keys),
    )


def _salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
    is_hot: Column,
) -> DataFrame:
    """Join after salting the hot keys in ``df`` and replicating only those keys in ``table``, once per salt value.

    The salt is a hash of the row and its source partition ID, which spreads even identical rows. Unlike a random
    salt it is deterministic across task retries. Floats are excluded because their last digits may vary on retry.
    There are several salts per task because hash partitioning only balances out over many values.
    """
    num_salts = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    return _join(
        *_salt_join_inputs(df, table, is_hot, num_salts),
        [*keys, "_salt"],
        how,
        null_safe,
    ).drop("_salt")


def _hash_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    null_safe: bool,
    hot_key_hashes: Sequence[int],
) -> DataFrame:
    """Perform a left shuffle hash join, with ``table`` as the build side and ``df`` as the unsorted probe side."""
    num_partitions = _estimate_hash_join_partitions(table)
    # Without hot keys the salt is a constant, which Spark would remove from the join keys, causing an extra shuffle.
    if hot_key_hashes:
        df, table = _salt_join_inputs(
            df,
            table,
            is_frequent_value(key_hash_sql(df, keys), hot_key_hashes),
            _SALTS_PER_TASK * num_partitions,
        )
        keys = [*keys, "_salt"]
    df, table = (
        side.repartition(num_partitions, *map(quoted, keys)) for side in (df, table)
    )
    return _join(df, table.hint("shuffle_hash"), keys, "left", null_safe).drop("_salt")


def _salt_join_inputs(
    df: DataFrame, table: DataFrame, is_hot: Column, num_salts: int
) -> tuple[DataFrame, DataFrame]:
    hash_columns = (
        quoted(name)
        for name, dtype in df.dtypes
        if dtype not in ("float", "double") and "<" not in dtype
    )
    salt = F.pmod(F.hash(F.spark_partition_id(), *hash_columns), num_salts)
    return df.withColumn(
        "_salt", F.when(is_hot, salt).otherwise(0)
    ), _replicate_hot_keys(table, is_hot, num_salts)


def _replicate_hot_keys(table: DataFrame, is_hot: Column, num_salts: int) -> DataFrame:
    return table.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )


def _estimate_hash_join_partitions(table: DataFrame) -> int:
    """Estimate a partition count that keeps build-side partitions small. A hash join skips sorting but cannot spill."""
    return estimate_num_partitions(table.sparkSession, table.count())
