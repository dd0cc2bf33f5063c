"""Shared scratch space, reliable checkpoints and concurrent Spark actions."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"
ROWS_PER_TASK_SETTING = "spark.tallymart.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

T = TypeVar("T")

# Maps each overridden setting to its original session value and a reference count of active overrides.
_conf_overrides: dict[tuple[SparkSession, str], tuple[str | None, int]] = {}
_conf_overrides_lock = Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a session on a single machine may go without one; it gets one temporary folder for as long as it runs.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymart-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/tallymart-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize_step(rows: DataFrame) -> DataFrame:
    """Materialize the state of an iterative algorithm by writing it to Parquet and reading it back.

    A checkpoint retains the optimizer's size estimate, which every join multiplies. After a dozen iterations the
    estimate has millions of digits and planning takes hours. Reading from files resets it to the actual size.
    """
    path = make_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return the shuffle partition count, increased if needed so that each task's rows fit in memory."""
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(get_shuffle_partitions(spark), math.ceil(rows / rows_per_task))


@contextmanager
def tuned(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a setting that does not affect results. The last thread to exit restores the original."""
    with _conf_overrides_lock:
        original_value, ref_count = _conf_overrides.get((spark, setting)) or (
            spark.conf.get(setting, None),
            0,
        )
        spark.conf.set(setting, value)
        _conf_overrides[spark, setting] = original_value, ref_count + 1
    try:
        yield
    finally:
        with _conf_overrides_lock:
            _, ref_count = _conf_overrides.pop((spark, setting))
            if ref_count > 1:
                _conf_overrides[spark, setting] = original_value, ref_count - 1
            elif original_value is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, original_value)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
