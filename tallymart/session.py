"""SparkSession factory with defaults tuned for the warehouse jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# None of these settings affects results, so the library works with any session.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Landed files are small, and the 4 MB default would pack only a few dozen of them into each task.
    "spark.sql.files.openCostInBytes": "512KB",
    # One build compiles more stages than the default cache size of 100, so every run would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. ``settings`` take precedence over the defaults."""
    return (
        SparkSession.builder.appName("tallymart")
        .config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )
