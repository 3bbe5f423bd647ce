"""SparkSession setup for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column costs more than planning most of these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One report fills the default codegen cache, so a backfill would recompile on every run.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Above 2,000 partitions Spark averages shuffle block sizes, which hides skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The cluster sets master, memory, partitions and checkpoint dir."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
