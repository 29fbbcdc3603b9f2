"""Default Spark session configuration. Jobs also run on any caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Logs are highly compressed, so estimates based on file size alone would cause oversized broadcasts.
    "spark.sql.sources.fileCompressionFactor": "10",
    # A collector run generates more classes than the default cache size of 100, forcing recompilation on every run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and resource configuration come from `settings` or spark-submit."""
    return (
        SparkSession.builder.appName("loadledger")
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
