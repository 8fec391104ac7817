"""SparkSession configuration for the CLI. Library functions accept any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parsing 1 MB of CSV costs more than opening a file, so the 4 MB default produces unbalanced tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Iterative jobs checkpoint often, so let Spark delete checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load exceeds the default codegen cache of 100 classes, and evicted classes need recompilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each streaming query runs in a cloned session and would recompile the generated code if artifacts were isolated.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_or_create_session(
    app_name: str = "skytally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and `spark.checkpoint.dir` come from `spark-submit` or `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
