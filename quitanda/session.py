"""Spark session configuration tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share many stages, and the default codegen cache is too small to reuse their compiled code across jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Defaults only: values set by the cluster or the caller take precedence.
SUGGESTED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Prefer a shuffled hash join to a sort-merge join when every partition on one side is within this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("quitanda").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in SUGGESTED_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark
