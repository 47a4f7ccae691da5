"""Spark session configuration tuned for these jobs. None of the settings affects results."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Use a shuffled hash join when one side's partitions are small, to avoid sorting wide rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, and codegen for 36 amounts easily produces them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load runs more distinct plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "taxloom") -> SparkSession.Builder:
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)
