"""SparkSession setup with the default configuration for parcelval jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the SparkSession. The master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName("parcelval")
    return builder.config(map={**_SPARK_CONF, **(overrides or {})}).getOrCreate()
