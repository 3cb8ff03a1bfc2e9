"""SparkSession builder with defaults tuned for these jobs."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

DEFAULT_SETTINGS = {
    "spark.app.name": "shelfspark",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Long-running streams would otherwise keep every batch's intermediate results.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join keys even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming and iterative jobs repeatedly run the same few hundred stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Transferring an Arrow batch to Python holds several copies of it, all off-heap.
    ARROW_BATCH_SETTING: "4m",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Query results do not depend on the default settings."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()
