"""SparkSession factory with default settings tuned for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from cellmeter.workspace import is_single_machine

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# These settings do not affect results; the library also works with an externally configured session.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Parquet has no min/max statistics for the default timestamp type, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "cellmeter",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession; if ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    if is_single_machine(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        # Each partition commits a state store per micro-batch, so the default of 200 is too slow on a few cores.
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark
