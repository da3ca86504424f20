"""SparkSession helpers with recommended settings. The jobs also work with any other session."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Window stages are compute-heavy per shuffled byte, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording the Python call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "meancross") -> SparkSession.Builder:
    """Return a builder with the recommended settings; master, memory and partition counts are left unset."""
    return SparkSession.builder.appName(app_name).config(map=DEFAULT_SPARK_CONF)


def local_session(cores: int, memory: str = "8g") -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    return (
        session_builder()
        .master(f"local[{cores}]")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions configured for this session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
