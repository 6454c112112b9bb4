"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # AQE sizes shuffle partitions, splits skewed joins and rebalances partitioned writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A refresh overflows the default codegen cache of 100 classes, causing repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes planning five times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def local_settings(cores: int) -> dict[str, str]:
    """Return local-mode settings tuned to use all ``cores`` on inputs of a few megabytes."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "4m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def get_spark_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the session configured by ``spark-submit``, or a local one using ``local_cores``."""
    local_conf = local_settings(local_cores) if local_cores else {}
    builder = SparkSession.builder.appName("tillhouse")
    return builder.config(
        map={**SETTINGS, **local_conf, **(settings or {})}
    ).getOrCreate()
