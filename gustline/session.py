"""Spark session creation and configuration."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Defaults, applied only where the session has no explicit value.
_DEFAULT_CONF = {
    # Unlike INT96, this encoding has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "zstd",
    # Optimize skewed joins even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings compress to a few bytes each, so even a megabyte is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Readings are about 30 times larger in memory, so keep partitions small.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
# In local mode, parallel file listing only adds the overhead of one task per directory.
_LOCAL_CONF = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Static settings that can only be applied at session startup.
_STARTUP_CONF = {
    # Incremental jobs run the same plans repeatedly, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults and use UTC for timestamp parsing and day boundaries."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    is_local = spark.sparkContext.master.startswith("local")
    # Cap listing parallelism; by default, Spark starts one task per directory.
    listing_conf = {
        _LISTING_PARALLELISM_KEY: str(4 * spark.sparkContext.defaultParallelism)
    }
    for key, value in (
        _DEFAULT_CONF | listing_conf | (_LOCAL_CONF if is_local else {})
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings; `conf` overrides them."""
    builder = SparkSession.builder.appName("gustline").config(
        map={**_STARTUP_CONF, **(conf or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently, so straggler tasks do not leave the cluster idle."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(job)) for job in jobs
        ]
    return [future.result() for future in futures]
