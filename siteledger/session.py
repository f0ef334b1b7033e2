"""SparkSession setup with the configuration that the library's query plans are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Split skewed partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state covers the full history, so it must not be limited by the JVM heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

#: Parallelism settings whose defaults suit a cluster but only add overhead in local mode.
_PARALLELISM_CONFIG_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when ``spark-submit`` provides it.

    SQL settings passed here or set by the cluster override the library defaults.
    """
    startup_config = _STARTUP_CONFIG | dict(settings or {})
    builder = SparkSession.builder.appName("siteledger").config(map=startup_config)
    spark = (builder.master(master) if master else builder).getOrCreate()
    defaults = dict(_DEFAULT_CONFIG)
    if spark.sparkContext.master.startswith("local"):
        defaults |= dict.fromkeys(
            _PARALLELISM_CONFIG_KEYS, str(spark.sparkContext.defaultParallelism)
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_setting(spark: SparkSession, key: str, value: int | str) -> Iterator[None]:
    """Temporarily override a SQL setting, for cases with no equivalent writer option."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
