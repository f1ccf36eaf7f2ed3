"""SparkSession creation and configuration helpers."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

# These can only be set before the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Iterative and streaming jobs rerun the same plans and need a larger codegen cache than the default 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Recipient and acknowledgement state is never evicted, so the state store must be able to grow beyond the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_BYTE_UNITS = {
    "": 1,
    "k": 1 << 10,
    "m": 1 << 20,
    "g": 1 << 30,
    "t": 1 << 40,
    "p": 1 << 50,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    Unless overridden by the cluster configuration or ``settings``, streaming state is stored in RocksDB and local
    mode uses one shuffle partition per core.
    """
    builder = SparkSession.builder.appName("ledgerloom").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    defaults = dict(_STATE_SETTINGS)
    if is_single_machine(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the automatic broadcast join threshold in bytes, or a negative value if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * _BYTE_UNITS[unit]
