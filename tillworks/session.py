"""SparkSession setup and the configuration required by the jobs."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These configs can only be set at session startup.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    # Jobs use UTC dates regardless of the session time zone; this is for SQL queries on the published views.
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no Parquet statistics, so timestamp filters could not prune row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if a later stage would have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition on one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
}

# Active config overrides: (session, config key) -> (reference count, original value).
_changed: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_config_lock = Lock()


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's default configs to a session without overriding explicitly set values."""
    # Spark would list a day-partitioned table with one task per day; one per core is enough.
    listing_parallelism = str(spark.sparkContext.defaultParallelism)
    defaults = {
        **SQL_DEFAULTS,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism,
    }
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. If contexts overlap, the last to exit restores the original value."""
    with _config_lock:
        ref_count, original_value = _changed.get((spark, name)) or (
            0,
            spark.conf.get(name, None),
        )
        _changed[spark, name] = ref_count + 1, original_value
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _config_lock:
            ref_count, _ = _changed.pop((spark, name))
            if ref_count > 1:
                _changed[spark, name] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


def get_target_partition_bytes(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64MB")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def start_session() -> SparkSession:
    """Get or create the CLI's SparkSession. The master and resource settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName("tillworks").config(map=STARTUP_DEFAULTS)
    return configure_session(SparkSession.getActiveSession() or builder.getOrCreate())


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
