"""SparkSession configuration tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Unlike the default INT96, these timestamps have column statistics, so time filters can skip row groups.
PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}
# With any other byte limit, Spark recomputes the Arrow batch size after each row. Small rows only need the row limit.
ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **PARQUET_TIMESTAMP_SETTINGS,
    # A time bucket of a high-volume point fits in memory. Above the default 4096 rows, windows use the slow spill path.
    "spark.sql.windowExec.buffer.in.memory.threshold": "262144",
    # Recording the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "roadbeat", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, resource sizing and ``spark.checkpoint.dir`` are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset config keys. A streaming query copies the session config at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE will not resize: the configured value, or one based on cores."""
    cores = spark.sparkContext.defaultParallelism
    # A cluster may still be scaling up, so use at least Spark's default there.
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS_KEY, None)
        or (cores if is_local(spark) else max(200, 2 * cores))
    )


def build_local_settings(cores: int, driver_memory: str = "8g") -> dict[str, str]:
    """Return local-mode settings that spread even small files across all cores."""
    return {
        "spark.master": f"local[{cores}]",
        SHUFFLE_PARTITIONS_KEY: str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": driver_memory,
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        # With one session per process, class loader isolation is unnecessary and the codegen cache can be larger.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
