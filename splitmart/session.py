"""Spark session setup and performance tuning. The tuning never affects results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from splitmart.sources.folders import Folder

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimise skewed joins even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs and micro-batches repeat the same expressions, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM does not JIT-compile methods larger than this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

INPUT_BYTES_PER_PARTITION = 512 * 2**20
MAX_PARTITIONS = 100_000


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Under ``spark-submit``, leave ``master`` unset."""
    builder = SparkSession.builder.appName("splitmart").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, data_dir: str) -> None:
    """Set the shuffle partition count so each partition fits in memory, unless already set."""
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        required_partitions = min(
            Folder(spark, data_dir).size() // INPUT_BYTES_PER_PARTITION, MAX_PARTITIONS
        )
        num_partitions = max(required_partitions, spark.sparkContext.defaultParallelism)
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)


@contextmanager
def tuned(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings for actions within the block, and restore them on exit."""
    original_conf = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
