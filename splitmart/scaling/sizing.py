"""Size estimates that decide whether a table can be broadcast or processed by a single task."""

import re

from pyspark.sql import DataFrame

from splitmart.scaling.scratch import get_scratch_dir
from splitmart.sources.folders import Folder

_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate, which uses file sizes and ignores filter selectivity."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(rows) <= _get_broadcast_threshold(rows)


def set_aside(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame in shared storage until the application exits."""
    return _written(rows, {"compression": "zstd"})


def stored(rows: DataFrame) -> DataFrame:
    """Materialize like ``set_aside``, with a size estimate that is safe for broadcast decisions.

    If compression makes oversized data appear broadcastable, it is rewritten uncompressed.
    """
    compressed_df = set_aside(rows)
    row_bytes = compressed_df._jdf.schema().defaultSize()
    if is_broadcastable(
        compressed_df
    ) and compressed_df.count() * row_bytes > _get_broadcast_threshold(rows):
        return _written(
            compressed_df, {"compression": "none", "parquet.enable.dictionary": "false"}
        )
    return compressed_df


def materialize_with_stats(rows: DataFrame) -> DataFrame:
    """Materialize an aggregate of a large table, whose size the optimiser would overestimate."""
    return rows if is_broadcastable(rows) else stored(rows)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    conf = rows.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_threshold(rows: DataFrame) -> int:
    setting = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", setting.lower()).groups()
    return int(number) * _BYTE_UNITS[unit]


def _written(rows: DataFrame, options: dict[str, str]) -> DataFrame:
    spark = rows.sparkSession
    path = get_scratch_dir(spark, "stored")
    rows.write.options(**options).parquet(path)
    Folder(spark, path).remove_at_exit()
    return spark.read.schema(rows.schema).parquet(path)
