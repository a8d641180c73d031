"""Compaction of a date-partitioned table's small files into fewer, sorted files."""

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitmart.functions.text import collection_literal
from splitmart.sources.files import DatePartitionedTable

# Approximate number of rows sampled per output file to estimate a partition's range boundaries.
SAMPLES_PER_FILE = 1000


def get_partition_file_stats(table: DatePartitionedTable) -> DataFrame:
    """Return the row count, file count, total bytes and a digest of the file names per ``dt``."""
    metadata_cols = [
        F.col(f"_metadata.{name}").alias(name) for name in ("file_name", "file_size")
    ]
    return (
        table.read()
        .select("dt", *metadata_cols)
        .groupBy("dt", "file_name", "file_size")
        .count()
        .groupBy("dt")
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.bit_xor(F.xxhash64("file_name")).alias("digest"),
        )
    )


def compact(
    table: DatePartitionedTable, sort_columns: Sequence[str], target_bytes: int
) -> None:
    """Rewrite partitions that changed since their last compaction. Safe to retry if interrupted.

    Each partition is split into sorted ranges with roughly equal row counts, so a lookup reads few
    files and a hot key spans several.
    """
    table.finish_rewrite()
    journal = table.journal("compaction")
    compacted_digests = journal.last()
    changed_partitions = [
        stats
        for stats in get_partition_file_stats(table).collect()
        if compacted_digests.get(str(stats.dt)) != stats.digest
    ]
    if not changed_partitions:
        return
    file_counts = [
        min(stats.files, ceil(stats.bytes / target_bytes))
        for stats in changed_partitions
    ]
    layout = {
        str(stats.dt): {"first": first_file_no, "files": num_files, "rows": stats.rows}
        for stats, num_files, first_file_no in zip(
            changed_partitions, file_counts, accumulate(file_counts, initial=0)
        )
    }
    layout_type = "map<string, struct<first: int, files: int, rows: bigint>>"
    df = table.read().filter(
        F.col("dt").isin([stats.dt for stats in changed_partitions])
    )
    with_layout_df = df.withColumn(
        "_day", collection_literal(layout, layout_type)[F.col("dt").cast("string")]
    )
    file_no_expr = "_day.first"
    if max(file_counts) > 1:
        with_layout_df = _add_range_bucket(
            with_layout_df, sort_columns, max(file_counts)
        )
        file_no_expr += " + _range"
    output_df = with_layout_df.select(
        *df.columns, F.expr(file_no_expr).alias("file_no")
    )
    table.rewrite_days(
        [stats.dt for stats in changed_partitions],
        output_df,
        sum(file_counts),
        sort_columns,
    )
    journal.append(
        **{
            str(stats.dt): stats.digest
            for stats in get_partition_file_stats(table).collect()
        }
    )


def _add_range_bucket(
    df: DataFrame, sort_columns: Sequence[str], max_files: int
) -> DataFrame:
    """Assign each row a ``_range`` bucket within its date partition, without shuffling the rows.

    Boundaries come from sampled keys and only affect file sizes. The row index in the source file
    breaks ties, so even exact duplicates can be spread over several buckets.
    """
    keyed_df = df.withColumn(
        "_key", F.struct(*sort_columns, F.col("_metadata.row_index").alias("_place"))
    )
    sample_df = keyed_df.filter(
        F.rand(0) * F.col("_day.rows") / SAMPLES_PER_FILE < F.col("_day.files")
    )
    day_window = Window.partitionBy("dt")
    sample_rank = F.row_number().over(day_window.orderBy("_key")).cast("long") - 1
    bounds_df = (
        sample_df.withColumn(
            "_range",
            F.floor(sample_rank * F.col("_day.files") / F.count("*").over(day_window)),
        )
        .filter("_range > 0")
        .groupBy("dt", "_range")
        .agg(F.min("_key").alias("_key"))
        .groupBy("dt")
        .agg(F.sort_array(F.collect_list("_key")).alias("_bounds"))
    )
    bucketed_df = keyed_df.join(F.broadcast(bounds_df), "dt", "left").withColumn(
        "_range", F.lit(0)
    )
    # Binary search for the number of boundaries less than or equal to the key.
    for bit in reversed(range((max_files - 1).bit_length())):
        candidate = F.col("_range") + 2**bit
        meets_bound = F.get("_bounds", candidate - 1) <= F.col("_key")
        bucketed_df = bucketed_df.withColumn(
            "_range", F.when(meets_bound, candidate).otherwise(F.col("_range"))
        )
    return bucketed_df
