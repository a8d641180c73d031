"""Backfill a streaming table by replaying historical data in arrival order."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitmart.errors import LoadError
from splitmart.functions.times import interval_since_epoch
from splitmart.scaling.sizing import estimate_size_bytes
from splitmart.sources.folders import Folder
from splitmart.sources.journal import Journal
from splitmart.streaming.runtime import StreamingTable

MIN_REPLAY_BATCHES = 3
BYTES_PER_REPLAY_BATCH = 2**40


def replay(table: StreamingTable, history_df: DataFrame, arrival_col: str) -> DataFrame:
    """Replay ``history_df`` through the stream in ``arrival_col`` time slices and return the table.

    Each row is staged only once. Each slice is then moved into the inbox while the stream is
    stopped, and becomes one micro-batch. An interrupted replay resumes where it left off, and a
    later replay adds only new rows. Raises ``LoadError`` if previously replayed rows have changed.
    """
    spark = history_df.sparkSession
    inbox_path = f"{table.folder}/inbox"
    journal = Journal(spark, f"{table.folder}/replayed")
    inbox = Folder(spark, inbox_path)
    inbox.create()
    stream = table.following(inbox_path)
    last_load = journal.last()

    def process_staged_slices(load_id: int) -> None:
        staging_dir = Folder(spark, f"{table.folder}/waiting/{load_id}")
        for name in staging_dir.names():
            if name.startswith("delivery="):
                staging_dir.hand_over(name, inbox)
                stream.start().awaitTermination()

    arrival_micros = (
        interval_since_epoch(F.col(arrival_col)).cast("decimal(18,6)") * 10**6
    ).cast("bigint")
    is_new = _is_new(arrival_micros, last_load)
    row_hash = F.xxhash64(*history_df.columns).cast("decimal(28,0)")
    stats = history_df.agg(
        F.min(F.when(is_new, arrival_micros)).alias("first"),
        F.max(arrival_micros).alias("last"),
        F.sum(F.when(~is_new, row_hash)).cast("string").alias("earlier_digest"),
        F.sum(row_hash).cast("string").alias("digest"),
    ).first()
    if stats.earlier_digest != last_load.get("digest"):
        raise LoadError(
            f"the source rows that were replayed into {table.folder} have changed; "
            "replay them into a new output folder"
        )
    if last_load:
        stream.start().awaitTermination()
        process_staged_slices(last_load["load"])
    if not last_load or stats.digest != last_load["digest"]:
        load_id = last_load.get("load", 0) + 1
        path = f"{table.folder}/waiting/{load_id}"
        _write_time_slices(
            history_df.filter(is_new),
            arrival_micros,
            (stats.first, stats.last),
            load_id,
            path,
        )
        journal.append(load=load_id, last=stats.last, digest=stats.digest)
        process_staged_slices(load_id)
    return table.read()


def _is_new(arrival_micros: Column, last_load: dict) -> Column:
    """Return a predicate for rows that arrived after the previous replay's high-water mark."""
    if last_load.get("digest") is None:
        return F.lit(True)
    return arrival_micros.isNotNull() & (
        last_load["last"] is None or arrival_micros > last_load["last"]
    )


def _write_time_slices(
    df: DataFrame, arrival_micros: Column, bounds: tuple, load_id: int, path: str
) -> None:
    """Write one partition per equal-width time slice. Null arrival times go in the first slice."""
    start, end = bounds
    if start is None:
        df.write.parquet(f"{path}/delivery={load_id}-000000", mode="overwrite")
        return
    num_slices = max(
        MIN_REPLAY_BATCHES, ceil(estimate_size_bytes(df) / BYTES_PER_REPLAY_BATCH)
    )
    slice_index = F.coalesce(
        F.floor((arrival_micros - start) / (end - start + 1) * num_slices), F.lit(0)
    )
    sliced_df = df.withColumn(
        "delivery", F.format_string(f"{load_id}-%06d", slice_index)
    )
    sliced_df.write.parquet(path, mode="overwrite", partitionBy="delivery")
