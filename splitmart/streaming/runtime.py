"""Shared runtime for streaming tables: file source, checkpointing and append-only output."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from splitmart.plans.shop import ShopContext
from splitmart.scaling.days import rebalance_by_day
from splitmart.schemas import EVENTS, SourceTable
from splitmart.sources.files import read_parquet, write_parquet


class StreamingTable(ABC):
    """Base class for tables that ingest Parquet files from an inbox directory.

    The checkpoint is stored in the table's directory, so the two are always kept or reset together.
    """

    name: str
    source: SourceTable = EVENTS

    def __init__(self, context: ShopContext):
        self.shop = context
        self.spark = context.spark
        self.settings = context.settings
        self.folder = context.lake.stream(self.name)

    @cached_property
    def arms(self) -> DataFrame:
        """Variant assignments, materialized once for all batches. A restart picks up new ones."""
        return write_parquet(self.shop.arms, f"{self.folder}/arms")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply row-level transformations. These run on the stream so they can prune the scan."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def following(
        self, inbox_path: str, every: str | None = None, max_bytes: int | None = None
    ) -> DataStreamWriter:
        """Build the stream writer without starting it. Each start resumes from the checkpoint.

        ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the stream processes
        the available files and stops. ``max_bytes`` limits the input size of each micro-batch.
        """
        reader = self.spark.readStream.schema(self.source.ddl).option(
            "recursiveFileLookup", True
        )
        # By default Spark skips files that are a week older than the newest one.
        reader = reader.option("maxFileAge", "36500d")
        if max_bytes:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(reader.parquet(inbox_path))
            .writeStream.foreachBatch(self.apply)
            .trigger(**trigger)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )


class BatchLog:
    """An append-only table in which each batch overwrites only its own partitions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema = None

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return it as read back from storage."""
        self._schema = rows.withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        ).schema
        return write_parquet(rows, f"{self.path}/batch_id={batch_id}")

    def append_by_day(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch partitioned by ``dt`` and ``batch_id``."""
        rows = rebalance_by_day(rows).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        self._schema = rows.schema
        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=["dt", "batch_id"])

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with a batch ID less than ``before``."""
        if self._schema is None:
            df = read_parquet(self.spark, self.path)
        else:
            df = self.spark.read.schema(self._schema).parquet(self.path)
        return (df if before is None else df.filter(F.col("batch_id") < before)).drop(
            "batch_id"
        )
