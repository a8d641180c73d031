"""Shared helpers for corpus operators: word pattern, document keys, sampling and Arrow batching."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from splitmart.scaling.sizing import estimate_size_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text a task converts to Python objects at a time. A chunk may exceed this by one document.
CHUNK_BYTES = 2**20

_MIN_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning across all cores if it is too small to split."""
    docs = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(num_cores)
        if estimate_size_bytes(docs) < num_cores * _MIN_SPLIT_BYTES
        else docs
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a join key that distinguishes documents even when ``doc_id`` is null or duplicated."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash"))


def to_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Select each document's key as ``doc`` and its ``text`` as UTF-8 bytes."""
    return docs.select(
        document_key().alias("doc"), text_or_empty().cast("binary").alias("text")
    )


def select_decodable_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` as valid UTF-8 that Python can decode, and any extra columns."""
    return docs.select(
        "doc_id", F.make_valid_utf8(text_or_empty()).alias("text"), *extra_cols
    )


def bounded_sample(
    df: DataFrame, n_rows: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample at most ``sample_size`` of about ``n_rows`` rows, ordered by a seeded ``doc_id`` hash."""
    sample_hash = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**40))
    # Pre-filter with an oversampled fraction so that each partition does not send its own top-k rows.
    fraction = (2 * sample_size + 100) / max(n_rows, 1)
    return (
        df.where(sample_hash <= fraction * 2**40)
        .orderBy(sample_hash, *df.columns)
        .limit(sample_size)
    )


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def arrow_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def create_local_df(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame from local rows, with size statistics available to the optimiser."""
    if not rows:
        return spark.range(0).selectExpr(
            f"inline(cast(array() AS array<struct<{ddl}>>))"
        )
    return spark.createDataFrame(pa.table(arrow_batch(rows, arrow_schema(ddl))), ddl)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of about ``chunk_bytes`` bytes of ``text``."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(
            np.diff(cumulative_bytes // chunk_bytes, prepend=-1)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_documents(
    df: DataFrame, func: Callable[..., Iterable[tuple]], ddl: str
) -> DataFrame:
    """Apply ``func`` in chunks, returning the first column followed by the output fields in ``ddl``.

    For each chunk, ``func`` takes one list per remaining column and returns one tuple per row.
    """
    key_col, *input_cols = df.columns
    result_schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            results = list(func(*(chunk[name].to_pylist() for name in input_cols)))
            yield arrow_batch(results, result_schema).add_column(
                0, key_col, chunk[key_col]
            )

    return df.mapInArrow(
        process_batches, StructType([df.schema[key_col], *StructType.fromDDL(ddl)])
    )
