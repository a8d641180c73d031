"""Pack token ids into fixed-length sequences using best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): a document is split only
if it exceeds the sequence length, and a segment tree over the remaining bin capacities finds the
best fit for each chunk.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, batched, groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitmart.llm.corpus import (
    arrow_batch,
    arrow_schema,
    chunk_batches,
    select_decodable_texts,
)
from splitmart.llm.token_ids import Vocabulary, shared_encoder
from splitmart.scaling.sizing import get_shuffle_partitions

SEQUENCE_SCHEMA = (
    "shard long, sequence long, n_tokens int, doc_ids array<long>, parts array<int>, "
    "cu_seqlens array<int>, input_ids binary, position_ids binary, dtype string"
)

_SEQUENCES_PER_BATCH = 256

# In bytes of text. Larger batches have a lower proportion of distinct words, which need merging.
_ENCODE_BATCH_SIZE = 12 * 2**20


class DocumentChunk(NamedTuple):
    """The token ids of a whole document, or of chunk number ``part`` if it was split."""

    doc_id: int | None
    part: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    seq_len: int = 2048,
    shard_bytes: int = 8 * 2**20,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into one row per sequence of ``seq_len`` tokens, numbered within its ``shard``.

    A seeded hash partitions the documents into shards of about ``shard_bytes`` of text, which are
    packed independently. Segment ``i`` of a sequence runs from ``cu_seqlens[i]`` to
    ``cu_seqlens[i + 1]`` and is chunk ``parts[i]`` of document ``doc_ids[i]``. ``input_ids`` and
    ``position_ids`` are serialized matrix rows of the NumPy type ``dtype``; see ``to_matrices``.
    Positions restart at 0 in each segment.

    Long texts are never truncated. Each document ends with the end-of-text id, so a null or empty
    text yields only that id. Duplicate rows are all packed, null ids are preserved, and other
    columns are ignored. Empty input yields no sequences. Output is byte-identical across reruns.
    """
    texts = select_decodable_texts(docs).withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )
    n_shards = ceil(
        texts.agg(F.sum(F.octet_length("text") + 1) / shard_bytes).first()[0] or 1
    )
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    sharded = (
        texts.withColumn("draw", doc_hash)
        .withColumn("shard", F.pmod("draw", F.lit(n_shards)))
        .repartitionById(
            min(n_shards, get_shuffle_partitions(docs)), F.col("shard").cast("int")
        )
        .sortWithinPartitions("shard", "draw", "doc_id")
    )
    end_id = vocabulary.end_id
    dtype = "<u2" if max(end_id, seq_len) < 2**16 else "<u4"
    schema = arrow_schema(SEQUENCE_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary, dtype)
        end_token = np.array([end_id], dtype)

        def encode_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
            keys = (batch[name].to_pylist() for name in ("shard", "doc_id"))
            return zip(*keys, encoder.encode(batch["text"]))

        def split_documents(rows: Iterable[tuple]) -> Iterator[DocumentChunk]:
            for _, doc_id, token_ids in rows:
                ids = np.concatenate([token_ids, end_token])
                for part, start in enumerate(range(0, len(ids), seq_len)):
                    yield DocumentChunk(doc_id, part, ids[start : start + seq_len])

        all_rows = (
            row
            for batch in chunk_batches(batches, _ENCODE_BATCH_SIZE)
            for row in encode_batch(batch)
        )
        sequences = (
            (shard, seq_idx, *_build_sequence_row(segments, seq_len, end_id), dtype)
            for shard, rows in groupby(all_rows, itemgetter(0))
            for seq_idx, segments in enumerate(
                _pack_chunks(split_documents(rows), seq_len, 2 * shard_bytes)
            )
        )
        for output_rows in batched(sequences, _SEQUENCES_PER_BATCH):
            yield arrow_batch(output_rows, schema)

    return sharded.mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new Parquet table and return a DataFrame that reads it."""
    sequences.write.parquet(path, compression="zstd")
    return sequences.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(path)


def to_matrices(sequences: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Convert one or more sequences to input id and position id matrices for a data loader."""
    dtype = sequences["dtype"][0].as_py()
    return tuple(
        np.frombuffer(b"".join(sequences[name].to_pylist()), dtype).reshape(
            len(sequences), -1
        )
        for name in ("input_ids", "position_ids")
    )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return bins of item indexes, placing items largest first into the fullest bin that fits."""
    bins: list[list[int]] = []
    tree = _BinCapacityTree(capacity)
    for item_idx in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        bin_idx, remaining = tree.take_tightest(sizes[item_idx]) or (
            len(bins),
            capacity,
        )
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(item_idx)
        tree.put(bin_idx, remaining - sizes[item_idx])
    return bins


class _BinCapacityTree:
    """Segment tree of bins by remaining capacity. Each node stores the maximum in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, bin_idx: int, remaining: int) -> None:
        self._bins[remaining].append(bin_idx)
        self._refresh(remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` as (index, remaining capacity), or None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        remaining = node - self._leaves
        bin_idx = self._bins[remaining].pop()
        self._refresh(remaining)
        return bin_idx, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._largest[node] = remaining if self._bins[remaining] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def _pack_chunks(
    chunks: Iterable[DocumentChunk], seq_len: int, buffer_size: int
) -> Iterator[list[DocumentChunk]]:
    """Yield each sequence's segments, flushing at ``buffer_size`` tokens to bound memory use."""

    def flush(buffer: list[DocumentChunk]) -> Iterator[list[DocumentChunk]]:
        for indexes in best_fit_decreasing(
            [len(chunk.ids) for chunk in buffer], seq_len
        ):
            yield [buffer[i] for i in indexes]

    buffer, buffered_tokens = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_tokens += len(chunk.ids)
        if buffered_tokens >= buffer_size:
            yield from flush(buffer)
            buffer, buffered_tokens = [], 0
    yield from flush(buffer)


def _build_sequence_row(
    segments: list[DocumentChunk], seq_len: int, pad_id: int
) -> tuple:
    doc_ids, parts, tokens = zip(*segments)
    cu_seqlens = [0, *accumulate(map(len, tokens))]
    ids = np.full(seq_len, pad_id, tokens[0].dtype)
    positions = np.zeros(seq_len, tokens[0].dtype)
    for start, end, segment_tokens in zip(cu_seqlens, cu_seqlens[1:], tokens):
        ids[start:end], positions[start:end] = segment_tokens, np.arange(end - start)
    return (
        cu_seqlens[-1],
        doc_ids,
        parts,
        cu_seqlens,
        ids.tobytes(),
        positions.tobytes(),
    )
