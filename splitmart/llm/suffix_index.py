"""Incremental corpus index of sparse suffix arrays, using the logarithmic method (Bentley and Saxe, 1980).

A *window* is a substring of ``min_bytes`` bytes. Each window has a content-defined *anchor* position
(a minimizer), which adjacent windows usually share. Only suffixes at anchors are indexed, sorted by
their first ``depth`` bytes. This prefix lies within the window, so identical windows have identical
entries, and the windows of an unmatched entry are unique in the corpus.

Each level is a table bucketed and sorted by prefix. Spark can therefore join a new array against the
levels, and merge levels, bucket by bucket without shuffling them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitmart.frames import union_batches
from splitmart.llm.corpus import chunk_batches, to_keyed_bytes, create_local_df
from splitmart.session import tuned
from splitmart.sources.folders import Folder
from splitmart.sources.journal import Journal

DOC_KEY_DDL = "doc struct<doc_id: long, text_hash: long>"

# Entries with the same prefix are stored as one row and counted in ``copies``. If ``copies`` is 1,
# the row represents the ``n_windows`` windows beginning at ``start`` in ``doc``.
ENTRY_SCHEMA = f"prefix binary, copies long, {DOC_KEY_DDL}, start int, n_windows int"

MERGE_JOIN_CONF = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_WINDOW_BATCH_SIZE = 2**18
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_POSITION_MASK = np.uint64(2**24 - 1)


@dataclass(frozen=True)
class SamplingConfig:
    """Minimum repeat length (``min_bytes``) and length of the prefix used as sort key (``depth``)."""

    min_bytes: int = 400
    depth: int = 40

    def __post_init__(self):
        if not 8 <= self.depth <= self.min_bytes:
            raise ValueError("the depth must lie between 8 and min_bytes")

    @property
    def reach(self) -> int:
        """The number of possible anchor positions in a window."""
        return self.min_bytes - self.depth + 1

    def runs(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arrays of the anchor, start and window count of each run of windows sharing an anchor."""
        n_windows = len(text) - self.min_bytes + 1
        for offset in range(0, n_windows, _WINDOW_BATCH_SIZE):
            batch_size = min(_WINDOW_BATCH_SIZE, n_windows - offset)
            anchors = self._anchors(text, offset, batch_size)
            starts = np.flatnonzero(
                np.concatenate([[True], anchors[1:] != anchors[:-1]])
            )
            lengths = np.concatenate([starts[1:], [batch_size]]) - starts
            yield offset + anchors[starts], offset + starts, lengths

    def _anchors(self, text: bytes, offset: int, n_windows: int) -> np.ndarray:
        """Return each window's leftmost position with the lowest hash, using a two-pass sliding minimum."""
        reach = self.reach
        n_positions = n_windows + self.reach - 1
        words = np.ndarray(n_positions + self.depth - 8, "<u8", text, offset, strides=1)
        # Without the complement, every position in a run of zero bytes would be an anchor.
        hashes = (
            ~words[:n_positions] * _HASH_MULTIPLIERS[0]
            + words[self.depth - 8 :] * _HASH_MULTIPLIERS[1]
        )
        sort_keys = np.arange(-(-n_positions // reach) * reach, dtype=np.uint64)
        sort_keys[:n_positions] |= hashes & ~_POSITION_MASK
        blocks = sort_keys.reshape(-1, reach)
        prefix_min = np.minimum.accumulate(blocks, axis=1).ravel()
        suffix_min = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        return (
            np.minimum(suffix_min[:n_windows], prefix_min[reach - 1 : n_positions])
            & _POSITION_MASK
        ).view(np.int64)


class SuffixIndex:
    """A persistent index at ``path`` that later runs with the same parameters can reopen and extend.

    After ``n`` batches there is one level per set bit of ``n``, and no entry appears in two levels.
    A batch is committed once it is recorded in the journal, so a failed ``add`` is safe to retry.
    Files are never modified or deleted. Choose ``buckets`` for the expected final size of the index.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int,
        sampling: SamplingConfig = SamplingConfig(),
    ):
        self.spark = spark
        self.buckets = buckets
        self.sampling = sampling
        self.path = Folder(spark, path).uri
        self._journal = Journal(spark, f"{self.path}/journal")
        layout = [buckets, sampling.min_bytes, sampling.depth]
        self._state = self._journal.last() or {
            "layout": layout,
            "levels": [],
            "matches": [],
        }
        if self._state["layout"] != layout:
            raise ValueError(
                f"buckets, min_bytes and depth were {self._state['layout']} in {path}"
            )

    def levels(self) -> dict[int, str]:
        """Return each level's directory name, keyed by the number of batches it contains."""
        return dict(self._state["levels"])

    def superseded(self) -> list[str]:
        """Return the directories that have been merged into others, for a retention job to delete."""
        active_dirs = {"journal", *self.levels().values(), *self._state["matches"]}
        dir_names = Folder(self.spark, self.path).names()
        return [f"{self.path}/{name}" for name in dir_names if name not in active_dirs]

    def add(self, docs: DataFrame) -> None:
        """Build a batch's suffix array, match it against existing levels, and merge equal-sized levels."""
        levels = self.levels()
        matches = self._state["matches"]
        size = 1
        entries = self._suffix_array(docs).repartition(self.buckets, "prefix")
        with tuned(self.spark, MERGE_JOIN_CONF):
            if levels:
                entries, matched = _merge_scan(
                    self._read(self._write(entries, "array")),
                    list(map(self._read, levels.values())),
                )
                matches = [*matches, self._write(matched, "matches")]
            while size in levels:
                entries, size = (
                    entries.unionByName(self._read(levels.pop(size))),
                    2 * size,
                )
            levels[size] = self._write(entries, f"level-{size}")
        state = self._state | {"levels": list(levels.items()), "matches": matches}
        self._journal.append(**state)
        self._state = state

    def unmatched(self) -> DataFrame:
        """Return the ``doc``, ``start`` and ``n_windows`` of entries that match no other suffix."""
        levels = [self._read(name) for name in self.levels().values()]
        entries = union_batches(
            *levels or [create_local_df(self.spark, [], ENTRY_SCHEMA)]
        )
        if matched := [self._read(name) for name in self._state["matches"]]:
            entries = entries.join(
                union_batches(*matched).hint("merge"), "prefix", "left_anti"
            )
        return entries.filter("copies = 1").select("doc", "start", "n_windows")

    def _suffix_array(self, docs: DataFrame) -> DataFrame:
        sampling = self.sampling

        def extract_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_batches(batches):
                pending = []
                for row_idx, text in enumerate(chunk["text"].to_pylist()):
                    for anchors, starts, lengths in sampling.runs(text):
                        prefixes = sliding_window_view(
                            np.frombuffer(text, np.uint8), sampling.depth
                        )
                        pending.append(
                            (
                                prefixes[anchors],
                                np.full(len(starts), row_idx),
                                starts,
                                lengths,
                            )
                        )
                        if lengths.sum() == _WINDOW_BATCH_SIZE:
                            yield _build_entry_batch(chunk["doc"], [pending.pop()])
                if pending:
                    yield _build_entry_batch(chunk["doc"], pending)

        doc_key = F.struct(
            *(F.min(f"doc.{name}").alias(name) for name in ("doc_id", "text_hash"))
        )
        return (
            to_keyed_bytes(docs)
            .mapInArrow(
                extract_suffixes,
                f"prefix binary, {DOC_KEY_DDL}, start int, n_windows int",
            )
            .groupBy("prefix")
            .agg(
                F.count("*").alias("copies"),
                doc_key.alias("doc"),
                F.min("start").alias("start"),
                F.min("n_windows").alias("n_windows"),
            )
        )

    # Spark only gets bucketing metadata from the catalog, so each table is registered temporarily.

    def _write(self, entries: DataFrame, kind: str) -> str:
        table = f"suffixes_{uuid4().hex}"
        dir_name = f"{kind}-{uuid4().hex}"
        entries.write.bucketBy(self.buckets, "prefix").sortBy("prefix").saveAsTable(
            table, "parquet", path=f"{self.path}/{dir_name}", compression="zstd"
        )
        self.spark.sql(f"DROP TABLE {table}")
        return dir_name

    def _read(self, dir_name: str) -> DataFrame:
        table = f"suffixes_{uuid4().hex}"
        location = f"{self.path}/{dir_name}".replace("'", r"\'")
        self.spark.sql(
            f"CREATE TABLE {table} ({ENTRY_SCHEMA}) USING parquet CLUSTERED BY (prefix) "
            f"SORTED BY (prefix) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        entries = self.spark.table(table).select("*")
        self.spark.sql(f"DROP TABLE {table}")
        return entries


def _merge_scan(
    entries: DataFrame, levels: list[DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the incoming entries not in any level, and the existing single-copy entries that matched."""
    new_entries, matched = entries, []
    for level in levels:
        matched.append(
            level.filter("copies = 1").join(
                entries.hint("merge"), "prefix", "left_semi"
            )
        )
        new_entries = new_entries.join(level.hint("merge"), "prefix", "left_anti")
    return new_entries, union_batches(*matched)


def _build_entry_batch(doc_keys: pa.Array, entry_arrays: list[tuple]) -> pa.RecordBatch:
    prefix_bytes, row_indices, starts, lengths = map(np.concatenate, zip(*entry_arrays))
    buffers = [None, pa.py_buffer(np.ascontiguousarray(prefix_bytes))]
    prefixes = pa.Array.from_buffers(
        pa.binary(prefix_bytes.shape[1]), len(prefix_bytes), buffers
    )
    return pa.record_batch(
        {
            "prefix": prefixes.cast(pa.binary()),
            "doc": doc_keys.take(row_indices),
            "start": starts.astype(np.int32),
            "n_windows": lengths.astype(np.int32),
        }
    )
