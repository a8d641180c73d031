"""Exact substring deduplication: remove long repeated strings from a corpus using a ``SuffixIndex``.

The index identifies matching suffixes. To find the exact extent of each match, the runs of windows
at matched anchors (*pieces*) are compared in full, and partial matches are split into progressively
smaller pieces. Identical pieces are only ever counted, never joined pairwise or collected.
"""

from collections.abc import Iterator
from math import ceil, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitmart.frames import union_batches
from splitmart.llm.corpus import (
    arrow_batch,
    arrow_schema,
    chunk_batches,
    to_keyed_bytes,
    map_documents,
)
from splitmart.llm.suffix_index import (
    DOC_KEY_DDL,
    MERGE_JOIN_CONF,
    SamplingConfig,
    SuffixIndex,
)
from splitmart.scaling.scratch import get_scratch_dir
from splitmart.scaling.sizing import get_shuffle_partitions, stored
from splitmart.scaling.skew import lookup
from splitmart.session import tuned
from splitmart.sources.folders import Folder

# ``lead`` is the offset from a piece's first window to its anchor.
_PIECE_SCHEMA = f"{DOC_KEY_DDL}, start int, lead int, text binary, copies long"


def deduplicate_substrings(
    docs: DataFrame, sampling: SamplingConfig = SamplingConfig(), n_batches: int = 4
) -> DataFrame:
    """Build a temporary index over all documents in batches, then run ``remove_repeats``."""
    spark = docs.sparkSession
    path = get_scratch_dir(spark, "suffixes")
    index = SuffixIndex(spark, path, get_shuffle_partitions(docs), sampling)
    for batch_id in range(n_batches):
        index.add(
            docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(n_batches)) == batch_id)
        )
    Folder(spark, path).remove_at_exit()
    return remove_repeats(docs, index)


def remove_repeats(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    ``docs`` must be the full set of indexed documents. A byte is removed if it is in a window that
    also occurs elsewhere, in the same document or another, so no copy is retained. Windows never
    cross document boundaries. Spans are maximal, end-exclusive UTF-8 byte ranges and may split a
    multi-byte character. Pieces are compared by a 128-bit hash.

    Null text is treated as empty, text shorter than a window is unchanged, and long text is not
    truncated. Duplicate rows count as copies of each other. Null ids are allowed, other columns are
    ignored, and empty input produces an empty result.
    """
    texts = to_keyed_bytes(docs)
    sampling = index.sampling
    with tuned(docs.sparkSession, MERGE_JOIN_CONF):
        unique_runs = [stored(index.unmatched())]
        pieces = _with_piece_ids(
            _extract_matched_pieces(
                _with_unique_run_bounds(texts, unique_runs), sampling
            )
        )
        for width in sorted(
            {sampling.reach, ceil(sqrt(sampling.reach)), 1}, reverse=True
        ):
            refined = _with_piece_ids(_refine_pieces(pieces, width, sampling.min_bytes))
            unique_runs.append(
                refined.filter("text IS NULL").select(*unique_runs[0].columns)
            )
            pieces = refined.filter("text IS NOT NULL")

    def remove_spans(text: bytes, unique_bounds: list[int]) -> tuple:
        bounds = [0, *unique_bounds, len(text) - sampling.min_bytes + 1]
        spans: list[tuple[int, int]] = []
        for run_start, run_end in zip(bounds[::2], bounds[1::2]):
            if run_start < run_end:
                start = (
                    spans.pop()[0] if spans and spans[-1][1] >= run_start else run_start
                )
                spans.append((start, run_end - 1 + sampling.min_bytes))
        offsets = [0, *(offset for span in spans for offset in span), len(text)]
        return (
            len(text),
            spans,
            b"".join(text[a:b] for a, b in zip(offsets[::2], offsets[1::2])),
        )

    schema = "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    deduped = map_documents(
        _with_unique_run_bounds(texts, unique_runs),
        lambda *cols: map(remove_spans, *cols),
        schema,
    )
    return deduped.select("doc.doc_id", "n_bytes", "spans", "kept")


def _with_unique_run_bounds(
    texts: DataFrame, unique_runs: list[DataFrame]
) -> DataFrame:
    """Add ``edges``: the sorted, alternating start and end offsets of each run of unique windows."""
    bounds = F.collect_list(F.array("start", F.col("start") + F.col("n_windows")))
    doc_bounds = (
        union_batches(*unique_runs).groupBy("doc").agg(F.flatten(bounds).alias("edges"))
    )
    return texts.join(doc_bounds.hint("merge"), "doc", "left").withColumn(
        "edges", F.sort_array(F.coalesce("edges", F.array()))
    )


def _with_piece_ids(pieces: DataFrame) -> DataFrame:
    return stored(pieces.withColumn("piece", F.monotonically_increasing_id()))


def _extract_matched_pieces(texts: DataFrame, sampling: SamplingConfig) -> DataFrame:
    """Extract the piece at each matched anchor, pre-aggregating duplicates per batch of windows."""
    schema = arrow_schema(_PIECE_SCHEMA)

    def iter_pieces(doc: dict, text: bytes, edges: list[int]) -> Iterator[tuple]:
        if sum(edges[1::2]) - sum(edges[::2]) > len(text) - sampling.min_bytes:
            return
        unmatched_starts = set(edges[::2])
        for runs in sampling.runs(text):
            piece_stats: dict[bytes, list[int]] = {}
            for anchor, start, n_windows in zip(*(column.tolist() for column in runs)):
                if start not in unmatched_starts:
                    piece = text[start : start + n_windows - 1 + sampling.min_bytes]
                    piece_stats.setdefault(piece, [start, anchor - start, 0])[2] += 1
            for piece, (start, lead, copies) in piece_stats.items():
                yield doc, start, lead, piece, copies

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            rows = [piece for row in chunk.to_pylist() for piece in iter_pieces(**row)]
            yield arrow_batch(rows, schema)

    return texts.mapInArrow(extract_pieces, _PIECE_SCHEMA)


def _refine_pieces(pieces: DataFrame, width: int, min_bytes: int) -> DataFrame:
    """Split pieces into parts of at most ``width`` windows and drop confirmed duplicates.

    Split points are at fixed offsets from the anchor, so identical windows land in parts with the
    same *core*: the bytes common to all windows of such a part. Distinct parts that share a core are
    unresolved (``open``). Any other part is either a full duplicate, or is unique and is returned
    with a null ``text``.
    """
    last_lead = f"lead - length(text) + {min_bytes}"
    max_lead = f"least(lead, (cell + 1) * {width} - 1)"
    min_lead = f"greatest({last_lead}, cell * {width})"
    part_expr = (
        f"substring(text, lead - {max_lead} + 1, {min_bytes} + {max_lead} - {min_lead})"
    )
    core_expr = f"substring(text, lead - cell * {width} + 1, {min_bytes - width + 1})"
    cells_expr = f"sequence(int(({last_lead}) DIV {width}), int(lead DIV {width}))"
    parts = (
        pieces.withColumn("cell", F.explode(F.expr(cells_expr)))
        .groupBy(
            F.expr(f"xxhash64(cell, {core_expr}) AS core"),
            F.expr(f"xxhash64(1, {part_expr}) AS high"),
            F.expr(f"xxhash64(2, {part_expr}) AS low"),
        )
        .agg(
            F.sum("copies").alias("total"),
            F.min("piece").alias("piece"),
            F.min_by("cell", "piece").alias("cell"),
        )
        .drop("high", "low")
    )
    if width == 1:
        flagged = parts.withColumn("open", F.lit(False))
    else:
        parts = stored(parts)
        shared_cores = (
            parts.groupBy("core").agg((F.count("*") > 1).alias("open")).filter("open")
        )
        flagged = lookup(parts, shared_cores, ["core"])
    return (
        flagged.filter("open OR total = 1")
        .join(pieces, "piece")
        .selectExpr(
            "doc",
            f"start + lead - {max_lead} AS start",
            f"{max_lead} - {min_lead} + 1 AS n_windows",
            f"{max_lead} AS lead",
            f"if(open, {part_expr}, NULL) AS text",
            "total AS copies",
        )
    )
