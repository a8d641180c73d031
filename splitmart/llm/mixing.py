"""Mix possibly overlapping sources to target weights while minimising document repetition."""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitmart.errors import SettingsError
from splitmart.llm.corpus import (
    WORD_PATTERN,
    document_key,
    create_local_df,
    text_or_empty,
)
from splitmart.llm.quota_flow import Source, capped_targets, min_cost_max_flow
from splitmart.scaling.sizing import get_shuffle_partitions, stored

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# The flow problem is solved on the driver, which collects one row per combination of sources.
MAX_PATTERNS = 200_000

_SLICES_PER_PARTITION = 16
_WORKING_COLUMNS = (
    "_pattern",
    "_draw",
    "_slice",
    "_pool",
    "_before",
    "size",
    "draws",
    "taken",
)


@dataclass(frozen=True)
class MixResult:
    """Result of ``mix_sources``.

    ``documents`` contains the input rows with their ``size``, ``draws`` (the source that each use
    of the document counts towards) and ``taken`` (total tokens sampled). ``sources`` has one row
    per ``source`` with its ``source_size``, ``target`` and ``routed`` (tokens allocated to it).
    """

    documents: DataFrame
    sources: DataFrame

    def rows(self) -> DataFrame:
        """Return the mixed corpus, with one row per use of each document."""
        exploded = self.documents.withColumn("draws", F.explode("draws"))
        return exploded.drop("size", "draws", "taken")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    memberships: Column | None = None,
    size: Column | None = None,
    budget_fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixResult:
    """Sample whole documents, splitting ``budget_fraction`` of all tokens among sources by weight.

    ``weights`` is a mapping, or a callable that builds one from the sources in code point order
    with null last. ``memberships`` is the array of a document's sources (default: just ``source``),
    and ``size`` is its token count (default: word count). No document is used more than
    ``max_epochs`` times. Documents with the same set of sources form a pool, and the tokens sampled
    from a pool for a source differ from the planned allocation by at most one document.

    A null source is treated like any other source. Rows of size 0, such as null and empty texts,
    and rows without sources are never sampled. Duplicate rows are separate documents, and null ids
    are allowed. Other columns pass through unless their names collide with a working column. The
    result is deterministic for a given input and seed, regardless of partitioning. Empty input
    produces an empty mix.
    """
    sliced_docs = _assign_seeded_slices(docs, memberships, size, seed)
    slices = stored(
        sliced_docs.groupBy("_pattern", "_slice").agg(F.sum("size").alias("tokens"))
    )
    totals = slices.groupBy("_pattern").agg(F.sum("tokens")).take(MAX_PATTERNS + 1)
    if len(totals) > MAX_PATTERNS:
        raise SettingsError(
            f"more than {MAX_PATTERNS} combinations of sources; group the sources"
        )
    pattern_keys = {tuple(json.loads(key)): key for key, _ in totals}
    pool_sizes = {tuple(json.loads(key)): tokens for key, tokens in sorted(totals)}

    source_sizes = Counter()
    for pattern, tokens in pool_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, tokens))
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = capped_targets(
        weights(sources) if callable(weights) else weights,
        {source: max_epochs * source_sizes[source] for source in sources},
        budget_fraction * sum(pool_sizes.values()),
    )
    flow = min_cost_max_flow(
        pool_sizes, {source: round(targets[source]) for source in sources}, max_epochs
    )

    routed, plan = Counter(), []
    for pattern, allocation in flow.items():
        routed.update(allocation)
        end_offsets = accumulate(allocation[source] for source in pattern)
        plan.append(
            (
                pattern_keys[pattern],
                (pool_sizes[pattern], list(zip(pattern, end_offsets))),
            )
        )
    spark = docs.sparkSession
    pool_ddl = "struct<tokens: long, shares: array<struct<source: string, end: long>>>"
    planned_slices = slices.join(
        create_local_df(spark, plan, f"_pattern string, _pool {pool_ddl}"), "_pattern"
    )
    summary = [
        (source, source_sizes[source], targets[source], routed[source])
        for source in sources
    ]
    return MixResult(
        _allocate_documents(sliced_docs, planned_slices, max_epochs),
        create_local_df(
            spark,
            summary,
            "source string, source_size long, target double, routed long",
        ),
    )


def _assign_seeded_slices(
    docs: DataFrame, memberships: Column | None, size: Column | None, seed: int
) -> DataFrame:
    """Add each row's size, pool key, seeded sort hash and slice (an equal-width hash range)."""
    memberships = F.array("source") if memberships is None else memberships
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)) if size is None else size
    )
    pattern = F.to_json(
        F.array_sort(F.array_distinct(memberships.cast("array<string>")))
    )
    sort_hash = F.xxhash64(F.lit(seed), document_key())
    slice_bits = (_SLICES_PER_PARTITION * get_shuffle_partitions(docs) - 1).bit_length()
    return docs.select(
        *(f"`{name}`" for name in docs.drop(*_WORKING_COLUMNS).columns),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.coalesce(pattern, F.lit("[]")).alias("_pattern"),
        sort_hash.alias("_draw"),
        F.shiftright(sort_hash, 64 - slice_bits).alias("_slice"),
    )


def _allocate_documents(
    docs: DataFrame, slices: DataFrame, max_epochs: int
) -> DataFrame:
    """Allocate each pool's documents to sources by cumulative token offset across epochs.

    Each use of a document is assigned to the source whose token range contains its midpoint.
    """

    def exclusive_prefix_sum(
        column: str, partition_cols: list[str], *order_cols: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(column).over(window) - F.col(column)

    def source_for_epoch(epoch: Column) -> Column:
        midpoint = (
            epoch * F.col("_pool.tokens") + F.col("_before") + F.expr("size DIV 2")
        )
        remaining_shares = F.filter(
            "_pool.shares", lambda share: share["end"] > midpoint
        )
        return F.slice(remaining_shares["source"], 1, (F.col("size") > 0).cast("int"))

    keys = ["_pattern", "_slice"]
    slice_offsets = slices.select(
        *keys,
        "_pool",
        exclusive_prefix_sum("tokens", keys[:1], "_slice").alias("_before"),
    )
    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    return (
        docs.join(slice_offsets, keys)
        .withColumn(
            "_before",
            F.col("_before") + exclusive_prefix_sum("size", keys, "_draw", "size"),
        )
        .withColumn("draws", F.flatten(F.transform(epochs, source_for_epoch)))
        .withColumn("taken", F.size("draws") * F.col("size"))
        .drop("_pattern", "_draw", "_slice", "_pool", "_before")
    )
