"""Skew-resistant joins for data dominated by a hot key, such as a shared guest account."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, TimestampNTZType

from splitmart.scaling.sizing import (
    estimate_size_bytes,
    is_broadcastable,
    get_shuffle_partitions,
)

# Hot key detection samples rows from all files. These set the target sample size and the minimum
# sample size per shuffle partition.
PROBE_BYTES = 32 * 2**20
PROBE_BYTES_PER_PARTITION = 16 * 2**10

# A sample with fewer rows means the table size was overestimated; retry with a larger fraction.
MIN_SAMPLE_ROWS = 2000
LARGER_SAMPLE_FRACTION = 1 / 2000

# Minimum number of salt buckets for each shuffle partition that a hot key would fill.
SALT_BUCKETS_PER_PARTITION = 16

_SALT, _TASK = "_salt", "_task"


@dataclass(frozen=True)
class HotKeys:
    """Column expressions for whether a row's key is hot and how many salt buckets it gets."""

    is_hot: Column
    pieces: Column


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect keys that would fill over half a shuffle partition, or return None if there are none.

    On a large table this triggers a short job over the key columns. Detection only affects
    partitioning: false positives and false negatives do not change query results.
    """
    if is_broadcastable(rows):
        return None
    key_hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    num_partitions = get_shuffle_partitions(rows)
    for sample_df in _iter_samples(rows):
        counts_df = (
            sample_df.selectExpr(f"{key_hash_expr} AS key")
            .rollup("key")
            .count()
            .filter("count > 1")
        )
        # At most 2 * num_partitions keys can each fill half a partition; add one for the total row.
        top_key_counts = dict(
            counts_df.orderBy(F.desc("count")).take(2 * num_partitions + 1)
        )
        sample_size = top_key_counts.pop(None, 0)
        if sample_size >= MIN_SAMPLE_ROWS:
            break

    # Group keys by bucket count, since Spark's set lookups are O(1) but its map lookups are linear.
    keys_by_bucket_count = defaultdict(list)
    for key, count in top_key_counts.items():
        if (partitions_filled := count * num_partitions / sample_size) > 1 / 2:
            keys_by_bucket_count[
                2 ** ceil(log2(SALT_BUCKETS_PER_PARTITION * partitions_filled))
            ].append(f"{key}L")
    if not keys_by_bucket_count:
        return None
    predicates = {
        num_buckets: f"{key_hash_expr} IN ({', '.join(hashes)})"
        for num_buckets, hashes in keys_by_bucket_count.items()
    }
    cases = " ".join(
        f"WHEN {predicate} THEN {num_buckets}"
        for num_buckets, predicate in predicates.items()
    )
    return HotKeys(
        F.expr(" OR ".join(predicates.values())), F.expr(f"CASE {cases} ELSE 1 END")
    )


def lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. A table within the broadcast
    threshold is broadcast. Otherwise both sides are shuffled: hot keys are salted across many
    tasks, and only the lookup rows for those keys are replicated.

    If ``facts`` is expensive to compute, pass its upstream DataFrame as ``skewed_like`` to detect
    hot keys there instead.
    """
    keys = list(keys)
    if is_broadcastable(table):
        return facts.join(F.broadcast(table), keys, how)
    if is_broadcastable(facts):
        # For small inputs such as a micro-batch, prefilter the large table to the matching keys.
        fact_keys_df = F.broadcast(facts.select(*keys).distinct())
        return facts.join(table.join(fact_keys_df, keys, "left_semi"), keys, how)
    hot_keys = detect_hot_keys(skewed_like or facts, keys)
    if hot_keys is None:
        return facts.join(table, keys, how)

    salt = F.pmod(_row_hash(facts), hot_keys.pieces)
    salted_df = facts.withColumn(
        _SALT, F.coalesce(F.when(hot_keys.is_hot, salt), F.lit(0))
    )

    fact_schema = facts.schema.toNullable()
    key_casts = {key: F.col(key).try_cast(fact_schema[key].dataType) for key in keys}
    all_salts = F.explode(F.sequence(F.lit(0), hot_keys.pieces - 1))
    replicated_df = table.withColumns(key_casts).withColumn(_SALT, all_salts)
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def lookup_and_repartition(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    partition_id: Column,
) -> DataFrame:
    """Run a left ``lookup`` and repartition into ``num_partitions``, shuffling the facts once.

    ``partition_id`` must depend only on a row's values. Each partition receives the lookup rows
    that its facts reference, so the facts need no additional shuffle by join key.
    """
    if is_broadcastable(table):
        return lookup(facts.repartitionById(num_partitions, partition_id), table, keys)
    partitioned_df = facts.withColumn(_TASK, partition_id)
    lookup_df = partitioned_df.select(*keys, _TASK).distinct().join(table, list(keys))
    partitioned_df, lookup_df = (
        df.repartitionById(num_partitions, _TASK) for df in (partitioned_df, lookup_df)
    )
    return partitioned_df.join(
        lookup_df.hint("shuffle_hash"), [*keys, _TASK], "left"
    ).drop(_TASK)


def _row_hash(rows: DataFrame) -> Column:
    """Return a row hash for salting. Unlike a random salt, it is stable across task retries.

    Timestamps are enough to distinguish rows, so unused columns can still be pruned. The input
    partition ID is included to spread exact duplicates as well.
    """
    timestamp_fields = [
        field for field in rows.schema if isinstance(field.dataType, TimestampNTZType)
    ]
    hash_fields = timestamp_fields or [
        field for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    return F.hash(F.spark_partition_id(), *(f"`{field.name}`" for field in hash_fields))


def _iter_samples(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield progressively larger uniform random samples, ending with the full DataFrame."""
    target_bytes = max(
        PROBE_BYTES, PROBE_BYTES_PER_PARTITION * get_shuffle_partitions(rows)
    )
    initial_fraction = target_bytes / max(estimate_size_bytes(rows), target_bytes)
    for fraction in sorted(
        {initial_fraction, max(initial_fraction, LARGER_SAMPLE_FRACTION)} - {1}
    ):
        yield rows.sample(fraction, seed=0)
    yield rows
