"""Repartitioning by ``dt`` so that date-partitioned tables are written as few, well-sized files."""

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampNTZType

from splitmart.functions.text import collection_literal
from splitmart.scaling.sizing import is_broadcastable
from splitmart.scaling.skew import lookup_and_repartition, detect_hot_keys, lookup

ROWS_PER_TASK = 1_000_000


def rebalance_by_day(rows: DataFrame) -> DataFrame:
    """Rebalance by ``dt`` for well-sized files, coalescing small days and splitting large ones."""
    return rows.hint("rebalance", "dt")


def lookup_by_day(facts: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``facts`` to ``table`` and repartition by day, shuffling ``facts`` only once.

    Large days are split by join key, and hot keys are salted across all partitions of their day.
    """
    if is_broadcastable(table) or is_broadcastable(facts):
        return rebalance_by_day(lookup(facts, table, keys))
    epoch_day = F.unix_date("dt")
    row_counts = dict(facts.groupBy(epoch_day).count().collect())
    task_counts = [ceil(row_count / ROWS_PER_TASK) for row_count in row_counts.values()]
    layout = [
        {"_day": day, "_first": offset, "_tasks": num_tasks}
        for day, num_tasks, offset in zip(
            row_counts, task_counts, accumulate(task_counts, initial=0)
        )
    ]
    layout_schema = "array<struct<_day: int, _first: int, _tasks: int>>"
    layout_df = facts.sparkSession.tvf.inline(collection_literal(layout, layout_schema))
    partition_hash = F.hash(*keys)
    if sum(task_counts) > len(task_counts) and (
        hot_keys := detect_hot_keys(facts, keys)
    ):
        salt_types = IntegralType | TimestampNTZType
        salt_columns = [
            f"`{field.name}`"
            for field in facts.schema
            if isinstance(field.dataType, salt_types)
        ]
        partition_hash = F.when(
            hot_keys.is_hot, F.hash(*keys, *salt_columns)
        ).otherwise(partition_hash)
    bucketed_facts = facts.join(
        F.broadcast(layout_df), epoch_day == F.col("_day"), "left"
    ).select(
        facts["*"],
        F.coalesce(F.col("_first") + F.pmod(partition_hash, "_tasks"), F.lit(0)).alias(
            "_slot"
        ),
    )
    return lookup_and_repartition(
        bucketed_facts, table, keys, max(sum(task_counts), 1), F.col("_slot")
    ).drop("_slot")
