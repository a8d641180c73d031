"""Approximate metrics from mergeable sketches, which shuffle kilobytes per task, not every ID."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitmart.frames import drop_null_keys
from splitmart.functions.text import strip
from splitmart.operators.cleaning import attach_variant
from splitmart.operators.metrics import DURATION_QUANTILES
from splitmart.scaling.ordering import add_row_number

# A theta sketch keeps the 2**14 smallest hashes. It is exact up to that cardinality and within
# about 0.8% above it. Unlike an HLL sketch, its estimate does not depend on row order.
THETA_LG_NOM_ENTRIES = 14

ACTIVE_USER_WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 28}
QUANTILE_ACCURACY = 2000

# Number of intermediate tasks that combine per-partition sketches before the final merge.
MERGE_TASKS = 256

# A block of full sketches takes 4 MB.
SKETCHES_PER_BLOCK = 32


def active_users(events: DataFrame) -> DataFrame:
    """Estimate daily and trailing weekly and monthly active users for each day with events."""
    daily_sketches = events.groupBy("dt").agg(
        F.count("*").alias("events"),
        F.theta_sketch_agg("user_id", THETA_LG_NOM_ENTRIES).alias("users"),
    )
    day_offsets = F.explode(
        F.sequence(F.lit(0), F.lit(max(ACTIVE_USER_WINDOW_DAYS.values()) - 1))
    )
    estimates = [
        F.theta_sketch_estimate(
            F.theta_union_agg(
                F.when(F.col("age") < window_days, F.col("users")), THETA_LG_NOM_ENTRIES
            )
        ).alias(name)
        for name, window_days in ACTIVE_USER_WINDOW_DAYS.items()
    ]
    return (
        daily_sketches.withColumn("age", day_offsets)
        .groupBy(F.date_add("dt", "age").alias("dt"))
        .agg(F.expr("sum(events) FILTER (WHERE age = 0) AS event_count"), *estimates)
        .filter("event_count IS NOT NULL")
    )


def estimate_session_duration_quantiles(
    sessions: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Estimate the median and tail quantiles of staged session durations per variant."""
    duration_col = "session_duration_seconds"
    durations = drop_null_keys(sessions, [duration_col]).select("user_id", duration_col)
    quantiles = F.percentile_approx(
        duration_col, list(DURATION_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        attach_variant(durations, assignments)
        .groupBy("variant")
        .agg(
            F.count("*").alias("sessions"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DURATION_QUANTILES)
            ),
        )
    )


def find_heavy_hitters(
    events: DataFrame,
    id_columns: Sequence[str] = ("user_id", "product_id"),
    min_share: float = 0.001,
) -> DataFrame:
    """Find every ID that accounts for at least ``min_share`` of its column's non-null rows.

    The sketch never undercounts, and overcounts by at most ``0.3 * min_share`` of those rows.
    """
    top_k = ceil(2 / min_share)
    max_items_tracked = ceil(10 / min_share)
    return (
        events.unpivot([], list(id_columns), "id_column", "id_value")
        .filter("id_value IS NOT NULL")
        .withColumn("merger", F.spark_partition_id() % MERGE_TASKS)
        .groupBy("id_column", "merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(id_value, {max_items_tracked}) AS sketch"),
            F.count("*").alias("events"),
        )
        .groupBy("id_column")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("events").alias("total_events"),
        )
        .selectExpr(
            "id_column",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (id_value, estimated_events)",
            "total_events",
        )
        .filter(f"estimated_events >= total_events * {min_share:.12f}BD")
    )


def estimate_experiment_overlap(assignment_log: DataFrame) -> DataFrame:
    """Estimate the individual and shared user counts for each pair of experiments.

    Each experiment has one sketch regardless of its size. Sketches are joined in blocks, so each
    is replicated once per block instead of once per pair.
    """
    sketches = (
        drop_null_keys(assignment_log, ["user_id", "experiment_name"])
        .groupBy(strip("experiment_name").alias("experiment"))
        .agg(F.theta_sketch_agg("user_id", THETA_LG_NOM_ENTRIES).alias("sketch"))
        .withColumn("users", F.theta_sketch_estimate("sketch"))
    )
    blocks = (
        add_row_number(sketches, ["experiment"], "position")
        .groupBy(F.expr(f"(position - 1) DIV {SKETCHES_PER_BLOCK} AS block"))
        .agg(F.collect_list(F.struct(*sketches.columns)).alias("firsts"))
    )
    replicated_blocks = blocks.selectExpr(
        "explode(sequence(0, block)) AS block", "firsts AS seconds"
    )

    def build_pairs(a: Column) -> Column:
        def compute_overlap(b: Column) -> Column:
            shared_users = F.theta_sketch_estimate(
                F.theta_intersection(a["sketch"], b["sketch"])
            )
            return F.struct(
                a["experiment"].alias("experiment_a"),
                b["experiment"].alias("experiment_b"),
                a["users"].alias("users_a"),
                b["users"].alias("users_b"),
                F.least(shared_users, a["users"], b["users"]).alias("shared_users"),
            )

        return F.transform(
            F.filter("seconds", lambda b: a["experiment"] < b["experiment"]),
            compute_overlap,
        )

    pairs = F.flatten(F.transform("firsts", build_pairs))
    return blocks.join(replicated_blocks, "block").select(F.inline(pairs))
