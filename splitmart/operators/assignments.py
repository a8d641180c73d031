"""Experiment variant assignment, assignment integrity checks and sample ratio checks."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitmart.frames import drop_null_keys, require_columns
from splitmart.functions.normal import two_sided_p_value
from splitmart.functions.text import HASH_BUCKETS, hash_bucket, strip
from splitmart.functions.times import add_days, timestamp_literal
from splitmart.scaling.ordering import (
    agg_first_by,
    get_first_row_per_key,
    add_row_number,
)
from splitmart.settings import Experiment

# Sample ratio mismatch (SRM) threshold. A lower p-value suggests an assignment or logging bug.
SRM_ALPHA = 0.001


def first_assignments(
    assignment_log: DataFrame, order_column: str = "assignment_seq"
) -> DataFrame:
    """Return each user's first assignment across all experiments, with trimmed labels."""
    require_columns(
        assignment_log,
        ["user_id", "variant", "experiment_name", order_column],
        "assignments",
    )
    return (
        get_first_row_per_key(
            drop_null_keys(assignment_log, ["user_id"]), ["user_id"], [order_column]
        )
        .withColumns(_trimmed_labels())
        .withColumnRenamed("experiment_name", "experiment_id")
    )


def arms_per_experiment(assignment_log: DataFrame) -> DataFrame:
    """Return the first logged variant for each user in each experiment."""
    return (
        drop_null_keys(assignment_log, ["user_id", "experiment_name"])
        .withColumns(_trimmed_labels())
        .groupBy("experiment_name", "user_id")
        .agg(F.min_by("variant", "assignment_seq").alias("variant"))
    )


def variant_for_bucket(bucket: Column, traffic_split: Mapping[str, float]) -> Column:
    """Map a hash bucket to a variant, allocating bucket ranges in ``traffic_split`` order."""
    *leading_variants, last_variant = traffic_split
    variant_expr = F.when(bucket.isNull(), None)
    cumulative_share = 0.0
    for variant in leading_variants:
        cumulative_share += traffic_split[variant]
        variant_expr = variant_expr.when(
            bucket < cumulative_share * HASH_BUCKETS, variant
        )
    return variant_expr.otherwise(last_variant)


def assign_variants(users: DataFrame, experiment: Experiment) -> DataFrame:
    """Assign one variant per user deterministically by hashing the experiment name and user ID."""
    return (
        drop_null_keys(users, ["user_id"])
        .select("user_id", F.lit(experiment.name).alias("experiment_name"))
        .distinct()
        .withColumn(
            "hash_bucket", hash_bucket(F.col("experiment_name"), F.col("user_id"))
        )
        .withColumn(
            "variant",
            variant_for_bucket(F.col("hash_bucket"), experiment.traffic_split),
        )
    )


def flag_new_users(users: DataFrame, start_date: date, days: int) -> DataFrame:
    """Flag users who signed up no later than ``days`` days after midnight on ``start_date``."""
    in_cohort = F.col("signup_ts") <= add_days(timestamp_literal(start_date), days)
    return drop_null_keys(users, ["user_id"]).withColumn("in_new_cohort", in_cohort)


def variant_split(df: DataFrame, numbered: bool = False) -> DataFrame:
    """Count rows per variant, including null. ``numbered`` adds ``sort_order``, nulls last."""
    counts = df.groupBy("variant").agg(F.count("*").alias("row_count"))
    return (
        add_row_number(counts, [F.asc_nulls_last("variant")], "sort_order")
        if numbered
        else counts
    )


def assignment_integrity(assignment_log: DataFrame) -> DataFrame:
    """Count users with repeated, conflicting or order-sensitive assignments per experiment.

    A user is order-sensitive if their first variant differs between log and timestamp order.
    """
    per_user = (
        drop_null_keys(assignment_log, ["user_id", "experiment_name", "variant"])
        .withColumns(_trimmed_labels())
        .groupBy("experiment_name", "user_id")
        .agg(
            F.count("*").alias("entries"),
            F.expr("min(variant) != max(variant) AS conflicting"),
            F.min_by("variant", "assignment_seq").alias("by_log"),
            agg_first_by("variant", ["assignment_ts", "assignment_seq"]).alias(
                "by_clock"
            ),
        )
    )
    return per_user.groupBy("experiment_name").agg(
        F.sum("entries").alias("assignment_rows"),
        F.count("*").alias("users"),
        F.expr("count_if(entries > 1) AS repeated_users"),
        F.expr("count_if(conflicting) AS conflicting_users"),
        F.expr("count_if(by_log != by_clock) AS order_sensitive_users"),
    )


def sample_ratio_check(
    assignment_log: DataFrame, plans: DataFrame, experiment: Experiment
) -> DataFrame:
    """Test each planned experiment for a mismatch between observed and planned treatment share."""
    arm_sizes = (
        arms_per_experiment(assignment_log)
        .groupBy("experiment_name")
        .agg(
            *(
                F.count_if(F.col("variant") == label).alias(f"{arm}_users")
                for arm, label in experiment.arms.items()
            )
        )
    )
    treatment_users = F.col("treatment_users")
    planned_share = F.col("treatment_share")
    users = F.col("control_users") + treatment_users
    z_score = F.try_divide(
        treatment_users - users * planned_share,
        F.sqrt(users * planned_share * (1 - planned_share)),
    )
    return (
        plans.join(arm_sizes, "experiment_name", "left")
        .fillna(0, ["control_users", "treatment_users"])
        .select(
            "experiment_name",
            "control_users",
            "treatment_users",
            F.try_divide(treatment_users, users).alias("observed_share"),
            F.when((planned_share > 0) & (planned_share < 1), z_score).alias("z_score"),
        )
        .withColumn("p_value", two_sided_p_value("z_score"))
        .withColumn("mismatch", (F.col("p_value") < SRM_ALPHA).eqNullSafe(True))
    )


def _trimmed_labels() -> dict[str, Column]:
    return {name: strip(name) for name in ("experiment_name", "variant")}
