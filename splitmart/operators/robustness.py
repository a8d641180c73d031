"""Variance reduction and robustness checks: CUPED, winsorization, A/A tests and bootstrapping."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitmart.frames import explode_rows, union_batches
from splitmart.functions.text import hash_bucket
from splitmart.functions.times import is_in_day_range
from splitmart.operators.assignments import variant_for_bucket
from splitmart.operators.cleaning import has_event_name
from splitmart.operators.inference import (
    ab_test,
    filter_to_arms,
    is_significant,
    mean_difference,
    mean_test,
    sample_variance,
)
from splitmart.operators.marts import (
    agg_any_flag,
    time_since_exposure,
    join_assignments,
    join_exposure,
)
from splitmart.scaling.quantiles import compute_exact_quantiles
from splitmart.scaling.scratch import cut_lineage
from splitmart.scaling.sizing import materialize_with_stats, get_shuffle_partitions
from splitmart.settings import Events, Experiment

# Target size of the matrix of Poisson draws that the bootstrap generates per block.
DRAWS_PER_BLOCK = 2_000_000


def pre_period_adjusted_lift(
    events: DataFrame,
    exposure: DataFrame,
    assignments: DataFrame,
    event_settings: Events,
    experiment: Experiment,
    lookback_days: int,
) -> DataFrame:
    """Compute raw and adjusted lifts, using pre-exposure active days as the covariate.

    This is CUPED (Deng, Xu, Kohavi and Walker, 2013): pre-exposure behavior is independent of the
    treatment, so regressing it out of the outcome reduces variance without biasing the effect.
    """
    is_post_exposure = F.expr("event_ts >= exposure_ts")
    per_user = (
        join_exposure(
            events.select("user_id", "event_ts", "event_name", "dt"),
            materialize_with_stats(exposure),
        )
        .where(
            is_in_day_range(
                time_since_exposure(), -lookback_days, experiment.outcome_window_days
            )
        )
        .groupBy("user_id", "dt")
        .agg(
            agg_any_flag(~is_post_exposure).alias("before"),
            agg_any_flag(is_post_exposure).alias("after"),
            agg_any_flag(
                is_post_exposure & has_event_name(event_settings.purchase)
            ).alias("purchased"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("before").alias("earlier_days"),
            F.sum("after").alias("active_days"),
            F.max("purchased").alias("purchased"),
        )
    )
    metric_rows = explode_rows(
        {
            "metric": metric,
            **_agg_cuped_lift(F.col("earlier_days"), F.col(metric), experiment),
        }
        for metric in ("purchased", "active_days")
    )
    return filter_to_arms(join_assignments(per_user, assignments), experiment).agg(
        metric_rows
    )


def _agg_cuped_lift(x: Column, y: Column, experiment: Experiment) -> dict[str, Column]:
    """Return aggregates for the lift in ``y - theta * x``, computed from moments in one pass."""
    theta = F.coalesce(F.try_divide(F.covar_samp(x, y), sample_variance(x)), F.lit(0.0))
    raw = mean_difference(y, experiment)
    imbalance = mean_difference(x, experiment)
    x_by_arm = [
        F.when(F.col("variant") == label, x) for label in experiment.arms.values()
    ]
    covariance = sum(
        F.try_divide(F.covar_samp(arm_x, y), F.count(arm_x)) for arm_x in x_by_arm
    )
    variance = (
        raw["std_error"] ** 2
        - 2 * theta * covariance
        + (theta * imbalance["std_error"]) ** 2
    )
    is_rounding_noise = variance <= 1e-13 * raw["std_error"] ** 2
    return {
        "users": F.count("*"),
        "theta": theta,
        "raw_lift": raw["lift"],
        "raw_std_error": raw["std_error"],
        "adjusted_lift": raw["lift"] - theta * imbalance["lift"],
        "adjusted_std_error": F.when(is_rounding_noise, 0.0).otherwise(
            F.sqrt(variance)
        ),
    }


def capped_revenue_lift(
    outcomes: DataFrame, experiment: Experiment, cap_quantile: float
) -> DataFrame:
    """Test the lift in revenue per user after winsorizing at an exact quantile of the pooled arms."""
    users = cut_lineage(
        filter_to_arms(outcomes, experiment).select("variant", "revenue")
    )
    pooled = users.withColumn("pool", F.lit(0))
    cap = (
        compute_exact_quantiles(pooled, ["pool"], "revenue", {"cap": cap_quantile})
        .select("cap")
        .collect()
    )
    cap = F.lit(cap[0].cap if cap else None).cast("double")
    agg_exprs = {
        "revenue_cap": cap,
        **mean_difference(F.least("revenue", cap), experiment),
    }
    return mean_test(
        users.agg(*(expr.alias(name) for name, expr in agg_exprs.items())),
        experiment.alpha,
    )


def aa_test_calibration(
    outcomes: DataFrame, experiment: Experiment, n_trials: int
) -> DataFrame:
    """Run repeated A/A tests on the control arm. The false positive rate should be near ``alpha``."""
    even_split = dict.fromkeys(experiment.arms.values(), 0.5)
    trial_ids = F.expr(f"explode(sequence(1, {n_trials})) AS trial")
    aa_splits = (
        outcomes.where(F.col("variant") == experiment.control)
        .select("user_id", "purchased")
        # The explode multiplies the rows to hash, so repartition first for full parallelism.
        .repartition(get_shuffle_partitions(outcomes), "user_id")
        .select("*", trial_ids)
        .withColumn(
            "bucket", hash_bucket(F.expr("concat('aa', trial)"), F.col("user_id"))
        )
        .withColumn("variant", variant_for_bucket(F.col("bucket"), even_split))
    )
    # A placeholder row with no variant keeps each trial in the result even if there are no users.
    placeholders = outcomes.sparkSession.range(1, numPartitions=1).select(trial_ids)
    return ab_test(union_batches(aa_splits, placeholders), experiment, "trial").select(
        *("trial", "control_users", "treatment_users", "lift", "z_score", "p_value"),
        is_significant(experiment.alpha).alias("significant"),
    )


def bootstrap_revenue_lift(
    outcomes: DataFrame, experiment: Experiment, replicates: int, seed: int
) -> DataFrame:
    """Estimate the lift in revenue per user, with a percentile interval from a Poisson bootstrap.

    Each replicate gives each user a Poisson(1) weight. The n users who spent the same amount can
    therefore share one Poisson(n) draw, so the cost scales with the number of distinct amounts.
    Draws are seeded by arm and amount, so they do not depend on partitioning or task retries.
    """
    is_treated = (F.col("variant") == experiment.treatment).cast("int")
    # Use whole cents so that sums are exact regardless of summation order.
    revenue_counts = cut_lineage(
        filter_to_arms(outcomes, experiment)
        .groupBy(is_treated.alias("arm"), F.expr("rint(revenue * 100) AS cents"))
        .agg(F.count("*").alias("users"))
    )
    observed = revenue_counts.selectExpr(
        "0 AS replicate", "arm", "users", "users * cents AS cents"
    )
    lifts = (
        observed.unionByName(_resample(revenue_counts, replicates, seed))
        .groupBy("replicate", "arm")
        .agg(F.expr("try_divide(sum(cents), sum(users)) / 100 AS mean"))
        .groupBy("replicate")
        .agg(
            F.expr(
                "max(if(arm = 1, mean, NULL)) - max(if(arm = 0, mean, NULL)) AS lift"
            )
        )
    )
    resampled_lift = F.expr("if(replicate > 0, lift, NULL)")
    return lifts.agg(
        F.lit(replicates).alias("replicates"),
        F.expr("max(if(replicate = 0, lift, NULL)) AS lift"),
        F.round(F.stddev_samp(resampled_lift), 9).alias("std_error"),
        F.percentile(resampled_lift, experiment.alpha / 2).alias("ci_low"),
        F.percentile(resampled_lift, 1 - experiment.alpha / 2).alias("ci_high"),
    )


def _resample(revenue_counts: DataFrame, replicates: int, seed: int) -> DataFrame:
    """Return resampled user and cent totals per arm, block and replicate (numbered from 1).

    Amounts are hash-partitioned into blocks, each with its own seed, so results are reproducible
    on any cluster.
    """

    def resample_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("cents")
        rng = np.random.default_rng([seed % 2**32, *map(int, key)])
        weights = rng.poisson(block["users"], (replicates, len(block)))
        totals = {
            "users": weights.sum(axis=1),
            "cents": weights @ block["cents"].to_numpy(),
        }
        return pd.DataFrame(
            {"replicate": np.arange(1, replicates + 1), "arm": key[0], **totals}
        )

    n_blocks = revenue_counts.count() * replicates // DRAWS_PER_BLOCK + 1
    blocks = revenue_counts.withColumn(
        "block", F.pmod(F.xxhash64("cents"), F.lit(n_blocks))
    )
    schema = "replicate int, arm int, users bigint, cents double"
    return blocks.groupBy("arm", "block").applyInPandas(resample_block, schema)
