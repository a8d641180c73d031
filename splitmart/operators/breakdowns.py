"""Conversion test breakdowns by segment, day, outcome window length and experiment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitmart.frames import explode_rows, min_per_key, union_batches
from splitmart.functions.money import total
from splitmart.functions.normal import two_sided_p_value
from splitmart.functions.times import event_date
from splitmart.operators.assignments import arms_per_experiment
from splitmart.operators.cleaning import has_event_name
from splitmart.operators.inference import (
    COUNT_COLUMNS,
    ab_test,
    arm_counts,
    conversion_test,
    filter_to_arms,
    mean_difference,
    with_decision,
)
from splitmart.operators.marts import events_in_window, join_assignments
from splitmart.operators.purchases import agg_window_purchases
from splitmart.scaling.scratch import cut_lineage
from splitmart.scaling.sizing import materialize_with_stats
from splitmart.scaling.skew import lookup
from splitmart.settings import Events, Experiment


def segment_lift(
    outcomes: DataFrame,
    users: DataFrame,
    experiment: Experiment,
    dimensions: Sequence[str],
) -> DataFrame:
    """Run the conversion test per value of each dimension. Unknown values form a null segment."""
    segments = explode_rows(
        {"dimension": name, "segment": F.col(name).cast("string")}
        for name in dimensions
    )
    segmented_outcomes = (
        filter_to_arms(outcomes, experiment)
        .join(min_per_key(users, "user_id", dimensions), "user_id", "left")
        .select("variant", "purchased", segments)
    )
    return ab_test(segmented_outcomes, experiment, "dimension", "segment")


def cumulative_daily_lift(
    conversions: DataFrame, events: DataFrame, experiment: Experiment
) -> DataFrame:
    """Run the conversion test on cumulative counts as of the end of each day with events.

    Each user is counted once on their exposure date and once on their conversion date. The running
    sum covers only daily aggregates, so the unpartitioned window holds a few rows per calendar day.
    """
    increments = explode_rows(
        {"tally": count_name, "ts": F.col(ts_column)}
        for count_name, ts_column in (
            ("users", "exposure_ts"),
            ("buyers", "first_purchase_ts"),
        )
    )
    daily_counts = union_batches(
        filter_to_arms(conversions, experiment)
        .select("variant", increments)
        .dropna()
        .groupBy(event_date(F.col("ts")).alias("dt"), "variant", "tally")
        .count(),
        events.select("dt").distinct(),
    )

    def cumulative_count(label: str, count_name: str) -> Column:
        matches = (F.col("variant") == label) & (F.col("tally") == count_name)
        daily_count = F.sum(F.when(matches, F.col("count")).otherwise(0))
        return F.sum(daily_count).over(Window.orderBy("dt"))

    counts = [
        cumulative_count(label, count_name).alias(f"{arm}_{count_name}")
        for arm, label in experiment.arms.items()
        for count_name in ("users", "buyers")
    ]
    return conversion_test(daily_counts.groupBy("dt").agg(*counts), experiment.alpha)


def outcome_window_sensitivity(
    ledger: DataFrame,
    assignments: DataFrame,
    experiment: Experiment,
    window_lengths: Sequence[int],
) -> DataFrame:
    """Compute the conversion test and revenue per user for each window length in a single pass."""
    user_outcomes = ledger.groupBy("user_id").agg(
        *(
            agg_expr.alias(f"{name}_{days}")
            for days in window_lengths
            for name, agg_expr in agg_window_purchases(days).items()
            if name in ("purchased", "exact_revenue")
        )
    )

    def build_window_row(days: int) -> dict:
        aggregates = arm_counts(experiment, f"purchased_{days}")
        for arm, label in experiment.arms.items():
            revenue = total(
                F.when(F.col("variant") == label, F.col(f"exact_revenue_{days}"))
            )
            aggregates[f"{arm}_revenue"] = F.try_divide(
                revenue, aggregates[f"{arm}_users"]
            )
        return {"window_days": days, **aggregates}

    counts = join_assignments(user_outcomes, assignments).agg(
        explode_rows(map(build_window_row, window_lengths))
    )
    results = conversion_test(counts, experiment.alpha)
    revenue_columns = [f"{arm}_revenue" for arm in experiment.arms]
    return results.select(*results.drop(*revenue_columns).columns, *revenue_columns)


def multi_experiment_readout(
    events: DataFrame,
    assignment_log: DataFrame,
    plans: DataFrame,
    event_settings: Events,
    experiment: Experiment,
) -> DataFrame:
    """Return the conversion test and ship decision for every planned experiment.

    Each plan defines its own dates, exposure event and outcome window. ``experiment`` supplies only
    the arm labels and the significance level.
    """
    counts = (
        _conversions_by_experiment(
            events,
            filter_to_arms(arms_per_experiment(assignment_log), experiment),
            plans,
            event_settings,
        )
        .groupBy("experiment_name")
        .agg(*(count.alias(name) for name, count in arm_counts(experiment).items()))
    )
    counts_per_plan = plans.select("experiment_name").join(
        counts, "experiment_name", "left"
    )
    results = conversion_test(
        counts_per_plan.fillna(0, list(COUNT_COLUMNS)), experiment.alpha
    )
    return with_decision(results, experiment.alpha)


def experiment_interactions(
    events: DataFrame,
    assignment_log: DataFrame,
    plans: DataFrame,
    event_settings: Events,
    experiment: Experiment,
) -> DataFrame:
    """For each ordered pair of planned experiments, compute the first's lift per arm of the second.

    ``interaction`` is the difference between the two lifts. Each user has at most one row per plan,
    so the join fan-out is bounded by the number of plans rather than the size of the log.
    """
    pair_keys = ["experiment_name", "other_experiment"]
    planned_experiments = plans.select("experiment_name")
    assignments = materialize_with_stats(
        filter_to_arms(arms_per_experiment(assignment_log), experiment).join(
            planned_experiments, pair_keys[:1], "semi"
        )
    )
    other_assignments = assignments.withColumnsRenamed(
        {"experiment_name": pair_keys[1], "variant": "other_arm"}
    )
    lifts = {
        arm: mean_difference(
            F.when(F.col("other_arm") == label, F.col("purchased")), experiment
        )
        for arm, label in experiment.arms.items()
    }
    pair_stats = (
        _conversions_by_experiment(events, assignments, plans, event_settings)
        .join(other_assignments, "user_id")
        .groupBy(*pair_keys)
        .agg(
            F.count("*").alias("users"),
            *(lift["lift"].alias(f"lift_in_{arm}") for arm, lift in lifts.items()),
            (lifts["treatment"]["lift"] - lifts["control"]["lift"]).alias(
                "interaction"
            ),
            F.hypot(*(lift["std_error"] for lift in lifts.values())).alias("std_error"),
        )
    )
    return (
        planned_experiments.agg(F.collect_list("experiment_name").alias("plans"))
        .selectExpr(*(f"explode(plans) AS {name}" for name in pair_keys))
        .filter("experiment_name != other_experiment")
        .join(pair_stats, pair_keys, "left")
        .fillna(0, "users")
        .withColumn("z_score", F.try_divide("interaction", "std_error"))
        .withColumn("p_value", two_sided_p_value("z_score"))
        .drop("z_score")
    )


def _conversions_by_experiment(
    events: DataFrame, assignments: DataFrame, plans: DataFrame, event_settings: Events
) -> DataFrame:
    """Return the assigned and exposed users of each planned experiment with a purchase flag."""
    join_keys = ["experiment_name", "user_id"]
    exposure_rules = plans.withColumnRenamed("eligibility_event", "event_name")
    activity = events.select("user_id", "event_name", "event_ts", "dt")
    exposures = (
        lookup(activity, exposure_rules, ["event_name"], "inner")
        .filter("dt BETWEEN start_date AND end_date")
        .groupBy(*join_keys)
        .agg(
            F.min("event_ts").alias("exposure_ts"),
            F.min("outcome_window_days").alias("days"),
        )
    )
    exposed_users = cut_lineage(exposures.join(assignments, join_keys))
    purchases = events.filter(has_event_name(event_settings.purchase)).select(
        "user_id", "event_ts"
    )
    buyers = (
        events_in_window(purchases, exposed_users.drop("variant"), F.col("days"))
        .groupBy(*join_keys)
        .agg(F.lit(1).alias("purchased"))
    )
    return exposed_users.join(buyers, join_keys, "left").fillna(0, "purchased")
