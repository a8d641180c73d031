"""Descriptive metrics per variant. Variant labels match exactly; unassigned users are excluded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from splitmart.frames import explode_rows
from splitmart.functions.money import total
from splitmart.functions.times import DAY, duration_seconds, periods_between
from splitmart.operators.marts import events_in_window, join_assignments, join_exposure
from splitmart.scaling.quantiles import compute_exact_quantiles
from splitmart.scaling.scratch import cut_lineage
from splitmart.settings import Events, Metric

DURATION_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def summarize_conversions(outcomes: DataFrame, *group_by: Column | str) -> DataFrame:
    """Compute users, conversions, conversion rate and revenue per user for each variant."""
    return _group_by_variant(outcomes, *group_by).agg(
        F.count("*").alias("users"),
        F.sum("purchased").alias("conversions"),
        F.avg("purchased").alias("conversion_rate"),
        F.avg("revenue").alias("revenue_per_user"),
    )


def conversion_by_engagement(
    outcomes: DataFrame, band_starts: Sequence[int]
) -> DataFrame:
    """Run ``summarize_conversions`` per band of in-window event count. The last band is unbounded."""
    band_matches = [
        F.when(F.col("events_in_window") >= start, start)
        for start in sorted(band_starts)
    ]
    return summarize_conversions(
        outcomes, F.coalesce(*reversed(band_matches)).alias("band_start")
    )


def compute_metric_means(outcomes: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Return one row per variant, with a column for each metric's mean. Nulls are ignored."""
    return _group_by_variant(outcomes).agg(
        *(F.avg(m.column).alias(m.name) for m in metrics)
    )


def metric_scorecard(outcomes: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Return one row per variant and metric, with its role, sample size and mean."""
    metric_rows = explode_rows(
        {
            "metric": metric.name,
            "metric_role": metric.role,
            "users": F.count(metric.column),
            "metric_value": F.avg(metric.column),
        }
        for metric in metrics
    )
    return _group_by_variant(outcomes).agg(metric_rows)


def funnel_progression(outcomes: DataFrame, event_settings: Events) -> DataFrame:
    """Count the users at each funnel step. A step requires all earlier steps, in any order."""
    flags = ["1", "add_to_cart", "begin_checkout", "purchased"]
    step_counts = [
        F.expr(f"sum({' * '.join(flags[:step])})") for step in range(1, len(flags) + 1)
    ]
    previous_counts = [F.lit(None), *step_counts]
    step_rows = explode_rows(
        {
            "step_no": index + 1,
            "step_name": name,
            "users": step_counts[index],
            "step_rate": F.try_divide(step_counts[index], previous_counts[index]),
            "overall_rate": step_counts[index] / step_counts[0],
        }
        for index, name in enumerate(event_settings.funnel)
    )
    return _group_by_variant(outcomes).agg(step_rows)


def activity_diagnostics(events: DataFrame, exposure: DataFrame) -> DataFrame:
    """Count total events, events strictly after exposure, and active days per exposed user."""
    return (
        join_exposure(events.select("user_id", "event_ts", "dt"), exposure)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("total_events"),
            F.expr("count_if(event_ts > exposure_ts) AS events_after_exposure"),
            F.count_distinct("dt").alias("active_days"),
        )
    )


def retention_curve(
    events: DataFrame, exposure: DataFrame, assignments: DataFrame, last_day: int
) -> DataFrame:
    """Compute the share of exposed users active in each 24-hour period since their exposure."""
    day_no = periods_between(F.col("exposure_ts"), F.col("event_ts"), DAY).cast("int")
    active_days = (
        events_in_window(events.select("user_id", "event_ts"), exposure, last_day + 1)
        .select("user_id", day_no.alias("day_no"))
        .distinct()
    )
    # The exposure event falls on day 0, so the day 0 count is the cohort size.
    return (
        _group_by_variant(join_assignments(active_days, assignments), "day_no")
        .count()
        .groupBy("variant")
        .agg(F.expr("map_from_entries(collect_list((day_no, count))) AS active"))
        .selectExpr("*", f"explode(sequence(0, {last_day})) AS day_no")
        .selectExpr(
            "variant",
            "day_no",
            "active[0] AS users",
            "coalesce(active[day_no], 0) AS retained_users",
        )
        .selectExpr("*", "retained_users / users AS retention_rate")
    )


def time_to_purchase(conversions: DataFrame) -> DataFrame:
    """Compute the mean and exact quantiles of time to first purchase from ``compute_purchase_outcomes``."""
    seconds = duration_seconds(F.col("exposure_ts"), F.col("first_purchase_ts"))
    durations = cut_lineage(
        conversions.select("variant", seconds.alias("seconds")).dropna()
    )
    means = durations.groupBy("variant").agg(
        F.count("*").alias("buyers"), F.avg("seconds").alias("mean_seconds")
    )
    return means.join(
        compute_exact_quantiles(durations, ["variant"], "seconds", DURATION_QUANTILES),
        "variant",
    )


def revenue_basis_comparison(conversions: DataFrame) -> DataFrame:
    """Compare ``compute_purchase_outcomes`` revenue with price as a unit price vs. a line total."""
    totals = _group_by_variant(conversions).agg(
        F.count("*").alias("users"),
        F.sum("purchases").alias("purchases"),
        F.sum("unpriced_purchases").alias("unpriced_purchases"),
        total("exact_revenue").alias("unit_price_revenue"),
        total("exact_paid").alias("line_total_revenue"),
    )
    ratio = F.try_divide("unit_price_revenue", "line_total_revenue")
    return totals.withColumn("revenue_ratio", ratio)


def _group_by_variant(df: DataFrame, *group_by: Column | str) -> GroupedData:
    return df.filter("variant IS NOT NULL").groupBy("variant", *group_by)
