"""Jobs that compute descriptive metrics per variant."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from splitmart.operators import marts, metrics, sketches
from splitmart.plans.shop import ShopContext
from splitmart.settings import DEFAULTS, Settings


def conversion_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report exposed users, conversions, conversion rate and revenue per user by variant."""
    return metrics.summarize_conversions(
        ShopContext(spark, data_dir, settings).conversions
    )


def metric_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each configured metric by variant, along with its role in the experiment decision."""
    return metrics.metric_scorecard(
        ShopContext(spark, data_dir, settings).outcome_mart, settings.metrics
    )


def guardrail_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the guardrail metrics in wide format, with one row per variant."""
    guardrails = [metric for metric in settings.metrics if metric.role == "guardrail"]
    return metrics.compute_metric_means(
        ShopContext(spark, data_dir, settings).outcome_mart, guardrails
    )


def funnel_progression(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the users who progress from view to cart, checkout and purchase, by variant."""
    shop = ShopContext(spark, data_dir, settings)
    window_days = settings.experiment.outcome_window_days
    funnel_outcomes = marts.compute_funnel_outcomes(
        shop.events, shop.exposure_times, settings.events, window_days
    )
    return metrics.funnel_progression(
        marts.join_assignments(funnel_outcomes, shop.arms), settings.events
    )


def conversion_by_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report conversion and revenue by variant and engagement band."""
    outcomes = ShopContext(spark, data_dir, settings).outcomes
    return metrics.conversion_by_engagement(
        outcomes, settings.analysis.engagement_bands
    )


def retention_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the share of users active each day after exposure, by variant (28 days by default)."""
    shop = ShopContext(spark, data_dir, settings)
    retention_days = settings.analysis.retention_days
    return metrics.retention_curve(
        shop.events, shop.exposure_times, shop.arms, retention_days
    )


def time_to_purchase(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report buyers' time from exposure to first purchase, by variant."""
    return metrics.time_to_purchase(ShopContext(spark, data_dir, settings).conversions)


def revenue_basis_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare revenue when the price paid is treated as a unit price versus an order line total."""
    unit_price_settings = replace(settings.events, price_basis="unit_price")
    shop = ShopContext(spark, data_dir, replace(settings, events=unit_price_settings))
    return metrics.revenue_basis_comparison(shop.conversions)


def approx_session_duration_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate median and tail session duration by variant, which the mean alone does not show."""
    shop = ShopContext(spark, data_dir, settings)
    return sketches.estimate_session_duration_quantiles(shop.sessions, shop.arms)
