"""Jobs that compare treatment with control."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitmart.operators import breakdowns, inference, marts, regression, robustness
from splitmart.plans.ingest.steps import ingest_feeds
from splitmart.plans.marts.steps import (
    build_marts,
    publish_and_read_outcomes,
    publish_marts,
)
from splitmart.plans.readouts import steps
from splitmart.plans.shop import ShopContext
from splitmart.scaling.scratch import cut_lineage
from splitmart.settings import DEFAULTS, Settings


def experiment_end_to_end(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stage and clean landed CSV files, build and publish the marts, and return the ship decision.

    Each step reads the previous step's persisted output and overwrites its own, so the job is
    idempotent and can be rerun after a failure at any point.
    """
    shop = ShopContext(spark, data_dir, settings)
    ingest_feeds(shop)
    build_marts(shop)
    publish_marts(shop)
    clean_event_count = shop.lake.clean_events.read().agg(F.count("*")).scalar()
    return steps.decide(shop).select(clean_event_count.alias("clean_event_rows"), "*")


def ab_analysis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the marts and compute the conversion lift, z-test and confidence interval."""
    outcomes = publish_and_read_outcomes(ShopContext(spark, data_dir, settings))
    return inference.ab_test(outcomes, settings.experiment)


def conversion_z_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the two-proportion z-test from the source tables without overwriting any table."""
    conversions = ShopContext(spark, data_dir, settings).conversions
    return inference.two_proportion_z_test(conversions, settings.experiment)


def conversion_lift_interval(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the lift's confidence interval from source tables without overwriting any table."""
    conversions = ShopContext(spark, data_dir, settings).conversions
    return inference.confidence_interval(conversions, settings.experiment)


def experiment_readout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the experiment readout: test result, regression estimate and ship decision."""
    experiment = settings.experiment
    outcomes = ShopContext(spark, data_dir, settings).outcomes
    features = cut_lineage(regression.build_regression_features(outcomes, experiment))
    return regression.build_experiment_readout(
        features, regression.fit_purchase_model(features), experiment
    )


def conversion_power(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the minimum detectable effect and the sample size required for the observed lift."""
    conversions = ShopContext(spark, data_dir, settings).conversions
    return inference.power_analysis(
        conversions, settings.experiment, settings.analysis.power
    )


def metric_lift_tests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test the treatment effect on every scorecard metric to catch guardrail regressions."""
    outcomes = ShopContext(spark, data_dir, settings).outcome_mart
    return inference.metric_lift_tests(outcomes, settings.metrics, settings.experiment)


def segment_lift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the conversion test segmented by country, device and new-user flag."""
    shop = ShopContext(spark, data_dir, settings)
    dimensions = settings.analysis.segment_dimensions
    return breakdowns.segment_lift(
        shop.conversions, shop.users, settings.experiment, dimensions
    )


def cumulative_daily_lift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the cumulative conversion test result as of the end of each day."""
    shop = ShopContext(spark, data_dir, settings)
    return breakdowns.cumulative_daily_lift(
        shop.conversions, shop.events, settings.experiment
    )


def outcome_window_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the conversion test for outcome windows of 1 to 28 days as a sensitivity analysis."""
    shop = ShopContext(spark, data_dir, settings)
    experiment = settings.experiment
    window_lengths = settings.analysis.window_lengths
    return breakdowns.outcome_window_sensitivity(
        shop.ledger, shop.arms, experiment, window_lengths
    )


def multi_experiment_readout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute test results and ship decisions for all planned experiments, each using its plan."""
    shop = ShopContext(spark, data_dir, settings)
    assignment_log = shop.assignment_log
    plans = shop.experiment_plans
    return breakdowns.multi_experiment_readout(
        shop.events, assignment_log, plans, settings.events, settings.experiment
    )


def experiment_interactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test whether each experiment's lift depends on the user's arm in each other experiment."""
    shop = ShopContext(spark, data_dir, settings)
    assignment_log = shop.assignment_log
    plans = shop.experiment_plans
    return breakdowns.experiment_interactions(
        shop.events, assignment_log, plans, settings.events, settings.experiment
    )


def pre_period_adjusted_lift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reduce the variance of lift estimates by adjusting for each user's pre-exposure activity."""
    shop = ShopContext(spark, data_dir, settings)
    experiment = settings.experiment
    lookback_days = settings.analysis.lookback_days
    exposure = marts.eligible_exposures(shop.events, experiment).select(
        "user_id", "exposure_ts"
    )
    return robustness.pre_period_adjusted_lift(
        shop.events, exposure, shop.arms, settings.events, experiment, lookback_days
    )


def capped_revenue_lift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test revenue per user winsorized at the 99th percentile, so no single account dominates."""
    conversions = ShopContext(spark, data_dir, settings).conversions
    cap_quantile = settings.analysis.revenue_cap_share
    return robustness.capped_revenue_lift(
        conversions, settings.experiment, cap_quantile
    )


def bootstrap_revenue_lift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bootstrap a confidence interval for the revenue lift by resampling users.

    Revenue is too skewed for a normal approximation.
    """
    conversions = ShopContext(spark, data_dir, settings).conversions
    replicates = settings.analysis.bootstrap_replicates
    seed = settings.analysis.seed
    return robustness.bootstrap_revenue_lift(
        conversions, settings.experiment, replicates, seed
    )
