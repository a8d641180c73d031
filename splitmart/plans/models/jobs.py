"""Jobs that fit models to exposed users."""

import logging

from pyspark.sql import DataFrame, SparkSession

from splitmart.operators import inference, propensity, regression, segments
from splitmart.plans.marts.steps import publish_and_read_outcomes
from splitmart.plans.readouts.steps import analyse_regression
from splitmart.plans.shop import ShopContext
from splitmart.scaling.scratch import cut_lineage
from splitmart.settings import DEFAULTS, Settings
from splitmart.sources.files import write_parquet

log = logging.getLogger(__name__)


def regression_analysis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the marts and regress purchase on treatment and engagement."""
    shop = ShopContext(spark, data_dir, settings)
    return analyse_regression(shop, publish_and_read_outcomes(shop))


def regression_fit_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the purchase regression's goodness of fit: likelihood and mean prediction."""
    features = _load_regression_features(ShopContext(spark, data_dir, settings))
    return regression.compute_fit_stats(regression.fit_purchase_model(features))


def score_purchase_probability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each exposed user with the regression's fitted purchase probability."""
    features = cut_lineage(
        _load_regression_features(ShopContext(spark, data_dir, settings))
    )
    return regression.score(regression.fit_purchase_model(features), features)


def purchase_propensity_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict purchase propensity at exposure time.

    The model is trained on earlier users, then scored and evaluated on a holdout of later users.
    """
    shop = ShopContext(spark, data_dir, settings)
    scores = propensity.score_purchase_propensity(
        _load_exposure_features(shop), settings.calendar.trained_until
    )
    scores = write_parquet(scores, shop.lake.report("propensity/scores"))
    holdout_metrics = write_parquet(
        propensity.evaluate_holdout(scores), shop.lake.report("propensity/holdout")
    )
    log.info("propensity model on later users: %s", holdout_metrics.first().asDict())
    return scores


def targeted_rollout_uplift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank exposed users by predicted treatment uplift for a targeted rollout."""
    return propensity.rank_users_by_uplift(
        _load_exposure_features(ShopContext(spark, data_dir, settings)),
        settings.experiment,
    )


def rollout_decile_lift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test the observed lift in each rollout decile to assess whether targeting is worthwhile."""
    ranked_users = targeted_rollout_uplift(spark, data_dir, settings)
    return inference.ab_test(ranked_users, settings.experiment, "rollout_decile")


def engagement_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group exposed users into segments (five by default), ordered from least to most active."""
    outcomes = ShopContext(spark, data_dir, settings).outcome_mart
    return segments.engagement_segments(outcomes, settings.analysis.engagement_segments)


def _load_regression_features(shop: ShopContext) -> DataFrame:
    return regression.build_regression_features(shop.outcomes, shop.settings.experiment)


def _load_exposure_features(shop: ShopContext) -> DataFrame:
    event_settings = shop.settings.events
    experiment = shop.settings.experiment
    return propensity.build_exposure_features(
        shop.events, shop.arms, shop.users, shop.products, event_settings, experiment
    )
