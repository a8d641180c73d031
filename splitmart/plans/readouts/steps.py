"""Steps that analyse the currently published outcome mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitmart.operators import inference, metrics, regression
from splitmart.plans.marts.steps import OUTCOME_TABLE
from splitmart.plans.shop import ShopContext


def summarise_conversion(shop: ShopContext) -> DataFrame:
    """Report conversion and revenue per variant in the published outcomes."""
    return metrics.summarize_conversions(shop.warehouse.read(OUTCOME_TABLE))


def analyse_conversion(shop: ShopContext) -> DataFrame:
    """Test the published outcomes for a change in conversion."""
    return inference.ab_test(
        shop.warehouse.read(OUTCOME_TABLE), shop.settings.experiment
    )


def analyse_regression(
    shop: ShopContext, outcomes: DataFrame | None = None
) -> DataFrame:
    """Regress purchase on treatment and engagement, using the published outcomes by default."""
    model = _fit_model_from_outcomes(shop, outcomes)
    return regression.summarize_coefficients(model, shop.settings.experiment.alpha)


def summarise_regression(shop: ShopContext) -> DataFrame:
    """Report goodness-of-fit statistics for the purchase regression on the published outcomes."""
    return regression.compute_fit_stats(_fit_model_from_outcomes(shop))


def decide(shop: ShopContext) -> DataFrame:
    """Aggregate the published outcomes, run the conversion test, and add the ship decision."""
    experiment = shop.settings.experiment
    totals = shop.warehouse.read(OUTCOME_TABLE).agg(
        F.count("*").alias("exposed_users"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("avg_session_duration_seconds").alias("mean_session_seconds"),
        *(
            count.alias(name)
            for name, count in inference.arm_counts(experiment).items()
        ),
    )
    test_result = inference.conversion_test(totals, experiment.alpha)
    return inference.with_decision(test_result, experiment.alpha)


def _fit_model_from_outcomes(
    shop: ShopContext, outcomes: DataFrame | None = None
) -> regression.PurchaseModel:
    outcomes = outcomes or shop.warehouse.read(OUTCOME_TABLE)
    experiment = shop.settings.experiment
    return regression.fit_purchase_model(
        regression.build_regression_features(outcomes, experiment)
    )
