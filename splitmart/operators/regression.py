"""Logistic regression of purchase on treatment and engagement.

Engagement is measured after exposure and includes the purchase itself. The model is therefore
descriptive: its treatment odds ratio is not the causal effect of the treatment.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitmart.frames import explode_rows
from splitmart.functions.normal import (
    normal_interval,
    zero_tiny_p_value,
    two_sided_p_value,
)
from splitmart.operators.inference import ab_test, with_decision
from splitmart.operators.logit import LogitFit, count_cells, fit_logit
from splitmart.scaling.scratch import cut_lineage
from splitmart.settings import Experiment

log = logging.getLogger(__name__)

FEATURES = ("is_treatment", "events_in_window")


@dataclass(frozen=True)
class PurchaseModel:
    """A fitted model and the materialized cell counts it was trained on."""

    cells: DataFrame
    fit: LogitFit


def build_regression_features(outcomes: DataFrame, experiment: Experiment) -> DataFrame:
    """Select the model inputs. Users with a null or non-treatment variant count as untreated."""
    return outcomes.select(
        "user_id",
        "variant",
        F.col("variant")
        .eqNullSafe(experiment.treatment)
        .cast("int")
        .alias("is_treatment"),
        F.expr("coalesce(events_in_window, 0) AS events_in_window"),
        "purchased",
    )


def fit_purchase_model(features: DataFrame) -> PurchaseModel:
    """Fit the model to ``build_regression_features`` output, and warn if it does not converge."""
    cells = cut_lineage(count_cells(features, "purchased", FEATURES))
    fit = fit_logit(cells, FEATURES) if _has_finite_mle(cells) else LogitFit(FEATURES)
    if not fit.converged:
        log.warning(
            "the purchase regression did not converge: "
            "there is one class only, or the features are collinear or separate the buyers"
        )
    return PurchaseModel(cells, fit)


def summarize_coefficients(model: PurchaseModel, alpha: float) -> DataFrame:
    """Return each term's coefficient, standard error, z-test, confidence interval and odds ratio."""
    estimates = explode_rows(
        {"term": term, **_get_estimate_columns(model.fit, term)}
        for term in model.fit.terms
    )
    return (
        model.cells.sparkSession.range(1, numPartitions=1)
        .select(estimates)
        .selectExpr("*", "coefficient / std_error AS z_score")
        .withColumns(
            {
                "p_value": two_sided_p_value("z_score"),
                **normal_interval(F.col("coefficient"), F.col("std_error"), alpha),
                "odds_ratio": F.exp("coefficient"),
            }
        )
    )


def compute_fit_stats(model: PurchaseModel) -> DataFrame:
    """Return one row of goodness-of-fit statistics relative to the intercept-only model."""
    fitted = model.cells.withColumns(
        {"log_odds": model.fit.log_odds(), "probability": model.fit.probability()}
    )
    totals = fitted.selectExpr(
        "coalesce(sum(trials), 0) AS observations",
        f"if({model.fit.converged}, sum(successes) / sum(trials), NULL) AS rate",
        """-sum(if(log_odds > 0, trials - successes, successes) * abs(log_odds)
            + trials * log1p(exp(-abs(log_odds)))) AS log_likelihood""",
        "sum(trials * probability) / sum(trials) AS mean_prediction",
    ).selectExpr(
        "*",
        "observations * (rate * ln(rate) + (1 - rate) * log1p(-rate)) AS null_log_likelihood",
    )
    return totals.select(
        "observations",
        F.lit(len(FEATURES)).alias("df_model"),
        (F.col("observations") - len(model.fit.terms)).alias("df_residual"),
        "log_likelihood",
        "null_log_likelihood",
        F.expr("1 - log_likelihood / null_log_likelihood AS pseudo_r2"),
        # Survival function of the chi-squared distribution with two degrees of freedom.
        zero_tiny_p_value(F.expr("exp(null_log_likelihood - log_likelihood)")).alias(
            "lr_p_value"
        ),
        "mean_prediction",
        F.lit(model.fit.converged).alias("converged"),
    )


def score(model: PurchaseModel, features: DataFrame) -> DataFrame:
    """Return each user's features and predicted purchase ``probability``."""
    return features.drop("variant").withColumn("probability", model.fit.probability())


def build_experiment_readout(
    features: DataFrame, model: PurchaseModel, experiment: Experiment
) -> DataFrame:
    """Combine the A/B test result with the regression's treatment estimate.

    The decision is based on the A/B test alone.
    """
    readout = (
        ab_test(features, experiment)
        .withColumns(_get_estimate_columns(model.fit, "is_treatment"))
        .withColumn("z_score", F.expr("coefficient / std_error"))
        .select(
            *("lift", "ci_low", "ci_high", "p_value"),
            F.exp("coefficient").alias("odds_ratio"),
            two_sided_p_value("z_score").alias("regression_p_value"),
        )
    )
    return with_decision(readout, experiment.alpha)


def _get_estimate_columns(fit: LogitFit, term: str) -> dict:
    index = fit.terms.index(term)
    return {
        name: F.lit(float(values[index]) if fit.converged else None).cast("double")
        for name, values in (
            ("coefficient", fit.coefficients),
            ("std_error", fit.std_errors),
        )
    }


def _has_finite_mle(cells: DataFrame) -> bool:
    """Check that there is no complete or quasi-complete separation (Albert and Anderson, 1984).

    Treated and untreated users have separate intercepts, so both groups need both classes. The
    slope is shared, so at least one buyer must be less engaged than a non-buyer in the same group,
    and at least one must be more engaged.
    """
    buyer_filter = "FILTER (WHERE successes > 0)"
    non_buyer_filter = "FILTER (WHERE successes < trials)"
    groups = (
        cells.groupBy("is_treatment")
        .agg(
            F.expr(
                f"min(events_in_window) {buyer_filter} < max(events_in_window) {non_buyer_filter} AS below"
            ),
            F.expr(
                f"max(events_in_window) {buyer_filter} > min(events_in_window) {non_buyer_filter} AS above"
            ),
        )
        .dropna()
        .collect()
    )
    return (
        len(groups) == 2
        and any(g.below for g in groups)
        and any(g.above for g in groups)
    )
