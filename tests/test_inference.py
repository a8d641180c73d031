from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from splitmart import DEFAULTS
from splitmart.operators import inference, robustness
from splitmart.operators.assignments import assign_variants
from splitmart.plans.readouts.jobs import bootstrap_revenue_lift
from splitmart.settings import Metric
from tests.comparing import fetch_sql_rows

EXPERIMENT = DEFAULTS.experiment


def outcomes(spark, **arms: tuple[int, int]):
    """Build a user outcomes DataFrame from a (buyers, total users) pair for each arm."""
    rows = [
        (arm, int(n < buyers))
        for arm, (buyers, size) in arms.items()
        for n in range(size)
    ]
    return spark.createDataFrame(rows, "variant string, purchased int")


def test_z_test_matches_known_values(spark):
    users = outcomes(spark, control=(19, 448), treatment=(23, 472), Control=(5, 5))
    result = inference.ab_test(users, EXPERIMENT).first()
    assert result[:2] == (448, 472)
    assert result[4:] == approx(
        (0.006318, 0.458900, 0.646306, -0.020646, 0.033282), abs=1e-6
    )


def test_swapping_arms_negates_lift(spark):
    users = outcomes(spark, control=(10, 100), treatment=(30, 120))
    swapped = replace(EXPERIMENT, control="treatment", treatment="control")
    base, flipped = (
        inference.with_decision(inference.ab_test(users, experiment), 0.05).first()
        for experiment in (EXPERIMENT, swapped)
    )
    assert (base.lift, base.z_score, base.p_value) == (
        -flipped.lift,
        -flipped.z_score,
        flipped.p_value,
    )
    assert (base.decision, flipped.decision) == ("ship", "do_not_ship")


def test_required_users_match_sample_size_formula(spark):
    users = outcomes(spark, control=(100, 1000), treatment=(120, 1000))
    result = inference.power_analysis(users, EXPERIMENT, power=0.8).first()
    per_arm = (1.96 + 0.8416) ** 2 * (0.1 * 0.9 + 0.12 * 0.88) / 0.02**2
    assert result.required_users == approx(2 * per_arm, rel=0.002)
    assert result.detectable_lift > result.lift


def test_lower_alpha_widens_confidence_interval(spark):
    users = outcomes(spark, control=(10, 100), treatment=(30, 120))
    ci_95, ci_99 = (
        inference.confidence_interval(users, replace(EXPERIMENT, alpha=alpha)).first()
        for alpha in (0.05, 0.01)
    )
    assert (ci_99.ci_high - ci_99.lift) / (ci_95.ci_high - ci_95.lift) == approx(
        1.314223
    )


@pytest.mark.parametrize(
    "control, treatment, expected",
    [
        ((0, 0), (1, 2), (0, 2, None, 0.5, None, None, None, None, None)),
        ((3, 3), (49, 49), (3, 49, 1.0, 1.0, 0.0, None, None, 0.0, 0.0)),
        ((0, 1), (1, 1), (1, 1, 0.0, 1.0, 1.0, 2**0.5, 0.1572992, None, None)),
    ],
)
def test_undefined_statistics_are_null(spark, control, treatment, expected):
    result = inference.ab_test(
        outcomes(spark, control=control, treatment=treatment), EXPERIMENT
    )
    assert tuple(result.first()) == approx(expected)


def test_constant_metric_has_null_p_value(spark):
    users = outcomes(spark, control=(0, 49 * 8), treatment=(0, 107))
    users = users.selectExpr(
        "variant", "if(variant = 'control', 0.1D, 0.7D) AS revenue"
    )
    metrics = [Metric("spend", "secondary", "revenue")]
    result = inference.metric_lift_tests(users, metrics, EXPERIMENT).first()
    assert (result.std_error, result.p_value) == (0.0, None)


def test_assignment_follows_uneven_traffic_split(spark):
    split = {"control": 0.2, "treatment": 0.7, "holdout": 0.1}
    users = spark.range(20_000).toDF("user_id")
    assigned = assign_variants(users, replace(EXPERIMENT, traffic_split=split))
    sizes = dict(assigned.groupBy("variant").count().collect())
    assert {variant: size / 20_000 for variant, size in sizes.items()} == approx(
        split, abs=0.01
    )


@pytest.mark.parametrize("data", ["sample_dir", "small_dir"])
def test_bootstrap_matches_numpy_resampling(request, spark, data):
    data_dir = request.getfixturevalue(data)
    users = fetch_sql_rows(data_dir, "build_user_outcomes")
    rng = np.random.default_rng(0)
    control, treatment = (
        np.array([user["revenue"] for user in users if user["variant"] == arm])
        for arm in ("control", "treatment")
    )
    means = [
        rng.choice(arm, (10_000, len(arm))).mean(axis=1) for arm in (control, treatment)
    ]
    lifts = means[1] - means[0]

    result = bootstrap_revenue_lift(spark, data_dir).first()
    assert (result.replicates, result.lift) == (
        1000,
        approx(treatment.mean() - control.mean()),
    )
    assert result.std_error == approx(lifts.std(), rel=0.15)
    assert 0.005 < np.mean(lifts < result.ci_low) < 0.05
    assert 0.95 < np.mean(lifts < result.ci_high) < 0.995


def test_bootstrap_is_independent_of_partitioning(spark, large, unruly_dir):
    first, second = (
        bootstrap_revenue_lift(s, unruly_dir).first() for s in (spark, large)
    )
    assert first == second and first.ci_low < first.lift < first.ci_high


def test_bootstrap_returns_nulls_for_empty_arm(spark):
    users = outcomes(spark, control=(2, 5)).selectExpr(
        "variant", "purchased * 9.5D AS revenue"
    )
    result = robustness.bootstrap_revenue_lift(
        users, EXPERIMENT, replicates=1000, seed=42
    )
    assert result.first() == (1000, None, None, None, None)
