"""Compare the purchase regression with a NumPy reference fit on one row per user."""

import math

import numpy as np
import pytest
from pytest import approx

from splitmart.operators import logit, regression
from splitmart.plans.models import jobs
from splitmart.plans.readouts.jobs import experiment_readout
from tests.comparing import fetch_sql_rows


def predict_probabilities(design: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(design @ coefficients / 2)) / 2


def reference_fit(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return coefficients, standard errors and fitted probabilities using damped Newton steps."""
    design = np.array([(1, treated, events) for treated, events, _ in rows], float)
    labels = np.array([row[2] for row in rows])
    coefficients = np.zeros(3)
    for _ in range(400):
        p = predict_probabilities(design, coefficients)
        covariance = np.linalg.inv(design.T * (p * (1 - p)) @ design)
        coefficients += 0.3 * covariance @ design.T @ (labels - p)
    return coefficients, np.sqrt(np.diag(covariance)), p


def fit(spark, rows: list[tuple]) -> regression.PurchaseModel:
    schema = "is_treatment int, events_in_window bigint, purchased int"
    return regression.fit_purchase_model(spark.createDataFrame(rows, schema))


def make_typical_users() -> list[tuple]:
    rng = np.random.default_rng(2)
    design = np.column_stack(
        [np.ones(400), rng.integers(0, 2, 400), rng.integers(1, 30, 400)]
    )
    labels = rng.random(400) < predict_probabilities(design, np.array([-2, 0.4, 0.1]))
    return [
        (int(row[1]), int(row[2]), int(label)) for row, label in zip(design, labels)
    ]


@pytest.mark.parametrize("data", ["sample_dir", "unruly_dir"])
def test_regression_jobs_match_reference_fit(request, spark, data):
    data_dir = request.getfixturevalue(data)
    users = fetch_sql_rows(data_dir, "build_user_outcomes")
    rows = [
        (u["variant"] == "treatment", u["events_in_window"], u["purchased"])
        for u in users
    ]
    coefficients, std_errors, p = reference_fit(rows)

    rows_by_term = {
        row.term: row for row in jobs.regression_analysis(spark, data_dir).collect()
    }
    for term, coef, se in zip(
        ("intercept", *regression.FEATURES), coefficients, std_errors
    ):
        p_value = math.erfc(abs(coef / se) / 2**0.5)
        margin = 1.959963985 * se
        expected = (
            coef,
            se,
            coef / se,
            p_value,
            coef - margin,
            coef + margin,
            math.exp(coef),
        )
        assert rows_by_term[term][1:] == approx(expected, rel=1e-8)

    labels = np.array([user["purchased"] for user in users])
    ll_model, ll_null = (
        np.log(np.where(labels, q, 1 - q)).sum() for q in (p, labels.mean())
    )
    fit_stats = (
        ll_model,
        ll_null,
        1 - ll_model / ll_null,
        math.exp(ll_null - ll_model),
        labels.mean(),
    )
    summary = jobs.regression_fit_summary(spark, data_dir).first()
    assert summary[:-1] == approx((len(users), 2, len(users) - 3, *fit_stats), rel=1e-8)
    assert summary.converged

    scores = jobs.score_purchase_probability(spark, data_dir).select(
        "user_id", "probability"
    )
    assert dict(scores.collect()) == approx(
        {u["user_id"]: q for u, q in zip(users, p)}, rel=1e-8
    )

    (ab_result,) = fetch_sql_rows(data_dir, "ab_analysis")
    ab_stats = [ab_result[name] for name in ("lift", "ci_low", "ci_high", "p_value")]
    treatment = rows_by_term["is_treatment"]
    expected = *ab_stats, treatment.odds_ratio, treatment.p_value, "do_not_ship"
    assert tuple(experiment_readout(spark, data_dir).first()) == approx(expected)


@pytest.mark.parametrize(
    "events, bought", [(10**4, 1), (10**4, 0), (10**8, 0), (10**11, 1)]
)
def test_fit_matches_reference_with_extreme_outlier(spark, events, bought):
    rows = [*make_typical_users(), (1, events, bought)]
    coefficients, std_errors, _ = reference_fit(rows)
    result = fit(spark, rows).fit
    assert result.coefficients == approx(coefficients, rel=1e-7, abs=0)
    assert result.std_errors == approx(std_errors, rel=1e-7, abs=0)


@pytest.mark.parametrize(
    "events, effect", [(200, -83.97), (500, -208.78), (5000, -2080.9)]
)
@pytest.mark.parametrize("arm", [0, 1])
def test_fit_converges_when_only_buyer_in_arm_is_outlier(spark, events, effect, arm):
    rows = [(arm, events, 1)]
    for num_events, users, buyers in (
        (1, 40, 1),
        (2, 30, 3),
        (3, 20, 6),
        (5, 10, 6),
        (8, 10, 9),
    ):
        rows += [(1 - arm, num_events, int(n < buyers)) for n in range(users)]
        rows += [(arm, num_events, 0)] * users
    assert fit(spark, rows).fit.coefficients[1] == approx(
        effect * (2 * arm - 1), rel=1e-4
    )


def test_fit_converges_with_zero_coefficients(spark):
    rows = [
        (treated, events, label)
        for treated in (0, 1)
        for events in (1, 7)
        for label in (0, 0, 1)
    ]
    assert fit(spark, rows * 11).fit.coefficients == approx([-math.log(2), 0, 0])


def test_fit_converges_with_billions_of_users_and_tiny_effect(spark):
    rows = [(t, x, 10**10, 10**8 * x + t) for t in (0, 1) for x in (3, 11)]
    schema = "is_treatment int, events_in_window int, trials bigint, successes bigint"
    result = logit.fit_logit(spark.createDataFrame(rows, schema), regression.FEATURES)
    assert 0 < result.coefficients[1] < 1e-8


def test_distributed_fit_matches_reference_above_cell_limit(spark, monkeypatch):
    monkeypatch.setattr(logit, "MAX_FETCHED_CELLS", 3)
    rows = make_typical_users()
    assert fit(spark, rows).fit.coefficients == approx(reference_fit(rows)[0], rel=1e-8)


NO_FINITE_MLE_CASES = {
    "no users": [],
    "one class": [(0, 1, 0), (1, 2, 0), (0, 3, 0), (1, 4, 0)],
    "one arm": [(0, 1, 0), (0, 2, 1), (0, 3, 0)],
    "no treated buyer": [(0, 1, 0), (0, 2, 1), (0, 3, 0), (1, 2, 0)],
    "collinear": [(0, 1, 0), (0, 1, 1), (1, 2, 0), (1, 2, 1)],
    "separated with ties": [
        (0, 1, 0),
        (0, 2, 0),
        (0, 2, 1),
        (1, 5, 0),
        (1, 5, 1),
        (1, 9, 1),
    ],
}


@pytest.mark.parametrize("case", NO_FINITE_MLE_CASES)
def test_fit_without_finite_mle_returns_nulls_and_logs_non_convergence(
    spark, caplog, case
):
    rows = NO_FINITE_MLE_CASES[case]
    model = fit(spark, rows)
    assert "did not converge" in caplog.text
    assert [
        row[1:] for row in regression.summarize_coefficients(model, 0.05).collect()
    ] == ([(None,) * 7] * 3)
    expected = len(rows), 2, len(rows) - 3, *[None] * 5, False
    assert regression.compute_fit_stats(model).first() == expected
