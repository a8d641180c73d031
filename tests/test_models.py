"""Tests for out-of-sample propensity and uplift scoring, and for segmentation quality."""

import random
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from splitmart import DEFAULTS
from splitmart.operators import propensity, segments
from splitmart.plans.models import jobs
from splitmart.plans.shop import ShopContext
from tests.building import make_assignments, at, event
from tests.comparing import connect_duckdb, collect_rows, fetch_sql_rows

CUTOFF = datetime(2023, 6, 15)


def log_loss(predictions: list[tuple[int, float]]) -> float:
    return -np.mean(
        [np.log(prob if label else 1 - prob) for label, prob in predictions]
    )


def make_shopper_tables(num_users: int, purchase_rate) -> dict[str, list]:
    """Generate synthetic users across two devices and two arms, half exposed after the cutoff."""
    rng = random.Random(4)
    users, events, variants = [], [], {}
    for user_id in range(num_users):
        device = rng.choice(["mobile", "desktop"])
        day = rng.choice([0, 20])
        variants[user_id] = rng.choice(["control", "treatment"])
        users.append((user_id, at(days=-30), "US", device, False))
        events.append(event(2 * user_id, user_id, "view_product", at(days=day)))
        if rng.random() < purchase_rate(device, variants[user_id], day):
            events.append(event(2 * user_id + 1, user_id, "purchase", at(days=day + 1)))
    return {
        "shop_users": users,
        "shop_events": events,
        "experiment_assignments": make_assignments(variants),
    }


def test_propensity_is_as_accurate_as_device_and_tenure_baseline(
    spark, sample_dir, kept
):
    with connect_duckdb(sample_dir) as connection:
        query = "SELECT user_id, (min(device_type), min(is_new_user)) FROM shop_users GROUP BY 1"
        cohorts = dict(connection.execute(query).fetchall())
    users = fetch_sql_rows(sample_dir, "build_user_outcomes")
    labels = defaultdict(lambda: [0, 1])
    for user in users:
        if user["exposure_ts"] < CUTOFF:
            labels[cohorts.get(user["user_id"])].append(user["purchased"])
    holdout = {
        u["user_id"]: u["purchased"] for u in users if u["exposure_ts"] >= CUTOFF
    }
    baseline = log_loss(
        [(label, np.mean(labels[cohorts.get(u)])) for u, label in holdout.items()]
    )

    scores = collect_rows(jobs.purchase_propensity_model(spark, sample_dir, kept))
    loss = log_loss([row[1:] for row in scores])
    assert {user_id: label for user_id, label, _ in scores} == holdout
    assert loss <= 1.01 * baseline
    report = spark.read.parquet(
        ShopContext(spark, sample_dir, kept).lake.report("propensity/holdout")
    )
    assert report.first().log_loss == pytest.approx(loss)


def test_holdout_labels_do_not_leak_into_scores(spark, tables):
    def score_users(holdout_rate: float) -> dict:
        def purchase_rate(device, _, day):
            return holdout_rate if day else {"mobile": 0.1, "desktop": 0.6}[device]

        result = jobs.purchase_propensity_model(
            spark, tables(**make_shopper_tables(600, purchase_rate))
        )
        return dict(result.select("user_id", "probability").collect())

    scores_with_buyers = score_users(0.9)
    assert scores_with_buyers == score_users(0.0)
    assert max(scores_with_buyers.values()) - min(scores_with_buyers.values()) > 0.2


def test_single_class_training_data_still_produces_scores(spark, tables):
    scores = jobs.purchase_propensity_model(
        spark, tables(**make_shopper_tables(60, lambda *_: 0))
    ).collect()
    assert scores and all(0 < row.probability < 0.1 for row in scores)


def test_rollout_ranks_high_uplift_users_first(spark, tables):
    def purchase_rate(device, variant, _):
        return (
            0.6 if device == "desktop" else {"control": 0.1, "treatment": 0.5}[variant]
        )

    shop = make_shopper_tables(3000, purchase_rate)
    mobile_ids = {user[0] for user in shop["shop_users"] if user[3] == "mobile"}
    ranked = (
        jobs.targeted_rollout_uplift(spark, tables(**shop))
        .orderBy("rollout_rank")
        .collect()
    )
    assert [row.rollout_rank for row in ranked] == list(range(1, 3001))
    assert [row.rollout_decile for row in ranked] == [1 + n // 300 for n in range(3000)]
    assert {row.user_id for row in ranked[: len(mobile_ids)]} == mobile_ids
    assert ranked[0].uplift > 0.2 > 0.1 > ranked[-1].uplift

    deciles = sorted(jobs.rollout_decile_lift(spark, tables(**shop)).collect())
    for start, decile in zip(range(0, 3000, 300), deciles, strict=True):
        control, treatment = (
            np.mean(
                [
                    row.purchased
                    for row in ranked[start : start + 300]
                    if row.variant == arm
                ]
            )
            for arm in ("control", "treatment")
        )
        assert decile.lift == pytest.approx(treatment - control)


def test_uplift_in_rare_values_of_high_cardinality_feature_ranks_first(spark):
    rows = []
    for country in range(240):
        for n in range(40 if country >= 200 else 80):
            treated = n % 2
            purchased = n // 2 % 10 < (9 if treated and country >= 200 else 1)
            rows.append(
                (
                    len(rows),
                    ("control", "treatment")[treated],
                    int(purchased),
                    str(country),
                )
            )
    schema = "user_id long, variant string, purchased int, country string"
    users = spark.createDataFrame(rows, schema)
    constant_cols = {
        name: F.lit("same")
        for name in propensity.PROPENSITY_FEATURES
        if name != "country"
    }
    ranked = propensity.rank_users_by_uplift(
        users.withColumns(constant_cols), DEFAULTS.experiment
    )
    assert (
        min(row.user_id for row in ranked.filter("rollout_rank <= 1600").collect())
        == 200 * 80
    )


def test_models_score_users_with_unusual_or_missing_features(large, unruly_dir):
    users = fetch_sql_rows(unruly_dir, "build_user_outcomes")
    ranked = jobs.targeted_rollout_uplift(large, unruly_dir).collect()
    assert sorted(row.user_id for row in ranked) == sorted(
        user["user_id"] for user in users
    )
    assert all(
        0 < row.control_probability < 1 and -1 < row.uplift < 1 for row in ranked
    )
    scores = jobs.purchase_propensity_model(large, unruly_dir).collect()
    assert len(scores) == sum(user["exposure_ts"] >= CUTOFF for user in users)
    assert all(0 < row.probability < 1 for row in scores)


@pytest.mark.parametrize("data", ["sample_dir", "unruly_dir"])
def test_segments_are_compact_and_ordered(request, spark, data):
    data_dir = request.getfixturevalue(data)
    users = fetch_sql_rows(data_dir, "build_user_outcomes")
    users.sort(key=lambda user: (user["events_in_window"], user["user_id"]))
    points = np.log1p(
        [
            [max(user[name] or 0, 0) for name in segments.CLUSTER_METRICS]
            for user in users
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        assert np.all(np.diff(centroids[:, 0]) >= 0)
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    segment_by_user = dict(jobs.engagement_segments(spark, data_dir).collect())
    labels = np.array([segment_by_user.pop(user["user_id"]) - 1 for user in users])
    indices = np.arange(len(users))
    quintiles = indices * 5 // len(users)
    assert not segment_by_user and set(labels) == set(range(5))
    assert np.mean(squared_distances(labels).argmin(axis=1) == labels) >= 0.95
    assert (
        squared_distances(labels)[indices, labels].sum()
        <= squared_distances(quintiles)[indices, quintiles].sum()
    )


@pytest.mark.parametrize(
    "activity",
    [
        [],
        [3],
        [3] * 30,
        [1] * 200 + [2, 9],
        [1] * 200 + [2, 3, 4, 500],
        [1, 2, 4, 8] * 9,
    ],
    ids=lambda activity: f"{len(set(activity))} kinds of {len(activity)} users",
)
def test_up_to_five_distinct_activity_levels_get_separate_segments(spark, activity):
    schema = "user_id bigint, {} bigint, {} bigint, {} double".format(
        *segments.CLUSTER_METRICS
    )
    users = spark.createDataFrame(
        [(u, n, 1, None) for u, n in enumerate(activity)], schema
    )
    expected = {
        user_id: sorted(set(activity)).index(n) + 1
        for user_id, n in enumerate(activity)
    }
    assert dict(segments.engagement_segments(users, 5).collect()) == expected
