"""Purchase propensity and uplift models, using features known at exposure time."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitmart.frames import min_per_key, union_batches
from splitmart.functions.times import timestamp_literal
from splitmart.operators.cleaning import has_event_name
from splitmart.operators.inference import filter_to_arms
from splitmart.operators.marts import (
    EXPOSURE_ORDER,
    agg_any_flag,
    select_exposure_candidates,
    is_in_outcome_window,
    join_assignments,
    join_exposure,
)
from splitmart.scaling.ordering import get_first_row_per_key, add_row_number
from splitmart.scaling.scratch import cut_lineage
from splitmart.scaling.sizing import materialize_with_stats
from splitmart.scaling.skew import lookup
from splitmart.settings import Events, Experiment

USER_FEATURES = ("device_type", "is_new_user", "country")
PROPENSITY_FEATURES = (
    *USER_FEATURES,
    "category",
    "price_band",
    "activity_band",
    "searched",
    "shopped",
)

# Every feature value in the training data gets a coefficient. The ridge penalty acts as a fixed
# prior on each: it shrinks the coefficients of rare values and matters less as the data grows.
PRIOR_PRECISION = 20.0

FIRST_PRICE_BAND_WIDTH = 20
ROUNDING_DIGITS = 6
NUM_FOLDS = 2


def build_exposure_features(
    events: DataFrame,
    assignments: DataFrame,
    users: DataFrame,
    products: DataFrame,
    event_settings: Events,
    experiment: Experiment,
) -> DataFrame:
    """Materialize each exposed user's ``PROPENSITY_FEATURES``, variant and ``purchased`` label.

    Features are computed as of the exposure time.
    """
    candidates = select_exposure_candidates(
        events, experiment.exposure_event, "product_id"
    )
    first_exposures = get_first_row_per_key(
        candidates, ["user_id"], [*EXPOSURE_ORDER, "product_id"]
    )
    exposure = materialize_with_stats(
        first_exposures.select("user_id", "exposure_ts", "product_id")
    )
    is_pre_exposure = F.expr("event_ts < exposure_ts")
    in_window = is_in_outcome_window(experiment.outcome_window_days)
    user_activity = (
        join_exposure(events.select("user_id", "event_ts", "event_name"), exposure)
        .groupBy("user_id", "exposure_ts", "product_id")
        .agg(
            _bucketize(F.count_if(is_pre_exposure)).alias("activity_band"),
            agg_any_flag(is_pre_exposure & has_event_name(event_settings.search)).alias(
                "searched"
            ),
            agg_any_flag(
                is_pre_exposure & has_event_name(*event_settings.funnel)
            ).alias("shopped"),
            agg_any_flag(in_window & has_event_name(event_settings.purchase)).alias(
                "purchased"
            ),
        )
    )
    product_dim = min_per_key(products, "product_id", ["category", "base_price"])
    return cut_lineage(
        join_assignments(
            lookup(user_activity, product_dim, ["product_id"]), assignments
        )
        .join(min_per_key(users, "user_id", USER_FEATURES), "user_id", "left")
        .withColumn(
            "price_band", _bucketize(F.col("base_price") / FIRST_PRICE_BAND_WIDTH)
        )
        .selectExpr(
            *("user_id", "variant", "exposure_ts", "purchased"),
            *(
                f"coalesce(string({feature}), 'unknown') AS {feature}"
                for feature in PROPENSITY_FEATURES
            ),
        )
    )


def score_purchase_propensity(features: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Train on users exposed before ``train_cutoff`` and score those exposed at or after it."""
    is_train = F.col("exposure_ts") < timestamp_literal(train_cutoff)
    features = features.withColumn(
        "shopper", F.concat_ws("/", "device_type", "is_new_user")
    )
    score = _train_logistic_model(
        features.filter(is_train), [*PROPENSITY_FEATURES, "shopper", "variant"]
    )
    scored = score(features.filter(~is_train), "probability")
    return scored.select("user_id", "purchased", "probability")


def evaluate_holdout(scores: DataFrame) -> DataFrame:
    """Compute the mean log loss and the observed and predicted purchase rates of scored users."""
    return scores.selectExpr(
        "count(*) AS users",
        "-avg(ln(if(purchased = 1, probability, 1 - probability))) AS log_loss",
        "avg(purchased) AS purchase_rate",
        "avg(probability) AS mean_probability",
    )


def rank_users_by_uplift(features: DataFrame, experiment: Experiment) -> DataFrame:
    """Rank all exposed users by predicted conversion uplift.

    A single model is trained on both arms with arm-by-feature interaction terms. Predictions are
    out-of-fold, so overfitting does not inflate the lift observed among the top-ranked users.
    """
    # Each arm gets its own coefficients so that regularization shrinks the effect toward zero.
    interactions = {
        f"arm_{name}": F.concat_ws("/", "arm", name) for name in USER_FEATURES
    }

    def with_arm_features(df: DataFrame, arm: Column | str) -> DataFrame:
        return df.withColumn("arm", F.lit(arm)).withColumns(interactions)

    fold = F.pmod(F.xxhash64("user_id"), F.lit(NUM_FOLDS))
    observed = with_arm_features(filter_to_arms(features, experiment), F.col("variant"))
    scored_folds = []
    for holdout_fold in range(NUM_FOLDS):
        score = _train_logistic_model(
            observed.filter(fold != holdout_fold),
            [*PROPENSITY_FEATURES, "arm", *interactions],
        )
        holdout = features.filter(fold == holdout_fold)
        for arm, label in experiment.arms.items():
            holdout = score(with_arm_features(holdout, label), f"{arm}_probability")
        scored_folds.append(holdout)
    uplift_scores = union_batches(*scored_folds).selectExpr(
        *(
            "user_id",
            "variant",
            "purchased",
            "control_probability",
            "treatment_probability",
        ),
        f"round(treatment_probability - control_probability, {ROUNDING_DIGITS}) AS uplift",
    )
    decile = F.expr(f"int((rollout_rank - 1) * 10 div {max(features.count(), 1)}) + 1")
    ranked = add_row_number(
        uplift_scores, [F.desc("uplift"), "user_id"], "rollout_rank"
    )
    return ranked.withColumn("rollout_decile", decile)


def _bucketize(value: Column) -> Column:
    """Map a value to a log2 bucket from 0 to 4, with boundaries at 1, 3, 7 and 15."""
    return F.least(F.floor(F.log2(F.greatest(value, F.lit(0)) + 1)), F.lit(4))


def _train_logistic_model(
    train_df: DataFrame, feature_cols: Sequence[str]
) -> Callable[[DataFrame, str], DataFrame]:
    """Fit a ridge logistic regression and return a function that adds a probability column."""
    n_users, n_buyers = train_df.selectExpr(
        "count(*)", "count_if(purchased = 1)"
    ).first()
    if n_buyers in (0, n_users):
        return lambda df, output_col: df.withColumn(
            output_col, F.lit((n_buyers + 1) / (n_users + 2))
        )

    tokens_sql = ", ".join(f"'{name}=' || {name}" for name in feature_cols)
    tokens = F.expr(f"array_compact(array('everyone', {tokens_sql}))")
    examples = train_df.select(
        tokens.alias("values"), F.col("purchased").alias("label")
    )
    vectorizer = CountVectorizer(
        inputCol="values", outputCol="features", vocabSize=2**31 - 1
    )
    encoder = vectorizer.fit(examples)
    # Collapse identical examples into one weighted row so iteration cost does not grow with users.
    model = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_PRECISION / n_users,
        standardization=False,
        tol=1e-4,
    ).fit(encoder.transform(examples.groupBy("values", "label").count()))

    def score(df: DataFrame, output_col: str) -> DataFrame:
        # Round away floating-point noise, which depends on task completion order.
        probability = F.round(vector_to_array(F.col("probability"))[1], ROUNDING_DIGITS)
        epsilon = 10.0**-ROUNDING_DIGITS
        clipped = F.least(F.greatest(probability, F.lit(epsilon)), F.lit(1 - epsilon))
        scored = model.transform(encoder.transform(df.withColumn("values", tokens)))
        return scored.select(*df.columns, clipped.alias(output_col))

    return score
