"""Score document quality with an additive model trained on labels and text metrics."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitmart.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from splitmart.llm.corpus import bounded_sample, text_or_empty
from splitmart.llm.quality_rules import RATIOS, compute_text_metrics

FEATURES = ("n_words", *RATIOS)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    boosting_config: BoostingConfig = BoostingConfig(),
    seed: int = 0,
) -> AdditiveModel:
    """Fit a model of ``labels.quality`` on a seeded sample of at most ``sample_size`` documents.

    Features come from the text only. Labels that are null, are not 0 or 1, or have no matching
    document are ignored, and multiple labels for one id are averaged. If no labels remain, the
    model always predicts 0.5; with a single class, its predictions are close to that class.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sampled_labels = F.broadcast(
        bounded_sample(valid_labels, valid_labels.count(), sample_size, seed)
    )
    features_df = _with_features(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id"), "label"
    )
    # Deduplicate by id so that duplicate documents cannot push the sample past its size limit.
    example = F.min(F.array("label", *FEATURES))
    examples = sorted(
        row[1] for row in features_df.groupBy("doc_id").agg(example).collect()
    )
    matrix = np.array(examples, float).reshape(-1, 1 + len(FEATURES)).T
    return fit_additive_model(matrix[1:], matrix[0], boosting_config)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the predicted probability of good quality.

    Each row is scored independently on its full text, so duplicate rows and null ids are preserved.
    A null text is treated as empty, with all metrics 0. Other columns are ignored, and empty input
    yields an empty result.
    """
    score = model.score(*(F.col(name).cast("double") for name in FEATURES))
    return _with_features(docs).select("doc_id", score.alias("score"))


def _with_features(docs: DataFrame, *extra_cols: str) -> DataFrame:
    return docs.select(
        "doc_id", *extra_cols, F.inline(F.array(compute_text_metrics(text_or_empty())))
    )
