from zlib import crc32

import numpy as np
import pytest

from splitmart.llm.additive_model import BoostingConfig, fit_additive_model
from splitmart.llm.corpus import create_local_df, read_table
from splitmart.llm.jobs import quality_scores
from splitmart.llm.quality_model import score_quality, train_quality_model
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose, add_conflicting_columns


def labels(spark, rows):
    return create_local_df(spark, list(rows), "doc_id long, quality int")


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).random((5, 6000))
    y_true = (features[1] > 0.5) ^ (features[3] > 0.5)

    def held_out_accuracy(n_pairs: int) -> float:
        config = BoostingConfig(n_pairs=n_pairs)
        model = fit_additive_model(features[:, :4000], y_true[:4000] * 1.0, config)
        assert [term for term in model.tables if len(term) == 2] == [(1, 3)] * n_pairs
        return np.mean((model.probabilities(features[:, 4000:]) > 0.5) == y_true[4000:])

    assert held_out_accuracy(0) < 0.6 and held_out_accuracy(1) > 0.95


def test_additive_model_approximates_true_probabilities():
    rng = np.random.default_rng(1)
    features = rng.random((3, 20_000))
    true_probs = 1 / (1 + np.exp(-2 * np.sin(6 * features[0]) - 2 * features[1] + 1))
    model = fit_additive_model(features, (rng.random(20_000) < true_probs) * 1.0)
    assert np.abs(model.probabilities(features) - true_probs).mean() < 0.03


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores = quality_scores(spark, sample_dir)
    labels_df = read_table(spark, sample_dir, "labels")
    rows = scores.collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out_rows = scores.filter("held_out").join(labels_df, "doc_id").collect()
    assert {row.quality for row in held_out_rows} == {0, 1}
    assert np.mean([row.predicted == row.quality for row in held_out_rows]) >= 0.97

    flip_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    labels_df.selectExpr("doc_id", flip_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    texts.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == sorted(rows)


def test_model_trained_on_bounded_sample_scores_edge_case_rows(spark):
    # Every other text is deliberately corrupted for this test.
    rows = [(n, prose(n).replace(" ", " " if n % 2 else "### ")) for n in range(200)]
    docs = add_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS))
    label_rows = [
        *((n, n % 2) for n in range(200)),
        (1, 1),
        (None, 0),
        (905, None),
        (906, 7),
        (5000, 0),
    ]
    model = train_quality_model(
        docs, add_conflicting_columns(labels(spark, label_rows)), sample_size=80
    )
    scored = score_quality(docs, model).collect()
    assert len(scored) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    scores = dict(scored)
    assert [scores[n] > 0.5 for n in range(200)] == [False, True] * 100
    assert scores[901] == scores[902] and scores[904] > 0.5


@pytest.mark.parametrize(
    ("marks", "low", "high"), [([], 0.5, 0.5), ([(905, 1), (906, 1)], 0.8, 1)]
)
def test_too_few_labels_produce_constant_score(spark, marks, low, high):
    docs = documents(spark, EDGE_CASE_ROWS)
    model = train_quality_model(docs, labels(spark, marks))
    assert all(low <= row.score <= high for row in score_quality(docs, model).collect())
    assert score_quality(documents(spark, []), model).isEmpty()
