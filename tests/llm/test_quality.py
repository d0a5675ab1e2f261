"""Test the quality classifier on held-out texts. The low-quality examples are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from shiftbook.llm import jobs
from shiftbook.llm.calibration import sigmoid
from shiftbook.llm.quality import Ftrl, fit_quality, score_quality
from tests.comparing import assert_rows, spark_settings
from tests.llm.made_up import make_documents_df, make_edge_case_documents, generate_text
from tests.llm.test_toxicity import make_labels_df

TEXT_CORRUPTORS = (
    lambda words: "!! ".join(words).upper(),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:9] for _ in range(8)),
)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(0)
    texts = (generate_text(rng, rng.randrange(20, 200)) for _ in range(900))
    return [
        (n, text if n % 4 else TEXT_CORRUPTORS[n % 3](text.split()))
        for n, text in enumerate(texts)
    ]


def make_training_labels(spark):
    labels = [(n, int(n % 4 > 0)) for n in range(600)]
    return make_labels_df(
        spark, [*labels, *labels[:9], (None, 0), (601, None), (9001, 1), (9006, 1)]
    )


def test_classifies_held_out_texts_by_quality(spark, corpus):
    docs_df = make_documents_df(spark, corpus + make_edge_case_documents())
    scored_rows = score_quality(
        docs_df, fit_quality(docs_df, make_training_labels(spark))
    ).collect()
    assert Counter(n for n, _ in scored_rows) == Counter(
        n for n, _ in corpus + make_edge_case_documents()
    )
    scores = dict(scored_rows)
    assert np.mean([(scores[n] >= 0.5) == (n % 4 > 0) for n in range(600, 900)]) >= 0.98
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[9001] == scores[9002]


def test_model_is_independent_of_partitioning(spark, corpus):
    docs_df = make_documents_df(spark, corpus)
    fit_params = {"max_examples": 200, "epochs": 2}
    baseline_model = fit_quality(docs_df, make_training_labels(spark), **fit_params)
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        repartitioned_model = fit_quality(
            docs_df.repartition(3), make_training_labels(spark), **fit_params
        )
    assert baseline_model.weights.any() and np.array_equal(
        baseline_model.weights, repartitioned_model.weights
    )


def test_ftrl_matches_adagrad_without_regularization():
    rng = np.random.default_rng(0)
    optimizer = Ftrl(alpha=0.3, beta=1, l1=0, l2=0)
    state = np.zeros((2, 6))
    weights = np.zeros(6)
    squared_grad_sum = np.zeros(6)
    for _ in range(200):
        features = rng.normal(size=6) * (rng.random(6) < 0.5)
        label = rng.random() < 0.3
        optimizer.learn(state, features.nonzero()[0], features[features != 0], label)
        gradient = (sigmoid(weights @ features) - label) * features
        squared_grad_sum += gradient**2
        weights -= 0.3 / (1 + np.sqrt(squared_grad_sum)) * gradient
    assert optimizer.weights(state) == pytest.approx(weights)
    assert not Ftrl(l1=1000).weights(state).any()


def test_empty_training_set_yields_neutral_scores(spark):
    model = fit_quality(
        make_documents_df(spark, []), make_training_labels(spark), epochs=1
    )
    assert_rows(score_quality(make_documents_df(spark, []), model), [])
    assert_rows(
        score_quality(make_documents_df(spark, [(1, None), (2, "a")]), model),
        [(1, 0.5), (2, 0.5)],
    )


def test_job_is_accurate_on_held_out_labels(spark, sample_dir):
    labels_df = jobs.read_labels(spark, sample_dir, "quality")
    scores_pdf = (
        jobs.quality_scores(spark, sample_dir).join(labels_df, "doc_id").toPandas()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert 0.25 < scores_pdf.held_out.mean() < 0.4
    assert (held_out_pdf.predicted == held_out_pdf.label).mean() > 0.95
