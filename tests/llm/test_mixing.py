"""Test fitted sampling rates against token targets and least-squares optimality conditions."""

import random
from collections import Counter

import numpy as np
import pytest

from shiftbook.llm import jobs
from shiftbook.llm.domains import fit_domains
from shiftbook.llm.mixing import apply_mixture, fit_rates, plan_mixture
from tests.comparing import assert_rows
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    make_df,
)

DOMAINS = ("w", "w", "w", "w", "code", "law")


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(0)
    single_domain_docs = [
        (n, generate_text(rng, rng.randrange(30, 90), DOMAINS[n % 6], 200))
        for n in range(3000)
    ]
    return [*single_domain_docs, (5000, "code1 law1 code2 law2")]


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(n, DOMAINS[n % 6]) for n in range(600)] + [
        (None, "w"),
        (601, None),
        (0, "w"),
    ]
    return fit_domains(
        make_documents_df(spark, corpus),
        make_df(spark, "doc_id long, label string", labels),
    )


def sum_tokens_by_domain(plan_rows: list, weight_col: str) -> dict[str, float]:
    return {
        domain: sum(
            row[weight_col] * row.n_tokens * row.posterior[domain] for row in plan_rows
        )
        for domain in set(DOMAINS)
    }


def test_expected_and_sampled_token_counts_match_targets(spark, corpus, model):
    weights = {"w": 2, "code": 3, "law": 5, "unheard of": 9}
    plan_rows = plan_mixture(
        make_documents_df(spark, corpus), model, weights, budget=100_000
    ).collect()
    targets = {"w": 20_000, "code": 30_000, "law": 50_000}
    assert sum_tokens_by_domain(plan_rows, "rate") == pytest.approx(targets, abs=10)
    assert sum_tokens_by_domain(plan_rows, "copies") == pytest.approx(targets, rel=0.1)
    posteriors = {row.doc_id: row.posterior for row in plan_rows}
    assert all(posteriors[n][DOMAINS[n % 6]] > 0.99 for n in range(600, 3000))
    assert 0.3 < posteriors[5000]["code"] < 0.7


def test_scarcest_domain_limits_budget_without_upsampling(spark, corpus, model):
    plan_rows = plan_mixture(
        make_documents_df(spark, corpus), model, {"w": 1, "law": 1}, max_rate=1
    ).collect()
    law_tokens = sum(row.n_tokens * row.posterior["law"] for row in plan_rows)
    expected = {"w": 0.98 * law_tokens, "law": 0.98 * law_tokens, "code": 0}
    assert sum_tokens_by_domain(plan_rows, "rate") == pytest.approx(expected, abs=10)
    assert {row.copies for row in plan_rows} == {0, 1}


@pytest.mark.parametrize(
    "shares", [(0.45, 0.3, 0.25), (0.9, 0.1, 0)], ids=["near", "beyond reach"]
)
def test_rates_converge_to_optimum_with_soft_memberships(spark, shares):
    rng = np.random.default_rng(0)
    tokens = rng.integers(1, 500, 60)
    posteriors = rng.dirichlet([0.6] * 3, 60)
    rows = zip(range(60), tokens.tolist(), posteriors.tolist())
    memberships_df = make_df(
        spark, "n int, n_tokens long, posterior array<double>", rows
    ).coalesce(1)
    available_tokens = tokens @ posteriors
    targets = tokens.sum() * np.array(shares)
    rates = (
        fit_rates(memberships_df, available_tokens, targets, 2, max_steps=60)
        .toArrow()
        .sort_by("n")["rate"]
    )
    rates = rates.to_numpy()
    gradient = posteriors @ (
        ((rates * tokens) @ posteriors - targets) / available_tokens
    )
    assert rates.min() >= 0 and rates.max() <= 2
    assert np.clip(rates - gradient, 0, 2) == pytest.approx(rates, abs=2e-3)


def test_samples_edge_case_rows_according_to_plan(spark, corpus, model):
    rows = corpus[:300] + [row for row in make_edge_case_documents() if row[0] != 9004]
    docs_df = make_documents_df(spark, rows)
    plan_df = plan_mixture(docs_df, model, dict.fromkeys(DOMAINS, 1))
    copies = dict(plan_df.groupBy("doc_id").max("copies").collect())
    assert plan_df.count() == len(rows) and set(copies.values()) >= {0, 1, 2}
    mixed_df = apply_mixture(docs_df, plan_df)
    assert mixed_df.dtypes == docs_df.dtypes
    expected = Counter(row for row in rows for _ in range(copies[row[0]]))
    assert_rows(
        mixed_df.where("copies = 'own'").select("doc_id", "text"),
        [*expected.elements()],
    )


def test_keeps_all_documents_without_domains_or_weights(spark, model):
    docs_df = make_documents_df(spark, [(1, "w1"), (2, None)])
    untrained_model = fit_domains(
        docs_df, make_df(spark, "doc_id long, label string", [])
    )
    for plan_df in (
        plan_mixture(docs_df, untrained_model, {"w": 1}),
        plan_mixture(docs_df, model, {}),
    ):
        assert_rows(
            plan_df.select("doc_id", "rate", "copies"), [(1, 1.0, 1), (2, 1.0, 1)]
        )
    assert plan_mixture(make_documents_df(spark, []), model, {"w": 1}).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        plan_mixture(docs_df, model, {"w": -1})


def test_job_matches_target_weights_on_ground_truth_languages(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    plan_pdf = jobs.mixture_rates(spark, sample_dir).join(docs_df, "doc_id").toPandas()
    shares = (plan_pdf.rate * plan_pdf.n_tokens).groupby(
        plan_pdf.lang
    ).sum() / plan_pdf.n_tokens.sum()
    assert shares.to_dict() == pytest.approx(jobs.LANGUAGE_WEIGHTS, abs=0.01)
