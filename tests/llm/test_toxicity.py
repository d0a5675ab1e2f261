"""Test k-NN search against brute force, and toxicity scores on held-out texts. Toxic examples are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from shiftbook.llm import jobs
from shiftbook.llm.arrays import counts_to_offsets
from shiftbook.llm.blockmax import BlockMaxIndex
from shiftbook.llm.calibration import fit_sigmoid, sigmoid
from shiftbook.llm.tables import select_texts
from shiftbook.llm.toxicity import _deduplicate_examples, score_toxicity
from tests.comparing import assert_rows
from tests.llm.made_up import (
    INSULTS,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    insert_words_randomly,
    make_df,
)


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, label int", rows)


def test_pruned_search_matches_brute_force(monkeypatch):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (3000, 60)) * (
        rng.random((3000, 60)) < 0.8 / np.arange(1, 61)
    )
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    counts = np.count_nonzero(dense, axis=1)
    index = BlockMaxIndex(
        dense.nonzero()[1], dense[dense > 0], counts_to_offsets(counts), block_size=8
    )
    score_results, original_score = [], index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: score_results.append(original_score(*args)) or score_results[-1],
    )
    for query_id, query in enumerate(dense[:300]):
        similarities = (dense @ query).round(12) * (np.arange(3000) != query_id)
        expected_ids = np.flatnonzero(
            (similarities >= np.sort(similarities)[-5]) & (similarities > 0)
        )
        actual_ids, cosines = index.nearest(
            query.nonzero()[0], query[query > 0], 5, without=query_id
        )
        assert sorted(actual_ids) == expected_ids.tolist()
        assert cosines.tolist() == pytest.approx(
            sorted(similarities[expected_ids], reverse=True)
        )
    assert (
        sum(len(vectors) for vectors, _ in score_results)
        < 0.5 * (dense[:300] @ dense.T > 0).sum()
    )


def test_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(0)
    votes = rng.random(20_000)
    fitted_params = fit_sigmoid(votes, rng.random(20_000) < sigmoid(6 * votes - 4))
    assert fitted_params == pytest.approx((6, -4), rel=0.05)


def test_detects_held_out_toxic_documents_with_exact_evidence(spark):
    rng = random.Random(0)
    insults = {
        n: rng.choices(INSULTS, k=rng.randint(1, 5) * (n % 7 == 0)) for n in range(900)
    }
    rows = [
        (n, insert_words_randomly(rng, generate_text(rng, rng.randrange(300)), words))
        for n, words in insults.items()
    ]
    # Near-duplicates of one toxic document must not cause its benign words to be scored as toxic.
    benign_text = generate_text(rng, 200, "rare")
    rows += [(n, f"{benign_text} dolt copy{n}") for n in range(1000, 1040)]
    labels = [(n, int(n % 7 == 0)) for n in range(600)] + [
        (n, 1) for n in range(1000, 1040)
    ]
    long_toxic_text = dict(make_edge_case_documents())[9004] + " “TÖLPEL”"
    rows += [*make_edge_case_documents(), (2000, benign_text), (2001, long_toxic_text)]
    labels += [(None, 1), (601, None), (0, 0), (9001, 0), (77777, 1)]

    scored_rows = score_toxicity(
        make_documents_df(spark, rows), make_labels_df(spark, labels)
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(n for n, _ in rows)
    toxic_ids = {*range(0, 900, 7), *range(1000, 1040), 2001}
    assert all(
        row.score > 0.95 if row.doc_id in toxic_ids else row.score < 0.05
        for row in scored_rows
    )

    counts = np.array(
        [[(text or "").lower().count(word) for word in INSULTS] for _, text in rows]
    )
    idf = 1 + np.log((1 + len(rows)) / (1 + np.count_nonzero(counts, axis=0)))
    vectors = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
    log_lengths = 1 + np.log([max(len((text or "").split()), 1) for _, text in rows])
    vectors = np.column_stack([vectors, log_lengths * counts.any(axis=1)])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    for row in (row for row in scored_rows if row.doc_id in range(602, 900, 7)):
        assert row.terms == sorted(set(insults[row.doc_id]))
        cosines = dict(zip((n for n, _ in rows), vectors @ vectors[row.doc_id]))
        top_cosines = sorted((cosines[n] for n in [*range(600), 1000]), reverse=True)[
            :3
        ]
        assert [example.cosine for example in row.evidence] == pytest.approx(
            top_cosines
        )
        for example_id, label, cosine in row.evidence:
            assert label == 1 and cosine == pytest.approx(cosines[example_id])


def test_detects_unseen_insult_variants_by_stem(spark):
    rng = random.Random(0)
    # Each variant of the first insult occurs once. The second has one form and shares its stem with benign words.
    insults = {n: [f"tölpel{n}a", f"tölpel{n}b"] for n in range(0, 300, 20)}
    insults |= {n: ["worthless"] for n in range(10, 300, 20)}
    insults[0] += [f"serial{n}" for n in range(50)]
    rows = [
        (n, insert_words_randomly(rng, generate_text(rng, 40), insults.get(n, [])))
        for n in range(300)
    ]
    unseen = ["Tölpelhaft, tölpelig", "worthy worthwhile", "serial7 serial8"]
    rows += [
        (n, f"{generate_text(rng, 40)} {words}") for n, words in enumerate(unseen, 1000)
    ]
    labels_df = make_labels_df(spark, [(n, int(n in insults)) for n in range(300)])

    held_out_df = score_toxicity(make_documents_df(spark, rows), labels_df).where(
        "doc_id >= 1000"
    )
    assert_rows(
        held_out_df.selectExpr("doc_id", "score >= 0.5", "array_join(terms, ' ')"),
        [(1000, True, "tölpe-"), (1001, False, ""), (1002, False, "")],
    )


def test_retains_weakest_predictive_terms_in_large_vocabulary(spark):
    rng = random.Random(0)
    # Synthetic insults: 2,100 terms in eight examples each, plus one word and one stem in six examples each.
    common_terms, toxic_texts = [f"x{n:03x}" for n in range(2100)], []
    for _ in range(8):
        rng.shuffle(common_terms)
        toxic_texts += [
            " ".join(common_terms[i : i + 30]) for i in range(0, len(common_terms), 30)
        ]
    toxic_texts += [
        f"{generate_text(rng, 20)} {word}"
        for n in range(6)
        for word in ("dolt", f"tölpel{n}")
    ]
    rows = list(enumerate(toxic_texts + [generate_text(rng, 300) for _ in range(600)]))
    labels_df = make_labels_df(spark, [(n, int(n < len(toxic_texts))) for n, _ in rows])
    unseen = ["dolt", "tölpelhaft", "kind"]
    rows += [
        (n, f"{generate_text(rng, 20)} {word}") for n, word in enumerate(unseen, 5000)
    ]

    scores_df = score_toxicity(make_documents_df(spark, rows), labels_df)
    held_out_df = scores_df.where("doc_id >= 5000")
    assert_rows(
        held_out_df.selectExpr("doc_id", "score >= 0.5", "array_join(terms, ' ')"),
        [(5000, True, "dolt"), (5001, True, "tölpe-"), (5002, False, "")],
    )
    assert {term for row in scores_df.collect() for term in row.terms} == {
        *common_terms,
        "dolt",
        "tölpe-",
    }


def test_training_examples_determine_toxicity_of_ambiguous_word(spark):
    rng = random.Random(0)
    # The word is toxic in short texts and benign in long ones.
    doc_specs = [(8, ["pig"]), (600, ["pig"]), *[(200, [])] * 6]
    rows = [
        (
            n,
            insert_words_randomly(
                rng, generate_text(rng, doc_specs[n % 8][0]), doc_specs[n % 8][1]
            ),
        )
        for n in range(400)
    ]
    labels_df = make_labels_df(spark, [(n, int(n % 8 == 0)) for n in range(320)])

    flagged_df = score_toxicity(make_documents_df(spark, rows), labels_df).where(
        "doc_id >= 320 AND score >= 0.5"
    )
    assert_rows(flagged_df.select("doc_id"), [(n,) for n in range(320, 400, 8)])


@pytest.mark.parametrize("quoting", [20, 150])
def test_removes_only_verified_near_duplicate_examples(spark, quoting):
    def make_text(prefix, count):
        return " ".join(f"{prefix}n{n}" for n in range(count))

    # Documents quoting the passage have 0.73 similarity to its near-duplicates and precede them in a bucket.
    passage = make_text("p", 200)
    rows = [(n, f"{passage} {make_text(f'own{n}', 70)}") for n in range(quoting)]
    rows += [(n, f"{passage} copy{n}") for n in range(1000, 1006)]
    # These two pairs share exactly 80 and 79 of 100 shingles, respectively.
    rows += enumerate(
        [
            make_text("a", 104),
            make_text("a", 84),
            make_text("b", 104),
            make_text("b", 83),
        ],
        2000,
    )
    labels_df = make_labels_df(spark, [(n, int(n != 1005)) for n, _ in rows])

    deduplicated_df = _deduplicate_examples(
        select_texts(make_documents_df(spark, rows)), labels_df
    )
    expected_ids = [*range(quoting), 1000, 1005, 2000, 2002, 2003]
    assert_rows(deduplicated_df.select("doc_id"), [(n,) for n in expected_ids])


def test_handles_empty_or_single_class_training_data(spark):
    def compute_scores(rows, labels):
        scores_df = score_toxicity(
            make_documents_df(spark, rows), make_labels_df(spark, labels)
        )
        return scores_df.selectExpr("doc_id", "round(score, 6)")

    assert_rows(compute_scores([], [(1, 1)]), [])
    assert_rows(compute_scores([(1, "dolt"), (2, None)], []), [(1, 0.0), (2, 0.0)])
    assert_rows(
        compute_scores([(1, "a b"), (2, "a c")], [(1, 0), (2, 0)]),
        [(1, 0.25), (2, 0.25)],
    )


def test_job_is_accurate_on_held_out_labels(spark, sample_dir):
    labels_df = jobs.read_labels(spark, sample_dir, "toxic")
    scores_pdf = (
        jobs.toxicity_scores(spark, sample_dir).join(labels_df, "doc_id").toPandas()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert 0.1 < scores_pdf.held_out.mean() < 0.3
    assert (held_out_pdf.predicted == held_out_pdf.label).mean() > 0.95
    assert not (held_out_pdf.predicted > held_out_pdf.label).any()
