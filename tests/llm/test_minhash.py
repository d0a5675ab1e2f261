"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shiftbook.llm import jobs, jobs_sql, minhash
from shiftbook.llm.minhash import (
    find_near_duplicates,
    halves_per_side,
    keep_representatives,
)
from shiftbook.llm.shingles import (
    symmetric_difference_lower_bound,
    build_shingle_sets,
    compute_minhash_sketches,
)
from shiftbook.llm.tables import select_texts
from shiftbook.llm.words import NON_BLANK
from tests.comparing import assert_rows
from tests.llm.made_up import (
    assert_matches_corpus_sql,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    insert_words_randomly,
)
from tests.llm.test_words import tokenize_with_regex


def get_shingles(text: str | None, n: int = 5) -> set[tuple]:
    words = tokenize_with_regex(text, NON_BLANK)
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def find_connected_components(nodes, edges) -> dict:
    components = {node: node for node in nodes}
    for a, b in edges:
        new_root, old_root = sorted([components[a], components[b]])
        if new_root != old_root:
            components = {
                node: new_root if root == old_root else root
                for node, root in components.items()
            }
    return components


def brute_force_deduplicate(
    docs: list[tuple], threshold_percent: int = 80
) -> list[tuple]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in docs}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if x and 100 * len(x & y) >= threshold_percent * len(x | y)
    ]
    return [
        (n, len(shingles[n]), root, n == root)
        for n, root in find_connected_components(shingles, edges).items()
    ]


def make_numbered_text(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


@pytest.fixture(scope="module")
def tangled() -> list[tuple]:
    """Build a corpus with near-threshold clusters, a long transitive chain, shared boilerplate and short texts."""
    rng = random.Random(2)
    texts = ["a b", "A  B", "a b c", "é", "É", None, "", ""]
    for cluster_size in (3, 8, 70):
        original = generate_text(rng, 100)
        insertions = (
            [f"x{rng.random()}" for _ in range(rng.randrange(6))]
            for _ in range(cluster_size)
        )
        texts += [insert_words_randomly(rng, original, words) for words in insertions]
    texts += [make_numbered_text("chain", 5 * n, 5 * n + 60) for n in range(40)]
    texts += [
        f"{make_numbered_text('footer', 0, 50)} {generate_text(rng, rng.randrange(3, 20))}"
        for _ in range(90)
    ]
    texts += [make_numbered_text("exactly", 0, n + 4) for n in (40, 50)]
    texts += [make_numbered_text("nearly", 0, n + 4) for n in (79, 99)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("percent", "crowd"), [(80, 32), (80, 1), (60, 1000)])
def test_groups_match_brute_force(spark, tangled, percent, crowd):
    groups_df = find_near_duplicates(
        make_documents_df(spark, tangled), threshold=percent / 100, crowd=crowd
    )
    assert_rows(groups_df, brute_force_deduplicate(tangled, percent))


def test_large_clusters_and_shared_boilerplate_need_few_comparisons(spark, monkeypatch):
    rng = random.Random(3)
    pair_counts = []
    original_confirm = minhash._confirm

    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(minhash, "_confirm", confirm_spy)
    near_duplicates = [
        insert_words_randomly(rng, make_numbered_text("story", 0, 120), [f"typo{n}"])
        for n in range(1500)
    ]
    distinct_texts = [
        f"{make_numbered_text('legal', 0, 60)} {make_numbered_text(f'own{n}-', 0, 25)}"
        for n in range(1500)
    ]
    docs_df = make_documents_df(
        spark, enumerate(near_duplicates + distinct_texts + ["all the same"] * 1500)
    )
    assert find_near_duplicates(docs_df).filter("kept").count() == 1 + 1500 + 1
    assert sum(pair_counts) < 10 * 1500


def test_deduplicates_edge_case_documents(spark):
    long_text = dict(make_edge_case_documents())[9004]
    rows = [
        *make_edge_case_documents(),
        (9010, f"{long_text} more"),
        (9011, "nobody's text"),
        (9011, "short"),
    ]
    docs_df = make_documents_df(spark, rows)
    groups_df = find_near_duplicates(docs_df)
    shingle_count = len(get_shingles(long_text))
    representatives = [
        (9001, 0),
        (9002, 0),
        (9003, 0),
        (9004, shingle_count),
        (9005, 1),
        (9006, 1),
        (9006, 1),
    ]
    representatives += [(None, 1), (None, 0), (-(2**63), 1), (9011, 1), (9011, 1)]
    assert_rows(
        groups_df,
        [
            (9010, shingle_count + 1, 9004, False),
            *((n, k, n, True) for n, k in representatives),
        ],
    )
    deduplicated_df = keep_representatives(docs_df, groups_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [*set(make_edge_case_documents()), (9011, "nobody's text")],
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows(find_near_duplicates(make_documents_df(spark, [])), [])


def test_half_key_collision_rate_matches_theory(spark):
    rows = [
        (n, make_numbered_text(f"p{n}-", start, start + 94))
        for n in range(1000)
        for start in (0, 10)
    ]
    sketches_df = compute_minhash_sketches(
        select_texts(make_documents_df(spark, rows)), 5, halves=24, hashes_per_half=2
    )
    pairs_df = sketches_df.groupBy("doc_id").agg(
        F.flatten(F.collect_list("halves")).alias("halves")
    )
    collisions = 48 - F.size(F.array_distinct("halves"))
    mean, variance = pairs_df.agg(F.avg(collisions), F.variance(collisions)).first()
    assert mean == pytest.approx(24 * 0.64, rel=0.02)
    assert variance == pytest.approx(24 * 0.64 * 0.36, rel=0.15)
    assert halves_per_side(0.8, 2, 1e-5) == 12


def test_bitmap_bound_never_exceeds_symmetric_difference(spark, tangled):
    shingles_df = build_shingle_sets(
        select_texts(make_documents_df(spark, tangled[:120])), 5
    ).withColumn("all", F.lit(1))
    pairs_df = shingles_df.alias("a").join(shingles_df.alias("b"), "all")
    intersection_size = F.size(F.array_intersect("a.shingles", "b.shingles"))
    diff_size = F.col("a.size") + F.col("b.size") - 2 * intersection_size
    bound = symmetric_difference_lower_bound(F.col("a.parity"), F.col("b.parity"))
    max_excess, tightness = pairs_df.agg(
        F.max(bound - diff_size), F.sum(bound) / F.sum(diff_size)
    ).first()
    assert max_excess == 0 and tightness > 0.3


def test_job_matches_reference_sql(spark, sample_dir):
    groups_df = jobs.near_duplicate_groups(spark, sample_dir)
    assert_matches_corpus_sql(groups_df, jobs_sql.NEAR_DUPLICATE_GROUPS_SQL, sample_dir)
