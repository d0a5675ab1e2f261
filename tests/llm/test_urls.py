"""Test URL rule matching against a brute-force reference. All URLs are synthetic."""

import random
import re

import pytest

from shiftbook.llm import jobs, jobs_sql, tables, urls
from shiftbook.llm.urls import RULES_SCHEMA, apply_url_rules
from shiftbook.sources.metadata import create_local_df
from tests.comparing import assert_rows
from tests.llm.made_up import (
    assert_matches_corpus_sql,
    make_df,
    with_conflicting_columns,
)

CASES = [
    (
        "http://A.Example.NET/en/1?x=/de/",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?a=/", "example.net", "", None, "allow"),
    ("http://net/#://org/fr/", "net", "/", "net/", "block"),
    ("http://internet/", "internet", "/", None, "allow"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("://É.example.com/de/\n", "É.example.com", "/de/\n", "example.com/de/", "block"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    (f"x://{'a.' * 5000}org/fr/", f"{'a.' * 5000}org", "/fr/", "org/fr/", "allow"),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def run_url_filter(spark, page_urls, rules, **options):
    pages_df = make_df(
        spark, "url string, host int, rule int", [(url, 1, 2) for url in page_urls]
    )
    verdicts_df = apply_url_rules(
        with_conflicting_columns(pages_df),
        create_local_df(spark, rules, RULES_SCHEMA),
        **options,
    )
    return verdicts_df.filter("digest = 'own'").select(
        "url", "host", "path", "rule", "verdict"
    )


def brute_force_url_verdict(url: str, rules: list[tuple]) -> tuple:
    host, path = re.search("://([^/]*)(.*)", url).groups()
    matches = [
        (len(rule_host + path_prefix), verdict, len(rule_host), rule_host + path_prefix)
        for verdict, rule_host, path_prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    _, verdict, _, rule = max(matches, default=(0, "block", 0, None))
    return url, host, path, rule, verdict


def test_edge_cases_with_duplicate_urls_and_rules(spark):
    assert_rows(
        run_url_filter(spark, [case[0] for case in CASES] * 2, jobs.URL_RULES * 2),
        CASES * 2,
    )


@pytest.mark.parametrize("strained", [False, True])
def test_random_rules_match_brute_force_even_with_prefix_collisions_and_no_broadcast(
    spark, monkeypatch, strained
):
    if strained:
        monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(
            urls, "_with_prefix", lambda df: df.selectExpr("*", "0 AS prefix")
        )
    rng = random.Random(0)

    def random_host_and_path(num_labels: int, max_path_chars: int) -> tuple[str, str]:
        path = "/" + "".join(rng.choices("ab/", k=max_path_chars))
        return (
            ".".join(rng.choices(["a", "b", "ab"], k=num_labels)),
            path[: rng.randrange(max_path_chars + 2)],
        )

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path(rng.randint(2, 3), 3))
        for _ in range(60)
    ]
    page_urls = [
        "http://" + "".join(random_host_and_path(rng.randint(1, 4), 6))
        for _ in range(400)
    ]
    expected = [brute_force_url_verdict(url, rules) for url in page_urls]
    assert_rows(run_url_filter(spark, page_urls, rules, default="block"), expected)


def test_empty_inputs_and_malformed_rules(spark):
    assert_rows(run_url_filter(spark, [], jobs.URL_RULES), [])
    assert_rows(
        run_url_filter(spark, ["a://b/"], []), [("a://b/", "b", "/", None, "allow")]
    )
    malformed_rules = [("block", None, "/"), ("block", "", ""), ("block", "B", None)]
    expected = [("a://b/", "b", "/", "b", "block"), (None, "", "", None, "allow")]
    assert_rows(run_url_filter(spark, ["a://b/", None], malformed_rules), expected)
    with pytest.raises(ValueError, match="'maybe'"):
        run_url_filter(spark, [], [("maybe", "b", "/")])


def test_url_verdicts_job_matches_reference_sql(spark, sample_dir):
    verdicts_df = jobs.url_verdicts(spark, sample_dir)
    assert_matches_corpus_sql(verdicts_df, jobs_sql.URL_VERDICTS_SQL, sample_dir)
