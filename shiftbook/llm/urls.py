"""URL allowlists and blocklists, matched by hash to support lists of any size."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.tables import materialize_for_join
from shiftbook.operators.joins import hint_sort_merge
from shiftbook.schemas import STRING, columns
from shiftbook.sources.metadata import collect_bounded
from shiftbook.sources.scratch import materialize

RULES_SCHEMA = columns(verdict=STRING, host=STRING, path=STRING)

_VERDICTS = {"allow", "block"}
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, the best matching `rule`, and the `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased; the path
    continues to `?` or `#`. Both are empty if the URL is null or has no `://`. A rule (`verdict`,
    `host`, `path`) matches its host and all subdomains if its path is a prefix of the URL's. The
    longest rule takes precedence; ties prefer a block, then the longer host. If no rule matches,
    `rule` is null and the verdict is `default`.

    Rules without a host are ignored, and a null path is treated as empty. Rules are deduplicated
    but pages are not. Existing columns with the same name as an added column are replaced.

    Each location is expanded into all combinations of host suffix and path prefix. These are
    prefiltered against the rules by 32-bit hash prefix, and only matches are joined on full digest.
    """
    rules = materialize(_hash_rules(rules), "url-rules")
    rule_shapes = collect_bounded(
        rules.select("verdict", "labels", "path_length").distinct()
    )
    if (
        invalid_verdicts := {default, *(shape.verdict for shape in rule_shapes)}
        - _VERDICTS
    ):
        raise ValueError(f"a verdict is allow or block, not {invalid_verdicts.pop()!r}")

    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed_pages = pages.drop("rule", "verdict").withColumns(
        {"host": _ascii_lower(host), "path": path}
    )
    expressions = _build_lookup_expressions(
        parsed_pages.select("host", "path").distinct(),
        label_counts={shape.labels for shape in rule_shapes},
        path_lengths={shape.path_length for shape in rule_shapes},
    )
    prefixes = materialize_for_join(rules.select("prefix").distinct(), "url-prefixes")
    precedence = F.struct(F.length("rule"), "verdict", "labels", "rule")
    best_matches = (
        expressions.join(prefixes, "prefix", "left_semi")
        .join(hint_sort_merge(rules), "digest")
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )
    joined_pages = parsed_pages.join(
        hint_sort_merge(materialize(best_matches, "url-verdicts")),
        ["host", "path"],
        "left",
    )
    verdict = F.coalesce("verdict", F.lit(default)).alias("verdict")
    return joined_pages.select(parsed_pages["*"], "rule", verdict)


def _hash_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    hashed_rules = rules.filter(F.length("host") > 0).select(
        "verdict",
        F.concat(host, path).alias("rule"),
        _count_host_labels(host).alias("labels"),
        F.length(path).alias("path_length"),
        _digest(host, path).alias("digest"),
    )
    return _with_prefix(hashed_rules.distinct())


def _build_lookup_expressions(
    locations: DataFrame, label_counts: set[int], path_lengths: set[int]
) -> DataFrame:
    """Compute `digest` and `prefix` for each (host suffix, path prefix) at the lengths rules use."""

    def explode_sizes(sizes: set[int], max_size: Column) -> Column:
        sizes_array = F.lit(sorted(sizes)).cast("array<int>")
        return F.explode(F.filter(sizes_array, lambda size: size <= max_size))

    expanded = locations.withColumn(
        "labels", explode_sizes(label_counts, _count_host_labels(F.col("host")))
    )
    expanded = expanded.withColumn(
        "path_length", explode_sizes(path_lengths, F.length("path"))
    )
    digest = _digest(
        F.expr("substring_index(host, '.', -labels)"), F.left("path", "path_length")
    )
    return _with_prefix(expanded.select("host", "path", digest.alias("digest")))


def _digest(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat_ws("#", host, path), 256))


def _with_prefix(df: DataFrame) -> DataFrame:
    prefix_hex = F.hex(F.substring("digest", 1, 4))
    return df.withColumn("prefix", F.conv(prefix_hex, 16, 10).cast("long"))


def _count_host_labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
