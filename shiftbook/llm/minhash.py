"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each document has m left and m right half keys, and each (left, right) pair is the key of one of
m * m hash tables. So 144 tables of 4 minhashes need only 48 minhashes instead of 576. Buckets are
never collected into a single task or truncated. Skew is handled as follows:

- Identical shingle sets are deduplicated first, and half keys unique to one set are dropped.
- Documents in oversized buckets are re-bucketed by their rarest shingles. This prefix filtering
  loses no pairs (Xiao et al., 2008) and separates documents that only share boilerplate.
- Bucket members are compared with the most central member, which resolves a duplicate cluster in
  linear time. Only members still outside the largest component are then compared with the rest.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.llm.shingles import (
    symmetric_difference_lower_bound,
    build_shingle_sets,
    compute_minhash_sketches,
)
from shiftbook.llm.tables import (
    drop_documents,
    materialize_for_join,
    small_batches,
    label_components_by_min_node,
    materialize_narrow,
    select_texts,
)
from shiftbook.operators.joins import hint_sort_merge
from shiftbook.sources.scratch import materialize, materialized_for_now


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-5,
    hashes_per_half: int = 2,
    crowd: int = 32,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    `component_id` is the smallest id in the connected component, and `kept` flags that document.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words is a single shingle. Documents are linked if the Jaccard similarity of their full shingle
    sets is at least `threshold`. A pair exactly at the threshold is missed with probability at most
    `false_negative_rate`, and more similar pairs far less often. `crowd` is the bucket size above
    which documents are re-bucketed; it only affects performance.

    Rows with a null or blank text or a null id are never linked and are always kept. A null id gets
    a null `component_id`. Rows with the same id are versions of one document and share its links.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    similarity = Fraction(threshold).limit_denominator(10_000)
    per_side = halves_per_side(threshold, hashes_per_half, false_negative_rate)
    texts = select_texts(docs)
    sketches = compute_minhash_sketches(
        texts, shingle_words, 2 * per_side, hashes_per_half
    )
    with small_batches(docs.sparkSession):
        sketches = materialize(sketches, "sketches")
    is_linkable = (F.col("size") > 0) & F.col("doc_id").isNotNull()
    distinct_sketches = materialize_narrow(
        sketches.filter(is_linkable)
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("node"), F.first("halves").alias("halves")),
        "distinct-sets",
    )

    buckets = materialize_narrow(
        _build_lsh_buckets(distinct_sketches, per_side), "buckets"
    )
    candidate_ids = materialize_for_join(
        buckets.selectExpr("node AS doc_id").distinct(), "colliding"
    )
    sets = build_shingle_sets(
        texts.join(candidate_ids, "doc_id", "left_semi").distinct(), shingle_words
    )
    temp_sets = materialized_for_now(sets.withColumnRenamed("doc_id", "node"), "sets")
    with small_batches(docs.sparkSession), temp_sets as sets:
        components = _link_buckets(
            _split_oversized_buckets(buckets, sets, crowd, similarity), sets, similarity
        )

    digest_components = distinct_sketches.join(
        hint_sort_merge(components), "node", "left"
    ).select("digest", F.coalesce("component", "node").alias("component"))
    component = F.when(is_linkable, F.col("component")).otherwise(F.col("doc_id"))
    return sketches.join(
        hint_sort_merge(materialize_narrow(digest_components, "classes")),
        "digest",
        "left",
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def keep_representatives(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the rows of `docs` kept by `find_near_duplicates`, taking the longest text per id."""
    by_id = clusters.dropna(subset="doc_id").groupBy("doc_id")
    id_status = by_id.agg(F.count("*").alias("rows"), F.bool_or("kept").alias("kept"))
    duplicate_ids = materialize_narrow(
        id_status.filter("rows > 1 OR NOT kept"), "verdicts"
    )
    unique_docs = drop_documents(docs, duplicate_ids)
    repeated_ids = duplicate_ids.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    versions = docs.join(
        materialize_for_join(repeated_ids, "repeated"), "doc_id", "left_semi"
    )
    longest_row = F.max_by(
        F.struct(docs["*"]), F.struct(F.length("text"), "text")
    ).alias("row")
    return unique_docs.union(
        versions.groupBy("doc_id").agg(longest_row).select("row.*")
    )


def find_labelled_duplicates(
    texts: DataFrame,
    labels: DataFrame,
    n_bands: int,
    shingle_words: int = 5,
    threshold: float = 0.8,
    crowd: int = 32,
) -> DataFrame:
    """Return the `doc_id`s in `labels` that are near duplicates of a lower id with the same `label`.

    Texts that match in any of `n_bands` bands of two minhashes are candidates, and are duplicates if
    the Jaccard similarity of their full shingle sets is at least `threshold`. At least one of each
    such pair is returned, but a text that is only similar to returned texts may be omitted. Blank
    texts are duplicates of each other, and rows with the same id are treated as one document.
    """
    similarity = Fraction(threshold).limit_denominator(10_000)
    node_labels = labels.selectExpr("doc_id AS node", "label")

    def add_label_to_key(buckets: DataFrame) -> DataFrame:
        return buckets.join(node_labels, "node").withColumn(
            "key", F.xxhash64("key", "label")
        )

    sketches = compute_minhash_sketches(
        texts.join(labels, "doc_id", "left_semi"), shingle_words, n_bands, 2
    )
    band_keys = sketches.selectExpr("doc_id AS node", "size", "explode(halves) AS key")
    band_keys = materialize_narrow(add_label_to_key(band_keys), "buckets")
    bucket_stats = band_keys.groupBy("key").agg(
        F.min("node").alias("a"), F.count("*").alias("members")
    )
    buckets = band_keys.join(
        materialize_for_join(bucket_stats.filter("members > 1"), "firsts"), "key"
    )
    candidate_ids = materialize_for_join(
        buckets.selectExpr("node AS doc_id").distinct(), "colliding"
    )
    sets = build_shingle_sets(
        texts.join(candidate_ids, "doc_id", "left_semi").distinct(), shingle_words
    )
    with materialized_for_now(sets.withColumnRenamed("doc_id", "node"), "sets") as sets:
        # Find duplicates of each bucket's lowest id in linear time, then compare the rest pairwise.
        other_members = buckets.filter("a < node")
        edges = _confirm(
            other_members.selectExpr("a", "node AS b").distinct(), sets, similarity
        )
        unmatched = other_members.join(
            hint_sort_merge(edges.selectExpr("b AS node")), "node", "left_anti"
        )
        unmatched = add_label_to_key(
            _split_oversized_buckets(unmatched, sets, crowd, similarity)
        )
        unmatched = unmatched.withColumn("component", F.col("node"))
        extra_edges = _confirm(
            _generate_candidate_pairs(unmatched, unmatched, similarity),
            sets,
            similarity,
        )
    return edges.unionByName(extra_edges).selectExpr("b AS doc_id").distinct()


def halves_per_side(
    threshold: float, hashes_per_half: int, false_negative_rate: float
) -> int:
    """Return the number of half keys per side needed to meet `false_negative_rate` at `threshold`."""
    mismatch_prob = 1 - threshold**hashes_per_half
    return (
        math.ceil(math.log(false_negative_rate / 2, mismatch_prob))
        if mismatch_prob
        else 1
    )


def _build_lsh_buckets(distinct_sketches: DataFrame, per_side: int) -> DataFrame:
    """Return one row per `node` and LSH bucket, excluding single-member buckets."""
    halves = distinct_sketches.select(
        "node", "size", F.posexplode("halves").alias("place", "half")
    )
    shared_halves = halves.groupBy("half").count().filter("count > 1").select("half")
    is_left = F.col("place") < per_side
    halves_by_node = materialize_narrow(
        halves.join(materialize_for_join(shared_halves, "halves"), "half", "left_semi")
        .groupBy("node", "size")
        .agg(
            F.collect_set(F.when(is_left, F.col("half"))).alias("lefts"),
            F.collect_set(F.when(~is_left, F.col("half"))).alias("rights"),
        ),
        "collections",
    )
    bucket_keys = (
        halves_by_node.withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
        .select(F.xxhash64("left", "right").alias("key"), "node", "size")
    )
    bucket_sizes = (
        bucket_keys.groupBy("key")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    return bucket_keys.join(materialize_for_join(bucket_sizes, "bucket-sizes"), "key")


def _split_oversized_buckets(
    buckets: DataFrame, sets: DataFrame, crowd: int, similarity: Fraction
) -> DataFrame:
    """Keep buckets with at most `crowd` members and re-bucket the rest using prefix filtering."""
    nodes_to_rebucket = materialize_for_join(
        buckets.filter(F.col("members") > crowd).select("node").distinct(), "crowd"
    )
    prefix_buckets = _build_prefix_filter_buckets(
        sets.join(nodes_to_rebucket, "node", "left_semi"), similarity
    )
    small_buckets = buckets.filter(F.col("members") <= crowd).withColumn(
        "reach", F.col("size")
    )
    return materialize_narrow(
        prefix_buckets.unionByName(small_buckets.select(prefix_buckets.columns)),
        "buckets",
    )


def _build_prefix_filter_buckets(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Bucket each set by every shingle that could be the rarest one it shares with a similar set.

    `reach` counts the set's shared shingles from the most frequent through the key. It is an upper
    bound on the overlap when the key is the rarest shingle in the intersection.
    """
    shingles = sets.select("node", "digest", "size", F.explode("shingles").alias("key"))
    shared_shingles = shingles.groupBy("key").count().filter("count > 1")
    frequency_window = Window.partitionBy("node", "digest").orderBy(
        F.desc("count"), "key"
    )
    return (
        shingles.join(materialize_for_join(shared_shingles, "shingle-counts"), "key")
        .withColumn("reach", F.row_number().over(frequency_window).cast("long"))
        .filter(
            F.col("reach") * similarity.denominator
            >= F.col("size") * similarity.numerator
        )
        .select("key", "node", "size", "reach")
    )


def _link_buckets(
    buckets: DataFrame, sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return each linked `node`'s `component`, equivalent to comparing all pairs in every bucket."""
    singletons = buckets.withColumn("component", F.col("node"))
    rarity = (1 - F.col("reach") / F.col("size")).alias("rarity")
    central_member = F.min(
        F.struct(rarity, "node", "size", "reach", "component")
    ).alias("centre")
    centres = singletons.groupBy("key").agg(central_member).select("key", "centre.*")
    edges = _confirm(
        _generate_candidate_pairs(centres, singletons, similarity), sets, similarity
    )
    components = label_components_by_min_node(edges)

    members = materialize_narrow(
        buckets.join(hint_sort_merge(components), "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        ),
        "bucket-members",
    )
    largest_components = (
        members.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
    )
    unresolved_buckets = members.join(
        materialize_for_join(largest_components, "unsettled"), "key"
    )
    minority_members = unresolved_buckets.filter("component != largest")
    extra_edges = _confirm(
        _generate_candidate_pairs(minority_members, members, similarity),
        sets,
        similarity,
    )
    return (
        components
        if extra_edges.isEmpty()
        else label_components_by_min_node(edges.unionByName(extra_edges))
    )


def _generate_candidate_pairs(
    anchors: DataFrame, members: DataFrame, similarity: Fraction
) -> DataFrame:
    """Pair each anchor with potentially similar members of other components in its bucket.

    In a similar pair, the smaller set's `reach` meets the threshold even against a set of its own
    size. The join key excludes pairs where neither side does, such as pages sharing a template.
    """
    has_min_overlap = _meets_jaccard_threshold(
        F.col("reach"), 2 * F.col("size"), similarity
    )
    compatible_flags = F.explode(
        F.when(has_min_overlap, F.lit([True, False])).otherwise(F.lit([True]))
    )
    anchors = hint_sort_merge(
        materialize_narrow(anchors.withColumn("far", has_min_overlap), "chosen")
    )
    a, b = F.col("a.node"), F.col("b.node")
    join_condition = (
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.meets") == F.col("b.far"))
        & (F.col("a.component") != F.col("b.component"))
        & _meets_jaccard_threshold(
            F.least("a.reach", "b.reach"), F.col("a.size") + F.col("b.size"), similarity
        )
    )
    pairs = (
        members.withColumn("meets", compatible_flags)
        .alias("a")
        .join(anchors.alias("b"), join_condition)
    )
    return pairs.select(
        F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
    ).distinct()


def _confirm(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Filter pairs by exact Jaccard similarity, after pruning most non-matches with parity bitmaps."""
    total_size = F.col("size_a") + F.col("size_b")
    max_overlap = (
        total_size
        - symmetric_difference_lower_bound(F.col("parity_a"), F.col("parity_b"))
    ) / 2
    candidates = _join_pair_sets(pairs, sets, "parity").filter(
        _meets_jaccard_threshold(max_overlap, total_size, similarity)
    )
    candidates = materialize_narrow(candidates.select("a", "b"), "plausible")
    if candidates.isEmpty():
        return candidates
    candidate_nodes = candidates.select(
        F.explode(F.array("a", "b")).alias("node")
    ).distinct()
    candidate_sets = sets.join(
        materialize_for_join(candidate_nodes, "ends"), "node", "left_semi"
    )
    overlap = F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long")
    edges = _join_pair_sets(candidates, candidate_sets, "shingles").filter(
        _meets_jaccard_threshold(overlap, total_size, similarity)
    )
    return materialize_narrow(edges.select("a", "b"), "links")


def _join_pair_sets(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    for side in "ab":
        side_sets = sets.selectExpr(
            f"node AS {side}", f"size AS size_{side}", f"{column} {column}_{side}"
        )
        pairs = pairs.join(hint_sort_merge(side_sets), side)
    return pairs


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, similarity: Fraction
) -> Column:
    """Test overlap / (total_size - overlap) >= similarity, cross-multiplying to avoid rounding."""
    return (
        overlap * (similarity.numerator + similarity.denominator)
        >= total_size * similarity.numerator
    )
