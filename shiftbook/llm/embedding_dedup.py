"""Find near-duplicate embeddings by comparing vectors within spherical k-means cells.

Identical vectors are deduplicated first. Each distinct vector is assigned to several nearest cells,
so neighbours across a cell boundary are still compared, and a pair is counted only in its first
shared cell. Large cells are split into blocks, and each block pair (a *tile*) is a task of bounded
size. Tasks return link counts and a spanning forest, never the pairs themselves.

A centroid's *core* is the set of vectors within half the threshold angle of it. By the triangle
inequality these are all linked, so a dense cluster of any size is counted without comparing pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shiftbook.llm.arrays import from_lists, matrix_to_lists
from shiftbook.llm.cells import fit_centroids, nearest_cells, normalize_embeddings
from shiftbook.llm.tables import (
    sample_by_hash,
    materialize_for_join,
    label_components_by_min_node,
    materialize_narrow,
)
from shiftbook.operators.joins import hint_sort_merge
from shiftbook.sources.scratch import materialize, materialize_with_count

_NO_CORE = -1
# Centroids are stored in single precision, so their norm is only approximately 1.
_CENTROID_TOLERANCE = 1e-6
_MAX_PAIRS_PER_BATCH = 1 << 20
_MATCHES_SCHEMA = (
    "digest struct<low: long, high: long>, node long, links long, leader long"
)


def find_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    probes: int = 4,
    max_cells: int = 8192,
    sample_per_cell: int = 32,
    iterations: int = 5,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each row's `vec_id`, `n_links`, `component_id` (smallest connected id) and `kept` flag.

    Two `embedding`s are linked if they share one of their `probes` nearest cells and their cosine
    similarity, in double precision, is at least `threshold`. Increase `probes` for lower
    thresholds. For n distinct vectors there are 2 * sqrt(n) cells, capped at `max_cells`. Centroids
    are fitted on `sample_per_cell` vectors per cell, then all vectors are assigned and compared.

    A vector that is null, empty or zero, or has a null or non-finite element or a null id, has no
    links and is kept. Vectors of different dimensions are never linked. Duplicate rows are linked
    to each other, and rows with the same id share a connected component.
    """
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    is_valid = (
        is_finite & F.exists(embedding, lambda x: x != 0) & F.col("vec_id").isNotNull()
    )
    hashes = [
        F.xxhash64(F.lit(name), embedding).alias(name) for name in ("low", "high")
    ]
    hashed_df = vectors.select(
        F.col("vec_id").cast("long"),
        embedding,
        F.when(is_valid, F.struct(*hashes)).alias("digest"),
    )
    distinct_df, n_distinct = materialize_with_count(
        hashed_df.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        ),
        "distinct-vectors",
        F.lit(True),
    )
    components_df = distinct_df.selectExpr(
        "digest", "copies - 1 AS n_links", "node AS component"
    )
    if n_distinct > 1:
        n_cells = min(max_cells, n_distinct, math.ceil(2 * math.sqrt(n_distinct)))
        keyed_df = distinct_df.selectExpr("digest.low AS draw", "embedding")
        sampled_df = sample_by_hash(
            keyed_df, n_distinct, F.col("draw"), n_cells * sample_per_cell
        )
        centres = fit_centroids(
            materialize_narrow(sampled_df, "sample"), n_cells, iterations, threshold
        )
        assigned_df = materialize(
            _assign_cells(distinct_df, centres, probes, threshold), "cells"
        )
        tile_matches_df = _group_into_tiles(assigned_df, block_rows).applyInArrow(
            lambda tile: _compare_tile(tile, threshold), _MATCHES_SCHEMA
        )
        matches_df = materialize_narrow(
            tile_matches_df.unionByName(_link_within_cores(assigned_df)), "found"
        )
        edges_df = matches_df.selectExpr("node AS a", "leader AS b")
        link_counts_df = matches_df.groupBy("digest").agg(F.sum("links").alias("links"))
        components_df = materialize_narrow(
            distinct_df.join(hint_sort_merge(link_counts_df), "digest", "left")
            .join(
                hint_sort_merge(label_components_by_min_node(edges_df)), "node", "left"
            )
            .selectExpr(
                "digest",
                "copies - 1 + coalesce(links, 0) AS n_links",
                "coalesce(component, node) AS component",
            ),
            "classes",
        )
    component = F.coalesce("component", "vec_id")
    return hashed_df.join(hint_sort_merge(components_df), "digest", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _assign_cells(
    distinct_df: DataFrame, centres: np.ndarray, probes: int, threshold: float
) -> DataFrame:
    """Add each vector's nearest `cells` and the `core` it belongs to, or `_NO_CORE`."""
    core_threshold = math.sqrt((1 + threshold) / 2) + _CENTROID_TOLERANCE

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = normalize_embeddings(batch["embedding"], centres.shape[1])
            cells = nearest_cells(vectors, centres, probes)
            in_core = (vectors * centres[cells[:, -1]]).sum(axis=1) >= core_threshold
            in_core &= batch["embedding"].value_lengths().to_numpy() == centres.shape[1]
            cores = pa.array(np.where(in_core, cells[:, -1], _NO_CORE))
            yield batch.append_column("cells", matrix_to_lists(cells)).append_column(
                "core", cores
            )

    return distinct_df.mapInArrow(
        assign, f"{distinct_df.schema.toDDL()}, cells array<int>, core int"
    )


def _link_within_cores(assigned_df: DataFrame) -> DataFrame:
    members_df = assigned_df.filter(F.col("core") != _NO_CORE)
    core_totals_df = members_df.groupBy("core").agg(
        F.sum("copies").alias("n"), F.min("node").alias("leader")
    )
    linked_df = members_df.join(
        materialize_for_join(core_totals_df, "cores"), "core"
    ).filter("n > copies")
    return linked_df.selectExpr("digest", "node", "n - copies AS links", "leader")


def _group_into_tiles(assigned_df: DataFrame, block_rows: int) -> GroupedData:
    """Group rows by block pair within each cell, including each block paired with itself.

    A core larger than one block gets dedicated trailing blocks, which aren't paired with each other.
    """
    cell_key = ["cell", "width"]
    members_df = assigned_df.withColumns(
        {"cell": F.explode("cells"), "width": F.size("embedding")}
    )
    count_if_large = F.when(
        (F.col("core") != _NO_CORE) & (F.col("count") > block_rows), F.col("count")
    )
    large_core_size = F.coalesce(F.max(count_if_large), F.lit(0))
    block_counts_df = (
        members_df.groupBy(*cell_key, "core")
        .count()
        .groupBy(cell_key)
        .agg(
            F.max_by("core", count_if_large).alias("large_core"),
            F.ceil(large_core_size / block_rows).alias("tight"),
            F.ceil((F.sum("count") - large_core_size) / block_rows).alias("loose"),
        )
        .filter("loose > 0")
    )
    in_large_core = F.col("core") == F.col("large_core")
    n_regular_blocks = F.col("loose")
    core_block = F.when(
        in_large_core, n_regular_blocks + F.pmod("digest.high", "tight")
    )
    n_paired_blocks = F.when(in_large_core, n_regular_blocks).otherwise(
        n_regular_blocks + F.col("tight")
    )
    return (
        members_df.join(materialize_for_join(block_counts_df, "cell-shapes"), cell_key)
        .withColumn(
            "block", core_block.otherwise(F.pmod("digest.high", n_regular_blocks))
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .select(*members_df.columns, "block", "other")
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .groupBy(*cell_key, "low", "high")
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked row with its tile-local link count (`links`) and component root (`leader`)."""
    cell, dim, low, high = (
        tile[name][0].as_py() for name in ("cell", "width", "low", "high")
    )
    vectors = normalize_embeddings(tile["embedding"], dim)
    copies = tile["copies"].to_numpy()
    cells = from_lists(tile["cells"])[0].reshape(len(tile), -1)
    cores = tile["core"].to_numpy()
    left_indices, right_indices = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    right_matrix = vectors[right_indices].T
    batch_size = max(1, _MAX_PAIRS_PER_BATCH // len(tile))
    for start in range(0, len(left_indices), batch_size):
        a, b = np.nonzero(
            vectors[left_indices[start : start + batch_size]] @ right_matrix
            >= threshold
        )
        a, b = left_indices[start + a], right_indices[b]
        pair_mask = ((a < b) | (low != high)) & (
            (cores[a] != cores[b]) | (cores[a] == _NO_CORE)
        )
        for left_cell in cells[a].T:
            pair_mask &= (left_cell >= cell) | (cells[b] != left_cell[:, None]).all(
                axis=1
            )
        a, b = a[pair_mask], b[pair_mask]
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        roots = _union_components(roots, a, b)
    matches = tile.select(["digest", "node"]).append_column("links", [link_counts])
    return matches.append_column("leader", tile["node"].take(roots)).filter(
        link_counts > 0
    )


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
