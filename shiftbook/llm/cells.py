"""Spherical k-means: cluster vectors into cells by cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.arrays import from_lists, matrix_to_lists, offsets_to_row_indices

_MAX_PRODUCTS_PER_BATCH = 1 << 22


def normalize_embeddings(
    embeddings: pa.Array | pa.ChunkedArray, dim: int
) -> np.ndarray:
    """L2-normalize finite, non-zero vectors in float64, then truncate or zero-pad them to `dim`."""
    values, offsets = from_lists(embeddings)
    rows = offsets_to_row_indices(offsets)
    # Scale by the largest absolute component first to avoid overflow or underflow when squaring.
    values = (
        values.astype(np.float64)
        / np.maximum.reduceat(np.abs(values), offsets[:-1])[rows]
    )
    values /= np.sqrt(np.add.reduceat(values**2, offsets[:-1]))[rows]
    cols = np.arange(len(values)) - offsets[rows]
    matrix = np.zeros((len(offsets) - 1, dim))
    in_range = cols < dim
    matrix[rows[in_range], cols[in_range]] = values[in_range]
    return matrix


def nearest_cells(vectors: np.ndarray, centres: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` nearest centroids to each unit vector, the nearest last."""
    k = min(k, len(centres))
    batch_size = max(1, _MAX_PRODUCTS_PER_BATCH // len(centres))
    nearest = np.empty((len(vectors), k), np.int32)
    for start in range(0, len(vectors), batch_size):
        cosines = vectors[start : start + batch_size].astype(np.float32) @ centres.T
        nearest[start : start + batch_size] = np.argpartition(
            cosines, [-k, -1], axis=1
        )[:, -k:]
    return nearest


def fit_centroids(
    sample_df: DataFrame, n_cells: int, iterations: int, max_cosine: float
) -> np.ndarray:
    """Fit unit-length centroids to the `embedding` column of a materialized sample.

    Centroids are initialized from the rows with the smallest `draw`. In each iteration, every task
    sums its vectors by nearest centroid, and one total per cell is collected to the driver.
    A centroid with cosine similarity of at least `max_cosine` to one already kept is dropped;
    otherwise a large group of duplicates would attract many centroids and be split across cells.
    """
    seeds = sample_df.orderBy("draw").limit(n_cells).toArrow()["embedding"]
    dim = int(np.quantile(np.diff(from_lists(seeds)[1]), 0.5, method="lower"))
    centres = _deduplicate_centroids(
        normalize_embeddings(seeds, dim).astype(np.float32), max_cosine
    )
    for _ in range(iterations):
        sum_fn = partial(_sum_by_cell, centres=centres)
        partial_sums = sample_df.mapInArrow(
            sum_fn, "cell long, sum array<double>"
        ).groupBy("cell")
        zero = F.array_repeat(F.lit(0.0), dim)
        vector_sum = F.aggregate(
            F.collect_list("sum"), zero, lambda a, b: F.zip_with(a, b, _add)
        )
        totals = partial_sums.agg(vector_sum.alias("sum")).toArrow()
        sums = np.zeros(centres.shape)
        sums[totals["cell"].to_numpy()] = from_lists(totals["sum"])[0].reshape(-1, dim)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = _deduplicate_centroids(
            np.divide(sums, norms, out=centres, where=norms > 0), max_cosine
        )
    return centres


def _add(a: Column, b: Column) -> Column:
    return a + b


def _deduplicate_centroids(centres: np.ndarray, max_cosine: float) -> np.ndarray:
    keep_mask = np.ones(len(centres), bool)
    for i, centre in enumerate(centres):
        keep_mask[i] = not (keep_mask[:i] & (centres[:i] @ centre >= max_cosine)).any()
    return centres[keep_mask]


def _sum_by_cell(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(centres.shape)
    for batch in batches:
        vectors = normalize_embeddings(batch["embedding"], centres.shape[1])
        np.add.at(sums, nearest_cells(vectors, centres, 1)[:, 0], vectors)
    nonzero_cells = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {"cell": nonzero_cells, "sum": matrix_to_lists(sums[nonzero_cells])}
    )
