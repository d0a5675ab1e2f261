"""Estimate each document's domain probabilities with naive Bayes on hashed word features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.arrays import matrix_to_lists, offsets_to_row_indices, row_sums
from shiftbook.llm.tables import sample_labels, small_batches, select_texts
from shiftbook.llm.words import NON_BLANK, Words, rebatch_by_text_size
from shiftbook.sources.metadata import collect_bounded

MAX_DOMAINS = 256

# Interpolation weight for smoothing each domain's word distribution with the pooled distribution.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainModel:
    domains: list[str]
    log_priors: np.ndarray
    log_ratios: (
        np.ndarray
    )  # per domain and word hash, relative to the pooled distribution


def fit_domains(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000, bits: int = 16
) -> DomainModel:
    """Fit the model on at most `max_examples` labelled documents, hashing words to `bits` bits.

    `labels` maps each `doc_id` to a domain in its `label` column. Null ids and labels are ignored,
    and conflicting labels resolve to the last in sort order. With no examples, the model has no
    domains. More than `MAX_DOMAINS` domains raises an error.
    """
    sampled_df = sample_labels(
        labels.selectExpr("doc_id", "string(label) AS label"), docs, max_examples
    )
    label_counts = dict(
        sorted(collect_bounded(sampled_df.groupBy("label").count(), MAX_DOMAINS))
    )
    domains = pa.array(list(label_counts), pa.string())

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(domains) << bits, np.int64)
        for batch in rebatch_by_text_size(batches):
            buckets, offsets = _hash_words(batch["text"], 1 << bits)
            domain_indices = (
                pc.index_in(batch["label"], domains).to_numpy().astype(np.int64)
            )
            np.add.at(
                counts,
                domain_indices[offsets_to_row_indices(offsets)] << bits | buckets,
                1,
            )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = (
        select_texts(docs)
        .join(sampled_df, "doc_id")
        .mapInArrow(count_words, "cell long, n long")
    )
    with small_batches(docs.sparkSession):
        total_counts = (
            partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        )
    counts = np.zeros((len(domains), 1 << bits))
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["n"].to_numpy()
    expected = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / max(counts.sum(), 1)
    ratios = np.divide(counts, expected, out=np.ones_like(counts), where=expected > 0)
    log_ratios = np.log((1 - _SMOOTHING) * ratios + _SMOOTHING)
    return DomainModel(
        list(label_counts), np.log(list(label_counts.values())), log_ratios
    )


def predict_domains(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return `doc_id`, `n_tokens` (whitespace-delimited) and the domain `posterior` for each row.

    Words are not independent, so the log-likelihood of n words is divided by sqrt(n) to avoid
    overconfident predictions on short or mixed texts. Null or blank texts get the priors.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            buckets, offsets = _hash_words(batch["text"], model.log_ratios.shape[1])
            logits = np.tile(model.log_priors, (len(batch), 1))
            damping = np.sqrt(np.maximum(np.diff(offsets), 1))
            for domain_index, log_ratios in enumerate(model.log_ratios):
                logits[:, domain_index] += (
                    row_sums(log_ratios[buckets], offsets) / damping
                )
            posterior = np.exp(
                logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
            )
            columns = [batch["doc_id"], np.diff(offsets), matrix_to_lists(posterior)]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "posterior"])

    return select_texts(docs).mapInArrow(
        predict, "doc_id long, n_tokens long, posterior array<double>"
    )


def _hash_words(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, NON_BLANK)
    return words.hashes().view(np.int64) & n_buckets - 1, words.bounds
