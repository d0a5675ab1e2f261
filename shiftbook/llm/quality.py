"""Text quality classifier using logistic regression on hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al., 2013). Examples are split into shards that
train in parallel, and the shard states are averaged after each epoch (McDonald et al., 2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.arrays import row_value_counts, offsets_to_row_indices, row_sums
from shiftbook.llm.calibration import sigmoid
from shiftbook.llm.tables import sample_labels, small_batches, select_texts
from shiftbook.llm.words import (
    WORDS_AND_SYMBOLS,
    Words,
    ngram_hashes,
    rebatch_by_text_size,
)

_REPEATED_WORD_HASH = 1


@dataclass(frozen=True)
class FeatureHasher:
    """Hash n-grams of up to `longest` words to `bits`-bit feature indices and append a bias term.

    Case is preserved, and line breaks and runs of symbols count as words. A word that repeats the
    previous one is replaced by a sentinel, so repetition has the same features for any word.
    """

    longest: int = 2
    bits: int = 18

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the texts' L2-normalised log counts as CSR arrays (indices, values, offsets)."""
        words = Words(texts, WORDS_AND_SYMBOLS, keep_case=True)
        hashes = words.hashes()
        hashes[1:][
            (np.diff(hashes) == 0)
            & (np.diff(offsets_to_row_indices(words.bounds)) == 0)
        ] = _REPEATED_WORD_HASH
        ngrams = [
            ngram_hashes(hashes, words.bounds, n) for n in range(1, self.longest + 1)
        ]
        indices, counts, offsets = row_value_counts(
            np.concatenate([offsets_to_row_indices(offsets) for _, offsets in ngrams]),
            np.concatenate([values >> 64 - self.bits for values, _ in ngrams]).view(
                np.int64
            ),
            len(texts),
        )
        values = 1 + np.log(counts, dtype=np.float32)
        values /= np.repeat(np.sqrt(row_sums(values**2, offsets)), np.diff(offsets))
        return (
            np.insert(indices, offsets[1:], 1 << self.bits),
            np.insert(values, offsets[1:], 1),
            offsets + np.arange(len(offsets)),
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with L1 and L2 regularisation.

    The per-feature learning rate is alpha / (beta + sqrt(sum of squared gradients)). The state has
    two rows: each feature's adjusted gradient sum and its sum of squared gradients.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.001

    def weights(self, state: np.ndarray) -> np.ndarray:
        grad_sums, grad_sq_sums = state
        denominator = (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        return (np.clip(grad_sums, -self.l1, self.l1) - grad_sums) / denominator

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: bool
    ) -> None:
        """Update `state` in place with one training example."""
        grad_sums, grad_sq_sums = active_state = state[:, indices]
        weights = self.weights(active_state)
        gradient = (sigmoid((weights * values).sum()) - label) * values
        new_grad_sq_sums = grad_sq_sums + gradient**2
        sigma = (np.sqrt(new_grad_sq_sums) - np.sqrt(grad_sq_sums)) / self.alpha
        state[:, indices] = grad_sums + gradient - sigma * weights, new_grad_sq_sums


@dataclass(frozen=True)
class QualityModel:
    features: FeatureHasher
    weights: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    features: FeatureHasher = FeatureHasher(),
    rule: Ftrl = Ftrl(),
    max_examples: int = 20_000,
    epochs: int = 4,
    n_shards: int = 8,
) -> QualityModel:
    """Train on at most `max_examples` documents whose `doc_id` has a `label` (1 = good, 0 = bad).

    Null ids and labels are ignored, conflicting labels resolve to the maximum, and null texts are
    treated as empty. With no examples, all weights are 0. The model is independent of partitioning.
    """
    id_hash = F.xxhash64("doc_id")
    examples = (
        select_texts(docs)
        .join(sample_labels(labels, docs, max_examples), "doc_id")
        .select("text", id_hash.alias("draw"), F.expr("double(label) > 0 AS label"))
        .withColumn("shard", F.pmod("draw", F.lit(n_shards)))
        .repartition(n_shards, "shard")
        .distinct()
        .sortWithinPartitions("shard", "draw", "text")
    )
    state = np.zeros((2, (1 << features.bits) + 1))
    for _ in range(epochs):
        train_epoch = partial(_train_shards, features=features, rule=rule, start=state)
        with small_batches(docs.sparkSession):
            deltas = examples.mapInArrow(
                train_epoch, "shard long, change binary"
            ).collect()
        for _, delta in sorted(deltas):
            state = state + np.frombuffer(delta, np.float32).reshape(2, -1) / len(
                deltas
            )
    return QualityModel(features, rule.weights(state))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the predicted probability that its text is good.

    Every row is scored regardless of its id. Null and blank texts use only the bias term.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            indices, values, offsets = model.features.of(batch["text"])
            logits = row_sums(model.weights[indices] * values, offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": sigmoid(logits)})

    return select_texts(docs).mapInArrow(score_batches, "doc_id long, score double")


def _train_shards(
    batches: Iterator[pa.RecordBatch],
    features: FeatureHasher,
    rule: Ftrl,
    start: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    def iter_examples() -> Iterator[tuple]:
        for batch in rebatch_by_text_size(batches):
            indices, values, offsets = features.of(batch["text"])
            rows = zip(
                batch["shard"].to_pylist(),
                batch["label"].to_pylist(),
                pairwise(offsets),
            )
            for shard, label, (row_start, row_end) in rows:
                yield shard, indices[row_start:row_end], values[
                    row_start:row_end
                ], label

    for shard, shard_examples in groupby(iter_examples(), itemgetter(0)):
        state = start.copy()
        for _, *example in shard_examples:
            rule.learn(state, *example)
        delta = (state - start).astype(np.float32).tobytes()
        yield pa.record_batch({"shard": [shard], "change": [delta]})
