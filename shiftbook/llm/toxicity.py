"""Toxicity scoring with a k-nearest-neighbours classifier that returns the neighbours as evidence.

Abuse is often a few words in a long text, so neighbours over the full vocabulary only share its
topic. As is usual for kNN (Yang and Pedersen, 1997), the TF-IDF space is therefore reduced by
supervised feature selection. Within that space, cosine similarities and neighbours are exact.

A term is either a word or a stem, which pools inflected forms that are too rare to test
individually. An extra dimension holds the total word count. It distinguishes an isolated word in a
long text from the same word in a short one, and the examples determine whether that matters.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.arrays import (
    counts_to_offsets,
    row_value_counts,
    from_lists,
    offsets_to_row_indices,
    row_sums,
    to_lists,
)
from shiftbook.llm.blockmax import BlockMaxIndex
from shiftbook.llm.calibration import fit_sigmoid, sigmoid
from shiftbook.llm.minhash import find_labelled_duplicates
from shiftbook.llm.tables import (
    materialize_for_join,
    sample_labels,
    small_batches,
    materialize_narrow,
    select_texts,
)
from shiftbook.llm.words import (
    ALPHANUMERIC,
    Words,
    normalize_texts,
    rebatch_by_text_size,
)
from shiftbook.sources.scratch import materialize, materialize_with_count

_EVIDENCE_TYPE = pa.list_(
    pa.struct({"doc_id": pa.int64(), "label": pa.int32(), "cosine": pa.float64()})
)
_SCORES_SCHEMA = (
    "doc_id long, score double, terms array<string>, "
    "evidence array<struct<doc_id: long, label: int, cosine: double>>"
)

# Added to each distance so that an identical example gets a large but finite weight.
_NEIGHBOUR_THRESHOLD = 0.1
# Prior weight on the non-toxic class, so that a few distant neighbours can't flag a text as toxic.
_VOTE_SMOOTHING = 1.0
_DEDUP_LSH_BANDS = 8
# Stemming by truncation works for any language that inflects with suffixes.
_STEM_LENGTH = 5
# Maximum number of word forms that one example contributes to a stem's count.
_FORMS_PER_STEM = 3


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    labelled_docs: DataFrame | None = None,
    n_neighbours: int = 9,
    max_evidence: int = 3,
    max_examples: int = 100_000,
) -> DataFrame:
    """Return each row's `doc_id`, toxicity probability `score`, matched `terms`, and `evidence`.

    `labels` maps `doc_id`s of `labelled_docs` (default: `docs`) to a `label` of 1 (toxic) or 0. Up
    to `max_examples` are sampled to select the terms, whose number is not capped, and to build the
    index sent to the executors. Document frequencies are computed over all of `docs`. The nearest
    `n_neighbours` examples, plus ties, vote with a weight of cosine divided by distance. Votes are
    calibrated by leave-one-out on the examples. `evidence` lists the `max_evidence` nearest.

    Examples are deduplicated. One is dropped only if an earlier example with the same label has a
    verified Jaccard similarity of at least 0.8 with it, over all five-word shingles.

    A score depends only on the full text. Null and empty texts score like any text with no selected
    terms: at the toxic rate of such examples. With no examples, every score is 0. Every row is
    scored regardless of its id. Null labels are ignored, and conflicting labels resolve to toxic.
    """
    labelled_docs = docs if labelled_docs is None else labelled_docs
    sampled_labels = sample_labels(labels, labelled_docs, max_examples)
    with small_batches(docs.sparkSession):
        examples = _deduplicate_examples(select_texts(labelled_docs), sampled_labels)
        vocabulary = select_terms(examples)
        min_version = F.min(F.struct("label", "terms", "counts", "n_words")).alias(
            "version"
        )
        vectors = _count_terms(examples, vocabulary).groupBy("doc_id").agg(min_version)
        vectors = materialize_narrow(vectors.select("doc_id", "version.*"), "examples")
        term_counts = _count_terms(select_texts(docs), vocabulary)
        term_counts, n_docs = materialize_with_count(
            term_counts, "term-counts", F.lit(True)
        )

    frequencies = (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(len(vocabulary))
    doc_freqs[frequencies["term"].to_numpy()] = frequencies["count"].to_numpy()
    idf = 1 + np.log((1 + n_docs) / (1 + doc_freqs))

    classifier = _KnnClassifier(vectors.toArrow().sort_by("doc_id"), idf, n_neighbours)
    held_out_votes = vectors.mapInArrow(
        classifier.leave_one_out, "doc_id long, vote double"
    ).toArrow()
    slope, intercept = fit_sigmoid(
        held_out_votes.sort_by("doc_id")["vote"].to_numpy(), classifier.labels
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes, evidence = classifier.hear(
                batch, np.full(len(batch), -1), max_evidence
            )
            terms, bounds = from_lists(batch["terms"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": sigmoid(slope * votes + intercept),
                    "terms": to_lists(vocabulary.take(terms), bounds),
                    "evidence": pa.array(evidence, _EVIDENCE_TYPE),
                }
            )

    return term_counts.mapInArrow(score_batches, _SCORES_SCHEMA)


def select_terms(examples: DataFrame) -> pa.Array:
    """Return the sorted words and stems (such as `idiot-`) associated with toxic examples.

    A stem is tested only on forms not already selected as words, so `worthless` doesn't pull in
    `worthy`. Forms are bursty, so a stem also needs three examples and mostly toxic postings.
    """
    selected_words = _select_significant_terms(
        examples, lambda words: words, F.lit(True)
    )

    def stem_unselected_words(words: pa.Array) -> pa.Array:
        return pc.if_else(pc.is_in(words, selected_words), None, _stems(words))

    has_support = (F.col("texts") >= 3) & (2 * F.col("toxic") > F.col("n"))
    selected_stems = _select_significant_terms(
        examples, stem_unselected_words, has_support
    )
    return pa.concat_arrays([selected_words, selected_stems]).sort()


def _select_significant_terms(
    examples: DataFrame,
    words_to_terms: Callable[[pa.Array], pa.Array],
    is_eligible: Column,
) -> pa.Array:
    """Return the terms that are significantly overrepresented in toxic examples.

    A term's log-likelihood ratio must exceed the log of the number of terms tested, which keeps the
    expected false positives below one. The base rate uses postings to avoid bias from long texts.
    """

    def llr_component(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (F.col("n") * expected_rate))
        ).otherwise(0)

    term_stats = materialize(
        _aggregate_term_stats(examples, words_to_terms).filter("texts > 1"),
        "term-tallies",
    )
    n_postings, n_toxic, n_tested = term_stats.agg(
        F.sum("n"), F.sum("toxic"), F.count("*")
    ).first()
    if not n_toxic or n_toxic == n_postings:
        return pa.array([], pa.string())
    base_rate = n_toxic / n_postings
    llr = llr_component(F.col("toxic"), base_rate) + llr_component(
        F.col("n") - F.col("toxic"), 1 - base_rate
    )
    is_significant = (F.col("toxic") > F.col("n") * base_rate) & (
        llr > math.log(n_tested)
    )
    selected_terms = term_stats.filter(is_eligible & is_significant).select("term")
    return selected_terms.toArrow()["term"].combine_chunks()


def _aggregate_term_stats(
    examples: DataFrame, words_to_terms: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Compute each `term`'s document frequency (`texts`), total postings (`n`) and `toxic` postings."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, 4 << 20):
            words, word_indices, _, bounds = _distinct_words(batch["text"])
            dict_array = words_to_terms(words).dictionary_encode(null_encoding="encode")
            term_indices = dict_array.indices.to_numpy()[word_indices]
            terms, form_counts, bounds = row_value_counts(
                offsets_to_row_indices(bounds), term_indices, len(batch)
            )
            postings = np.minimum(form_counts, _FORMS_PER_STEM)
            toxic_postings = (
                postings * batch["label"].to_numpy()[offsets_to_row_indices(bounds)]
            )
            counts = [
                np.bincount(terms, weights).astype(np.int64)
                for weights in (None, postings, toxic_postings)
            ]
            yield pa.record_batch(
                [dict_array.dictionary.cast(pa.string()), *counts],
                ["term", *count_cols],
            )

    count_cols = ["texts", "n", "toxic"]
    partial_counts = examples.mapInArrow(
        aggregate_batches, "term string, texts long, n long, toxic long"
    ).dropna()
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _distinct_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words, each text's indices into them, their counts, and row offsets."""
    words = Words(normalize_texts(texts), ALPHANUMERIC)
    dict_array = words.strings().dictionary_encode()
    word_indices = dict_array.indices.to_numpy()
    return dict_array.dictionary, *row_value_counts(
        offsets_to_row_indices(words.bounds), word_indices, len(texts)
    )


def _stems(words: pa.Array) -> pa.Array:
    """Return each word's prefix plus a hyphen (which no word contains), or null if it is too short."""
    stems = pc.utf8_replace_slice(words, _STEM_LENGTH, np.iinfo(np.int32).max, "-")
    return pc.if_else(pc.less(pc.utf8_length(words), _STEM_LENGTH), None, stems)


def _deduplicate_examples(texts: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Join texts to labels, dropping verified near-duplicates of earlier texts with the same label.

    Otherwise every rare word in a heavily duplicated toxic text would look toxic.
    """
    labels = sampled_labels.selectExpr("doc_id", "int(double(label) > 0) AS label")
    deduped_labels = labels.join(
        find_labelled_duplicates(texts, labels, _DEDUP_LSH_BANDS), "doc_id", "left_anti"
    )
    return texts.join(materialize_for_join(deduped_labels, "examples"), "doc_id")


def _count_terms(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Replace `text` with its `terms` (as vocabulary indices), their `counts`, and `n_words`."""

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words, word_indices, word_counts, bounds = _distinct_words(batch["text"])
            lookups = [
                pc.index_in(terms, vocabulary) for terms in (words, _stems(words))
            ]
            term_indices = np.stack(
                [lookup.fill_null(-1).to_numpy()[word_indices] for lookup in lookups]
            )
            term_types, hits = np.nonzero(term_indices >= 0)
            occurrences = np.repeat(
                [offsets_to_row_indices(bounds)[hits], term_indices[term_types, hits]],
                word_counts[hits],
                axis=1,
            )
            terms, counts, term_bounds = row_value_counts(*occurrences, len(batch))
            yield (
                batch.drop_columns("text")
                .append_column("terms", to_lists(terms, term_bounds))
                .append_column("counts", to_lists(counts, term_bounds))
                .append_column("n_words", pa.array(row_sums(word_counts, bounds)))
            )

    new_columns_ddl = "terms array<long>, counts array<long>, n_words long"
    return texts.mapInArrow(
        vectorize_batches, f"{texts.drop('text').schema.toDDL()}, {new_columns_ddl}"
    )


class _KnnClassifier:
    """Weighted kNN classifier over the indexed examples. Takes texts as term counts."""

    def __init__(self, examples: pa.Table, idf: np.ndarray, n_neighbours: int):
        self.doc_ids = examples["doc_id"].to_numpy()
        self.labels = examples["label"].to_numpy()
        self._idf, self._neighbours = idf, n_neighbours
        self._index = BlockMaxIndex(*self._unit_vectors(examples))

    def hear(
        self, batch: pa.RecordBatch, excluded_indices: np.ndarray, max_evidence: int
    ) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return each row's toxic vote share and nearest examples, skipping its excluded example."""
        terms, weights, bounds = self._unit_vectors(batch)
        votes = np.zeros(len(batch))
        evidence = [[]] * len(batch)
        for row, (start, stop) in enumerate(pairwise(bounds.tolist())):
            if start == stop:
                continue
            query = terms[start:stop], weights[start:stop]
            neighbours, cosines = self._index.nearest(
                *query, self._neighbours, excluded_indices[row]
            )
            vote_weights = cosines / (
                np.sqrt(np.maximum(2 - 2 * cosines, 0)) + _NEIGHBOUR_THRESHOLD
            )
            votes[row] = (
                vote_weights
                @ self.labels[neighbours]
                / (vote_weights.sum() + _VOTE_SMOOTHING)
            )
            evidence[row] = [
                *zip(
                    self.doc_ids[neighbours[:max_evidence]],
                    self.labels[neighbours],
                    cosines,
                )
            ]
        return votes, evidence

    def leave_one_out(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            self_indices = np.searchsorted(self.doc_ids, batch["doc_id"].to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "vote": self.hear(batch, self_indices, 0)[0],
                }
            )

    def _unit_vectors(
        self, rows: pa.Table | pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build unit TF-IDF vectors. Rows with any term get a final word-count feature with IDF 1."""
        (terms, bounds), (counts, _) = from_lists(rows["terms"]), from_lists(
            rows["counts"]
        )
        has_terms = np.diff(bounds) > 0
        terms = np.insert(terms, bounds[1:][has_terms], len(self._idf))
        counts = np.insert(
            counts, bounds[1:][has_terms], rows["n_words"].to_numpy()[has_terms]
        )
        bounds = bounds + counts_to_offsets(has_terms)
        weights = (1 + np.log(counts)) * np.append(self._idf, 1)[terms]
        return (
            terms,
            weights
            / np.sqrt(row_sums(weights**2, bounds))[offsets_to_row_indices(bounds)],
            bounds,
        )
