"""Test the interpolated n-gram model against a dictionary-based reference implementation."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cubeyard.llm import language_model, ngram_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    make_docs_df,
    make_random_text,
    load_sample_texts,
    add_conflicting_columns,
)
from tests.support import collect_sorted


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = ["start"] * (order - 1) + (text or "").encode().lower().split() + ["end"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        train_ngrams = [
            ngram for text in texts for ngram in extract_ngrams(text, order)
        ]
        self.ngrams = Counter(
            ngram[start:] for ngram in train_ngrams for start in range(order)
        )
        self.contexts = Counter(
            ngram[start:-1] for ngram in train_ngrams for start in range(order)
        )
        self.types = len({ngram[-1] for ngram in train_ngrams})

    def estimates(self, ngram) -> tuple[tuple[int, int], list[float]]:
        bucket = (0, 0)
        probs = [(self.ngrams[ngram[-1:]] + 1) / (self.contexts[()] + self.types + 1)]
        for n in range(2, len(ngram) + 1):
            if context_count := self.contexts[ngram[-n:-1]]:
                bucket = n - 1, context_count.bit_length() - 1
            probs.append(context_count and self.ngrams[ngram[-n:]] / context_count)
        return bucket, probs


@pytest.mark.parametrize(("order", "fan_out"), [(1, 256), (2, 256), (3, 256), (2, 3)])
def test_scores_match_reference_model(spark, monkeypatch, order, fan_out):
    monkeypatch.setattr(ngram_counts, "FAN_OUT", fan_out)
    monkeypatch.setattr(ngram_counts, "BLOCK_BYTES", 30_000)
    texts = [
        *load_sample_texts()[:80],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_random_text(9000, 1),
    ]
    docs = add_conflicting_columns(
        make_corpus_df(spark, texts), "role", "block", "score"
    )
    scores, weights = language_model.score_documents(
        docs, F.col("doc_id") % 4 > 0, order
    )
    reference = ReferenceNgramModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 4], order
    )
    actual = collect_by_doc_id(scores)
    for doc_id, text in enumerate(texts):
        doc_ngrams, row = extract_ngrams(text, order), actual[doc_id]
        estimates = [reference.estimates(ngram) for ngram in doc_ngrams]
        n_in_vocab = sum(ngram[-1:] in reference.ngrams for ngram in doc_ngrams)
        assert tuple(row)[1:5] == (
            doc_id % 4 == 0,
            len(doc_ngrams),
            n_in_vocab,
            reference.contexts[()],
        )
        assert row.base_score == pytest.approx(
            sum(math.log10(p[0]) for _, p in estimates)
        )
        assert row.score == pytest.approx(
            sum(math.log10(weights[b] @ p) for b, p in estimates)
        )
    vocab = [*(ngram[0] for ngram in reference.ngrams if len(ngram) == 1), "unknown"]
    for context in (
        (b"of", b"the"),
        ("unknown", b"the"),
        ("start", "start"),
        (b"of", "unknown"),
    ):
        estimates = (reference.estimates((*context, word)[-order:]) for word in vocab)
        assert sum(weights[bucket] @ p for bucket, p in estimates) == pytest.approx(1)


@pytest.mark.parametrize("buckets", [100, 10_000, 100_000, 30_000_000])
def test_routes_hashes_to_their_buckets_from_any_sender_with_bounded_fan_out(buckets):
    network = ngram_counts.Network.of(buckets)
    rng = np.random.default_rng(buckets)
    assert buckets <= network.buckets < 1.1 * buckets
    boundary_hashes = np.array([0, 2**64 - 1], np.uint64)
    hashes = np.unique(
        np.append(boundary_hashes, rng.integers(0, 2**64, 600, np.uint64))
    )

    def resolve_buckets(
        sender: int, level: int, sender_hashes: np.ndarray
    ) -> list[int]:
        if level > network.levels:
            return [sender] * len(sender_hashes)
        targets, parts = network.routes(sender, level, sender_hashes)
        assert len(targets) <= ngram_counts.FAN_OUT
        return [
            b
            for t, part in zip(targets, parts)
            for b in resolve_buckets(t, level + 1, sender_hashes[part])
        ]

    bucket_width = (2**64 - 1) // network.buckets
    expected_buckets = [
        min(value // bucket_width, network.buckets - 1) for value in hashes.tolist()
    ]
    for sender in (0, buckets // 3, network.buckets - 1):
        assert resolve_buckets(sender, 1, hashes) == expected_buckets


def test_deleted_interpolation_weights_match_reference_and_improve_held_out_score(
    spark,
):
    texts = load_sample_texts("sf0.01")[:600]
    docs = make_corpus_df(spark, texts)
    scores, weights = language_model.score_documents(
        docs, F.col("doc_id") % 7 > 0, 3, 4
    )
    deleted_ids = {
        doc_id
        for (doc_id,) in collect_sorted(
            docs.filter("pmod(xxhash64(doc_id), 4) = 0"), "doc_id"
        )
    }
    reference = ReferenceNgramModel(
        [
            t
            for doc_id, t in enumerate(texts)
            if doc_id % 7 and doc_id not in deleted_ids
        ],
        3,
    )
    estimates = [
        reference.estimates(ngram)
        for doc_id in deleted_ids
        if doc_id % 7
        for ngram in extract_ngrams(texts[doc_id], 3)
    ]
    buckets = np.array(
        [
            64 * context_length + count_bin
            for (context_length, count_bin), _ in estimates
        ]
    )
    expected_weights = language_model.fit_mixture_weights(
        buckets, np.array([p for _, p in estimates]).T, np.ones(len(estimates))
    )
    assert (
        np.abs(weights.reshape(expected_weights.shape) - expected_weights).max() < 0.02
    )
    model_score, base_score = (
        scores.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert model_score > base_score


def test_expectation_maximization_recovers_known_mixture():
    components = np.array([[0.5, 0.5], [0.9, 0.1]])
    counts = 1e6 * np.array([0.25, 0.75]) @ components
    weights = language_model.fit_mixture_weights(np.array([64, 64]), components, counts)
    assert weights[64] == pytest.approx([0.25, 0.75], abs=0.001)
    assert weights[0].tolist() == [1, 0]


def test_handles_duplicate_rows_empty_training_set_and_empty_input(spark):
    docs = make_docs_df(spark, [(None, "a b"), (None, "a b")])
    first, second = language_model.score_documents(
        docs, F.lit(True), 2
    ).scores.collect()
    assert first == second and first.train_tokens == 6
    untrained_scores = language_model.score_documents(
        docs, F.col("doc_id") > 0, 2
    ).scores
    assert collect_sorted(untrained_scores) == [(None, True, 3, 0, 0, 0.0, 0.0)] * 2
    assert (
        language_model.score_documents(
            make_docs_df(spark, []), F.lit(True), 2
        ).scores.count()
        == 0
    )


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300)))
def test_integer_compression_round_trips(values):
    assert (
        ngram_counts.decompress_ints(
            ngram_counts.compress_ints(np.array(values, np.uint64))
        ).tolist()
        == values
    )
