"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer).

A token's probability interpolates the maximum-likelihood estimates of all orders. The unigram
uses add-one smoothing so that out-of-vocabulary words have nonzero probability. Mixture weights
are bucketed by the longest observed context and the floor of the log2 of its count. Each bucket's
weights are fitted by expectation-maximization (EM) on the deleted split of the training documents,
using counts from the retained split. The final model uses counts from all training documents.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeyard.llm.ngram_counts import (
    DELETED,
    RETAINED,
    SCORED,
    Block,
    lookup_token_counts,
    count_ngrams_by_block,
    tokenize_into_blocks,
)

MAX_ORDER = 3
COUNT_LEVELS = 64
TOKENS_PER_BUCKET = 1_000_000
# Tokens in the deleted split are binned by the ratio of each estimate to the unigram estimate, in
# log2 steps of 1/3. The histogram has a fixed size, so it fits on the driver for any corpus size.
STEPS_PER_OCTAVE, RATIO_STEPS = 3, 384
EM_ITERATIONS, EM_TOLERANCE = 200, 1e-5


class CorpusTotals(NamedTuple):
    """Document, token and distinct token counts for a set of training documents."""

    docs: int
    tokens: int
    types: int


class ScoringResult(NamedTuple):
    """Document scores, and mixture weights indexed by (longest seen order, count level, order)."""

    scores: DataFrame
    weights: np.ndarray


def score_documents(
    docs: DataFrame, is_training: Column, order: int = 3, deleted_one_in: int = 10
) -> ScoringResult:
    """Train on the rows where ``is_training`` is true, then score every row.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. ``scores``
    has the columns ``doc_id``, ``held_out`` (not used for training), ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under the
    unigram model) and ``score`` (log10 probability under the full model).

    Null text yields only the end token. Duplicate rows are counted and scored once per occurrence.
    With no training rows, every token maps to the unknown word and has probability 1. Other
    columns are ignored, ids may be null, and empty input gives empty output.
    """
    if not 1 <= order <= MAX_ORDER or deleted_one_in < 2:
        raise ValueError(
            f"The order must be 1 to {MAX_ORDER}, and at most half can be deleted."
        )
    in_deleted_split = F.pmod(F.xxhash64("doc_id"), deleted_one_in) == 0
    role = (
        F.when(is_training & in_deleted_split, DELETED)
        .when(is_training, RETAINED)
        .otherwise(SCORED)
    )
    blocks = tokenize_into_blocks(docs, role)
    sizes = np.zeros((3, 2), np.int64)
    for role_id, *size in blocks.groupBy("role").sum("n_docs", "n_tokens").collect():
        sizes[role_id] = size
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(int(sizes[:, 1].sum()) // TOKENS_PER_BUCKET, 2 * parallelism)
    counts_by_order = [
        count_ngrams_by_block(blocks, n, n_buckets) for n in range(1, order + 1)
    ]
    counts_df = reduce(DataFrame.unionByName, counts_by_order)
    n_types, n_retained_types = (
        counts_by_order[0].groupBy().sum("n_types", "n_retained_types").first()
    )
    train_totals = CorpusTotals(
        *(sizes[RETAINED] + sizes[DELETED]).tolist(), n_types or 0
    )
    retained_totals = CorpusTotals(*sizes[RETAINED].tolist(), n_retained_types or 0)

    def count_block_events(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _count_events(
            *_estimate_probabilities(
                _block_from_row(block), counts, order, "retained", retained_totals
            )
        )

    has_deleted_role = F.col("role") == DELETED
    cogrouped = _cogroup_by_block(
        blocks.filter(has_deleted_role),
        counts_df.filter(has_deleted_role).drop("trained"),
    )
    events = (
        cogrouped.applyInArrow(count_block_events, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    weights = fit_mixture_weights(*_cells(events.sort_by("cell"), order))

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(block, counts, train_totals, weights)

    scores = _cogroup_by_block(blocks, counts_df.drop("retained")).applyInArrow(
        score,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )
    return ScoringResult(scores, weights.reshape(order, COUNT_LEVELS, order))


def fit_mixture_weights(
    buckets: np.ndarray, estimates: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit mixture weights per bucket and order with EM, given each event's per-order ``estimates``.

    Every order available to a bucket gets a pseudocount of one, so its weight is never zero.
    """
    order = len(estimates)
    pseudocounts = np.repeat(np.tri(order), COUNT_LEVELS, axis=0)
    weights = pseudocounts / pseudocounts.sum(axis=1, keepdims=True)
    for _ in range(EM_ITERATIONS):
        responsibilities = weights[buckets].T * estimates
        responsibilities *= counts / responsibilities.sum(axis=0)
        expected = pseudocounts + np.stack(
            [np.bincount(buckets, r, len(pseudocounts)) for r in responsibilities], 1
        )
        prev_weights = weights
        weights = expected / expected.sum(axis=1, keepdims=True)
        if np.abs(weights - prev_weights).max() < EM_TOLERANCE:
            break
    return weights


def _cogroup_by_block(blocks: DataFrame, counts_df: DataFrame):
    return blocks.groupBy("block").cogroup(counts_df.groupBy("block"))


def _block_from_row(row: pa.Table) -> Block:
    return Block.of(row.drop_columns("doc_ids").to_pylist()[0])


def _estimate_probabilities(
    block: Block, counts_table: pa.Table, order: int, column: str, totals: CorpusTotals
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and per-order probability estimates (zero for unseen contexts)."""
    counts = lookup_token_counts(block, counts_table, 1, column)
    buckets = np.zeros(len(counts), np.int16)
    estimates = np.zeros((order, len(counts)))
    estimates[0] = (counts + 1) / (totals.tokens + totals.types + 1)
    for n in range(2, order + 1):
        # Every token except the end token has a successor, so context counts equal n-gram counts.
        context_counts = block.before(counts, totals.docs)
        counts = lookup_token_counts(block, counts_table, n, column)
        seen = context_counts > 0
        np.divide(counts, context_counts, out=estimates[n - 1], where=seen)
        buckets[seen] = (n - 1) * COUNT_LEVELS + np.frexp(context_counts[seen])[1] - 1
    return buckets, estimates


def _count_events(buckets: np.ndarray, estimates: np.ndarray) -> pa.Table:
    cells = buckets.astype(np.int64)
    for estimate in estimates[1:]:
        seen = estimate > 0
        steps = np.rint(STEPS_PER_OCTAVE * np.log2(estimate[seen] / estimates[0, seen]))
        cells *= RATIO_STEPS
        cells[seen] += steps.astype(np.int64) + RATIO_STEPS // 2
    return pa.table(list(np.unique(cells, return_counts=True)), names=["cell", "n"])


def _cells(events: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode histogram cells into buckets, estimates relative to the unigram, and event counts."""
    cells, counts = (column.to_numpy() for column in events.columns)
    estimates = np.ones((order, len(cells)))
    for n in reversed(range(1, order)):
        cells, steps = np.divmod(cells, RATIO_STEPS)
        estimates[n] = (steps > 0) * np.exp2(
            (steps - RATIO_STEPS // 2) / STEPS_PER_OCTAVE
        )
    return cells, estimates, counts


def _score_block(
    row: pa.Table, counts_table: pa.Table, totals: CorpusTotals, weights: np.ndarray
) -> pa.Table:
    block = _block_from_row(row)
    buckets, estimates = _estimate_probabilities(
        block, counts_table, weights.shape[1], "trained", totals
    )
    interpolated = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    in_vocabulary = estimates[0] > 1 / (totals.tokens + totals.types + 1)
    starts = block.bounds[:-1]
    return pa.table(
        {
            "doc_id": row["doc_ids"][0].values,
            "held_out": np.full(len(starts), row["role"][0].as_py() == SCORED),
            "n_tokens": np.diff(block.bounds),
            "n_known": np.add.reduceat(in_vocabulary, starts, dtype=np.int64),
            "train_tokens": np.full(len(starts), totals.tokens),
            "base_score": np.add.reduceat(np.log10(estimates[0]), starts),
            "score": np.add.reduceat(np.log10(interpolated), starts),
        }
    )
