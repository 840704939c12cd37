"""Grade documents by ordinal regression with a cumulative logit link (McCullagh, 1980).

A linear model over hashed text features gives each document a latent quality score. Ordered
thresholds map that score to grades: P(grade > j) = sigmoid(quality - threshold[j]). The model
outputs an expected grade for ranking, and the probability of reaching a given grade for filtering.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubeyard.llm.arrays import Texts, chunks, segment_ids, ranges, run_offsets, mix64
from cubeyard.llm.frames import text_bytes, with_struct_fields
from cubeyard.llm.measurements import normalize_words

HASH_BITS = 22
# Scale for ratio features: a ratio of 1.0 carries as much weight as this many distinct words.
SHARE_SCALE = 12.0
BATCH_SIZE, MIN_STEPS, MIN_EPOCHS = 64, 900, 6
LEARNING_RATE = 2.0
L1_PENALTY = 1.5
L2_PENALTY = 0.01


@dataclass(frozen=True)
class GradeModel:
    """A sparse model: hashed feature indices, their nonzero weights, and ascending thresholds."""

    slots: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


class _Features(NamedTuple):
    """A sparse feature matrix in CSR format, with one row per text."""

    bounds: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = weights[self.slots] * self.values
        return np.bincount(segment_ids(self.bounds), products, len(self.bounds) - 1)

    def take(self, rows: np.ndarray) -> "_Features":
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        indices = ranges(self.bounds[rows], sizes)
        return _Features(
            np.append(0, np.cumsum(sizes)), self.slots[indices], self.values[indices]
        )


def fit_grader(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    max_examples: int = 20_000,
    max_bytes: int = 48 << 20,
) -> GradeModel:
    """Train a model on ``docs`` labeled by ``ratings`` (``doc_id`` and a zero-based ``grade``).

    Training uses a hash-based sample of at most ``max_examples`` ratings and ``max_bytes`` of
    text. Ratings are deduplicated, and those with a null id, an out-of-range grade or no matching
    document are dropped. If none remain, the model predicts all grades with equal probability.
    """
    if n_grades < 2:
        raise ValueError("Ordinal regression needs at least two grades.")
    sample_order = [F.xxhash64("doc_id"), "grade"]
    sampled_ratings = (
        ratings.select("doc_id", F.col("grade").cast("int"))
        .filter(F.col("grade").between(0, n_grades - 1))
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    rated_docs = docs.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sampled_ratings), "doc_id"
    )
    # The unpartitioned window only processes the bounded sample's text sizes, not the texts.
    ratings_within_budget = (
        rated_docs.groupBy("doc_id", "grade")
        .agg(F.max(F.length("text")).alias("size"))
        .filter(F.col("size") <= max_bytes)
        .withColumn("spent", F.sum("size").over(Window.orderBy(*sample_order)))
        .filter(F.col("spent") <= max_bytes)
    )
    sample = (
        docs.select("doc_id", text_bytes().alias("text"))
        .join(F.broadcast(ratings_within_budget), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    )
    return _fit_ftrl(
        sample["text"].combine_chunks(), sample["grade"].to_numpy(), n_grades
    )


def grade_documents(
    docs: DataFrame,
    model: GradeModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add or replace the ``expected_grade``, ``tail_probability`` and ``kept`` columns.

    ``tail_probability`` is P(grade >= ``min_grade``), where ``min_grade`` defaults to the highest
    grade. ``kept`` is true when it is at least ``min_probability``. Null text is treated as empty.
    Rows are graded independently, including duplicates, so there is no shuffle and empty input
    gives empty output. The broadcast model holds at most one weight per hashed feature index.
    """
    max_grade = len(model.thresholds)
    min_grade = max_grade if min_grade is None else min_grade
    if not 1 <= min_grade <= max_grade:
        raise ValueError(f"The lowest grade to keep must be 1 to {max_grade}.")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.slots, model.weights)
    )

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        weights = np.zeros(1 << HASH_BITS, np.float32)
        weights[broadcast_model.value[0]] = broadcast_model.value[1]
        return pa.array(
            np.concatenate([_features(t).times(weights) for _, t in chunks(texts)])
        )

    quality = predict_quality(text_bytes())
    tail_probs = [
        1 / (1 + F.exp(threshold - quality)) for threshold in model.thresholds.tolist()
    ]
    result = F.struct(
        sum(tail_probs[1:], tail_probs[0]).alias("expected_grade"),
        tail_probs[min_grade - 1].alias("tail_probability"),
        (tail_probs[min_grade - 1] >= min_probability).alias("kept"),
    )
    return with_struct_fields(docs, result)


def _features(texts: Texts) -> _Features:
    """Extract hashed features: word presence, word shape ratios, length and bigram repetition."""
    words, bounds = texts.words()
    word_ids, vocabulary = words.numbered()
    text_ids = segment_ids(bounds)
    n_words = np.diff(bounds)
    all_rows = np.arange(texts.size)
    word_hashes = Texts.of(normalize_words(vocabulary)).hashes()[word_ids]

    def encode_keys(rows: np.ndarray, hashes: np.ndarray, namespace: int) -> np.ndarray:
        slots = mix64(hashes.astype(np.uint64) * 8 + namespace) >> 64 - HASH_BITS
        return rows << HASH_BITS | slots.astype(np.int64)

    word_keys, _ = _value_counts(encode_keys(text_ids, word_hashes, 1))
    shape_keys, shape_counts = _value_counts(
        encode_keys(text_ids, _word_shapes(Texts.of(vocabulary))[word_ids], 2)
    )
    bigram_starts = np.flatnonzero(text_ids[1:] == text_ids[:-1])
    bigram_keys, _ = _value_counts(
        encode_keys(
            text_ids[bigram_starts],
            mix64(word_hashes[bigram_starts]) + word_hashes[bigram_starts + 1],
            3,
        )
    )
    n_bigrams = np.maximum(n_words - 1, 0)
    repeat_ratios = (
        n_bigrams - np.bincount(bigram_keys >> HASH_BITS, minlength=texts.size)
    ) / (n_bigrams + 1)
    shape_ratios = shape_counts / n_words[shape_keys >> HASH_BITS]
    binary_keys = np.append(word_keys, encode_keys(all_rows, np.frexp(n_words)[1], 4))
    keys = np.concatenate(
        [binary_keys, shape_keys, encode_keys(all_rows, 0 * all_rows, 5)]
    )
    values = np.append(
        np.ones(len(binary_keys)), SHARE_SCALE * np.append(shape_ratios, repeat_ratios)
    ).astype("f4")
    order = np.argsort(keys, kind="stable")
    return _Features(
        np.searchsorted(keys[order] >> HASH_BITS, np.arange(texts.size + 1)),
        (keys[order] & (1 << HASH_BITS) - 1).astype(np.int32),
        values[order],
    )


def _value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sorted_values = np.sort(values)
    bounds = run_offsets(sorted_values)
    return sorted_values[bounds[:-1]], np.diff(bounds)


def _word_shapes(words: Texts) -> np.ndarray:
    """Encode the character classes of each word's first, middle and last byte.

    Each punctuation mark is its own class.
    """
    char_classes = np.arange(256)
    for first, last in (b"az", b"AZ", b"09"):
        char_classes[first : last + 1] = first
    char_classes[0x80:] = ord("a")
    first, last = words.bounds[:-1], words.bounds[1:] - 1
    start, middle, end = (
        char_classes[words.data[pos]] for pos in (first, (first + last) // 2, last)
    )
    return start << 16 | middle << 8 | end


def _fit_ftrl(texts: pa.Array, grades: np.ndarray, n_grades: int) -> GradeModel:
    """Maximize the penalized likelihood with FTRL-Proximal, which keeps the weights sparse."""
    prior_cdf = np.cumsum(np.bincount(grades, minlength=n_grades) + 1)[:-1] / (
        len(grades) + n_grades
    )
    thresholds = np.log(prior_cdf / (1 - prior_cdf))
    if not len(grades):
        return GradeModel(np.zeros(0, np.int32), np.zeros(0), thresholds)
    feature_chunks = [_features(chunk) for _, chunk in chunks(texts)]
    sizes, slots, values = map(
        np.concatenate, zip(*((np.diff(b), s, v) for b, s, v in feature_chunks))
    )
    features = _Features(np.append(0, np.cumsum(sizes)), slots, values)
    z, grad_sq_sum, weights = np.zeros((3, 1 << HASH_BITS), np.float32)
    # Reparameterize as the first threshold and the log of each gap, so thresholds stay ordered.
    cuts = np.append(thresholds[0], np.log(np.diff(thresholds)))
    cut_grad_sq_sum = np.ones(len(cuts))
    n_batches = -(-len(grades) // BATCH_SIZE)
    rng = np.random.default_rng(0)
    for epoch in range(1, max(MIN_EPOCHS, MIN_STEPS // n_batches) + 1):
        for rows in np.array_split(rng.permutation(len(grades)), n_batches):
            batch = features.take(rows)
            quality_grad, cut_grad = _compute_gradients(
                batch.times(weights), grades[rows], cuts
            )
            cut_grad_sq_sum += cut_grad**2
            cuts -= LEARNING_RATE * cut_grad / np.sqrt(cut_grad_sq_sum)
            active, inverse = np.unique(batch.slots, return_inverse=True)
            gradient = np.bincount(
                inverse, quality_grad[segment_ids(batch.bounds)] * batch.values
            )
            old_norm = np.sqrt(grad_sq_sum[active])
            grad_sq_sum[active] += gradient**2
            new_norm = np.sqrt(grad_sq_sum[active])
            z[active] += (
                gradient - (new_norm - old_norm) / LEARNING_RATE * weights[active]
            )
            thresholded_z = np.sign(z[active]) * np.maximum(
                np.abs(z[active]) - epoch * L1_PENALTY, 0
            )
            weights[active] = -thresholded_z / (
                (1 + new_norm) / LEARNING_RATE + epoch * L2_PENALTY
            )
    slots = np.flatnonzero(weights)
    return GradeModel(slots, weights[slots], _cuts_to_thresholds(cuts))


def _cuts_to_thresholds(cuts: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(cuts[0], np.exp(cuts[1:])))


def _compute_gradients(quality: np.ndarray, grades: np.ndarray, cuts: np.ndarray):
    """Return the negative log-likelihood gradients with respect to ``quality`` and ``cuts``."""
    edges = np.concatenate(([-np.inf], _cuts_to_thresholds(cuts), [np.inf]))
    lower_cdf, upper_cdf = (
        0.5 + 0.5 * np.tanh((edges[grades + offset] - quality) / 2) for offset in (0, 1)
    )
    gap_term = 1 / np.expm1(np.diff(edges)[grades])
    edge_grad = np.bincount(grades, lower_cdf + gap_term, len(edges))
    edge_grad += np.bincount(grades + 1, upper_cdf - 1 - gap_term, len(edges))
    suffix_sums = np.cumsum(edge_grad[1:-1][::-1])[::-1]
    return 1 - lower_cdf - upper_cdf, suffix_sums * np.append(1, np.exp(cuts[1:]))
