"""First stage of the span model: a word-level classifier that screens for likely PII.

Scoring every segment of every text with span-level features would cost far more than scanning
the text. Instead, a vectorized logistic regression first scores each word from its shape and
context. Rejected words are labelled non-PII, and the CRF decodes only the remaining regions.
No keyword, symbol or length conditions are hard-coded: the filter is learned from the examples.
"""

import math
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cubeyard.llm.arrays import (
    Texts,
    lengths_to_offsets,
    sliding_uint64,
    segment_ids,
    mix64,
    segment_sums,
)

SLOT_BITS = 18
RULED_OUT_BELOW = math.log(0.05)
NEIGHBOR_MARGIN = 3.0
EPOCHS = 6
BATCH_WORDS = 256
LEARNING_RATE = 0.5
PRIVATE_WEIGHT = 4.0
# Fraction of features dropped at each training step, to generalize better to unseen words.
DROPOUT = 0.1

# Each template combines features of the current word (offset 0) and its neighbors.
FEATURE_TEMPLATES = (
    (),
    (("letters", 0),),
    (("form", 0),),
    (("makeup", 0),),
    (("head", 0), ("style", 0)),
    (("signs", 0),),
    (("signs", 0), ("head", 0)),
    (("signs", -1), ("head", -1)),
    (("head", -1), ("style", 0)),
    (("letters", 0), ("style", 0), ("style", 1)),
    (("style", -1), ("style", 0), ("style", 1)),
    (("form", -1), ("form", 0)),
    (("form", 0), ("form", 1)),
    (("letters", -1), ("form", -1)),
    (("letters", -1), ("style", 0)),
    (("letters", -2), ("head", -1)),
    (("letters", -2), ("style", -1), ("style", 0)),
    (("letters", -3), ("style", -2), ("style", -1), ("style", 0)),
    (("letters", 1), ("style", 0)),
    (("letters", 2), ("style", 1), ("style", 0)),
    (("letters", 3), ("style", 2), ("style", 1), ("style", 0)),
)
CONTEXT_RADIUS = max(
    abs(offset) for template in FEATURE_TEMPLATES for _, offset in template
)

# Character class per byte: 'a' for lowercase or non-ASCII, 'A' for uppercase, '9' for a digit.
BYTE_TO_CLASS = np.arange(256, dtype=np.uint8)
BYTE_TO_CLASS[[*string.ascii_lowercase.encode(), *range(0x80, 0x100)]] = ord("a")
BYTE_TO_CLASS[[*string.ascii_uppercase.encode()]] = ord("A")
BYTE_TO_CLASS[[*string.digits.encode()]] = ord("9")
# One bit flag for each character class that helps distinguish formats.
BYTE_TO_BIT = np.zeros(256, np.uint8)
BYTE_TO_BIT[[*b"aA9@=:-_"]] = 1 << np.arange(8)


class Words(NamedTuple):
    """The words in a batch of ``texts``, with their ``text`` index and ``starts``/``stops`` in bytes.

    ``numbers`` holds word ids that index the feature arrays in ``traits``, with zero padding
    between texts. ``place`` is each word's position in ``numbers``, excluding the leading padding.
    """

    texts: Texts
    text: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    numbers: np.ndarray
    place: np.ndarray
    traits: dict[str, np.ndarray]

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        word_mask = texts.in_words()
        words, offsets = texts.runs(word_mask)
        text_ids = segment_ids(offsets)
        starts = np.flatnonzero(word_mask)[words.bounds[:-1]]
        word_ids, distinct_words = words.numbered()
        positions = np.arange(words.size) + CONTEXT_RADIUS * text_ids
        padded_ids = np.zeros(words.size + CONTEXT_RADIUS * (texts.size + 1), np.int64)
        padded_ids[positions + CONTEXT_RADIUS] = word_ids + 1
        stops = starts + np.diff(words.bounds)
        return cls(
            texts,
            text_ids,
            starts,
            stops,
            padded_ids,
            positions,
            _extract_word_features(Texts.of(distinct_words)),
        )

    def slots(self) -> Iterator[np.ndarray]:
        """Yield the hashed weight index of every word, one array per feature template."""
        features = {
            name: values.take(self.numbers) for name, values in self.traits.items()
        }
        size = max(len(self.numbers) - 2 * CONTEXT_RADIUS, 0)
        for template_idx, template in enumerate(FEATURE_TEMPLATES):
            hashes = np.full(size, template_idx, np.uint32)
            for name, offset in template:
                hashes += features[name][CONTEXT_RADIUS + offset :][:size]
                hashes *= np.uint32(0x9E3779B1)
            yield (hashes >> 32 - SLOT_BITS).take(self.place)

    def suspected(self, weights: np.ndarray, margin: float = 0.0) -> np.ndarray:
        """Return a mask of words whose log odds reach the threshold, lowered by ``margin``.

        Borderline neighbors of these words are included to avoid truncating entities.
        """
        scores = sum(weights.take(slots) for slots in self.slots()) - RULED_OUT_BELOW
        is_candidate = scores >= -margin
        is_borderline = scores >= -NEIGHBOR_MARGIN
        same_text = self.text[1:] == self.text[:-1]
        for _ in range(CONTEXT_RADIUS):
            is_candidate[1:] |= is_candidate[:-1] & same_text & is_borderline[1:]
            is_candidate[:-1] |= is_candidate[1:] & same_text & is_borderline[:-1]
        return is_candidate

    def in_code_points(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop code point offsets of the selected words within their texts."""
        continuation_offsets = np.flatnonzero(self.texts.data >> 6 == 2)
        byte_offsets = (
            self.texts.bounds[self.text[indices]],
            self.starts[indices],
            self.stops[indices],
        )
        text_starts, starts, stops = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in byte_offsets
        )
        return starts - text_starts, stops - text_starts

    def stretches(self, mask: np.ndarray) -> dict[int, list[tuple[int, int]]]:
        """Merge selected words separated by a single space into code point ranges, keyed by text."""
        indices = np.flatnonzero(mask)
        preceded_by_space = self.texts.data[self.starts[indices] - 1] == 0x20
        columns = self.text[indices], *self.in_code_points(indices), preceded_by_space
        regions_by_text = {}
        for text_id, start, stop, follows_space in zip(
            *(column.tolist() for column in columns)
        ):
            regions = regions_by_text.setdefault(text_id, [])
            if regions and follows_space and regions[-1][1] == start - 1:
                start = regions.pop()[0]
            regions.append((start, stop))
        return regions_by_text


def fit_screen(words: Words, is_pii: np.ndarray) -> np.ndarray:
    """Fit weights for ``Words.suspected`` with AdaGrad, penalizing false negatives more heavily."""
    slots = np.column_stack(list(words.slots()))
    rng = np.random.default_rng(0)
    weights = np.zeros(1 << SLOT_BITS)
    squared_gradient_sums = np.ones(1 << SLOT_BITS)
    for _ in range(EPOCHS):
        order = rng.permutation(len(slots))
        for start in range(0, len(order), BATCH_WORDS):
            batch = order[start : start + BATCH_WORDS]
            batch_slots = slots[batch]
            keep_mask = rng.random(batch_slots.shape) >= DROPOUT
            probabilities = 1 / (
                1 + np.exp(-(weights[batch_slots] * keep_mask).sum(axis=1))
            )
            errors = np.where(
                is_pii[batch], PRIVATE_WEIGHT * (1 - probabilities), -probabilities
            )
            active_slots, inverse = np.unique(batch_slots.ravel(), return_inverse=True)
            gradient = np.bincount(inverse, (errors[:, None] * keep_mask).ravel())
            squared_gradient_sums[active_slots] += gradient**2
            weights[active_slots] += (
                LEARNING_RATE * gradient / np.sqrt(squared_gradient_sums[active_slots])
            )
    return weights.astype(np.float32)


def _extract_word_features(words: Texts) -> dict[str, np.ndarray]:
    """Compute hashed features for each word, with a leading zero entry for padding.

    ``letters`` is the word without digits and symbols, and ``head`` is its first bytes. ``form`` is
    the word shape: one class per run of letters and per other byte. ``signs`` flags which format
    symbols occur. ``makeup`` adds the other classes, plus the bucketed length and number of class
    transitions. ``style`` is the first byte's class and whether the word contains a digit.
    """
    classes = BYTE_TO_CLASS.take(words.data)
    starts = words.bounds[:-1]
    lengths = np.diff(words.bounds)
    accented_upper = np.flatnonzero((words.data[:-1] == 0xC3) & (words.data[1:] < 0x9F))
    classes[accented_upper] = classes[accented_upper + 1] = ord("A")
    is_letter = classes | 0x20 == ord("a")
    is_digit = classes == ord("9")
    masked = np.where(is_digit, classes, words.lowered().data)
    is_transition = classes != np.roll(classes, 1)
    is_transition[starts] = True

    def hash_selected_bytes(data: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return Texts(
            data[mask], lengths_to_offsets(segment_sums(mask, words.bounds))
        ).hashes()

    class_flags = np.bitwise_or.reduceat(BYTE_TO_BIT.take(classes), starts).astype(
        np.int64
    )
    length_bucket, transition_bucket = np.frexp(
        np.minimum((lengths, segment_sums(is_transition, words.bounds)), 32)
    )[1]
    unused_bits = (64 - 8 * np.minimum(lengths, 4)).astype(np.uint64)
    features = {
        "letters": hash_selected_bytes(masked, is_letter),
        "form": hash_selected_bytes(classes, is_transition | ~is_letter),
        "signs": class_flags >> 3,
        "makeup": class_flags << 8 | length_bucket << 4 | transition_bucket,
        "head": sliding_uint64(masked)[starts] << unused_bits,
        "style": (class_flags & BYTE_TO_BIT[ord("9")]) << 8 | classes[starts],
    }
    return {
        name: np.insert(mix64(values.astype(np.uint64)).astype(np.uint32), 0, 0)
        for name, values in features.items()
    }
