"""Text statistics used by the quality rules, computed in a single pass over each text."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cubeyard.llm.arrays import (
    Texts,
    chunks,
    segment_ids,
    run_offsets,
    mix64,
    segment_sums,
)
from cubeyard.llm.frames import text_bytes

REPEAT_WINDOW = 5
# Byte values counted by each measurement. Bytes >= 0xC0 are UTF-8 lead bytes of non-ASCII chars.
BYTE_CLASSES = {
    "word_chars": bytes(
        [*range(0x09), *range(0x0E, 0x20), *range(0x21, 0x80), *range(0xC0, 256)]
    ),
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode() + bytes(range(0xC0, 256)),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!",
}
MEASUREMENTS = (
    "n_words",
    *BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_blocked_words",
)


def measure_text(blocked_words: Sequence[str]) -> Column:
    """Return a struct of ``MEASUREMENTS`` for the ``text`` column, all zero for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines
    are ignored, and a line is a duplicate if it equals an earlier one. ``n_repeat_words`` counts
    the words covered by five-word windows that occur more than once, including first occurrences.
    """
    # Only A-Z is lowercased in the text, so match each blocked word both with its non-ASCII
    # capitals preserved and fully lowercased.
    blocklist = [word.encode().lower().decode() for word in blocked_words]
    blocklist += [word.lower() for word in blocklist]

    @F.arrow_udf(", ".join(f"{name} long" for name in MEASUREMENTS))
    def compute_measurements(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_measure_batch(chunk, blocklist) for _, chunk in chunks(texts)]
        )

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it in downstream filters.
    return compute_measurements.asNondeterministic()(text_bytes())


def normalize_words(words: pa.Array) -> pa.Array:
    """Convert binary ``words`` to strings, lowercase A-Z and strip surrounding punctuation."""
    return pc.ascii_trim(
        pc.ascii_lower(words.view(pa.large_string())), string.punctuation
    )


def _measure_batch(texts: Texts, blocked_words: list[str]) -> pa.StructArray:
    words, bounds = texts.words()
    word_ids, vocabulary = words.numbered()
    bin_indices = segment_ids(texts.bounds) * 256 + texts.data
    histogram = np.bincount(bin_indices, minlength=256 * texts.size).reshape(-1, 256)
    is_blocked = pc.is_in(
        normalize_words(vocabulary), pa.array(blocked_words, pa.large_string())
    )
    lines_by_text = [
        [line for line in text.split(b"\n") if line and not line.isspace()]
        for text in texts.to_arrow().to_pylist()
    ]
    columns = [
        np.diff(bounds),
        *(
            histogram[:, list(byte_values)].sum(axis=1)
            for byte_values in BYTE_CLASSES.values()
        ),
        [len(lines) for lines in lines_by_text],
        [len(lines) - len(set(lines)) for lines in lines_by_text],
        segment_sums(_repeated_window_mask(word_ids, bounds), bounds),
        segment_sums(is_blocked.to_numpy(zero_copy_only=False)[word_ids], bounds),
    ]
    return pa.StructArray.from_arrays(
        [pa.array(c, pa.int64()) for c in columns], MEASUREMENTS
    )


def _repeated_window_mask(word_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that repeats within the same text.

    Candidates are found by hash, then compared by word id to rule out collisions.
    """
    text_ids = segment_ids(bounds)
    starts = np.flatnonzero(
        np.arange(len(word_ids)) + REPEAT_WINDOW <= bounds[text_ids + 1]
    )
    hashes = text_ids[starts].astype(np.uint64)
    for offset in range(REPEAT_WINDOW):
        hashes = mix64(hashes) + word_ids[starts + offset].astype(np.uint64)
    order = np.argsort(hashes)
    starts = starts[order[_has_equal_neighbor(hashes[order])]]
    windows = np.stack(
        [text_ids[starts], *(word_ids[starts + i] for i in range(REPEAT_WINDOW))]
    )
    order = np.lexsort(windows)
    starts = starts[order[_has_equal_neighbor(*windows[:, order])]]
    mask = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        mask[starts + offset] = True
    return mask


def _has_equal_neighbor(*columns: np.ndarray) -> np.ndarray:
    run_lengths = np.diff(run_offsets(*columns))
    return np.repeat(run_lengths > 1, run_lengths)
