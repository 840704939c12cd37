"""Array helpers used within a task: text byte buffers, ragged ranges and hashing."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cubeyard.llm.memory import release_unused

# Tasks process texts in chunks of this size to bound memory usage and improve CPU cache locality.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 4096
RELEASE_BYTES = 8 << 20


class Texts(NamedTuple):
    """Byte strings in a contiguous buffer: string ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        _, offsets, data = (binary := strings.cast(pa.large_binary())).buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def size(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), self.size, buffers)

    def words(self) -> tuple["Texts", np.ndarray]:
        """Split on ASCII whitespace, returning the words and each text's offsets into them."""
        return self.runs(self.in_words())

    def in_words(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    def runs(self, mask: np.ndarray) -> tuple["Texts", np.ndarray]:
        """Return the runs of bytes selected by ``mask`` and each text's offsets into them."""
        is_run_start = mask.copy()
        is_run_start[1:] &= ~mask[:-1]
        text_starts = self.bounds[self.bounds < len(self.data)]
        is_run_start[text_starts] = mask[text_starts]
        run_bytes = self.data[mask]
        words = Texts(
            run_bytes, np.append(np.flatnonzero(is_run_start[mask]), len(run_bytes))
        )
        return words, np.searchsorted(np.flatnonzero(is_run_start), self.bounds)

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return Texts(self.data | (is_upper.view(np.uint8) << 5), self.bounds)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the strings, returning the indices and the dictionary."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each string."""
        lengths = np.diff(self.bounds)
        block_counts = (lengths + 7) // 8
        string_idx = np.repeat(np.arange(self.size), block_counts)
        block_idx = ranges(0, block_counts)
        values = sliding_uint64(self.data)[self.bounds[string_idx] + 8 * block_idx]
        values <<= (8 * np.maximum(8 * block_idx + 8 - lengths[string_idx], 0)).astype(
            np.uint64
        )
        mixed = mix64(values ^ mix64(block_idx.astype(np.uint64) + 1))
        return mix64(
            segment_sums(mixed, lengths_to_offsets(block_counts))
            + lengths.astype(np.uint64)
        )


def chunks(strings: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[slice, Texts]]:
    """Yield chunks of consecutive rows of about ``size`` bytes; a longer text gets its own chunk.

    Unused memory from earlier chunks is released after every ``RELEASE_BYTES`` of input.
    """
    bounds = Texts.of(strings).bounds
    start = 0
    release_at = 0
    while start < len(strings):
        if bounds[start] >= release_at:
            release_unused()
            release_at = bounds[start] + RELEASE_BYTES
        max_stop = int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1
        rows = slice(start, min(max(max_stop, start + 1), start + CHUNK_ROWS))
        yield rows, Texts.of(strings[rows])
        start = rows.stop


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input sorted by numeric ``keys`` so that no group spans two batches."""
    pending = None
    for batch in batches:
        incoming = pa.Table.from_batches([batch])
        rows = incoming if pending is None else pa.concat_tables([pending, incoming])
        if rows.num_rows:
            last_group_start = run_offsets(*(rows[key].to_numpy() for key in keys))[-2]
            pending = rows.slice(last_group_start)
            if last_group_start:
                yield rows.slice(0, last_group_start)
    if pending is not None:
        yield pending


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each segment; empty segments sum to zero."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[bounds])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def slices_by_weight(weights: np.ndarray, size: int) -> Iterator[slice]:
    """Split into slices whose total weight, excluding each one's last element, is at most ``size``."""
    bounds = run_offsets(lengths_to_offsets(weights)[:-1] // size).tolist()
    return map(slice, bounds, bounds[1:])


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window starting at each position as a little-endian uint64."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
