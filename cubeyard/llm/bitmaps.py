"""Compressed bitmaps over the documents of one block, processed in batches of thousands.

Like a Roaring bitmap container (Chambi, Lemire, Kaser and Godin, 2016), each is stored as a sorted
array of members (sparse) or a bitset (dense), whichever is smaller. Its length identifies which.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cubeyard.llm.arrays import (
    Texts,
    lengths_to_offsets,
    segment_ids,
    ranges,
    run_offsets,
    segment_sums,
)

# Exclusive upper bound on member values.
BITMAP_WIDTH = 4096
WORD_DTYPE = np.dtype("<u2")
BITSET_WORDS = BITMAP_WIDTH // 16


class Bitmaps(NamedTuple):
    """Bitmaps in a contiguous buffer: bitmap ``i`` is ``words[bounds[i]:bounds[i + 1]]``."""

    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, members: np.ndarray, bounds: np.ndarray) -> "Bitmaps":
        """Build one bitmap per ascending segment of ``members``, as delimited by ``bounds``."""
        sizes = np.diff(bounds)
        is_dense = sizes >= BITSET_WORDS
        in_bitset = np.repeat(is_dense, sizes)
        bitsets = _build_bitsets(
            segment_ids(lengths_to_offsets(sizes[is_dense])),
            members[in_bitset],
            is_dense.sum(),
        )
        return _assemble_bitmaps(
            np.minimum(sizes, BITSET_WORDS), members[~in_bitset], bitsets
        )

    @classmethod
    def from_arrow(cls, binaries: pa.Array) -> "Bitmaps":
        serialized = Texts.of(binaries)
        return cls(
            serialized.data.view(WORD_DTYPE), serialized.bounds // WORD_DTYPE.itemsize
        )

    @classmethod
    def joined(cls, parts: Sequence["Bitmaps"]) -> "Bitmaps":
        """Concatenate the bitmaps of all ``parts`` in order."""
        lengths = np.concatenate([np.diff(part.bounds) for part in parts])
        return cls(
            np.concatenate([part.words for part in parts]), lengths_to_offsets(lengths)
        )

    def to_arrow(self) -> pa.Array:
        serialized = Texts(self.words.view(np.uint8), self.bounds * WORD_DTYPE.itemsize)
        return serialized.to_arrow().cast(pa.binary())

    def take(self, indices: np.ndarray) -> "Bitmaps":
        lengths = np.diff(self.bounds)[indices]
        return Bitmaps(
            self.words[ranges(self.bounds[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def popcounts(self) -> np.ndarray:
        """Return the cardinality of each bitmap."""
        counts, (is_dense, bitsets, _) = np.diff(self.bounds), self._parts()
        counts[is_dense] = np.bitwise_count(bitsets).sum(axis=1)
        return counts

    def members(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all postings as parallel arrays of bitmap indices and members, in no set order."""
        is_dense, bitsets, sparse_members = self._parts()
        bit_positions = np.flatnonzero(
            np.unpackbits(bitsets.view(np.uint8), bitorder="little")
        )
        sparse_ids = np.repeat(
            np.flatnonzero(~is_dense), np.diff(self.bounds)[~is_dense]
        )
        dense_ids = np.flatnonzero(is_dense)[bit_positions // BITMAP_WIDTH]
        return np.append(sparse_ids, dense_ids), np.append(
            sparse_members, bit_positions % BITMAP_WIDTH
        )

    def merged(self, bounds: np.ndarray) -> "Bitmaps":
        """Return the union (bitwise OR) of each group of bitmaps delimited by ``bounds``."""
        (was_dense, bitsets, sparse_members), lengths = self._parts(), np.diff(
            self.bounds
        )
        group_ids = segment_ids(bounds)
        is_dense = segment_sums(lengths, bounds) >= BITSET_WORDS
        member_groups = np.repeat(group_ids[~was_dense], lengths[~was_dense])
        bitset_rows = np.cumsum(is_dense) - 1
        in_bitset = is_dense[member_groups]
        merged = _build_bitsets(
            bitset_rows[member_groups[in_bitset]],
            sparse_members[in_bitset],
            is_dense.sum(),
        )
        np.bitwise_or.at(
            merged.view(np.uint64),
            bitset_rows[group_ids[was_dense]],
            bitsets.view(np.uint64),
        )
        keys = np.sort(
            member_groups[~in_bitset] * BITMAP_WIDTH + sparse_members[~in_bitset]
        )
        keys = keys[run_offsets(keys)[:-1]]
        sizes = np.where(
            is_dense,
            BITSET_WORDS,
            np.bincount(keys // BITMAP_WIDTH, minlength=len(is_dense)),
        )
        return _assemble_bitmaps(sizes, keys % BITMAP_WIDTH, merged)

    def _parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of the dense bitmaps, their bitsets as matrix rows, and the sparse members."""
        lengths = np.diff(self.bounds)
        is_dense = lengths == BITSET_WORDS
        in_bitset = np.repeat(is_dense, lengths)
        return (
            is_dense,
            self.words[in_bitset].reshape(-1, BITSET_WORDS),
            self.words[~in_bitset],
        )


def _build_bitsets(rows: np.ndarray, members: np.ndarray, n_rows: int) -> np.ndarray:
    flags = np.zeros(n_rows * BITMAP_WIDTH, bool)
    flags[rows * BITMAP_WIDTH + members] = True
    return (
        np.packbits(flags, bitorder="little").view(WORD_DTYPE).reshape(-1, BITSET_WORDS)
    )


def _assemble_bitmaps(
    lengths: np.ndarray, sparse_members: np.ndarray, bitsets: np.ndarray
) -> Bitmaps:
    in_bitset = np.repeat(lengths == BITSET_WORDS, lengths)
    words = np.empty(len(in_bitset), WORD_DTYPE)
    words[in_bitset], words[~in_bitset] = bitsets.reshape(-1), sparse_members
    return Bitmaps(words, lengths_to_offsets(lengths))
