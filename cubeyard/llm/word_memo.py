"""Cache word encodings so that each distinct word is tokenized once.

Subword tokenizers spend nearly all their time on repeated words. If no token can span a word
boundary, a text's ids are the concatenation of its words' ids, which can be served from a cache.
"""

import gc
import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from cubeyard.llm.arrays import Texts, sliding_uint64, mix64
from cubeyard.llm.memory import release_unused

CHUNK_BYTES = 1 << 20
SLOT_BITS = 21
MEMO_BYTES = 40 << 20
# Up to this length, a word and its length pack into two 64-bit integers that form a unique key.
SHORT_WORD_BYTES = 15

T = TypeVar("T")


class WordCache:
    """Caches short words' encodings in a fixed-size hash table, evicting the old entry on collision.

    ``encode`` converts a list of words into a struct array with a list field ``ids``.
    """

    def __init__(self, encode: Callable[[list[str]], pa.StructArray]):
        self._encode = encode
        self._forget()

    def look_up(
        self, texts: Texts, split_mask: np.ndarray
    ) -> tuple[pa.StructArray, np.ndarray]:
        """Return the encoding of every word, and each text's offsets into the words.

        A word starts at the beginning of each text and at each byte where ``split_mask`` is true.
        """
        if self._encodings.nbytes > MEMO_BYTES:
            self._forget()
        is_word_start = np.append(split_mask, True)
        is_word_start[texts.bounds] = True
        words = Texts(texts.data, np.flatnonzero(is_word_start))
        head, tail, is_short = _pack_word_keys(words)
        slots = (mix64(head + tail * 0x9E3779B97F4A7C15) >> 64 - SLOT_BITS).view(
            np.int64
        )
        stored_head, stored_tail, encoding_idx = self._table.take(slots, axis=0).T
        misses = np.flatnonzero(
            (stored_head != head) | (stored_tail != tail) | ~is_short
        )
        uncached_words = words.to_arrow().take(misses).dictionary_encode()
        encoding_idx[misses] = uncached_words.indices.to_numpy() + len(self._encodings)
        self._add(uncached_words.dictionary.to_numpy(zero_copy_only=False))
        cacheable = misses[is_short[misses]]
        self._table[slots[cacheable]] = np.column_stack(
            (head[cacheable], tail[cacheable], encoding_idx[cacheable])
        )
        return self._encodings.take(encoding_idx), np.searchsorted(
            words.bounds, texts.bounds
        )

    def _add(self, uncached_words: np.ndarray) -> None:
        words = [word.decode(errors="replace") for word in uncached_words]
        batches = (
            self._encode(words[start : start + 4096])
            for start in range(0, len(words), 4096)
        )
        self._encodings = pa.concat_arrays([self._encodings, *batches])

    def _forget(self) -> None:
        self._table = np.zeros((1 << SLOT_BITS, 3), np.uint64)
        self._encodings = self._encode([])


def _pack_word_keys(words: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack each word into a two-part key, and flag the words that fit in it completely.

    The head holds the first eight bytes, and the tail holds the next seven plus the length.
    """
    lengths = np.diff(words.bounds)
    windows = sliding_uint64(words.data)
    masks = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
    head = windows[words.bounds[:-1]] & masks.take(lengths, mode="clip")
    tail = lengths.astype(np.uint64)
    long_idx = np.flatnonzero(lengths > 8)
    tail_bytes = windows[words.bounds[long_idx] + 8] & masks.take(
        lengths[long_idx] - 8, mode="clip"
    )
    tail[long_idx] |= tail_bytes << 8
    return head, tail, lengths <= SHORT_WORD_BYTES


def concat_ids_by_text(encodings: pa.StructArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the ids returned by ``WordCache.look_up`` into one list per text."""
    ids = encodings.field("ids")
    return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)


def get_or_build_per_worker(broadcast: Broadcast, build: Callable[[bytes], T]) -> T:
    """Apply ``build`` to the file in a broadcast ``{"file": bytes}``, once per worker.

    Workers reuse a broadcast value across tasks, so the result is cached in that value.
    """
    if "built" not in broadcast.value:
        # A reference cycle may still be keeping an earlier job's tokenizer alive.
        gc.collect()
        release_unused()
        broadcast.value["built"] = build(broadcast.value["file"])
    return broadcast.value["built"]


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, defaulting to ``default_name`` under ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the tokenizer's path, or set TOKENIZER_DIR.")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def set_tokenizer_threads(n_threads: int) -> None:
    """Limit the thread count of the tokenizers library, which uses every core by default."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(n_threads > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(n_threads)
