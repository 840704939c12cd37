"""Tokenize benchmark items into terms, in blocks small enough to broadcast.

A term is a run of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubeyard.llm.arrays import Texts
from cubeyard.llm.frames import materialize, text_bytes

BLOCK_BYTES = 4 << 20
# Added to each row's text size, so that the row count of a block is bounded too.
ROW_OVERHEAD_BYTES = 64

IS_TERM_BYTE = np.arange(256) >= 0x80
IS_TERM_BYTE[list((string.ascii_letters + string.digits).encode())] = True


class Items(NamedTuple):
    """Tokenized texts: ``terms`` holds indices into ``vocabulary``, with text offsets in ``bounds``.

    ``ids`` holds the distinct item ids, and ``item_of`` maps each text to its index in ``ids``.
    """

    ids: pa.Array
    item_of: np.ndarray
    vocabulary: pa.Array
    terms: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "Items":
        """Build from a table with an ``item_id`` column and a non-null ``text`` column."""
        ids = rows["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        terms, bounds = _tokenize_terms(Texts.of(rows["text"].combine_chunks()))
        term_ids, vocabulary = terms.numbered()
        item_indices = ids.indices.to_numpy().astype(np.int64)
        return cls(
            ids.dictionary, item_indices, vocabulary, term_ids.astype(np.int64), bounds
        )


def iter_item_blocks(
    items: DataFrame, block_bytes: int = BLOCK_BYTES
) -> Iterator[Items]:
    """Yield ``items`` in one or more lazily collected blocks. Rows with the same id share a block.

    Each block is smaller than ``block_bytes``, excluding its first item, whose size is unbounded.
    """
    distinct_df = items.select("item_id", text_bytes().alias("text")).distinct()
    size_sum = F.sum(F.length("text") + ROW_OVERHEAD_BYTES)
    total_bytes = distinct_df.agg(size_sum).first()[0] or 0
    if total_bytes <= block_bytes:
        yield Items.of(distinct_df.toArrow())
        return
    # Hash into buckets of roughly the target size, then split oversized buckets by running total.
    bucket = F.pmod(
        F.xxhash64("item_id"), F.lit(int(1.1 * total_bytes / block_bytes) + 1)
    )
    running_bytes = size_sum.over(Window.partitionBy(bucket).orderBy("item_id"))
    bucketed_df = distinct_df.withColumns(
        {"pile": bucket, "part": F.floor(running_bytes / block_bytes)}
    )
    bucketed_df = materialize(bucketed_df, "benchmark-items")
    for block in bucketed_df.select("pile", "part").distinct().collect():
        yield Items.of(
            bucketed_df.filter(f"pile = {block.pile} AND part = {block.part}").toArrow()
        )


def lookup_term_ids(
    texts: Texts, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's index in ``vocabulary`` (-1 if absent) and each text's term offsets."""
    terms, bounds = _tokenize_terms(texts)
    return pc.index_in(terms.to_arrow(), vocabulary).fill_null(-1).to_numpy(), bounds


def _tokenize_terms(texts: Texts) -> tuple[Texts, np.ndarray]:
    return texts.lowered().runs(IS_TERM_BYTE.take(texts.data))
