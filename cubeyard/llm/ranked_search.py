"""Rank a corpus by BM25 for every benchmark item, without indexing the corpus.

This is a reverse search: an inverted index is built over the items and broadcast to every task.
Each document's term counts are scored against it to update a top-k heap per item, and the heaps of
all tasks are then merged. Texts are scanned once per block of items, and neither texts nor
postings are shuffled.

Scores are integers, so they do not depend on summation order or partitioning.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubeyard.llm.arrays import (
    lengths_to_offsets,
    chunks,
    segment_ids,
    slices_by_weight,
    ranges,
    run_offsets,
    segment_sums,
)
from cubeyard.llm.benchmark_items import (
    BLOCK_BYTES,
    Items,
    iter_item_blocks,
    lookup_term_ids,
)
from cubeyard.llm.frames import doc_id, materialize, text_bytes

POSTINGS_BATCH_SIZE = 1 << 18
# Pre-merge each item's heaps in this many salted buckets so no single task receives all of them.
MERGE_PARTITIONS = 64


class Bm25Params(NamedTuple):
    """Integer BM25 parameters: ``saturation`` is k1 * 10 and ``length_effect`` is b * 100."""

    saturation: int = 8
    length_effect: int = 90


class _InvertedIndex(NamedTuple):
    """Per-term IDF ``weights`` and item ``postings`` lists, delimited by the ``bounds`` offsets."""

    ids: pa.Array
    postings: np.ndarray
    bounds: np.ndarray
    weights: np.ndarray
    n_documents: int
    n_terms: int


def retrieve_top_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = 10,
    scoring: Bm25Params = Bm25Params(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each item's ``top`` documents as ``item_id``, 1-based ``rank``, ``doc_id``, ``score``.

    For a document of n terms, each distinct item term with term frequency tf contributes
    ``w * (10**9 * tf // (1000 * tf + saturation * m))``. Here ``m`` is ``100 - length_effect +
    length_effect * n * N // L`` and ``w`` is ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``,
    where N is the number of documents with at least one term, L is the total term count and df is
    the term's document frequency.

    Only positive scores are ranked, so null texts, empty texts and empty tables on either side
    produce no rows. Ties are broken by ascending ``doc_id``, nulls last. Every row of ``docs``
    counts as a document, including duplicates. Rows of ``items`` that share an ``item_id``, even a
    null one, form a single item with the union of their terms. Other columns are ignored.
    """
    if top < 1 or scoring.saturation < 0 or not 0 <= scoring.length_effect <= 100:
        raise ValueError(
            "top must be positive, saturation not negative, length_effect 0 to 100."
        )
    texts = docs.select(doc_id(), text_bytes().alias("text"))
    id_type = items.schema["item_id"].dataType.simpleString()
    ranked_dfs = (
        _rank_item_block(block, texts, top, scoring, id_type)
        for block in iter_item_blocks(items, block_bytes)
    )
    return reduce(DataFrame.unionByName, ranked_dfs)


def _rank_item_block(
    items: Items, texts: DataFrame, top: int, scoring: Bm25Params, id_type: str
) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    vocabulary = sc.broadcast(items.vocabulary)
    term_counts = texts.mapInArrow(
        partial(_count_terms, vocabulary),
        "doc_id long, n_terms long, terms array<int>, counts array<int>",
    )
    # The IDF weights need the counts of all documents before any document can be scored.
    term_counts = materialize(term_counts, "term-counts")
    index = sc.broadcast(tuple(_build_index(items, term_counts)))
    top_k_df = term_counts.mapInArrow(
        partial(_top_k_per_partition, index, top, scoring),
        f"item_id {id_type}, doc_id long, score long",
    )
    for partition_cols in (
        ["item_id", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTITIONS))],
        ["item_id"],
    ):
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
        top_k_df = top_k_df.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= top
        )
    ranked_df = materialize(
        top_k_df.select("item_id", "rank", "doc_id", "score"), "ranked-documents"
    )
    vocabulary.destroy()
    index.destroy()
    return ranked_df


def _count_terms(
    vocabulary: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's length and vocabulary term frequencies, skipping those with no terms."""
    stride = len(vocabulary.value) + 1
    for batch in batches:
        for rows, texts in chunks(batch["text"]):
            term_ids, doc_offsets = lookup_term_ids(texts, vocabulary.value)
            doc_term_keys = np.sort(
                (segment_ids(doc_offsets) * stride + term_ids)[term_ids >= 0]
            )
            key_offsets = run_offsets(doc_term_keys)
            doc_idx, term_id = np.divmod(doc_term_keys[key_offsets[:-1]], stride)
            list_offsets = np.searchsorted(doc_idx, np.arange(texts.size + 1))
            columns = {
                "doc_id": batch["doc_id"][rows],
                "n_terms": np.diff(doc_offsets),
                "terms": pa.ListArray.from_arrays(
                    list_offsets, term_id.astype(np.int32)
                ),
                "counts": pa.ListArray.from_arrays(
                    list_offsets, np.diff(key_offsets).astype(np.int32)
                ),
            }
            yield pa.record_batch(columns).filter(columns["n_terms"] > 0)


def _build_index(items: Items, term_counts: DataFrame) -> _InvertedIndex:
    """Build the block's inverted index, collecting at most one row per term to the driver."""
    n_documents, n_terms = term_counts.selectExpr(
        "count(*)", "coalesce(sum(n_terms), 0)"
    ).first()
    doc_freqs = (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    weights = np.zeros(len(items.vocabulary), np.int64)
    weights[doc_freqs["term"].to_numpy()] = [
        math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))
        for doc_freq in doc_freqs["count"].to_pylist()
    ]
    stride = len(items.ids) + 1
    term_item_keys = np.unique(
        items.terms * stride + items.item_of[segment_ids(items.bounds)]
    )
    term_ids, postings = np.divmod(term_item_keys, stride)
    offsets = np.searchsorted(term_ids, np.arange(len(weights) + 1))
    return _InvertedIndex(items.ids, postings, offsets, weights, n_documents, n_terms)


def _top_k_per_partition(
    shared: Broadcast, top: int, scoring: Bm25Params, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each item's top documents in one partition, using min-heaps (worst entry first)."""
    index = _InvertedIndex(*shared.value)
    heaps = [[] for _ in range(len(index.ids))]
    min_scores = np.ones(len(index.ids), np.int64)
    for batch in batches:
        for doc_ids, scores in _compute_scores(batch, index, scoring):
            for row, item in np.argwhere(scores >= min_scores).tolist():
                heap, candidate_id = heaps[item], doc_ids[row]
                entry = (
                    scores.item(row, item),
                    -math.inf if candidate_id is None else -candidate_id,
                )
                (heapq.heappush if len(heap) < top else heapq.heappushpop)(heap, entry)
                if len(heap) == top:
                    min_scores[item] = heap[0][0]
    entries = [entry for heap in heaps for entry in heap]
    yield pa.record_batch(
        {
            "item_id": index.ids.take(
                segment_ids(lengths_to_offsets([len(heap) for heap in heaps]))
            ),
            "doc_id": pa.array(
                [None if key == -math.inf else -key for _, key in entries], "int64"
            ),
            "score": pa.array([score for score, _ in entries], "int64"),
        }
    )


def _compute_scores(
    term_counts: pa.RecordBatch, index: _InvertedIndex, scoring: Bm25Params
) -> Iterator[tuple[list[int | None], np.ndarray]]:
    """Yield document ids and their document-by-item score matrix, in small batches."""
    terms, counts = (
        term_counts[name].flatten().to_numpy() for name in ("terms", "counts")
    )
    offsets = lengths_to_offsets(term_counts["terms"].value_lengths().to_numpy())
    # Use Python integers because the product would overflow int64 on a large corpus.
    b = scoring.length_effect
    doc_lengths = term_counts["n_terms"].to_numpy().astype(object)
    norms = (100 - b + b * doc_lengths * index.n_documents // index.n_terms).astype(
        np.int64
    )
    n_items = len(index.ids)
    n_postings = np.diff(index.bounds)[terms]
    for rows in slices_by_weight(
        segment_sums(n_postings, offsets) + n_items, POSTINGS_BATCH_SIZE
    ):
        term_slice = slice(offsets[rows.start], offsets[rows.stop])
        row = segment_ids(offsets[rows.start : rows.stop + 1])
        term = terms[term_slice]
        tf = counts[term_slice].astype(np.int64)
        fanout = n_postings[term_slice]
        saturated_tf = 10**9 * tf // (1000 * tf + scoring.saturation * norms[rows][row])
        flat_idx = (
            np.repeat(row * n_items, fanout)
            + index.postings[ranges(index.bounds[term], fanout)]
        )
        scores = np.zeros((rows.stop - rows.start, n_items), np.int64)
        np.add.at(
            scores.reshape(-1),
            flat_idx,
            np.repeat(index.weights[term] * saturated_tf, fanout),
        )
        yield term_counts["doc_id"][rows].to_pylist(), scores
