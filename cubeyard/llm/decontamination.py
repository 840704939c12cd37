"""Find and remove corpus passages that overlap with benchmark items.

A generalized suffix automaton is built from the items' normalized words and broadcast to every
task. Streaming a text through it gives the longest match ending at each word. A match is a leak if
it reaches the length threshold or the coverage threshold, a fraction of one item's words.

The smaller of the two thresholds is an item's *window* size, and its windows are its word n-grams
of that size. Each state maps to the windows it ends with, which identify the leaked items.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeyard.llm.arrays import (
    Texts,
    lengths_to_offsets,
    chunks,
    segment_ids,
    ranges,
    run_offsets,
    segment_sums,
)
from cubeyard.llm.benchmark_items import (
    BLOCK_BYTES,
    IS_TERM_BYTE,
    Items,
    iter_item_blocks,
    lookup_term_ids,
)
from cubeyard.llm.frames import (
    doc_id,
    temp_column_name,
    materialize,
    text_bytes,
    with_struct_fields,
)
from cubeyard.llm.suffix_automaton import SuffixAutomaton
from cubeyard.plans.joins import lookup_join

SPANS_SCHEMA = "array<struct<start: long, end: long>>"


class LeakThresholds(NamedTuple):
    """A match is a leak if it spans ``length`` words or a ``coverage`` fraction of an item."""

    length: int = 10
    coverage: float = 1.0


class _WindowIndex(NamedTuple):
    """Index of distinct windows, encoded in sorted ``keys`` as ``state * stride + size``.

    ``bounds`` holds each window's offsets into ``items``. Per state, ``inherited`` is the longest
    window reachable through suffix links, or -1, and ``needed`` is the minimum length at which a
    match contains a window.
    """

    stride: int
    keys: np.ndarray
    items: np.ndarray
    bounds: np.ndarray
    inherited: np.ndarray
    needed: np.ndarray

    def longest(self, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the longest window that is a suffix of each match, or -1."""
        search_keys = states * self.stride + np.minimum(lengths, self.stride - 1)
        candidates = np.searchsorted(self.keys, search_keys, "right") - 1
        is_same_state = (candidates >= 0) & (
            self.keys[candidates] // self.stride == states
        )
        return np.where(is_same_state, candidates, self.inherited[states])

    def items_in(self, windows: np.ndarray) -> np.ndarray:
        """Return the distinct items that have any of these windows, or a suffix window of one."""
        matched_items = []
        while len(windows := np.unique(windows[windows >= 0])):
            starts = self.bounds[windows]
            matched_items.append(
                self.items[ranges(starts, self.bounds[windows + 1] - starts)]
            )
            states, sizes = np.divmod(self.keys[windows], self.stride)
            windows = self.longest(states, sizes - 1)
        return np.unique(np.concatenate(matched_items))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or overwrite columns describing each document's overlap with the benchmark ``items``.

    The columns are ``n_words``, ``n_hit`` (words inside a leak), ``longest_leak`` (word count of
    the longest match that ends with a leak), ``spans`` (UTF-8 byte ranges of the leaked words) and
    ``item_ids`` (leaked items in ascending order). Words are tokenized as in ``benchmark_items``,
    so matching ignores case and punctuation.

    Null and empty texts have no words, and an empty ``items`` table produces no leaks. Rows are
    evaluated independently, including duplicates, and empty input gives empty output. Rows of
    ``items`` that share an ``item_id`` are separate texts of one item, and a null ID is reported
    like any other.

    No shuffle is needed if the items fit in one block. Each additional block adds a pass over the
    texts, whose results are joined to the documents at the end.
    """
    if thresholds.length < 1 or not 0 < thresholds.coverage <= 1:
        raise ValueError(
            "The length limit must be positive, and the coverage limit a share."
        )
    id_type = items.schema["item_id"].dataType.simpleString()
    key = temp_column_name("row")
    keyed = docs.withColumn(key, F.struct(doc_id(), F.sha2(text_bytes(), 256)))

    def match_block(block: Items, prior_spans: Column) -> Column:
        return _make_leak_finder(docs, block, thresholds, id_type)(
            text_bytes(), prior_spans
        )

    null_spans = F.lit(None).cast(SPANS_SCHEMA)
    block_results = []
    blocks = iter_item_blocks(items, block_bytes)
    final_block = next(blocks)
    for block in blocks:
        matches = keyed.select(
            key, match_block(block, null_spans).alias("found")
        ).select(key, "found.*")
        block_results.append(
            materialize(matches.filter("n_hit > 0").dropDuplicates([key]), "leaks")
        )
    if not block_results:
        return with_struct_fields(docs, match_block(final_block, null_spans))
    prior_col = temp_column_name("before")
    merged_leaks = F.struct(
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.flatten(F.collect_list("item_ids")).alias("item_ids"),
        F.max("longest_leak").alias("longest_leak"),
    )
    prior_leaks = (
        reduce(DataFrame.union, block_results)
        .groupBy(key)
        .agg(merged_leaks.alias(prior_col))
    )
    joined = lookup_join(keyed, prior_leaks, [key])
    item_ids = F.concat("item_ids", F.coalesce(F.col(prior_col)["item_ids"], F.array()))
    longest_leak = F.greatest("longest_leak", F.col(prior_col)["longest_leak"])
    return (
        with_struct_fields(joined, match_block(final_block, F.col(prior_col)["spans"]))
        .withColumns({"item_ids": F.sort_array(item_ids), "longest_leak": longest_leak})
        .drop(key, prior_col)
    )


def remove_leaks(
    docs: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    max_hit_ratio: float = 0.5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans reported by ``find_leaks`` from each document's ``text``.

    A document is dropped if its fraction of leaked words exceeds ``max_hit_ratio``. Clean and null
    texts and all other columns are unchanged. Matching runs on the original text only, so new
    matches formed by removing a span are not detected.
    """
    row_col = temp_column_name("document")
    packed = docs.select("doc_id", "text", F.struct("*").alias(row_col))
    with_leaks = find_leaks(packed, items, thresholds, block_bytes)
    # Binding the text to a lambda variable keeps Spark from copying it for every span.
    remove_spans_sql = """transform(array(binary(text)), whole -> array_join(zip_with(
        array_prepend(spans.end, 0L), array_append(spans.start, bigint(length(whole))),
        (first, stop) -> string(substring(whole, int(first) + 1, int(stop - first)))), ''))[0]"""
    cleaned_text = F.when(F.col("n_hit") > 0, F.expr(remove_spans_sql)).otherwise(
        F.col("text")
    )
    filtered = with_leaks.filter(F.col("n_hit") <= max_hit_ratio * F.col("n_words"))
    return filtered.select(
        F.col(row_col).withField("text", cleaned_text).alias(row_col)
    ).select(f"{row_col}.*")


def _make_leak_finder(
    docs: DataFrame, items: Items, thresholds: LeakThresholds, id_type: str
):
    """Build a UDF that finds leaks in a text, given the spans already found by other blocks."""
    automaton = SuffixAutomaton.of(items.terms, items.bounds)
    payload = (
        items.ids,
        items.vocabulary,
        tuple(automaton),
        tuple(_build_window_index(items, automaton, thresholds)),
    )
    broadcast = docs.sparkSession.sparkContext.broadcast(payload)

    @F.arrow_udf(
        f"n_words long, n_hit long, longest_leak long, spans {SPANS_SCHEMA}, item_ids array<{id_type}>"
    )
    def match_leaks(texts: pa.Array, prior_spans: pa.Array) -> pa.Array:
        ids, vocabulary, automaton, windows = broadcast.value
        matcher = _LeakMatcher(
            ids, vocabulary, SuffixAutomaton(*automaton), _WindowIndex(*windows)
        )
        results = [
            matcher.read(chunk, prior_spans[rows]) for rows, chunk in chunks(texts)
        ]
        return pa.concat_arrays(results)

    # Otherwise a downstream filter on the result would evaluate the UDF twice per text.
    return match_leaks.asNondeterministic()


def _build_window_index(
    items: Items, automaton: SuffixAutomaton, thresholds: LeakThresholds
) -> _WindowIndex:
    """Index each window's state by running the items through the automaton with capped lengths."""
    coverage_lengths = np.ceil(
        np.round(thresholds.coverage * np.diff(items.bounds), 9)
    ).astype(np.int64)
    text_idx = segment_ids(items.bounds)
    stride = thresholds.length + 1
    window_sizes = np.clip(coverage_lengths, 1, thresholds.length)[text_idx]
    states, lengths = automaton.longest_matches(items.terms, items.bounds, window_sizes)
    pairs = np.column_stack((states * stride + window_sizes, items.item_of[text_idx]))
    keys, item_indices = np.unique(pairs[lengths == window_sizes], axis=0).T
    bounds = run_offsets(keys)
    keys = keys[bounds[:-1]]
    longest = np.full(len(automaton.links), -1)
    min_lengths = np.full(len(automaton.links), 2**62)
    np.maximum.at(longest, keys // stride, np.arange(len(keys)))
    np.minimum.at(min_lengths, keys // stride, keys % stride)
    inherited = [-1] * len(longest)
    direct = longest.tolist()
    suffix_links = automaton.links.tolist()
    for state in np.argsort(automaton.depths)[1:].tolist():
        inherited[state] = (
            direct[link]
            if direct[link := suffix_links[state]] >= 0
            else inherited[link]
        )
    inherited = np.array(inherited, np.int32)
    return _WindowIndex(
        stride,
        keys,
        item_indices,
        bounds,
        inherited,
        np.where(inherited < 0, min_lengths, 1),
    )


class _LeakMatcher(NamedTuple):
    """Per-task state for matching texts against one block of benchmark items."""

    ids: pa.Array
    vocabulary: pa.Array
    automaton: SuffixAutomaton
    windows: _WindowIndex

    def read(self, texts: Texts, prior_spans: pa.ListArray) -> pa.StructArray:
        term_ids, bounds = lookup_term_ids(texts, self.vocabulary)
        states, lengths = self.automaton.longest_matches(term_ids, bounds)
        leak_ends = np.flatnonzero(lengths >= self.windows.needed[states])
        windows = self.windows.longest(states[leak_ends], lengths[leak_ends])
        text_idx = np.searchsorted(bounds, leak_ends, "right") - 1
        longest_leak = np.zeros(texts.size, np.int64)
        window_sizes = self.windows.keys[windows] % self.windows.stride
        np.maximum.at(longest_leak, text_idx, lengths[leak_ends])

        starts, stops = _word_byte_offsets(texts)
        flat_spans = prior_spans.flatten()
        text_offsets = texts.bounds[prior_spans.value_parent_indices()]
        prior_starts, prior_stops = (
            np.searchsorted(starts, field.to_numpy() + text_offsets)
            for field in flat_spans.flatten()
        )
        is_hit = _coverage_mask(
            np.append(leak_ends + 1 - window_sizes, prior_starts),
            np.append(leak_ends + 1, prior_stops),
            len(term_ids),
        )
        columns = {
            "n_words": np.diff(bounds),
            "n_hit": segment_sums(is_hit, bounds),
            "longest_leak": longest_leak,
            "spans": _hits_to_spans(
                np.flatnonzero(is_hit), bounds, starts, stops, texts
            ),
            "item_ids": self._item_ids(text_idx, windows, texts.size),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _item_ids(
        self, text_idx: np.ndarray, windows: np.ndarray, n_texts: int
    ) -> pa.ListArray:
        counts = np.zeros(n_texts, np.int64)
        id_arrays = [self.ids[:0]]
        for start, stop in pairwise(run_offsets(text_idx)):
            ids = self.ids.take(self.windows.items_in(windows[start:stop]))
            id_arrays.append(ids.sort(null_placement="at_start"))
            counts[text_idx[start]] = len(ids)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), pa.concat_arrays(id_arrays)
        )


def _word_byte_offsets(texts: Texts) -> Iterator[np.ndarray]:
    """Return the start (inclusive) and stop (exclusive) byte offsets of each word."""
    in_word = np.concatenate(([False], IS_TERM_BYTE.take(texts.data), [False]))
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[texts.bounds] = True
    return map(np.flatnonzero, (is_boundary & in_word[1:], is_boundary & in_word[:-1]))


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def _hits_to_spans(
    hits: np.ndarray,
    bounds: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    texts: Texts,
) -> pa.ListArray:
    """Merge consecutive leaked words into byte spans relative to the start of each text."""
    text_idx = np.searchsorted(bounds, hits, "right") - 1
    runs = run_offsets(text_idx, hits - np.arange(len(hits)))
    first_word = hits[runs[:-1]]
    last_word = hits[runs[1:] - 1]
    text_idx = text_idx[runs[:-1]]
    span_bounds = [
        starts[first_word] - texts.bounds[text_idx],
        stops[last_word] - texts.bounds[text_idx],
    ]
    offsets = np.searchsorted(text_idx, np.arange(texts.size + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    )
