"""Find equal fixed-length substrings in a text shard using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values of adjacent suffixes are computed in increasing order by
breadth-first backward extension of BWT intervals (Beller, Gog, Ohlebusch and Schnattinger,
"Computing the longest common prefix array based on the Burrows-Wheeler transform"). The search
stops at the requested length: adjacent suffixes with no LCP value by then share at least that
many bytes.
"""

import numpy as np

from cubeyard.llm.arrays import sliding_uint64, segment_ids, ranges, run_offsets


def window_equivalence_classes(text: np.ndarray, length: int) -> np.ndarray:
    """Return a class ID per position, equal exactly where the next ``length`` bytes are equal.

    The text is treated as circular, so it needs no sentinel and may contain any byte.
    """
    suffix_array = build_circular_suffix_array(text, length)
    lcp = bounded_lcp_array(text[suffix_array - 1], length)
    classes = np.empty(len(text), np.int32)
    classes[suffix_array] = np.cumsum(lcp < length, dtype=np.int32)
    return classes


def build_circular_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a circular suffix array by prefix doubling, sorted on at least ``depth`` bytes."""
    size = len(text)
    keys = sliding_uint64(np.resize(text, size + 7))[:size].byteswap()
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int32)
    tied, prefix_len = np.arange(size), 8
    while True:
        # After the first pass only ties are out of order, so a merge sort is fastest.
        order = np.argsort(keys, kind="quicksort" if prefix_len == 8 else "stable")
        suffix_array[tied] = starts = suffix_array[tied[order]]
        group_offsets = run_offsets(keys[order])
        group_sizes = np.diff(group_offsets)
        rank[starts] = group_ranks = np.repeat(tied[group_offsets[:-1]], group_sizes)
        still_tied = np.repeat(group_sizes > 1, group_sizes)
        tied = tied[still_tied]
        if prefix_len >= depth or not len(tied):
            return suffix_array
        keys = group_ranks[still_tied] << 32 | rank.take(
            starts[still_tied] + prefix_len, mode="wrap"
        )
        prefix_len *= 2


def bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted rotation and its predecessor, capped at ``max_lcp``.

    Rotations with a given prefix form an interval. Prepending a byte to the prefix gives a new
    interval. If no shorter prefix's interval ended at its right boundary, the LCP at that boundary
    is the length of the original prefix. Only those intervals are extended further.
    Intervals are scanned by runs of equal bytes, which keeps repetitive texts cheap.
    """
    size = len(bwt)
    runs = run_offsets(bwt)
    run_ids = segment_ids(runs).astype(np.int32)
    symbols = bwt[runs[:-1]]
    by_symbol = np.argsort(symbols, kind="stable")
    # The LF mapping shifts all rows of a run by the same offset.
    run_lengths = np.diff(runs)[by_symbol]
    lf_shift = np.empty(len(symbols), np.int32)
    lf_shift[by_symbol] = np.cumsum(run_lengths) - run_lengths - runs[by_symbol]
    same_symbol = symbols[by_symbol[1:]] == symbols[by_symbol[:-1]]
    prev_run = np.full(len(symbols), -1, np.int32)
    next_run = np.full(len(symbols), size, np.int32)
    prev_run[by_symbol[1:][same_symbol]] = by_symbol[:-1][same_symbol]
    next_run[by_symbol[:-1][same_symbol]] = by_symbol[1:][same_symbol]

    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, size]] = 0
    left, right = np.array([0]), np.array([size])
    for prefix_len in range(max_lcp):
        first_run = run_ids[left]
        last_run = run_ids[right - 1]
        counts = last_run - first_run + 1
        run = ranges(first_run, counts)
        interval = np.repeat(np.arange(len(left)), counts)
        start_idx = np.flatnonzero(prev_run[run] < first_run[interval])
        end_idx = np.flatnonzero(next_run[run] > last_run[interval])
        start_runs = run[start_idx]
        end_runs = run[end_idx]
        # The new intervals are disjoint, so sorting aligns their left and right boundaries.
        left = np.sort(
            np.maximum(runs[start_runs], left[interval[start_idx]])
            + lf_shift[start_runs]
        )
        right = np.sort(
            np.minimum(runs[end_runs + 1], right[interval[end_idx]])
            + lf_shift[end_runs]
        )
        is_new = lcp[right] == max_lcp
        left, right = left[is_new], right[is_new]
        if not len(left):
            break
        lcp[right] = prefix_len
    return lcp[:size]
