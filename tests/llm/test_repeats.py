"""Tests for repeated-substring removal against a brute-force sliding-window count."""

import os
import random
from collections import Counter
from itertools import compress, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cubeyard.llm import bwt, frames, repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    make_docs_df,
    make_random_text,
    load_sample_texts,
    add_conflicting_columns,
)
from tests.support import collect_sorted


def reference_removal(texts: list[str | None], length: int) -> list[tuple[list, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        d[i : i + length] for d in encoded for i in range(len(d) - length + 1)
    )
    results = []
    for data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                removed_mask[i : i + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.item)
            if is_removed
        ]
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append(([(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


def reference_keep_first(texts: list[str], length: int) -> list[str]:
    seen, results = set(), []
    for text in texts:
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            removed_mask[i : i + length] |= text[i : i + length] in seen
            seen.add(text[i : i + length])
        results.append("".join(compress(text, ~removed_mask)))
    return results


def assert_matches_reference(spark, texts, length):
    rows_by_id = collect_by_doc_id(
        repeats.remove_repeats(make_corpus_df(spark, texts), length)
    )
    for doc_id, expected in enumerate(reference_removal(texts, length)):
        assert (
            [tuple(span) for span in rows_by_id[doc_id].spans],
            rows_by_id[doc_id].kept,
        ) == expected, doc_id


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 9]), min_size=1),
    st.integers(1, 40),
)
def test_bounded_lcp_array_matches_brute_force(parts, limit):
    data = b"".join(parts)
    text = np.frombuffer(data, np.uint8)
    circular_data = data * (limit + 1)
    suffix_array = bwt.build_circular_suffix_array(text, limit)
    windows = [circular_data[start : start + limit] for start in suffix_array]
    assert windows == sorted(windows)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(windows, windows[1:])),
    ]
    assert bwt.bounded_lcp_array(text[suffix_array - 1], limit).tolist() == expected


def test_length_threshold_is_exact_and_repeats_do_not_span_documents(spark):
    at_threshold, below_threshold, repeated_within_doc, split_across_docs = (
        make_random_text(100, seed) for seed in range(4)
    )
    texts = [
        *load_sample_texts(),
        *EDGE_CASE_TEXTS,
        *(
            f"{make_random_text(40, 10 + n)}{delimiter}{at_threshold[:400]}{delimiter}"
            for n, delimiter in enumerate("XY")
        ),
        *(f"{delimiter}{below_threshold[:399]}{delimiter}" for delimiter in "XY"),
        f"{repeated_within_doc}X{make_random_text(80, 20)}Y{repeated_within_doc}",
        *(split_across_docs[:500], split_across_docs[:250], split_across_docs[250:500]),
        *(
            "x" * 400,
            "y" * 401,
            "é" * 201,
            make_random_text(9000, 30) + at_threshold[:400],
        ),
    ]
    assert_matches_reference(spark, texts, 400)


@pytest.mark.parametrize("length", [12, 64])
def test_splitting_hot_keys_finds_all_repeats(spark, monkeypatch, as_if_large, length):
    for name, value in (
        ("RUNS_PER_KEY_AND_SHARD", 6),
        ("PLACE_WINDOWS", 50),
        ("HASHED_AT_ONCE", 300),
    ):
        monkeypatch.setattr(repeats, name, value)
    monkeypatch.setattr(repeats, "TRANSFORM_BYTES", 2000)
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 20)
    rng = random.Random(length)
    passages = [
        make_random_text(30, seed)[:size]
        for seed, size in enumerate((length - 3, length, 3 * length))
    ]

    def make_noise() -> str:
        return "".join(rng.choices("ABCD", k=rng.randrange(length)))

    texts = [make_noise() + rng.choice(passages) + make_noise() for _ in range(200)]
    texts += [*[texts[0] * 2] * 40, "z" * 3000, "xyz" * 500]
    assert_matches_reference(spark, texts, length)
    deduplicated_df = repeats.strip_repeats_from_text(
        make_corpus_df(spark, texts), length, keep_first=True
    )
    assert collect_sorted(deduplicated_df) == list(
        enumerate(reference_keep_first(texts, length))
    )


def test_strip_repeats_preserves_columns_and_utf8_boundaries(spark):
    shared, unique, repeated = (make_random_text(30, seed) for seed in range(3))
    rows = [
        (1, f"A{shared}é!"),
        (1, f"B{shared}è?"),
        (None, unique),
        (None, None),
        *[(2, repeated)] * 2,
    ]
    docs_df = add_conflicting_columns(
        make_docs_df(spark, rows), "start", "doc", "spans", "bytes"
    )
    stripped_df = repeats.strip_repeats_from_text(docs_df, 100)
    assert stripped_df.columns == docs_df.columns
    expected = [(None, None), (None, unique), (1, "A!"), (1, "B?"), (2, ""), (2, "")]
    assert collect_sorted(stripped_df, "doc_id", "text", "start") == [
        (*row, "mine") for row in expected
    ]
    keep_first_rows = collect_sorted(
        repeats.strip_repeats_from_text(docs_df, 100, keep_first=True), "text"
    )
    assert [
        sum(passage in (text or "") for (text,) in keep_first_rows)
        for passage in (shared, repeated)
    ] == [1, 2]


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(make_docs_df(spark, [])).count() == 0
