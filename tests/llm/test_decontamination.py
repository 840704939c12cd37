"""Test benchmark leak detection against a brute-force n-gram search. All texts are synthetic."""

import math
import random
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cubeyard.llm import queries
from cubeyard.llm.arrays import lengths_to_offsets
from cubeyard.llm.decontamination import LeakThresholds, find_leaks, remove_leaks
from cubeyard.llm.suffix_automaton import LANE_LENGTH, SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    make_docs_df,
    make_random_text,
    load_sample_texts,
    add_conflicting_columns,
)
from tests.llm.test_ranked_search import make_benchmark_df, plain_terms
from tests.support import data_dir, get_physical_plan


def reference_leaks(
    texts: list, items: list[tuple], length=10, coverage=1.0
) -> list[tuple]:
    """Return (words, matched word positions, leaked item IDs) for each text."""
    item_ids_by_ngram, results = {}, []
    for item_id, text in items:
        words = plain_terms(text)
        size = min(length, math.ceil(coverage * len(words)))
        for start in range(len(words) - size + 1) if words else ():
            item_ids_by_ngram.setdefault(tuple(words[start : start + size]), set()).add(
                item_id
            )
    sizes = set(map(len, item_ids_by_ngram))
    for words in map(plain_terms, texts):
        hit_positions, leaked_ids = set(), set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    leaked_ids |= item_ids
        results.append((words, hit_positions, leaked_ids))
    return results


def assert_equals_brute_force(
    leaks_df, texts: list, items: list[tuple], *thresholds
) -> None:
    rows = collect_by_doc_id(leaks_df)
    for doc_id, (words, hit_positions, leaked_ids) in enumerate(
        reference_leaks(texts, items, *thresholds)
    ):
        row, text_bytes = rows[doc_id], (texts[doc_id] or "").encode()
        assert (row.n_words, row.n_hit) == (len(words), len(hit_positions))
        assert row.item_ids == sorted(
            leaked_ids, key=lambda key: (key is not None, key)
        )
        span_words = [
            word
            for start, end in row.spans
            for word in plain_terms(text_bytes[start:end].decode())
        ]
        assert span_words == [words[pos] for pos in sorted(hit_positions)]
        assert len(row.spans) == sum(
            pos - 1 not in hit_positions for pos in hit_positions
        )
        assert bool(row.longest_leak) == bool(hit_positions)


def flatten_sequences(
    sequences: list[str], alphabet: str
) -> tuple[np.ndarray, np.ndarray]:
    symbol_ids = [alphabet.find(char) for char in "".join(sequences)]
    return np.array(symbol_ids, np.int64), lengths_to_offsets(
        [len(sequence) for sequence in sequences]
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab", max_size=30), max_size=4),
    st.lists(st.text("abc"), max_size=4),
)
def test_automaton_finds_longest_match_at_every_position(items, streams):
    items = [*items, "".join(items) * 5]
    streams = [*streams, "c" * (LANE_LENGTH - 3) + items[-1] + "".join(streams)]
    alphabet = "".join(sorted(set("".join(items))))
    automaton = SuffixAutomaton.of(*flatten_sequences(items, alphabet))
    expected = []
    for stream in streams:
        start = 0
        for end in range(1, len(stream) + 1):
            while not any(stream[start:end] in item for item in items):
                start += 1
            expected.append(end - start)
    assert (
        automaton.longest_matches(*flatten_sequences(streams, alphabet))[1].tolist()
        == expected
    )
    assert len(automaton.links) <= 2 * len("".join(items)) + 1


def test_leak_report_matches_brute_force(spark):
    table = pq.read_table(f"{data_dir('sf0.01')}/benchmark.parquet")
    items = list(zip(table["item_id"].to_pylist(), table["text"].to_pylist()))
    rows = collect_by_doc_id(queries.benchmark_leaks(spark, data_dir("sf0.01")))
    assert any(row.contaminated for row in rows.values())
    for doc_id, (words, hit_positions, leaked_ids) in enumerate(
        reference_leaks(load_sample_texts("sf0.01"), items)
    ):
        digest = sha256(",".join(sorted(map(str, leaked_ids))).encode()).hexdigest()
        assert rows[doc_id][1:] == (
            len(words),
            len(hit_positions),
            len(leaked_ids),
            digest,
            bool(hit_positions),
        )


@pytest.mark.parametrize(
    ("limits", "block_bytes"),
    [
        (LeakThresholds(), 1 << 20),
        (LeakThresholds(6, 0.5), 1 << 20),
        (LeakThresholds(8, 1.0), 4000),
    ],
)
def test_finds_overlapping_short_and_edge_case_items_across_block_sizes(
    spark, limits, block_bytes
):
    rng = random.Random(1)
    items = [(n % 25, make_random_text(rng.randrange(3, 18), n, 3)) for n in range(30)]
    items += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, make_random_text(5, 77, 3)),
        items[0],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(rng.randrange(200), 500 + n, 3) for n in range(60)),
    ]
    texts += [
        make_random_text(30_000, 9, 4),
        f"é {items[3][1].upper().replace(' ', ' ... ')}!",
    ]
    leaks_df = find_leaks(
        make_corpus_df(spark, texts),
        make_benchmark_df(spark, items),
        limits,
        block_bytes,
    )
    assert_equals_brute_force(leaks_df, texts, items, *limits)


def test_matches_do_not_cross_document_or_item_boundaries(spark):
    first = make_random_text(8, 1)
    second = make_random_text(8, 2)
    items = [
        (1, f"{make_random_text(9, 3)} {first}"),
        (2, f"{second} {make_random_text(9, 4)}"),
    ]
    texts = [f"{first} {second}", make_random_text(9, 3), first]
    assert (
        find_leaks(make_corpus_df(spark, texts, 1), make_benchmark_df(spark, items))
        .filter("n_hit > 0")
        .isEmpty()
    )


def test_longest_leak_is_counted_across_lanes(spark):
    item = make_random_text(5 * LANE_LENGTH, 1)
    docs = make_corpus_df(spark, [f"{make_random_text(30, 2)} {item} x"])
    assert find_leaks(docs, make_benchmark_df(spark, [("a", item)], "string")).first()[
        2:5
    ] == (
        5 * LANE_LENGTH + 31,
        5 * LANE_LENGTH,
        5 * LANE_LENGTH,
    )


def test_removes_leaked_spans_and_drops_mostly_leaked_documents(spark):
    item = make_random_text(14, 1)
    before = make_random_text(20, 2)
    after = make_random_text(20, 3)
    rows = [
        (1, f"{before} é: {item.title()}. {after} ({item})"),
        (2, f"{item} and so on"),
        *[(None, before)] * 2,
        (4, None),
        (5, ""),
    ]
    docs = add_conflicting_columns(
        make_docs_df(spark, rows), "spans", "n_hit", "item_ids"
    )
    cleaned_df = remove_leaks(docs, make_benchmark_df(spark, [(1, item)]))
    assert cleaned_df.dtypes == docs.dtypes
    assert get_physical_plan(cleaned_df).count(") ArrowEvalPython") == 1
    assert sorted(
        (row[:3] for row in cleaned_df.collect()), key=lambda row: row[0] or 9
    ) == [
        (1, f"{before} é: . {after} ()", "mine"),
        (4, None, "mine"),
        (5, "", "mine"),
        *[(None, before, "mine")] * 2,
    ]


def test_handles_empty_tables(spark):
    assert find_leaks(
        make_corpus_df(spark, []), make_benchmark_df(spark, [(1, "one")])
    ).isEmpty()
    leaks_df = find_leaks(
        make_corpus_df(spark, ["one two"]), make_benchmark_df(spark, [])
    )
    assert leaks_df.first()[2:] == (2, 0, 0, [], [])
